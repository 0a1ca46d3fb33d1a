"""Repair context-dependent HTML table tags the way a browser does.

An end tag that does not match the open row group, caption or cell type is ignored. A table that starts inside
another table but outside its cells implicitly closes that table instead of nesting in it.

A page is passed in as ``pieces``, each a table tag followed by its text and anchors. A small state machine processes
them: its *mode* is the open group and cell of the innermost table, and a stack holds the enclosing tables' modes.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    get,
    instr,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from quotesieve.functions.expressions import bind, nested_literal

_GROUPS = ("tbody", "thead", "tfoot")
_CELLS = ("td", "th")
_TAGS = [
    f"{slash}{name}"
    for name in ("table", *_GROUPS, "caption", "tr", *_CELLS)
    for slash in ("", "/")
]
_TAGS += ["colgroup", "col"]

# A mode is an (open group, open cell) pair. A new table starts in mode 0; outside any table the mode is null.
_MODES = [(None, None), ("caption", "caption"), *product(_GROUPS, (None, *_CELLS))]
_STATE_SCHEMA = "struct<mode: int, around: array<int>, place: int, marked: array<int>>"


def repaired(pieces: Column) -> Column:
    """Concatenate the pieces, dropping ignored end tags and inserting implied ``</table>`` tags."""

    def repair_and_concat(repair_indices: Column) -> Column:
        def repair_piece(piece: Column, index: Column) -> Column:
            without_tag = substr(piece, instr(piece, ">") + 1)
            replacement = when(piece.startswith("</"), without_tag).otherwise(
                concat(lit("</table>"), piece)
            )
            return when(array_contains(repair_indices, index), replacement).otherwise(
                piece
            )

        return array_join(transform(pieces, repair_piece), "")

    tags = transform(
        pieces, lambda piece: lower(regexp_extract(piece, r"\A<(/?[A-Za-z]+)", 1))
    )
    return bind(
        aggregate(
            tags,
            nested_literal({"around": [], "place": 0, "marked": []}, _STATE_SCHEMA),
            _next_state,
        )["marked"],
        repair_and_concat,
    )


def _next_state(state: Column, tag: Column) -> Column:
    mode, stack, index, repair_indices = (
        state[name] for name in ("mode", "around", "place", "marked")
    )
    transitions = [
        {name: _next_mode(group, cell, name) for name in _TAGS}
        for group, cell in _MODES
    ]
    next_mode = try_element_at(
        get(nested_literal(transitions, "array<map<string, int>>"), mode), tag
    )
    opens_table = tag == "table"
    closes_table = tag == "/table"
    in_cell = mode.isin([mode_id for mode_id, (_, cell) in enumerate(_MODES) if cell])
    needs_repair = mode.isNotNull() & when(opens_table, ~in_cell).otherwise(
        next_mode.isNull()
    )
    pushed = concat(array(mode), stack)
    popped = F.slice(stack, 2, size(stack))
    return struct(
        when(opens_table, 0)
        .when(closes_table, get(stack, 0))
        .otherwise(coalesce(next_mode, mode)),
        when(opens_table & in_cell, pushed).when(closes_table, popped).otherwise(stack),
        index + 1,
        when(needs_repair, concat(repair_indices, array(index))).otherwise(
            repair_indices
        ),
    ).cast(_STATE_SCHEMA)


def _next_mode(group: str | None, cell: str | None, tag: str) -> int | None:
    """Return the mode that a tag transitions to within one table, or ``None`` for an ignored end tag."""
    if tag.startswith("/") and tag[1:] in (*_GROUPS, "caption"):
        return 0 if tag[1:] == group else None
    if cell in _CELLS and tag[1:] in _CELLS and tag[1:] != cell:
        return None
    if tag in ("tr", *_CELLS):
        group = group if group in _GROUPS else "tbody"
        cell = tag if tag in _CELLS else None
    elif tag in _GROUPS:
        group, cell = tag, None
    elif tag == "caption":
        group = cell = tag
    elif tag in ("colgroup", "col"):
        group = cell = None
    elif group in _GROUPS and tag in ("/tr", f"/{cell}"):
        cell = None
    return _MODES.index((group, cell))
