"""Expand HTML tables with merged cells and multi-row headers into full grids.

Spark splits a table into tags and cell text. A cell's position depends on all cells above it, so a small Arrow UDF
uses only the structure and spans to map each grid position to a cell; the text never leaves the JVM.
"""

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    expr,
    lit,
    transform,
    when,
)

from quotesieve.functions import markup
from quotesieve.operators.relational import select_existing_columns

# Matches the colspan limit enforced by browsers.
MAX_COLSPAN = 1000

# A table's *shape* encodes each part as one character. Any other tag only ends a row group and is encoded as ``G``.
_TAG_CODES = {"td": "d", "tr": "r", "/tr": "/", "th": "h", "thead": "H"}
# A cell outside a row implicitly starts a new row.
_GROUP_OR_ROW = re.compile("[HG]|(?=[rdh])r?(?P<cells>[dh]*)")
_ROW_IN_HEAD = re.compile("H/*[rdh]")


class _IntListBuilder:
    """Builder for an Arrow column of cell ID lists, stored as four-byte integers with 0 representing null."""

    def __init__(self) -> None:
        self._numbers = array("i")
        self._offsets = array("i", [0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def append(self, values: Iterable[int]) -> None:
        self._numbers.extend(values)
        self._offsets.append(len(self._numbers))

    def grouped(self, offsets: Sequence[int]) -> pa.ListArray:
        """Return a nested array that groups the lists between consecutive offsets."""
        values = np.asarray(self._numbers)
        lists = pa.ListArray.from_arrays(
            np.asarray(self._offsets), pa.array(values, mask=values == 0)
        )
        return pa.ListArray.from_arrays(offsets, lists)


def extract_grid(
    pages: DataFrame, css_class: str, keys: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Extract each page's first ``css_class`` table as one row per body position: ``header, cell_text, is_copy``.

    A cell starts at its row's first free column and fills every position it spans; ``is_copy`` is false only at its
    top left. A ``rowspan`` is clipped to its row group, and 0 spans the rest of the group. Where cells overlap, the
    earlier one takes precedence, and positions not covered by any cell are null.

    Header rows are those in ``thead``, falling back to the leading ``th``-only rows and then to the first row. A
    column's ``header`` concatenates their text from top to bottom, using each cell once. Pages are deduplicated, and
    those with no matching table or no data rows produce no output.
    """
    content = markup.find_first_table_by_class(
        F.col("html"), css_class, with_spans=True
    )["content"]
    candidates_df = pages.filter(markup.may_have_class(F.col("html"), css_class))
    tables_df = candidates_df.select(*keys, content.alias("content")).distinct()
    parts_df = select_existing_columns(
        tables_df, {"parts": coalesce(markup.parts(F.col("content")), F.array())}
    )
    layout_df = parts_df.select(
        *keys,
        F.col("parts.text").alias("texts"),
        _cell_layout(F.col("parts")).alias("grid"),
    )

    headers_expr = "transform(grid.head, cells -> array_join(transform(cells, n -> nullif(texts[n - 1], '')), ' '))"
    cells_expr = """
        transform(grid.body, (cells, row) -> transform(headers, (header, col) -> struct(
            row + 1 as row_pos,
            col + 1 as col_pos,
            nullif(header, '') as header,
            nullif(texts[abs(get(cells, col)) - 1], '') as cell_text,
            get(cells, col) < 0 as is_copy)))"""
    return select_existing_columns(
        layout_df, {"headers": expr(headers_expr)}
    ).selectExpr(*keys, f"inline(flatten({cells_expr}))")


def _cell_layout(parts: Column) -> Column:
    """Return a struct with each column's header cell IDs in ``head`` and each data row's cell IDs in ``body``."""

    def encode_tag(tag: Column) -> Column:
        return coalesce(
            *(when(tag == name, code) for name, code in _TAG_CODES.items()), lit("G")
        )

    layout_udf = arrow_udf("head array<array<int>>, body array<array<int>>")(
        _build_grids
    )
    return layout_udf(
        array_join(transform(parts["tag"], encode_tag), ""),
        parts["rowspan"],
        parts["colspan"],
    )


def _build_grids(shapes: pa.Array, rowspans: pa.Array, colspans: pa.Array) -> pa.Array:
    """Compute the cell layout for a batch of tables, holding only one data row as Python objects at a time."""
    head = _IntListBuilder()
    body = _IntListBuilder()
    head_offsets = [0]
    body_offsets = [0]
    for shape, *spans in zip(
        shapes, _iter_list_views(rowspans), _iter_list_views(colspans)
    ):
        header_cells, width = defaultdict(dict), 0
        for is_header, row in _iter_grid_rows(shape.as_py(), *spans):
            width = max(width, len(row))
            if is_header:
                for col, cell_id in enumerate(row):
                    header_cells[col][abs(cell_id)] = None
            else:
                body.append(row)
        for col in range(width):
            head.append(filter(None, header_cells[col]))
        head_offsets.append(len(head))
        body_offsets.append(len(body))
    return pa.StructArray.from_arrays(
        [head.grouped(head_offsets), body.grouped(body_offsets)], ["head", "body"]
    )


def _iter_list_views(lists: pa.ListArray) -> Iterator[memoryview]:
    values = memoryview(lists.values.to_numpy())
    return (values[start:end] for start, end in pairwise(lists.offsets.to_pylist()))


def _iter_grid_rows(
    shape: str, rowspans: Sequence[int], colspans: Sequence[int]
) -> Iterator[tuple[bool, list[int]]]:
    """Yield each row's header flag and its cell IDs, one per column up to the last occupied column.

    A cell ID is a 1-based part index. It is negated except at the cell's top left, and 0 marks an empty position.
    """
    has_thead, in_thead, is_first_row, is_leading_header, active_spans = (
        _ROW_IN_HEAD.search(shape),
        False,
        True,
        True,
        [],
    )
    for index, match in enumerate(_GROUP_OR_ROW.finditer(shape)):
        if (cells := match["cells"]) is None:
            in_thead, active_spans = match[0] == "H", []
            continue
        row, start_col = [], 0
        if active_spans := [
            (col, cell_id, end_row)
            for col, cell_id, end_row in active_spans
            if end_row > index
        ]:
            row = [0] * (max(active_spans)[0] + 1)
            for col, cell_id, _ in active_spans:
                row[col] = -cell_id
        for part_index in range(*match.span("cells")):
            cell_id, rowspan, colspan = (
                part_index + 1,
                rowspans[part_index],
                colspans[part_index],
            )
            while start_col < len(row) and row[start_col]:
                start_col += 1
            if rowspan == colspan == 1:
                row[start_col : start_col + 1] = (cell_id,)
                start_col += 1
                continue
            end_col = start_col + min(max(colspan, 1), MAX_COLSPAN)
            row += [0] * (end_col - len(row))
            for col in range(start_col, end_col):
                if not row[col]:
                    row[col] = cell_id if col == start_col else -cell_id
                    if rowspan != 1:
                        active_spans.append(
                            (col, cell_id, index + (rowspan or math.inf))
                        )
            start_col = end_col
        is_leading_header = is_leading_header and cells != "" and "d" not in cells
        yield (in_thead if has_thead else is_leading_header or is_first_row), row
        is_first_row = False
