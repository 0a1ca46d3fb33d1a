"""Generic operators that extract the HTML tables of a page corpus into rows.

Each operator extracts the tables it needs before deduplicating pages, so full page bodies are
never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    posexplode,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from quotesieve.functions import markup
from quotesieve.functions.expressions import bind, built_once
from quotesieve.operators.relational import select_existing_columns

# SQL predicate that is true if every cell is empty in a :func:`text_grid` column named ``grid``.
IS_TEXTLESS = "not exists(grid, cells -> exists(cells, text -> text != ''))"


@built_once
def page_tables(css_class: str) -> Column:
    """Return the content of every table with the given CSS class in the ``html`` column."""
    return markup.find_tables_by_class(col("html"), css_class)


@built_once
def first_table(css_class: str) -> Column:
    """Return the ``content`` and ``extent`` of the first table with the CSS class in the ``html`` column, or null."""
    return markup.find_first_table_by_class(col("html"), css_class)


@built_once
def text_grid(content: str) -> Column:
    """Parse the table content in the named column into an array of rows, each an array of cell texts."""
    return transform(
        markup.rows(col(content)),
        lambda row: transform(markup.cells(row), markup.cell_text),
    )


def text_at(texts: Column | str, position: Column) -> Column:
    """Return the text at a one-based position, or null if the position is 0 or out of range, or the text is empty."""
    text = get(texts, position - 1)
    return when(text != "", text)


def link_key(href: Column | str, delimiter: str) -> Column:
    """Return the part of an href after the last delimiter, or the whole href if the delimiter is absent."""
    return substring_index(href, delimiter, -1)


def extract_cells(pages: DataFrame, css_class: str) -> DataFrame:
    """Return one row per body cell, paired with its header, from each page's first table with the CSS class.

    Every page is included. A page with no body cells gets a single row at position 0, whose ``page_status``
    distinguishes a missing table (``no_table``), one with no text (``unparseable``) and a header-only one (``ok``).
    """
    tables = pages.select(
        "page_id", first_table(css_class)["content"].alias("content")
    ).distinct()
    grid = col("grid")
    status = (
        when(grid.isNull(), "no_table")
        .when(expr(IS_TEXTLESS), "unparseable")
        .otherwise("ok")
    )
    parsed_tables = select_existing_columns(
        tables, {"grid": text_grid("content")}
    ).withColumn("page_status", status)

    def build_cell_structs(row: Column, row_index: Column) -> Column:
        return transform(
            row,
            lambda _, index: struct(
                (row_index + 1).alias("row_pos"),
                (index + 1).alias("col_pos"),
                text_at(get(grid, 0), index + 1).alias("header"),
                text_at(row, index + 1).alias("cell_text"),
            ),
        )

    body = when(col("page_status") == "ok", F.slice(grid, 2, size(grid)))
    cells = parsed_tables.select(
        "page_id",
        "page_status",
        inline_outer(flatten(transform(body, build_cell_structs))),
    )
    filled_cells = cells.fillna(0, ["row_pos", "col_pos"])
    return filled_cells.select(
        "page_id", "row_pos", "col_pos", "page_status", "header", "cell_text"
    )


def extract_links(
    pages: DataFrame, table_class: str, link_class: str, delimiter: str = "code="
) -> DataFrame:
    """Return one row per ``link_class`` anchor in each page's first ``table_class`` table, with its href's key."""
    anchors = markup.anchors(first_table(table_class)["extent"], link_class)
    links = transform(
        anchors,
        lambda anchor: struct(
            markup.get_attribute(anchor, "href").alias("href"),
            markup.visible_text(anchor).alias("text"),
        ),
    )
    exploded_links = pages.select(
        "page_id", posexplode(links).alias("index", "link")
    ).distinct()
    return exploded_links.select(
        "page_id",
        (col("index") + 1).alias("link_pos"),
        "link.href",
        link_key("link.href", delimiter).alias("code"),
        col("link.text").alias("link_text"),
    )


def extract_rows(
    pages: DataFrame,
    css_class: str,
    fields: Mapping[str, int],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Extract each row of every table with the CSS class, with its position, ``td`` count and selected cells.

    ``fields`` maps output columns to zero-based cell positions; missing cells are null.
    ``passthrough_cols`` lists the page columns to include in the output.
    """
    tables = pages.select(
        "page_id",
        *passthrough_cols,
        posexplode(page_tables(css_class)).alias("table_index", "content"),
    )

    def select_fields(cells: Column) -> Column:
        texts = transform(
            array(*[get(cells, position) for position in fields.values()]),
            markup.cell_text,
        )
        return struct(size(cells).alias("n_cells"), texts.alias("texts"))

    rows = transform(
        markup.rows(col("content")),
        lambda row: bind(markup.cells(row, with_headers=False), select_fields),
    )
    return (
        tables.distinct()
        .select("*", posexplode(rows).alias("row_index", "cut"))
        .selectExpr(
            "page_id",
            "table_index + 1 as table_pos",
            "row_index + 1 as row_pos",
            *passthrough_cols,
            "cut.n_cells",
            *[f"cut.texts[{index}] as {name}" for index, name in enumerate(fields)],
        )
    )


def extract_all_tables(pages: DataFrame, separator: str = "|") -> DataFrame:
    """Extract each row of every table, including nested and unclosed ones, with its cell texts concatenated."""
    tables = (
        pages.select("page_id", inline(markup.tables(col("html"))))
        .drop("start_tag")
        .distinct()
    )
    return tables.select(
        "*", posexplode(text_grid("content")).alias("row_index", "texts")
    ).select(
        "page_id",
        "table_pos",
        (col("row_index") + 1).alias("row_pos"),
        "depth",
        size("texts").alias("n_cells"),
        array_join("texts", separator).alias("row_text"),
    )
