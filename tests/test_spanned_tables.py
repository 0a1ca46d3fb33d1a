"""Tests for merged cells and multi-row headers, using synthetic tables and hand-written expected grids."""

import random
import tracemalloc
from collections import defaultdict
from functools import wraps
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotesieve.functions import markup
from quotesieve.operators.spanned_tables import extract_grid
from tests.support.sessions import plan_text
from tests.support.tables import create_df, collect_rows

# Table HTML -> expected header and data rows. "*" marks a copy of a merged cell, "?" a position no cell covers.
GRIDS = {
    "<thead><tr><th rowspan=2>name<th colspan=2>net<tr><th>inst<th>foreign<tbody><tr><td>A<td colspan=2>0": [
        "name|net inst|net foreign",
        "A|0|0*",
    ],
    "<tr><th>a<th>b<th>c<tr><td>1<td rowspan=3>2<td>3<tr><td>4<td>5<tr><td>6": [
        "a|b|c",
        "1|2|3",
        "4|2*|5",
        "6|2*|?",
    ],
    "<tr><td>a<td>b<td>c<tr><td ROWSPAN='2' colspan=\"2\">1<td>2<tr><td>3": [
        "a|b|c",
        "1|1*|2",
        "1*|1*|3",
    ],
    "<tr><th colspan=2>x<th><tr><th>x<th><th><tr><th>row<td>1<td>2<td>3": [
        "x x|x||",
        "row|1|2|3",
    ],
    "<thead><tr><th rowspan=9>a<th>b</thead><tr><td rowspan=0>1<td>2<tr><td>3<tfoot><tr><td>4<td>5": [
        "a|b",
        "1|2",
        "1*|3",
        "4|5",
    ],
    "<tr><th>a<th>b<tr><td rowspan=2>1</thead><td>2</tfoot><tr><td>3": [
        "a|b",
        "1|2",
        "1*|3",
    ],
    "<tr><th>a<th>b<th>c<tr><td>1<td rowspan=2>2<tr><td colspan=3>3": [
        "a|b|c",
        "1|2|?",
        "3|2*|3*",
    ],
    "<tr><th>a<tr><td colspan=0>1<td colspan=x rowspan=-1>2<td colspan=' +2px'>3<td data-colspan=2>4": [
        "a||||",
        "1|2|3|3*|4",
    ],
    "<tr><th>a<tr><td rowspan=2><tr></tr><tr></tr>": ["a", "", "*", "?"],
    "<caption>no</caption><td>a<tr><td title='<td colspan=2>'><a href='<tr>'>R&amp;D</a>\n</th> <b>x</b><!--<td>-->": [
        "a",
        "R&D x",
    ],
    "<tr><th>a<th>b<tr><td colspan=2>out<table><tr><td rowspan=5>in</table>side": [
        "a|b",
        "outside|outside*",
    ],
    "<tr><th>only a header": [],
    "": [],
}


def extract_grids(spark, pages):
    pages_df = create_df(spark, "page_id int, html string", list(enumerate(pages)) * 2)
    grids = defaultdict(lambda: defaultdict(list))
    for cell in sorted(
        collect_rows(extract_grid(pages_df, "data")),
        key=lambda row: (row["row_pos"], row["col_pos"]),
    ):
        if cell["row_pos"] == 1:
            grids[cell["page_id"]][0].append(cell["header"] or "")
        marker = {True: "*", False: "", None: "?"}[cell["is_copy"]]
        grids[cell["page_id"]][cell["row_pos"]].append(
            (cell["cell_text"] or "") + marker
        )
    return [
        ["|".join(cells) for cells in grids[page_id].values()]
        for page_id in range(len(pages))
    ]


def test_extracts_expected_grids(spark):
    pages = [
        f"<table><tr><td colspan=9>decoy</table><table class=data>{table}</table>"
        for table in GRIDS
    ]
    assert extract_grids(spark, [*pages, "<p>no table", None]) == [
        *GRIDS.values(),
        [],
        [],
    ]


def test_random_span_layouts_round_trip(spark):
    def make_random_table(rng, height=7, width=6):
        covered, html = {}, f"<table class=data><tr><th colspan={width}>h"
        for row in range(height):
            html += "<tr>"
            for col in (col for col in range(width) if (row, col) not in covered):
                n_free_cols = next(
                    n
                    for n in range(1, width + 1)
                    if col + n == width or (row, col + n) in covered
                )
                rowspan = rng.randint(1, min(3, height - row))
                colspan = rng.randint(1, min(3, n_free_cols))
                covered |= dict.fromkeys(
                    product(range(row, row + rowspan), range(col, col + colspan)),
                    f"{row}{col}*",
                )
                covered[row, col] = f"{row}{col}"
                html += f"<td rowspan={rowspan} colspan={colspan}>{row}{col}"
        expected_rows = (
            "|".join(covered[row, col] for col in range(width)) for row in range(height)
        )
        return html, ["|".join("h" * width), *expected_rows]

    pages, expected = zip(
        *(make_random_table(random.Random(seed)) for seed in range(60))
    )
    assert extract_grids(spark, pages) == list(expected)


def test_supports_very_large_rowspan(spark):
    html = (
        "<table class=data><tr><th>a<th>b<tr><td rowspan=70000>x"
        + "<td>1<tr>" * 70_000
        + "<td>y"
    )
    (grid,) = extract_grids(spark, [html])
    assert grid == ["a|b", "x|1", *["x*|1"] * 69_999, "y|?"]


def test_class_name_filter_is_pushed_down_to_scan(spark, tmp_path):
    pages = [
        f"<table class={name}><tr><th>a<tr><td>{text}"
        for name, text in [("data", 1), ("x", 2), ("x", "data")]
    ]
    create_df(spark, "page_id int, html string", list(enumerate(pages))).write.parquet(
        path := str(tmp_path / "pages")
    )
    grid_df = extract_grid(spark.read.parquet(path), "data")
    assert "StringContains(html,data)" in plan_text(grid_df)
    assert [(cell["page_id"], cell["cell_text"]) for cell in collect_rows(grid_df)] == [
        (0, "1")
    ]


def test_attributes_are_preserved_only_for_cells_with_spans(spark):
    merged_cells = "<td class=n COLSPAN = 2>3<th title='>'/rowspan='2'>4"
    html = f"""<table class=data><tr><th scope="col">a<tr><td class="n">1<td title='colspan=2'>2{merged_cells}<tr>"""
    content = markup.find_first_table_by_class(lit(html), "data", with_spans=True)[
        "content"
    ]
    assert (
        spark.range(1).select(content).first()[0]
        == f"<tr><th>a<tr><td>1<td>2{merged_cells}<tr>"
    )
    assert extract_grids(spark, [html]) == [["a||||", "1|2|3|3*|4", "?|?|?|?|4*"]]


@pytest.mark.parametrize(("n_pages", "n_rows"), [(300, 40), (1, 12_000)])
def test_layout_udf_uses_bounded_python_memory_per_cell(
    spark, monkeypatch, n_pages, n_rows
):
    peak_bytes = spark.sparkContext.accumulator(0)
    arrow_udf = F.arrow_udf

    def trace_memory(func):
        @wraps(func)
        def wrapper(*columns):
            # Warm up first to exclude lazy imports from the measurement.
            func(*columns)
            tracemalloc.start()
            result = func(*columns)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            return result

        return wrapper

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda data_type: lambda func: arrow_udf(data_type)(trace_memory(func)),
    )
    html = (
        "<table class=data><tr><th colspan=4>h<tr><td rowspan=0>x"
        + "<td>1<td colspan=2>2</tr>" * n_rows
    )
    assert (
        extract_grids(spark, [html] * n_pages)
        == [["h|h|h|h", "x|1|2|2*", *["x*|1|2|2*"] * (n_rows - 1)]] * n_pages
    )
    assert 0 < peak_bytes.value / (4 * n_rows * n_pages) < 16
