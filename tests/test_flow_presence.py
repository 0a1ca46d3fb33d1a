"""Stopping at a flow page's first data row detects records on the same pages as a full parse. Markup is synthetic."""

import random

from quotesieve.operators.flows import with_flow_record
from tests.support.builders import flow_cells, flow_html, flow_page, html_row
from tests.support.tables import create_df, collect_tuples

CELLS = flow_cells("2024.01.02")
TABLE = flow_html(CELLS, flow_cells("2024.01.01"))
MARKUP_FRAGMENTS = [
    *"<!-- --> <script> </script> <textarea> </textarea> <table> </table> <tr> </tr> <td> </th> </tbody> <".split(),
    *(
        ".01.",
        "</thead>",
        "<caption>",
        '<a title="',
        '">',
        '<table class="type2">',
        html_row(CELLS),
    ),
]


def damaged_table(seed):
    """Return the table HTML, deliberately corrupted with randomly inserted markup fragments."""
    rng = random.Random(seed)
    tokens = TABLE.replace("<", "\0<").split("\0")
    for fragment in rng.choices(MARKUP_FRAGMENTS, k=rng.randint(1, 6)):
        tokens.insert(rng.randrange(len(tokens)), fragment)
    return "".join(tokens)


def test_early_exit_detects_records_on_same_pages_as_full_parse(spark):
    bodies = [
        None,
        "",
        TABLE,
        f"<!--{TABLE}-->",
        f"<!--{TABLE}-->{TABLE}",
        TABLE.replace(".", "&#46;"),
    ]
    pages = [
        flow_page("A", body) for body in (*bodies, *map(damaged_table, range(3000)))
    ]
    pages = create_df(
        spark,
        "crawl_pages",
        [*pages, *pages[:3], flow_page("A", TABLE, status=None, run_id=None)],
    )
    full_parse_rows, early_exit_rows = (
        collect_tuples(
            with_flow_record(pages, any_row=any_row).selectExpr(
                "page_id", "date_text is not null as found"
            )
        )
        for any_row in (False, True)
    )
    assert early_exit_rows == full_parse_rows
    assert {found for _, found in full_parse_rows} == {True, False}


def test_early_exit_skips_markup_after_first_data_row(spark):
    pages_df = create_df(
        spark,
        "crawl_pages",
        [flow_page("A", flow_html([TABLE], flow_cells("1999.09.09")))],
    )
    assert collect_tuples(with_flow_record(pages_df), "date_text") == [("1999.09.09",)]
    assert collect_tuples(with_flow_record(pages_df, any_row=True), "date_text") == [
        ("2024.01.02",)
    ]
