"""Test listing extraction and snapshot building on small cases that can be verified by hand."""

from quotesieve.operators.display import PLAIN, format_table
from quotesieve.operators.flows import get_latest_flows_per_run, with_flow_record
from quotesieve.operators.listing_pages import (
    extract_listed_securities,
    resolve_pagination,
    parse_listing_pages,
)
from quotesieve.operators.measures import with_ratios
from quotesieve.operators.pages import DEFAULT_SITE, SiteLayout, filter_flow_pages
from tests.support.builders import (
    make_codes,
    flow_cells,
    flow_html,
    flow_page,
    html_row,
    listing_html,
    listing_page,
    make_page,
)
from tests.support.tables import create_df, collect_rows, collect_tuples


def extract_securities(spark, pages, site=DEFAULT_SITE):
    return extract_listed_securities(
        resolve_pagination(
            parse_listing_pages(create_df(spark, "crawl_pages", pages), site)
        )
    )


def test_middle_page_content_determines_where_pagination_stops(spark):
    expected_counts = {
        listing_html(make_codes(10, 10)): 30,
        listing_html(make_codes(10, 9)): 19,
        "<p>no table": 20,
        '<table class="type_2"><tr><td></table>': 10,
        '<table class="type_2"><tr><th>other<tr><td>x</table>': 20,
        listing_html(make_codes(10, 2), extra=html_row(["a name without a link"])): 20,
        listing_html([], extra=html_row(["", "1"])): 10,
    }
    pages = [
        listing_page(html, page_no, run_id=run_id)
        for run_id, middle_html in enumerate(expected_counts)
        for page_no, html in enumerate(
            [
                listing_html(make_codes(0, 10)),
                middle_html,
                listing_html(make_codes(20, 10)),
            ],
            1,
        )
    ]
    assert collect_tuples(
        extract_securities(spark, pages).groupBy("run_id").count()
    ) == list(enumerate(expected_counts.values()))


def test_deduplication_prefers_main_market(spark):
    pages = [
        listing_page(listing_html(["1"]), 1, market_id=1),
        listing_page(listing_html(["2", "1"]), 2, market_id=0),
    ]
    positions = collect_tuples(
        extract_securities(spark, pages), "code", "market_id", "page_no", "row_pos"
    )
    assert positions == [("1", 0, 2, 2), ("2", 0, 2, 1)]


def test_extracts_securities_with_custom_site_layout(spark):
    site = SiteLayout(
        "m",
        "p",
        "id",
        markets=(7,),
        max_page=99,
        listing_table_class="q.t",
        name_link_class="firm",
    )
    html = '<table class="q.t"><tr><th>종목명<th>현재가<tr><td><a class="firm" href="?id=X1">One</a><td>5</table>'
    securities_df = extract_securities(
        spark, [make_page("list?m=7&p=80", html, field_group=1)], site
    )
    assert collect_tuples(securities_df, "code", "market_id", "page_no", "price") == [
        ("X1", 7, 80, "5")
    ]


def test_flow_record_is_first_dated_row_of_latest_successful_response(spark):
    oldest_first_html = flow_html(
        flow_cells("2024.01.04", ratio=""), flow_cells("2024.01.05")
    )
    pages = [
        flow_page("kept", oldest_first_html),
        flow_page("kept", flow_html(flow_cells("2024.01.06")), minute=1, status=500),
        flow_page("wiped", oldest_first_html),
        flow_page("wiped", flow_html(flow_cells("2024.01.06")[:8]), minute=1),
    ]
    fetches_df = with_flow_record(
        filter_flow_pages(create_df(spark, "crawl_pages", pages))
    )
    assert collect_tuples(get_latest_flows_per_run(fetches_df).drop("run_id")) == [
        ("kept", "2024.01.04", "+10", "-20", "", False),
        ("wiped", None, "0", "0", "0.00", True),
    ]


def test_missing_column_yields_zero_ratio(spark):
    ratios_df = with_ratios(
        create_df(
            spark, "price long, operating_profit long, revenue long", [(10, 1, 4)]
        )
    )
    assert collect_tuples(
        ratios_df, "dividend_yield", "operating_margin", "debt_ratio", "treasury_ratio"
    ) == [(0, 25, 0, None)]


def test_format_table_uses_display_order_and_skips_missing_columns(spark):
    schema = "per double, code string, change_abs long, name string, extra int"
    partial_df = create_df(spark, schema, [(None, "1", 1200, "A&B", 0)])
    assert [
        list(row.items()) for row in collect_rows(format_table(partial_df, style=PLAIN))
    ] == [[("name", "A&B"), ("change_abs", "1,200"), ("per", "-")]]
    assert collect_rows(format_table(partial_df.select("name"))) == [
        {"name": "A&amp;B"}
    ]
