"""Compare the HTML parsing expressions with the standard library parser. The malformed pages are synthetic."""

import random
from itertools import groupby
from operator import itemgetter

from pyspark.sql.functions import col

from quotesieve.functions import markup
from quotesieve.operators import html_tables
from tests.support import plain_crawl
from tests.support.builders import html_row, listing_html, listing_page
from tests.support.tables import assert_same_rows, evaluate, create_df, collect_tuples

MARKUP_FRAGMENTS = [
    *(
        "<td><table>",
        "<td><table class=type_2>",
        '<TH><TABLE title="a>b" CLASS="x type_2">',
        "</table>",
        "</TABLE >",
    ),
    *(
        "<tr>",
        "<TR title='<td>'>",
        "</tr>",
        "<td>",
        '<td colspan = "2">',
        "<th\nscope=col>",
        "</td>",
    ),
    *(
        "<table>",
        "<table class=type_2>",
        "<thead>",
        "<TFOOT>",
        "</tbody>",
        "</tfoot>",
        "<caption>",
        "<col>",
    ),
    *("<tbody>", "</thead>", "</th>", "</caption>", "<textarea>a&amp;b</textarea>"),
    *(
        '<a class="tltle" href="?code=1&amp;x">',
        "<A HREF='a b' CLASS=tltle>",
        "<a class=title>",
        "</a>",
    ),
    *("<abbr>", "<track>", "<b>", "</b>", "<br>"),
    *(
        "<!-- <td>no -->",
        "<script>'<tr><td>no'</script>",
        "<style>td>a{}</style>",
        "<!DOCTYPE x>",
    ),
    *(
        "one",
        "둘",
        " ",
        "\n",
        "\xa0",
        "1 < 2",
        "3 > 2",
        "&lt;td&gt;",
        "&amp;",
        "R&D ",
        '"',
        "'",
        "=",
        "😀",
    ),
]


def test_malformed_html_extraction_matches_stdlib_parser(spark):
    rng = random.Random(3)
    pages = [
        listing_page("".join(rng.choices(MARKUP_FRAGMENTS, k=60))) for _ in range(400)
    ]
    pages_df = create_df(spark, "crawl_pages", pages)
    tables = {"crawl_pages": pages}
    assert_same_rows(
        html_tables.extract_all_tables(pages_df),
        plain_crawl.irregular_table_extract(tables),
    )
    assert_same_rows(
        html_tables.extract_cells(pages_df, "type_2"),
        plain_crawl.html_table_extract(tables),
    )
    assert_same_rows(
        html_tables.extract_links(pages_df, "type_2", "tltle"),
        plain_crawl.link_key_extract(tables),
    )


def test_cell_text_matches_browser_parsing(spark):
    cases = {
        "<td>1</th>2</td>3": "12",
        "<th>1</td>2</TH>3<td>4": "12|4",
        "<td>1</caption></col></colgroup>2": "12",
        "<td>a<textarea>b</textarea>c": "abc",
        "<td>a<TEXTAREA rows='>'><td>1<<b>&amp;<!-- x --></textarea >c<td>d": "a<td>1<<b>&<!-- x -->c|d",
        "<td>a<!-- <textarea> -->b<td>c": "ab|c",
        "<td>a<textarea><i>cut off": "a<i>cut off",
    }
    pages_df = create_df(
        spark, "crawl_pages", [listing_page(f"<table><tr>{row}") for row in cases]
    )
    extracted = collect_tuples(
        html_tables.extract_all_tables(pages_df), "page_id", "row_text"
    )
    assert [text for _, text in extracted] == list(cases.values())


def test_row_and_table_boundaries_match_browser_parsing(spark):
    cases = {
        "<tr><td>1</td></thead><td>2</td></tr>": ["0:1|2"],
        "<tbody><tr><td>1</TFOOT>2<td>3</tbody><td>4": ["0:12|3", "0:4"],
        "<thead><tr><th>1</tbody><th>2</thead><td>3</thead><td>4</tbody><td>5": [
            "0:1|2",
            "0:3|4",
            "0:5",
        ],
        "<tfoot><tr><td>1<table><tr><td>2</tfoot><td>3</table></tbody><td>4</tfoot><td>5": [
            "0:1|4",
            "0:5",
            "1:2|3",
        ],
        "<tr><td>1</td></tr><table><tr><td>2</table><tr><td>in no table</table>": [
            "0:1",
            "0:2",
        ],
        "<tr><td>1<table><tr><td>2</td><table><tr><td>3</table>4": [
            "0:14",
            "1:2",
            "1:3",
        ],
        "<tr><td>1</th></thead><table><tr><td>2": ["0:1", "1:2"],
        "<caption><table><tr><td>1</table></caption><table><tr><td>2": ["1:1", "0:2"],
    }
    pages_df = create_df(
        spark, "crawl_pages", [listing_page(f"<table>{table}") for table in cases]
    )
    rows = collect_tuples(
        html_tables.extract_all_tables(pages_df),
        "page_id",
        "table_pos",
        "row_pos",
        "depth",
        "row_text",
    )
    assert [
        [f"{row[3]}:{row[4]}" for row in group]
        for _, group in groupby(rows, itemgetter(0))
    ] == list(cases.values())


def test_unclosed_listing_table_excludes_links_from_next_table(spark):
    html = listing_html(["A"]).removesuffix("</table>") + listing_html(["B"])
    links_df = html_tables.extract_links(
        create_df(spark, "crawl_pages", [listing_page(html)]), "type_2", "tltle"
    )
    assert collect_tuples(links_df, "code") == [("A",)]


def test_links_in_nested_tables_belong_to_enclosing_table(spark):
    def cell(code):
        return f"<tr><td><a class=tltle href='?code={code}'>{code}"

    nested_tables = f"<table>{cell('B')}</a><table>{cell('C')}</table>x</table>"
    listing = f"<table class=type_2>{cell('A')}</a>{nested_tables}{cell('D')}</table>"
    pages_df = create_df(
        spark,
        "crawl_pages",
        [listing_page(f"<table>{cell('before')}</a>{listing}{cell('after')}</table>")],
    )
    links_df = html_tables.extract_links(pages_df, "type_2", "tltle")
    assert collect_tuples(links_df, "link_pos", "code", "link_text") == [
        (n, code, code) for n, code in enumerate("ABCD", 1)
    ]


def test_parses_page_truncated_at_any_offset(spark):
    html = "<table class=\"a>b\"><tr><td>one<!-- x --><td title='t'>two"
    html += '<table><tr><th>in</table>out<script>"<td>"</script>'
    pages = [listing_page(html[:length]) for length in range(len(html) + 1)]
    expected = plain_crawl.irregular_table_extract({"crawl_pages": pages})
    assert_same_rows(
        html_tables.extract_all_tables(create_df(spark, "crawl_pages", pages)), expected
    )


def test_parses_large_page_completely(spark):
    filler = f"<!--{'<td>' * 50_000}--><script>{'a<b;' * 50_000}</script><p {'x=1 ' * 20_000}>"
    rows = "".join(html_row([number, "<b>x</b>" * 3]) for number in range(30_000))
    pages_df = create_df(
        spark,
        "crawl_pages",
        [listing_page(f"{filler}<table>{rows}{html_row(['y'] * 20_000)}")],
    )
    extracted = collect_tuples(
        html_tables.extract_all_tables(pages_df), "row_pos", "row_text"
    )
    assert extracted == [(n + 1, f"{n}|xxx") for n in range(30_000)] + [
        (30_001, "|".join(["y"] * 20_000))
    ]


def test_parses_page_with_many_nested_tables(spark):
    html = (
        "<table><tr><td>out"
        + "<table><tr><td>in</table>" * 20_000
        + "side"
        + "<table><tr><td>deep" * 5_000
    )
    extracted_df = html_tables.extract_all_tables(
        create_df(spark, "crawl_pages", [listing_page(html)])
    )
    expected = [
        (0, "outside"),
        *[(1, "in")] * 20_000,
        *((depth, "deep") for depth in range(1, 5_001)),
    ]
    assert [
        row[1:]
        for row in collect_tuples(extracted_df, "table_pos", "depth", "row_text")
    ] == expected


def test_visible_text_strips_markup_and_decodes_entities(spark):
    cases = {
        '<a href="x>y">R&amp;D <b>Labs</b></a>': "R&D Labs",
        "&nbsp;1 < 2<!-- note -->\n<script>3</script>": "1 < 2",
        "&lt;b&gt;": "<b>",
        "<i": "",
        None: None,
    }
    texts = evaluate(
        spark,
        markup.visible_text(col("cell")),
        "cell string",
        [(cell,) for cell in cases],
    )
    assert texts == list(cases.values())
