"""Synthetic malformed and edge-case rows for every input table.

These rows are appended to the sample tables, so every end-to-end job comparison also covers them.
"""

import math
import random
from datetime import datetime, timedelta

from quotesieve.columns import DISPLAY_MEASURES, FIELD_GROUPS, QUOTE_MEASURES
from tests.support.builders import (
    START,
    TREASURY_HEADER,
    make_codes,
    nth_day,
    flow_cells,
    flow_html,
    flow_page,
    flow_row,
    html_row,
    listing_html,
    listing_page,
    listing_row,
    name_link,
    make_page,
    make_quote,
    run,
    treasury_file,
)

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

CELLS = [
    *(
        None,
        "",
        " ",
        "N/A",
        "-",
        "nan",
        "inf",
        "12d",
        "1_000",
        "(300)",
        "12억",
        '<b>"&',
        "1e999",
        "1 2",
        "１２",
    ),
    *(
        "0",
        "-0.001",
        "0.9",
        "-12.9",
        "2.675",
        "0.125",
        "+1,234",
        "1.2e3",
        ".5",
        "5.",
        "5%",
        "-1.50%",
        "상승 1,200",
    ),
    *(
        "보합",
        "하락 007",
        f"\t7\n{WIDE_SPACE}",
        "\xa0 ,8",
        "99,999,999,999,999,999,999",
        "1e30",
        "1125899906842624.25",
    ),
]

NAMES = [
    "Firm",
    "Firm",
    "Firm",
    "FIRM",
    "Ｆｉｒｍ",
    "Fi rm",
    "Other",
    None,
    "",
    WIDE_SPACE,
]

MARKUP = [
    "<TABLE CLASS='wide type_2 type2'><TR title='a > b'><TH>종목명<TH>현재가<TR><TD><A CLASS=tltle HREF=?code=1>One<TD>5",
    '<table title="<td>" class=type_2><tr data-x="</table>"><th>종목명</th></tr><td><a title="<tr>" class="tltle">x</a>',
    '<table data-class="type_2" title="class=type_2"><tr><td>decoy</table><table class="type_2"><tr><td>real</table>',
    '<!-- <table class="type_2"> --><script>"<table class=type_2><!--"</script>'
    '<table class="type_2"><tr><td>a<!--<td>-->b',
    '<table class="type_2"><tr><th>종목명<tr><td>out'
    '<table class="type2"><tr><td>in<table><td>deep</table></table>side<td>z',
    '<table class="type_2"><thead><tr><th>종목명</thead><tbody><td>a < b &lt; c &amp;lt; R&D &#x1F600;&#150;&nbsp;&apos;',
    '</table><table class="type_2"><tr></tr><tr><td></td></tr></table></table><table><tr><td>after<td class="cut',
    '<table class="type_2"><tr><th>종목명<tr><td><a class="tltle" href="?barcode=1&amp;code=000123&amp;x=1">A</a> <td><',
    '<table class="type_2" class="other"><tr><th></th><th>종목명</th><th>종목명</th><tr><td>1<td>\n A <br> B\t<td>C<td>D',
    '<table class="type_2"></table>',
    "",
    None,
]


def tables():
    rng = random.Random(7)
    return {
        "crawl_runs": [
            run(1, hour=5),
            run(2, hour=1),
            run(3, hour=9),
            run(4, hour=5),
            run(5, "idle desk"),
        ],
        "crawl_pages": _pages(rng),
        "treasury_files": _treasury_files(),
        "fundamental_rows": _listing_rows(rng, 1),
        "valuation_rows": _listing_rows(rng, 2),
        "flow_rows": _flow_rows(rng),
        "treasury_rows": _treasury_rows(rng),
        "daily_quotes": _quotes(rng),
        "report_rows": _report_rows(rng),
        "saved_screens": _saved_screens(),
    }


def _pages(rng):
    def make_cell():
        return (rng.choice(CELLS) or "").replace("&", "&amp;").replace("<", "&lt;")

    headers = {
        1: [
            "현재가",
            "전일비",
            "등락률",
            "매출액",
            "영업이익",
            "자산총계(억)",
            "부채총계",
            "우선주배당금",
            "보통주배당금",
            "PER",
        ],
        2: [
            "현재가",
            "시가총액",
            "per",
            "PBR",
            "PBR",
            "거래량",
            "상장주식수",
            "매출액",
        ],
    }

    def make_listing(group, first_code):
        rows = [
            html_row([name_link(code), *(make_cell() for _ in headers[group])])
            for code in make_codes(first_code, 11)
        ]
        rows = rows[: rng.choice([11, 11, 11, 10, 9])] + rng.choice(
            [[]] * 5 + [[html_row(["no link"])]]
        )
        return f'<table class="type_2">{html_row(["종목명", *headers[group]], "th")}{"".join(rows)}</table>'

    pages = []
    for run_id in (1, 2, 4, 99):
        for group, market_id, page_no in (
            (g, m, p) for g in (1, 2) for m in (0, 1) for p in (1, 1, 2, 5)
        ):
            html = make_listing(group, rng.randrange(30))
            pages.append(
                listing_page(
                    html,
                    page_no,
                    market_id,
                    group,
                    run_id=run_id,
                    minute=rng.randrange(2),
                )
            )
        for code in make_codes(0, 25) * 2:
            html = flow_html(
                ["x"] * 9,
                flow_cells("2024.13.45", make_cell(), make_cell(), make_cell()),
                flow_cells("2024.01.01"),
            )
            fetch_metadata = {
                "run_id": run_id,
                "minute": rng.randrange(2),
                "status": rng.choice([200, 200, 503, None]),
            }
            pages.append(
                flow_page(code, rng.choice([html, html, html, None]), **fetch_metadata)
            )
    for index, html in enumerate(MARKUP):
        pages += [
            listing_page(html, run_id=100 + index),
            flow_page(f"odd{index}", html),
        ]
    urls = [
        *(
            "b?page=007&sosok=1",
            "b?sosok=01&page=1",
            "b?sosok=0&page=45",
            "b?sosok=0&page=+1",
            "b?sosok=0#&page=1",
        ),
        *(
            "b?sosok=2&sosok=0&page=1",
            "b?xsosok=0&page=1",
            "b?sosok=0&page=99999999999999999999",
            "b#?code=1",
        ),
        *(
            "f?code=&code=1",
            "f?x=a b&code=a%20b=c#top",
            "f?itemcode=1",
            "f?next=?code=1",
            "f?&&code=2",
        ),
    ]
    pages += [
        make_page(url, listing_html(make_codes(0, 2)), group, run_id=98)
        for url in urls
        for group in (None, 1)
    ]
    return pages + pages[::9]


def _treasury_files():
    lines = (
        '1,"1,000",4000\n1,5,0\n\n,3,4\n12K,x\n1234567,1,2,extra\n 2,1,2\n"3","9","2"\n'
        + "4,1,8\n" * 40
    )
    return [
        treasury_file(1, f"{TREASURY_HEADER}\n{lines}".encode("cp949")),
        treasury_file(
            2,
            f'\n비고,{TREASURY_HEADER},종목코드\r\n"똠 ""a"",\r\nb",7,1,4,8\r\n'.encode(
                "utf-8-sig"
            ),
        ),
        treasury_file(3, f"{TREASURY_HEADER}\n{lines}".encode("utf-16")),
        treasury_file(4, b""),
        treasury_file(99, "종목코드,자기주식수(D)\n1,2\n".encode("cp949")),
    ]


def _listing_rows(rng, field_group):
    rows = [
        listing_row(
            rng.choice([*make_codes(0, 25), "00012K", "1234567", " 1", "", None]),
            rng.choice(NAMES),
            snapshot_date=nth_day(rng.choice([0, 7, 14])),
            fetched_at=START
            + timedelta(
                minutes=rng.choice([0, 59, 60, 120]), microseconds=rng.randrange(2)
            ),
            market_id=rng.randrange(2),
            page_no=rng.randrange(1, 3),
            **{
                name: rng.choice(CELLS)
                for name in QUOTE_MEASURES + FIELD_GROUPS[field_group]
            },
        )
        for _ in range(400)
    ]
    return rows + rows[::7]


def _flow_rows(rng):
    dates = [f"{nth_day(offset):%Y.%m.%d}" for offset in range(-20, 16)]
    malformed_dates = [
        "2024.02.30",
        "2024-01-05",
        "2024.1.5",
        "ab.cd.efgh",
        f"{WIDE_SPACE}2024.01.02\n",
        "2024.1.005",
        None,
    ]
    rows = []
    for fetch_id in range(90):
        fetch_metadata = {
            "fetch_id": fetch_id,
            "snapshot_date": nth_day(rng.choice([0, 7, 14])),
            "fetched_at": START + timedelta(minutes=rng.randrange(3)),
        }
        code = rng.choice(make_codes(0, 12))
        for row_pos in range(1, 9):
            measures = (rng.choice(CELLS + ["5"] * 60) for _ in range(3))
            cells = flow_cells(rng.choice(dates + malformed_dates), *measures)[
                : rng.choice([9, 9, 9, 8, 0])
            ]
            rows.append(
                flow_row(
                    code,
                    cells,
                    table_pos=rng.randrange(1, 3),
                    row_pos=row_pos,
                    **fetch_metadata,
                )
            )
    return rows + rows[::5]


def _treasury_rows(rng):
    return [
        {
            "row_id": row_id,
            "snapshot_date": nth_day(rng.choice([-3, 0, 3, 14])),
            "code": rng.choice(
                ["1"] * 10
                + ["2", "3", "000004", "12K", "1234567", " 1", "5.0", "", None]
            ),
            "treasury_shares": rng.choice(CELLS),
            "issued_shares": rng.choice(CELLS),
        }
        for row_id in range(300)
    ]


def _quotes(rng):
    doubles = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -0.001,
        2.675,
        4.995,
        5.0,
        20.004,
        20.005,
        20.006,
        1e22,
    ]
    integers = [None, 0, -5, 1, 999, 1010, 1011, 10**15]
    quotes = []
    for _ in range(600):
        row = make_quote(
            rng.choice(["HOT"] * 7 + ["a b~*é", *make_codes(0, 13)]),
            rng.randrange(19, 28),
        )
        for name, value in list(row.items())[6:]:
            if rng.random() < 0.12:
                row[name] = rng.choice(
                    doubles if isinstance(value, float) else integers
                )
        row["market_id"] = int(rng.random() < 0.2)
        row["name"] = rng.choice(
            [row["name"]] * 8 + ['A&B <"x">\r\n</tr>\n', WIDE_SPACE]
        )
        # Adding nine hours puts this timestamp in New York's daylight saving time gap.
        row["loaded_at"] = rng.choice([row["loaded_at"], datetime(2024, 3, 9, 17, 30)])
        quotes.append(row)
    return quotes


def _report_rows(rng):
    cells = [
        *CELLS,
        "<b>▼ 1,200</b>",
        "<i>▲</i> 3",
        "1.5e2x",
        "1e",
        "-.5",
        "-0.00",
        "&nbsp;2,000&lt;",
        "약 5",
        "--1",
    ]
    names = ["Tech  Labs", "tech", "ÉNERGIE", "R&amp;D", "&lt;b&gt;", "Zeta", "alpha"]
    return [
        {
            "row_id": row_id,
            "report_date": nth_day(rng.randrange(2)),
            "name": f'<a href="/item?code=004213">{rng.choice(names)}</a>',
            **{name: rng.choice(cells) for name in DISPLAY_MEASURES},
        }
        for row_id in range(120)
    ]


def _saved_screens():
    def make_bound(metric, low=None, high=None):
        return {"metric": metric, "low": low, "high": high}

    screens = [
        {
            "bounds": [make_bound("per", math.nan, 2.67), make_bound("pbr", math.nan)],
            "sort_column": "name",
        },
        {
            "bounds": [make_bound("per", -math.inf, math.inf)],
            "sort_column": "change_abs",
            "sort_desc": False,
        },
        {"bounds": [make_bound("per", low=math.inf)]},
        {"bounds": [make_bound("per", -0.0, 0.0), make_bound("price", -5.5, 1000.5)]},
        {"bounds": [make_bound("operating_profit", -5, -5)], "sort_desc": False},
        {
            "bounds": [
                make_bound("market_cap", high=1e300),
                make_bound("foreign_ratio", 4.991, 20.009),
            ]
        },
        {"bounds": [None]},
        {"bounds": [make_bound("revenue")]},
        {"keyword": '"" "tech labs" ', "sort_column": "per", "sort_desc": True},
        {"keyword": "tech\n0"},
        {"keyword": "%_\\"},
        {"keyword": 'al"ph"a', "sort_column": "code"},
    ]
    return [
        {"screen_id": screen_id, **screen} for screen_id, screen in enumerate(screens)
    ]
