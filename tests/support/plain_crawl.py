"""Pure-Python reference implementations of the page and treasury file jobs, used to verify the Spark jobs.

Each job function takes the input tables as lists of dictionaries and produces the expected rows for the
Spark job of the same name.
"""

import csv
import html
import io
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from urllib.parse import quote_plus

from tests.support.plain_html import tables_in

SHARED_HEADERS = {"price": "현재가", "change_abs": "전일비", "change_pct": "등락률"}
HEADERS = {
    1: SHARED_HEADERS
    | {"revenue": "매출액", "operating_profit": "영업이익", "net_income": "당기순이익"}
    | {
        "total_assets": ".*자산총계.*",
        "total_debt": ".*부채총계.*",
        "dividend": ".*배당금.*",
    },
    2: SHARED_HEADERS
    | {
        "market_cap": "시가총액",
        "per": "PER",
        "pbr": "PBR",
        "volume": "거래량",
        "listed_shares_k": "상장주식수",
    },
}
MEASURES = list(HEADERS[1] | HEADERS[2])
FLOW_FIELDS = {"date_text": 0, "inst_net": 5, "foreign_net": 6, "foreign_ratio": 8}
MISSING_FLOW_DEFAULTS = {
    "date_text": None,
    "inst_net": "0",
    "foreign_net": "0",
    "foreign_ratio": "0.00",
    "flow_missing": True,
}
RATIOS = "dividend_yield operating_margin debt_ratio treasury_ratio"


def select_fields(row, columns):
    return {name: row[name] for name in columns.split()}


def grouped(rows, key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(select_fields(row, key_columns).values())].append(row)
    return groups


def parse_number(text, measure=""):
    cleaned = (text or "").replace(",", "")
    if measure in ("change_pct", "foreign_ratio", "per", "pbr"):
        cleaned = cleaned.replace("%", "")
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned.strip()
    ) and math.isfinite(float(cleaned)):
        return float(cleaned)
    return None


def _percent(numerator, denominator):
    return (numerator or 0) / denominator * 100 if (denominator or 0) > 0 else 0.0


def _get_or_none(items, index):
    return items[index] if index < len(items) else None


def _pages(tables):
    return {page["page_id"]: page for page in tables["crawl_pages"]}.values()


def _parse_query_params(page):
    pairs = page["url"].partition("#")[0].partition("?")[2].split("&")
    return dict(pair.partition("=")[::2] for pair in reversed(pairs))


def _latest(fetches):
    return max(
        fetches, key=lambda page: (page["fetched_at"], page["page_id"]), default=None
    )


def _data_table(page):
    return next(iter(tables_in(page["html"], "type_2")), None)


def _links(table):
    links = [
        (link.attributes.get("href") or "", link.text)
        for link in table.anchors
        if link.has_class("tltle")
    ]
    return [
        {"href": href, "code": href.rpartition("code=")[2], "link_text": text}
        for href, text in links
    ]


def _listing_pages(tables):
    for page in _pages(tables):
        market = _parse_query_params(page).get("sosok")
        page_no = _parse_query_params(page).get("page", "")
        if (
            page["field_group"] in (1, 2)
            and market in ("0", "1")
            and page_no.isdigit()
            and 1 <= int(page_no) <= 44
        ):
            yield page | {
                "market_id": int(market),
                "page_no": int(page_no),
            } | _validate_table(_data_table(page))


def _validate_table(table):
    details = {"n_named": None, "n_links": None}
    if table is None:
        status = "no_table"
    elif not any(map(any, table.texts)):
        status = "unparseable"
    elif "종목명" not in table.texts[0]:
        status = "no_name_header"
    else:
        headers, *body = table.texts
        named_rows = [row for row in body if _get_or_none(row, headers.index("종목명"))]
        links = _links(table)
        details = {
            "n_named": len(named_rows),
            "n_links": len(links),
            "headers": headers,
            "named": named_rows,
            "links": links,
        }
        status = (
            "count_mismatch"
            if len(named_rows) != len(links)
            else "short" if len(named_rows) < 10 else "full"
        )
    flags = {
        "accepted": status in ("short", "full"),
        "ends_market": status in ("short", "unparseable"),
    }
    return {"page_status": status} | details | flags


def _paginate_markets(tables):
    """Yield each market's key, its pages up to and including the pagination cutoff, and the pages after it.

    Only the latest fetch of each page is included.
    """
    for key, fetches in sorted(
        grouped(_listing_pages(tables), "run_id field_group market_id").items()
    ):
        pages = [
            _latest(page_fetches)
            for _, page_fetches in sorted(grouped(fetches, "page_no").items())
        ]
        cutoff = next(
            (position for position, page in enumerate(pages, 1) if page["ends_market"]),
            len(pages),
        )
        yield key, pages[:cutoff], pages[cutoff:]


def _find_header_indexes(page, pattern):
    return [
        index
        for index, header in enumerate(page["headers"])
        if re.fullmatch(pattern, header)
    ]


def _flow_pages(tables):
    for page in _pages(tables):
        if page["field_group"] is None and _parse_query_params(page).get("code"):
            yield page | {"code": _parse_query_params(page)["code"]}


def _flow_rows(page):
    for table_pos, table in enumerate(tables_in(page["html"], "type2"), 1):
        for row_pos, row in enumerate(table.rows, 1):
            texts = [cell.text for cell in row if cell.tag == "td"]
            row_key = {
                "page_id": page["page_id"],
                "table_pos": table_pos,
                "row_pos": row_pos,
                "code": page["code"],
            }
            yield row_key | {"n_cells": len(texts)} | {
                name: _get_or_none(texts, index) for name, index in FLOW_FIELDS.items()
            }


def _flow_record(page):
    complete_rows = (row for row in _flow_rows(page) if row["n_cells"] >= 9)
    dated_rows = (
        row
        for row in complete_rows
        if re.fullmatch(r"(?=.{10}$)[^.]*\.[^.]*\.[^.]*", row["date_text"])
    )
    return next((select_fields(row, " ".join(FLOW_FIELDS)) for row in dated_rows), None)


def html_table_extract(tables):
    for page in (page for page in _pages(tables) if page["field_group"] is not None):
        table = _data_table(page)
        status = (
            "no_table"
            if table is None
            else "ok" if any(map(any, table.texts)) else "unparseable"
        )
        headers, *body = table.texts if status == "ok" else [[]]
        cells = [
            (
                row_pos,
                col_pos,
                status,
                _get_or_none(headers, col_pos - 1) or None,
                text or None,
            )
            for row_pos, row in enumerate(body, 1)
            for col_pos, text in enumerate(row, 1)
        ]
        for cell in cells or [(0, 0, status, None, None)]:
            yield dict(
                zip(
                    "page_id row_pos col_pos page_status header cell_text".split(),
                    (page["page_id"], *cell),
                )
            )


def link_key_extract(tables):
    for page in _pages(tables):
        if page["field_group"] is not None and _data_table(page):
            for link_pos, link in enumerate(_links(_data_table(page)), 1):
                yield {"page_id": page["page_id"], "link_pos": link_pos} | link


def html_row_extract(tables):
    return [
        row
        for page in _flow_pages(tables)
        if page["status"] == 200
        for row in _flow_rows(page)
    ]


def irregular_table_extract(tables):
    for page in _pages(tables):
        for table_pos, table in enumerate(tables_in(page["html"]), 1):
            for row_pos, texts in enumerate(table.texts, 1):
                row_key = {
                    "page_id": page["page_id"],
                    "table_pos": table_pos,
                    "row_pos": row_pos,
                }
                yield row_key | {
                    "depth": table.depth,
                    "n_cells": len(texts),
                    "row_text": "|".join(texts),
                }


def page_count_gate(tables):
    columns = "page_id run_id field_group market_id page_no page_status n_named n_links accepted ends_market"
    return [select_fields(page, columns) for page in _listing_pages(tables)]


def pagination_cutoff(tables):
    for _, pages, trailing_pages in _paginate_markets(tables):
        last_page = pages[-1]
        yield select_fields(last_page, "run_id field_group market_id") | {
            "stop_page": last_page["page_no"] if last_page["ends_market"] else None,
            "stop_reason": (
                last_page["page_status"] if last_page["ends_market"] else None
            ),
            "pages_kept": sum(page["accepted"] for page in pages),
            "rows_kept": sum(page["n_named"] for page in pages if page["accepted"]),
            "pages_rejected": sum(not page["accepted"] for page in pages),
            "pages_beyond": len(trailing_pages),
            "rows_beyond": sum(
                page["n_named"] for page in trailing_pages if page["accepted"]
            ),
        }


def resolve_columns(tables):
    match_counts = defaultdict(list)
    for page in (page for page in _listing_pages(tables) if "headers" in page):
        for measure, pattern in HEADERS[page["field_group"]].items():
            indexes = _find_header_indexes(page, pattern)
            resolved = (
                (page["headers"][indexes[0]], indexes[0] + 1, False)
                if indexes
                else ("", 0, True)
            )
            match_counts[
                page["run_id"], page["field_group"], measure, *resolved
            ].append(len(indexes))
    for key, counts in match_counts.items():
        mapping = dict(
            zip(
                "run_id field_group measure source_header col_pos is_absent".split(),
                key,
            )
        )
        yield mapping | {
            "n_pages": len(counts),
            "n_ambiguous": sum(count > 1 for count in counts),
        }


def _listed_securities(tables):
    securities = {}
    for page in (
        page
        for _, pages, _ in _paginate_markets(tables)
        for page in pages
        if page["accepted"]
    ):
        patterns = {"name": "종목명"} | HEADERS[page["field_group"]]
        indexes = {
            name: matches[0]
            for name, pattern in patterns.items()
            if (matches := _find_header_indexes(page, pattern))
        }
        for row_pos, (texts, link) in enumerate(zip(page["named"], page["links"]), 1):
            key = select_fields(page, "run_id field_group") | {"code": link["code"]}
            cells = dict.fromkeys(["name", *MEASURES]) | {
                name: _get_or_none(texts, index) or None
                for name, index in indexes.items()
            }
            row = (
                key
                | select_fields(page, "page_id market_id page_no")
                | {"row_pos": row_pos}
                | cells
            )
            securities.setdefault(tuple(key.values()), row)
    return securities


def listing_table(tables):
    return [
        {name: value for name, value in row.items() if name != "page_id"}
        for row in _listed_securities(tables).values()
    ]


def stream_listing_ingest(tables):
    columns = "run_id field_group code page_id market_id page_no row_pos name price"
    return [select_fields(row, columns) for row in _listed_securities(tables).values()]


def investor_flows(tables):
    for (run_id, code), fetches in grouped(_flow_pages(tables), "run_id code").items():
        page = _latest(page for page in fetches if page["status"] == 200)
        record = page and _flow_record(page)
        yield {"run_id": run_id, "code": code} | (
            record | {"flow_missing": False} if record else MISSING_FLOW_DEFAULTS
        )


def crawl_archive_prune(tables):
    outcomes = {
        page["page_id"]: ("listing", "superseded") for page in _listing_pages(tables)
    }
    for _, pages, trailing_pages in _paginate_markets(tables):
        outcomes |= {
            page["page_id"]: ("listing", "kept" if page in pages else "past_end")
            for page in pages + trailing_pages
        }
    securities = _listed_securities(tables)
    for (run_id, code), fetches in grouped(_flow_pages(tables), "run_id code").items():
        for page in fetches:
            outcomes[page["page_id"]] = "flow", (
                "superseded" if page["status"] == 200 else "bad_status"
            )
        if latest := _latest(page for page in fetches if page["status"] == 200):
            outcomes[latest["page_id"]] = "flow", (
                "kept" if (run_id, 1, code) in securities else "unlisted"
            )
    for page in _pages(tables):
        kind, outcome = outcomes.get(page["page_id"], ("other", "other"))
        n_bytes = len((page["html"] or "").encode())
        yield select_fields(page, "page_id run_id") | {
            "kind": kind,
            "fate": outcome,
            "html_bytes": n_bytes,
        }


def stored_page_grids(tables):
    """Expand merged cells into a grid. Only colspan is handled, as the stored pages never merge across rows."""

    def expand_colspan(cell):
        return [
            (cell.text, n > 0) for n in range(int(cell.attributes.get("colspan", 1)))
        ]

    for page, table in (
        (page, _data_table(page)) for page in _pages(tables) if _data_table(page)
    ):
        grid = [
            [grid_cell for cell in row for grid_cell in expand_colspan(cell)]
            for row in table.rows
        ]
        for row_pos, grid_row in enumerate(grid[1:], 1):
            for col in range(max(map(len, grid))):
                (header, _), (text, is_copy) = (
                    _get_or_none(cells, col) or (None, None)
                    for cells in (grid[0], grid_row)
                )
                cell_key = {
                    "page_id": page["page_id"],
                    "row_pos": row_pos,
                    "col_pos": col + 1,
                }
                yield cell_key | {
                    "header": header or None,
                    "cell_text": text or None,
                    "is_copy": is_copy,
                }


def stream_flow_ingest(tables):
    valid_pages = (
        page
        for page in _flow_pages(tables)
        if page["status"] == 200 and _flow_record(page)
    )
    for page in map(_latest, grouped(valid_pages, "code").values()):
        parsed = {
            name: text if name == "date_text" else parse_number(text, name)
            for name, text in _flow_record(page).items()
        }
        yield select_fields(page, "code page_id fetched_at") | parsed


def _decoded(file):
    """Return the file's charset and its records of code, treasury shares and issued shares."""
    required_columns = ["종목코드", "자기주식수(D)", "총발행주식수(C)"]
    for codec, charset in (
        ("cp949", "cp949"),
        ("euc-kr", "cp949"),
        ("utf-8-sig", "utf-8"),
    ):
        try:
            header, *lines = [
                line
                for line in csv.reader(io.StringIO(file["file_bytes"].decode(codec)))
                if line
            ]
            indexes = [header.index(name) for name in required_columns]
        except ValueError:
            continue
        return charset, [
            [_get_or_none(line, index) for index in indexes] for line in lines
        ]
    return None, []


def treasury_table(tables):
    for file in tables["treasury_files"]:
        for line_no, (code, treasury_shares, issued_shares) in enumerate(
            _decoded(file)[1], 1
        ):
            yield {
                "run_id": file["run_id"],
                "line_no": line_no,
                "code": code.rjust(6, "0") if code else None,
                "treasury_shares": parse_number(treasury_shares) or 0.0,
                "issued_shares": parse_number(issued_shares) or 0.0,
                "treasury_ratio": _percent(
                    parse_number(treasury_shares), parse_number(issued_shares)
                ),
            }


def treasury_file_check(tables):
    charsets = {file["run_id"]: _decoded(file)[0] for file in tables["treasury_files"]}
    lines_by_run = grouped(treasury_table(tables), "run_id")
    for run_id in {run["run_id"] for run in tables["crawl_runs"]} | set(charsets):
        lines = lines_by_run[run_id,]
        yield {
            "run_id": run_id,
            "file_status": (
                "absent"
                if run_id not in charsets
                else "ok" if charsets[run_id] else "unreadable"
            ),
            "charset": charsets.get(run_id),
            "n_lines": len(lines),
            "n_no_code": sum(line["code"] is None for line in lines),
            "n_no_issued": sum(line["issued_shares"] <= 0 for line in lines),
            "n_over_100": sum(line["treasury_ratio"] > 100 for line in lines),
            "n_repeated_codes": sum(
                n > 1
                for n in Counter(
                    line["code"] for line in lines if line["code"]
                ).values()
            ),
        }


def _securities(tables):
    """Yield each run's securities joined with their raw valuation and flow fields and their treasury ratios."""
    securities = _listed_securities(tables)
    flows = grouped(investor_flows(tables), "run_id code")
    treasury_lines = grouped(treasury_table(tables), "run_id code")
    for (run_id, field_group, code), row in securities.items():
        valuation_row = securities.get((run_id, 2, code), {})
        has_valuation = valuation_row.get("name") == row["name"]
        if field_group == 1:
            valuation = (
                select_fields(
                    valuation_row, "market_cap per pbr volume listed_shares_k"
                )
                if has_valuation
                else {}
            )
            ratios = [line["treasury_ratio"] for line in treasury_lines[run_id, code]]
            yield row | valuation | flows.get((run_id, code), [MISSING_FLOW_DEFAULTS])[
                0
            ] | {"valued": has_valuation, "ratios": ratios}


def _snapshot_rows(raw_row):
    values = {
        name: parse_number(raw_row[name], name)
        for name in [*MEASURES, "inst_net", "foreign_net", "foreign_ratio"]
    }
    values["change_abs"] = parse_number(
        re.sub("[^0-9]", "", raw_row["change_abs"] or "")
    )
    values["dividend"] = values["dividend"] or 0.0
    for match_no, treasury_ratio in enumerate(raw_row["ratios"] or [None], 1):
        id_fields = (
            select_fields(raw_row, "run_id code")
            | {"match_no": match_no}
            | select_fields(raw_row, "name market_id")
        )
        yield id_fields | values | {
            "flow_missing": raw_row["flow_missing"],
            "dividend_yield": _percent(values["dividend"], values["price"]),
            "operating_margin": _percent(values["operating_profit"], values["revenue"]),
            "debt_ratio": _percent(
                values["total_debt"],
                (values["total_assets"] or 0) - (values["total_debt"] or 0),
            ),
            "treasury_ratio": treasury_ratio,
        }


def market_snapshot(tables):
    return [row for raw_row in _securities(tables) for row in _snapshot_rows(raw_row)]


def _market_cap_desc_key(row):
    return -(int(row["market_cap"] or 0) or -math.inf), row["code"], row["match_no"]


def snapshot_screen(tables):
    def passes_screen(row):
        rounded = defaultdict(
            lambda: math.nan,
            {key: round(row[key], 2) for key in row if isinstance(row[key], float)},
        )
        minimums = {
            "per": 0,
            "dividend_yield": 2,
            "foreign_ratio": 5,
            "treasury_ratio": 1,
        }
        return (
            rounded["per"] <= 20
            and rounded["debt_ratio"] <= 100
            and all(rounded[name] >= minimums[name] for name in minimums)
        )

    for rows in grouped(
        filter(passes_screen, market_snapshot(tables)), "run_id"
    ).values():
        yield from (
            row | {"row_no": row_no}
            for row_no, row in enumerate(sorted(rows, key=_market_cap_desc_key), 1)
        )


def _escape_html(text):
    return html.escape(text or "-").replace("&#x27;", "'")


def _format_signed(direction, magnitude, up_symbol, down_symbol):
    if not direction:
        return magnitude
    colour, sign = ("#ff4d4d", up_symbol) if direction > 0 else ("#4da6ff", down_symbol)
    return f'<span style="color: {colour};">{sign}{magnitude}</span>'


def _report_cell(name, row, raw_row):
    value, change_pct = row[name], row["change_pct"]
    if name == "name":
        return (
            f'<a href="https://quotes.example/item?code={quote_plus(row["code"], "*")}" target="_blank" '
            'class="text-info text-decoration-none fw-bold" style="display: inline-block; max-width: 90px; '
            'overflow: hidden; text-overflow: ellipsis; white-space: nowrap; vertical-align: middle;">'
            f"{_escape_html(value)}</a>"
        )
    if name == "change_abs":
        if value is None or (value and change_pct is None and raw_row["change_pct"]):
            return _escape_html(raw_row[name])
        return _format_signed(
            value and change_pct,
            f"{int(re.sub('[^0-9]', '', raw_row[name])):,}",
            "▲ ",
            "▼ ",
        )
    if name == "change_pct":
        return (
            _escape_html(raw_row[name])
            if change_pct is None
            else _format_signed(change_pct, f"{abs(change_pct):.2f}%", "+", "-")
        )
    int_value = int(value) if value is not None and abs(value) < 2**63 else None
    if name in ("inst_net", "foreign_net"):
        return (
            _escape_html(raw_row[name])
            if int_value is None
            else _format_signed(int_value, f"{abs(int_value):,}", "+", "-")
        )
    if name in ("foreign_ratio", "per", "pbr", *RATIOS.split()):
        return "-" if value is None else f"{value:.2f}"
    return f"{int_value:,}" if int_value else "-"


def publish_market_report(tables):
    columns = (
        "name price change_abs change_pct inst_net foreign_net foreign_ratio market_cap revenue operating_profit "
        "operating_margin net_income debt_ratio per pbr dividend dividend_yield volume listed_shares_k treasury_ratio"
    )
    securities = grouped(_securities(tables), "run_id")
    for run in tables["crawl_runs"]:
        rows = [
            row | {"texts": raw_row}
            for raw_row in securities[run["run_id"],]
            for row in _snapshot_rows(raw_row)
        ]
        rows.sort(key=_market_cap_desc_key)
        as_of = f"{run['started_at'] + timedelta(hours=9):%Y-%m-%d %H:%M}"
        for row_no, row in enumerate(rows, 1):
            cells = {
                name: _report_cell(name, row, row["texts"]) for name in columns.split()
            }
            yield {
                "run_id": run["run_id"],
                "row_no": row_no,
                "as_of": as_of,
                "code": row["code"],
            } | cells


def published_report_screen(tables):
    """Yield the securities from ``snapshot_screen`` in the same order, with values at the report's precision."""
    snapshots = grouped(market_snapshot(tables), "run_id")
    screened = grouped(snapshot_screen(tables), "run_id")
    for run in tables["crawl_runs"]:
        report_keys = sorted(map(_market_cap_desc_key, snapshots[run["run_id"],]))
        matched_rows = screened[run["run_id"],]
        for row in matched_rows:
            ratios = select_fields(
                row, "per debt_ratio dividend_yield foreign_ratio treasury_ratio"
            )
            yield {
                "run_id": run["run_id"],
                "report_row_no": report_keys.index(_market_cap_desc_key(row)) + 1,
                "row_no": row["row_no"],
                "as_of": f"{run['started_at'] + timedelta(hours=9):%Y-%m-%d %H:%M}",
                **select_fields(row, "code name"),
                **{
                    name: float(int(row[name] or 0)) or None
                    for name in ("price", "market_cap")
                },
                **{name: round(value, 2) for name, value in ratios.items()},
                "matched": len(matched_rows),
                "total": len(report_keys),
            }


def crawl_refetch_plan(tables):
    listings = grouped(_listing_pages(tables), "run_id field_group market_id page_no")
    flows = grouped(_flow_pages(tables), "run_id code")
    securities = grouped(_listed_securities(tables).values(), "run_id field_group")
    refetches = []
    for run_id in (run["run_id"] for run in tables["crawl_runs"]):
        for group, market in ((1, 0), (1, 1), (2, 0), (2, 1)):
            for page_no in range(1, 45):
                fetches = listings[run_id, group, market, page_no]
                page = _latest(fetches) or {"page_status": "not_stored"}
                if not page.get("accepted"):
                    request = f"sosok={market}&page={page_no}"
                    refetches.append(
                        (
                            run_id,
                            group,
                            request,
                            "listing",
                            page["page_status"],
                            len(fetches),
                        )
                    )
                if page.get("ends_market"):
                    break
        for code in (row["code"] for row in securities[run_id, 1]):
            fetches = flows[run_id, code]
            page = _latest(page for page in fetches if page["status"] == 200)
            if not (page and _flow_record(page)):
                reason = (
                    "no_dated_row"
                    if page
                    else "bad_status" if fetches else "not_stored"
                )
                refetches.append(
                    (run_id, 0, f"code={code}", "flow", reason, len(fetches))
                )
    return [
        dict(zip("run_id field_group request kind reason n_fetches".split(), row))
        for row in refetches
    ]


def snapshot_backfill(tables):
    start_times = [run["started_at"] for run in tables["crawl_runs"]]
    snapshots = grouped(market_snapshot(tables), "run_id")
    for run in tables["crawl_runs"]:
        rows = snapshots[run["run_id"],]
        yield {
            "run_id": run["run_id"],
            "attempt": (
                1
                if run["started_at"] - min(start_times)
                < max(start_times) - run["started_at"]
                else 2
            ),
            "n_rows": len(rows),
            "n_codes": len({row["code"] for row in rows}),
            "n_flow_missing": sum(row["flow_missing"] for row in rows),
            "n_treasury": sum(row["treasury_ratio"] is not None for row in rows),
            "total_market_cap": math.fsum(row["market_cap"] or 0 for row in rows),
        }


def _runs_by_collector(tables, rows_by_run):
    runs = sorted(
        tables["crawl_runs"], key=lambda run: (run["started_at"], run["run_id"])
    )
    return grouped(
        (run for run in runs if rows_by_run[run["run_id"],]), "collector"
    ).values()


def current_snapshot_refresh(tables):
    columns = f"collector code match_no run_id started_at name price market_cap per pbr foreign_ratio {RATIOS}"
    snapshots = grouped(market_snapshot(tables), "run_id")
    for *_, latest_run in _runs_by_collector(tables, snapshots):
        yield from (
            select_fields(row | latest_run, columns)
            for row in snapshots[latest_run["run_id"],]
        )


def crawl_coverage(tables):
    pages = grouped(_pages(tables), "run_id")
    securities = grouped(_securities(tables), "run_id")
    listings = grouped(_listed_securities(tables).values(), "run_id field_group")
    for run in tables["crawl_runs"]:
        requests, rows = pages[run["run_id"],], securities[run["run_id"],]
        yield select_fields(run, "run_id collector") | {
            "n_requests": len(requests),
            "last_fetched_at": max(
                (page["fetched_at"] for page in requests), default=None
            ),
            "n_securities": len(rows),
            "n_valued": sum(row["valued"] for row in rows),
            "n_with_flow": sum(not row["flow_missing"] for row in rows),
            "n_with_treasury": sum(bool(row["ratios"]) for row in rows),
            "n_lost": len(listings[run["run_id"], 2])
            - sum(row["valued"] for row in rows),
        }


def listing_run_changes(tables):
    listings = grouped(
        (row for row in _listed_securities(tables).values() if row["field_group"] == 1),
        "run_id",
    )
    for runs in _runs_by_collector(tables, listings):
        for previous_id, run_id in pairwise(run["run_id"] for run in runs):
            before, after = (
                {row["code"]: row for row in listings[key,]}
                for key in (previous_id, run_id)
            )
            for code in before | after:
                old = before.get(code, {})
                new = after.get(code, {})
                differences = {
                    "added": not old,
                    "removed": not new,
                    "renamed": old.get("name") != new.get("name"),
                    "moved": old.get("market_id") != new.get("market_id"),
                }
                if kind := next(filter(differences.get, differences), None):
                    change = {
                        "run_id": run_id,
                        "code": code,
                        "previous_run_id": previous_id,
                        "change_kind": kind,
                    }
                    for name in ("name", "market_id"):
                        change |= {
                            f"old_{name}": old.get(name),
                            f"new_{name}": new.get(name),
                        }
                    yield change
