"""Builders for test input rows. All companies, pages and values are synthetic."""

from datetime import date, datetime, timedelta
from itertools import count

START = datetime(2024, 1, 1, 15, 30, 59)
FIRST_DAY = date(2024, 1, 1)
TREASURY_HEADER = "종목코드,자기주식수(D),총발행주식수(C)"

_ids = count(1)


def nth_day(day_offset):
    return FIRST_DAY + timedelta(days=day_offset)


def make_codes(start, n_codes):
    return [f"{number:06d}" for number in range(start, start + n_codes)]


def html_row(cells, tag="td"):
    return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"


def name_link(code, name=None):
    return f'<a href="/item?code={code}" class="tltle">{name or f"Firm {code}"}</a>'


def listing_html(listed_codes, cells=None, extra=""):
    """Build an HTML listing table in which every security has the same ``cells``, a header-to-text mapping."""
    cells = {"현재가": "1,000"} if cells is None else cells
    rows = "".join(
        html_row([name_link(code), *cells.values()]) for code in listed_codes
    )
    return f'<table class="type_2">{html_row(["종목명", *cells], "th")}{rows}{extra}</table>'


def flow_cells(date_text, inst="+10", foreign="-20", ratio="1.50%"):
    return [date_text, "1,000", "0", "0.00%", "5", inst, foreign, "7", ratio]


def flow_html(*rows):
    return f'<table class="type2">{"".join(map(html_row, rows))}</table>'


def make_page(url, html, field_group=None, run_id=1, minute=0, status=200):
    return {
        "page_id": next(_ids),
        "run_id": run_id,
        "fetched_at": START + timedelta(minutes=minute),
        "url": f"https://quotes.example/{url}",
        "field_group": field_group,
        "status": status,
        "html": html,
    }


def listing_page(html, page_no=1, market_id=0, field_group=1, **kwargs):
    return make_page(
        f"board?sosok={market_id}&page={page_no}", html, field_group, **kwargs
    )


def flow_page(code, html, **kwargs):
    return make_page(f"flow?code={code}", html, **kwargs)


def run(run_id, collector="desk", hour=0):
    return {
        "run_id": run_id,
        "collector": collector,
        "started_at": START + timedelta(hours=hour),
    }


def treasury_file(run_id, content):
    return {"run_id": run_id, "file_name": f"{run_id}.csv", "file_bytes": content}


def listing_row(code, name="Firm", **overrides):
    defaults = {
        "snapshot_date": FIRST_DAY,
        "fetched_at": START,
        "market_id": 0,
        "page_no": 1,
        "row_pos": 1,
    }
    return {"row_id": next(_ids), **defaults, "code": code, "name": name, **overrides}


def flow_row(code, cells, **overrides):
    defaults = {
        "snapshot_date": FIRST_DAY,
        "fetched_at": START,
        "table_pos": 1,
        "row_pos": 1,
    }
    return {
        "fetch_id": next(_ids),
        "code": code,
        **defaults,
        "cells": cells,
        **overrides,
    }


def make_quote(code, day_offset=0, **overrides):
    """Build a quote row with defaults that pass the flagship screen, then apply ``overrides``."""
    return {
        "quote_id": next(_ids),
        "snapshot_date": nth_day(day_offset),
        "loaded_at": START + timedelta(days=day_offset),
        "code": code,
        "name": f"Firm {code}",
        "market_id": 0,
        "price": 1000,
        "change_abs": 0,
        "change_pct": 0.0,
        "inst_net": 0,
        "foreign_net": 0,
        "foreign_ratio": 10.0,
        "market_cap": 500,
        "revenue": 200,
        "operating_profit": 20,
        "net_income": 10,
        "total_assets": 300,
        "total_debt": 100,
        "per": 10.0,
        "pbr": 1.0,
        "dividend": 30,
        "volume": 100,
        "listed_shares_k": 50,
        "treasury_shares": 2,
        "issued_shares": 100,
        **overrides,
    }
