"""Tests for screen range filters, keyword search and sort order."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotesieve.operators import saved_screens
from quotesieve.operators.criteria import (
    FLAGSHIP,
    Bound,
    Screen,
    UnknownColumnError,
    parse_keyword_terms,
)
from quotesieve.operators.ranking import SortKey
from quotesieve.operators.screening import apply_screen, count_matches, filter_by_screen
from quotesieve.sources.tables import read_table
from tests.support.builders import make_quote
from tests.support.tables import evaluate, create_df, collect_tuples

BOUND_STRATEGY = (
    st.none()
    | st.floats(allow_nan=False)
    | st.integers(-3000, 3000).map(lambda number: number / 1000)
)
VALUES = [step / 1000 for step in range(-3100, 3100, 5)] + [
    -1e300,
    1e15,
    math.nan,
    math.inf,
    -math.inf,
    None,
]


def passing_codes(spark, quotes, **criteria):
    filtered_df = filter_by_screen(
        create_df(spark, "daily_quotes", quotes), Screen(**criteria)
    )
    return [code for (code,) in collect_tuples(filtered_df, "code")]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(low=BOUND_STRATEGY, high=BOUND_STRATEGY)
@pytest.mark.parametrize(
    ("metric", "shown"),
    [
        ("per", lambda value: float(f"{value:.2f}")),
        ("price", lambda value: int(value) or None),
    ],
)
def test_adjusted_bounds_match_filtering_on_displayed_values(
    spark, metric, shown, low, high
):
    def is_in_range(value):
        displayed = shown(value) if value is not None and math.isfinite(value) else None
        if low is None and high is None:
            return True
        return (
            displayed is not None
            and (low is None or displayed >= low)
            and (high is None or displayed <= high)
        )

    predicate = (
        Screen([Bound(metric, low, high)]).in_range(as_displayed=True).eqNullSafe(True)
    )
    assert evaluate(
        spark, predicate, f"{metric} double", [(value,) for value in VALUES]
    ) == [*map(is_in_range, VALUES)]


def test_bounds_apply_to_displayed_values(spark):
    quotes = [
        make_quote("rounds down", per=10.004),
        make_quote("rounds up", per=10.006),
        make_quote("no per", per=None),
        make_quote("no profit", operating_profit=0),
        make_quote("no dividend", dividend=None),
        make_quote("negative equity", total_debt=400),
    ]
    bounds = [
        Bound("per", 10, 10),
        Bound("operating_profit", low=0),
        Bound("dividend_yield", low=0),
        Bound("debt_ratio", high=100),
    ]
    assert passing_codes(spark, quotes, bounds=bounds) == [
        "negative equity",
        "no dividend",
        "rounds down",
    ]


@pytest.mark.parametrize(
    ("keyword", "found"),
    [
        ("WIDGET red", ["A1"]),
        ('"widget red"', []),
        ('"red widget"', ["A1"]),
        ("1,234", ["B2"]),
        ("1234", []),
        ("A1", []),
        ("href", []),
    ],
)
def test_keywords_match_displayed_text(spark, keyword, found):
    quotes = [
        make_quote("A1", name="Red  widget"),
        make_quote("B2", name="Other", price=1234),
    ]
    assert passing_codes(spark, quotes, keyword=keyword) == found


def test_parse_keyword_terms():
    assert parse_keyword_terms(' a  "b c" "" d"e "f') == ["a", "b c", "de", "f"]


def test_unknown_columns_are_rejected():
    with pytest.raises(UnknownColumnError, match="PER"):
        Bound("PER", 0, 1)
    with pytest.raises(UnknownColumnError, match="score"):
        Screen(order=[SortKey("score")])


def test_default_order_is_market_cap_descending_with_missing_values_last(spark):
    caps = {"d": 0, "a": 5, "c": None, "b": 9, "e": -1}
    quotes = create_df(
        spark,
        "daily_quotes",
        [make_quote(code, market_cap=cap) for code, cap in caps.items()],
    )
    assert collect_tuples(apply_screen(quotes), "row_no", "code") == list(
        enumerate("baecd", 1)
    )


def test_tightening_a_bound_never_adds_rows(spark, data_dir):
    quotes = read_table(spark, data_dir, "daily_quotes")
    loose, tight = (
        set(
            collect_tuples(
                filter_by_screen(
                    quotes, Screen([*FLAGSHIP.bounds[1:], Bound("per", 0, high)])
                ),
                "quote_id",
            )
        )
        for high in (20, 12)
    )
    assert tight and tight < loose
    assert collect_tuples(count_matches(quotes, FLAGSHIP, groups=())) == [
        (len(loose), quotes.count())
    ]


def test_invalid_screens_are_reported_with_their_unknown_columns(spark):
    screens = [
        {"screen_id": 1, "bounds": [{"metric": "per"}], "sort_column": "name"},
        {"screen_id": 2, "bounds": [{"metric": "roe"}, {"metric": None}]},
        {"screen_id": 3, "sort_column": "score"},
        {"screen_id": 4},
    ]
    invalid_df = saved_screens.find_invalid_screens(
        create_df(spark, "saved_screens", screens)
    )
    assert collect_tuples(invalid_df) == [(2, ["roe", None]), (3, ["score"])]
