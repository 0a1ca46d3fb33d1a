"""Compare the screen index with brute-force evaluation of every screen on every row. All test data is synthetic."""

import math
import random

import numpy as np
import pytest

from quotesieve.columns import RANGE_METRICS
from quotesieve.indexes import screen_index
from quotesieve.operators import saved_screens
from tests.support import awkward
from tests.support.tables import create_df, collect_tuples

BOUND_VALUES = [
    None,
    None,
    math.nan,
    -math.inf,
    math.inf,
    -5,
    -0.0,
    0,
    0.9,
    2.67,
    2.675,
    3,
    5,
    10,
    20,
    20.005,
    50,
    1000,
    1e22,
]
TERMS = [
    "tech",
    "LABS",
    '"tech labs"',
    "ch",
    "é",
    "▲",
    "1,2",
    "1",
    "0",
    "r&d",
    "zeta",
    '""',
    "absent",
]


def make_screens(spark, n_screens):
    rng = random.Random(n_screens)

    def make_bound():
        return {
            "metric": rng.choice(RANGE_METRICS),
            "low": rng.choice(BOUND_VALUES),
            "high": rng.choice(BOUND_VALUES),
        }

    def make_screen(screen_id):
        keyword = " ".join(rng.sample(TERMS, rng.randint(0, 3)))
        return {
            "screen_id": screen_id,
            "bounds": [make_bound() for _ in range(rng.randint(0, 3))],
            "keyword": keyword,
        }

    return create_df(
        spark,
        "saved_screens",
        [make_screen(screen_id) for screen_id in range(n_screens)],
    )


@pytest.mark.parametrize("n_screens", [0, 1, 64, screen_index.SCREENS_PER_PASS + 70])
@pytest.mark.usefixtures("side_by_side")
def test_indexed_match_counts_equal_brute_force(spark, n_screens):
    rows_df = create_df(spark, "report_rows", awkward.tables()["report_rows"])
    screens_df = make_screens(spark, n_screens)
    counts_df = screen_index.count_matches(
        rows_df, saved_screens.iter_valid_screens(screens_df)
    )
    assert collect_tuples(counts_df) == collect_tuples(
        saved_screens.match_counts(rows_df, screens_df)
    )


@pytest.mark.parametrize("n_screens", [0, 200])
@pytest.mark.usefixtures("side_by_side")
def test_indexed_range_matches_equal_brute_force(spark, n_screens):
    quotes_df = create_df(spark, "daily_quotes", awkward.tables()["daily_quotes"])
    screens_df = make_screens(spark, n_screens)
    bounded_screens = [
        entry
        for entry in saved_screens.iter_valid_screens(screens_df)
        if entry[1].ranges(as_displayed=False)
    ]
    matches_df = screen_index.find_range_matches(quotes_df, bounded_screens)
    assert collect_tuples(matches_df) == collect_tuples(
        saved_screens.range_matches(quotes_df, screens_df)
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3, 255, 256, 1001])
def test_packed_bit_counts_equal_unpacked_column_sums(n_rows):
    flags = np.random.default_rng(n_rows).random((n_rows, 192)) < np.linspace(0, 1, 192)
    bitsets = np.packbits(flags, axis=1, bitorder="little").view(np.uint64)
    assert screen_index.bit_counts(bitsets).tolist() == flags.sum(axis=0).tolist()
