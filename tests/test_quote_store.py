"""Test the block-partitioned quote store: its contents and the effectiveness and correctness of data skipping."""

import math
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from quotesieve import cli
from quotesieve.columns import RANGE_METRICS
from quotesieve.indexes.quote_store import QuoteStore
from quotesieve.operators.criteria import FLAGSHIP, Bound, Screen
from quotesieve.operators.saved_screens import iter_valid_screens
from quotesieve.operators.screening import filter_by_screen
from quotesieve.plans import indexes
from quotesieve.plans.shared_sql import QUOTES, expand_template, finite_or_null
from quotesieve.sources.tables import read_table
from tests.support import awkward
from tests.support.builders import make_quote
from tests.support.crashes import SimulatedCrash
from tests.support.plain_crawl import grouped
from tests.support.tables import (
    assert_same_rows,
    create_df,
    save_tables,
    collect_tuples,
)


def rows_read(blocks, screens):
    """Count rows in blocks whose min/max ranges overlap all of a screen's bounds, summed over bounded screens."""

    def overlaps(block, bound):
        low, high = (
            math.nan if limit is None else limit for limit in (bound.low, bound.high)
        )
        values = [row[bound.metric] for row in block if row[bound.metric] is not None]
        return (
            math.isnan(low)
            and math.isnan(high)
            or values
            and not (max(values) < low or min(values) > high)
        )

    bounded_screens = [
        screen for screen in screens if screen.ranges(as_displayed=False)
    ]
    return sum(
        len(block)
        for screen in bounded_screens
        for block in blocks
        if all(overlaps(block, b) for b in screen.bounds)
    )


@pytest.mark.parametrize("job", [indexes.screening_store])
def test_blocks_are_balanced_and_prune_better_than_market_cap_sort(
    job, result, spark, data_dir, run_sql
):
    metrics_sql = expand_template(f"{finite_or_null('@')} AS @", RANGE_METRICS)
    stored_rows = [
        {name: value for name, value in row.items() if name != "block_no"}
        for row in result
    ]
    assert_same_rows(
        stored_rows,
        run_sql(f"SELECT quote_id, snapshot_date, code, {metrics_sql} FROM {QUOTES}"),
    )

    blocks = grouped(result, "block_no")
    assert sorted(blocks) == [(block_no + 1,) for block_no in range(len(blocks))]
    if len(result) >= 5000:
        assert len(blocks) >= 64 and max(map(len, blocks.values())) <= 2 * len(
            result
        ) / len(blocks)
        by_market_cap = sorted(
            result,
            key=lambda row: (
                row["market_cap"] is not None,
                row["market_cap"],
                row["quote_id"],
            ),
        )
        screens = [
            screen
            for _, screen in iter_valid_screens(
                read_table(spark, data_dir, "saved_screens")
            )
        ]
        assert rows_read(blocks.values(), screens) <= 0.6 * rows_read(
            np.array_split(by_market_cap, len(blocks)), screens
        )


def test_screen_on_derived_ratios_prunes_files(spark, sample_dir, tmp_path):
    quotes_df = read_table(spark, sample_dir, "daily_quotes")
    store = QuoteStore(spark, str(tmp_path))
    ratio_screen = Screen(
        [Bound("debt_ratio", low=200), Bound("treasury_ratio", low=5)]
    )
    ad_hoc_screen = Screen(
        [
            Bound("price", 60_000),
            Bound("market_cap", 8_000),
            Bound("operating_profit", 700),
        ]
    )
    store.write(quotes_df, [FLAGSHIP, ratio_screen])
    n_files = len(list(Path(tmp_path).glob("*/*/quotes/*/*.parquet")))
    assert n_files == store.blocks().count() >= 64
    for screen in (ratio_screen, FLAGSHIP, ad_hoc_screen):
        matches_df = store.screen(screen)
        expected = collect_tuples(filter_by_screen(quotes_df, screen), "quote_id")
        assert collect_tuples(matches_df, "quote_id") == expected
        ideal_n_files = len(expected) / quotes_df.count() * n_files
        assert (
            0
            < len(matches_df.inputFiles())
            <= (0.45 * n_files if screen is ad_hoc_screen else ideal_n_files + 5)
        )


@pytest.mark.usefixtures("side_by_side")
def test_screen_matches_full_scan_for_rounding_boundaries_and_missing_values(
    spark, tmp_path, small_tasks
):
    quotes_df = create_df(spark, "daily_quotes", awkward.tables()["daily_quotes"])
    store = QuoteStore(spark, str(tmp_path))
    screens = [
        Screen(),
        Screen([Bound("per", 20, 20)], keyword="firm"),
        Screen([Bound("foreign_ratio", 5, 5), Bound("pbr")]),
        Screen([Bound("per", low=1e21), Bound("price", high=math.inf)]),
        Screen([Bound("operating_profit", -5, 0)]),
        Screen([Bound("per", 3, 2)]),
    ]
    store.write(quotes_df, screens)
    for screen in screens:
        for as_displayed in (True, False):
            expected = collect_tuples(
                filter_by_screen(quotes_df, screen, as_displayed), "quote_id"
            )
            assert (
                collect_tuples(store.screen(screen, as_displayed), "quote_id")
                == expected
            )


@pytest.mark.usefixtures("side_by_side")
def test_write_overwrites_store_even_with_empty_input(spark, tmp_path):
    store = QuoteStore(spark, str(tmp_path))
    assert not store.exists()
    for codes in (["A", "B"], ["C"], []):
        store.write(
            create_df(
                spark, "daily_quotes", [make_quote(code, per=None) for code in codes]
            )
        )
        assert (
            collect_tuples(store.quotes(), "code")
            == collect_tuples(store.screen(Screen()), "code")
            == list(zip(codes))
        )


@pytest.mark.usefixtures("side_by_side")
def test_incremental_load_preserves_existing_files_and_supports_pruning(
    spark, tmp_path
):
    def make_quotes(prefix, n_quotes):
        return create_df(
            spark,
            "daily_quotes",
            [make_quote(f"{prefix}{n}", per=float(n % 50)) for n in range(n_quotes)],
        )

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "quote_store").rglob("*.parquet")
        }

    store = QuoteStore(spark, str(tmp_path))
    low_per_screen = Screen([Bound("per", high=4)])
    store.write(make_quotes("A", 1000), [low_per_screen])
    mtimes_before = get_file_mtimes()
    store.add(make_quotes("B", 1000), "large")
    store.add(make_quotes("C", 20), "small")
    assert mtimes_before.items() < get_file_mtimes().items()
    n_blocks = dict(collect_tuples(store.blocks().groupBy("load").count()))
    assert n_blocks["small"] == 1 and n_blocks["large"] >= 30
    assert collect_tuples(store.quotes().select("block_no").distinct()) == [
        (n + 1,) for n in range(sum(n_blocks.values()))
    ]
    matches_df = store.screen(low_per_screen)
    assert (
        matches_df.count() == 205
        and sum("/large/" in path for path in matches_df.inputFiles()) <= 5
    )

    store.write(store.quotes(), [low_per_screen])
    assert collect_tuples(store.blocks().groupBy("load").sum("n_rows")) == [
        ("initial", 2020)
    ]


@pytest.mark.usefixtures("side_by_side")
def test_repeated_or_failed_load_causes_no_duplicates_or_data_loss(spark, tmp_path):
    store = QuoteStore(spark, str(tmp_path))
    initial_df = create_df(spark, "daily_quotes", [make_quote("A")])
    with pytest.raises(FileNotFoundError):
        store.add(initial_df, "2024-05-07")
    store.write(initial_df)
    with pytest.raises(ValueError, match="cannot name"):
        store.add(initial_df, "../elsewhere")
    for code in ("B", "C"):
        cli.main(
            [
                "add-quotes",
                save_tables(tmp_path / code, daily_quotes=[make_quote(code)]),
                str(tmp_path),
                "2024-05-07",
            ]
        )
    with patch.object(store, "_scan", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        store.add(initial_df, "2024-05-07")
    assert (
        collect_tuples(store.quotes(), "code")
        == collect_tuples(store.screen(Screen()), "code")
        == [("A",), ("C",)]
    )
