"""Tests for stored tables and their incremental jobs: late batches, replayed batches and crash recovery."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from quotesieve.incremental.flow_history import FlowHistory
from quotesieve.incremental.security_master import SecurityMaster
from quotesieve.incremental.snapshots import CurrentSnapshots, SnapshotHistory
from quotesieve.operators.relational import first_per_key
from quotesieve.sources.keyed_table import MOST_SEGMENTS, KeyedTable
from quotesieve.sources.stored_table import StoredTable, find_compaction_range
from quotesieve.streaming.quotes import LatestQuotes, ScreenAlerts
from tests.support.builders import (
    make_codes,
    nth_day,
    flow_cells,
    flow_row,
    listing_html,
    listing_page,
    make_quote,
    run,
)
from tests.support.crashes import SimulatedCrash, crash_on_commit
from tests.support.tables import create_df, collect_tuples

SCHEMA = "key int, value int"


def greatest_value(rows):
    return first_per_key(rows, ["key"], [desc("value")])


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, part="key div 10")
    stored_table.append(
        create_df(spark, SCHEMA, [(1, 1), (2, 1), (-11, 1)]), batch_id=0
    )
    return stored_table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(["-1"]).inputFiles()
    old_files = table.read(["0"]).inputFiles()
    table.upsert(create_df(spark, SCHEMA, [(1, 2), (3, 2)]), greatest_value)
    assert collect_tuples(table.read()) == [(-11, 1), (1, 2), (2, 1), (3, 2)]
    assert table.read(["-1"]).inputFiles() == unaffected_files
    (superseded,) = table.superseded_folders()
    assert all(superseded in path for path in old_files)


def test_replayed_batch_is_ignored(spark, table):
    for batch_id in (0, 1, 1):
        table.append(create_df(spark, SCHEMA, [(1, 5 + batch_id)]), batch_id)
    assert collect_tuples(table.read()) == [(-11, 1), (1, 1), (1, 6), (2, 1)]


def test_repeated_appends_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("quotesieve.sources.stored_table.MOST_FOLDERS_PER_PART", 2)
    for key in (3, 4, 5):
        table.append(create_df(spark, SCHEMA, [(key, 1)]))
    assert collect_tuples(table.read(["0"])) == [(key, 1) for key in range(1, 6)]
    assert len(table.read(["0"]).inputFiles()) == 2


def test_replace_with_no_rows_clears_partition(spark, table):
    table.replace(create_df(spark, SCHEMA, []), parts=["0"])
    assert collect_tuples(table.read()) == [(-11, 1)]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(20).selectExpr(
        "int(id) as key", "if(id < 19, 7, raise_error('lost')) as value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, parts=["0"])
    assert collect_tuples(table.read()) == [(-11, 1), (1, 1), (2, 1)]


def test_mismatched_partition_expression_is_rejected(spark, table, tmp_path):
    with pytest.raises(ValueError, match="divided by"):
        StoredTable(spark, str(tmp_path), SCHEMA, part="key div 2").read()


def count_rows_on_disk(folder):
    return sum(
        pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    ("job_type", "name"), [(LatestQuotes, "latest_quotes"), (ScreenAlerts, "states")]
)
@pytest.mark.usefixtures("side_by_side")
def test_small_batch_does_not_rewrite_existing_rows(spark, tmp_path, job_type, name):
    job = job_type(spark, str(tmp_path))
    for batch_id, n_codes in enumerate([2000, 20]):
        quotes = create_df(
            spark,
            "daily_quotes",
            [make_quote(code, batch_id) for code in make_codes(0, n_codes)],
        )
        job.apply(job.prepare(quotes), batch_id)
    assert count_rows_on_disk(tmp_path / name) == 2000 + 20


def test_compaction_limits_file_count_skips_large_segment_and_preserves_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quotesieve.sources.keyed_table.MOST_SEGMENTS", 3)
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.update(create_df(spark, SCHEMA, [(key, 0) for key in range(5000)]))
    (large_file,) = keyed_table.read().inputFiles()
    keyed_table.update(
        create_df(spark, SCHEMA, []), cleared=create_df(spark, "key int", [(0,)])
    )
    for value in (1, 2, 3):
        keyed_table.update(
            create_df(spark, SCHEMA, [(1, value), (1, -value), (1 + value, value)])
        )
        assert len(keyed_table.read().inputFiles()) <= 3
    assert large_file in keyed_table.read().inputFiles()
    assert keyed_table.superseded_folders()
    subset_df = keyed_table.read(
        only=create_df(spark, "key int", [(key,) for key in range(6)])
    )
    assert collect_tuples(subset_df) == [
        (1, -3),
        (1, 3),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 0),
    ]


@pytest.mark.parametrize(
    "loads",
    [[10**9] * 16, [10**9 - n for n in range(16)], [3 ** (30 - n) for n in range(16)]],
)
def test_small_batches_after_large_loads_have_bounded_write_amplification(loads):
    sizes, n_rewritten = list(loads), 0
    for _ in range(1000):
        sizes.append(20)
        if len(sizes) > MOST_SEGMENTS and (
            merged_sizes := sizes[(compaction_range := find_compaction_range(sizes))]
        ):
            sizes[compaction_range], n_rewritten = [
                sum(merged_sizes)
            ], n_rewritten + sum(merged_sizes)
        assert len(sizes) <= MOST_SEGMENTS + 10
    assert n_rewritten <= sum(loads) + 1000 * 20 * 15


def test_compacting_middle_segments_preserves_order(spark, tmp_path, monkeypatch):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.update(spark.range(200_000).selectExpr("int(id) as key", "0 as value"))
    keyed_table.update(
        create_df(spark, SCHEMA, [(1, 1), (2, 1)]),
        cleared=create_df(spark, "key int", [(0,)]),
    )
    keyed_table.update(create_df(spark, SCHEMA, [(2, 2), (3, 2)]))
    files_before = set(keyed_table.read().inputFiles())
    monkeypatch.setattr("quotesieve.sources.keyed_table.MOST_SEGMENTS", 3)
    keyed_table.update(
        spark.range(3, 10_000).selectExpr("int(id) as key", "3 as value")
    )
    assert len(files_before - set(keyed_table.read().inputFiles())) == 2
    assert collect_tuples(keyed_table.read().filter("key < 5")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]


def test_appends_compact_only_small_folders_in_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quotesieve.sources.stored_table.MOST_FOLDERS_PER_PART", 3)
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, part="0")
    stored_table.append(spark.range(50_000).selectExpr("int(id) as key", "0 as value"))
    (large_file,) = stored_table.read().inputFiles()
    for value in range(1, 5):
        stored_table.append(create_df(spark, SCHEMA, [(-1, value)]))
    assert (
        large_file in stored_table.read().inputFiles()
        and len(stored_table.read().inputFiles()) <= 3
    )
    assert collect_tuples(stored_table.read().filter("key < 1")) == [
        (-1, 1),
        (-1, 2),
        (-1, 3),
        (-1, 4),
        (0, 0),
    ]


def test_compaction_keeps_rows_selected_by_combine_function(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quotesieve.sources.keyed_table.MOST_SEGMENTS", 2)
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], greatest_value)
    for batch_id, value in [(0, 5), (1, 7), (1, 9), (2, 6)]:
        keyed_table.update(create_df(spark, SCHEMA, [(1, value), (value, 0)]), batch_id)
    assert collect_tuples(keyed_table.read()) == [(1, 7), (5, 0), (6, 0), (7, 0)]
    assert len(keyed_table.read().inputFiles()) == 1


@pytest.mark.usefixtures("side_by_side")
def test_backfill_replaces_partially_written_run(spark, tmp_path):
    runs = create_df(spark, "crawl_runs", [run(1), run(2, hour=24 * 7)])
    pages = create_df(
        spark,
        "crawl_pages",
        [listing_page(listing_html(["A", "B"]), run_id=run_id) for run_id in (1, 7)],
    )
    files = create_df(spark, "treasury_files", [])
    history = SnapshotHistory(spark, str(tmp_path))
    with crash_on_commit(tmp_path / "finished_runs"), pytest.raises(SimulatedCrash):
        history.load(runs, pages, files)
    assert (history.snapshots.read().count(), history.finished_runs.read().count()) == (
        2,
        0,
    )

    for _ in range(2):
        SnapshotHistory(spark, str(tmp_path)).load(
            runs, pages, files, weeks_per_commit=1
        )
        assert collect_tuples(history.run_totals(), "run_id", "attempt", "n_rows") == [
            (1, 2, 2),
            (2, 2, 0),
        ]


@pytest.mark.usefixtures("side_by_side")
def test_only_newer_non_empty_run_replaces_current_snapshot(spark, tmp_path):
    run_codes = {1: ["A", "B"], 2: ["late"], 4: ["B", "C"]}
    pages = create_df(
        spark,
        "crawl_pages",
        [listing_page(listing_html(run_codes[key]), run_id=key) for key in run_codes],
    )
    current = CurrentSnapshots(spark, str(tmp_path))

    def refresh(*runs):
        current.refresh(
            create_df(spark, "crawl_runs", runs),
            pages,
            create_df(spark, "treasury_files", []),
        )

    refresh(run(1, hour=5))
    refresh(run(1, hour=5), run(2, hour=1), run(3, hour=9))
    with crash_on_commit(tmp_path / "current_snapshots"), pytest.raises(SimulatedCrash):
        refresh(run(4, hour=6))
    assert collect_tuples(current.snapshots.read(), "run_id", "code") == [
        (1, "A"),
        (1, "B"),
    ]

    refresh(run(4, hour=6))
    assert collect_tuples(current.snapshots.read(), "run_id", "code") == [
        (4, "B"),
        (4, "C"),
    ]


@pytest.mark.usefixtures("side_by_side")
def test_flow_history_handles_out_of_order_and_duplicate_batches(spark, tmp_path):
    older_batch = [
        flow_row("A", flow_cells(text, inst="1"))
        for text in ("2023.12.31", "2024.01.01", "2024.02.30")
    ]
    newer_batch = [
        flow_row("A", flow_cells("2024.01.01", inst=""), snapshot_date=nth_day(7))
    ]
    history = FlowHistory(spark, str(tmp_path))
    for batch in (newer_batch, older_batch, older_batch):
        history.merge(create_df(spark, "flow_rows", batch))
    assert collect_tuples(history.days.read(), "trade_date", "inst_net") == [
        (nth_day(-1), 1),
        (nth_day(0), None),
    ]
    assert collect_tuples(history.quarantine.read(), "date_text") == [("2024.02.30",)]


@pytest.mark.usefixtures("side_by_side")
def test_late_quotes_split_and_merge_name_versions(spark, tmp_path):
    names = {"split": "aaa", "joined": "aba", "untouched": "ab"}
    initial = [
        make_quote(code, day_no, name=name)
        for code, days in names.items()
        for day_no, name in enumerate(days)
    ]
    late = [make_quote("split", 1, name="b"), make_quote("joined", 1, name="a")]
    master = SecurityMaster(spark, str(tmp_path))
    for batch in (initial, late):
        master.merge(create_df(spark, "daily_quotes", batch))
    assert collect_tuples(
        master.versions.read(), "code", "version_no", "name", "valid_to", "n_days"
    ) == [
        ("joined", 1, "a", None, 3),
        ("split", 1, "a", nth_day(1), 1),
        ("split", 2, "b", nth_day(2), 1),
        ("split", 3, "a", None, 1),
        ("untouched", 1, "a", nth_day(1), 1),
        ("untouched", 2, "b", None, 1),
    ]
