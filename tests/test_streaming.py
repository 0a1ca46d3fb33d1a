"""Tests that streaming jobs match their batch results despite out-of-order rows, duplicates and crashes."""

import random
from datetime import timedelta

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotesieve.plans import streams_sql
from quotesieve.streaming.listing_pairs import ListingPairs
from quotesieve.streaming.pages import CrawlHealth, FlowIngest, ListingIngest
from quotesieve.streaming.quotes import LatestQuotes, ScreenAlerts
from quotesieve.streaming.treasury import TreasuryIngest
from tests.support import awkward, plain_crawl
from tests.support.builders import (
    START,
    TREASURY_HEADER,
    make_codes,
    listing_html,
    listing_page,
    listing_row,
    run,
)
from tests.support.crashes import crash_on_commit
from tests.support.sessions import settings
from tests.support.tables import (
    arrow_table,
    assert_same_rows,
    create_df,
    save_tables,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def write_to_inbox(inbox, table_name, rows):
    folder = inbox / table_name
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), folder / "_arriving")
    (folder / "_arriving").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def shuffled(rows):
    return random.Random(8).sample(rows, len(rows))


def shuffled_with_repeats(rows):
    return shuffled(rows + rows[::3])


def sql_reference(sql):
    def run_query(tables):
        connection = duckdb.connect()
        for name, rows in tables.items():
            connection.from_arrow(arrow_table(name, rows)).create(name)
        return connection.sql(sql).to_arrow_table().to_pylist()

    return run_query


@pytest.mark.parametrize(
    ("job_type", "arrival_order", "crashing_table", "batch_result"),
    [
        (
            ListingIngest,
            shuffled_with_repeats,
            "listings",
            plain_crawl.stream_listing_ingest,
        ),
        (
            FlowIngest,
            shuffled_with_repeats,
            "last_flows",
            plain_crawl.stream_flow_ingest,
        ),
        (
            CrawlHealth,
            shuffled_with_repeats,
            "counted_pages",
            sql_reference(streams_sql.CRAWL_HEALTH),
        ),
        (
            ListingPairs,
            shuffled_with_repeats,
            "seen_rows",
            sql_reference(streams_sql.LISTING_PAIRS),
        ),
        (
            LatestQuotes,
            shuffled,
            "latest_quotes",
            sql_reference(streams_sql.LATEST_QUOTES),
        ),
        (ScreenAlerts, list, "states", sql_reference(streams_sql.SCREEN_ALERTS)),
    ],
)
def test_stream_matches_batch_result_after_crash(
    spark, tmp_path, job_type, arrival_order, crashing_table, batch_result
):
    tables = awkward.tables()
    inbox = tmp_path / "inbox"
    job_dir = tmp_path / "job"

    def write_input_chunk(index):
        for name in job_type.inputs:
            rows = arrival_order(tables[name])
            write_to_inbox(
                inbox, name, rows[index * len(rows) // 3 : (index + 1) * len(rows) // 3]
            )

    def run_stream():
        job = job_type(spark, str(job_dir))
        job.start(str(inbox), files_per_batch=1).awaitTermination()
        return job.table.read()

    write_input_chunk(0)
    run_stream()
    write_input_chunk(1)
    with crash_on_commit(job_dir / crashing_table), pytest.raises(
        StreamingQueryException, match="SimulatedCrash"
    ):
        run_stream()
    run_stream()
    write_input_chunk(2)
    expected = list(batch_result(tables))
    assert_same_rows(run_stream().select(*expected[0]), expected)


def test_running_stream_retracts_and_restores_rows(spark, tmp_path):
    inbox = tmp_path / "inbox"
    write_to_inbox(
        inbox,
        "crawl_pages",
        [listing_page(listing_html(make_codes(10 * n, 10)), n) for n in (1, 2)],
    )
    job = ListingIngest(spark, str(tmp_path / "job"))
    query = job.start(str(inbox), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        row_counts = [job.table.read().count()]
        for minute, n_rows in ((1, 0), (2, 10)):
            write_to_inbox(
                inbox,
                "crawl_pages",
                [listing_page(listing_html(make_codes(10, n_rows)), 1, minute=minute)],
            )
            query.processAllAvailable()
            row_counts.append(job.table.read().count())
    finally:
        query.stop()
    assert row_counts == [20, 0, 20]


def test_treasury_files_upsert_by_code_regardless_of_arrival_order(spark, tmp_path):
    data_dir = save_tables(
        tmp_path / "data",
        crawl_runs=[run(1, hour=5), run(2, hour=1), run(3, hour=9), run(4)],
    )

    def write_csv(name, lines, encoding="cp949"):
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            f"{TREASURY_HEADER}\n{lines}".encode(encoding) if lines else b""
        )

    def run_stream():
        job = TreasuryIngest(spark, str(tmp_path / "job"), data_dir)
        job.start(str(tmp_path / "inbox")).awaitTermination()
        return job

    write_csv("run_id=1/a.csv", "1,1,100\n1,2,100\n2,3,100\n,4,100\n")
    write_csv("stray.csv", "1,9,100\n")
    write_csv("run_id=4/empty.csv", "")
    run_stream()
    write_csv("run_id=2/late.csv", "2,5,100\n3,6,100\n3,6,100\n", "utf-8-sig")
    write_csv("run_id=3/newer.csv", "000001,7,0\n", "utf-8")
    write_csv("run_id=4/wide.csv", "1,9,100\n", "utf-16")
    write_csv("run_id=8/unregistered.csv", "1,9,100\n")
    with crash_on_commit(tmp_path / "job" / "holdings"), pytest.raises(
        StreamingQueryException, match="SimulatedCrash"
    ):
        run_stream()
    job = run_stream()
    expected_holdings = [
        ("000001", 1, 3, 0),
        ("000002", 3, 1, 3),
        ("000003", 2, 2, 6),
        ("000003", 3, 2, 6),
    ]
    assert (
        collect_tuples(job.table.read(), "code", "line_no", "run_id", "treasury_ratio")
        == expected_holdings
    )
    expected_problems = [
        (None, "no_run"),
        (4, "empty"),
        (4, "undecodable"),
        (8, "unknown_run"),
    ]
    assert (
        collect_tuples(job.set_aside.read(), "run_id", "problem") == expected_problems
    )


def test_large_treasury_files_are_streamed_in_splits_and_never_loaded_whole(
    spark, tmp_path
):
    lines = "".join(f'{n},{n},1000,"똠,\r\n""{n}"\r\n' for n in range(1, 201))
    large_csv = f"{TREASURY_HEADER},비고\r\n{lines}".encode("cp949")
    # Simulate corruption by appending an invalid byte to one file.
    files = {
        "run_id=1/large.csv": large_csv,
        "run_id=3/damaged.csv": large_csv + b"\xff",
        "run_id=3/dump.bin": large_csv,
    }
    for name, content in (
        files | {"run_id=2/small.csv": f"{TREASURY_HEADER}\n1,5,10".encode()}
    ).items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes(content)
    data_dir = save_tables(
        tmp_path / "data", crawl_runs=[run(n, hour=n) for n in (1, 2, 3)]
    )
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        job = TreasuryIngest(spark, str(tmp_path / "job"), data_dir, split_bytes=1000)
        job.start(str(tmp_path / "inbox")).awaitTermination()
    expected_holdings = [
        ("000001", 1, 2, 5),
        *((f"{n:06}", n, 1, n) for n in range(2, 201)),
    ]
    assert (
        collect_tuples(job.table.read(), "code", "line_no", "run_id", "treasury_shares")
        == expected_holdings
    )
    assert collect_tuples(job.set_aside.read(), "run_id", "problem") == [
        (3, "not_csv"),
        (3, "undecodable"),
    ]


def test_last_treasury_file_by_name_takes_precedence_per_code_within_run(
    spark, tmp_path
):
    (tmp_path / "inbox" / "run_id=1").mkdir(parents=True)
    for name, lines in {"a.csv": "1,1,100\n2,2,100", "b.csv": "1,3,100"}.items():
        (tmp_path / "inbox" / "run_id=1" / name).write_text(
            f"{TREASURY_HEADER}\n{lines}", encoding="cp949"
        )
    job = TreasuryIngest(
        spark,
        str(tmp_path / "job"),
        save_tables(tmp_path / "data", crawl_runs=[run(1)]),
    )
    job.start(str(tmp_path / "inbox")).awaitTermination()
    assert collect_tuples(job.table.read(), "code", "treasury_ratio") == [
        ("000001", 3),
        ("000002", 2),
    ]


@pytest.mark.parametrize(
    ("job_type", "memory"),
    [(CrawlHealth, "counted_pages"), (ListingPairs, "seen_rows")],
)
def test_batch_does_not_read_state_from_other_hours(spark, tmp_path, job_type, memory):
    job = job_type(spark, str(tmp_path))

    def apply_batch(hour):
        rows = [
            listing_row("A")
            | listing_page("")
            | {"fetched_at": START + timedelta(hours=hour)}
        ]
        job.apply(
            job.prepare(*(create_df(spark, name, rows) for name in job.inputs)),
            batch_id=hour,
        )

    apply_batch(hour=0)
    # Corrupt everything except the Parquet footer so that reading any row from this hour would fail.
    (state_file,) = (tmp_path / memory).glob("data/*/*/*.parquet")
    content = state_file.read_bytes()
    footer_size = pq.read_metadata(state_file).serialized_size + 8
    state_file.write_bytes(content[-footer_size:].rjust(len(content), b"\xff"))
    state_file.with_name(f".{state_file.name}.crc").unlink()
    apply_batch(hour=3)
    assert job.table.read().count() == 2
