"""Test job I/O beyond the returned result: reports, logs, saved tables and optional inputs."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotesieve import cli
from quotesieve.columns import DISPLAY_HEADINGS
from quotesieve.sources.outputs import save_table
from quotesieve.sources.tables import SchemaError, read_checked_table
from quotesieve.streaming.quotes import ScreenAlerts
from tests.support.builders import (
    TREASURY_HEADER,
    listing_html,
    listing_page,
    make_quote,
    run,
    treasury_file,
)
from tests.support.plain_html import tables_in
from tests.support.sessions import settings
from tests.support.tables import save_tables, collect_tuples


def read_document(directory):
    return "".join(
        path.read_text(encoding="utf-8")
        for path in sorted(Path(directory).glob("part-*"))
    )


def column(path, name):
    return sorted(pq.read_table(path)[name].to_pylist())


@pytest.mark.usefixtures("side_by_side")
def test_publish_writes_reports_and_logs_and_overwrites_on_rerun(spark, tmp_path):
    output_dir = tmp_path / "output"

    def publish(run_ids, pages):
        files = [treasury_file(1, b"\xff\xfe")]
        runs = list(map(run, run_ids))
        data_dir = save_tables(
            tmp_path / "data", crawl_runs=runs, crawl_pages=pages, treasury_files=files
        )
        cli.main(["publish", data_dir, str(output_dir)])

    publish(
        [1, 2, 3],
        [listing_page(listing_html(["gone"]), run_id=run_id) for run_id in (1, 2, 3)],
    )
    publish(
        [1, 2],
        [
            listing_page(listing_html(["가", "나"]), 2),
            listing_page(listing_html(["나"], {"시가총액": "5"}), field_group=2),
            listing_page("<p>busy"),
            listing_page(listing_html(["unregistered"]), run_id=9),
        ],
    )

    assert sorted(path.name for path in (output_dir / "reports").glob("run_id=*")) == [
        "run_id=1",
        "run_id=2",
    ]
    full_report, empty_report = (
        read_document(output_dir / "reports" / f"run_id={run_id}") for run_id in (1, 2)
    )
    header, *rows = tables_in(full_report)[0].texts
    assert "2024-01-02 00:30" in full_report
    assert header == list(DISPLAY_HEADINGS.values())
    assert [row[:2] for row in rows] == [["Firm 나", "1,000"], ["Firm 가", "1,000"]]
    assert tables_in(empty_report)[0].texts == [header]
    assert column(output_dir / "page_findings", "page_status") == [
        "no_table",
        "short",
        "short",
    ]
    assert column(output_dir / "unreadable_files", "problem") == ["undecodable"]


def test_save_table_keeps_previous_output_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    save_table(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="lost"):
        save_table(
            spark.range(3).selectExpr("if(id < 2, id, raise_error('lost')) as id"),
            str(tmp_path),
            "numbers",
        )
    assert column(tmp_path / "numbers", "id") == [0, 1]
    assert collect_tuples(save_table(spark.range(1), str(tmp_path), "numbers")) == [
        (0,)
    ]
    assert [column(path, "id") for path in tmp_path.glob("_replaced/*/numbers")] == [
        [0, 1]
    ]


def test_schema_mismatch_raises_schema_error(spark, tmp_path):
    pq.write_table(
        pa.table({"run_id": ["1"], "collector": ["desk"]}),
        tmp_path / "crawl_runs.parquet",
    )
    with pytest.raises(
        SchemaError, match="run_id should be bigint but is string; started_at .* absent"
    ):
        read_checked_table(spark, str(tmp_path), "crawl_runs")


@pytest.mark.usefixtures("side_by_side")
def test_cli_screens_reports_published_with_treasury_csv(spark, tmp_path):
    pages = [listing_page(listing_html(["000001", "000002", "000003"]))]
    data_dir = save_tables(tmp_path / "data", crawl_runs=[run(1)], crawl_pages=pages)
    (tmp_path / "data.csv").write_text(
        f"{TREASURY_HEADER}\n1,5,100\n2,9,100\n", encoding="euc-kr"
    )
    cli.main(
        ["publish", data_dir, str(tmp_path), f"--treasury-file={tmp_path}/data.csv"]
    )

    criteria = [
        "--bound=treasury_ratio=1:",
        "--keyword=FIRM",
        "--sort=treasury_ratio:desc",
    ]
    cli.main(
        ["screen-reports", f"{tmp_path}/reports", *criteria, f"--output-dir={tmp_path}"]
    )
    matches_df = spark.read.parquet(f"{tmp_path}/screen")
    assert collect_tuples(matches_df, "row_no", "code", "treasury_ratio", "total") == [
        (1, "000002", 9, 3),
        (2, "000001", 5, 3),
    ]


@pytest.mark.usefixtures("side_by_side")
def test_cli_stream_processes_all_available_input(spark, tmp_path):
    save_tables(
        tmp_path / "inbox" / "daily_quotes",
        daily_quotes=[make_quote("A"), make_quote("A", 1, per=99.0)],
    )
    cli.main(["stream", "alerts", f"{tmp_path}/inbox", f"{tmp_path}/job"])
    alerts_df = ScreenAlerts(spark, f"{tmp_path}/job").table.read()
    assert collect_tuples(alerts_df, "alert_no", "alert") == [(1, "enter"), (2, "exit")]


def test_cli_lists_jobs(capsys):
    cli.main(["jobs"])
    assert "publish_market_report     Publish each" in capsys.readouterr().out
