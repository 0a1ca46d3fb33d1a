"""Jobs that replay an archive into the incremental tables, in batches that simulate its arrival."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotesieve.columns import RATIOS
from quotesieve.incremental.flow_history import FlowHistory
from quotesieve.incremental.security_master import SecurityMaster
from quotesieve.incremental.snapshots import CurrentSnapshots, SnapshotHistory
from quotesieve.operators.relational import split_by_range
from quotesieve.plans.inputs import read_pages
from quotesieve.session import new_output_path
from quotesieve.sources.tables import read_optional_table, read_table


def snapshot_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the history table with every run's snapshot, and return the stored totals per run.

    The first half of the archive's time range is loaded first. The second load receives all runs and
    resumes from the persisted state alone, as it would after a crash.
    """
    output_path = output_dir or new_output_path(spark, "history")
    runs = read_table(spark, data_dir, "crawl_runs")
    pages = read_pages(spark, data_dir)
    files = read_optional_table(spark, data_dir, "treasury_files")
    for batch in (runs.filter(_before_midpoint(runs, "started_at")), runs):
        SnapshotHistory(spark, output_path).load(batch, pages, files)
    return SnapshotHistory(spark, output_path).run_totals()


def current_snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Refresh each collector's current snapshot in batches. Late-arriving older runs never overwrite newer data."""
    current = CurrentSnapshots(spark, output_dir or new_output_path(spark, "current"))
    pages = read_pages(spark, data_dir)
    files = read_optional_table(spark, data_dir, "treasury_files")
    for runs in split_by_range(
        read_table(spark, data_dir, "crawl_runs"), "run_id", n_batches
    ):
        current.refresh(runs, pages, files)
    id_cols = ["collector", "code", "match_no", "run_id", "started_at", "name"]
    return current.snapshots.read().select(
        *id_cols, "price", "market_cap", "per", "pbr", "foreign_ratio", *RATIOS
    )


def flow_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each crawl's flow rows into a daily history per security, quarantining rows with invalid dates."""
    history = FlowHistory(spark, output_dir or new_output_path(spark, "flows"))
    history.merge(read_table(spark, data_dir, "flow_rows"))
    return history.days.read().drop("table_pos", "row_pos")


def security_name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the security master from the earlier loads, merge in the later ones, and return its versions."""
    master = SecurityMaster(spark, output_dir or new_output_path(spark, "master"))
    quotes = read_table(spark, data_dir, "daily_quotes")
    is_initial_load = _before_midpoint(quotes, "loaded_at")
    master.merge(quotes.filter(is_initial_load))
    master.merge(quotes.filter(~is_initial_load))
    return master.versions.read()


def _before_midpoint(df: DataFrame, ts_col: str) -> Column:
    """Return a predicate for rows before the midpoint of a ``timestamp_ntz`` column's range."""
    midpoint = df.selectExpr(
        f"string(min({ts_col}) + (max({ts_col}) - min({ts_col})) / 2)"
    ).first()[0]
    return col(ts_col) < lit(midpoint).cast("timestamp_ntz")
