"""Incremental snapshot tables: the history of all runs and the current snapshot per collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, desc, expr, lit

from quotesieve.operators.relational import first_per_key
from quotesieve.operators.snapshot import SNAPSHOT_TYPES, snapshot_of_runs
from quotesieve.session import materialized
from quotesieve.sources import filesystem
from quotesieve.sources.keyed_table import KeyedTable
from quotesieve.sources.stored_table import StoredTable, partition_by_week
from quotesieve.sources.tables import SCHEMAS

_SNAPSHOT_SCHEMA = ", ".join(
    [
        SCHEMAS["crawl_runs"],
        *(f"{name} {dtype}" for name, dtype in SNAPSHOT_TYPES.items()),
    ]
)


class SnapshotHistory:
    """Snapshots of all loaded runs, partitioned by the week in which the run started.

    A run is marked finished only after its rows are written. If a load fails between those two steps, the next
    load rebuilds the run and overwrites its existing rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._attempts_folder = f"{folder}/attempts"
        self.snapshots = StoredTable(
            spark,
            f"{folder}/snapshots",
            _SNAPSHOT_SCHEMA,
            partition_by_week("started_at"),
        )
        self.finished_runs = StoredTable(
            spark, f"{folder}/finished_runs", "run_id bigint, attempt int", "attempt"
        )

    def load(
        self,
        runs: DataFrame,
        pages: DataFrame,
        files: DataFrame,
        weeks_per_commit: int = 8,
    ) -> None:
        """Load the unfinished runs under the next attempt number.

        Weeks are committed in batches, oldest first, so a failure loses at most one batch of work.
        """
        attempt = len(filesystem.list_names(self._spark, self._attempts_folder)) + 1
        filesystem.create_text(self._spark, f"{self._attempts_folder}/{attempt}", "")

        pending_runs = materialized(
            runs.join(self.finished_runs.read(), "run_id", "left_anti")
        )
        pending_weeks = sorted(self.snapshots.parts_of(pending_runs), key=int)
        for offset in range(0, len(pending_weeks), weeks_per_commit):
            weeks = pending_weeks[offset : offset + weeks_per_commit]
            batch_runs = self.snapshots.falling_into(pending_runs, weeks)
            unchanged_rows = self.snapshots.read(weeks).join(
                batch_runs, "run_id", "left_anti"
            )
            self.snapshots.replace(
                unchanged_rows.unionByName(snapshot_of_runs(batch_runs, pages, files)),
                weeks,
            )
            self.finished_runs.append(batch_runs.withColumn("attempt", lit(attempt)))

    def run_totals(self) -> DataFrame:
        """Return one row per finished run, with the attempt that finished it and aggregates of its stored rows."""
        snapshots = self.snapshots.read()
        totals = snapshots.groupBy("run_id").agg(
            count("*").alias("n_rows"),
            count_distinct("code").alias("n_codes"),
            count_if("flow_missing").alias("n_flow_missing"),
            count("treasury_ratio").alias("n_treasury"),
            F.sum("market_cap").alias("total_market_cap"),
        )
        return self.finished_runs.read().join(totals, "run_id", "left").fillna(0)


class CurrentSnapshots:
    """The latest non-empty snapshot per collector. A refresh writes only the snapshots that it replaces."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.snapshots = KeyedTable(
            spark, f"{folder}/current_snapshots", _SNAPSHOT_SCHEMA, ["collector"]
        )

    def refresh(self, runs: DataFrame, pages: DataFrame, files: DataFrame) -> None:
        """Apply a batch of runs in one commit. A newer run replaces all of its collector's rows."""
        candidates = _build_candidate_snapshots(runs, pages, files)
        stored_runs = _get_distinct_runs(
            self.snapshots.read(only=runs.select("collector"))
        )
        latest_runs = _get_latest_runs(
            stored_runs.union(_get_distinct_runs(candidates))
        )
        new_runs = latest_runs.join(stored_runs, "run_id", "left_anti")
        self.snapshots.update(candidates.join(new_runs, "run_id", "left_semi"))


def _build_candidate_snapshots(
    runs: DataFrame, pages: DataFrame, files: DataFrame
) -> DataFrame:
    """Build snapshots for each collector's latest run, falling back to its earlier runs only if that one is empty."""
    latest_runs = materialized(_get_latest_runs(runs))
    snapshots = materialized(
        snapshot_of_runs(
            materialized(runs.join(latest_runs, "run_id", "left_semi")), pages, files
        )
    )

    fallback_collectors = latest_runs.join(
        _get_distinct_runs(snapshots), "run_id", "left_anti"
    ).selectExpr("collector as _unserved")
    fallback_runs = runs.join(
        fallback_collectors, expr("collector <=> _unserved"), "left_semi"
    )
    earlier_runs = materialized(
        runs.join(
            fallback_runs.join(latest_runs, "run_id", "left_anti"),
            "run_id",
            "left_semi",
        )
    )
    if earlier_runs.isEmpty():
        return snapshots
    return snapshots.unionByName(
        materialized(snapshot_of_runs(earlier_runs, pages, files))
    )


def _get_latest_runs(runs: DataFrame) -> DataFrame:
    return first_per_key(runs, ["collector"], [desc("started_at"), desc("run_id")])


def _get_distinct_runs(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("run_id", "collector", "started_at").distinct()
