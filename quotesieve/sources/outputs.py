"""Batch job output writers. A job modifies only its own named subdirectories of the output directory.

A rerun writes to a staging directory, which is swapped with the previous output only on success. Nothing is
deleted: replaced output is kept in ``<output_dir>/_replaced`` for recovery or cleanup by a retention policy.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from quotesieve.sources import filesystem


class CountedResult(NamedTuple):
    """The saved ``rows`` that passed a filter, with the matched and total row counts."""

    rows: DataFrame
    matched: int
    total: int


@contextmanager
def replacing(
    spark: SparkSession, output_dir: str, name: str, only: Collection[str] | None = None
) -> Iterator[str]:
    """Yield an unused write path that replaces ``<output_dir>/<name>``, or ``only`` the given subpaths, on success."""
    if not filesystem.exists(spark, f"{output_dir}/{name}"):
        yield f"{output_dir}/{name}"
        return
    attempt_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    yield f"{output_dir}/_drafts/{attempt_id}/{name}"
    for subpath in [name] if only is None else [f"{name}/{folder}" for folder in only]:
        live_path = f"{output_dir}/{subpath}"
        staging_path, backup_path = (
            f"{output_dir}/{area}/{attempt_id}/{subpath}"
            for area in ("_drafts", "_replaced")
        )
        for source, target in ((live_path, backup_path), (staging_path, live_path)):
            if filesystem.exists(spark, source):
                filesystem.move(spark, source, target)


def save_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``<output_dir>/<name>``, replacing any existing table, and read it back."""
    with replacing(df.sparkSession, output_dir, name) as path:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/{name}")


def save_with_counts(df: DataFrame, output_dir: str, name: str) -> CountedResult:
    """Save the rows where ``passes`` is true with :func:`save_table`, observing row counts during the write.

    Counts come from the write tasks, and Spark accepts only one attempt per task, so retries do not double-count.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, count_if("passes").alias("matched"), count("*").alias("total")
    )
    return CountedResult(
        save_table(observed_df.filter("passes").drop("passes"), output_dir, name),
        **observation.get,
    )


def save_daily_partitions(
    df: DataFrame, output_dir: str, name: str, days: Collection[date] | None = None
) -> DataFrame:
    """Save ``df`` partitioned by ``snapshot_date``. With ``days``, overwrite only those, even if they have no new rows.

    Rebalancing writes a small partition as one file and spreads a large one across many tasks.
    """
    only = None if days is None else {f"snapshot_date={day}" for day in days}
    with replacing(df.sparkSession, output_dir, name, only) as path:
        df.hint("rebalance", "snapshot_date").write.partitionBy(
            "snapshot_date"
        ).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(f"{output_dir}/{name}")
        .select(*df.columns)
    )
