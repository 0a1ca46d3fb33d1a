"""Streaming ingestion of treasury CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from quotesieve.columns import TREASURY_HEADERS
from quotesieve.operators.treasury import decode_treasury_files, parse_treasury_lines
from quotesieve.session import materialized
from quotesieve.sources import encoded_csv, filesystem
from quotesieve.sources.keyed_table import KeyedTable
from quotesieve.sources.split_csv import SPLIT_BYTES
from quotesieve.sources.tables import read_table
from quotesieve.streaming.job import StreamingJob

_HOLDING_SCHEMA = (
    "code string, line_no int, run_id bigint, started_at timestamp_ntz, treasury_shares double, "
    "issued_shares double, treasury_ratio double, file_name string"
)


class TreasuryIngest(StreamingJob):
    """Maintains the latest treasury lines per security as files arrive in ``<inbox>/run_id=<id>/*.csv``.

    Each code's lines come from the latest run that contains it; within a run, the last file by name takes precedence.
    Runs are reloaded from ``data_dir`` for every batch. Misplaced files, unreadable files and files from unknown runs
    are skipped and logged in ``set_aside``. Files larger than ``split_bytes`` are split across tasks and never fully
    loaded into memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_dir: str,
        split_bytes: int = SPLIT_BYTES,
    ) -> None:
        super().__init__(spark, folder)
        self._data_dir = data_dir
        self._split_bytes = split_bytes
        self.table = KeyedTable(
            spark,
            f"{folder}/holdings",
            _HOLDING_SCHEMA,
            ["code"],
            _filter_to_latest_files,
        )
        rejected_schema = "run_id bigint, file_name string, problem string"
        self.set_aside = KeyedTable(
            spark, f"{folder}/set_aside", rejected_schema, ["file_name"]
        )

    def sources(self, inbox: str, options: Mapping[str, int]) -> list[DataFrame]:
        # Spark's file source skips zero-byte files, so check for them each time the job starts.
        scanned = encoded_csv.scan_files(self.spark, inbox)
        non_empty = scanned.select("path").hint("merge")
        empty = encoded_csv.with_run_in_path(
            filesystem.list_scanned_files(scanned).join(non_empty, "path", "left_anti")
        )
        unlogged = materialized(
            empty.join(self.set_aside.read(), "file_name", "left_anti")
        )
        if not unlogged.isEmpty():
            self.set_aside.update(unlogged.fillna({"problem": "empty"}))
        return [encoded_csv.stream_files(self.spark, inbox, **options)]

    def prepare(self, files: DataFrame) -> DataFrame:
        is_small = col("length") <= self._split_bytes
        incoming = files.filter(is_small).unionByName(
            files.filter(~is_small).drop("content"), allowMissingColumns=True
        )
        return encoded_csv.with_run_in_path(incoming).withColumnRenamed(
            "content", "file_bytes"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        runs = read_table(self.spark, self._data_dir, "crawl_runs").select(
            "run_id", "started_at"
        )
        decoded = materialized(self._decoded(batch).join(runs, "run_id", "left"))
        unknown_run_error = when(
            expr("line_no = 0 and started_at is null"), "unknown_run"
        )
        flagged = decoded.withColumn("problem", coalesce("problem", unknown_run_error))
        self.set_aside.update(encoded_csv.unreadable_files(flagged), batch_id)
        lines = parse_treasury_lines(
            decoded.filter(
                "line_no > 0 and started_at is not null and code is not null"
            )
        )
        self.table.update(lines, batch_id)

    def _decoded(self, files: DataFrame) -> DataFrame:
        needs_split = isnull("problem") & (col("length") > self._split_bytes)
        unsplit_lines = decode_treasury_files(files.filter(~needs_split))
        large_files = files.filter(needs_split).select("file_name", "length")
        if large_files.isEmpty():
            return unsplit_lines
        split_lines = encoded_csv.decode_in_splits(
            materialized(large_files), TREASURY_HEADERS, self._split_bytes
        )
        return unsplit_lines.unionByName(
            split_lines.withColumn("run_id", encoded_csv.run_in_path("file_name"))
        )


def _filter_to_latest_files(lines: DataFrame) -> DataFrame:
    keyed_lines = lines.withColumn("file", struct("started_at", "run_id", "file_name"))
    latest_files = keyed_lines.groupBy("code").agg(F.max("file").alias("file"))
    # Force a sort-merge join: stored file names compress so well that Spark would underestimate and broadcast this side.
    return keyed_lines.join(
        latest_files.hint("merge"), ["code", "file"], "left_semi"
    ).drop("file")
