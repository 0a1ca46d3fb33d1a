"""Base class for streaming jobs, with support for replaying archived data."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotesieve.operators.relational import split_by_range
from quotesieve.sources.keyed_table import KeyedTable
from quotesieve.sources.stored_table import StoredTable
from quotesieve.sources.tables import SCHEMAS


class StreamingJob(ABC):
    """A job that streams from ``<inbox>/<input table>/`` into stored tables under ``folder``.

    The checkpoint is also kept under ``folder``, so a new instance with the same directory resumes where the
    previous one stopped. Spark may redeliver a batch after a crash; the stored tables skip committed batches.
    """

    # Maps each input table to the column that defines its ingestion order.
    inputs: ClassVar[Mapping[str, str]]

    table: StoredTable | KeyedTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def sources(self, inbox: str, options: Mapping[str, int]) -> list[DataFrame]:
        """Return one streaming DataFrame per input table, read with the given options."""
        return [
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(f"{inbox}/{name}")
            for name in self.inputs
        ]

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one stream per input table."""
        return streams[0]

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of :meth:`prepare`'s output to the stored tables."""

    def start(
        self,
        inbox: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``) or with ``availableNow`` if omitted."""
        options = (
            {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
        )
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = self.prepare(*self.sources(inbox, options)).writeStream.foreachBatch(
            self.apply
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def replay(self, archive: Mapping[str, DataFrame], n_chunks: int = 3) -> DataFrame:
        """Replay archived input tables in ingestion order and return the job's output table.

        Rows are written unchanged, in chunks, to an inbox under the job's directory. The query stops after
        each chunk and resumes from its checkpoint for the next.
        """
        inbox = f"{self.folder}/inbox"
        chunks_by_input = [
            split_by_range(archive[name], order_col, n_chunks)
            for name, order_col in self.inputs.items()
        ]
        for chunks in zip(*chunks_by_input):
            for name, chunk_df in zip(self.inputs, chunks):
                chunk_df.write.mode("append").parquet(f"{inbox}/{name}")
            self.start(inbox).awaitTermination()
        return self.table.read()
