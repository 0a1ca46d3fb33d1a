"""A merge-on-read table with keyed upserts whose cost scales with batch size rather than table size.

Each update appends a *segment* containing only its own rows, and reads resolve the current rows for each key.
Once there are too many segments, adjacent ones of similar size are compacted, so a large segment is rewritten
only when merged with at least half its size in other data.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quotesieve.sources.stored_table import (
    StoredTable,
    find_compaction_range,
    prefilter_by_values,
)
from quotesieve.sources.tables import empty_table

MOST_SEGMENTS = 16


class KeyedTable:
    """A table in ``folder`` with the given DDL ``schema`` and non-null ``keys``.

    Without ``combine``, an update replaces all existing rows with the same keys. Otherwise, ``combine`` merges
    old and new rows; it must give the same result even if some of its input has already been combined.
    Updates are atomic and are skipped if their streaming ``batch_id`` is already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._keys, self._combine = list(keys), combine
        self._no_rows = empty_table(spark, schema)
        self._segments = StoredTable(
            spark, folder, f"{schema}, _is_row boolean, _segment int", "_segment", keys
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally filtered to the keys in ``only``."""
        stored_df = self._segments.read()
        if only is not None:
            stored_df = prefilter_by_values(stored_df, only).join(
                only, only.columns, "left_semi"
            )
        return self._current(stored_df).filter("_is_row").select(*self._no_rows.columns)

    def update(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert rows. Existing rows for the keys in ``cleared`` are deleted even if they have no replacement."""
        df = self._no_rows.union(df.select(*self._no_rows.columns))
        changes_df = (self._combine(df) if self._combine else df).withColumn(
            "_is_row", lit(True)
        )
        if cleared is not None:
            changes_df = changes_df.unionByName(
                cleared.withColumn("_is_row", lit(False)), allowMissingColumns=True
            )
        latest_segment = max(map(int, self._segments.parts()), default=0)
        self._segments.replace(
            changes_df.withColumn("_segment", lit(latest_segment + 1)), (), batch_id
        )
        self._compact()

    def superseded_folders(self) -> list[str]:
        """List data directories superseded by compaction. A retention job may delete them while no writer is active."""
        return self._segments.superseded_folders()

    def _current(self, stored_df: DataFrame) -> DataFrame:
        if self._combine:
            return self._combine(stored_df.select(*self._no_rows.columns)).withColumn(
                "_is_row", lit(True)
            )
        latest_segments_df = stored_df.groupBy(*self._keys).agg(
            F.max("_segment").alias("_segment")
        )
        return stored_df.join(
            latest_segments_df, [*self._keys, "_segment"], "left_semi"
        )

    def _compact(self) -> None:
        segments = self._segments.parts()
        if len(segments) <= MOST_SEGMENTS:
            return
        merge_range = find_compaction_range(
            list(map(self._segments.part_bytes, segments))
        )
        if to_merge := segments[merge_range]:
            # Keep tombstones as long as an older segment may still contain rows for their keys.
            merged_df = self._current(self._segments.read(to_merge)).filter(
                col("_is_row") | lit(merge_range.start > 0)
            )
            self._segments.replace(
                merged_df.withColumn("_segment", lit(int(to_merge[-1]))), to_merge
            )
