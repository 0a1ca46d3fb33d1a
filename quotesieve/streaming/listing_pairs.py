"""Streaming interval join of fundamental and valuation rows."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotesieve.columns import FUNDAMENTALS, VALUATIONS
from quotesieve.operators.listings import drop_blank_rows
from quotesieve.operators.measures import parse_measures
from quotesieve.operators.relational import union_by_name
from quotesieve.operators.skew import join_in_blocks, get_max_group_size
from quotesieve.session import materialized
from quotesieve.sources.stored_table import (
    StoredTable,
    partition_by_week,
    hour_no,
    prefilter_by_values,
)
from quotesieve.streaming.job import StreamingJob

_JOIN_KEYS = ["snapshot_date", "code", "name"]
_MEASURES = {FUNDAMENTALS: ["price", "net_income"], VALUATIONS: ["market_cap", "per"]}
_FIELDS = "snapshot_date date, code string, name string, price double, net_income double, market_cap double, per double"
_ROW_SCHEMA = f"field_group int, row_id bigint, fetched_at timestamp_ntz, hour_no bigint, {_FIELDS}"
_PAIR_SCHEMA = f"fundamental_id bigint, valuation_id bigint, {_FIELDS}"


class ListingPairs(StreamingJob):
    """Records each pair of fundamental and valuation rows for a security fetched within ``reach`` of each other.

    A stream-stream join would need unbounded state to match arbitrarily late rows. Instead, previously seen rows
    are stored partitioned by snapshot week and sorted by fetch hour, and each micro-batch reads only the hours
    within its join window.
    """

    inputs = {"fundamental_rows": "row_id", "valuation_rows": "row_id"}

    def __init__(
        self, spark: SparkSession, folder: str, reach: timedelta = timedelta(minutes=60)
    ) -> None:
        super().__init__(spark, folder)
        self._reach = reach // timedelta(microseconds=1)
        self._reach_hours = math.ceil(reach / timedelta(hours=1))
        self._seen = StoredTable(
            spark,
            f"{folder}/seen_rows",
            _ROW_SCHEMA,
            partition_by_week("snapshot_date"),
            ["hour_no"],
        )
        self.table = StoredTable(
            spark, f"{folder}/pairs", _PAIR_SCHEMA, partition_by_week("snapshot_date")
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return union_by_name(
            parse_measures(drop_blank_rows(stream_df), measures).select(
                lit(field_group).alias("field_group"),
                "row_id",
                "fetched_at",
                *_JOIN_KEYS,
                *measures,
            )
            for stream_df, (field_group, measures) in zip(streams, _MEASURES.items())
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialized(
            batch_df.distinct().withColumn("hour_no", hour_no("fetched_at"))
        )
        hours_expr = f"explode(sequence(hour_no - {self._reach_hours}, hour_no + {self._reach_hours})) as hour_no"
        seen_df = prefilter_by_values(
            self._seen.read(self._seen.parts_of(incoming_df)),
            incoming_df.selectExpr(hours_expr),
        )
        new_df = materialized(
            incoming_df.join(seen_df, ["field_group", "row_id"], "left_anti")
        )
        combined_df = new_df.unionByName(seen_df)
        max_group_size = get_max_group_size(combined_df, _JOIN_KEYS)
        # Commit the pairs first. Otherwise, a retry after a crash between the commits would skip these rows as seen.
        self.table.append(
            self._pairs(new_df, combined_df, max_group_size).union(
                self._pairs(seen_df, new_df, max_group_size)
            ),
            batch_id,
        )
        self._seen.append(new_df, batch_id)

    def _pairs(
        self,
        fundamental_source_df: DataFrame,
        valuation_source_df: DataFrame,
        max_group_size: int,
    ) -> DataFrame:
        """Join on time buckets of width ``reach``, comparing each row only with its own and adjacent buckets."""

        def prepare_join_side(
            df: DataFrame, field_group: int, prefix: str, bucket_radius: int
        ) -> DataFrame:
            micros_expr = (
                "timestampdiff(microsecond, timestamp_ntz '0001-01-01', fetched_at)"
            )
            bucket_expr = f"{micros_expr} div {self._reach + 1}"
            return df.filter(f"field_group = {field_group}").selectExpr(
                f"row_id as {prefix}_id",
                *_JOIN_KEYS,
                *_MEASURES[field_group],
                f"{micros_expr} as {prefix}_time",
                f"explode(sequence({bucket_expr} - {bucket_radius}, {bucket_expr} + {bucket_radius})) as slot",
            )

        fundamentals_df = prepare_join_side(
            fundamental_source_df, FUNDAMENTALS, "fundamental", bucket_radius=1
        )
        valuations_df = prepare_join_side(
            valuation_source_df, VALUATIONS, "valuation", bucket_radius=0
        )
        candidates_df = join_in_blocks(
            fundamentals_df, valuations_df, [*_JOIN_KEYS, "slot"], max_group_size
        )
        return candidates_df.filter(
            f"abs(fundamental_time - valuation_time) <= {self._reach}"
        )
