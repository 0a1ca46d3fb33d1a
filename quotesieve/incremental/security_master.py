"""Type 2 slowly changing dimension (SCD) tracking each security code's name and market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, lead, struct

from quotesieve.operators.quotes import standing_quotes
from quotesieve.session import materialized
from quotesieve.sources.keyed_table import KeyedTable
from quotesieve.sources.stored_table import partition_by_month

_MONTH_KEYS = ["month", "code"]


class SecurityMaster:
    """Security history with one row in ``versions`` per interval in which a code's name and market were unchanged.

    A late-arriving quote can split a version or merge two, which cannot be determined from the versions alone, so
    each day's effective name and each month's intervals are also stored. A load reads daily rows only for the
    affected months and rebuilds the affected codes' versions from their monthly intervals.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        base_ddl = "month int, code string, name string, market_id int"
        daily_ddl = "snapshot_date date, quote_id bigint"
        monthly_ddl = "valid_from date, n_days bigint"
        self._names = KeyedTable(
            spark,
            f"{folder}/daily_names",
            f"{base_ddl}, {daily_ddl}",
            _MONTH_KEYS,
            standing_quotes,
        )
        self._stretches = KeyedTable(
            spark,
            f"{folder}/monthly_stretches",
            f"{base_ddl}, {monthly_ddl}",
            _MONTH_KEYS,
        )
        self.versions = KeyedTable(
            spark,
            f"{folder}/versions",
            "code string, version_no int, name string, market_id int, valid_from date, valid_to date, n_days bigint",
            ["code"],
        )

    def merge(self, quotes: DataFrame) -> None:
        """Idempotently merge a batch of quotes, including late arrivals and corrections."""
        quotes_with_month = quotes.selectExpr(
            "*", f"{partition_by_month('snapshot_date')} as month"
        )
        affected_keys = materialized(quotes_with_month.select(*_MONTH_KEYS).distinct())
        self._names.update(quotes_with_month)
        daily_names = self._names.read(only=affected_keys).selectExpr(
            "*", "snapshot_date as valid_from", "1 as n_days"
        )
        self._stretches.update(_merge_consecutive_versions(daily_names, _MONTH_KEYS))
        versions = _merge_consecutive_versions(
            self._stretches.read(only=affected_keys.select("code")), ["code"]
        )
        valid_to = lead("valid_from").over(
            Window.partitionBy("code").orderBy("version_no")
        )
        self.versions.update(versions.withColumn("valid_to", valid_to))


def _merge_consecutive_versions(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's consecutive intervals with the same name and market, and number them in ``version_no``."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    tracked_columns = struct("name", "market_id")
    flagged = intervals.withColumn(
        "begins", ~tracked_columns.eqNullSafe(lag(tracked_columns).over(window))
    )
    return (
        flagged.withColumn("version_no", count_if("begins").over(window).cast("int"))
        .groupBy(*keys, "version_no", "name", "market_id")
        .agg(F.min("valid_from").alias("valid_from"), F.sum("n_days").alias("n_days"))
    )
