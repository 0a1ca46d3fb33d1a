"""Daily investor flow history, merged from crawls with overlapping pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from quotesieve.columns import FLOW_MEASURES
from quotesieve.operators.flows import parse_dated_rows, get_latest_flow_rows
from quotesieve.operators.measures import parse_measures
from quotesieve.session import stage_as_parquet
from quotesieve.sources.keyed_table import KeyedTable

_PROVENANCE_SCHEMA = (
    "fetch_id bigint, fetched_at timestamp_ntz, table_pos int, row_pos int"
)
_TRADE_DAY_KEYS = ["code", "trade_date"]


class FlowHistory:
    """Flow history with one row per code and trading day in ``days`` and invalid-date rows in ``quarantine``.

    Each stored row records its provenance, so crawls can be merged in any order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.days = KeyedTable(
            spark,
            f"{folder}/flow_days",
            f"code string, trade_date date, inst_net double, foreign_net double, foreign_ratio double, {_PROVENANCE_SCHEMA}",
            _TRADE_DAY_KEYS,
            lambda df: get_latest_flow_rows(df, _TRADE_DAY_KEYS),
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/impossible_dates",
            "snapshot_date date, code string, date_text string, inst_net string, foreign_net string, "
            f"foreign_ratio string, {_PROVENANCE_SCHEMA}",
            ["fetch_id", "table_pos", "row_pos"],
        )

    def merge(self, flow_rows: DataFrame) -> None:
        """Upsert scraped flow rows one crawl at a time. A later fetch overwrites a day's entire row, even with nulls.

        The input is read once regardless of the number of crawls, and is deduplicated per crawl before staging.
        """
        # Rows with invalid dates are deduplicated by source position, so one pass serves both tables.
        quarantine_key = when(
            isnull("trade_date"), struct("fetch_id", "table_pos", "row_pos")
        )
        parsed = parse_dated_rows(flow_rows).withColumn("own_place", quarantine_key)
        staged = stage_as_parquet(
            get_latest_flow_rows(
                parsed, ["snapshot_date", *_TRADE_DAY_KEYS, "own_place"]
            ),
            "snapshot_date",
        )

        self.quarantine.update(staged.filter("trade_date is null"))
        valid_rows = parse_measures(
            staged.filter("trade_date is not null"), FLOW_MEASURES
        )
        for (snapshot_date,) in sorted(
            staged.select("snapshot_date").distinct().collect()
        ):
            self.days.update(valid_rows.filter(col("snapshot_date") == snapshot_date))
