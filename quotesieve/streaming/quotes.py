"""Streaming jobs that consume typed quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotesieve.columns import RATIOS
from quotesieve.operators.criteria import FLAGSHIP, Screen
from quotesieve.operators.measures import with_ratios
from quotesieve.operators.quotes import latest_quotes
from quotesieve.operators.screening import with_pass_flag
from quotesieve.operators.skew import Aggregate, get_max_group_size, with_running_total
from quotesieve.session import materialized
from quotesieve.sources.keyed_table import KeyedTable
from quotesieve.sources.stored_table import StoredTable, partition_by_month
from quotesieve.sources.tables import SCHEMAS
from quotesieve.streaming.job import StreamingJob


class LatestQuotes(StreamingJob):
    """Maintains each security's latest quote, with the ratios needed for screening and a load count."""

    inputs = {"daily_quotes": "quote_id"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = ", ".join(
            [
                SCHEMAS["daily_quotes"],
                *(f"{name} double" for name in RATIOS),
                "n_loads bigint",
            ]
        )
        self.table = KeyedTable(
            spark, f"{folder}/latest_quotes", schema, ["code"], self._latest
        )

    def prepare(self, quotes: DataFrame) -> DataFrame:
        return with_ratios(quotes).withColumn("n_loads", lit(1))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.update(batch, batch_id)

    @staticmethod
    def _latest(quotes: DataFrame) -> DataFrame:
        load_counts = quotes.groupBy("code").agg(F.sum("n_loads").alias("n_loads"))
        return latest_quotes(quotes.drop("n_loads")).join(load_counts, "code")


class ScreenAlerts(StreamingJob):
    """Logs an alert whenever a quote causes a security to enter or exit a screen.

    Batches must arrive in ``quote_id`` order. Quotes dated before the code's latest snapshot date are ignored.
    The state for each code is its last accepted quote and its alert count, which is odd while it passes the screen.
    """

    inputs = {"daily_quotes": "quote_id"}

    def __init__(
        self, spark: SparkSession, folder: str, screen: Screen = FLAGSHIP
    ) -> None:
        super().__init__(spark, folder)
        quote_fields = "quote_id bigint, code string, snapshot_date date"
        alert_schema = f"{quote_fields}, alert string, alert_no int"
        self._screen = screen
        self._states = KeyedTable(
            spark, f"{folder}/states", f"{quote_fields}, n_alerts bigint", ["code"]
        )
        self.table = StoredTable(
            spark, f"{folder}/alerts", alert_schema, partition_by_month("snapshot_date")
        )

    def prepare(self, quotes: DataFrame) -> DataFrame:
        return with_pass_flag(quotes, self._screen).select(
            "quote_id", "code", "snapshot_date", "passes"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        max_group_size = get_max_group_size(batch, ["code"])

        def with_preceding_agg(
            df: DataFrame, output_col: str, aggregate: Aggregate, expr: str
        ) -> DataFrame:
            return with_running_total(
                df,
                ["code"],
                "quote_id",
                output_col,
                aggregate,
                F.expr(expr),
                max_group_size,
            )

        # Each code's stored state becomes an extra row that sorts before its new quotes and seeds the alert count.
        prior_states = self._states.read(only=batch.select("code")).selectExpr(
            "*", "n_alerts % 2 = 1 as passes"
        )
        quotes = batch.unionByName(prior_states, allowMissingColumns=True)
        with_latest_day = with_preceding_agg(
            quotes, "latest_day", F.max, "snapshot_date"
        )
        accepted = with_latest_day.filter(
            "latest_day is null or snapshot_date >= latest_day"
        )
        flagged = materialized(
            with_preceding_agg(
                accepted, "previous", F.max, "struct(quote_id, passes)"
            ).selectExpr(
                *batch.columns,
                "n_alerts is null as is_new",
                "coalesce(n_alerts, int(passes != coalesce(previous.passes, false))) as n_alerts",
            )
        )
        alerts = (
            with_preceding_agg(
                flagged.filter("n_alerts > 0"), "n_before", F.sum, "n_alerts"
            )
            .filter("is_new")
            .selectExpr(
                "*",
                "if(passes, 'enter', 'exit') as alert",
                "int(coalesce(n_before, 0) + 1) as alert_no",
            )
        )
        states = flagged.groupBy("code").agg(
            *[F.max(name).alias(name) for name in ("quote_id", "snapshot_date")],
            F.sum("n_alerts").alias("n_alerts"),
        )
        # Write the alerts first. If the job failed after storing only the state, a retry would emit no alerts.
        self.table.append(alerts, batch_id)
        self._states.update(states, batch_id)
