"""Score quotes for scraping errors, such as a shifted digit, a zeroed cell or a missing value.

Quotes are scored before publication, so no data from later days is used. A measure's baseline is its rolling median
over the security's last few days, which tracks trends but is robust to spikes. Its spread is the median absolute
deviation from that baseline on earlier days, floored at the market-wide median spread. A quote's anomaly score is
the maximum across its measures.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    collect_list,
    expr,
    median,
    sort_array,
    when,
)

from quotesieve.functions.numbers import finite_or_null, zero_if_null
from quotesieve.operators.listings import DAY_KEYS
from quotesieve.operators.quotes import join_daily, standing_quotes
from quotesieve.session import materialized

MONITORED_MEASURES = (
    "price",
    "market_cap",
    "listed_shares_k",
    "revenue",
    "total_assets",
    "total_debt",
    "per",
    "pbr",
    "foreign_ratio",
)

# Without a floor, any change in a constant measure would be flagged. On the log scale, 0.02 is about 2%.
_MIN_SPREAD = 0.02

# New financial statements can change these measures by any factor overnight, which looks like a spike on that day.
# With this floor, only a factor of seven or more (close to a shifted digit) reaches the default threshold.
_ACCOUNTING_MEASURES = ("revenue", "total_assets", "total_debt", "per", "pbr")
_MIN_ACCOUNTING_SPREAD = 0.16

_MIN_HISTORY_DAYS = 3
_BASELINE_DAYS = 60


def score_quotes(
    quotes: DataFrame, lookback_days: int = 5, threshold: float = 12.0
) -> DataFrame:
    """Compute each quote's ``anomaly_score``: the deviation of its ``worst_measure`` from baseline, in units of spread.

    A measure is scored once it has values on three of the previous ``lookback_days``. ``n_lost`` counts such measures
    that are now missing, and always counts a missing price. ``is_suspect`` is true if the score is at least
    ``threshold``, ``n_lost`` is nonzero, or the price is not positive.
    """
    scaled_df = quotes.select(
        "quote_id",
        *DAY_KEYS,
        *[_signed_log_scale(name).alias(name) for name in MONITORED_MEASURES],
    )
    baselines_df = materialized(
        _compute_baselines(standing_quotes(scaled_df), lookback_days)
    )
    # Rounding keeps cardinality low, so the exact median uses little memory regardless of the daily row count.
    spread_floors_df = baselines_df.groupBy("snapshot_date").agg(
        *[
            median(F.round(f"{name}_spread", 3)).alias(f"{name}_floor")
            for name in MONITORED_MEASURES
        ]
    )

    def build_score_sql(name: str) -> str:
        min_spread = (
            _MIN_ACCOUNTING_SPREAD if name in _ACCOUNTING_MEASURES else _MIN_SPREAD
        )
        score = f"abs({name} - {name}_normal) / greatest({name}_spread, {name}_floor, {min_spread}D)"
        return f"struct({score} as score, '{name}' as measure)"

    def build_missing_flag_sql(name: str) -> str:
        return (
            f"int({name} is null and ({name == 'price'} or {name}_normal is not null))"
        )

    joined_df = join_daily(
        scaled_df.join(baselines_df, list(DAY_KEYS)), spread_floors_df
    )
    max_score_sql = (
        f"greatest({', '.join(map(build_score_sql, MONITORED_MEASURES))}) as worst"
    )
    scored_df = joined_df.selectExpr(
        "*",
        max_score_sql,
        f"{' + '.join(map(build_missing_flag_sql, MONITORED_MEASURES))} as n_lost",
    )
    score = zero_if_null("worst.score")
    return scored_df.select(
        "quote_id",
        *DAY_KEYS,
        score.alias("anomaly_score"),
        when(score > 0, col("worst.measure")).alias("worst_measure"),
        "n_lost",
        ((score >= threshold) | expr("n_lost > 0 or price <= 0")).alias("is_suspect"),
    )


def _signed_log_scale(measure: str) -> Column:
    """Apply ``asinh``, which makes differences relative like a logarithm but also accepts zero and negative values."""
    return asinh(finite_or_null(col(measure)))


def _compute_baselines(scaled_df: DataFrame, lookback_days: int) -> DataFrame:
    """Compute each measure's baseline (``_normal``) and ``_spread`` per code and day, using only earlier days."""
    code_window = Window.partitionBy("code").orderBy("snapshot_date")

    def with_rolling_medians(
        df: DataFrame, value_template: str, n_days: int, suffix: str
    ) -> DataFrame:
        lookback_window = code_window.rowsBetween(-n_days, -1)
        sorted_values = {
            f"{name}_{suffix}": sort_array(
                collect_list(expr(value_template.format(name))).over(lookback_window)
            )
            for name in MONITORED_MEASURES
        }
        median_template = f"if(size({{0}}) >= {_MIN_HISTORY_DAYS}, {{0}}[(size({{0}}) - 1) div 2], null)"
        return df.withColumns(sorted_values).withColumns(
            {name: expr(median_template.format(name)) for name in sorted_values}
        )

    baselines_df = with_rolling_medians(scaled_df, "{0}", lookback_days, "normal")
    return with_rolling_medians(
        baselines_df, "abs({0} - {0}_normal)", _BASELINE_DAYS, "spread"
    ).drop("quote_id", *MONITORED_MEASURES)
