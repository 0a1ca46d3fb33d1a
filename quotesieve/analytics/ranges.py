"""Distribution statistics for the metrics, to help users choose screen bounds."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    nullif,
    percentile_approx,
    struct,
)

from quotesieve.columns import RANGE_METRICS
from quotesieve.functions.expressions import nested_literal
from quotesieve.functions.numbers import finite_or_null
from quotesieve.operators.measures import with_ratios

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
CLIPPED_METRICS = ("per", "pbr", "dividend_yield", "operating_margin", "debt_ratio")

_CLIPPED_RANGE_SCHEMA = (
    "struct<market_id: int, metric: string, n_values: bigint, n_kept: bigint, low: double, high: double, "
    "mean_value: double, n_rounds: int>"
)


def compute_daily_quantiles(quotes: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate each range metric's daily quantiles with mergeable sketches, to within ``rank_error`` in rank."""
    values_df = with_ratios(quotes).select(
        "snapshot_date",
        *[finite_or_null(col(name)).alias(name) for name in RANGE_METRICS],
    )
    probabilities = lit(list(QUANTILES.values()))
    sketches = [
        struct(
            count(name).alias("n"),
            percentile_approx(name, probabilities, round(1 / rank_error)).alias("at"),
        ).alias(name)
        for name in RANGE_METRICS
    ]
    daily_quantiles_df = values_df.groupBy("snapshot_date").agg(*sketches)
    return (
        daily_quantiles_df.unpivot(
            "snapshot_date", list(RANGE_METRICS), "metric", "sketch"
        )
        .filter("sketch.n > 0")
        .selectExpr(
            "snapshot_date",
            "metric",
            "sketch.n as n_values",
            *[f"sketch.at[{index}] as {name}" for index, name in enumerate(QUANTILES)],
        )
    )


def compute_clipped_ranges(
    quotes: DataFrame, n_sigma: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute the range of each ratio per market after removing outliers with iterative sigma clipping.

    Zeros are excluded because they represent missing inputs. The retained values always form an interval, so each
    iteration is one filtered aggregation that collects only one row of statistics per market and ratio to the driver.
    """
    cleaned_metrics = {
        name: nullif(finite_or_null(col(name)), lit(0)) for name in CLIPPED_METRICS
    }
    values_df = (
        with_ratios(quotes)
        .withColumns(cleaned_metrics)
        .unpivot("market_id", list(cleaned_metrics), "metric", "value")
    )
    values_df = values_df.filter("value is not null").persist()

    ranges = {}
    try:
        remaining_df = values_df
        for iteration in range(max_iterations + 1):
            clip_predicates = []
            for row in _collect_statistics(remaining_df):
                group_stats = ranges.setdefault(
                    (row.market_id, row.metric), {"n_values": row.n_kept}
                )
                group_stats.update(row.asDict(), n_rounds=iteration)
                low, high = _next_clip_bounds(row, n_sigma)
                if (low, high) != (row.low, row.high):
                    group_predicate = (
                        f"market_id = {row.market_id} and metric = '{row.metric}'"
                    )
                    clip_predicates.append(
                        f"{group_predicate} and value between {low!r}D and {high!r}D"
                    )
            if not clip_predicates:
                break
            remaining_df = values_df.filter(" or ".join(clip_predicates))
    finally:
        values_df.unpersist()
    return quotes.sparkSession.range(1).select(
        inline(nested_literal(list(ranges.values()), f"array<{_CLIPPED_RANGE_SCHEMA}>"))
    )


def _collect_statistics(values_df: DataFrame) -> list[Row]:
    grouped = values_df.groupBy("market_id", "metric")
    return grouped.agg(
        expr("count(*) as n_kept"),
        expr("min(value) as low"),
        expr("max(value) as high"),
        expr("avg(value) as mean_value"),
        expr("stddev_pop(value) as deviation"),
    ).collect()


def _next_clip_bounds(stats: Row, n_sigma: float) -> tuple[float, float]:
    """Return the lower and upper bounds for the next clipping iteration, limited to the current range."""
    if stats.low == stats.high:
        return stats.low, stats.high
    # Add a small tolerance so floating-point rounding does not drop a value that lies exactly on a bound.
    max_deviation = n_sigma * stats.deviation * (1 + 1e-12)
    return max(stats.low, stats.mean_value - max_deviation), min(
        stats.high, stats.mean_value + max_deviation
    )
