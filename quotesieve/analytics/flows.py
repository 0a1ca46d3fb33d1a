"""Time series analysis of investor flows, and coverage statistics for the flow archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from quotesieve.functions.numbers import zero_if_null
from quotesieve.operators.flows import get_daily_flows, parse_dated_rows

# 2**14 hashes per sketch: exact up to that many values, and about 0.8% standard error beyond.
_SKETCH_BITS = 14


def compute_rolling_totals(flow_rows: DataFrame) -> DataFrame:
    """Compute net purchases over each code's last 5 and 20 recorded days, and the 5-day change in foreign ownership."""
    code_window = Window.partitionBy("code").orderBy("trade_date")
    rolling_totals = [
        F.sum(zero_if_null(f"{investor}_net"))
        .over(code_window.rowsBetween(1 - n_days, 0))
        .alias(f"{investor}_{n_days}")
        for n_days in (5, 20)
        for investor in ("inst", "foreign")
    ]
    return get_daily_flows(flow_rows).select(
        "code",
        "trade_date",
        *rolling_totals,
        least(row_number().over(code_window), lit(20)).alias("n_days"),
        (col("foreign_ratio") - lag("foreign_ratio", 5).over(code_window)).alias(
            "ratio_change"
        ),
    )


def find_buying_streaks(flow_rows: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive recorded days on which institutional and foreign investors were both net buyers.

    ``is_open`` is true if the streak includes the code's latest recorded day.
    """
    code_window = Window.partitionBy("code").orderBy("trade_date")
    is_buying_day = expr("coalesce(inst_net > 0 and foreign_net > 0, false)")
    flagged_df = get_daily_flows(flow_rows).withColumns(
        {
            "breaks_so_far": count_if(~is_buying_day).over(code_window),
            "is_last": isnull(lead("trade_date").over(code_window)),
        }
    )
    return (
        flagged_df.filter(is_buying_day)
        .groupBy("code", "breaks_so_far")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count("*").alias("n_days"),
            F.sum("inst_net").alias("inst_total"),
            F.sum("foreign_net").alias("foreign_total"),
            bool_or("is_last").alias("is_open"),
        )
        .filter(col("n_days") >= min_days)
        .drop("breaks_so_far")
    )


def estimate_coverage(flow_rows: DataFrame) -> DataFrame:
    """Estimate the number of distinct securities and security-days, both per crawl and cumulatively.

    A single scan builds theta sketches per crawl, and the cumulative estimates merge those few sketches.
    """
    crawl_sketches_df = (
        parse_dated_rows(flow_rows)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(xxhash64("code"), _SKETCH_BITS).alias("codes"),
            theta_sketch_agg(xxhash64("code", "date_text"), _SKETCH_BITS).alias("days"),
        )
    )
    cumulative_window = Window.orderBy("snapshot_date")
    sketches = {f"{name}_est": col(name) for name in ("codes", "days")} | {
        f"{name}_to_date_est": theta_union_agg(name, _SKETCH_BITS).over(
            cumulative_window
        )
        for name in ("codes", "days")
    }
    estimates = [
        theta_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    return crawl_sketches_df.select("snapshot_date", "n_rows", *estimates)


def find_heavy_hitters(flow_rows: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find the codes that account for at least ``min_percent`` of all rows.

    Partial aggregation shuffles only one count per code and task, so exact counts are about as cheap as a sketch.
    """
    total_rows = flow_rows.agg(count("*")).scalar()
    counts_df = (
        flow_rows.groupBy("code")
        .agg(count("*").alias("rows_est"))
        .withColumn("total_rows", total_rows)
    )
    return counts_df.filter(col("rows_est") * 100 >= col("total_rows") * min_percent)
