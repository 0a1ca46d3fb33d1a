"""Market-wide analytics: top movers, breadth, rankings, the Pareto frontier and price risk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    ln,
    max_by,
    min_by,
    stddev_samp,
    struct,
    when,
)

from quotesieve.functions.numbers import finite_or_null, zero_if_null
from quotesieve.operators.measures import with_ratios
from quotesieve.operators.quotes import standing_quotes
from quotesieve.operators.ranking import SortKey, with_ranks
from quotesieve.operators.relational import top_per_key
from quotesieve.operators.skew import get_max_group_size
from quotesieve.operators.skyline import compute_skyline
from quotesieve.session import materialized

# A table with one row per day and market grows only with the number of days, so it is safe to broadcast.
_MARKET_DAY_KEYS = ("snapshot_date", "market_id")


def get_top_movers(quotes: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top securities per day and market by gain, loss, volume, and institutional and foreign buying."""
    change_pct = finite_or_null(col("change_pct"))
    leaderboard_scores = {
        "gainers": _positive_or_null(change_pct),
        "losers": when(change_pct < 0, change_pct),
        "most_traded": _positive_or_null(col("volume")),
        "inst_buying": _positive_or_null(col("inst_net")),
        "foreign_buying": _positive_or_null(col("foreign_net")),
    }
    scored_df = standing_quotes(quotes).withColumns(leaderboard_scores)
    entries_df = scored_df.unpivot(
        [*_MARKET_DAY_KEYS, "code", "name"], list(leaderboard_scores), "board", "score"
    ).filter("score is not null")
    top_movers_df = top_per_key(
        entries_df, [*_MARKET_DAY_KEYS, "board"], [desc(F.abs("score")), "code"], top_n
    )
    return top_movers_df.select(
        *_MARKET_DAY_KEYS, "board", "place", "code", "name", "score"
    )


def compute_market_breadth(quotes: DataFrame) -> DataFrame:
    """Compute daily breadth statistics for each market and for ``all`` markets combined.

    Includes advancer and decliner counts, total market cap, net flows, cap-weighted foreign ownership and median PER.
    """
    group_keys = ["snapshot_date", "market"]
    sum_columns = ["market_cap", "inst_net", "foreign_net"]
    finite_columns = [
        finite_or_null(col(name)).alias(name)
        for name in ("change_pct", "foreign_ratio", "per")
    ]
    daily_quotes_df = standing_quotes(quotes).select(
        *_MARKET_DAY_KEYS, "quote_id", *sum_columns, *finite_columns
    )
    market_quotes_df = materialized(daily_quotes_df).selectExpr(
        "*", "explode(array(string(market_id), 'all')) as market"
    )

    change_pct = col("change_pct")
    weight = expr(
        "if(market_cap > 0 and foreign_ratio is not null, double(market_cap), null)"
    )
    summary_df = market_quotes_df.groupBy(*group_keys).agg(
        count("*").alias("n_securities"),
        count_if(change_pct > 0).alias("n_up"),
        count_if(change_pct < 0).alias("n_down"),
        count_if(change_pct == 0).alias("n_flat"),
        *[zero_if_null(F.sum(name)).alias(f"total_{name}") for name in sum_columns],
        (F.sum(weight * col("foreign_ratio")) / F.sum(weight)).alias("foreign_share"),
    )

    # Spark's exact median holds a whole group in one task's memory, so find the middle rows by rank instead.
    positive_per_df = market_quotes_df.filter("per > 0").select(
        *group_keys, "per", "quote_id"
    )
    ranked_df = with_ranks(
        positive_per_df, group_keys, {"position": [SortKey("per"), SortKey("quote_id")]}
    )
    group_sizes_df = positive_per_df.groupBy(*group_keys).agg(count("*").alias("n"))
    median_rows_df = ranked_df.join(broadcast(group_sizes_df), group_keys).filter(
        "position in ((n + 1) div 2, (n + 2) div 2)"
    )
    return summary_df.join(
        median_rows_df.groupBy(*group_keys).agg(avg("per").alias("median_per")),
        group_keys,
        "left",
    )


def rank_by_ratios(quotes: DataFrame) -> DataFrame:
    """Rank the firms with a positive PER and PBR, per day and market, on four ratios and on the sum of those ranks."""
    rank_specs = {
        "per_rank": [SortKey("per")],
        "pbr_rank": [SortKey("pbr")],
        "yield_rank": [SortKey("dividend_yield", descending=True)],
        "margin_rank": [SortKey("operating_margin", descending=True)],
    }
    ratios_df = with_ratios(standing_quotes(quotes)).filter(
        (finite_or_null(col("per")) > 0) & (finite_or_null(col("pbr")) > 0)
    )
    ratios_df = materialized(
        ratios_df.select(
            *_MARKET_DAY_KEYS,
            "code",
            *[sort_keys[0].column for sort_keys in rank_specs.values()],
        )
    )
    max_group_size = get_max_group_size(ratios_df, _MARKET_DAY_KEYS)

    ranked_df = with_ranks(
        ratios_df, _MARKET_DAY_KEYS, rank_specs, max_group_size, scatter_ties_by="code"
    )
    rank_sums_df = materialized(
        ranked_df.selectExpr(
            *_MARKET_DAY_KEYS, "code", *rank_specs, f"{' + '.join(rank_specs)} as total"
        )
    )
    overall_ranks_df = with_ranks(
        rank_sums_df,
        _MARKET_DAY_KEYS,
        {"overall_rank": [SortKey("total")]},
        max_group_size,
        scatter_ties_by="code",
    )
    group_sizes_df = ratios_df.groupBy(*_MARKET_DAY_KEYS).agg(count("*").alias("n"))
    return overall_ranks_df.join(
        broadcast(group_sizes_df), list(_MARKET_DAY_KEYS)
    ).selectExpr(
        "snapshot_date",
        "code",
        "market_id",
        *rank_specs,
        "overall_rank",
        "(overall_rank - 1) / greatest(n - 1, 1) as percentile",
    )


def find_pareto_frontier(quotes: DataFrame) -> DataFrame:
    """Find each day's Pareto frontier of profitable, solvent firms by PER, debt ratio and dividend yield."""
    eligible_df = (
        standing_quotes(quotes)
        .filter("price > 0 and total_assets > total_debt")
        .filter(finite_or_null(col("per")) > 0)
    )
    candidates_df = with_ratios(eligible_df).selectExpr(
        "snapshot_date",
        "code",
        "name",
        "per",
        "debt_ratio",
        "dividend_yield",
        "-dividend_yield as yield_cost",
    )
    return compute_skyline(
        candidates_df, "snapshot_date", "code", ("per", "debt_ratio", "yield_cost")
    ).drop("yield_cost")


def compute_price_risk(quotes: DataFrame) -> DataFrame:
    """Compute each code's growth, daily volatility and maximum drawdown from its positive, deduplicated daily prices."""
    code_window = Window.partitionBy("code").orderBy("snapshot_date")
    price = col("price")
    peak = F.max(price).over(code_window)
    daily_metrics = {
        "log_return": ln(price / lag(price).over(code_window)),
        "drawdown": (peak - price) / peak,
    }
    trough_sort_key = struct(-col("drawdown"), "snapshot_date")
    return (
        standing_quotes(quotes)
        .filter(price > 0)
        .withColumns(daily_metrics)
        .groupBy("code")
        .agg(
            count("*").alias("n_days"),
            (max_by(price, "snapshot_date") / min_by(price, "snapshot_date")).alias(
                "growth"
            ),
            stddev_samp("log_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
            when(F.max("drawdown") > 0, min_by("snapshot_date", trough_sort_key)).alias(
                "trough_date"
            ),
        )
    )


def _positive_or_null(value: Column) -> Column:
    return when(value > 0, value.cast("double"))
