"""Historical screen analytics: restatements, filter funnels, membership periods, backtests and portfolio weights."""

import math
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    product,
    row_number,
    struct,
    when,
)

from quotesieve.functions.formats import MARKET_TIME_ZONE
from quotesieve.functions.numbers import finite_or_null
from quotesieve.operators.criteria import FLAGSHIP, Screen
from quotesieve.operators.measures import with_ratios
from quotesieve.operators.quotes import (
    join_daily,
    standing_quotes,
    get_trading_days,
    with_adjacent_prices,
)
from quotesieve.operators.relational import top_per_key
from quotesieve.operators.screening import filter_by_screen, with_pass_flag
from quotesieve.session import materialized

# Daily growth factors outside this range are treated as scraping errors.
PLAUSIBLE_GROWTH = (0.5, 2.0)


def find_restatements(quotes: DataFrame, screen: Screen = FLAGSHIP) -> DataFrame:
    """Find late-arriving quotes that affect the screen and classify each as ``added``, ``removed`` or ``kept``.

    Compares each day's latest quote with the one known at the end of that day in the market time zone, if any.
    """
    load_date = convert_timezone(lit("UTC"), lit(MARKET_TIME_ZONE), "loaded_at").cast(
        "date"
    )
    quote = struct("quote_id", "loaded_at", "price", "passes")
    grouped_quotes = with_pass_flag(quotes, screen).groupBy("snapshot_date", "code")
    comparison_df = grouped_quotes.agg(
        F.max(when(load_date <= col("snapshot_date"), quote)).alias("known"),
        F.max(quote).alias("standing"),
    )
    restated_df = comparison_df.filter(
        "standing.quote_id is distinct from known.quote_id and (standing.passes or known.passes)"
    )
    return restated_df.selectExpr(
        "snapshot_date",
        "code",
        "if(standing.passes, if(known.passes, 'kept', 'added'), 'removed') as change_kind",
        "known.quote_id as known_quote_id",
        "known.price as known_price",
        "standing.quote_id",
        "standing.loaded_at",
        "standing.price",
    )


def compute_funnel(quotes: DataFrame, screen: Screen = FLAGSHIP) -> DataFrame:
    """For each day and bound, count the rows that pass it, pass it and all earlier bounds, or fail only that bound."""
    checks = {
        f"passes{step}": Screen([bound]).in_range().eqNullSafe(True)
        for step, bound in enumerate(screen.bounds)
    }
    pass_flags = [col(name) for name in checks]
    fails_exactly_one = expr(
        " + ".join(f"int({name})" for name in checks) + f" = {len(checks) - 1}"
    )
    steps = [
        struct(
            lit(bound.metric).alias("metric"),
            count("*").alias("n_total"),
            count_if(isnull(finite_or_null(col(bound.metric)))).alias("n_missing"),
            count_if(passed).alias("n_passing"),
            count_if(remaining).alias("n_remaining"),
            count_if(fails_exactly_one & ~passed).alias("n_near_miss"),
        )
        for bound, passed, remaining in zip(
            screen.bounds, pass_flags, accumulate(pass_flags, and_)
        )
    ]
    daily_df = (
        with_ratios(quotes)
        .withColumns(checks)
        .groupBy("snapshot_date")
        .agg(array(*steps).alias("steps"))
    )
    exploded_df = daily_df.select(
        "snapshot_date", posexplode_outer("steps").alias("index", "step")
    )
    return exploded_df.selectExpr("snapshot_date", "index + 1 as step_no", "step.*")


def find_membership_periods(quotes: DataFrame, screen: Screen = FLAGSHIP) -> DataFrame:
    """Return each period of consecutive trading days in which a security passed the screen, and why it ended.

    ``ended_by`` is ``failed``, ``no_quote``, or ``open`` if the period includes the last trading day.
    """
    code_window = Window.partitionBy("code").orderBy("day_no")
    day_no = col("day_no")
    end_reason = (
        when(day_no == col("n_trading_days"), "open")
        .when(lead(day_no).over(code_window) == day_no + 1, "failed")
        .otherwise("no_quote")
    )
    members_df = (
        join_daily(
            standing_quotes(with_pass_flag(quotes, screen)), get_trading_days(quotes)
        )
        .withColumn("ended_by", end_reason)
        .filter("passes")
        .withColumn("spell", day_no - row_number().over(code_window))
    )
    return (
        members_df.groupBy("code", "spell")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("n_days"),
            min_by("price", day_no).alias("first_price"),
            max_by("price", day_no).alias("last_price"),
            max_by("ended_by", day_no).alias("ended_by"),
        )
        .drop("spell")
    )


def backtest(quotes: DataFrame, screen: Screen = FLAGSHIP) -> DataFrame:
    """Compute daily and cumulative growth for the screened securities and the whole market, both equally weighted.

    The portfolio is rebalanced every trading day. Dividends and costs are ignored.
    """
    growth = expr("if(price > 0, next_price / price, null)")
    prices_df = with_adjacent_prices(with_pass_flag(quotes, screen)).filter(
        "day_no < n_trading_days"
    )
    market_growth = when(growth.between(*PLAUSIBLE_GROWTH), growth)
    screen_growth = when(col("passes"), market_growth)

    def average_growth(growth_factor: Column) -> Column:
        return coalesce(avg(growth_factor), lit(1.0))

    daily_df = prices_df.groupBy("snapshot_date").agg(
        count(screen_growth).alias("n_held"),
        count(market_growth).alias("n_market"),
        average_growth(screen_growth).alias("screen_growth"),
        average_growth(market_growth).alias("market_growth"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("snapshot_date")
    compounded = {
        f"{series}_value": product(f"{series}_growth").over(date_window)
        for series in ("screen", "market")
    }
    return daily_df.withColumns(compounded)


def compute_capped_weights(
    quotes: DataFrame, screen: Screen = FLAGSHIP, cap: float = 0.05
) -> DataFrame:
    """Weight each day's screened securities by market cap, redistributing any weight above ``cap``.

    Iterative redistribution converges to the k largest at the cap and the rest sharing one scale factor,
    ``(1 - k * cap) / (their market cap)``, where k maximizes that factor. Since k is below ``1 / cap``,
    the factor can be computed from the day's few largest members without iterating. Days with too few
    members to satisfy the cap use equal weights.
    """
    members_df = filter_by_screen(standing_quotes(quotes), screen).filter(
        "market_cap > 0"
    )
    members_df = materialized(members_df.select("snapshot_date", "code", "market_cap"))
    market_cap = col("market_cap").cast("decimal(38, 0)")
    totals_df = members_df.groupBy("snapshot_date").agg(
        F.sum(market_cap).alias("total"),
        greatest(lit(cap), 1 / count("*")).alias("cap"),
    )
    largest_df = top_per_key(
        members_df, ["snapshot_date"], [desc("market_cap")], math.ceil(1 / cap)
    )
    preceding_total = (
        F.sum(market_cap).over(Window.partitionBy("snapshot_date").orderBy("place"))
        - market_cap
    )
    daily_scale_df = (
        largest_df.withColumn("larger", preceding_total)
        .join(totals_df, "snapshot_date")
        .groupBy("snapshot_date", "total", "cap")
        .agg(expr("max((1 - (place - 1) * cap) / double(total - larger)) as scale"))
    )
    return join_daily(members_df, daily_scale_df).selectExpr(
        *members_df.columns,
        "market_cap / double(total) as raw_weight",
        "least(cap, market_cap * scale) as weight",
    )
