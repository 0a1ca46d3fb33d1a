"""Deduplicate the typed quote history and derive the trading calendar from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lag,
    lead,
    row_number,
    when,
)

from quotesieve.operators.listings import DAY_KEYS
from quotesieve.operators.relational import first_per_key


def standing_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes, keeping the most recently loaded row per code and day.

    The result has at most one row per code and day, so repeated loads cannot skew windows partitioned by code.
    """
    return first_per_key(quotes, DAY_KEYS, [desc("quote_id")])


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the most recently loaded quote from each code's latest snapshot date."""
    return first_per_key(quotes, ["code"], [desc("snapshot_date"), desc("quote_id")])


def join_daily(df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Inner join a table that has one row per ``snapshot_date``.

    The daily table has only a few hundred rows per year, so it is broadcast; shuffling by date would put
    all of a day's rows in one task.
    """
    return df.join(broadcast(daily_df), "snapshot_date")


def get_trading_days(quotes: DataFrame) -> DataFrame:
    """Return the distinct quote dates with a 1-based ``day_no`` and the total count in ``n_trading_days``."""
    days = quotes.select("snapshot_date").distinct()
    return days.withColumns(
        {
            "day_no": row_number().over(Window.orderBy("snapshot_date")),
            "n_trading_days": count("*").over(Window.partitionBy()),
        }
    )


def with_adjacent_prices(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes and add the :func:`get_trading_days` columns, ``previous_price`` and ``next_price``.

    Each price comes from the adjacent trading day and is null if the code has no quote on that day.
    """
    window = Window.partitionBy("code").orderBy("day_no")
    day_no = col("day_no")
    return join_daily(standing_quotes(quotes), get_trading_days(quotes)).withColumns(
        {
            "previous_price": when(
                lag(day_no).over(window) == day_no - 1, lag("price").over(window)
            ),
            "next_price": when(
                lead(day_no).over(window) == day_no + 1, lead("price").over(window)
            ),
        }
    )
