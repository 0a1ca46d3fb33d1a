"""The four derived financial ratios, expressed as percentages.

Null inputs are treated as 0, and a non-positive denominator yields 0 rather than null. A company with
negative equity therefore has a debt ratio of 0 and passes any upper bound on it;
:func:`quotesieve.analytics.audits.count_masked_ratios` counts such rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, when

from quotesieve.functions.numbers import zero_if_null


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator * 100`` as a double, or 0 unless ``denominator`` is positive."""
    return when(denominator > 0, zero_if_null(numerator) / denominator * 100).otherwise(
        0.0
    )


def equity(total_assets: Column, total_debt: Column) -> Column:
    """Return assets minus debt as a double. The result may be negative."""
    return zero_if_null(total_assets).cast("double") - zero_if_null(total_debt)


def dividend_yield(dividend: Column, price: Column) -> Column:
    """Return dividend per share as a percentage of price."""
    return percent_of(dividend, price)


def operating_margin(operating_profit: Column, revenue: Column) -> Column:
    """Return operating profit as a percentage of revenue; negative for a loss."""
    return percent_of(operating_profit, revenue)


def debt_ratio(total_assets: Column, total_debt: Column) -> Column:
    """Return debt as a percentage of equity."""
    return percent_of(total_debt, equity(total_assets, total_debt))


def treasury_ratio(treasury_shares: Column, issued_shares: Column) -> Column:
    """Return treasury shares as a percentage of issued shares, or null if both are null (no treasury row matched)."""
    return when(
        isnotnull(coalesce(treasury_shares, issued_shares)),
        percent_of(treasury_shares, issued_shares),
    )
