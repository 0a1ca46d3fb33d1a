"""Jobs that analyse the typed quote history."""

from pyspark.sql import DataFrame, SparkSession

from quotesieve.analytics import lineage, market, ranges, screens
from quotesieve.sources.tables import read_table


def screen_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily funnel showing how many rows each flagship filter removes and how many fail only that filter."""
    return screens.compute_funnel(read_table(spark, data_dir, "daily_quotes"))


def screen_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to each day's flagship screen caused by loads and corrections that arrived after the day ended."""
    return screens.find_restatements(read_table(spark, data_dir, "daily_quotes"))


def screen_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's flagship screen membership periods, with entry date, duration and exit reason."""
    return screens.find_membership_periods(read_table(spark, data_dir, "daily_quotes"))


def screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the flagship screen, rebalanced daily, against the whole market."""
    return screens.backtest(read_table(spark, data_dir, "daily_quotes"))


def capped_screen_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each day's flagship securities by market cap, capping each weight at 5%."""
    return screens.compute_capped_weights(read_table(spark, data_dir, "daily_quotes"))


def ratio_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's securities by a composite of valuation, yield and margin, as an alternative to fixed bounds."""
    return market.rank_by_ratios(read_table(spark, data_dir, "daily_quotes"))


def value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the securities on each day's Pareto frontier of PER, debt ratio and dividend yield."""
    return market.find_pareto_frontier(read_table(spark, data_dir, "daily_quotes"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 securities per day and market by gain, loss, volume, and institutional and foreign buying."""
    return market.get_top_movers(read_table(spark, data_dir, "daily_quotes"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily advancers, decliners, market cap, flows, foreign share and median PER, per market and overall."""
    return market.compute_market_breadth(read_table(spark, data_dir, "daily_quotes"))


def price_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's growth, volatility and maximum drawdown over the stored history."""
    return market.compute_price_risk(read_table(spark, data_dir, "daily_quotes"))


def security_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the security codes that belong to the same company across renames and relistings."""
    return lineage.build_lineages(read_table(spark, data_dir, "daily_quotes"))


def clipped_ratio_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest range bounds per market by iteratively removing each ratio's outliers."""
    return ranges.compute_clipped_ranges(read_table(spark, data_dir, "daily_quotes"))


def ratio_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles for the ten columns that support range filters."""
    return ranges.compute_daily_quantiles(read_table(spark, data_dir, "daily_quotes"))
