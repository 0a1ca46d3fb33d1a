"""Jobs that analyse the archive of investor flows."""

from pyspark.sql import DataFrame, SparkSession

from quotesieve.analytics import flows
from quotesieve.sources.tables import read_table


def flow_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-day and 20-day rolling totals of the report's daily flows, and the change in foreign ownership."""
    return flows.compute_rolling_totals(read_table(spark, data_dir, "flow_rows"))


def flow_buying_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more days when institutional and foreign investors were both net buyers."""
    return flows.find_buying_streaks(read_table(spark, data_dir, "flow_rows"))


def flow_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many securities and security-days each crawl covers, and how the archive has grown."""
    return flows.estimate_coverage(read_table(spark, data_dir, "flow_rows"))


def heavy_codes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: securities that account for at least 1% of the rows in the flow archive."""
    return flows.find_heavy_hitters(read_table(spark, data_dir, "flow_rows"))
