"""Machine learning jobs on the typed quote history."""

from pyspark.sql import DataFrame, SparkSession

from quotesieve.analytics import anomalies, models, peers
from quotesieve.sources.tables import read_table


def similar_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's five nearest neighbours by yield, margin, leverage and foreign ownership."""
    return peers.find_similar_securities(read_table(spark, data_dir, "daily_quotes"))


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster securities into eight peer groups by their financial ratios."""
    return peers.cluster_peers(read_table(spark, data_dir, "daily_quotes"))


def valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily model that predicts PBR from profitability and leverage to identify undervalued securities."""
    return models.estimate_fair_values(read_table(spark, data_dir, "daily_quotes"))


def flow_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-day price direction model on institutional and foreign buying, and score the holdout days."""
    return models.predict_next_day_direction(
        read_table(spark, data_dir, "daily_quotes")
    )


def quote_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline per security and compute an anomaly score for every quote to detect scraping errors."""
    return anomalies.score_quotes(read_table(spark, data_dir, "daily_quotes"))
