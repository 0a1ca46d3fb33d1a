"""Jobs that replay the archived tables through the streaming jobs and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from quotesieve.columns import RATIOS
from quotesieve.session import new_output_path
from quotesieve.sources.tables import read_table
from quotesieve.streaming.job import StreamingJob
from quotesieve.streaming.listing_pairs import ListingPairs
from quotesieve.streaming.pages import CrawlHealth, FlowIngest, ListingIngest
from quotesieve.streaming.quotes import LatestQuotes, ScreenAlerts


def stream_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the listing tables as pages arrive, retracting rows invalidated by late-arriving pages."""
    return _replay(ListingIngest, spark, data_dir).select(
        "run_id",
        "field_group",
        "code",
        "page_id",
        "market_id",
        "page_no",
        "row_pos",
        "name",
        "price",
    )


def stream_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest investor flows for each security as pages arrive."""
    return _replay(FlowIngest, spark, data_dir)


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor crawl requests, failures and throttling per ten-minute window and page type."""
    return _replay(CrawlHealth, spark, data_dir)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest quote and ratios for each security as loads and corrections arrive."""
    return _replay(LatestQuotes, spark, data_dir).select(
        "code",
        "quote_id",
        "snapshot_date",
        "name",
        "price",
        "market_cap",
        *RATIOS,
        "n_loads"
    )


def stream_screen_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a new quote causes a security to enter or exit the flagship screen."""
    return _replay(ScreenAlerts, spark, data_dir)


def stream_listing_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fundamental and valuation streams, emitting a security's row once both sides have arrived."""
    return _replay(ListingPairs, spark, data_dir)


def _replay(
    job_type: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_type(spark, new_output_path(spark, "stream"))
    return job.replay({name: read_table(spark, data_dir, name) for name in job.inputs})
