"""Data quality jobs that run before publishing."""

from pyspark.sql import DataFrame, SparkSession

from quotesieve.analytics import audits, crawls
from quotesieve.columns import FUNDAMENTALS, VALUATIONS
from quotesieve.operators.listing_pages import (
    extract_listed_securities,
    resolve_pagination,
    parse_listing_pages,
)
from quotesieve.plans.inputs import read_pages, read_treasury_files
from quotesieve.sources.tables import read_table


def treasury_file_check(
    spark: SparkSession, data_dir: str, treasury_dir: str | None = None
) -> DataFrame:
    """Check whether each run's treasury file exists, is readable, and would cause join fan-out or zeroed values."""
    runs = read_table(spark, data_dir, "crawl_runs")
    return crawls.audit_treasury_files(
        runs, read_treasury_files(spark, data_dir, treasury_dir)
    )


def crawl_coverage(
    spark: SparkSession, data_dir: str, treasury_dir: str | None = None
) -> DataFrame:
    """Report each run's completeness: how many of its securities have valuations, flows and treasury data."""
    runs = read_table(spark, data_dir, "crawl_runs")
    return crawls.compute_coverage(
        runs,
        read_pages(spark, data_dir),
        read_treasury_files(spark, data_dir, treasury_dir),
    )


def crawl_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests to retry for each run: missing or rejected listing pages, and securities without flows."""
    return crawls.find_requests_to_retry(
        read_table(spark, data_dir, "crawl_runs"), read_pages(spark, data_dir)
    )


def listing_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the securities that were added, removed, renamed or moved to another market between a collector's runs."""
    listings = extract_listed_securities(
        resolve_pagination(parse_listing_pages(read_pages(spark, data_dir)))
    )
    return crawls.detect_listing_changes(
        read_table(spark, data_dir, "crawl_runs"), listings
    )


def listing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two listings, reporting the unmatched securities and name or price mismatches their join hides."""
    fundamentals = read_table(spark, data_dir, "fundamental_rows")
    return audits.reconcile_listings(
        fundamentals, read_table(spark, data_dir, "valuation_rows")
    )


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every scraped measure per crawl to show how many raw values are coerced to zero or null."""
    tables = {FUNDAMENTALS: "fundamental_rows", VALUATIONS: "valuation_rows"}
    return audits.profile_cells(
        {group: read_table(spark, data_dir, name) for group, name in tables.items()}
    )


def stale_flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the securities whose reported flows are not from the crawl date."""
    return audits.find_stale_flows(read_table(spark, data_dir, "flow_rows"))


def masked_ratio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratios with a missing input or an invalid divisor, and how many pass the flagship screen."""
    return audits.count_masked_ratios(read_table(spark, data_dir, "daily_quotes"))


def price_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect corrupt prices by checking each day's reported change against the previous day's price."""
    return audits.audit_price_changes(read_table(spark, data_dir, "daily_quotes"))
