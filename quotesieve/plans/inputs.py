"""Readers for the inputs that need more than a plain scan."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotesieve.columns import TREASURY_HEADERS
from quotesieve.operators.archive import by_size, likely_to_count, parse_needed_pages
from quotesieve.operators.relational import spread
from quotesieve.operators.snapshot import ParsedCrawl
from quotesieve.operators.treasury import decode_treasury_files
from quotesieve.session import rows_per_task
from quotesieve.sources.encoded_csv import read_csv_file, read_csv_folder
from quotesieve.sources.split_csv import SPLIT_BYTES
from quotesieve.sources.tables import (
    read_checked_table,
    read_optional_table,
    read_table,
)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages, partitioned across all cores."""
    return spread(read_table(spark, data_dir, "crawl_pages"))


def read_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pages for jobs that use only the best fetch of each. In large archives, prune other fetches at scan time."""
    pages = read_table(spark, data_dir, "crawl_pages")
    repartitioned = spread(pages)
    return (
        likely_to_count(pages, pick=by_size)
        if repartitioned is pages
        else repartitioned
    )


def read_crawl(spark: SparkSession, data_dir: str, treasury: DataFrame) -> ParsedCrawl:
    """Read and parse the pages for a snapshot, together with the decoded ``treasury`` files.

    For large archives, parse only the required pages. For small ones, the extra Spark jobs needed to identify
    those pages would cost more than they save.
    """
    pages = read_table(spark, data_dir, "crawl_pages")
    if pages.count() <= rows_per_task(spark):
        return ParsedCrawl(read_current_pages(spark, data_dir), treasury)
    return ParsedCrawl(pages, treasury, parse=partial(parse_needed_pages, pick=by_size))


def read_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published report rows, partitioned across all cores."""
    return spread(read_table(spark, data_dir, "report_rows"))


def read_cell_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the scraped fundamental, valuation, flow and treasury tables and validate their schemas."""
    table_names = ("fundamental_rows", "valuation_rows", "flow_rows", "treasury_rows")
    return [read_checked_table(spark, data_dir, name) for name in table_names]


def read_treasury_files(
    spark: SparkSession,
    data_dir: str,
    treasury_dir: str | None = None,
    treasury_file: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Decode treasury records from ``treasury_file``, per-run files in ``treasury_dir``, or else the stored files.

    All three sources are optional. Records from ``treasury_file`` apply to every run and have no ``run_id``.
    """
    if treasury_dir is not None and treasury_file is not None:
        raise ValueError("give a treasury folder or a treasury file, not both")
    if treasury_file is not None:
        return read_csv_file(spark, treasury_file, TREASURY_HEADERS, split_bytes)
    if treasury_dir is not None:
        return read_csv_folder(spark, treasury_dir, TREASURY_HEADERS, split_bytes)
    return decode_treasury_files(read_optional_table(spark, data_dir, "treasury_files"))
