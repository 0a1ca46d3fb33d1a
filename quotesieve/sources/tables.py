"""Input table schemas and readers. Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quotesieve.sources import filesystem

_LISTING_ROW = (
    "row_id bigint, snapshot_date date, fetched_at timestamp_ntz, market_id int, page_no int, row_pos int, "
    "code string, name string, price string, change_abs string, change_pct string"
)

# Timestamps are timezone-naive and stored in UTC.
SCHEMAS = {
    "crawl_runs": "run_id bigint, collector string, started_at timestamp_ntz",
    "crawl_pages": (
        "page_id bigint, run_id bigint, fetched_at timestamp_ntz, url string, field_group int, status int, html string"
    ),
    "treasury_files": "run_id bigint, file_name string, file_bytes binary",
    "fundamental_rows": (
        f"{_LISTING_ROW}, revenue string, operating_profit string, net_income string, total_assets string, "
        "total_debt string, dividend string"
    ),
    "valuation_rows": (
        f"{_LISTING_ROW}, market_cap string, per string, pbr string, volume string, listed_shares_k string"
    ),
    "flow_rows": (
        "fetch_id bigint, code string, snapshot_date date, fetched_at timestamp_ntz, table_pos int, row_pos int, "
        "cells array<string>"
    ),
    "treasury_rows": (
        "row_id bigint, snapshot_date date, code string, name string, treasury_shares string, issued_shares string"
    ),
    "daily_quotes": (
        "quote_id bigint, snapshot_date date, loaded_at timestamp_ntz, code string, name string, market_id int, "
        "price bigint, change_abs bigint, change_pct double, inst_net bigint, foreign_net bigint, "
        "foreign_ratio double, market_cap bigint, revenue bigint, operating_profit bigint, net_income bigint, "
        "total_assets bigint, total_debt bigint, per double, pbr double, dividend bigint, volume bigint, "
        "listed_shares_k bigint, treasury_shares bigint, issued_shares bigint"
    ),
    "report_rows": (
        "row_id bigint, report_date date, name string, price string, change_abs string, change_pct string, "
        "inst_net string, foreign_net string, foreign_ratio string, market_cap string, revenue string, "
        "operating_profit string, operating_margin string, net_income string, debt_ratio string, per string, "
        "pbr string, dividend string, dividend_yield string, volume string, listed_shares_k string, "
        "treasury_ratio string"
    ),
    "saved_screens": (
        "screen_id bigint, bounds array<struct<metric: string, low: double, high: double>>, keyword string, "
        "sort_column string, sort_desc boolean"
    ),
}


class SchemaError(ValueError):
    """Raised when an input table is missing a declared column or has a column type mismatch."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist. Other errors propagate."""
    if filesystem.exists(spark, _path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return empty_table(spark, SCHEMAS[name])


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and validate a table, failing fast with :class:`SchemaError` instead of reading missing columns as null."""
    actual_types = dict(spark.read.parquet(_path(data_dir, name)).dtypes)
    df = read_table(spark, data_dir, name)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'absent')}"
        for column, expected_type in df.dtypes
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
    return df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .limit(0)
        .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
    )


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
