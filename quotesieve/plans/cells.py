"""Jobs that run individual snapshot steps on whole-market crawls stored as raw scraped cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotesieve.columns import (
    FLOW_CELLS,
    FLOW_MEASURES,
    FUNDAMENTALS,
    LISTING_MEASURES,
    VALUATIONS,
)
from quotesieve.operators import relational
from quotesieve.operators.flows import (
    parse_dated_rows,
    get_latest_flow_rows,
    join_flows,
)
from quotesieve.operators.listings import (
    DAY_KEYS,
    deduplicate_listings_with_counts,
    deduplicate_listings,
    join_field_groups,
    get_distinct_securities,
)
from quotesieve.operators.measures import parse_amounts, parse_measures
from quotesieve.operators.treasury import (
    join_treasury,
    join_treasury_as_of,
    parse_treasury_lines,
)
from quotesieve.sources.tables import read_optional_table, read_table


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listing rows with no name and deduplicate by security and day, keeping the first row in crawl order."""
    return deduplicate_listings_with_counts(
        read_table(spark, data_dir, "fundamental_rows").drop("fetched_at")
    )


def row_shape_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter flow pages to dated data rows, dropping headings, spacers and notices."""
    dated_rows = parse_dated_rows(read_table(spark, data_dir, "flow_rows"))
    position_cols = ["fetch_id", "table_pos", "row_pos"]
    return dated_rows.select(
        *position_cols, "code", "date_text", "trade_date", *FLOW_MEASURES
    ).distinct()


def first_valid_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each security's flow record per crawl: the first dated row of the latest fetch that has one."""
    flow_records = get_latest_flow_rows(
        parse_dated_rows(read_table(spark, data_dir, "flow_rows"))
    )
    return flow_records.select(
        *DAY_KEYS, "fetch_id", "table_pos", "row_pos", *FLOW_CELLS
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two listings, which have different schemas, tagging each row with its ``field_group``."""
    tables = {FUNDAMENTALS: "fundamental_rows", VALUATIONS: "valuation_rows"}
    return relational.union_by_name(
        read_table(spark, data_dir, name).select(lit(group).alias("field_group"), "*")
        for group, name in tables.items()
    )


def field_group_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's fundamentals to its valuations on code and name, keeping the prices from fundamentals."""
    listings = [
        deduplicate_listings(read_table(spark, data_dir, name))
        for name in ("fundamental_rows", "valuation_rows")
    ]
    return join_field_groups(*listings).select(
        *DAY_KEYS, "name", "market_id", *LISTING_MEASURES, "has_valuation"
    )


def flow_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join listed securities to their investor flows, zero-filling and flagging unmatched rows."""
    securities = get_distinct_securities(
        read_table(spark, data_dir, "fundamental_rows")
    )
    flow_records = get_latest_flow_rows(
        parse_dated_rows(read_table(spark, data_dir, "flow_rows"))
    )
    return parse_measures(join_flows(securities, flow_records), FLOW_MEASURES)


def treasury_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's securities to its treasury lines after restoring leading zeros in the codes."""
    securities = get_distinct_securities(
        read_table(spark, data_dir, "fundamental_rows")
    )
    treasury_lines = parse_treasury_lines(
        read_optional_table(spark, data_dir, "treasury_rows")
    )
    return join_treasury(securities, treasury_lines, DAY_KEYS, "row_id")


def treasury_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each security's treasury ratio across gaps in the files, and report its latest buyback."""
    securities = get_distinct_securities(
        read_table(spark, data_dir, "fundamental_rows")
    )
    return join_treasury_as_of(
        securities, read_optional_table(spark, data_dir, "treasury_rows")
    )


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valuation cells: amounts fall back to zero, percentages and multiples to null."""
    amount_cols = ["price", "market_cap", "volume", "listed_shares_k"]
    percent_cols = ["change_pct", "per", "pbr"]
    valuations = (
        read_table(spark, data_dir, "valuation_rows")
        .select("row_id", *amount_cols, *percent_cols)
        .distinct()
    )
    return parse_measures(parse_amounts(valuations, amount_cols), percent_cols)
