"""Parse and join data on treasury shares, the stock that a company holds in itself."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

from quotesieve.columns import TREASURY_HEADERS
from quotesieve.functions.text import zero_pad_code
from quotesieve.operators.listings import DAY_KEYS
from quotesieve.operators.measures import parse_amounts, parse_measures, with_ratios
from quotesieve.operators.ranking import SortKey, with_ranks
from quotesieve.operators.relational import first_per_key
from quotesieve.operators.skew import get_max_group_size
from quotesieve.session import rows_per_task
from quotesieve.sources.encoded_csv import decode_csv_files

SHARE_COUNTS = ("treasury_shares", "issued_shares")


def decode_treasury_files(files: DataFrame) -> DataFrame:
    """Decode treasury files into records; see :func:`quotesieve.sources.encoded_csv.decode_csv_files`."""
    return decode_csv_files(files, TREASURY_HEADERS)


def parse_treasury_lines(raw_lines: DataFrame) -> DataFrame:
    """Zero-pad codes, parse share counts (invalid values become 0), and add ``treasury_ratio``."""
    parsed_df = parse_amounts(
        raw_lines.withColumn("code", zero_pad_code(col("code"))), SHARE_COUNTS
    )
    return with_ratios(parsed_df, ["treasury_ratio"])


def join_treasury(
    securities: DataFrame, lines: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Left join securities to treasury lines, numbering each security's matches in ``match_no`` by ``order_col``.

    Unmatched securities get null treasury values. Join keys missing from ``lines``, such as the run, are ignored,
    so the lines match every value of those keys.
    """
    keys = [key for key in keys if key in lines.columns]
    valid_df = lines.filter(isnotnull("code")).select(
        *keys, order_col, *SHARE_COUNTS, "treasury_ratio"
    )
    max_group_size = get_max_group_size(valid_df, keys)
    ranked_df = with_ranks(
        valid_df, keys, {"match_no": [SortKey(order_col)]}, max_group_size
    ).drop(order_col)

    block_size = rows_per_task(securities.sparkSession)
    if max_group_size <= block_size:
        joined_df = securities.join(ranked_df, list(keys), "left")
    else:
        # Spark cannot split a skewed right side of a left join, so replicate each security per block of lines.
        block_ids = expr(
            f"explode(sequence(0L, (count - 1) div {block_size})) as _block"
        )
        replicated_df = securities.join(
            valid_df.groupBy(*keys).count().select(*keys, block_ids), list(keys), "left"
        )
        line_blocks_df = ranked_df.selectExpr(
            "*", f"(match_no - 1) div {block_size} as _block"
        )
        joined_df = replicated_df.join(line_blocks_df, [*keys, "_block"], "left")
    return joined_df.selectExpr(
        *securities.columns,
        "int(coalesce(match_no, 1)) as match_no",
        *SHARE_COUNTS,
        "treasury_ratio",
    )


def join_treasury_as_of(securities: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Return the latest valid treasury record as of each listed date and code, with its change in shares.

    The as-of join uses a window over each code's dates, so partition size is bounded by the number of calendar days.
    """
    parsed_df = parse_measures(
        raw_lines.withColumn("code", zero_pad_code(col("code"))), SHARE_COUNTS
    )
    valid_df = parsed_df.filter(
        "code is not null and treasury_shares is not null and issued_shares > 0"
    )
    records_df = with_ratios(
        first_per_key(valid_df, DAY_KEYS, ["row_id"]), ["treasury_ratio"]
    )

    window = Window.partitionBy("code").orderBy("snapshot_date")
    prev_shares = last("treasury_shares", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    record = struct(
        col("snapshot_date").alias("record_date"),
        "treasury_ratio",
        (col("treasury_shares") - prev_shares).alias("shares_change"),
    )
    forward_filled_df = (
        securities.select(*DAY_KEYS, lit(True).alias("is_listed"))
        .join(records_df, list(DAY_KEYS), "full")
        .withColumn("record", when(isnotnull("treasury_shares"), record))
        .withColumn("record", last("record", ignorenulls=True).over(window))
    )
    return forward_filled_df.filter("is_listed").select(
        *DAY_KEYS,
        "record.record_date",
        datediff("snapshot_date", "record.record_date").alias("age_days"),
        "record.treasury_ratio",
        "record.shares_change",
    )
