"""Filter and deduplicate listing rows, and join the two field groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnotnull, struct

from quotesieve.functions.text import has_text
from quotesieve.operators.relational import first_per_key

DAY_KEYS = ("snapshot_date", "code")
RUN_KEYS = ("run_id", "code")
CRAWL_ORDER = ("market_id", "page_no", "row_pos", "row_id")


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a missing name or code, such as spacer rows."""
    return df.filter(isnotnull("code")).filter(has_text("name"))


def get_distinct_securities(df: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Return the distinct keys of the non-blank listing rows."""
    return drop_blank_rows(df).select(*keys).distinct()


def deduplicate_listings(df: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Keep each security's first non-blank row in crawl order: main market first, then by page and row."""
    return first_per_key(drop_blank_rows(df), keys, CRAWL_ORDER)


def deduplicate_listings_with_counts(
    df: DataFrame, keys: Sequence[str] = DAY_KEYS
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_listings`, adding ``n_seen``, the distinct non-blank row count per key."""
    value_cols = [name for name in df.columns if name not in (*keys, *CRAWL_ORDER)]
    grouped = drop_blank_rows(df).groupBy(*keys)
    deduped = grouped.agg(
        F.min(struct(*CRAWL_ORDER, *value_cols)).alias("kept"),
        count_distinct("row_id").alias("n_seen"),
    )
    return deduped.select(
        *keys, *[f"kept.{name}" for name in df.columns if name not in keys], "n_seen"
    )


def join_field_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = DAY_KEYS
) -> DataFrame:
    """Left join two listings, populating the right-only columns where both key and name match exactly.

    Both sides must have one row per key. Shared columns come from ``left``, securities found only in
    ``right`` are dropped, and ``has_valuation`` indicates whether a row matched.
    """
    right_only_cols = [name for name in right.columns if name not in left.columns]
    # Compare names after the join so that both sides keep their partitioning by key.
    joined = left.join(
        right.selectExpr(*keys, "name as _partner", *right_only_cols),
        list(keys),
        "left",
    )
    return joined.selectExpr(
        *keys,
        *[name for name in left.columns if name not in keys],
        *[f"if(name = _partner, {name}, null) as {name}" for name in right_only_cols],
        "coalesce(name = _partner, false) as has_valuation",
    )
