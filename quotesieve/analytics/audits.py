"""Data quality audits for issues that the snapshot's lenient rules would otherwise hide."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    lower,
    regexp_replace,
    signum,
    try_add,
    try_subtract,
    when,
)

from quotesieve.columns import FIELD_GROUPS, PERCENT_MEASURES
from quotesieve.functions.numbers import finite_or_null, parse_number, parse_percent
from quotesieve.functions.ratios import equity
from quotesieve.functions.text import SPACE_PATTERN, has_text, trim_whitespace
from quotesieve.operators.criteria import FLAGSHIP, Screen
from quotesieve.operators.flows import parse_dated_rows
from quotesieve.operators.listings import DAY_KEYS, deduplicate_listings
from quotesieve.operators.measures import RATIO_FORMULAS
from quotesieve.operators.quotes import with_adjacent_prices
from quotesieve.operators.relational import (
    first_per_key,
    union_by_name,
    select_existing_columns,
)
from quotesieve.operators.screening import with_pass_flag

PLACEHOLDERS = ("N/A", "-")


def reconcile_listings(
    fundamental_rows: DataFrame, valuation_rows: DataFrame
) -> DataFrame:
    """Report mismatches that joining the two listings would drop or hide, with one ``finding`` per day and code.

    A security is reported if it appears in only one listing (``only_fundamental``, ``only_valuation``), its names
    differ only in case, whitespace or Unicode form (``name_form``), its names still differ after normalization
    (``name_differs``), or its prices differ (``price_differs``).
    """

    def prepare_listing(df: DataFrame, prefix: str) -> DataFrame:
        return deduplicate_listings(df).select(
            *DAY_KEYS,
            col("name").alias(f"{prefix}_name"),
            parse_number("price").alias(f"{prefix}_price"),
        )

    joined_df = prepare_listing(fundamental_rows, "fundamental").join(
        prepare_listing(valuation_rows, "valuation"), list(DAY_KEYS), "full"
    )
    mismatched_df = joined_df.filter(
        "fundamental_name is distinct from valuation_name or fundamental_price != valuation_price"
    )
    fundamental_name = col("fundamental_name")
    valuation_name = col("valuation_name")
    finding = (
        when(valuation_name.isNull(), "only_fundamental")
        .when(fundamental_name.isNull(), "only_valuation")
        .when(fundamental_name == valuation_name, "price_differs")
        .when(
            _normalize_name(fundamental_name) == _normalize_name(valuation_name),
            "name_form",
        )
        .otherwise("name_differs")
    )
    return mismatched_df.select(
        *DAY_KEYS,
        finding.alias("finding"),
        fundamental_name,
        valuation_name,
        "fundamental_price",
        "valuation_price",
    )


def profile_cells(rows_by_group: Mapping[int, DataFrame]) -> DataFrame:
    """Profile raw cell values per field group, day and measure.

    Counts blank, placeholder, numeric and unparseable cells. ``top_junk`` is the most frequent unparseable value.
    """

    def unpivot_measures(field_group: int, df: DataFrame) -> DataFrame:
        measures = ["price", "change_pct", *FIELD_GROUPS[field_group]]
        named_df = (
            df.filter(has_text("name"))
            .select("row_id", "snapshot_date", *measures)
            .distinct()
        )
        return named_df.unpivot(
            "snapshot_date", measures, "measure", "cell"
        ).withColumn("field_group", lit(field_group))

    text, value = col("text"), col("value")
    parsed_value = when(
        col("measure").isin(*PERCENT_MEASURES), parse_percent("cell")
    ).otherwise(parse_number("cell"))
    cells_df = select_existing_columns(
        union_by_name(unpivot_measures(*entry) for entry in rows_by_group.items()),
        {"text": coalesce(trim_whitespace("cell"), lit("")), "value": parsed_value},
    )
    is_unparseable = value.isNull() & ~text.isin("", *PLACEHOLDERS)
    count_conditions = {
        "n_cells": lit(True),
        "n_blank": text == "",
        "n_placeholder": text.isin(*PLACEHOLDERS),
        "n_number": value.isNotNull(),
        "n_junk": is_unparseable,
        "n_zero": value == 0,
    }
    group_keys = ["field_group", "snapshot_date", "measure"]
    # Group by each unparseable value first, so the same pass also finds the most frequent one.
    partial_stats_df = cells_df.groupBy(
        *group_keys, when(is_unparseable, text).alias("junk")
    ).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return partial_stats_df.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in count_conditions],
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        expr("min_by(junk, struct(-n_junk, junk)) as top_junk"),
    )


def find_stale_flows(flow_rows: DataFrame) -> DataFrame:
    """Find securities whose flow record does not match the crawl date.

    The ``finding`` is ``bad_date``, ``not_newest`` (the same page contains a later date), ``stale`` or ``future``.
    """
    recency_key = "struct(fetched_at, fetch_id, -bigint(table_pos), -bigint(row_pos), date_text, trade_date)"
    fetches_df = (
        parse_dated_rows(flow_rows)
        .groupBy(*DAY_KEYS, "fetch_id")
        .agg(
            expr(f"max({recency_key}) as top"), F.max("trade_date").alias("newest_date")
        )
    )
    return (
        first_per_key(fetches_df, DAY_KEYS, [desc("top")])
        .selectExpr(
            *DAY_KEYS,
            "fetch_id",
            """case when top.trade_date is null then 'bad_date'
                    when top.trade_date < newest_date then 'not_newest'
                    when top.trade_date < snapshot_date then 'stale'
                    when top.trade_date > snapshot_date then 'future'
               end as finding""",
            "top.date_text",
            "newest_date",
            "datediff(snapshot_date, top.trade_date) as days_behind",
        )
        .filter("finding is not null")
    )


def count_masked_ratios(quotes: DataFrame, screen: Screen = FLAGSHIP) -> DataFrame:
    """Count rows per day, ratio and input status (missing, invalid divisor or valid), and how many pass ``screen``."""

    def classify_inputs(ratio: str, inputs: list[Column]) -> Column:
        divisor = equity(*inputs) if ratio == "debt_ratio" else inputs[1]
        return (
            when(inputs[0].isNull() | inputs[1].isNull(), "missing_input")
            .when(divisor < 0, "negative_divisor")
            .when(divisor == 0, "zero_divisor")
            .otherwise("sound")
        )

    reasons = {
        ratio: classify_inputs(ratio, [*map(col, inputs)])
        for ratio, (_, inputs) in RATIO_FORMULAS.items()
    }
    return (
        with_pass_flag(quotes, screen)
        .withColumns(reasons)
        .unpivot([*DAY_KEYS, "passes"], list(reasons), "ratio", "reason")
        .groupBy("snapshot_date", "ratio", "reason")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("code").alias("n_codes"),
            count_if("passes").alias("n_in_screen"),
        )
    )


def audit_price_changes(quotes: DataFrame, tolerance_percent: int = 1) -> DataFrame:
    """Find quotes whose price does not match the previous trading day's plus the reported change, within a tolerance."""
    direction = signum(finite_or_null(col("change_pct"))).cast("long")
    expected_price = try_add("previous_price", direction * F.abs("change_abs"))
    prices_df = (
        with_adjacent_prices(quotes)
        .filter("previous_price > 0")
        .withColumn("expected_price", expected_price)
    )
    price_diff = try_subtract("price", "expected_price")
    decimal_type = "decimal(25, 0)"
    return prices_df.filter(
        F.abs(price_diff.cast(decimal_type)) * 100
        > col("previous_price").cast(decimal_type) * tolerance_percent
    ).select(
        *DAY_KEYS,
        "quote_id",
        "previous_price",
        "expected_price",
        "price",
        price_diff.alias("gap"),
    )


def _normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase NFKC without whitespace. Uses Arrow because Spark has no Unicode normalizer."""

    @arrow_udf("string")
    def normalize_nfkc(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFKC")

    return regexp_replace(lower(normalize_nfkc(name)), SPACE_PATTERN, "")
