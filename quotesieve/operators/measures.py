"""Parse scraped measures into numeric columns and derive ratios from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quotesieve.functions import ratios
from quotesieve.functions.expressions import built_once
from quotesieve.functions.numbers import measure_value, zero_if_null

# Maps each ratio to its formula and input columns, in argument order.
RATIO_FORMULAS = {
    "dividend_yield": (ratios.dividend_yield, ("dividend", "price")),
    "operating_margin": (ratios.operating_margin, ("operating_profit", "revenue")),
    "debt_ratio": (ratios.debt_ratio, ("total_assets", "total_debt")),
    "treasury_ratio": (ratios.treasury_ratio, ("treasury_shares", "issued_shares")),
}


def text_column(measure: str) -> str:
    """Return the name of the column that holds a parsed measure's original text."""
    return f"{measure}_text"


def parse_measures(
    df: DataFrame, measures: Sequence[str], keep_text: Sequence[str] = ()
) -> DataFrame:
    """Parse the measure columns as numbers, using null for missing or unparseable values.

    For measures in ``keep_text``, the original text is preserved under :func:`text_column` as a report fallback.
    """
    text_columns = {text_column(name): col(name) for name in keep_text}
    return df.withColumns(
        text_columns | {name: measure_value(name) for name in measures}
    )


def parse_amounts(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse like :func:`parse_measures`, but default missing or unparseable values to 0."""
    return df.withColumns(
        {name: zero_if_null(measure_value(name)) for name in measures}
    )


def with_ratios(
    df: DataFrame, names: Sequence[str] = tuple(RATIO_FORMULAS)
) -> DataFrame:
    """Add any of the requested ratio columns that are not already present.

    If an input column is missing from the schema, the ratio defaults to 0. The treasury ratio defaults to
    null instead, since no treasury record can have matched.
    """
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    return df.withColumns(
        {
            name: _ratio(name, existing.issuperset(RATIO_FORMULAS[name][1]))
            for name in missing
        }
    )


@built_once
def _ratio(name: str, has_inputs: bool) -> Column:
    formula, inputs = RATIO_FORMULAS[name]
    if has_inputs:
        return formula(*map(col, inputs))
    return lit(None if name == "treasury_ratio" else 0).cast("double")
