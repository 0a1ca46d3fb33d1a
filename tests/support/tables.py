"""Helpers for converting rows between Python, Parquet and Spark, and comparing results."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotesieve.sources.tables import SCHEMAS


def arrow_table(schema, rows):
    """Build an Arrow table from dictionaries or tuples, filling missing fields with null.

    ``schema`` is either an input table name or a DDL string.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def load_tables(folder):
    return {name: pq.read_table(f"{folder}/{name}.parquet") for name in SCHEMAS}


def save_tables(folder, **rows_by_table):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in rows_by_table.items():
        pq.write_table(arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    return as_tuples(collect_rows(df.select(*columns or df.columns)))


def as_tuples(rows):
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def evaluate(spark, expression, schema, rows):
    """Evaluate the expression on each row and return the results in input order."""
    indexed_df = create_df(
        spark,
        f"position int, {schema}",
        [(index, *row) for index, row in enumerate(rows)],
    )
    results = collect_rows(indexed_df.select("position", expression.alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["position"])]


def assert_same_rows(actual, expected):
    """Assert that both sides contain the same rows, including duplicates, ignoring row order.

    Column names and order must match. Doubles are compared with a tolerance for rounding error.
    """
    actual, expected = (
        collect_rows(side) if isinstance(side, DataFrame) else list(side)
        for side in (actual, expected)
    )
    actual, expected = (
        sorted(side, key=lambda row: _sort_key(row.values()))
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(values):
    def normalize(value):
        if isinstance(value, float):
            return math.inf if math.isnan(value) else float(f"{value:.8e}")
        return str(value) if isinstance(value, list) else value

    return [(value is not None, normalize(value)) for value in values]
