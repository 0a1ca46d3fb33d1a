"""Spans of words or lines of a document, as built-in expressions. A span is ``[start, end)``, counted from 0."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from quotesieve.functions.expressions import bind

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: DataFrame, name: str) -> DataFrame:
    """From rows of ``key, start, end``, each key's maximal spans in order, as the array ``name``."""
    in_order = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = (
        spans.select("key", "start", "end")
        .distinct()
        .withColumn("opens", col("start") > reached)
    )
    numbered = marked.withColumn("run", count_if("opens").over(in_order))
    runs = numbered.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias(name)
    )


def spans_or_empty(name: str) -> Column:
    """A column of spans with an empty array in place of null."""
    return coalesce(name, F.array().cast(SPANS_TYPE))


def count_covered_positions(spans: Column | str) -> Column:
    """The number of positions in spans that do not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def filter_outside_spans(units: Column, spans: Column) -> Column:
    """The elements of an array that none of the ordered, maximal spans covers."""

    def gaps(array: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = concat(spans["start"], F.array(size(array)))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
            )
        )

    return bind(units, gaps)
