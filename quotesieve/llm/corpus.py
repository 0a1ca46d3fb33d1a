"""Corpus tables, and helpers for joining operator results (findings) back to documents."""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotesieve.llm.words import release_freed_memory, text_blocks
from quotesieve.operators.bloom import BloomFilter

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, text_hash: bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``, which has at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a document's join and sort key. Unlike ``doc_id`` alone, it is never null and distinguishes texts."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``key, text``, so that the caller's columns cannot collide with an operator's."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_key"
    while name in existing_names:
        name += "_"
    return name


def disable_broadcast(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so trial runs use the same plan as full runs."""
    return side.hint("merge")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, which must have at most one row per ``key``. Unmatched documents get nulls."""
    join_key = temp_column_name(docs)
    keyed_docs = docs.drop(*findings.drop("key").columns).withColumn(
        join_key, document_key()
    )
    return keyed_docs.join(
        disable_broadcast(findings.withColumnRenamed("key", join_key)), join_key, "left"
    ).drop(join_key)


def join_sparse_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Like :func:`join_findings`, for materialized findings on a minority of documents. The rest are not shuffled."""
    added_schema = findings.drop("key").schema
    candidates, unmatched = split_by_possible_match(
        docs.drop(*added_schema.names), findings
    )
    null_cols = [lit(None).cast(field.dataType) for field in added_schema.toNullable()]
    return join_findings(candidates, findings).union(unmatched.select("*", *null_cols))


def anti_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in the materialized ``findings``. Very few of them are shuffled."""
    (candidates, unmatched), join_key = split_by_possible_match(
        docs, findings
    ), temp_column_name(docs)
    finding_keys = disable_broadcast(findings.select(col("key").alias(join_key)))
    return unmatched.union(
        candidates.withColumn(join_key, document_key())
        .join(finding_keys, join_key, "left_anti")
        .drop(join_key)
    )


def split_by_possible_match(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible and definite non-matches of materialized findings, by a Bloom filter on ``key``."""
    join_key = temp_column_name(docs)
    bloom_filter = BloomFilter(
        findings.select(col("key").alias(join_key)), findings.count()
    )
    keyed_docs = docs.withColumn(join_key, document_key())
    return bloom_filter.candidates(keyed_docs).drop(join_key), bloom_filter.strangers(
        keyed_docs
    ).drop(join_key)


def with_measures(
    docs: DataFrame,
    measure: Callable[[pa.Array], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``measure`` to size-limited blocks of complete texts."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    @arrow_udf(fields)
    def compute_measures(texts: pa.Array) -> pa.Array:
        blocks = [
            pa.record_batch(dict(measure(texts[block])), arrow_schema)
            for block in text_blocks(texts)
        ]
        release_freed_memory()
        return pa.concat_batches(blocks).to_struct_array()

    measures = compute_measures(text_or_empty())
    return docs.withColumns({name: measures[name] for name in fields.names})


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id, label`` for documents labelled 0 or 1 in ``column``, excluding those with conflicting labels."""
    raw_labels = labels.select("doc_id", col(column).cast("int").alias("label"))
    valid_labels = raw_labels.where("doc_id is not null and label in (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.where("label = highest").drop("highest")


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in UTF-8 bytes."""
    n_rows, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return n_rows, n_bytes or 0


def task_count(spark: SparkSession, amount: float, per_task: int) -> int:
    """Return the task count for ``amount`` at about ``per_task`` each, at least the number of shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(amount / per_task),
    )
