"""Toxicity scoring: train a recurrent network on a bounded sample of labelled documents, then score the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from quotesieve.llm.corpus import get_consistent_labels, text_or_empty, with_measures
from quotesieve.llm.toxicity_model import Settings, ToxicityModel, fit_model
from quotesieve.operators.relational import first_per_key, union_by_name
from quotesieve.session import stage_as_parquet


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 2_500,
    bytes_per_label: int = 8 << 20,
    settings: Settings = Settings(),
) -> ToxicityModel:
    """Train on the documents that have a ``doc_id, toxic`` row in ``labels``, using only their text as input.

    Training runs on the driver, on at most ``texts_per_label`` whole texts and ``bytes_per_label`` bytes per label,
    sampled by text hash. Texts are deduplicated, and those with conflicting labels are dropped.
    Null or contradictory labels, labels without an id, and null or empty texts are ignored. If either class ends
    up empty, the model predicts every text as non-toxic.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "lot", xxhash64("text")
    )
    sizes = texts.select("doc_id", "lot", octet_length("text").alias("size"))
    labelled = sizes.filter(col("size").between(1, bytes_per_label)).join(
        get_consistent_labels(labels, "toxic"), "doc_id"
    )
    by_text = labelled.groupBy("lot", "size").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    candidates = stage_as_parquet(by_text.filter("label = highest"))

    candidates_by_label = [candidates.filter(col("label") == label) for label in (0, 1)]
    stratified = union_by_name(
        df.orderBy("lot").limit(texts_per_label) for df in candidates_by_label
    )
    running_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("lot"))
    sample_keys = (
        stratified.withColumn("so_far", running_bytes)
        .filter(col("so_far") <= bytes_per_label)
        .select("lot", "label")
    )
    # Safe to broadcast: ``sample_keys`` has at most ``2 * texts_per_label`` rows.
    sample = first_per_key(
        texts.join(broadcast(sample_keys), "lot"), ["lot"], ["doc_id"]
    ).select("lot", "label", "text")

    table = sample.toArrow().sort_by("lot")
    return fit_model(
        table["text"].combine_chunks().cast(pa.string()),
        np.asarray(table["label"], np.int64),
        settings,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1), ``worst_window_start`` (a word offset), ``n_windows`` and ``predicted`` (1 or 0).

    Every sliding window is scored, regardless of text length, and the first highest-scoring one is reported. Scores
    at or above ``threshold`` are toxic. A null text, or one without words, scores 0. Each row is scored from its
    text alone, independent of its id and without a shuffle. Other columns pass through unless an output column
    overwrites them. Empty input produces empty output.
    """
    scored = with_measures(
        docs, model.score, "score double, worst_window_start bigint, n_windows bigint"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
