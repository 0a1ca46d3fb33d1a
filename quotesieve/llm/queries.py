"""Jobs that run each corpus operator over a full table, reporting texts and id lists as digests.

Each job takes the Spark session and the directory containing the corpus tables.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
)

from quotesieve.llm.alignment import (
    Columns,
    DerivedColumns,
    align_tokens,
    format_groups,
    count_links,
    score_links,
)
from quotesieve.llm.corpus import read_corpus_table
from quotesieve.llm.decontamination import find_contamination
from quotesieve.llm.encoding import resolve_tokenizer_path
from quotesieve.llm.jaccard_join import near_duplicate_components
from quotesieve.llm.line_dedup import remove_repeated_lines
from quotesieve.llm.mixing import cyclic_weights, mix_sources
from quotesieve.llm.packing import pack_documents
from quotesieve.llm.quality import score_quality
from quotesieve.llm.substring_dedup import remove_repeated_passages
from quotesieve.llm.token_counts import count_tokens, read_pieces
from quotesieve.llm.token_shards import TokenStore, write_token_store
from quotesieve.llm.toxicity import score_toxicity, train_toxicity_model
from quotesieve.llm.warc import read_archives, write_archives
from quotesieve.session import new_output_path, limit_arrow_batch_size, stage_as_parquet
from quotesieve.sources.outputs import replacing


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that duplicate an earlier three-line window, and hash the remaining text."""
    result = remove_repeated_lines(_read_documents(spark, data_dir), window=3)
    return result.select(
        "doc_id", "n_lines", "n_removed", _sha256(col("kept_text")).alias("kept_sha256")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark item's 10-gram, and hash the matching item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    result = find_contamination(_read_documents(spark, data_dir), benchmark, window=10)
    ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    return result.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        _sha256(ids_csv).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedy longest-match tokens using a 50k byte-level vocabulary."""
    pieces = read_pieces(resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return count_tokens(_read_documents(spark, data_dir), pieces).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a duplicated 35-word window, and hash the remaining words."""
    result = remove_repeated_passages(_read_documents(spark, data_dir), window=35)
    kept_words = array_join(regexp_extract_all("kept_text", lit(r"\S+"), 0), " ")
    return result.select(
        "doc_id", "n_words", "n_removed", _sha256(kept_words).alias("kept_sha256")
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write or overwrite the ``tokens`` store, then read back each document's location and checksum."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    output_dir = output_dir or new_output_path(spark, "tokens")
    with replacing(spark, output_dir, "tokens") as store_dir:
        write_token_store(
            _read_documents(spark, data_dir), store_dir, tokenizer_path, end_id=1
        )
    return TokenStore(spark, f"{output_dir}/tokens").checksums()


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to ``archives``, read them back, and return one row per record.

    Corrupt data is logged to ``gaps``. A rerun overwrites both outputs. Raises ``OSError`` if the number of
    records read differs from the number written.
    """
    output_dir = output_dir or new_output_path(spark, "warc")
    with replacing(spark, output_dir, "archives") as archive_dir:
        files = write_archives(
            read_corpus_table(spark, data_dir, "pages"),
            archive_dir,
            min_revisit_bytes=100,
        )
    records = read_archives(
        spark, f"{output_dir}/archives", quarantine_dir=output_dir, with_payloads=False
    ).records
    n_written = files.agg(F.sum("n_records")).first()[0] or 0
    n_read = records.count()
    if n_read != n_written:
        raise OSError(
            f"{n_read} of {n_written} records came back; see {output_dir}/gaps"
        )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and the isolation forest."""
    scored = score_quality(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "anomaly_score")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the third marked ``held_out`` are excluded from training."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, threshold=0.7).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 85% over four-word shingles."""
    result = near_duplicate_components(
        _read_documents(spark, data_dir), shingle=4, percent=85
    )
    return result.select("doc_id", "n_shingles", "component_id")


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens, and return each chunk's checksum and position."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pack_documents(
        _read_documents(spark, data_dir),
        tokenizer_path,
        end_id=2,
        capacity=1024,
        content=checksum,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words taken from each document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = _read_documents(spark, data_dir)
    mixed = mix_sources(docs, cyclic_weights(docs, [1, 2, 3]), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = align_tokens(
        _read_documents(spark, data_dir),
        *paths,
        DerivedColumns("groups_sha256 string", _group_digests),
    )
    # Limit memory use: each batch is copied several times in transit to a worker that also holds two tokenizers.
    with limit_arrow_batch_size(spark):
        doc_links = stage_as_parquet(
            aligned.select("doc_id", *count_cols, "groups_sha256", "links")
        )
        scored = stage_as_parquet(score_links(doc_links, count_links(doc_links)))
    return scored.select("doc_id", *count_cols, "n_best", "count_sum", "groups_sha256")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _group_digests(alignments: Columns) -> Columns:
    texts = format_groups(alignments).view(pa.binary()).to_pylist()
    digests = [hashlib.sha256(text).hexdigest() if text else "" for text in texts]
    return {"groups_sha256": pa.array(digests, pa.string())}


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
