"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
All stages except the last preserve arbitrary input columns and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, struct, when

from quotesieve.llm.corpus import read_corpus_table
from quotesieve.llm.decontamination import find_contamination
from quotesieve.llm.encoding import resolve_tokenizer_path
from quotesieve.llm.jaccard_join import drop_near_duplicates
from quotesieve.llm.line_dedup import remove_repeated_lines
from quotesieve.llm.packing import pack_documents
from quotesieve.llm.quality import BaseRules, drop_low_quality
from quotesieve.session import stage_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the isolation forest, including null and empty texts.

    Very long texts are scored in full using ratios, so they are not dropped for their length. Null ids are allowed.
    Duplicate texts and duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents that become too short.

    A shortened document is dropped if it falls below the quality rules' minimum word count, typically when only the
    edited lines of a near-duplicate remain. Otherwise its ``n_chars`` is recomputed. Unmodified documents pass through,
    even if they are null, empty, very long or duplicate rows. Occurrences are ordered by ascending id, nulls last.
    """
    is_shortened = col("n_removed") > 0
    has_min_words = regexp_count("kept_text", lit(r"\S+")) >= BaseRules().min_words
    deduplicated_df = remove_repeated_lines(_nest_rows(docs), window=3).filter(
        ~is_shortened | has_min_words
    )
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_shortened, n_chars).otherwise(col("row.n_chars"))
        )
    return deduplicated_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match if their five-word shingle sets have a Jaccard similarity of at least 80%. Null ids sort last,
    duplicate rows are kept once, and null and empty texts never match.
    """
    return drop_near_duplicates(docs, shingle=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains ten consecutive words from a benchmark item, regardless of text length.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    flagged_df = find_contamination(
        _nest_rows(docs), read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )
    return flagged_df.filter("not contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, split it into chunks, and pack the chunks into sequences of 1,024 tokens.

    Null and empty texts yield only the EOS token, very long texts span multiple chunks, and duplicate rows are
    each packed separately.
    """
    return pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2, capacity=1024
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the checkpoint directory as Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    # The packing stage materializes its own output.
    return packing_stage(spark, docs, sf_dir)


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct of all input columns, so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
