"""Test Python worker memory usage in the corpus pipeline, using synthetic texts."""

import resource
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from quotesieve.llm import corpus, packing, repeats, words
from tests.llm.corpora import create_documents_df, generate_text
from tests.llm.test_pipeline import write_tables

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def resident_mb():
    return (
        int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize()
        >> 20
    )


@pytest.mark.parametrize(
    ("stage", "reader"),
    [
        (corpus_pipeline.keep_good_documents, corpus),
        (corpus_pipeline.keep_one_of_each_group, repeats),
        (corpus_pipeline.pack_sequences, packing),
    ],
)
def test_large_partition_is_fully_processed_in_small_batches(
    spark, tmp_path, monkeypatch, stage, reader
):
    rows = [(n, generate_text(n, 2_500)) for n in range(400)]
    log_path = tmp_path / "batch sizes"
    original_batch_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)

    def iter_blocks_with_logging(texts, *args):
        with log_path.open("a") as log_file:
            print(sum(len(text.encode()) for text in texts.to_pylist()), file=log_file)
        return words.text_blocks(texts, *args)

    # The patched attribute must match the name under which the reader module imports text_blocks.
    monkeypatch.setattr(reader, "text_blocks", iter_blocks_with_logging)
    result = stage(
        spark, create_documents_df(spark, rows).coalesce(1), write_tables(tmp_path)
    )
    assert {row.doc_id for row in result.select("doc_id").collect()} == set(range(400))
    batch_sizes = list(map(int, log_path.read_text().split()))
    assert sum(batch_sizes) == sum(len(text.encode()) for _, text in rows) > 6 << 20
    assert max(batch_sizes) < 3 << 20
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_batch_limit


@pytest.mark.parametrize(
    "allocate", [lambda: b"x" * 50_000, lambda: pa.array([b"x" * 50_000])]
)
def test_freed_memory_is_released_to_os(allocate):
    values = [allocate() for _ in range(2_000)]
    rss_before_mb = resident_mb()
    # Keep the last allocation alive so the allocator cannot simply trim the top of the heap.
    del values[:-1]
    words.release_freed_memory()
    assert resident_mb() < rss_before_mb - 50
