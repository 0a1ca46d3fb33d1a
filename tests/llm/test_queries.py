"""Test the corpus jobs on the sample tables against reference SQL, direct tokenizer output or labels."""

import struct
import zlib
from collections import Counter
from itertools import accumulate
from operator import itemgetter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quotesieve.llm import queries, queries_sql
from quotesieve.llm.corpus import SCHEMAS
from quotesieve.llm.encoding import resolve_tokenizer_path
from tests.llm.corpora import sample_data_dir
from tests.support.tables import (
    arrow_table,
    assert_same_rows,
    collect_rows,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

SQL_BY_QUERY = {
    queries.line_dedup: queries_sql.LINE_DEDUP,
    queries.decontamination: queries_sql.DECONTAMINATION,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.warc_round_trip: queries_sql.WARC_RECORDS,
    queries.jaccard_join: queries_sql.JACCARD_COMPONENTS,
}
QUERIES_WITHOUT_SQL = [
    queries.token_counts,
    queries.token_shards,
    queries.quality_rules,
    queries.toxicity,
    queries.sequence_packing,
    queries.source_mix,
    queries.tokenizer_alignment,
]


def load_labels(label_column):
    table = pq.read_table(f"{sample_data_dir()}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[label_column].to_pylist()))


def sample_texts():
    table = pq.read_table(f"{sample_data_dir()}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def reference_token_ids(tokenizer_name, end_id):
    encode = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name)).encode
    return {
        doc_id: [*encode(text, add_special_tokens=False).ids, end_id]
        for doc_id, text in sample_texts().items()
    }


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_job_matches_sql(spark, query):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.from_arrow(
            pq.read_table(f"{sample_data_dir()}/{name}.parquet")
        ).create(name)
    assert_same_rows(
        query(spark, sample_data_dir()),
        connection.sql(SQL_BY_QUERY[query]).to_arrow_table().to_pylist(),
    )


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    for name, schema in SCHEMAS.items():
        pq.write_table(arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("held_out", [False, True])
def test_quality_predictions_match_labels(spark, tmp_path, held_out):
    quality_labels = load_labels("quality")
    eval_ids = {doc_id for doc_id in quality_labels if doc_id % 3 == 0 or not held_out}
    train_labels = [
        (doc_id, label)
        for doc_id, label in quality_labels.items()
        if not (held_out and doc_id in eval_ids)
    ]
    pq.write_table(
        arrow_table(SCHEMAS["labels"], train_labels), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_data_dir()}/documents.parquet"
    )

    eval_rows = [
        row
        for row in collect_rows(queries.quality_rules(spark, str(tmp_path)))
        if row["doc_id"] in eval_ids
    ]
    assert not any(row["kept"] for row in eval_rows if row["base_failed"])
    correct = [
        row["kept"] == quality_labels[row["doc_id"]]
        for row in eval_rows
        if not row["base_failed"]
    ]
    assert sum(correct) / len(correct) >= 0.99


def test_token_store_matches_tokenizer_output(spark):
    encoded = reference_token_ids("word_bpe_49k.json", end_id=1)
    starts = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]
    assert collect_tuples(queries.token_shards(spark, sample_data_dir())) == expected


def test_packed_pieces_match_tokenizer_output(spark):
    encoded = reference_token_ids("byte_bpe_50k.json", end_id=2)
    n_packed = Counter()
    sequence_lengths = Counter()
    pieces = collect_rows(queries.sequence_packing(spark, sample_data_dir()))
    for piece in sorted(pieces, key=itemgetter("piece")):
        assert piece["start"] == n_packed[piece["doc_id"]]
        n_packed[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == checksum(
            encoded[piece["doc_id"]][piece["start"] : n_packed[piece["doc_id"]]]
        )
    for piece in sorted(pieces, key=itemgetter("offset")):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert n_packed == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert (
        max(sequence_lengths.values()) <= 1024
        and len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 1024
    )


def test_detects_toxicity_in_held_out_documents(spark):
    toxic_labels = load_labels("toxic")
    scored_rows = collect_rows(queries.toxicity(spark, sample_data_dir()))
    assert all(
        row["predicted"] == (row["score"] >= 0.7) and 0 <= row["score"] <= 1
        for row in scored_rows
    )
    held_out = [row for row in scored_rows if row["held_out"]]
    non_toxic_preds, toxic_preds = (
        [
            row["predicted"]
            for row in held_out
            if toxic_labels.get(row["doc_id"]) == label
        ]
        for label in (0, 1)
    )
    assert sum(toxic_preds) / len(toxic_preds) >= 0.75
    assert sum(non_toxic_preds) / len(non_toxic_preds) <= 0.06
