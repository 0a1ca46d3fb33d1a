"""Test cross-tokenizer alignment against unchunked encoding by both libraries. Edge-case texts are synthetic."""

import hashlib
import random
from collections import Counter
from functools import cache, reduce
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quotesieve.llm import queries
from quotesieve.llm.alignment import (
    DerivedColumns,
    align_tokens,
    format_groups,
    count_links,
    score_links,
)
from quotesieve.llm.byte_tokens import ByteTokenizer
from quotesieve.llm.encoding import resolve_tokenizer_path
from quotesieve.llm.fragments import (
    Fragment,
    split_into_chunks,
    compose,
    build_fragments,
)
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    sample_data_dir,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_tuples

TEXT_FRAGMENTS = [
    *(
        "the",
        "Tokenisation",
        "it's",
        "'ll",
        "été",
        "한국어",
        "三国",
        "Привет",
        "😀",
        "é",
        "ｆ",
        "2024",
        "3.14",
    ),
    *(
        " ",
        " ",
        " ",
        " ",
        "  ",
        "     ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\xa0",
        "　",
        " ",
        "\x00",
        "�",
    ),
    *(
        ".",
        "!",
        ",",
        ");",
        "...",
        '"',
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "\x1c",
        "\x85",
        "﻿",
    ),
]


def tokenizer_files():
    return resolve_tokenizer_path("byte_bpe_50k.json"), resolve_tokenizer_path(
        "piece_bpe_32k.model"
    )


def random_text(seed, n_parts):
    return "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=n_parts))


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(tokenizer_files()[0])
    tokenizer_a.encode_special_tokens = True
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(remapped)
    }
    return (
        tokenizer_a,
        SentencePieceProcessor(model_file=tokenizer_files()[1]),
        char_to_byte,
    )


def reference_groups(text):
    if not text:
        return []
    tokenizer_a, tokenizer_b, char_to_byte = libraries()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    a_bytes = [
        bytes(map(char_to_byte.get, tokenizer_a.id_to_token(token))) for token in a_ids
    ]
    pieces = (
        (tokenizer_b.id_to_piece(token).replace("▁", " "), tokenizer_b.is_byte(token))
        for token in b_ids
    )
    b_bytes = [
        bytes([int(piece[1:5], 16)]) if is_byte else piece.encode()
        for piece, is_byte in pieces
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, side)), 1)}
        for side in (a_bytes, b_bytes)
    )
    boundaries = [
        (0, 0),
        *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
    ]
    return [
        (a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in zip(boundaries, boundaries[1:])
    ]


def reference_alignment(rows):
    aligned = [(doc_id, reference_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in aligned:
        yield {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(groups),
            "n_best": sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            "count_sum": sum(counts[a[-1], b[-1]] for a, b in groups),
            "groups": ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        }


def assert_aligned(spark, rows, **options):
    expected = list(reference_alignment(rows))
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "links", "sizes", "n_a", "context", "end"
    )
    derived_cols = DerivedColumns(
        "groups string", lambda alignments: {"groups": format_groups(alignments)}
    )
    aligned = align_tokens(docs, *tokenizer_files(), derived_cols, **options).cache()
    assert_same_rows(
        score_links(aligned, count_links(aligned)).select(*expected[0]), expected
    )
    aligned.unpersist()


@pytest.mark.parametrize(("chunk_bytes", "fan_in"), [(1 << 15, 16), (64, 2), (7, 5)])
@pytest.mark.usefixtures("side_by_side")
def test_alignment_matches_reference_for_any_chunk_size_and_fan_in(
    spark, chunk_bytes, fan_in
):
    rows = [(n, random_text(n, n)) for n in range(120)] + [
        (200 + n, part) for n, part in enumerate(TEXT_FRAGMENTS)
    ]
    rows += [
        (300, f"{generate_text(1, 40)} a ▁ b {generate_text(2, 40)}"),
        (301, "▁"),
        *edge_case_rows()[:-1],
    ]
    assert_aligned(spark, rows, chunk_bytes=chunk_bytes, fan_in=fan_in)


@pytest.mark.usefixtures("side_by_side")
def test_aligns_long_text_with_long_word(spark):
    assert_aligned(
        spark,
        [
            (
                1,
                f"{generate_text(1, 2_000)} {'x' * 200_000} {generate_text(2, 60_000)}",
            ),
            (2, "short"),
        ],
    )


@pytest.mark.usefixtures("side_by_side")
def test_flags_texts_that_do_not_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "plain words"),
        (4, "a▁b"),
        (5, "one two three ▁ four five six"),
    ]
    aligned = align_tokens(
        create_documents_df(spark, rows), *tokenizer_files(), chunk_bytes=8
    )
    assert collect_tuples(aligned, "doc_id", "faithful") == [
        (n, n < 4) for n in range(1, 6)
    ]


@pytest.mark.usefixtures("side_by_side")
def test_unseen_links_score_zero(spark):
    known, other = (
        align_tokens(create_documents_df(spark, [(1, text)]), *tokenizer_files())
        for text in ("the the", "the cat")
    )
    assert collect_tuples(
        score_links(other, count_links(known)), "n_links", "n_best", "count_sum"
    ) == [(2, 1, 2)]


@pytest.mark.usefixtures("side_by_side")
def test_job_matches_reference_on_sample_corpus(spark):
    docs = pq.read_table(f"{sample_data_dir()}/documents.parquet")
    expected = list(
        reference_alignment(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    )
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()
    assert_same_rows(queries.tokenizer_alignment(spark, sample_data_dir()), expected)


def test_fragments_form_a_monoid():
    tokenizers = [ByteTokenizer(Path(path).read_bytes()) for path in tokenizer_files()]
    rng = random.Random(5)

    def make_fragments(text, chunk_bytes):
        chunks = pa.RecordBatch.from_pylist(
            [chunk._asdict() for chunk in split_into_chunks(text, chunk_bytes)]
        )
        return [
            Fragment(**row)
            for row in pa.record_batch(build_fragments(chunks, tokenizers)).to_pylist()
        ]

    n_open_suffixes = 0
    for seed in range(40):
        text = f" {random_text(seed, 80)}".encode()
        (expected,), parts = make_fragments(text, len(text)), make_fragments(
            text, rng.randint(1, 9)
        )
        n_open_suffixes += sum(part.sizes[-8:] != bytes(8) for part in parts)
        assert reduce(compose, [Fragment(), *parts, Fragment()]) == expected
        while len(parts) > 1:
            pos = rng.randrange(len(parts) - 1)
            parts[pos : pos + 2] = [compose(*parts[pos : pos + 2])]
        assert parts == [expected]
    assert n_open_suffixes > 100
