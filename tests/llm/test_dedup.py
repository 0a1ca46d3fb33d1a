"""Test line and substring deduplication against brute-force references."""

import random
from collections import Counter

import pytest

from quotesieve.llm.line_dedup import remove_repeated_lines
from quotesieve.llm.repeats import PartitionLimits
from quotesieve.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import collect_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("side_by_side")


def covered_positions(spans):
    assert all(prev["end"] < curr["start"] for prev, curr in zip(spans, spans[1:]))
    return {pos for span in spans for pos in range(span["start"], span["end"])}


def test_removes_duplicate_line_windows_and_merges_overlaps(spark):
    cases = {
        1: ("a\nb\nc\nd", "a\nb\nc\nd"),
        2: ("x\n a\r\n\nb\nc\nd\ny\na\nb", "x\ny\na\nb"),
        3: ("z\nz\nz\nz\nz", "z"),
        4: ("a\nb\nc\nd", ""),
        5: ("\n\n\n\n\n", "\n\n\n\n\n"),
        None: ("b\nc\nd\nown", "own"),
    }
    result = remove_repeated_lines(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in cases.items()]
        )
    )
    assert dict(collect_tuples(result, "doc_id", "kept_text")) == {
        doc_id: expected for doc_id, (_, expected) in cases.items()
    }


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (n, "\n".join(rng.choices([*"abcdef", "", " a"], k=rng.randrange(15))))
        for n in range(150)
    ]
    rows += edge_case_rows()
    seen, removed_by_doc = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        non_blank = [
            (pos, line.strip())
            for pos, line in enumerate((row[1] or "").split("\n"))
            if line.strip()
        ]
        removed_by_doc[row] = set()
        for positions, lines in (
            zip(*window) for window in zip(non_blank, non_blank[1:], non_blank[2:])
        ):
            removed_by_doc[row].update(
                range(positions[0], positions[2] + 1) if lines in seen else ()
            )
            seen.add(lines)

    result = collect_rows(
        remove_repeated_lines(
            with_conflicting_columns(
                create_documents_df(spark, rows), "kept_text", "removed_spans"
            )
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        removed, lines = removed_by_doc[row["doc_id"], row["text"]], (
            row["text"].split("\n") if row["text"] else []
        )
        assert (
            covered_positions(row["removed_spans"]),
            row["n_removed"],
            row["n_lines"],
        ) == (removed, len(removed), len(lines))
        assert row["kept_text"] == (
            row["text"]
            and "\n".join(line for n, line in enumerate(lines) if n not in removed)
        )
        assert (row["key"], row["_key"], row["a.b"]) == ("mine", "mine", None)


@pytest.mark.parametrize(
    "limits",
    [
        PartitionLimits(),
        PartitionLimits(block_bytes=500, hashes_per_cell=20_000, fan_out=3),
    ],
)
def test_substring_dedup_matches_brute_force(spark, limits):
    rng = random.Random(2)
    passage = generate_text("passage", 9)
    rows = [(n, " ".join(rng.choices("abcA", k=rng.randrange(30)))) for n in range(150)]
    rows += [
        (
            200 + n,
            f"  {generate_text(n, 7)}\t{passage}\n\n{generate_text(-n - 0.5, 3)} ",
        )
        for n in range(80)
    ]
    rows += [
        *edge_case_rows(),
        (300, " ".join(split_words(generate_text("and its end", 30_000))[-8:])),
    ]

    def get_ngrams(text):
        words = split_words(text)
        return [tuple(words[start : start + 6]) for start in range(len(words) - 5)]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(text))
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "kept_text", "removed_spans", "n_words"
    )
    result = collect_rows(remove_repeated_passages(docs, window=6, limits=limits))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        words = split_words(row["text"])
        removed = {
            start + n
            for start, ngram in enumerate(get_ngrams(row["text"]))
            if counts[ngram] > 1
            for n in range(6)
        }
        assert (
            covered_positions(row["removed_spans"]),
            row["n_removed"],
            row["n_words"],
        ) == (removed, len(removed), len(words))
        assert split_words(row["kept_text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row["kept_text"] == row["text"]
        assert (row["key"], row["spans"]) == ("mine", "mine")
