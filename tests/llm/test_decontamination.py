"""Test benchmark decontamination against a brute-force reference."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quotesieve.llm.decontamination import BROADCAST_ROWS, find_contamination
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import create_df, collect_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("side_by_side")

ITEM_SCHEMA = "item_id bigint, text string"


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@pytest.mark.parametrize("broadcast_rows", [BROADCAST_ROWS, 5, 0])
def test_contamination_matches_brute_force(spark, broadcast_rows):
    rng = random.Random(3)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "B", "b", "é", "É"]) + rng.choice(" ,\n_")
            for _ in range(n_words)
        )

    items = [(n, make_text(rng.randrange(3, 12))) for n in range(20)]
    items += [
        (20, "Solo"),
        (21, "two words"),
        (22, "two words"),
        (22, "two words"),
        (23, None),
        (24, " ?! "),
    ]
    items += [
        (None, "nameless item"),
        (25, "ΟΔΟΣ"),
        (26, generate_text("and its end", 30_000)[-90:]),
        (27, generate_text("no id", 9)),
    ]
    rows = [(n, make_text(rng.randrange(40))) for n in range(150)] + edge_case_rows()
    rows += list(
        enumerate(
            [
                "SOLO",
                "two, Words two",
                "words two",
                "a nameless item",
                "ΟΔΟΣ.x",
                "οδος",
            ],
            200,
        )
    )

    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, normalized_words(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 4, 1) if words else 0):
            ngram_index[tuple(words[start : start + 5])].add(item_id)

    docs = with_conflicting_columns(
        create_documents_df(spark, rows),
        "n_hit",
        "item_ids",
        "n_words",
        "phrase",
        "item_id",
    )
    result = collect_rows(
        find_contamination(
            docs,
            create_df(spark, ITEM_SCHEMA, items),
            window=5,
            broadcast_rows=broadcast_rows,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert 20 < sum(row["contaminated"] for row in result) < 150
    for row in result:
        words = normalized_words(row["text"])
        ngrams = (
            (start, tuple(words[start : start + size]))
            for start in range(len(words))
            for size in range(1, 6)
        )
        matches = [(start, ngram) for start, ngram in ngrams if ngram in ngram_index]
        hit_positions = {
            start + n for start, ngram in matches for n in range(len(ngram))
        }
        assert {
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["end"])
        } == hit_positions
        assert (row["n_words"], row["n_hit"], row["contaminated"]) == (
            len(words),
            len(hit_positions),
            bool(hit_positions),
        )
        assert row["item_ids"] == sorted(
            {item_id for _, ngram in matches for item_id in ngram_index[ngram]} - {None}
        )
        assert (row["phrase"], row["item_id"]) == ("mine", "mine")


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        create_documents_df(spark, [(1, "some words")]),
        create_df(spark, ITEM_SCHEMA, []),
    )
    assert collect_tuples(result, "n_words", "n_hit", "item_ids", "contaminated") == [
        (2, 0, [], False)
    ]


def test_shared_template_reports_all_matching_item_ids(spark):
    template = generate_text("template", 30)
    items = [(n, f"{template} {generate_text(n, 10)}") for n in range(1000)] + [
        (1000, generate_text("own", 10))
    ]
    rows = [
        (1, template),
        (2, f"{generate_text(7, 10)} and {generate_text('own', 10)}"),
        (3, generate_text("clean", 50)),
    ]
    result = find_contamination(
        create_documents_df(spark, rows), create_df(spark, ITEM_SCHEMA, items)
    )
    expected = [(1, 30, list(range(1000))), (2, 20, [7, 1000]), (3, 0, [])]
    assert collect_tuples(result, "doc_id", "n_hit", "item_ids") == expected
