"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from quotesieve.llm.jaccard_join import near_duplicate_components
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import collect_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def apply_random_edits(rng, text, n_edits):
    words = split_words(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"new{rng.randrange(40)}"]
    return " ".join(words)


def make_corpus():
    """Build a large near-threshold cluster, a chain of edits, small clusters sharing a passage, and very short texts."""
    rng = random.Random(4)
    texts = [
        apply_random_edits(rng, generate_text("crowd", 100), rng.randrange(5))
        for _ in range(120)
    ]
    texts.append(generate_text("chain", 80))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    for cluster_id in range(30):
        base_text = f"{generate_text(cluster_id, rng.randrange(5, 60))} {generate_text('passage', 40)}"
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(3)) for _ in range(3)
        ]
    texts += ["One two", "one  TWO", "one", "É", "é", "a a a a a a a", "a a a a a"]
    texts += [
        " ".join(split_words(generate_text("edge", 30))[:n_words])
        for n_words in (15, 20, 23)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(), (9100, generate_text("no id", 60))]


@pytest.mark.parametrize(
    ("shingle", "percent", "sets_per_block"), [(4, 85, 8), (5, 80, 256)]
)
def test_components_match_brute_force(spark, shingle, percent, sets_per_block):
    rows, shingles = make_corpus(), {}
    for row in rows:
        words = split_words(ascii_lower(row[1]))
        shingles[row] = {
            tuple(words[n : n + shingle])
            for n in range(max(len(words) - shingle + 1, 1))
            if words
        }
    components = {row: {row} for row in shingles}
    for left, right in combinations(shingles, 2):
        n_common = len(shingles[left] & shingles[right])
        if n_common and 100 * n_common >= percent * (
            len(shingles[left]) + len(shingles[right]) - n_common
        ):
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )

    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "component_id", "root"
    )
    result = collect_rows(
        near_duplicate_components(docs, shingle, percent, sets_per_block)
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        doc_key = row["doc_id"], row["text"]
        min_doc_id = min(
            (doc_id for doc_id, _ in components[doc_key] if doc_id is not None),
            default=None,
        )
        assert (row["n_shingles"], row["component_id"]) == (
            len(shingles[doc_key]),
            min_doc_id,
        )
        assert (row["is_first"], row["root"]) == (min_doc_id == row["doc_id"], "mine")
