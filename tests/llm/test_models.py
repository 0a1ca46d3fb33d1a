"""Test quality statistics against brute force, and the quality and toxicity models on synthetic held-out texts."""

import math
import random
import re
from collections import Counter
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest

from quotesieve.llm.corpus import SCHEMAS
from quotesieve.llm.isolation_forest import grow_forest
from quotesieve.llm.quality import calibrate_threshold, score_quality
from quotesieve.llm.recurrent import backward, forward, init_weights
from quotesieve.llm.toxicity import score_toxicity, train_toxicity_model
from quotesieve.llm.toxicity_model import Settings, fit_model
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import create_df, collect_rows, collect_tuples


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


@pytest.mark.usefixtures("side_by_side")
def test_statistics_match_brute_force_and_only_rules_apply_without_labels(spark):
    rng = random.Random(6)
    fragments = [*"   \n\n\t\r\xa0abcdefé😀#|", "\nline\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(400)))) for n in range(100)
    ] + edge_case_rows()
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "n_words", "base_failed"
    )
    result = collect_rows(score_quality(docs, create_df(spark, SCHEMAS["labels"], [])))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        expected = reference_statistics(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert (row["kept"], row["label"]) == (not row["base_failed"], "mine")


@pytest.mark.usefixtures("side_by_side")
def test_isolation_forest_rejects_unlabelled_junk_and_keeps_prose_of_any_length(spark):
    def make_text(n):
        separator = {0: " | ", 1: "$$$ "}.get(n % 10)
        return (
            separator.join(split_words(generate_text(n, 80)))
            if separator
            else generate_text(n, 20_000 if n == 299 else 60 + n)
        )

    labels = [(n, int(n % 10 > 1), 0) for n in range(150)]
    labels += [
        (2, 1, 0),
        (200, 0, 0),
        (200, 1, 0),
        (202, None, None),
        (None, 0, 0),
        (7777, 0, 0),
    ]
    docs = create_documents_df(spark, [(n, make_text(n)) for n in range(300)])
    scored_df = score_quality(
        docs, create_df(spark, SCHEMAS["labels"], labels), training_rows=100
    )
    assert collect_tuples(scored_df, "doc_id", "kept") == [
        (n, n % 10 > 1) for n in range(300)
    ]


def test_anomaly_score_increases_with_distance_from_training_data():
    points = np.random.default_rng(0).normal(size=(1000, 2))
    scores = grow_forest(points, np.full(2, -20.0), np.full(2, 20.0)).scores(
        np.array([[0, 0], [4, 0], [15, 15]])
    )
    assert 0 < scores[0] < scores[1] < scores[2] < 1


def test_isolation_forest_scores_match_reference_traversal():
    rng = np.random.default_rng(2)
    train_points = rng.normal(size=(60, 3))
    test_points = rng.normal(scale=3, size=(40, 3))
    forest = grow_forest(
        train_points, np.full(3, -9.0), np.full(3, 9.0), n_trees=25, per_tree=64
    )

    def average_path_length(n):
        return (
            max(n - 1, 0)
            if n <= 2
            else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        )

    def path_length(point, features, thresholds):
        node, depth, node_samples = 1, 0, list(train_points)
        while len(node_samples) > 1 and depth < 6:
            is_above = point[features[node]] > thresholds[node]
            node_samples = [
                sample
                for sample in node_samples
                if (sample[features[node]] > thresholds[node]) == is_above
            ]
            node, depth = 2 * node + is_above, depth + 1
        return depth + average_path_length(len(node_samples))

    lengths = [
        np.mean(
            [path_length(point, *tree) for tree in zip(forest.features, forest.cuts)]
        )
        for point in test_points
    ]
    assert forest.scores(test_points) == pytest.approx(
        [2 ** (-length / average_path_length(60)) for length in lengths]
    )


@pytest.mark.usefixtures("side_by_side")
def test_calibrated_threshold_maximizes_balanced_accuracy(spark):
    rng = random.Random(3)
    rows = [
        (label, round(rng.gauss(0.6 - label / 8, 0.06), 2) + 0.0005)
        for label in [1] * 300 + [0] * 40
    ]

    def balanced_accuracy(threshold):
        return sum(
            (score < threshold) / 300 if label else (score >= threshold) / 40
            for label, score in rows
        )

    threshold = calibrate_threshold(create_df(spark, "label int, score double", rows))
    assert balanced_accuracy(threshold) == pytest.approx(
        max(balanced_accuracy(score) for _, score in rows)
    )


def reference_toxicity(model, text):
    """Compute the toxicity score with explicit loops over windows, directions and words."""
    weights = model.weights
    hidden_size = model.settings.hidden_size
    word_vectors = dict(zip(model.known_words.to_pylist(), model.word_table))
    ngram_vectors = dict(zip(model.known_grams.to_pylist(), model.gram_table))
    zero_vector = np.zeros(model.settings.embedding_size)

    def embed_word(word):
        padded = f" {word} ".encode()
        ngrams = (
            padded[start : start + n]
            for n in (4, 6)
            for start in range(len(padded) - n + 1)
        )
        ngram_sum = sum(
            (
                ngram_vectors.get(int.from_bytes(ngram, "little"), zero_vector)
                for ngram in ngrams
            ),
            zero_vector,
        )
        return np.concatenate([word_vectors.get(word, zero_vector), ngram_sum])

    def run_gru(vectors, direction):
        state = np.zeros(hidden_size)
        for vector in vectors:
            input_proj = np.split(
                weights["input"][direction] @ vector + weights["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def score_window(window):
        window = window + [np.tile(zero_vector, 2)] * (
            model.settings.window - len(window)
        )
        hidden_states = np.hstack(
            [list(run_gru(window, 0)), list(run_gru(window[::-1], 1))[::-1]]
        )
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
        )
        return 1 / (
            1 + math.exp(-pooled @ weights["output"] - weights["output_bias"][0])
        )

    vectors, scores, start = (
        [embed_word(word.lower().strip(punctuation)) for word in split_words(text)],
        [],
        0,
    )
    while not scores or start - model.settings.stride + model.settings.window < len(
        vectors
    ):
        scores.append(score_window(vectors[start : start + model.settings.window]))
        start += model.settings.stride
    return max(scores)


def test_toxicity_scores_match_reference_implementation():
    def make_text(n, n_words):
        words = split_words(generate_text(n, n_words))
        return " ".join(
            [*words[: n % n_words], *["Zorgwumps!"] * (n % 2), *words[n % n_words :]]
        )

    model = fit_model(
        pa.array([make_text(n, 50) for n in range(80)]),
        np.arange(80) % 2,
        Settings(steps=30),
    )
    texts = [
        make_text(n, n_words)
        for n_words in (1, 31, 32, 33, 56, 57, 200)
        for n in (196, 199)
    ]
    expected = [reference_toxicity(model, text) for text in texts]
    assert model.score(pa.array(texts))["score"] == pytest.approx(expected, rel=1e-4)
    assert min(expected) < 0.3 < 0.7 < max(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = backward(
        weights, forward(weights, inputs, keep_steps=True), d_logits
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            baseline = forward(weights, inputs).logits @ d_logits
            values[index] += 1e-7
            numerical_gradient = (
                forward(weights, inputs).logits @ d_logits - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.usefixtures("side_by_side")
def test_detects_toxic_words_at_any_position_and_with_unseen_suffixes(spark):
    rng = random.Random(7)

    def make_text(n, suffixes):
        words = split_words(generate_text(n, rng.randrange(20, 120)))
        for _ in range(2 * (n % 3 == 0)):
            words.insert(rng.randrange(len(words)), f"zorgwump{rng.choice(suffixes)}")
        return " ".join(words)

    train_rows = [(n, make_text(n, ["", "s", "ish"])) for n in range(240)]
    labels = [(n, 1, int(n % 3 == 0)) for n in range(240)] + [
        (1, 1, 1),
        (9001, 1, 1),
        (None, 1, 1),
        (9004, 1, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, train_rows + edge_case_rows()), "lot", "toxic"
    )
    model = train_toxicity_model(
        docs,
        create_df(spark, SCHEMAS["labels"], labels),
        100,
        settings=Settings(steps=100),
    )

    test_rows = [(n, make_text(n, ["ing", "er!"])) for n in range(300, 390)] + [
        (600, generate_text("long", 50_000) + " Zorgwump")
    ]
    rows = test_rows + edge_case_rows()
    result = collect_rows(
        score_toxicity(
            with_conflicting_columns(
                create_documents_df(spark, rows), "score", "predicted"
            ),
            model,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert sorted(row["doc_id"] for row in result if row["predicted"]) == [
        n for n, _ in test_rows if n % 3 == 0
    ]
    assert {row["score"] for row in result if not split_words(row["text"])} == {0}
    assert (
        next(row for row in result if row["doc_id"] == 600)["worst_window_start"]
        > 49_950
    )


@pytest.mark.usefixtures("side_by_side")
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark):
    docs = create_documents_df(spark, [(1, "some words"), (2, "others")])
    model = train_toxicity_model(docs, create_df(spark, SCHEMAS["labels"], [(1, 1, 0)]))
    assert collect_tuples(score_toxicity(docs, model), "predicted") == [(0,), (0,)]
