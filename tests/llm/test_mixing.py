"""Test source mixing against an exact water-filling reference, using synthetic corpora."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from quotesieve.llm import queries
from quotesieve.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from tests.llm.corpora import (
    edge_case_rows,
    sample_data_dir,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import create_df, collect_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("side_by_side")

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {
    "hot": 1.0,
    "middling": 2.0,
    "scarce": 3.0,
    "rare": 9.0,
    None: 1.0,
    "wordless": 5.0,
}


def skewed_rows():
    rng = random.Random(1)
    counts = {
        "hot": 1500,
        "middling": 400,
        "scarce": 200,
        "rare": 20,
        None: 300,
        "unweighted": 10,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]
    return [*rows, (-1, " ", "wordless")]


def weights(spark, weight_rows=WEIGHTS.items()):
    return create_df(spark, "source string, weight double", list(weight_rows))


def exact_targets(sizes, source_weights, budget, max_epochs=3):
    targets = dict.fromkeys(sizes, Fraction(0))
    uncapped, excess = {
        source for source in sizes if source_weights.get(source)
    }, Fraction(budget)
    while excess and uncapped:
        total_weight = sum(Fraction(source_weights[source]) for source in uncapped)
        for source in uncapped:
            targets[source] += excess * Fraction(source_weights[source]) / total_weight
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        excess = sum(
            targets[source] - max_epochs * sizes[source] for source in over_cap
        )
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return {source: float(target) for source, target in targets.items()}


def assert_mixed(mixed, rows, source_weights, budget=None):
    """Check the mix against the reference targets and return the absolute error for each source."""
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for row in mixed:
        rows_by_source[row["source"]].append(row)
    assert Counter((row["doc_id"], row["size"]) for row in mixed) == Counter(
        (n, len(split_words(t))) for n, t, _ in rows
    )

    targets = exact_targets(
        sizes, source_weights, sizes.total() if budget is None else budget
    )
    errors = {}
    for source, source_rows in rows_by_source.items():
        full_epochs = targets[source] // max(sizes[source], 1)
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(targets[source], rel=1e-12),
            )
            assert row["copies"] in (
                (full_epochs, full_epochs + 1) if row["size"] else (0,)
            )
            assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        errors[source] = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert errors[source] <= max(row["size"] for row in source_rows) / 2
    return errors


@pytest.mark.parametrize("budget", [None, 0, 5_000, 150_000, 10**9])
def test_mix_meets_exact_water_filling_targets(spark, budget):
    mixed_df = mix_sources(
        create_df(spark, DOCUMENT_SCHEMA, skewed_rows()), weights(spark), budget
    )
    assert (
        max(
            assert_mixed(
                collect_rows(mixed_df), skewed_rows(), WEIGHTS, budget
            ).values()
        )
        <= 5
    )


def test_sampling_depends_only_on_seed(spark, small_tasks):
    docs = create_df(spark, DOCUMENT_SCHEMA, skewed_rows())

    def get_copy_counts(df, **options):
        mixed = collect_rows(mix_sources(df, weights(spark), lot_size=16, **options))
        assert_mixed(mixed, skewed_rows(), WEIGHTS)
        return {row["doc_id"]: row["copies"] for row in mixed}

    assert (
        get_copy_counts(docs.repartition(5), broadcast_sources=2)
        == get_copy_counts(docs)
        != get_copy_counts(docs, seed=1)
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", "'' as text", "string(id div 100) as source"
    )
    size = when(col("doc_id") % 2 == 0, 50).otherwise(1)
    mixed_df = mix_sources(
        docs, cyclic_weights(docs, [1]), budget=0.3 * 510_000, size=size
    )
    assert dict(
        collect_tuples(mixed_df.groupBy("size").avg("copies"))
    ) == pytest.approx({1: 0.3, 50: 0.3}, abs=0.03)


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (doc_id, text, source)
        for doc_id, text in edge_case_rows()
        for source in ("a", None)
    ] + [(1, "x y", "b")]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows),
        "target",
        "taken",
        "copies",
        "draw",
        "weight",
        "_key_",
    )
    weight_rows = [
        ("a", 1.0),
        ("a", 2.0),
        (None, 1.0),
        ("b", None),
        ("b", -1.0),
        ("b", float("nan")),
        ("absent", 4.0),
    ]
    mixed_df = mix_sources(docs, weights(spark, weight_rows))
    actual = collect_rows(mixed_df.drop("text"))
    assert_mixed(actual, rows, {"a": 3, None: 1})
    assert {
        (row["draw"], row["weight"], row["_key"], row["_key_"]) for row in actual
    } == {("mine",) * 4}
    expected_epochs = Counter(
        (row["doc_id"], epoch) for row in actual for epoch in range(row["copies"])
    )
    assert (
        Counter(collect_tuples(repeat_documents(mixed_df), "doc_id", "epoch"))
        == expected_epochs
    )


def test_cyclic_weights_are_assigned_in_code_point_order(spark, small_tasks):
    names = [
        *sorted(["", "B", "a", "é", "￿", "😀", *(f"s{n}" for n in range(30))]),
        None,
    ]
    docs = create_df(spark, "source string", [(name,) for name in names * 2])
    assert dict(collect_tuples(cyclic_weights(docs, [1, 2, 3]))) == {
        name: n % 3 + 1 for n, name in enumerate(names)
    }


def test_source_mix_meets_targets_on_sample_corpus(spark):
    input_rows = pq.read_table(
        f"{sample_data_dir()}/documents.parquet", columns=["doc_id", "text", "source"]
    ).to_pylist()
    source_by_id = {row["doc_id"]: row["source"] for row in input_rows}
    mixed = [
        row | {"source": source_by_id[row["doc_id"]]}
        for row in collect_rows(queries.source_mix(spark, sample_data_dir()))
    ]
    source_weights = {
        source: n % 3 + 1 for n, source in enumerate(sorted(set(source_by_id.values())))
    }
    assert (
        max(
            assert_mixed(
                mixed, [tuple(row.values()) for row in input_rows], source_weights
            ).values()
        )
        <= 50
    )
