"""Compare the generic operators with brute-force results on skewed data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, spark_partition_id

from quotesieve.operators.components import find_component_roots
from quotesieve.operators.kmeans import with_clusters
from quotesieve.operators.neighbours import salt_skewed_tiles, find_nearest_neighbours
from quotesieve.operators.ranking import SortKey, with_ranks
from quotesieve.operators.regression import fit_least_squares
from quotesieve.operators.relational import split_by_range
from quotesieve.operators.skew import (
    join_in_blocks,
    with_group_totals,
    with_running_total,
    with_range_slices,
)
from quotesieve.operators.skyline import compute_skyline
from quotesieve.session import ROWS_PER_TASK
from tests.support.sessions import settings
from tests.support.tables import (
    assert_same_rows,
    create_df,
    collect_rows,
    collect_tuples,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which most rows share a group and about half share a value."""
    rng = random.Random(5)
    values = [0.0] * 10 + [
        -0.0,
        None,
        math.nan,
        math.inf,
        *(rng.random() for _ in range(7)),
    ]
    texts = [None, "", "a", 'b"\n', "가", "😀"]
    rows = [
        (key, *map(rng.choice, ([1] * 8 + [2, None], values, texts)))
        for key in range(900)
    ]
    return create_df(spark, "key long, part int, value double, text string", rows)


def test_ranks_match_window_ranks_on_skewed_data(lopsided, small_tasks):
    sort_orders = {
        "tied": [SortKey("value", descending=True)],
        "unique": [SortKey("text", descending=True), SortKey("value"), SortKey("key")],
    }
    rank_cols = {
        name: F.rank().over(
            Window.partitionBy("part").orderBy(*[key.expression() for key in sort_keys])
        )
        for name, sort_keys in sort_orders.items()
    }
    assert_same_rows(
        with_ranks(lopsided, ["part"], sort_orders, scatter_ties_by="key"),
        lopsided.withColumns(rank_cols),
    )


def test_ranking_distributes_fully_tied_group_across_partitions(spark, small_tasks):
    tied_df = spark.range(4000).selectExpr(
        "id", "id div 4000 as part", "id div 4000 as value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_ranks(
            tied_df, ["part"], {"rank": [SortKey("value")]}, scatter_ties_by="id"
        )
        partition_sizes = Counter(
            collect_tuples(ranked_df, "rank", spark_partition_id())
        )
    assert {rank for rank, _ in partition_sizes} == {1}
    assert max(partition_sizes.values()) < 4000 / 5


def test_group_totals_match_window_totals_on_skewed_data(lopsided, small_tasks):
    df = lopsided.filter("part is not null")
    window = Window.partitionBy("part")
    actual_df = with_group_totals(
        df, ["part"], {"n": (F.sum, lit(1)), "last": (F.max, "text")}, most_rows=900
    )
    expected_df = df.withColumns(
        {"n": count("*").over(window), "last": F.max("text").over(window)}
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("aggregate", [F.max, F.sum])
def test_running_totals_match_window_totals_on_skewed_data(
    lopsided, small_tasks, aggregate
):
    df = lopsided.filter("part is not null")
    value = length("text") * col("key")
    preceding_window = (
        Window.partitionBy("part")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_running_total(
        df, ["part"], "key", "total", aggregate, value, most_rows=900
    )
    assert_same_rows(
        actual_df, df.withColumn("total", aggregate(value).over(preceding_window))
    )


def test_range_slice_sizes_stay_bounded_for_sparse_values(spark, small_tasks):
    sparse_df = spark.range(600).selectExpr(
        "'hot' as code", "id * id * id * 1000003 as serial"
    )
    slice_sizes = Counter(
        collect_tuples(with_range_slices(sparse_df, ["code", "serial"], 600), "_slice")
    )
    assert max(slice_sizes.values()) <= 2 * 12


def test_running_total_distributes_hot_key_with_sparse_ids(spark, small_tasks):
    sparse_df = spark.range(600).selectExpr(
        "'hot' as code", "id", "id * id * id * 1000003 as serial"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_total(
            sparse_df, ["code"], "serial", "n_before", F.sum, lit(1), most_rows=600
        )
        rows = collect_tuples(totals_df, "id", "n_before", spark_partition_id())
    assert [n_before for _, n_before, _ in rows] == [None, *range(1, 600)]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 600 / 3


def test_block_join_distributes_hot_key_across_partitions(spark):
    left = spark.range(210).selectExpr("greatest(id - 199, 0) as key", "id as one")
    right = spark.range(155).selectExpr("greatest(id - 149, 0) as key", "id as other")
    with settings(spark, {ROWS_PER_TASK: "900"}):
        pairs = collect_tuples(
            join_in_blocks(left, right, ["key"], 200),
            "key",
            "one",
            "other",
            spark_partition_id(),
        )
    assert [pair[:3] for pair in pairs] == collect_tuples(left.join(right, "key"))
    assert max(Counter(pair[3] for pair in pairs).values()) < len(pairs) / 5


def test_range_splits_contain_every_row_once_in_order(lopsided):
    splits = [
        collect_tuples(split_df, "key")
        for split_df in split_by_range(lopsided, "key", 3)
    ]
    assert [len(split) for split in splits] == [300, 300, 300]
    assert [key for split in splits for (key,) in split] == list(range(900))


@pytest.mark.usefixtures("side_by_side")
def test_skyline_matches_brute_force_on_anticorrelated_costs(spark, small_tasks):
    rng = random.Random(2)
    pairs = (rng.choices(range(12), k=2) for _ in range(400))
    points = [(x, y, 24.0 - x - y + rng.randrange(4)) for x, y in pairs]
    rows = [
        (key % 2, key, *map(float, point))
        for key, point in enumerate(points + [(5, 5, 14)] * 200)
    ]

    def dominates(other, row):
        return (
            other[0] == row[0]
            and other[2:] != row[2:]
            and all(a <= b for a, b in zip(other[2:], row[2:]))
        )

    df = create_df(
        spark, "part int, key long, x double, y double, z double", rows
    ).repartition(8)
    non_dominated = sorted(
        row for row in rows if not any(dominates(other, row) for other in rows)
    )
    assert (
        collect_tuples(compute_skyline(df, "part", "key", ("x", "y", "z")))
        == non_dominated
    )


@pytest.mark.usefixtures("side_by_side")
def test_connected_components_of_long_chain_and_star_graph(spark, small_tasks):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (700, 700),
        (800, 801),
        (801, 800),
    ]
    roots = dict(
        collect_tuples(
            find_component_roots(create_df(spark, "a long, b long", edges), "a", "b")
        )
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 300), 500], 100
    ) | {801: 800}


@pytest.mark.parametrize(("n_points", "tile_rows"), [(600, 20), (4, 2), (1, 20)])
@pytest.mark.usefixtures("side_by_side")
def test_nearest_neighbours_are_exact_across_tiles(spark, n_points, tile_rows):
    points = np.random.default_rng(0).normal(size=(n_points, 3)) ** 3
    points[: n_points // 3] = points[0]
    rows = [(str(key), *point) for key, point in enumerate(points)]
    df = create_df(spark, "id string, x double, y double, z double", rows)
    actual = collect_rows(
        find_nearest_neighbours(df, "id", ["x", "y", "z"], 5, tile_rows)
    )

    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        [np.inf] * n_points
    )
    sorted_distances = np.sort(distances, axis=1)
    assert (
        len({(row["id"], row["neighbour"]) for row in actual})
        == len(actual)
        == n_points * min(5, n_points - 1)
    )
    for row in actual:
        point_id = int(row["id"])
        assert row["distance"] == pytest.approx(
            distances[point_id, int(row["neighbour"])]
        )
        assert row["distance"] == pytest.approx(
            sorted_distances[point_id, row["place"] - 1]
        )


def test_salting_splits_query_points_and_replicates_tile_members(spark):
    schema = "key string, tile long, is_member boolean"
    members_df = create_df(spark, schema, [(f"m{n}", n % 3, True) for n in range(12)])
    queries_df = create_df(
        spark, schema, [(f"v{n}", int(n < 5), False) for n in range(1000)]
    )
    with settings(spark, {ROWS_PER_TASK: "100"}):
        rows = collect_rows(salt_skewed_tiles(members_df, queries_df))

    query_counts = Counter(
        (row["tile"], row["turn"]) for row in rows if not row["is_member"]
    )
    assert sorted(row["key"] for row in rows if not row["is_member"]) == sorted(
        f"v{n}" for n in range(1000)
    )
    assert max(query_counts.values()) < 150
    assert Counter(
        (row["tile"], row["turn"]) for row in rows if row["is_member"]
    ) == dict.fromkeys(query_counts, 4)


@pytest.mark.usefixtures("side_by_side")
def test_kmeans_recovers_true_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    true_labels = rng.integers(4, size=1500)
    points = np.array([(0, 0), (0, 5), (5, 0), (5, 5)])[true_labels] + rng.normal(
        scale=0.4, size=(1500, 2)
    )
    df = create_df(
        spark,
        "id long, x double, y double",
        [(key, *point) for key, point in enumerate(points)],
    )
    single_partition_rows, multi_partition_rows = (
        collect_tuples(
            with_clusters(
                df.repartition(n), "id", ["x", "y"], 4, sample_points=40
            ).drop("x", "y")
        )
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    cluster_ids = {
        label: cluster_no
        for cluster_no, label in enumerate(dict.fromkeys(true_labels), 1)
    }
    assert [cluster_no for _, cluster_no, _ in single_partition_rows] == [
        cluster_ids[label] for label in true_labels
    ]


@pytest.mark.usefixtures("side_by_side")
def test_kmeans_assigns_small_outlier_group_to_separate_cluster(spark):
    inliers = [(key, key % 2 + key / 1e7) for key in range(3000)]
    df = create_df(spark, "id long, x double", [*inliers, (3000, -1.0), (3001, -1.01)])
    cluster_sizes_df = (
        with_clusters(df, "id", ["x"], 3, sample_points=20)
        .groupBy("cluster_no")
        .count()
    )
    assert collect_tuples(cluster_sizes_df) == [(1, 1500), (2, 1500), (3, 2)]


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    df = create_df(spark, "id long, x double", [(1, 0.5), (2, -1.0), (3, 0.5)])
    assert collect_tuples(with_clusters(df, "id", ["x"], 8).drop("x")) == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 1, 0),
    ]


def test_least_squares_handles_rank_deficient_groups(spark):
    rng = np.random.default_rng(2)
    groups = [rng.normal(size=(size, 4)) for size in (50, 50, 50, 2, 1)]
    groups[1][:, 0] = 0.1
    groups[2][:, 2] = groups[2][:, 0] / 3 - groups[2][:, 1]
    rows = [(part, *row) for part, group in enumerate(groups) for row in group]
    df = create_df(
        spark, "part int, a double, b double, c double, y double", rows
    ).repartition(3)
    fits = collect_tuples(fit_least_squares(df, ["part"], ["a", "b", "c"], "y"))
    for (_, *coefficients), group in zip(fits, groups, strict=True):
        design = np.column_stack([np.ones(len(group)), group[:, :3]])
        assert design @ coefficients == pytest.approx(
            design @ np.linalg.lstsq(design, group[:, 3])[0]
        )
