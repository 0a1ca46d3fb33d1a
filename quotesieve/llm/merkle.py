"""Merkle manifest for a corpus: a persistent tree where each changed row creates a new version by path copying.

Each source has a tree over its rows, and a top-level tree combines their roots (*subroots*). A node is identified
by the digest of its children's digests, so a version only adds nodes for its leaf's ancestors and shares the rest.

Trees are built bottom-up in aligned *blocks*: subtrees of a few levels whose roots are the members of the next
tier's blocks. A top-down pass then gives each block the path from its own root to the overall root. A single task
copies a leaf's path both within and above its block, so a large source's versions are never shuffled to its upper
nodes.

A path is an array of ``struct<slot, children>`` listing the ancestors from leaf to root, where ``slot`` is the index
of the child leading to the leaf. Digests are lowercase SHA-256 hex strings and are hashed in that form.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    map_contains_key,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
)

from quotesieve.functions.expressions import bind
from quotesieve.llm.corpus import task_count, disable_broadcast
from quotesieve.operators.relational import select_existing_columns
from quotesieve.operators.skew import get_group_size_stats
from quotesieve.session import rows_per_task, stage_as_parquet

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH_SCHEMA = "array<struct<slot: int, children: array<string>>>"
_NODES_SCHEMA = "array<struct<digest: string, children: array<string>>>"
# The children of each node at each level of a block, bottom-up.
_LEVELS_SCHEMA = "array<array<array<string>>>"


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    fan_out: int = 3,
    block_levels: int = 5,
) -> DataFrame:
    """Build the manifest table to store with the corpus, with one row per block of ``fan_out**block_levels`` leaves.

    Each input row is hashed over ``fields`` to form a leaf. A source's leaves are sorted by ``doc_id``, then nodes are
    grouped ``fan_out`` to a parent (the last group may be smaller) until one remains. These subroots are sorted by
    source and combined the same way to form the root. ``block_levels`` only affects performance.

    Null and empty values hash differently in every field, and texts are hashed in full. The null source sorts first
    and null ids sort last. Ties on id are broken by digest, and duplicate rows are separate leaves. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    if fan_out < 2 or block_levels < 1:
        raise ValueError(
            "a node has at least two children, and a block at least one level"
        )
    tree = struct("source").alias("tree")
    label = col("doc_id").cast("long").alias("label")
    source_tiers = _build_tiers(
        stage_as_parquet(docs.select(tree, label, leaf_digest(fields).alias("digest"))),
        fan_out,
        block_levels,
    )
    corpus_tiers = _build_tiers(
        source_tiers[-1].selectExpr("'all' as tree", "tree as label", "top as digest"),
        fan_out,
        block_levels,
    )

    root_block = corpus_tiers[-1].withColumns(
        {"root": col("top"), "above": array().cast(_PATH_SCHEMA)}
    )
    subroots = _with_member_paths(
        _propagate_paths(root_block, corpus_tiers[:-1], ["root"])
    )
    source_paths = subroots.selectExpr(
        "label as tree", "digest as subroot", "root", "path as above"
    )
    blocks = _propagate_paths(
        source_tiers[-1].join(disable_broadcast(source_paths), "tree"),
        source_tiers[:-1],
        ["subroot", "root"],
    )
    return stage_as_parquet(blocks.drop("top"))


def detect_leaf_changes(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Diff a corpus against a manifest, returning ``doc_id, leaf, new_leaf`` and the leaf's ``tree, block, member``.

    A leaf is unchanged if any row still has its digest. Otherwise ``new_leaf`` is the smallest new digest with the
    same id (null-safe match), or null if the row was deleted. All other new digests are inserts with a null ``leaf``.
    """
    leaves = manifest.select(
        "tree", "block", posexplode("members").alias("member", "entry")
    )
    leaves = leaves.selectExpr(
        "tree", "block", "member", "entry.label as old_id", "entry.digest as leaf"
    )
    row_digests = docs.select(
        col("doc_id").cast("long").alias("new_id"), leaf_digest(fields).alias("leaf")
    )
    current_leaves = row_digests.groupBy("leaf").agg(
        F.min("new_id").alias("new_id"), lit(True).alias("is_present")
    )
    unmatched = leaves.join(disable_broadcast(current_leaves), "leaf", "full").filter(
        "block is null or is_present is null"
    )
    join_key = struct(coalesce("old_id", "new_id").alias("doc_id")).alias("identity")
    unmatched = stage_as_parquet(
        unmatched.select(join_key, "leaf", "tree", "block", "member")
    )

    missing_leaves = unmatched.filter("block is not null")
    new_leaves = unmatched.filter("block is null").selectExpr(
        "identity", "leaf as new_leaf"
    )
    replacements = new_leaves.groupBy("identity").agg(
        F.min("new_leaf").alias("new_leaf")
    )
    updated_or_deleted = missing_leaves.join(
        disable_broadcast(replacements), "identity", "left"
    )
    inserted = new_leaves.join(
        disable_broadcast(updated_or_deleted.select("new_leaf").distinct()),
        "new_leaf",
        "left_anti",
    )
    changes = updated_or_deleted.unionByName(inserted, allowMissingColumns=True)
    return changes.select(
        "identity.doc_id", "leaf", "new_leaf", "tree", "block", "member"
    )


def build_leaf_versions(manifest: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each leaf's Merkle proof and the tree version produced by applying only that leaf's change.

    ``changes`` comes from :func:`detect_leaf_changes`, and ``doc_id, source, leaf, subroot, root, path`` come from the
    manifest. ``folded_root`` is the version's root, recomputed from the current leaf, and ``verified`` is true if it
    equals ``root``. ``copied`` lists the nodes the version adds to :func:`tree_nodes`, bottom-up, and is empty for an
    unchanged leaf. A deleted row has no version.
    """
    edits = map_from_entries(collect_list(struct("member", "new_leaf"))).alias("edits")
    block_edits = (
        changes.filter("block is not null").groupBy("tree", "block").agg(edits)
    )

    def with_current_digest(entry: Column, member_index: Column) -> Column:
        new_digest = when(
            map_contains_key("edits", member_index),
            try_element_at("edits", member_index),
        )
        return entry.withField("current", new_digest.otherwise(entry["digest"]))

    blocks = manifest.join(disable_broadcast(block_edits), ["tree", "block"], "left")
    leaves = _with_member_paths(
        blocks.withColumn("members", transform("members", with_current_digest))
    )
    current_digest = col("current")
    folded_root = col("version.digest")
    version = when(current_digest.isNotNull(), _copy_path(current_digest, col("path")))
    return select_existing_columns(leaves, {"version": version}).select(
        col("label").alias("doc_id"),
        "tree.source",
        col("digest").alias("leaf"),
        "subroot",
        "root",
        "path",
        when(current_digest != col("digest"), col("version.nodes"))
        .otherwise(array())
        .alias("copied"),
        folded_root.alias("folded_root"),
        folded_root.eqNullSafe(col("root")).alias("verified"),
    )


def tree_nodes(manifest: DataFrame) -> DataFrame:
    """Return ``digest, children`` for every internal node in the manifest's base version."""
    children = explode(concat(flatten("levels"), col("above.children"))).alias(
        "children"
    )
    return (
        manifest.select(children)
        .distinct()
        .select(_parent_digest(col("children")).alias("digest"), "children")
    )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Compute a row's digest, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""

    def encode_field(name: str) -> Column:
        value = col(name).cast("string")
        return coalesce(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    return sha2(concat(*map(encode_field, fields)), 256)


def proof_siblings(path: Column | str) -> Column:
    """Return the sibling digests in a leaf's Merkle proof, ordered bottom-up and left to right."""
    return flatten(
        transform(
            path,
            lambda step: F.filter(
                step["children"], lambda _, slot: slot != step["slot"]
            ),
        )
    )


def _parent_digest(children: Column) -> Column:
    return sha2(array_join(children, ""), 256)


def _copy_path(leaf: Column, path: Column) -> Column:
    """Copy each ancestor in a path with one child replaced, returning the new ``nodes`` and the root ``digest``."""

    def copy_ancestor(acc: Column, step: Column) -> Column:
        def append_node(node: Column) -> Column:
            return struct(
                node["digest"].alias("digest"),
                concat(acc["nodes"], array(node)).alias("nodes"),
            )

        def replace_child(child: Column, slot: Column) -> Column:
            return when(slot == step["slot"], acc["digest"]).otherwise(child)

        def build_node(children: Column) -> Column:
            return struct(
                _parent_digest(children).alias("digest"), children.alias("children")
            )

        return bind(
            bind(transform(step["children"], replace_child), build_node), append_node
        )

    return aggregate(
        path,
        struct(leaf, array()).cast(f"struct<digest: string, nodes: {_NODES_SCHEMA}>"),
        copy_ancestor,
    )


def _build_tiers(
    members: DataFrame, fan_out: int, block_levels: int
) -> list[DataFrame]:
    """Build tiers of blocks from ``tree, label, digest`` rows until each tree is reduced to a single block."""
    max_tree_size, n_members = get_group_size_stats(members, ["tree"])
    tiers = [_blocks(_with_positions(members, n_members), fan_out, block_levels)]
    while (max_tree_size := math.ceil(max_tree_size / fan_out**block_levels)) > 1:
        block_roots = tiers[-1].selectExpr(
            "tree", "block as position", "block as label", "top as digest"
        )
        tiers.append(_blocks(block_roots, fan_out, block_levels))
    return tiers


def _with_positions(members: DataFrame, n_members: int) -> DataFrame:
    """Add each member's ``position`` in its tree, sorting by range partition and combining only partition counts."""
    spark = members.sparkSession
    sort_cols = ["tree", asc_nulls_last("label"), "digest"]
    partitioned = members.repartitionByRange(
        task_count(spark, n_members, rows_per_task(spark)), *sort_cols
    )
    id_cols = {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
    indexed = stage_as_parquet(
        partitioned.sortWithinPartitions(*sort_cols).withColumns(id_cols)
    )

    partition_stats = indexed.groupBy("tree", "slice").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    offset = (
        F.sum("size").over(Window.partitionBy("tree").orderBy("slice"))
        - 1
        - col("last")
    )
    offsets = stage_as_parquet(
        partition_stats.select("tree", "slice", offset.alias("shift"))
    )
    return indexed.join(offsets, ["tree", "slice"]).selectExpr(
        "tree", "serial + shift as position", "label", "digest"
    )


def _blocks(members: DataFrame, fan_out: int, block_levels: int) -> DataFrame:
    """Group members by position into aligned blocks, returning ``tree, block, fan_out, members, levels, top``."""

    def build_parent_level(acc: Column, _: Column) -> Column:
        nodes = acc["nodes"]

        def append_level(sibling_groups: Column) -> Column:
            levels = concat(acc["levels"], array(sibling_groups))
            return struct(
                transform(sibling_groups, _parent_digest).alias("nodes"),
                levels.alias("levels"),
            )

        def get_siblings(start: Column) -> Column:
            return array_compact(
                array(*[get(nodes, start + slot) for slot in range(fan_out)])
            )

        sibling_groups = transform(
            sequence(lit(0), size(nodes) - 1, lit(fan_out)), get_siblings
        )
        # Every block after the first follows a full block, so even a single node in it still needs a parent.
        return when(
            (size(nodes) > 1) | (col("block") > 0), bind(sibling_groups, append_level)
        ).otherwise(acc)

    block = expr(f"position div {fan_out**block_levels}").alias("block")
    sorted_members = sort_array(
        collect_list(struct("position", struct("label", "digest").alias("member")))
    )
    grouped = members.groupBy("tree", block).agg(
        lit(fan_out).alias("fan_out"), sorted_members["member"].alias("members")
    )
    initial_state = struct("members.digest", array()).cast(
        f"struct<nodes: array<string>, levels: {_LEVELS_SCHEMA}>"
    )
    subtrees = grouped.withColumn(
        "built",
        aggregate(
            array_repeat(lit(0), block_levels), initial_state, build_parent_level
        ),
    )
    return stage_as_parquet(
        subtrees.selectExpr(*grouped.columns, "built.levels", "built.nodes[0] as top")
    )


def _propagate_paths(
    blocks: DataFrame, lower_tiers: list[DataFrame], inherited_cols: list[str]
) -> DataFrame:
    """Return the lowest tier with each block's ``above`` path and inherited columns. Every join is one-to-one."""
    for tier in reversed(lower_tiers):
        block_paths = _with_member_paths(blocks).selectExpr(
            "tree", "label as block", "path as above", *inherited_cols
        )
        blocks = tier.join(disable_broadcast(block_paths), ["tree", "block"])
    return blocks


def _with_member_paths(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per member, with the member's fields and its ``path`` to the root."""

    def with_path(entry: Column, member_index: Column) -> Column:
        def build_step(sibling_groups: Column, level: Column) -> Column:
            node_index = (member_index / F.pow("fan_out", level)).cast("int")
            children = get(sibling_groups, (node_index / col("fan_out")).cast("int"))
            return struct(
                (node_index % col("fan_out")).alias("slot"), children.alias("children")
            )

        return entry.withField("path", concat(transform("levels", build_step), "above"))

    passthrough_cols = blocks.drop("members", "levels", "above", "edits").columns
    return blocks.select(*passthrough_cols, inline(transform("members", with_path)))
