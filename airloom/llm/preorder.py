"""Preorder (depth-first) traversal of trees of any size and depth.

Each small tree is collected into a single row, where its nodes are sorted by path from the root.

For large trees, an Euler tour (Tarjan and Vishkin, 1985) builds a linked list of node entry and
exit steps. Pointer jumping then ranks the steps in a logarithmic number of joins. No two steps
share a predecessor, so the joins have no hot keys, and each tree is excluded from further joins
once it is fully ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.operators.pieces import max_group_rows
from airloom.operators.timeline import Timeline, previous
from airloom.sources.folders import stage_as_parquet

SMALL_TREE_NODES = 1024

_BYTES_PER_NODE = 2


def preorder(nodes: DataFrame) -> DataFrame:
    """Return the zero-based preorder ``position`` and ``depth`` of each ``node`` per ``tree``.

    Nodes must be numbered from 1 to the tree's ``size``, each higher than its ``parent``, which is
    null for the single root. Siblings are visited in ascending node order.
    """
    is_small = F.col("size") <= min(
        SMALL_TREE_NODES, max_group_rows(nodes.sparkSession)
    )
    small = _preorder_by_paths(nodes.where(is_small))
    large = nodes.where(~is_small)
    if large.isEmpty():
        return small
    position = F.col("node") - 1
    branched = stage_as_parquet(
        large.where(F.col("parent") != position).select("tree").distinct()
    )
    chains = large.join(branched, "tree", "left_anti").select(
        "tree", "node", position, position
    )
    return small.union(chains).union(
        _preorder_by_euler_tour(large.join(branched, "tree", "left_semi"))
    )


def _preorder_by_paths(nodes: DataFrame) -> DataFrame:
    """Compute the preorder by sorting root-to-node paths encoded as binary node numbers."""

    def append_path(paths: Column, member: Column) -> Column:
        node_bytes = F.unhex(F.lpad(F.hex(member["node"]), 2 * _BYTES_PER_NODE, "0"))
        parent_path = F.get(paths, (member["parent"] - 1).cast("int"))
        return F.array_append(
            paths, F.coalesce(F.concat(parent_path, node_bytes), node_bytes)
        )

    members = F.sort_array(F.collect_list(F.struct("node", "parent"))).alias("members")
    paths = F.aggregate("members", F.array().cast("array<binary>"), append_path)
    return (
        nodes.groupBy("tree")
        .agg(members)
        .select("tree", paths.alias("path"), F.col("members.node").alias("node"))
        .select("tree", F.posexplode(F.sort_array(F.arrays_zip("path", "node"))))
        .select(
            *("tree", "col.node", F.col("pos").cast("long").alias("position")),
            (F.length("col.path") / _BYTES_PER_NODE - 1).cast("long").alias("depth"),
        )
    )


def _preorder_by_euler_tour(nodes: DataFrame) -> DataFrame:
    steps = stage_as_parquet(_euler_tour(nodes))
    (max_tour_length,) = steps.agg(F.max("length")).fillna(0).first()
    jump_distance, ranked_steps = 1, steps.limit(0)
    while jump_distance < max_tour_length:
        steps = stage_as_parquet(
            _pointer_jump(steps.where(F.col("length") > jump_distance))
        )
        jump_distance *= 2
        ranked_steps = ranked_steps.unionByName(
            steps.where(F.col("length") <= jump_distance)
        )
    return ranked_steps.where(F.col("step") % 2 == 0).select(
        "tree",
        F.shiftright("step", 1).alias("node"),
        (F.col("entered") - 1).alias("position"),
        (F.col("entered") - F.col("left") - 1).alias("depth"),
    )


def _euler_tour(nodes: DataFrame) -> DataFrame:
    """Link each step to its predecessor. Step ``2n`` enters node ``n``; ``2n + 1`` exits it."""

    def make_link(step: Column, predecessor: Column) -> Column:
        return F.struct(step.alias("step"), predecessor.alias("before"))

    node, parent, prev_sibling = (
        2 * F.col(name) for name in ("node", "parent", "elder")
    )
    # A node's exit step follows its last child's exit, or its own entry if it is a leaf.
    links = F.array(
        make_link(node, F.coalesce(prev_sibling + 1, parent)),
        make_link(node + 1, node),
        make_link(parent + 1, node + 1),
    )
    siblings = Timeline.of(nodes, ["tree", "parent"], ["node"])
    return (
        siblings.scan(elder=previous("node"))
        .to_frame()
        .select("tree", (2 * F.col("size")).alias("length"), F.inline(links))
        .where(F.col("step").isNotNull())
        .groupBy("tree", "length", "step")
        .agg(F.max("before").alias("before"))
        .withColumns({"entered": 1 - F.col("step") % 2, "left": F.col("step") % 2})
    )


def _pointer_jump(steps: DataFrame) -> DataFrame:
    """Add the predecessor's counts to each step and double the distance its pointer spans."""
    join_condition = F.expr("near.tree = far.tree AND near.before = far.step")
    return (
        steps.alias("near")
        .join(steps.alias("far"), join_condition, "left")
        .selectExpr(
            *("near.tree", "near.length", "near.step", "far.before"),
            "near.entered + coalesce(far.entered, 0) AS entered",
            "near.left + coalesce(far.left, 0) AS left",
        )
    )
