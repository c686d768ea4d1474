"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass merges every node into the lowest-hash node among itself and its neighbours. This shrinks
any graph by a constant factor, so even a long chain takes few passes. Once the remaining graph fits
in a single task, it is solved with union-find.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.operators.pieces import max_group_rows
from airloom.operators.tasks import apply_to_groups
from airloom.sources.folders import checkpoint


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``.

    The component id is an arbitrary member node.
    """
    if edges.count() <= max_group_rows(edges.sparkSession):
        schema = edges.select(
            F.col("a").alias("node"), F.col("a").alias("component")
        ).schema
        return apply_to_groups(
            edges.withColumn("depth", F.lit(depth)), ["depth"], _union_find, schema
        )

    def hash_node(node_col: str):
        return F.struct(
            F.xxhash64(F.lit(depth), node_col).alias("lot"),
            F.col(node_col).alias("node"),
        )

    representative = F.least(F.min(hash_node("b")), hash_node("a"))["node"].alias(
        "merged"
    )
    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    node_mapping = checkpoint(
        symmetric_edges.groupBy("a").agg(representative).withColumnRenamed("a", "node")
    )
    contracted_edges = (
        edges.join(node_mapping.toDF("a", "new_a"), "a")
        .join(node_mapping.toDF("b", "new_b"), "b")
        .where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
    components = checkpoint(
        connected_components(checkpoint(contracted_edges), depth + 1)
    )
    labelled = node_mapping.join(
        components.withColumnRenamed("node", "merged"), "merged", "left"
    )
    return labelled.select("node", F.coalesce("component", "merged").alias("component"))


def _union_find(edges: pa.Table) -> pa.Table:
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist(), strict=True):
        parent[find_root(a)] = find_root(b)
    return pa.table(
        {"node": list(parent), "component": [find_root(node) for node in parent]}
    )
