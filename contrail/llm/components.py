"""Connected components for graphs of any size, using salted joins to handle heavily skewed keys."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_aggregate, get_task_slots

# Minimum number of salt buckets per join key. The number of task slots is used instead if it is larger.
MIN_SALTS = 64

# Target number of nodes per task and output file. Graph steps process only a few numbers per node.
NODES_PER_TASK = 500_000


def graph_partition_count(nodes: DataFrame) -> int:
    """Return a partition count for a graph of ``nodes``. The shuffle partition count, tuned for text, is too high."""
    return max(
        get_task_slots(nodes.sparkSession), math.ceil(nodes.count() / NODES_PER_TASK)
    )


def salted_left_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left-join ``lookup``, which has one row per ``join_key``, avoiding skew without a broadcast.

    Each key's rows are spread across salt buckets, and its lookup row is replicated only to non-empty buckets. The salt
    is based on row position, so duplicate rows are spread too. ``df`` must be checkpointed so that retried tasks assign
    the same salts.
    """
    num_salts = max(MIN_SALTS, get_task_slots(df.sparkSession))
    salted = df.withColumn(
        "salt", F.pmod(F.hash(F.monotonically_increasing_id()), num_salts)
    )
    replicas = (
        salted.select(join_key, "salt").distinct().join(lookup.hint("merge"), join_key)
    )
    # Without this repartition, Spark could reuse the partitioning on the join key alone.
    return salted.join(
        replicas.repartition(join_key, "salt").hint("merge"), [join_key, "salt"], "left"
    ).drop("salt")


def connected_components(edges: DataFrame, tasks: int) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must point from ``high`` to a smaller ``low``. Alternates large-star and small-star steps (Kiveris et al.,
    2014), which never increase the edge count, until every component is a star. Each step is checkpointed in at most
    ``tasks`` partitions and survives executor loss.
    """
    # A retried task may produce different edges for the same components, so checkpoint them before any shuffle.
    edges = checkpoint_aggregate(edges.coalesce(tasks))
    is_large_star = True
    while True:
        out_edges = edges.select(F.col("high").alias("node"), "low")
        endpoints = out_edges.unionByName(
            edges.select(F.col("low").alias("node")), allowMissingColumns=True
        )
        # In a star, a node with a smaller neighbour has no other neighbour.
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("root"), (F.count("*") == 1).alias("is_leaf")
        )
        non_roots = checkpoint_aggregate(
            nodes.filter(F.col("root").isNotNull()).coalesce(tasks)
        )
        if not non_roots.filter(~F.col("is_leaf")).count():
            return non_roots.select("node", "root")
        join_key = "low" if is_large_star else "high"
        joined = salted_left_join(
            edges, non_roots.select(F.col("node").alias(join_key), "root"), join_key
        )
        if is_large_star:
            new_edges = joined.select("high", F.coalesce("root", "low").alias("low"))
        else:
            new_high = F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(
                F.col("low")
            )
            new_edges = joined.select(
                new_high.alias("high"), F.col("root").alias("low")
            )
        edges = checkpoint_aggregate(new_edges.distinct().coalesce(tasks))
        is_large_star = not is_large_star


def local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(num_nodes)`` by the edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def local_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = nodes[local_roots(*node_indices.reshape(2, -1), len(nodes))]
    return np.stack([nodes, roots])[:, nodes != roots]
