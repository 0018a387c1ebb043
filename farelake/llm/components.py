"""Connected components of a graph given as an edge list of integer ids."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from farelake.operators.joins import broadcast_if_small
from farelake.sources.workspace import Materializer

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, checkpoint: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``links`` is a materialized edge list with two id columns. In each iteration, every task
    contracts its partition of the edges into stars, then pointer jumping replaces each root with
    its own root, halving all path lengths. Edges are partitioned by their larger endpoint, so a
    huge component is never shuffled to a single task by its root.
    """
    edges = links.toDF("node", "root")
    partition_keys = ["node", "root"]
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned = edges.withColumn(
            "share", pmod(xxhash64(*partition_keys), lit(num_partitions))
        )
        edges = checkpoint(
            partitioned.groupBy("share").applyInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if num_partitions == 1:
            return edges
        parents = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        with_parents = checkpoint(edges.join(parents, "root", "left").distinct())
        ancestor_counts = with_parents.groupBy("node").agg(
            (count("*") + count("above")).alias("ends")
        )
        edges = with_parents.select("node", coalesce("above", "root").alias("root"))
        if ancestor_counts.filter("ends > 1").isEmpty():
            return edges
        partition_keys = ["node"]


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Join the ``connected_components`` ``root`` on ``doc_id``; null for roots and isolated ids."""
    return df.join(broadcast_if_small(roots.toDF("doc_id", "root")), "doc_id", "left")


def _contract_partition(links: pa.Table) -> pa.Table:
    return contract_edges(links["node"].to_numpy(), links["root"].to_numpy())


def contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Contract edges into stars that link each non-root id to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    non_root = ids != ids[root]
    return pa.table({"node": ids[non_root], "root": ids[root][non_root]})
