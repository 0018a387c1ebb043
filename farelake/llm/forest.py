"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is the corpus sorted by its own band of the MinHash signature, so that documents with a
long common prefix are adjacent. Range partitioning spreads a large bucket of equal prefixes over
as many tasks as needed. Within an oversized bucket, ``find_candidate_pairs`` returns only some of
the similar pairs, so ``find_oversized_bucket_pairs`` returns all members for exact verification.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    posexplode,
    substring,
    xxhash64,
)

from farelake.llm import texts as tx
from farelake.operators.joins import join_tables
from farelake.session import get_shuffle_parallelism
from farelake.sources.workspace import Materializer

# Neighbours separated by a partition boundary cannot be paired in that tree, so avoid small
# partitions.
MIN_TASK_ENTRIES = 100_000
MAX_TASK_ENTRIES = 4_000_000


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest of ``trees`` sort orders, each keyed by ``depth`` MinHash values.

    A document's bucket in a tree is its shortest prefix, of ``least_depth`` values or more, that
    at most ``region_size`` documents share. Sparse buckets therefore use short prefixes, and those
    skewed by boilerplate use longer ones. A document's candidates are the others in its bucket,
    plus the neighbour with the longest common prefix on either side, which keeps an oversized
    bucket connected at any depth.

    With the defaults, two documents of similarity 0.8 share no prefix in any tree with
    probability 3e-6; at 0.85 it is 2e-8.
    """

    trees: int = 24
    depth: int = 8
    least_depth: int = 4
    region_size: int = 8
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            self.trees >= 1
            and 1 <= self.least_depth <= self.depth
            and self.region_size >= 2
        ):
            raise ValueError(f"not a usable forest: {self}")

    @property
    def signature_length(self) -> int:
        """The number of MinHash values that the trees need."""
        return self.trees * self.depth

    def neighbours(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate pairs from a sorted partition, overlapping batches by ``region_size``."""
        overlap = []
        for batch in batches:
            entries = pa.concat_batches([*overlap, batch])
            overlap = [entries[-self.region_size :]]
            yield from self._pairs_among(entries)

    def _pairs_among(self, entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = entries["doc_id"].to_numpy()
        trees = entries["tree"].to_numpy()
        paths = _signature_matrix(entries["path"])
        # Length of the common prefix between each entry and the next.
        prefix_lengths = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
            axis=1
        )
        prefix_lengths[trees[1:] != trees[:-1]] = 0
        depths = self.region_depths(prefix_lengths)
        shared_lengths = prefix_lengths
        for distance in range(1, min(self.region_size, len(ids))):
            required_depth = self.least_depth if distance == 1 else depths[:-distance]
            match_indices = np.flatnonzero(shared_lengths >= required_depth)
            pair_ids = np.sort(
                [ids[match_indices], ids[match_indices + distance]], axis=0
            )
            yield pa.record_batch({"one": pair_ids[0], "other": pair_ids[1]})
            shared_lengths = np.minimum(shared_lengths[:-1], prefix_lengths[distance:])

    def region_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Compute each entry's bucket depth from the common prefix lengths of adjacent entries."""
        depths = np.full(len(prefix_lengths) + 1, self.depth + 1)
        for depth in range(self.depth, self.least_depth - 1, -1):
            bucket_sizes = np.diff(
                tx.run_bounds(tx.counts_to_bounds(prefix_lengths < depth))
            )
            depths[np.repeat(bucket_sizes, bucket_sizes) <= self.region_size] = depth
        return depths


def find_candidate_pairs(
    forest: LSHForest, signatures: DataFrame, similarity: float
) -> DataFrame:
    """Return pairs (``one``, ``other``) of neighbours that may meet the ``similarity`` threshold.

    ``signatures`` is a materialized DataFrame of ``doc_id`` and ``signature``. A pair is dropped
    only if its full-signature Jaccard estimate is over five standard deviations below the threshold.
    """
    entries = _build_tree_entries(forest, signatures, forest.depth)
    num_entries = signatures.count() * forest.trees
    num_partitions = min(
        num_entries // MIN_TASK_ENTRIES,
        get_shuffle_parallelism(signatures.sparkSession),
    )
    num_partitions = max(num_partitions, 1 + num_entries // MAX_TASK_ENTRIES)
    # Break ties between equal paths differently in each tree.
    sort_keys = ["tree", "path", xxhash64("tree", "doc_id")]
    sorted_entries = entries.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    pairs = sorted_entries.mapInArrow(
        forest.neighbours, "one long, other long"
    ).distinct()
    for id_col in ("one", "other"):
        pairs = pairs.join(signatures.toDF(id_col, f"{id_col}_signature"), id_col)
    stddev = math.sqrt(similarity * (1 - similarity) / forest.signature_length)
    estimated_jaccard = arrow_udf(_estimate_jaccard, "double")(
        "one_signature", "other_signature"
    )
    return pairs.filter(estimated_jaccard >= similarity - 5 * stddev).select(
        "one", "other"
    )


def find_oversized_bucket_pairs(
    forest: LSHForest, signatures: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Pair each oversized bucket's smallest id (``one``) with every other member (``other``).

    Members are paired regardless of similarity. A bucket is oversized if more than ``region_size``
    documents share a prefix of ``least_depth`` values. A longer prefix would miss matches, since a
    similar pair may diverge anywhere beyond that depth.
    """
    bucket_key = xxhash64("tree", "path").alias("region")
    entries = _build_tree_entries(forest, signatures, forest.least_depth)
    entries = entries.select(bucket_key, col("doc_id").alias("other"))
    bucket_sizes = entries.groupBy("region").agg(
        F.min("other").alias("one"), count("*").alias("size")
    )
    representatives = checkpoint(
        bucket_sizes.filter(col("size") > forest.region_size).drop("size")
    )
    members = join_tables(entries, representatives, "region", right_is_unique=True)
    return members.filter("one != other").select("one", "other").distinct()


def _build_tree_entries(
    forest: LSHForest, signatures: DataFrame, depth: int
) -> DataFrame:
    bytes_per_tree = 2 * forest.depth
    paths = [
        substring("signature", 1 + tree * bytes_per_tree, 2 * depth)
        for tree in range(forest.trees)
    ]
    return signatures.select(posexplode(array(*paths)).alias("tree", "path"), "doc_id")


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return tx.TextBuffer(signatures).data.view(np.uint16).reshape(len(signatures), -1)


def _estimate_jaccard(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array((_signature_matrix(ones) == _signature_matrix(others)).mean(axis=1))
