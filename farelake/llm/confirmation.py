"""Exact Jaccard verification of near-duplicate candidates.

A candidate cluster (the ``home`` column) combines connected components of candidate pairs (the
``chain`` column) and oversized LSH buckets. Candidate components are verified first: a task
receives the texts of one component and returns one edge per document instead of all pairs. A
component too large for one task is split into blocks that all share a few replicated members,
which usually merges most of it into one group.

Splitting a cluster must not lose any edges. Members are pruned using the shingles exclusive to
their group, which rules out pages built from one template, for example. Members that are neither
pruned nor in the largest group are compared with every block. The cost is their count times the
cluster size, distributed evenly across tasks.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    every,
    explode,
    lit,
    nvl,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from farelake.llm import shingles
from farelake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_edges,
    with_root,
)
from farelake.llm.texts import text_udf
from farelake.operators.joins import broadcast_if_small, join_tables
from farelake.sources.workspace import Materializer

BLOCK_SHINGLES = 500_000

# Per-document overhead, in shingles, for its row and column in the intersection matrix.
DOCUMENT_SHINGLES = 500

# The members replicated to every block take up the block size divided by this value.
SHARED_FRACTION_DIVISOR = 8

# The text hash distinguishes different texts with the same id.
MEMBER_COLUMNS = ["doc_id", "text_key"]


@dataclass(frozen=True)
class JaccardVerifier:
    """Compares full shingle sets in *tiles*, each pairing a block with itself or another block."""

    width: int
    similarity: Fraction
    block_shingles: int

    def links(
        self,
        texts: DataFrame,
        shingle_sets: DataFrame,
        components: DataFrame,
        clusters: DataFrame,
        checkpoint: Materializer,
    ) -> DataFrame:
        """Return edges with the same connectivity as the similar pairs within each cluster.

        ``components`` and ``clusters`` come from ``connected_components``, and each component
        lies within one cluster.
        """
        clusters = _get_component_members(clusters, "home").join(
            _get_component_members(components, "chain"), "doc_id", "left"
        )
        weight = (col("n_shingles") + DOCUMENT_SHINGLES).alias("weight")
        members = checkpoint(
            clusters.join(
                shingle_sets.select(*MEMBER_COLUMNS, "n_shingles", weight), "doc_id"
            )
        )
        keyed_texts = texts.withColumn("text_key", xxhash64("text"))
        member_texts = keyed_texts.join(broadcast_if_small(members), MEMBER_COLUMNS)
        members = checkpoint(member_texts.dropDuplicates(MEMBER_COLUMNS))

        component_members = members.filter("chain IS NOT NULL").withColumn(
            "home", col("chain")
        )
        intra_block_edges = checkpoint(
            self._within_blocks(component_members, checkpoint)
        )
        is_single_component = every(col("chain").eqNullSafe(col("home")))
        is_fully_compared = (
            is_single_component & (self._blocks(F.sum("weight")) == 1)
        ).alias("all_met")
        split_clusters = checkpoint(
            members.groupBy("home")
            .agg(is_fully_compared)
            .filter("NOT all_met")
            .select("home")
        )
        if split_clusters.isEmpty():
            return intra_block_edges

        members = members.join(broadcast_if_small(split_clusters), "home")
        members = with_root(
            members, connected_components(intra_block_edges, checkpoint)
        )
        members = members.withColumn("node", coalesce("root", "doc_id"))
        return intra_block_edges.union(
            self._across_blocks(
                self._in_camps(members, checkpoint), checkpoint
            ).distinct()
        )

    def _within_blocks(self, members: DataFrame, checkpoint: Materializer) -> DataFrame:
        block_counts = members.groupBy("home").agg(
            self._blocks(F.sum("weight")).alias("blocks")
        )
        split_components = checkpoint(block_counts.filter("blocks > 1"))
        num_blocks = nvl("blocks", lit(1))
        is_shared = _hash_bucket(SHARED_FRACTION_DIVISOR * num_blocks) == 0
        block_ids = when(is_shared, sequence(lit(0), num_blocks - 1))
        tiles = transform(
            block_ids.otherwise(array(_hash_bucket(num_blocks))), lambda b: array(b, b)
        )
        with_block_counts = members.join(
            broadcast_if_small(split_components), "home", "left"
        )
        return self._confirm(with_block_counts.withColumn("node", col("doc_id")), tiles)

    def _in_camps(self, members: DataFrame, checkpoint: Materializer) -> DataFrame:
        """Prune members that cannot gain an edge and assign the rest a group key, ``camp``.

        Members with the same key need not be compared. Shingles exclusive to a member's group
        bound the size of any new match. Members that can only match smaller sets can never match
        each other, so they share the null key. All others are keyed by their group so far.
        """
        numerator, denominator = self.similarity.as_integer_ratio()
        shingle_udf = text_udf(
            partial(shingles.shingle_lists, width=self.width), "array<long>"
        )
        shingled = members.select(
            *MEMBER_COLUMNS, "node", shingle_udf("text").alias("set")
        )
        doc_shingles = shingled.select(
            *MEMBER_COLUMNS, "node", explode("set").alias("shingle")
        )
        shingle_flags = doc_shingles.groupBy("shingle").agg(
            (F.min("node") < F.max("node")).alias("several")
        )
        shared_shingles = checkpoint(shingle_flags.filter("several").select("shingle"))
        shared_shingles = join_tables(
            doc_shingles, shared_shingles, "shingle", right_is_unique=True
        )
        shared_shingles = shared_shingles.groupBy(*MEMBER_COLUMNS).agg(
            count("*").alias("public")
        )

        size = col("n_shingles")
        max_match_size = (
            zeroifnull("public") * (numerator + denominator) / numerator - size
        )
        members = checkpoint(
            members.join(shared_shingles, MEMBER_COLUMNS, "left").withColumn(
                "reach", max_match_size
            )
        )
        matches_only_smaller = col("reach") < size
        min_sizes = (
            members.filter(~matches_only_smaller)
            .groupBy("home")
            .agg(F.min(size).alias("smallest"))
        )
        members = members.join(broadcast_if_small(min_sizes), "home").filter(
            "reach >= smallest"
        )
        return members.withColumn("camp", when(~matches_only_smaller, col("node")))

    def _across_blocks(self, members: DataFrame, checkpoint: Materializer) -> DataFrame:
        group_weights = members.groupBy("home", "camp").agg(
            F.sum("weight").alias("weight")
        )
        totals = group_weights.groupBy("home").agg(
            F.max(struct("weight", "camp")).alias("main"),
            F.sum("weight").alias("weight"),
        )
        plan = totals.select(
            "home",
            col("main.camp").alias("main"),
            self._blocks(col("weight") - col("main.weight")).alias("outside"),
            self._blocks(col("main.weight")).alias("inside"),
        )
        # Blocks outside the largest group are numbered first and compared with all blocks.
        # Blocks of the largest group are compared only with those outside it.
        num_other_blocks = col("outside")
        num_main_blocks = col("inside")
        in_main_group = col("camp").eqNullSafe(col("main"))
        block_id = when(
            in_main_group, num_other_blocks + _hash_bucket(num_main_blocks)
        ).otherwise(_hash_bucket(num_other_blocks))
        paired_blocks = sequence(
            lit(0),
            when(in_main_group, num_other_blocks).otherwise(
                num_other_blocks + num_main_blocks
            )
            - 1,
        )
        tiles = transform(
            paired_blocks, lambda other_id: sort_array(array(block_id, other_id))
        )
        plan = broadcast_if_small(checkpoint(plan.filter(num_other_blocks > 0)))
        return self._confirm(members.join(plan, "home"), tiles)

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self.block_shingles)

    def _confirm(self, members: DataFrame, tiles: Column) -> DataFrame:
        tile_members = members.select(
            "home", explode(tiles).alias("tile"), "node", "text"
        )
        width, similarity = self.width, self.similarity
        return tile_members.groupBy("home", "tile").applyInArrow(
            lambda tile: _find_tile_edges(tile, width, similarity), EDGE_SCHEMA
        )


def _get_component_members(roots: DataFrame, component_col: str) -> DataFrame:
    return roots.union(roots.select("root", "root").distinct()).toDF(
        "doc_id", component_col
    )


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_buckets)


def _find_tile_edges(tile: pa.Table, width: int, similarity: Fraction) -> pa.Table:
    values, offsets = shingles.shingle_sets(tile["text"].combine_chunks(), width)
    intersection_sizes = shingles.pairwise_intersection_sizes(values, offsets)
    sizes = np.diff(offsets)
    numerator, denominator = similarity.as_integer_ratio()
    is_similar = intersection_sizes * np.int64(numerator + denominator) >= numerator * (
        sizes[:, None] + sizes
    )
    nodes = tile["node"].to_numpy()
    src, dst = np.nonzero(is_similar & (nodes[:, None] != nodes))
    return contract_edges(nodes[src], nodes[dst])
