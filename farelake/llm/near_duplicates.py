"""Near-duplicate detection with MinHash, verified against full shingle sets.

1. Documents with identical sets are deduplicated to the smallest id, however many there are.
2. An LSH ``forest`` generates candidate pairs, which form *clusters* with its oversized buckets.
3. The texts in each cluster are compared by exact Jaccard similarity; see ``confirmation``.
4. The verified edges and the identical sets are merged by ``connected_components``.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    make_valid_utf8,
    struct,
    xxhash64,
)

from farelake.llm import shingles
from farelake.llm.components import connected_components, with_root
from farelake.llm.confirmation import BLOCK_SHINGLES, JaccardVerifier
from farelake.llm.forest import (
    LSHForest,
    find_candidate_pairs,
    find_oversized_bucket_pairs,
)
from farelake.llm.texts import text_udf
from farelake.operators.joins import broadcast_if_small, join_tables
from farelake.sources.workspace import materialize, scratch


def near_duplicate_groups(
    docs: DataFrame,
    *,
    similarity: float = 0.8,
    width: int = 5,
    forest: LSHForest = LSHForest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents share an edge if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``similarity``. The component id is the smallest id in the connected component, and
    only that document is kept.

    A null, empty or blank text has no shingles and no edges. A row with a null id has no edges
    and no component, and is kept. Rows with the same id count as one document with the edges of
    all their texts, and each gets an output row. Long texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < similarity <= 1 or width < 1:
        raise ValueError("similarity must lie in (0, 1] and width be at least 1")
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    compute_signatures = partial(
        shingles.signatures,
        width=width,
        length=forest.signature_length,
        seed=forest.seed,
    )
    with scratch(docs.sparkSession, "near-duplicates") as checkpoint:
        hashed_docs = texts.withColumn(
            "set", text_udf(compute_signatures, shingles.SIGNATURE_SCHEMA)("text")
        )
        hashed_docs = checkpoint(
            hashed_docs.select("doc_id", xxhash64("text").alias("text_key"), "set.*")
        )
        representative = F.min(
            struct("doc_id", "text_key", "n_shingles", "signature")
        ).alias("first")
        eligible_docs = hashed_docs.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sets = eligible_docs.groupBy("set_key").agg(
            representative, count("*").alias("copies")
        )
        distinct_sets = checkpoint(distinct_sets.select("set_key", "copies", "first.*"))

        signatures = distinct_sets.select("doc_id", "signature")
        candidate_components = connected_components(
            checkpoint(find_candidate_pairs(forest, signatures, similarity)), checkpoint
        )
        clusters = connected_components(
            checkpoint(
                candidate_components.union(
                    find_oversized_bucket_pairs(forest, signatures, checkpoint)
                )
            ),
            checkpoint,
        )
        verifier = JaccardVerifier(
            width, Fraction(similarity).limit_denominator(10**6), block_shingles
        )
        verified_edges = verifier.links(
            texts, distinct_sets, candidate_components, clusters, checkpoint
        )

        representatives = distinct_sets.filter("copies > 1").select(
            "set_key", col("doc_id").alias("root")
        )
        nodes = eligible_docs.select("set_key", col("doc_id").alias("node"))
        duplicate_edges = join_tables(
            nodes, representatives, "set_key", right_is_unique=True
        ).drop("set_key")
        roots = connected_components(
            checkpoint(verified_edges.union(duplicate_edges.filter("node != root"))),
            checkpoint,
        )
        component_id = coalesce("root", "doc_id")
        groups = with_root(hashed_docs, roots).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(groups, "near-duplicate-groups")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Drop the near duplicates found by ``near_duplicate_groups``, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, **options).filter(~col("kept")).select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )
