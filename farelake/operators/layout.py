"""Partitioning and caching helpers."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from farelake.operators.inspection import SMALL_TABLE_BYTES, estimated_bytes
from farelake.session import get_core_count, session_settings

PIECE_BYTES = 128 * 1024 * 1024
MIN_PARTITION_BYTES = 256 * 1024

STORAGE_LEVELS = {
    "memory": StorageLevel.MEMORY_AND_DISK_DESER,
    "disk": StorageLevel.DISK_ONLY,
}


def plan_partition_count(
    table: DataFrame, pieces_per_core: int = 1, piece_bytes: int = PIECE_BYTES
) -> int:
    """Return a partition count that uses every core and keeps partitions within ``piece_bytes``."""
    num_cores = get_core_count(table.sparkSession)
    return max(
        num_cores * pieces_per_core, math.ceil(estimated_bytes(table) / piece_bytes)
    )


def target_partition_bytes(table: DataFrame, pieces_per_core: int = 1) -> int:
    """Return the partition size implied by ``plan_partition_count``; anything larger is oversized."""
    return max(
        estimated_bytes(table) // plan_partition_count(table, pieces_per_core),
        MIN_PARTITION_BYTES,
    )


def ensure_parallelism(table: DataFrame) -> DataFrame:
    """Repartition a table with few input files across all cores before expensive per-row work.

    Each Parquet row group is read by a single task. A table with at least one file or
    ``PIECE_BYTES`` of data per core already has enough parallelism and is not shuffled.
    """
    num_cores = get_core_count(table.sparkSession)
    is_medium_sized = (
        SMALL_TABLE_BYTES < estimated_bytes(table) < num_cores * PIECE_BYTES
    )
    return (
        table.repartition(num_cores)
        if is_medium_sized and len(table.inputFiles()) < num_cores
        else table
    )


def count_partition_rows(table: DataFrame) -> DataFrame:
    """Count the rows in each non-empty partition."""
    partition_ids_df = table.select(spark_partition_id().alias("piece_no"))
    return partition_ids_df.groupBy("piece_no").agg(count("*").alias("row_count"))


def repartition_and_coalesce(
    table: DataFrame, spread: int, num_coalesced: int
) -> DataFrame:
    """Repartition evenly into ``spread`` partitions, then coalesce without a second shuffle.

    The ``spread`` and ``merged`` columns hold each row's partition ID before and after coalescing.
    """
    if not 1 <= num_coalesced <= spread:
        raise ValueError(f"cannot merge {spread} pieces into {num_coalesced}")
    repartitioned_df = table.repartition(spread).withColumn(
        "spread", spark_partition_id()
    )
    return repartitioned_df.coalesce(num_coalesced).withColumn(
        "merged", spark_partition_id()
    )


def rebalance_report(table: DataFrame, spread: int, num_coalesced: int) -> DataFrame:
    """Count rows per partition, including empty ones, at each ``repartition_and_coalesce`` step."""
    counts_df = (
        repartition_and_coalesce(table, spread, num_coalesced)
        .groupBy("spread", "merged")
        .count()
    )
    sizes_df = counts_df.unpivot("count", ["spread", "merged"], "layout", "piece_no")
    for layout, num_partitions in (("spread", spread), ("merged", num_coalesced)):
        partition_ids_df = table.sparkSession.range(num_partitions, numPartitions=1)
        sizes_df = sizes_df.union(
            partition_ids_df.select(lit(0), lit(layout), col("id").cast("int"))
        )
    return sizes_df.groupBy("layout", "piece_no").agg(F.sum("count").alias("row_count"))


@contextmanager
def kept(table: DataFrame, where: str = "memory") -> Iterator[DataFrame]:
    """Persist a table in ``memory`` or on ``disk``, and unpersist it when the context exits.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    if where not in STORAGE_LEVELS:
        raise ValueError(
            f"unknown storage {where!r}; choose from {', '.join(STORAGE_LEVELS)}"
        )
    # Allow AQE to coalesce small partitions and split skewed ones in the cached plan.
    aqe_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with session_settings(table.sparkSession, aqe_conf):
        table.persist(STORAGE_LEVELS[where])
    try:
        yield table
    finally:
        table.unpersist()
