"""Exact-size uniform sampling that is independent of partitioning and row order.

Positions are sampled from a logical ordering of the rows by hash, then by content. Unlike taking
the lowest row hashes, this samples duplicate rows individually. No global sort is needed: row
counts map each position to a hash bucket, then to a cell (sub-bucket), then to a row.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, isnull, last, lit, pmod, struct

from farelake.functions.columns import (
    count_below,
    long_array,
    row_hash,
    deterministic_uniform,
)
from farelake.functions.sql_text import quoted
from farelake.operators.aggregates import count_rows
from farelake.sources.workspace import materialize

# Even with a trillion distinct rows, each cell holds only about 15,000.
NUM_BUCKETS = 16_384
CELLS_PER_BUCKET = 4_096


def sample_rows(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows without replacement, or return all rows if there are fewer.

    The first pass counts rows per bucket; the second shuffles only buckets with a sampled position.
    """
    if size < 0:
        raise ValueError(f"a sample cannot have {size} rows")
    bucketed_df = df.withColumns(
        {
            "_bucket": pmod(row_hash(df.columns, seed=1), lit(NUM_BUCKETS)),
            "_cell": pmod(row_hash(df.columns, seed=2), lit(CELLS_PER_BUCKET)),
        }
    )
    counts = dict(count_rows(bucketed_df, "_bucket").collect())
    *offsets, total_rows = accumulate(
        (counts.get(bucket, 0) for bucket in range(NUM_BUCKETS)), initial=0
    )
    positions_df = _sample_positions(df.sparkSession, total_rows, size, seed)
    located_df = positions_df.withColumn(
        "_bucket", count_below(offsets, col("id") + 1) - 1
    )
    bucket_position = (col("id") - get(long_array(offsets), "_bucket")).alias("_place")
    bucket_positions_df = materialize(
        located_df.select(col("_bucket").cast("long"), bucket_position), "sample-places"
    )

    candidates_df = bucketed_df.join(
        broadcast(bucket_positions_df.select("_bucket").distinct()), "_bucket", "semi"
    )
    row_counts_df = materialize(
        count_rows(candidates_df, *bucketed_df.columns, alias="_rows"),
        "sample-candidates",
    )
    cell_counts_df = row_counts_df.groupBy("_bucket", "_cell").agg(
        F.sum("_rows").alias("_rows")
    )
    columns = [quoted(name) for name in df.columns]
    return _locate_positions(
        _locate_positions(bucket_positions_df, cell_counts_df, ["_cell"]),
        row_counts_df,
        columns,
    ).select(*columns)


def _sample_positions(
    spark: SparkSession, total_rows: int, size: int, seed: int
) -> DataFrame:
    """Return the ``size`` positions in ``[0, total_rows)`` with the lowest hashes, as ``id``.

    Positions more than ten standard deviations below the expected cutoff are accepted outright.
    Only the few near the cutoff are sorted.
    """
    positions_df = spark.range(total_rows)
    if size >= total_rows:
        return positions_df
    approx_rank = deterministic_uniform(lit(seed), "id") * total_rows
    margin = 10 * math.sqrt(size) + 50
    accepted_df = positions_df.filter(approx_rank < size - margin)
    borderline_df = positions_df.filter(
        approx_rank.between(size - margin, size + margin)
    )
    return accepted_df.union(
        borderline_df.orderBy(approx_rank, "id").limit(size - accepted_df.count())
    )


def _locate_positions(
    positions_df: DataFrame, subgroups_df: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Map each position (``_place``) in a group to its subgroup and its offset in that subgroup.

    The other columns of ``positions_df`` are the grouping key, and ``_rows`` is each subgroup's
    row count. This is an as-of join: positions and subgroup start offsets are sorted together,
    and each position matches the last subgroup that starts at or before it.
    """
    group_cols = [name for name in positions_df.columns if name != "_place"]
    start_offset = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    ) - col("_rows")
    offsets_df = subgroups_df.join(positions_df, group_cols, "semi").withColumn(
        "_place", start_offset
    )
    boundaries_df = offsets_df.select(
        *group_cols, "_place", struct("_place", *order_cols).alias("_part")
    )
    running_window = Window.partitionBy(*group_cols).orderBy("_place", isnull("_part"))
    return (
        boundaries_df.unionByName(positions_df, allowMissingColumns=True)
        .withColumn("_holder", last("_part", ignorenulls=True).over(running_window))
        .filter(isnull("_part"))
        .selectExpr(
            *group_cols,
            *(f"_holder.{name}" for name in order_cols),
            "_place - _holder._place AS _place",
        )
    )
