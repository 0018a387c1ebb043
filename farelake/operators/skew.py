"""Key salting for skewed joins, which distributes each hot key across many tasks.

The salt values of a hot key form a grid. Each left row is assigned to one grid row and replicated
across it; each right row is assigned to one grid column and replicated down it. Every pair thus
shares exactly one salt value, which is added to the shuffle key. Other keys are not replicated.
"""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nvl,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from farelake.functions.columns import as_columns, named, row_distribution_hash
from farelake.session import get_shuffle_parallelism
from farelake.sources.inline import create_inline_table

SALT_COLUMN = "_cell"
LEFT_REPLICATED_COLUMN = "_left_copied"
RIGHT_REPLICATED_COLUMN = "_right_copied"

# A key is hot when its row count exceeds one bucket's share of the shuffle. Using several
# buckets per task evens out the load when buckets happen to hash to the same task.
SALT_BUCKETS_PER_TASK = 8
MAX_SALT_BUCKETS = 100_000


class HotKeySplit(NamedTuple):
    """A hot key and its salt factor (number of splits) on each side of a join."""

    key: Any
    left_ways: int
    right_ways: int = 1


def count_keys(
    left_keys_df: DataFrame, right_keys_df: DataFrame | None = None
) -> DataFrame:
    """Count rows per ``key``, including null, in two single-column DataFrames.

    The counts are returned as ``lefts`` and ``rights``.
    """
    keys_df = left_keys_df.toDF("key").withColumn("is_left", lit(True))
    if right_keys_df is not None:
        keys_df = keys_df.union(
            right_keys_df.toDF("key").withColumn("is_left", lit(False))
        )
    count_exprs = {"lefts": "count_if(is_left)", "rights": "count_if(NOT is_left)"}
    return keys_df.groupBy("key").agg(*as_columns(count_exprs))


def plan_hot_key_splits(
    left_keys_df: DataFrame,
    right_keys_df: DataFrame | None = None,
    spread: int | None = None,
) -> list[HotKeySplit]:
    """Detect hot keys in two single-column DataFrames of join keys and plan a split for each.

    Omit ``right_keys_df`` if the right side's keys are unique. No key gets more than ``spread``
    salt buckets. Each returned key has more rows than one of at most ``MAX_SALT_BUCKETS``
    equal-sized buckets, which bounds the result size regardless of the input size.
    """
    if spread is not None and spread < 1:
        raise ValueError(f"spread must be at least 1, not {spread}")
    if spread == 1:
        return []
    num_buckets = min(
        SALT_BUCKETS_PER_TASK * get_shuffle_parallelism(left_keys_df.sparkSession),
        MAX_SALT_BUCKETS,
    )
    counts_df = count_keys(left_keys_df, right_keys_df)
    # Derived from the counts so that the keys are scanned and shuffled only once.
    rows_per_bucket = counts_df.agg(
        expr(f"ceil(sum(lefts + rights) / {num_buckets})")
    ).scalar()
    salt_factors = [
        ceil(col(side) / rows_per_bucket).alias(side) for side in ("lefts", "rights")
    ]
    hot_keys_df = counts_df.select("key", *salt_factors).filter(
        "greatest(lefts, rights) > 1"
    )
    return [
        HotKeySplit(
            key,
            *_fit_grid(
                max(left_factor, 1), max(right_factor, 1), spread or num_buckets
            ),
        )
        for key, left_factor, right_factor in hot_keys_df.collect()
        if key is not None
    ]


def _fit_grid(left_factor: int, right_factor: int, max_buckets: int) -> tuple[int, int]:
    """Cap the product of the salt factors at ``max_buckets``, keeping their ratio if possible."""
    scale = min(1.0, math.sqrt(max_buckets / (left_factor * right_factor)))
    right_factor = min(max_buckets, max(1, int(right_factor * scale)))
    return min(left_factor, max_buckets // right_factor), right_factor


def _with_salt_factors(
    df: DataFrame, join_key: str, splits: Sequence[HotKeySplit], base_factor: int
) -> DataFrame:
    defaults = {"_left_ways": base_factor, "_right_ways": 1}
    if not splits:
        return df.withColumns({name: lit(factor) for name, factor in defaults.items()})
    schema = (
        StructType()
        .add("_hot_key", df.schema[join_key].dataType)
        .add("_left_ways", "long")
        .add("_right_ways", "long")
    )
    hot_keys_df = broadcast(create_inline_table(df.sparkSession, splits, schema))
    joined_df = df.join(hot_keys_df, named(join_key) == col("_hot_key"), "left")
    return joined_df.withColumns(
        {name: nvl(name, lit(factor)) for name, factor in defaults.items()}
    )


def _explode_salts(
    df: DataFrame,
    with_factors_df: DataFrame,
    join_key: str,
    grid_salts: Column,
    is_replicated: Column,
) -> DataFrame:
    # Null keys never match but are retained by outer joins, so they can take any salt value.
    salts = (
        when(named(join_key).isNull(), array(row_distribution_hash(df.schema)))
        .when(expr("_left_ways * _right_ways > 1"), grid_salts)
        .otherwise(array(lit(0)))
    )
    input_cols = [named(name) for name in df.columns]
    return with_factors_df.withColumn("_cells", salts).select(
        *input_cols, is_replicated, explode("_cells").alias(SALT_COLUMN)
    )


def salt_left(
    df: DataFrame, join_key: str, splits: Sequence[HotKeySplit], base_factor: int = 1
) -> DataFrame:
    """Salt the left side of a join, adding ``SALT_COLUMN`` and ``LEFT_REPLICATED_COLUMN``.

    Keys not listed in ``splits`` are distributed across ``base_factor`` salt buckets.
    """
    left_factor = col("_left_ways")
    right_factor = col("_right_ways")
    first_salt = pmod(row_distribution_hash(df.schema), left_factor) * right_factor
    salts = sequence(first_salt, first_salt + right_factor - 1)
    is_replicated = (right_factor > 1).alias(LEFT_REPLICATED_COLUMN)
    return _explode_salts(
        df,
        _with_salt_factors(df, join_key, splits, base_factor),
        join_key,
        salts,
        is_replicated,
    )


def salt_right(
    df: DataFrame, join_key: str, splits: Sequence[HotKeySplit], base_factor: int = 1
) -> DataFrame:
    """Salt the right side of a join, adding ``SALT_COLUMN`` and ``RIGHT_REPLICATED_COLUMN``.

    ``splits`` must match those passed to ``salt_left``.
    """
    left_factor = col("_left_ways")
    right_factor = col("_right_ways")
    salts = sequence(
        pmod(row_distribution_hash(df.schema), right_factor),
        left_factor * right_factor - 1,
        right_factor,
    )
    is_replicated = (left_factor > 1).alias(RIGHT_REPLICATED_COLUMN)
    return _explode_salts(
        df,
        _with_salt_factors(df, join_key, splits, base_factor),
        join_key,
        salts,
        is_replicated,
    )


def unsalt(joined_df: DataFrame) -> DataFrame:
    """Drop the salting columns and any unmatched replicas retained by an outer join.

    A row is replicated only if its key exists on the other side, so it matches in other buckets.
    """
    left_replicated = col(LEFT_REPLICATED_COLUMN)
    right_replicated = col(RIGHT_REPLICATED_COLUMN)
    is_matched = left_replicated.isNotNull() & right_replicated.isNotNull()
    return joined_df.filter(
        is_matched | ~coalesce(left_replicated, right_replicated)
    ).drop(SALT_COLUMN, LEFT_REPLICATED_COLUMN, RIGHT_REPLICATED_COLUMN)
