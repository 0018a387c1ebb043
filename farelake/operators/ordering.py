"""Global sorting and row numbering without sorting large DataFrames in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
)

from farelake.functions.columns import named, row_distribution_hash
from farelake.operators.inspection import estimated_bytes
from farelake.operators.layout import plan_partition_count
from farelake.session import get_shuffle_parallelism
from farelake.sources.formats import write_table
from farelake.sources.inline import create_inline_table
from farelake.sources.workspace import new_temp_path, materialize

# Spark pads part numbers to five digits; beyond that, file name order no longer matches row order.
MAX_SORTED_FILES = 100_000

SINGLE_SORT_BYTES = 1024 * 1024


def top_n(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the top ``count`` rows with their ``position``. Each task emits only its local top N."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group with their ``position``.

    Spark applies the per-group limit before the shuffle, up to ``windowGroupLimitThreshold``.
    For larger counts, each group is salted and the limit is first applied per salt bucket.
    """

    def limit_per_group(input_df: DataFrame, *keys: str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("position", position).filter(
            col("position") <= count
        )

    spark = df.sparkSession
    if count > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            row_distribution_hash(df.schema), lit(get_shuffle_parallelism(spark))
        )
        df = limit_per_group(df.withColumn("_part", salt), *group_cols, "_part").drop(
            "_part"
        )
    return limit_per_group(df, *group_cols)


def filtered_preview(
    df: DataFrame, condition: str | Column, columns: Sequence[str], count: int = 10
) -> DataFrame:
    """Return the first ``count`` matching rows, sorted by ``columns``, with the total match count."""
    filtered_df = df.filter(condition).select(*map(named, columns))
    top_df = top_n(
        filtered_df, [named(name).asc_nulls_last() for name in columns], count
    )
    return top_df.withColumn("match_count", filtered_df.agg(F.count("*")).scalar())


def write_sorted(
    df: DataFrame, path: str, order_by: Sequence[Column], files: int | None = None
) -> DataFrame:
    """Write Parquet files that are globally sorted by ``order_by`` when read in file name order.

    Ties are broken arbitrarily, so a heavily skewed value is still spread across many files.
    """
    range_cols = [*order_by, col("_tie")]
    sorted_df = (
        df.withColumn("_tie", row_distribution_hash(df.schema))
        .repartitionByRange(
            min(files or plan_partition_count(df), MAX_SORTED_FILES), *range_cols
        )
        .drop("_tie")
        .sortWithinPartitions(*order_by)
    )
    return write_table(sorted_df, path, maxRecordsPerFile="0")


def with_stored_position(stored: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to a ``write_sorted`` result, following its on-disk order.

    Collects only one count per file to the driver, so at most ``MAX_SORTED_FILES`` rows.
    """
    file_name = col("_metadata.file_name").alias("_file")
    row_counts = dict(sorted(stored.groupBy(file_name).count().collect()))
    file_offsets = zip(row_counts, accumulate(row_counts.values(), initial=1))
    offsets_df = create_inline_table(
        stored.sparkSession, file_offsets, "_file string, _first bigint"
    )
    indexed_df = stored.select(
        "*", file_name, col("_metadata.row_index").alias("_index")
    )
    return indexed_df.join(broadcast(offsets_df), "_file").select(
        (col("_first") + col("_index")).alias("position"), *map(named, stored.columns)
    )


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global 1-based ``position``, using one task for small inputs, else sorted files."""
    if estimated_bytes(df) > SINGLE_SORT_BYTES:
        # Spark estimates an aggregate to be as large as its input, so materialize to get its size.
        df = materialize(df, "unsorted")
    if estimated_bytes(df) > SINGLE_SORT_BYTES:
        temp_path = new_temp_path(df.sparkSession, "sorted")
        return with_stored_position(write_sorted(df, temp_path, order_by))
    position = row_number().over(Window.orderBy(*order_by))
    return df.select(position.cast("bigint").alias("position"), "*")


def with_line_numbers(
    lines_df: DataFrame, group_col: str, *file_order_cols: str
) -> DataFrame:
    """Add a 1-based ``line_no`` within each ``group_col`` value to rows read from text files.

    A group can span multiple files, ordered by ``file_order_cols``, and a large file is read in
    multiple splits. The window processes only one row per group and split, and the resulting
    offsets are joined back to number the lines.
    """
    indexed_df = lines_df.select(
        "*",
        struct(*file_order_cols, "_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_line"),
    )
    # Materialize, because a second scan might split the files differently.
    materialized_df = materialize(indexed_df, "lines")
    cumulative_window = Window.partitionBy(group_col).orderBy("_split")
    offsets_df = (
        materialized_df.groupBy(group_col, "_split")
        .agg(F.count("*").alias("_lines"), F.max("_line").alias("_last"))
        .select(
            group_col,
            "_split",
            (F.sum("_lines").over(cumulative_window) - col("_last")).alias("_shift"),
        )
    )
    line_no = (col("_line") + col("_shift")).alias("line_no")
    return materialized_df.join(offsets_df, [group_col, "_split"]).select(
        line_no, *lines_df.columns
    )
