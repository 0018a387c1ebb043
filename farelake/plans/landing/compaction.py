"""Compaction of each folder's small files into a few Parquet files."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    right,
    xxhash64,
)

from farelake.operators.joins import join_tables
from farelake.operators.layout import PIECE_BYTES
from farelake.session import get_core_count
from farelake.sources.formats import write_table
from farelake.sources.workspace import materialize

PARTITIONS_PER_CORE = 4


def _parent_folder() -> Column:
    return regexp_extract("path", "(?s)^(.*)/", 1).alias("folder")


def _folder_key(folder: Column) -> Column:
    """Build a unique, readable directory name for a folder, with safe characters and length."""
    slug = right(regexp_replace(folder, "[^A-Za-z0-9]+", "-"), lit(80))
    return concat_ws("-", slug, md5(folder)).alias("folder_key")


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend + divisor - 1, divisor)


def plan_compaction(
    files_df: DataFrame, min_partitions: int, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Compute each folder's size and planned number of output files.

    Enough files are planned to use all cores and keep the target file size within ``piece_bytes``.
    """
    sizes_df = files_df.groupBy(_parent_folder()).agg(
        count("*").alias("file_count"), F.sum(octet_length("body")).alias("total_bytes")
    )
    total_bytes = col("total_bytes")
    target_file_count = greatest(
        lit(min_partitions), _ceil_div(total_bytes, lit(piece_bytes))
    )
    plan_df = sizes_df.withColumn(
        "planned_files", least(target_file_count, "file_count")
    )
    return plan_df.withColumn(
        "target_bytes", _ceil_div(total_bytes, col("planned_files"))
    )


def compact(
    files_df: DataFrame,
    output_path: str,
    cores: int | None = None,
    partitions_per_core: int = PARTITIONS_PER_CORE,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Compact each folder's files and return the plan with a ``written_files`` column.

    Each input file is written once. A folder's output files are assigned to consecutive
    partitions, so even the largest folder is written with one task per output file.
    """
    spark = files_df.sparkSession
    min_partitions = (cores or get_core_count(spark)) * partitions_per_core
    plan_df = materialize(
        plan_compaction(files_df, min_partitions, piece_bytes), "bundle-plan"
    )
    total_bytes = plan_df.agg(F.sum("total_bytes")).first()[0] or 0
    num_partitions = max(min_partitions, math.ceil(total_bytes / piece_bytes))

    joined_df = join_tables(
        files_df.select("*", _parent_folder()),
        plan_df.select("folder", "planned_files", _folder_key(col("folder"))),
        "folder",
        right_is_unique=True,
    )
    output_file_index = pmod(xxhash64("path"), col("planned_files"))
    partition_id = pmod(F.hash("folder") + output_file_index, lit(num_partitions)).cast(
        "int"
    )
    partitioned_df = joined_df.repartitionById(num_partitions, partition_id).select(
        *files_df.columns, "folder_key"
    )
    compacted_df = write_table(
        partitioned_df, output_path, partition_by=["folder_key"], maxRecordsPerFile="0"
    )

    file_count = count_distinct("_metadata.file_name").alias("written_files")
    file_counts_df = compacted_df.groupBy("folder_key").agg(file_count)
    keyed_plan_df = plan_df.select("*", _folder_key(col("folder")))
    return keyed_plan_df.join(file_counts_df, "folder_key").drop("folder_key")
