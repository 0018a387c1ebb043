"""Compare table storage options: file sizes, partition layouts and file formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    least,
    lit,
    regexp_replace,
)

from farelake.functions.columns import as_columns, named
from farelake.functions.sql_text import NamedExpressions
from farelake.operators.aggregates import count_rows
from farelake.operators.compare import checksum, table_difference
from farelake.operators.layout import PIECE_BYTES, target_partition_bytes
from farelake.operators.reshape import stack_tables
from farelake.runs import map_concurrently, run_concurrently
from farelake.session import session_settings
from farelake.sources.files import list_files, count_rows_per_file
from farelake.sources.formats import (
    read_table,
    require_format,
    write_partitioned,
    write_table,
)
from farelake.sources.inline import create_inline_table


def describe_files(
    spark: SparkSession, path: str, small_file_bytes: int = PIECE_BYTES // 8
) -> DataFrame:
    """Summarize a Parquet table's files in one row to show whether it needs compaction.

    Files with no rows are included.
    """
    metrics = {
        "file_count": "count(*)",
        "small_files": f"count_if(size_bytes < {small_file_bytes:d})",
        "total_bytes": "sum(size_bytes)",
        "largest_file_bytes": "max(size_bytes)",
        "row_count": "sum(row_count)",
        "largest_file_rows": "max(row_count)",
    }
    files = list_files(spark, path).join(
        count_rows_per_file(read_table(spark, path)), "uri", "left"
    )
    return files.agg(*as_columns(metrics)).fillna(0)


def compare_layouts(df: DataFrame, key: str, output_dir: str) -> DataFrame:
    """Write ``df`` both partitioned by ``key`` and unpartitioned, and summarize each layout.

    Both are also queried for the most frequent key: the partitioned layout uses partition
    pruning, while the unpartitioned one scans every file.
    """

    def find_most_frequent_key() -> object:
        key_counts = count_rows(df.filter(named(key).isNotNull()), key)
        top_row = key_counts.orderBy(desc("row_count"), named(key)).first()
        return top_row and top_row[0]

    # Split a skewed key (more than one core's share of the rows) across several write tasks.
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            target_partition_bytes(df)
        )
    }
    with session_settings(df.sparkSession, settings):
        partitioned, unpartitioned, top_key = run_concurrently(
            df.sparkSession,
            lambda: write_partitioned(df, f"{output_dir}/partitioned", [key]),
            lambda: write_table(df, f"{output_dir}/flat"),
            find_most_frequent_key,
        )

    def describe_layout(layout: str, stored: DataFrame) -> DataFrame:
        files = list_files(df.sparkSession, f"{output_dir}/{layout}")
        folder_count = count_distinct(regexp_replace("path", "/[^/]*$", ""))
        return (
            files.agg(
                folder_count.alias("folder_count"), count("*").alias("file_count")
            )
            .withColumn("row_count", count_rows(stored).scalar())
            .withColumn(
                "lookup_rows", count_rows(stored.filter(named(key) == top_key)).scalar()
            )
            # An empty table still writes one file, so cap the folder count at the row count.
            .withColumn("folder_count", least("folder_count", "row_count"))
        )

    layouts = {"partitioned": partitioned, "flat": unpartitioned}
    return stack_tables(
        {name: describe_layout(name, layouts[name]) for name in layouts}, "layout"
    )


def compare_formats(
    df: DataFrame, formats: Sequence[str], output_dir: str, metrics: NamedExpressions
) -> DataFrame:
    """Round-trip ``df`` through each format and report ``metrics`` and ``differing_rows``.

    Each copy is scanned once for its metrics and checksum. The diff that counts missing and extra
    rows requires a shuffle, so it only runs when the checksum differs from the source's.
    """
    spark = df.sparkSession
    for table_format in formats:
        require_format(spark, table_format)
    expected_checksum = df.agg(checksum(df)).first()[0]

    def write_and_verify(table_format: str) -> DataFrame:
        stored = write_table(df, f"{output_dir}/{table_format}", table_format)
        metric_columns = as_columns(metrics)
        *metric_values, actual_checksum = stored.agg(
            *metric_columns, checksum(stored)
        ).first()
        differing_rows = lit(0).cast("bigint")
        if actual_checksum != expected_checksum:
            differing_rows = table_difference(stored, df).agg(F.sum("surplus")).scalar()
        report = create_inline_table(
            spark, [metric_values], stored.agg(*metric_columns).schema
        )
        return report.withColumn("differing_rows", differing_rows)

    return stack_tables(
        map_concurrently(spark, formats, write_and_verify), "file_format"
    )
