"""Register lake folders as catalog tables and manage their statistics."""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.sql_text import string_literal, quoted
from farelake.runs import map_concurrently
from farelake.session import session_settings
from farelake.sources import storage
from farelake.sources.formats import require_format
from farelake.sources.inline import create_inline_table
from farelake.sources.lake import Lake
from farelake.sources.workspace import new_temp_path

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Relative standard deviation of the stored distinct counts; half of Spark's default.
APPROX_DISTINCT_RSD = "0.025"

COLUMN_STATISTICS_SCHEMA = """
    column_name string, row_count bigint, null_count bigint, min_value bigint, max_value bigint,
    approx_distinct bigint
"""


def qualify_table_name(schema: str, table: str) -> str:
    """Return the quoted ``schema.table`` identifier for use in SQL."""
    return f"{quoted(schema)}.{quoted(table)}"


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a catalog schema if it does not exist. ``location`` defaults to the warehouse."""
    location_clause = (
        f" LOCATION {string_literal(storage.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}{location_clause}")


@contextmanager
def temporary_schema(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a catalog schema and drop it on exit. External table files are preserved."""
    schema = f"{label}_{uuid.uuid4().hex[:12]}"
    create_schema(spark, schema, new_temp_path(spark, "schema"))
    try:
        yield schema
    finally:
        spark.sql(f"DROP SCHEMA {quoted(schema)} CASCADE")


def register_folder(
    spark: SparkSession,
    schema: str,
    table: str,
    path: str,
    table_format: str = "parquet",
) -> str:
    """Register existing files as an external table and return its qualified name.

    Creates the schema if needed. No data is copied or deleted, and re-registering the same folder
    only picks up new files. Raises ``ValueError`` if the name already refers to a view or a table
    at another location.
    """
    require_format(spark, table_format)
    qualified_name = qualify_table_name(schema, table)
    location = storage.qualify_path(spark, path)
    create_schema(spark, schema)
    if not spark.catalog.tableExists(qualified_name):
        spark.catalog.createTable(qualified_name, location, table_format)
    metadata = _get_table_metadata(spark, qualified_name)
    registered_location = metadata.get("location")
    if (
        registered_location is None
        or storage.qualify_path(spark, registered_location) != location
    ):
        raise ValueError(
            f"{schema}.{table} already stands for {registered_location or 'a view'}"
        )
    if metadata.get("partition_provider") == "Catalog":
        spark.catalog.recoverPartitions(qualified_name)
    spark.catalog.refreshTable(qualified_name)
    return qualified_name


def register_lake(
    spark: SparkSession, schema: str, lake: Lake, tables: Iterable[str]
) -> dict[str, str]:
    """Register the given lake tables in ``schema`` and return the qualified name of each."""
    return {
        table: register_folder(
            spark, schema, table, lake.path(table), lake.table_format
        )
        for table in tables
    }


def collect_statistics(
    spark: SparkSession, columns_by_table: Mapping[str, Sequence[str]]
) -> None:
    """Compute and store column statistics for the optimizer, scanning each table once."""

    def analyze_table(table_name: str) -> None:
        column_list = ", ".join(map(quoted, columns_by_table[table_name]))
        spark.sql(
            f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR COLUMNS {column_list}"
        )

    with session_settings(
        spark, {"spark.sql.statistics.ndv.maxError": APPROX_DISTINCT_RSD}
    ):
        map_concurrently(spark, columns_by_table, analyze_table)


def read_stored_statistics(
    spark: SparkSession, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Read catalog statistics without a table scan. Min and max are null for non-integer columns."""
    row_count = _get_table_metadata(spark, table_name)["statistics"]["num_rows"]

    def describe_column(column: str) -> tuple:
        stats = dict(
            spark.sql(f"DESCRIBE EXTENDED {table_name} {quoted(column)}").collect()
        )
        if stats["data_type"] not in INTEGER_TYPES:
            stats |= {"min": "NULL", "max": "NULL"}
        raw_values = (
            stats[key] for key in ("num_nulls", "min", "max", "distinct_count")
        )
        return (
            column,
            row_count,
            *(None if value == "NULL" else int(value) for value in raw_values),
        )

    return create_inline_table(
        spark, map(describe_column, columns), COLUMN_STATISTICS_SCHEMA
    )


def _get_table_metadata(spark: SparkSession, table_name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table_name} AS JSON").first()[0])
