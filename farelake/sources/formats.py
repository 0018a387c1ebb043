"""Read and write tables in a configurable storage format."""

import logging
import re
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from farelake.functions.columns import named
from farelake.functions.sql_text import string_literal, quoted
from farelake.sources.inline import to_struct_type, create_empty_table

logger = logging.getLogger(__name__)

BUILT_IN_FORMATS = ("parquet", "orc", "csv", "json")
CONNECTOR_FORMATS = ("avro", "delta", "iceberg")

# These formats store the schema in their metadata and reject a user-specified read schema.
SELF_DESCRIBING_FORMATS = ("delta", "iceberg")

# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {"csv": _CSV_DIALECT | _TIMESTAMP_OPTIONS, "json": _TIMESTAMP_OPTIONS}

READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        # An unquoted empty field is always null. So is a field matching nullValue, by default a
        # quoted empty string. Use a sentinel that never occurs in the data to preserve those.
        "nullValue": uuid.uuid4().hex,
        # Defaults to the NUL character, which would be dropped from quoted fields.
        "charToEscapeQuoteEscaping": '"',
    }
}


class FormatUnavailableError(RuntimeError):
    """Raised when a supported format's connector is not on Spark's classpath."""


def require_connector(spark: SparkSession, name: str) -> None:
    """Raise ``FormatUnavailableError`` if the data source ``name`` is not installed."""
    try:
        spark.read.format(name).load([])
    except (PySparkException, Py4JJavaError) as error:
        # An installed data source also raises here, but because the path is missing.
        if "Failed to find" in str(error):
            raise FormatUnavailableError(
                f"format {name!r} is not installed; add its connector with --packages or --jars"
            ) from None


def require_format(spark: SparkSession, table_format: str) -> None:
    """Fail fast if the format is unsupported or its connector is not installed."""
    supported_formats = BUILT_IN_FORMATS + CONNECTOR_FORMATS
    if table_format not in supported_formats:
        raise ValueError(
            f"unknown format {table_format!r}; choose from {', '.join(supported_formats)}"
        )
    if table_format in CONNECTOR_FORMATS:
        require_connector(spark, table_format)


def read_table(
    spark: SparkSession,
    paths: str | Sequence[str],
    table_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a path, a glob or a list of them in one scan.

    With ``schema``, the result has exactly those columns, even for an empty list of paths.
    Without it, JSON types are inferred and CSV columns are strings named from the header.

    CSV files are split across tasks at line boundaries. If fields may contain newlines, pass
    ``multiLine="true"``; each file is then read by a single task.
    """
    require_format(spark, table_format)
    if not paths:
        if schema is None:
            raise ValueError("an empty list of paths needs a schema")
        return create_empty_table(spark, schema)
    reader = spark.read.format(table_format).options(
        **READ_OPTIONS.get(table_format, {}) | options
    )
    input_paths = paths if isinstance(paths, str) else list(paths)
    if schema is None:
        return reader.load(input_paths)
    struct_type = to_struct_type(schema)
    if table_format not in SELF_DESCRIBING_FORMATS:
        reader = reader.schema(struct_type)
    df = reader.load(input_paths)
    return (
        df
        if df.columns == struct_type.names
        else df.select(*map(named, struct_type.names))
    )


def read_written_table(
    spark: SparkSession,
    paths: str | Sequence[str],
    table_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Call ``read_table`` with multiline CSV enabled, as needed for ``write_table`` output."""
    options = {"multiLine": "true"} if table_format == "csv" else {}
    return read_table(spark, paths, table_format, schema, **options)


def write_table(
    df: DataFrame,
    path: str,
    table_format: str = "parquet",
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write ``df`` to ``path`` and return the full stored table, read with the same schema."""
    spark = df.sparkSession
    require_format(spark, table_format)
    writer = df.write.format(table_format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    write_options = (
        {"partitionOverwriteMode": "static"}
        | WRITE_OPTIONS.get(table_format, {})
        | options
    )
    writer.options(**write_options).save(path)
    logger.info("wrote %s to %s", table_format, path)
    return read_written_table(spark, path, table_format, df.schema)


def add_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], table_format: str = "parquet"
) -> DataFrame:
    """Write whole partitions idempotently using dynamic partition overwrite.

    Partitions present in ``df`` are added or replaced; all others are left unchanged.
    """
    return write_table(
        df,
        path,
        table_format,
        partition_by=partition_by,
        partitionOverwriteMode="dynamic",
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    condition: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite the partitions matching a SQL condition with ``df``.

    Unlike ``add_partitions``, this also clears matching partitions that receive no new rows.
    Intended for a small number of partitions.
    """
    if table_format == "delta":
        return write_table(
            df, path, "delta", partition_by=partition_by, replaceWhere=condition
        )
    if table_format in SELF_DESCRIBING_FORMATS:
        return add_partitions(df, path, partition_by, table_format)
    spark = df.sparkSession
    options = WRITE_OPTIONS.get(table_format, {}) | {"partitionOverwriteMode": "static"}
    target_df = spark.read.load(path, table_format, df.schema, **options)
    for partition_values in (
        target_df.filter(condition).select(*partition_by).distinct().collect()
    ):
        predicates = [
            f"{quoted(key)} = {string_literal(str(partition_values[key]))}"
            for key in partition_by
        ]
        partition_filter = expr(" AND ".join(predicates))
        partition_spec = re.sub("[{}]", r"\g<0>\g<0>", ", ".join(predicates))
        tables = {
            "stored": target_df,
            "rows": df.filter(partition_filter).drop(*partition_by),
        }
        spark.sql(
            f"INSERT OVERWRITE {{stored}} PARTITION ({partition_spec}) TABLE {{rows}}",
            **tables,
        )
        df = df.filter(~partition_filter)
    return add_partitions(df, path, partition_by, table_format)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    table_format: str = "parquet",
    mode: str = "overwrite",
) -> DataFrame:
    """Write a partitioned table without creating a small file per partition key and task.

    Rebalancing writes each small partition to one file and splits skewed keys across tasks.
    """
    rebalanced_df = df.hint("rebalance", *map(named, partition_by))
    return write_table(
        rebalanced_df, path, table_format, mode=mode, partition_by=partition_by
    )
