"""Verify that enforcing a declared schema does not lose data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.functions.sql_text import string_literal, quoted
from farelake.operators.aggregates import aggregate_per_column
from farelake.runs import timed
from farelake.sources.formats import read_table
from farelake.sources.tables import SchemaConflictError, read_with_schema

logger = logging.getLogger(__name__)


def audit_enforced_load(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Return the row count and non-null count of each declared column.

    Logs row counts and timings with and without the schema, and raises ``SchemaConflictError``
    if the counts differ.
    """
    enforced_df = read_with_schema(spark, path, schema)
    enforced_count, enforced_seconds = timed(enforced_df.count)
    inferred_count, inferred_seconds = timed(lambda: read_table(spark, path).count())
    logger.info(
        "%s: %d rows in %.2f s with the schema", path, enforced_count, enforced_seconds
    )
    logger.info(
        "%s: %d rows in %.2f s without it", path, inferred_count, inferred_seconds
    )
    if enforced_count != inferred_count:
        raise SchemaConflictError(
            f"{path}: {enforced_count} rows with the schema but {inferred_count} without"
        )
    return aggregate_per_column(
        enforced_df,
        lambda field: {
            "declared_type": string_literal(field.dataType.simpleString()),
            "row_count": "count(*)",
            "non_null_count": f"count({quoted(field.name)})",
        },
    )
