"""Decode Avro topics in the Confluent wire format: magic byte 0, four-byte schema id, payload.

``registry_df`` has the columns ``schema_id``, ``subject``, ``version_no`` and ``schema_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    desc,
    isnotnull,
    length,
    lit,
    max_by,
    substr,
    substring,
    when,
)

from farelake.functions.avro import decode_avro, decode_avro_versions
from farelake.operators.inspection import can_broadcast
from farelake.streaming.payloads import POSITION_COLUMNS

HEADER_BYTES = 5


def _get_schema_versions(registry_df: DataFrame, topic: str) -> DataFrame:
    return registry_df.filter(col("subject") == f"{topic}-value")


def get_latest_schema(registry_df: DataFrame, topic: str) -> str:
    """Return the text of the latest value schema registered for a topic."""
    latest = (
        _get_schema_versions(registry_df, topic).orderBy(desc("version_no")).first()
    )
    if latest is None:
        raise LookupError(f"no schema is registered for '{topic}-value'")
    return latest.schema_text


def _parse_wire_format(value: Column) -> tuple[Column, Column]:
    """Return the schema id and payload bytes; both are null if the header is invalid."""
    has_header = (length(value) >= HEADER_BYTES) & (
        substring(value, 1, 1) == lit(b"\0")
    )
    schema_id = conv(F.hex(substring(value, 2, 4)), 16, 10).cast("bigint")
    return when(has_header, schema_id), when(
        has_header, substr(value, lit(HEADER_BYTES + 1))
    )


def decode_with_latest_schema(
    messages_df: DataFrame, registry_df: DataFrame, topic: str
) -> DataFrame:
    """Decode a topic's messages with its latest schema; ``decoded`` is false where that fails."""
    _, payload = _parse_wire_format(col("value"))
    record = decode_avro(payload, get_latest_schema(registry_df, topic))
    decoded_df = messages_df.filter(col("topic") == topic).select(
        *POSITION_COLUMNS, record.alias("record")
    )
    return decoded_df.select(
        *POSITION_COLUMNS, isnotnull("record").alias("decoded"), "record.*"
    )


def decode_with_writer_schema(
    messages_df: DataFrame, registry_df: DataFrame, topic: str
) -> DataFrame:
    """Decode a topic's messages with their writer schemas, using the latest as the reader schema.

    ``status`` is ``ok``, ``unknown_schema`` or ``broken``. All versions are decoded in one scan.
    For a large registry, only the schemas referenced by the messages are collected. A stream may
    reference any version later, so it needs every schema in its subject.
    """
    schema_id, payload = _parse_wire_format(col("value"))
    topic_df = messages_df.filter(col("topic") == topic)
    versions_df = _get_schema_versions(registry_df, topic)
    if not topic_df.isStreaming and not can_broadcast(versions_df):
        used_ids_df = topic_df.select(schema_id.alias("schema_id")).distinct()
        versions_df = versions_df.join(used_ids_df, "schema_id", "semi")
    schemas_df = versions_df.groupBy("schema_id").agg(
        max_by("schema_text", "version_no")
    )
    writer_schemas = dict(schemas_df.collect())
    record = decode_avro_versions(
        payload, schema_id, writer_schemas, get_latest_schema(registry_df, topic)
    )
    decoded_df = topic_df.select(
        *POSITION_COLUMNS, schema_id.alias("schema_id"), record.alias("record")
    )
    status = (
        when(isnotnull("record"), "ok")
        .when(~col("schema_id").isin(list(writer_schemas)), "unknown_schema")
        .otherwise("broken")
    )
    return decoded_df.select(
        *POSITION_COLUMNS, "schema_id", status.alias("status"), "record.*"
    )
