"""Live Kafka topics and file-based archives, both read with the ``schemas.MESSAGES`` schema.

A stream reads the entire backlog in its first micro-batch, so none of it is treated as late. To
process a large backlog incrementally, limit the batch size through the topic's reader ``options``.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.sources import schemas, storage
from farelake.sources.formats import read_table, require_connector


@dataclass(frozen=True)
class ArchivedTopic:
    """A topic archived as Parquet. Files added to the directory are streamed as new messages."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a streaming DataFrame."""
        # The file source requires a directory or glob, so wrap a single file name in a glob.
        directory, separator, name = self.path.rpartition("/")
        source = (
            f"{directory}{separator}{{{name}}}"
            if storage.is_file(spark, self.path)
            else self.path
        )
        return (
            spark.readStream.schema(schemas.MESSAGES)
            .options(**self.options)
            .parquet(source)
        )

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        return read_table(spark, self.path, schema=schemas.MESSAGES)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset. Requires the Spark Kafka connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connector_options(self) -> dict[str, str]:
        """Return the reader options. Caller-supplied options, such as credentials, take precedence."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split a hot Kafka partition across multiple tasks.
            "maxRecordsPerPartition": "1000000",
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a streaming DataFrame."""
        require_connector(spark, "kafka")
        return from_kafka_records(
            spark.readStream.format("kafka").load(**self.connector_options())
        )

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        require_connector(spark, "kafka")
        return from_kafka_records(
            spark.read.format("kafka").load(**self.connector_options())
        )


Topic = ArchivedTopic | KafkaTopic


class Topics(NamedTuple):
    """The three JSON topics of the ride service."""

    rides: Topic
    customers: Topic
    drivers: Topic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the ``schemas.MESSAGES`` schema."""
    return records.select(
        "key",
        "value",
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        "timestamp",
    )


def open_topic(uri: str, options: Mapping[str, str] | None = None) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a Kafka topic, or any other URI as an archive."""
    if not uri.startswith("kafka://"):
        return ArchivedTopic(uri, options or {})
    if uri_match := re.fullmatch("kafka://([^/]+)/([^/]+)", uri):
        return KafkaTopic(*uri_match.groups(), options or {})
    raise ValueError(f"expected kafka://host:port/topic, not {uri!r}")
