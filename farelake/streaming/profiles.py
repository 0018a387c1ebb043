"""A table of the current profile per ID, maintained by streaming upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from farelake.sources.lake import Lake
from farelake.streaming.application import StreamApplication
from farelake.streaming.increments import IncrementalTable
from farelake.streaming.payloads import EVENT_TIME, POSITION_COLUMNS, Payload
from farelake.streaming.topics import Topic

# Sort key for messages with the same ID; the greatest value is the latest message.
RECENCY_COLUMNS = (EVENT_TIME, *POSITION_COLUMNS)


def get_latest_per_id(df: DataFrame, key: str) -> DataFrame:
    """Return the latest decoded message per non-null ID. Each task shuffles only one row per ID."""
    value_columns = [name for name in df.columns if name != key]
    latest = max_by(struct(*value_columns), struct(*RECENCY_COLUMNS))
    return (
        df.dropna(subset=key)
        .groupBy(key)
        .agg(latest.alias("_row"))
        .select(key, "_row.*")
    )


@dataclass(frozen=True)
class ProfileTable:
    """The latest message per ID. Each merge writes about as much data as its input batch contains."""

    lake: Lake
    payload: Payload

    @property
    def name(self) -> str:
        """The table's name in the lake."""
        return f"current_{self.payload.table}"

    def follow(self, application: StreamApplication, topic: Topic) -> None:
        """Start a streaming query that upserts each micro-batch of ``topic`` into the table."""
        updates = self.payload.decode(topic.stream(application.spark))
        application.for_each_batch(
            updates, self.name, lambda batch, _: self.merge(batch)
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert decoded messages. The operation is idempotent and order-independent."""
        self._stored.add(updates)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current profile per ID, with its event time as ``updated_at``."""
        return (
            self._stored.read(spark)
            .drop(*POSITION_COLUMNS)
            .withColumnRenamed(EVENT_TIME, "updated_at")
        )

    @property
    def _stored(self) -> IncrementalTable:
        position_ddl = ", ".join(f"{name} bigint" for name in POSITION_COLUMNS)
        schema = f"{self.payload.schema}, {EVENT_TIME} timestamp, {position_ddl}"
        key = self.payload.id_field
        return IncrementalTable(
            self.lake, self.name, schema, lambda df: get_latest_per_id(df, key)
        )
