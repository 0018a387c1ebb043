"""Stream the JSON topics into lake tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get_json_object,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from farelake.operators.reshape import union_all
from farelake.streaming.application import Pace, StreamApplication
from farelake.streaming.payloads import (
    EVENT_TIME,
    ID_FIELDS,
    PAYLOADS,
    POSITION_COLUMNS,
    RIDE,
    Payload,
    flatten_rides,
)
from farelake.streaming.topics import KafkaTopic, Topic, Topics

QUARANTINE = "quarantined_messages"
DECODED_RIDES = "decoded_rides"
RIDE_LOG = "ride_log"

LOW_LATENCY_INTERVAL = "100 milliseconds"


def ingest_topics(application: StreamApplication, topics: Topics) -> None:
    """Append one row of payload fields per message, even if malformed, to each topic's table."""
    for payload, topic in zip(PAYLOADS, topics):
        parsed_df = payload.parse(topic.stream(application.spark)).select("payload.*")
        application.append(parsed_df, payload.table)


def with_rejection_reason(
    messages_df: DataFrame, payload: Payload, *fields: str
) -> DataFrame:
    """Add the parsed ``payload`` and a rejection ``reason``, which is null for valid messages."""
    value = col("value")
    # An id of the wrong type also decodes as null, but does not count as missing.
    is_id_missing = isnull(f"payload.{payload.id_field}") & isnull(
        get_json_object(value.cast("string"), f"$.{payload.id_field}")
    )
    reason = (
        when(value.isNull() | (length(value) == 0), "empty")
        .when(isnull("payload"), "malformed")
        .when(is_id_missing, "missing_id")
    )
    return payload.parse(messages_df, *fields).withColumn("reason", reason)


def ingest_with_quarantine(application: StreamApplication, topics: Topics) -> None:
    """Append valid messages to their topic's table and quarantine invalid ones in raw form.

    Each table has its own streaming query, which gives it exactly-once semantics.
    """
    rejected_dfs = []
    for payload, topic in zip(PAYLOADS, topics):
        messages_df = topic.stream(application.spark)
        valid_df = with_rejection_reason(messages_df, payload).filter(isnull("reason"))
        application.append(valid_df.select("payload.*"), payload.table)
        rejected_dfs.append(
            with_rejection_reason(messages_df, payload, payload.id_field)
            .filter(isnotnull("reason"))
            .select(
                lit(payload.kind).alias("kind"), *POSITION_COLUMNS, "reason", "value"
            )
        )
    application.append(union_all(rejected_dfs), QUARANTINE)


def write_rides_to_sink(
    application: StreamApplication, rides: Topic, sink: str, **options: str
) -> None:
    """Stream decoded ride messages to any Spark sink, serializing them as JSON for Kafka."""
    rides_df = flatten_rides(rides.stream(application.spark))
    if sink == "kafka":
        rides_df = rides_df.selectExpr("ride_id AS key", "to_json(struct(*)) AS value")
    application.deliver(rides_df, f"rides_to_{sink}", sink, **options)


def ingest_rides(application: StreamApplication, rides: Topic) -> None:
    """Append typed ride rows to the lake; see ``get_lowest_latency_trigger`` for the trigger."""
    application.append(flatten_rides(rides.stream(application.spark)), DECODED_RIDES)


def log_rides(application: StreamApplication, rides: Topic, run_no: int) -> None:
    """Append new ride messages to the ride log, tagged with the run number."""
    rides_df = RIDE.decode(rides.stream(application.spark), *ID_FIELDS, "fare")
    log_df = rides_df.select(
        *POSITION_COLUMNS, lit(run_no).alias("run_no"), EVENT_TIME, *ID_FIELDS, "fare"
    )
    application.append(log_df, RIDE_LOG)


def get_lowest_latency_trigger(topic: Topic, sink: str | None = None) -> Pace:
    """Return the lowest-latency trigger for a stateless query to ``sink`` (by default, the lake).

    Spark supports continuous processing only from Kafka to Kafka or the console. Other queries use
    micro-batches at the same interval, and stop once caught up if the source is an archive.
    """
    is_kafka_source = isinstance(topic, KafkaTopic)
    if is_kafka_source and sink in ("console", "kafka"):
        return Pace({"continuous": LOW_LATENCY_INTERVAL})
    return Pace.every(LOW_LATENCY_INTERVAL, until_caught_up=not is_kafka_source)
