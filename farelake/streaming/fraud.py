"""Alerts on customers and drivers with suspiciously many rides in a minute.

Two of the rules count the rows of a join between rides and all profile messages with matching
ids. That join is never executed: it would keep all messages in state indefinitely and skew a busy
customer's rides into one task. Instead, rides are counted per minute, profile messages per id,
and the counts are multiplied when a window closes. State holds only the open windows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    flatten,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    window,
)

from farelake.operators.joins import join_lookups
from farelake.operators.layout import kept
from farelake.sources.lake import Lake
from farelake.streaming.application import Append, StreamApplication
from farelake.streaming.increments import IncrementalTable
from farelake.streaming.payloads import (
    CUSTOMER,
    DRIVER,
    EVENT_TIME,
    ID_FIELDS,
    RIDE,
    Payload,
)
from farelake.streaming.topics import Topic, Topics
from farelake.streaming.windows import LATENESS, MINUTE, WINDOW, aggregate_by_window

# Maximum rides per minute allowed without raising an alert.
CUSTOMER_LIMIT = 5
DRIVER_LIMIT = 1

_WINDOW = "window_start timestamp, window_end timestamp"
_CUSTOMER_ALERT_SCHEMA = (
    f"{_WINDOW}, customer_id string, total_fare double, ride_count bigint"
)
ALERT_TABLES = {
    "customer_alerts": _CUSTOMER_ALERT_SCHEMA,
    "customer_alerts_with_drivers": _CUSTOMER_ALERT_SCHEMA,
    "driver_alerts": f"{_WINDOW}, driver_id string, ride_count bigint, customer_ids array<string>",
    "distinct_ride_alerts": f"{_WINDOW}, kind string, subject_id string, ride_count bigint",
}

_METRIC_COLUMNS = ("messages", "ride_count", "total_fare")


def read_alerts(application: StreamApplication, table_name: str) -> DataFrame:
    """Read the alerts written so far to one of ``ALERT_TABLES``."""
    return application.read(table_name, ALERT_TABLES[table_name])


def watch_customers(
    application: StreamApplication,
    rides: Topic,
    customers: Topic,
    limit: int = CUSTOMER_LIMIT,
) -> None:
    """Alert on customers with more than ``limit`` (ride, profile message) pairs in a minute."""
    _count_profile_messages(application, {CUSTOMER: customers})

    def write_alerts(batch_df: DataFrame, append: Append) -> None:
        scaled_df = _scale_by_profile_counts(application, batch_df, CUSTOMER)
        append(_build_customer_alerts(scaled_df, limit), "customer_alerts")

    windowed_df = _aggregate_rides_per_minute(
        rides.stream(application.spark), "customer_id"
    )
    application.append_derived(windowed_df, "customer_alerts", write_alerts)


def start_driver_and_customer_alerts(
    application: StreamApplication,
    topics: Topics,
    driver_limit: int = DRIVER_LIMIT,
    customer_limit: int = CUSTOMER_LIMIT,
) -> None:
    """Alert on drivers and customers by the row count of rides joined to both profile topics.

    One query writes both alert tables, so a failure in either write stops it.
    """
    _count_profile_messages(
        application, {CUSTOMER: topics.customers, DRIVER: topics.drivers}
    )

    def write_alerts(batch_df: DataFrame, append: Append) -> None:
        with kept(
            _scale_by_profile_counts(application, batch_df, CUSTOMER, DRIVER)
        ) as scaled_df:
            append(_build_driver_alerts(scaled_df, driver_limit), "driver_alerts")
            append(
                _build_customer_alerts(scaled_df, customer_limit),
                "customer_alerts_with_drivers",
            )

    windowed_df = _aggregate_rides_per_minute(
        topics.rides.stream(application.spark), "driver_id", "customer_id"
    )
    application.append_derived(windowed_df, "driver_alerts", write_alerts)


def watch_distinct_rides(
    application: StreamApplication,
    rides: Topic,
    driver_limit: int = DRIVER_LIMIT,
    customer_limit: int = CUSTOMER_LIMIT,
) -> None:
    """Alert on distinct ride counts per minute, unaffected by duplicates and profile updates."""

    def write_alerts(batch_df: DataFrame, append: Append) -> None:
        id_columns = [
            col("customer_id").alias("customer"),
            col("driver_id").alias("driver"),
        ]
        limit = when(col("kind") == "customer", customer_limit).otherwise(driver_limit)
        counts_df = (
            batch_df.unpivot([*WINDOW, "ride_id"], id_columns, "kind", "subject_id")
            .filter(isnotnull("subject_id"))
            .groupBy(*WINDOW, "kind", "subject_id")
            .agg(count_distinct("ride_id").alias("ride_count"))
        )
        append(counts_df.filter(col("ride_count") > limit), "distinct_ride_alerts")

    rides_df = RIDE.decode(
        rides.stream(application.spark), *ID_FIELDS, lateness=LATENESS
    )
    windowed_df = aggregate_by_window(
        rides_df, window(EVENT_TIME, MINUTE), [*ID_FIELDS], sent=count("*")
    )
    application.append_derived(windowed_df, "distinct_ride_alerts", write_alerts)


def _aggregate_rides_per_minute(messages_df: DataFrame, *keys: str) -> DataFrame:
    rides_df = RIDE.decode(
        messages_df, "ride_id", *keys, "fare", lateness=LATENESS
    ).dropna(subset=keys)
    aggregations = dict(
        zip(_METRIC_COLUMNS, (count("*"), count("ride_id"), F.sum("fare")))
    )
    return aggregate_by_window(
        rides_df, window(EVENT_TIME, MINUTE), [*keys], **aggregations
    )


def get_message_count_table(lake: Lake, payload: Payload) -> IncrementalTable:
    """Return the table that stores the profile message count per id in ``row_count``."""
    key = payload.id_field

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(key).agg(F.sum("row_count").alias("row_count"))

    schema = f"{key} string, row_count bigint"
    return IncrementalTable(lake, f"{payload.kind}_message_counts", schema, sum_counts)


def _count_profile_messages(
    application: StreamApplication, topics: Mapping[Payload, Topic]
) -> None:
    """Count profile messages per id, backlog first, so no window closes before it is counted."""

    def start_count_queries(app: StreamApplication) -> None:
        for payload, topic in topics.items():
            key = payload.id_field
            count_table = get_message_count_table(app.lake, payload)
            ids_df = payload.decode(topic.stream(app.spark), key).select(key).dropna()
            app.for_each_batch(
                ids_df.withColumn("row_count", lit(1)),
                count_table.name,
                count_table.add,
            )

    application.run_ahead(start_count_queries)


def _scale_by_profile_counts(
    application: StreamApplication, counts_df: DataFrame, *payloads: Payload
) -> DataFrame:
    """Scale the metrics as if rides were inner joined with all messages so far on these topics."""

    def build_count_lookup(payload: Payload) -> tuple[DataFrame, str]:
        lookup_df = get_message_count_table(application.lake, payload).read(
            counts_df.sparkSession
        )
        return (
            lookup_df.withColumnRenamed("row_count", f"{payload.kind}_messages"),
            payload.id_field,
        )

    lookups = [build_count_lookup(payload) for payload in payloads]
    multiplier = expr(" * ".join(f"{payload.kind}_messages" for payload in payloads))
    joined_df = join_lookups(counts_df, lookups, kind="inner", unique=True)
    scaled_df = joined_df.withColumns(
        {name: col(name) * multiplier for name in _METRIC_COLUMNS}
    )
    return scaled_df.select(*counts_df.columns)


def _build_customer_alerts(counts_df: DataFrame, limit: int) -> DataFrame:
    totals_df = counts_df.groupBy(*WINDOW, "customer_id").agg(
        F.sum("total_fare").alias("total_fare"), F.sum("ride_count").alias("ride_count")
    )
    return totals_df.filter(col("ride_count") > limit)


def _build_driver_alerts(counts_df: DataFrame, limit: int) -> DataFrame:
    """Build driver alerts. Customers are collected once per window and expanded only for alerts."""
    totals_df = counts_df.groupBy(*WINDOW, "driver_id").agg(
        F.sum("ride_count").alias("ride_count"),
        collect_list(struct("customer_id", "messages")).alias("customers"),
    )
    repeated_ids = transform(
        sort_array("customers"),
        lambda customer: array_repeat(
            customer["customer_id"], customer["messages"].cast("int")
        ),
    )
    alerts_df = totals_df.filter(col("ride_count") > limit)
    return alerts_df.withColumn("customer_ids", flatten(repeated_ids)).drop("customers")
