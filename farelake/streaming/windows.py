"""Event-time window aggregations. Each window is emitted once, when the watermark passes its end.

Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task and window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    zeroifnull,
)

from farelake.operators.reshape import stack_tables
from farelake.streaming.application import StreamApplication
from farelake.streaming.payloads import CUSTOMER, DRIVER, EVENT_TIME, RIDE
from farelake.streaming.topics import Topics

MINUTE = "1 minute"
LATENESS = "1 minute"
WINDOW = ("window_start", "window_end")


def aggregate_by_window(
    rows: DataFrame,
    window: Column,
    keys: list[str],
    name: str = "window",
    **aggregations: Column,
) -> DataFrame:
    """Aggregate by time window and keys, with ``<name>_start`` and ``<name>_end`` as the first columns."""
    grouped = rows.groupBy(window.alias("_span"), *keys)
    bounds = [
        col(f"_span.{bound}").alias(f"{name}_{bound}") for bound in ("start", "end")
    ]
    aggregated = grouped.agg(
        *(expr.alias(alias) for alias, expr in aggregations.items())
    )
    return aggregated.select(*bounds, *keys, *aggregations)


def fares_per_minute(ride_messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Sum fares and count rides per driver in one-minute tumbling windows."""
    rides = RIDE.decode(
        ride_messages, "ride_id", "driver_id", "fare", lateness=lateness
    )
    tumbling_window = F.window(EVENT_TIME, MINUTE)
    return aggregate_by_window(
        rides,
        tumbling_window,
        ["driver_id"],
        total_fare=F.sum("fare"),
        ride_count=count("ride_id"),
    )


def customer_activity(
    customer_messages: DataFrame,
    length: str = "5 minutes",
    slide_duration: str = "2 minutes",
    lateness: str = LATENESS,
) -> DataFrame:
    """Count profile messages per customer in sliding windows."""
    customers = CUSTOMER.decode(customer_messages, "customer_id", lateness=lateness)
    sliding_window = F.window(EVENT_TIME, length, slide_duration)
    return aggregate_by_window(
        customers, sliding_window, ["customer_id"], activity_count=count("*")
    )


def driver_sessions(
    driver_messages: DataFrame, gap: str = "10 minutes", lateness: str = "5 minutes"
) -> DataFrame:
    """Count messages per driver in session windows that close after ``gap`` of inactivity."""
    drivers = DRIVER.decode(driver_messages, "driver_id", lateness=lateness)
    session_window = F.session_window(EVENT_TIME, gap)
    sessions = aggregate_by_window(
        drivers, session_window, ["driver_id"], "session", session_count=count("*")
    )
    return sessions.select("driver_id", "session_start", "session_end", "session_count")


def active_ids_per_hour(
    ride_messages: DataFrame, lateness: str = LATENESS
) -> DataFrame:
    """Count messages and estimate distinct customers and drivers per hour, using a few kB of state."""

    def estimate_distinct_count(id_column: str) -> Column:
        # The HLL sketch ignores empty strings, which are valid IDs, so prefix every value.
        return hll_sketch_estimate(hll_sketch_agg(concat(lit("#"), id_column)))

    rides = RIDE.decode(ride_messages, "customer_id", "driver_id", lateness=lateness)
    return aggregate_by_window(
        rides,
        F.window(EVENT_TIME, "1 hour"),
        [],
        message_count=count("*"),
        approx_customers=estimate_distinct_count("customer_id"),
        approx_drivers=estimate_distinct_count("driver_id"),
    )


def start_all_windows(application: StreamApplication, topics: Topics) -> None:
    """Start the tumbling, sliding and session aggregations, each writing to a table of that name."""
    rides, customers, drivers = (topic.stream(application.spark) for topic in topics)
    application.append(fares_per_minute(rides), "tumbling")
    application.append(customer_activity(customers), "sliding")
    application.append(driver_sessions(drivers), "session")


def summarize_emitted_groups(application: StreamApplication) -> DataFrame:
    """Return the group count, message count and latest window end per ``start_all_windows`` output."""

    def summarize_table(table: str, count_column: str, end_column: str) -> DataFrame:
        return application.read(table).agg(
            count("*").alias("group_count"),
            zeroifnull(F.sum(count_column)).alias("message_count"),
            F.max(end_column).alias("last_end"),
        )

    columns_by_table = {
        "tumbling": ("ride_count", "window_end"),
        "sliding": ("activity_count", "window_end"),
        "session": ("session_count", "session_end"),
    }
    summaries = {
        name: summarize_table(name, *columns)
        for name, columns in columns_by_table.items()
    }
    return stack_tables(summaries, "query_name")
