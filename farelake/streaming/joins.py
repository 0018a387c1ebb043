"""Join the ride stream with customer and driver messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, floor, unix_seconds

from farelake.operators import skew
from farelake.operators.joins import join_lookups
from farelake.operators.skew import HotKeySplit
from farelake.sources import storage
from farelake.streaming.application import Append, StreamApplication
from farelake.streaming.payloads import (
    CUSTOMER,
    DRIVER,
    EVENT_TIME,
    ID_FIELDS,
    POSITION_COLUMNS,
    RIDE,
)
from farelake.streaming.profiles import ProfileTable
from farelake.streaming.topics import Topic, Topics
from farelake.streaming.windows import LATENESS

# Number of salt buckets that each key's rides are distributed across in the join state.
DEFAULT_SALT_BUCKETS = 8

RIDE_COLUMNS = (*ID_FIELDS, "fare", EVENT_TIME)

WITH_CUSTOMERS = "rides_with_customers"
WITH_RECENT_DRIVERS = "rides_with_recent_drivers"
WITH_PROFILES = "rides_with_profiles"

WITH_PROFILES_SCHEMA = """
    partition_no bigint, offset_no bigint, ride_id string, driver_id string, customer_id string,
    fare double, event_time timestamp, customer_name string, email string, driver_name string,
    license_number string, rating double
"""


def join_customers(
    application: StreamApplication,
    rides: Topic,
    customers: Topic,
    splits: Sequence[HotKeySplit] = (),
    spread: int = DEFAULT_SALT_BUCKETS,
) -> None:
    """Join each ride to every message for its customer, regardless of arrival order.

    With no time bound, both topics stay in state indefinitely. Any customer may become a hot key
    later, so all rides are salted into ``spread`` buckets and each profile message is replicated
    to every bucket. ``splits`` adds further salting for specific customers.
    """
    spark = application.spark
    join_key = CUSTOMER.id_field
    layout = _get_or_create_state_layout(application, WITH_CUSTOMERS, splits, spread)
    time_columns = ("start_time", "end_time")
    left_df = RIDE.decode(rides.stream(spark), *ID_FIELDS, "fare", *time_columns).drop(
        *POSITION_COLUMNS
    )
    right_df = CUSTOMER.decode(customers.stream(spark)).drop(
        *POSITION_COLUMNS, EVENT_TIME
    )
    left_df = skew.salt_left(left_df, join_key, *layout)
    right_df = skew.salt_right(right_df, join_key, *layout)
    joined_df = left_df.join(right_df, [join_key, skew.SALT_COLUMN])
    contact_columns = (
        col("name").alias("customer_name"),
        "email",
        "phone_number",
        "address",
    )
    application.append(
        joined_df.select(*RIDE_COLUMNS, *time_columns, *contact_columns), WITH_CUSTOMERS
    )


def join_recent_drivers(
    application: StreamApplication,
    rides: Topic,
    drivers: Topic,
    span_minutes: int = 60,
    lateness: str = LATENESS,
    splits: Sequence[HotKeySplit] = (),
    spread: int = DEFAULT_SALT_BUCKETS,
) -> None:
    """Join each ride to its driver's messages from the preceding ``span_minutes``.

    Watermarks and time bounds let Spark evict state that can no longer match. Event time is also
    bucketed by ``span_minutes``, and each driver message goes to its own bucket and the next, so a
    ride is compared with only two buckets of messages regardless of backlog size. Hot keys are
    salted as in ``join_customers``.
    """
    spark = application.spark
    join_key = DRIVER.id_field
    layout = _get_or_create_state_layout(
        application, WITH_RECENT_DRIVERS, splits, spread
    )

    def get_time_bucket(time_column: str) -> Column:
        return floor(unix_seconds(time_column) / (60 * max(span_minutes, 1)))

    left_df = (
        RIDE.decode(rides.stream(spark), *ID_FIELDS, "fare", lateness=lateness)
        .drop(*POSITION_COLUMNS)
        .withColumn("period", get_time_bucket(EVENT_TIME))
    )
    right_df = (
        DRIVER.decode(drivers.stream(spark), lateness=lateness)
        .drop(*POSITION_COLUMNS)
        .withColumnsRenamed({EVENT_TIME: "driver_time", "name": "driver_name"})
        .withColumn(
            "period",
            explode(
                array(
                    get_time_bucket("driver_time"), get_time_bucket("driver_time") + 1
                )
            ),
        )
    )
    left_df, right_df = skew.salt_left(left_df, join_key, *layout), skew.salt_right(
        right_df, join_key, *layout
    )
    lower_bound = col(EVENT_TIME) - expr(f"INTERVAL {span_minutes:d} MINUTES")
    key_conditions = [
        left_df[name] == right_df[name]
        for name in (join_key, "period", skew.SALT_COLUMN)
    ]
    joined_df = left_df.join(
        right_df,
        [*key_conditions, col("driver_time").between(lower_bound, col(EVENT_TIME))],
    )
    ride_columns = [left_df[name] for name in RIDE_COLUMNS]
    profile_columns = ("driver_time", "driver_name", "license_number", "rating")
    application.append(
        joined_df.select(*ride_columns, *profile_columns), WITH_RECENT_DRIVERS
    )


def join_current_profiles(application: StreamApplication, topics: Topics) -> None:
    """Enrich each ride once with the latest available customer and driver profiles.

    Profiles are stored in tables with one row per id. Each micro-batch looks them up with a batch
    join, which broadcasts the tables while they are small and salts hot keys otherwise.
    """
    customers, drivers = (
        ProfileTable(application.lake, payload) for payload in (CUSTOMER, DRIVER)
    )

    def start_profile_queries(app: StreamApplication) -> None:
        customers.follow(app, topics.customers)
        drivers.follow(app, topics.drivers)

    def enrich_batch(batch_df: DataFrame, append: Append) -> None:
        def build_lookup(table: ProfileTable, *fields: str) -> tuple[DataFrame, str]:
            join_key = table.payload.id_field
            name_column = col("name").alias(f"{table.payload.kind}_name")
            return (
                table.read(batch_df.sparkSession).select(
                    join_key, name_column, *fields
                ),
                join_key,
            )

        lookups = [
            build_lookup(customers, "email"),
            build_lookup(drivers, "license_number", "rating"),
        ]
        append(join_lookups(batch_df, lookups, unique=True), WITH_PROFILES)

    application.run_ahead(start_profile_queries)
    rides_df = RIDE.decode(topics.rides.stream(application.spark), *ID_FIELDS, "fare")
    application.append_derived(rides_df, WITH_PROFILES, enrich_batch)


def _get_or_create_state_layout(
    application: StreamApplication,
    query_name: str,
    splits: Sequence[HotKeySplit],
    spread: int,
) -> tuple[list[HotKeySplit], int]:
    """Return the salting settings saved on the first run, since the join state depends on them."""
    if spread < 1:
        raise ValueError(f"spread must be at least 1, not {spread}")
    spark = application.spark
    checkpoint_path = application.lake.progress_path(query_name)
    # Existing state with saved splits but no saved spread was written without uniform salting.
    initial_spread = (
        1 if storage.exists(spark, f"{checkpoint_path}.splits.json") else spread
    )
    spread = storage.get_or_create_json(
        spark, f"{checkpoint_path}.spread.json", lambda: initial_spread
    )
    saved_splits = storage.get_or_create_json(
        spark, f"{checkpoint_path}.splits.json", lambda: splits
    )
    return [HotKeySplit(*split) for split in saved_splits], spread
