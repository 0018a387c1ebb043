"""Queries that replay the streaming jobs over the archived topics in a data directory.

Each query runs its streams to completion against a new lake and returns their output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from farelake.operators.reshape import flatten, stack_tables, union_all
from farelake.runs import map_concurrently
from farelake.sources import catalog
from farelake.sources.inline import create_inline_table
from farelake.sources.lake import Lake
from farelake.sources.tables import load_raw_table, load_table, get_table_path
from farelake.sources.workspace import new_temp_path
from farelake.streaming import (
    avro_topics,
    fraud,
    ingest,
    joins,
    lateness,
    payloads,
    windows,
)
from farelake.streaming.application import StreamApplication
from farelake.streaming.payloads import PAYLOADS
from farelake.streaming.topics import ArchivedTopic, Topics


def open_archived_topics(data_dir: str) -> Topics:
    """Open the three archived JSON topics in ``data_dir``."""
    return Topics(
        *(
            ArchivedTopic(get_table_path(data_dir, f"{p.kind}_messages"))
            for p in PAYLOADS
        )
    )


def _create_application(spark: SparkSession) -> StreamApplication:
    return StreamApplication(spark, Lake(new_temp_path(spark, "streams")))


def _run_to_completion(rows: DataFrame, table: str) -> DataFrame:
    with _create_application(rows.sparkSession) as application:
        application.append(rows, table)
    return application.read(table)


def decoded_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every ride message into a typed row."""
    with _create_application(spark) as application:
        ingest.ingest_rides(application, open_archived_topics(data_dir).rides)
    return application.read(ingest.DECODED_RIDES)


def decoded_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every customer and driver message into a typed row."""
    _, customers, drivers = open_archived_topics(data_dir)
    profiles = payloads.union_profiles(customers.stream(spark), drivers.stream(spark))
    return _run_to_completion(profiles, "profiles")


def ingested_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three topics into the lake and count each table's rows and IDs."""
    with _create_application(spark) as application:
        ingest.ingest_topics(application, open_archived_topics(data_dir))
    counts = {
        payload.table: application.read(payload.table).agg(
            count("*").alias("row_count"),
            count(payload.id_field).alias("id_count"),
            count_distinct(payload.id_field).alias("distinct_ids"),
        )
        for payload in PAYLOADS
    }
    return stack_tables(counts)


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid messages into the lake and return the quarantined ones with a rejection reason."""
    with _create_application(spark) as application:
        ingest.ingest_with_quarantine(application, open_archived_topics(data_dir))
    return application.read(ingest.QUARANTINE)


def registered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topics and businesses to a lake, register the tables and query counts via the catalog."""
    lake = Lake(new_temp_path(spark, "lake"))
    tables = {
        payload.table: payload.parse(topic.backlog(spark)).select("payload.*")
        for payload, topic in zip(PAYLOADS, open_archived_topics(data_dir))
    }
    tables_by_domain = {"rides": list(tables), "reviews": ["business"]}
    tables["business"] = load_raw_table(spark, data_dir, "businesses")
    map_concurrently(spark, tables, lambda table: lake.overwrite(table, tables[table]))

    def get_table_counts(name: str) -> tuple[int, int, int]:
        columns = spark.table(name).columns
        select_list = f"count(*), {len(columns)}, count({columns[0]})"
        return spark.sql(f"SELECT {select_list} FROM {name}").first()

    counts = []
    for domain, table_names in tables_by_domain.items():
        # Like the lake, the catalog schemas are created fresh on every call.
        with catalog.temporary_schema(spark, domain) as schema:
            registered = catalog.register_lake(spark, schema, lake, table_names)
            # Registration must be idempotent because a scheduled job repeats it on every run.
            reregistered = catalog.register_lake(spark, schema, lake, registered)
            counts += [
                (table, *get_table_counts(name)) for table, name in reregistered.items()
            ]
    result_schema = (
        "table_name string, row_count bigint, column_count int, id_count bigint"
    )
    return create_inline_table(spark, counts, result_schema)


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in each JSON topic that exceed the default delay thresholds."""
    messages = union_all(
        topic.backlog(spark) for topic in open_archived_topics(data_dir)
    )
    return lateness.build_lateness_report(messages)


def _read_avro_stream(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    messages = ArchivedTopic(get_table_path(data_dir, "avro_messages")).stream(spark)
    registry = load_table(spark, data_dir, "avro_schemas")
    return avro_topics.decode_with_latest_schema(messages, registry, topic)


def avro_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro driver messages with the latest schema."""
    return _run_to_completion(
        _read_avro_stream(spark, data_dir, "drivers-avro"), "drivers"
    )


def avro_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro ride messages with the latest schema and flatten the location structs."""
    rides = flatten(_read_avro_stream(spark, data_dir, "rides-avro"))
    return _run_to_completion(
        rides.toDF(*(name.replace("_location", "") for name in rides.columns)), "rides"
    )


def avro_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro customer messages of every schema version into the latest schema's columns."""
    messages, registry = (
        load_table(spark, data_dir, t) for t in ("avro_messages", "avro_schemas")
    )
    return avro_topics.decode_with_writer_schema(messages, registry, "customers-avro")


def fares_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fares and count rides per driver in each closed one-minute window."""
    rides = open_archived_topics(data_dir).rides.stream(spark)
    return _run_to_completion(windows.fares_per_minute(rides), "fares")


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile messages per customer in each closed five-minute window."""
    customers = open_archived_topics(data_dir).customers.stream(spark)
    return _run_to_completion(windows.customer_activity(customers), "activity")


def driver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's closed session windows."""
    drivers = open_archived_topics(data_dir).drivers.stream(spark)
    return _run_to_completion(windows.driver_sessions(drivers), "sessions")


def active_ids_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and driver counts in each closed one-hour window."""
    rides = open_archived_topics(data_dir).rides.stream(spark)
    return _run_to_completion(windows.active_ids_per_hour(rides), "hours")


def emitted_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three window aggregations concurrently and summarize the output of each."""
    with _create_application(spark) as application:
        windows.start_all_windows(application, open_archived_topics(data_dir))
    return windows.summarize_emitted_groups(application)


def customer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute windows in which a known customer has more than five rides."""
    rides, customers, _ = open_archived_topics(data_dir)
    with _create_application(spark) as application:
        fraud.watch_customers(application, rides, customers)
    return fraud.read_alerts(application, "customer_alerts")


def _run_three_topic_alerts(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    with _create_application(spark) as application:
        fraud.start_driver_and_customer_alerts(
            application, open_archived_topics(data_dir)
        )
    return fraud.read_alerts(application, table)


def driver_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute windows in which a known driver has multiple rides with known customers."""
    return _run_three_topic_alerts(spark, data_dir, "driver_alerts")


def customer_alerts_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute windows in which a known customer has over five rides with known drivers."""
    return _run_three_topic_alerts(spark, data_dir, "customer_alerts_with_drivers")


def distinct_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and driver alerts based on distinct ride counts."""
    with _create_application(spark) as application:
        fraud.watch_distinct_rides(application, open_archived_topics(data_dir).rides)
    return fraud.read_alerts(application, "distinct_ride_alerts")


def rides_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to every profile message for its customer."""
    rides, customers, _ = open_archived_topics(data_dir)
    with _create_application(spark) as application:
        joins.join_customers(application, rides, customers)
    return application.read(joins.WITH_CUSTOMERS)


def rides_with_recent_drivers(
    spark: SparkSession, data_dir: str, span_minutes: int = 60
) -> DataFrame:
    """Join each ride to its driver's messages from the preceding ``span_minutes`` minutes."""
    rides, _, drivers = open_archived_topics(data_dir)
    with _create_application(spark) as application:
        joins.join_recent_drivers(application, rides, drivers, span_minutes)
    return application.read(joins.WITH_RECENT_DRIVERS)


def rides_with_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ride, enriched with the latest customer and driver profiles."""
    with _create_application(spark) as application:
        joins.join_current_profiles(application, open_archived_topics(data_dir))
    return application.read(joins.WITH_PROFILES, joins.WITH_PROFILES_SCHEMA)
