"""Tests for the streaming jobs on archived topics. All messages written here are synthetic."""

import json
import time
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from farelake.operators.skew import HotKeySplit
from farelake.sources import schemas
from farelake.sources.formats import FormatUnavailableError, write_table
from farelake.sources.lake import Lake
from farelake.streaming import (
    fraud,
    increments,
    ingest,
    joins,
    lateness,
    payloads,
    queries,
    sql,
    windows,
)
from farelake.streaming.application import Pace, StreamApplication
from farelake.streaming.payloads import CUSTOMER
from farelake.streaming.profiles import ProfileTable
from farelake.streaming.topics import (
    ArchivedTopic,
    KafkaTopic,
    Topics,
    from_kafka_records,
    open_topic,
)
from tests.support import (
    FailingLake,
    SampleData,
    arrow_rows,
    make_edge_case_records,
    query_name,
    collect_sorted_rows,
    make_table,
)

NOON = datetime(2024, 7, 8, 12, tzinfo=UTC)


def timestamp_at(seconds):
    return NOON + timedelta(seconds=seconds)


def make_messages(events, topic="topic", first_offset=0):
    """Build records from (seconds after noon, value) pairs, JSON-encoding only dict values."""
    return [
        {
            "value": json.dumps(value).encode() if isinstance(value, dict) else value,
            "topic": topic,
            "partition_no": i % 2,
            "offset_no": i // 2,
            "timestamp": timestamp_at(seconds),
        }
        for i, (seconds, value) in enumerate(events, start=2 * first_offset)
    ]


def make_ride(ride_id, driver_id=1, customer_id=1):
    return {
        "ride_id": ride_id,
        "driver_id": driver_id,
        "customer_id": customer_id,
        "fare": 2,
    }


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture(scope="module", params=["sample", "odd"])
def archive(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return SampleData(data_dir)
    # Event times fall on window and session boundaries. The latest message, which sets the
    # watermark, is malformed.
    event_times = [
        0,
        0,
        0,
        59.999,
        60,
        660,
        1260.001,
        3000,
        3600,
        3600.001,
        3839.999,
        3840,
    ]
    invalid_events = [
        (0, None),
        (0, b""),
        (60, b"[]"),
        (60, b"{}"),
        (3900, b'{"ride_id": 1'),
    ]
    ids = [None, 7, "7", "07", 8, "é", "", True]

    def make_topic_messages(name, count, /, **fields):
        records = make_edge_case_records(count, seconds=event_times, **fields)
        return make_messages(
            [*invalid_events, *((payload["seconds"], payload) for payload in records)],
            name,
        )

    ride_fields = {"ride_id": [None, *range(40)], "fare": [None, 2, 2.5, "3"]}
    return SampleData.of(
        tmp_path_factory.mktemp("odd"),
        businesses=[{"business_id": ""}, {}],
        ride_messages=make_topic_messages(
            "r", 200, driver_id=[*ids, 9], customer_id=[*ids, 9], **ride_fields
        ),
        customer_messages=make_topic_messages(
            "c", 20, customer_id=ids, name=[None, "Ann", "5", 5]
        ),
        driver_messages=make_topic_messages(
            "d", 50, driver_id=ids, name=["Bo", ["Bo"]], rating=[4, 4.5, "high"]
        ),
    )


@pytest.fixture
def topics(tmp_path):
    for name in Topics._fields:
        (tmp_path / name).mkdir()
    return Topics(*(ArchivedTopic(str(tmp_path / name)) for name in Topics._fields))


@pytest.fixture
def deliver(spark):
    offsets = Counter()

    def append_messages(topic, *events):
        records = make_messages(events, first_offset=offsets[topic.path])
        offsets[topic.path] += len(records)
        messages_df = make_table(spark, schemas.MESSAGES, *records).coalesce(1)
        write_table(messages_df, topic.path, mode="append")

    return append_messages


@pytest.fixture
def drain(spark, lake):
    def run_job(job, *args, **kwargs):
        with StreamApplication(spark, lake) as app:
            job(app, *args, **kwargs)
        return app

    return run_job


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.decoded_rides, sql.DECODED_RIDES),
        (queries.decoded_profiles, sql.DECODED_PROFILES),
        (queries.ingested_topics, sql.INGESTED_TOPICS),
        (queries.quarantined_messages, sql.QUARANTINED_MESSAGES),
        (queries.registered_tables, sql.REGISTERED_TABLES),
        (queries.message_lateness, sql.MESSAGE_LATENESS),
        (queries.fares_per_minute, sql.FARES_PER_MINUTE),
        (queries.customer_activity, sql.CUSTOMER_ACTIVITY),
        (queries.driver_sessions, sql.DRIVER_SESSIONS),
        (queries.emitted_groups, sql.EMITTED_GROUPS),
        (queries.customer_alerts, sql.CUSTOMER_ALERTS),
        (queries.driver_alerts, sql.DRIVER_ALERTS),
        (queries.customer_alerts_with_drivers, sql.CUSTOMER_ALERTS_WITH_DRIVERS),
        (queries.distinct_ride_alerts, sql.DISTINCT_RIDE_ALERTS),
        (queries.rides_with_customers, sql.RIDES_WITH_CUSTOMERS),
        (queries.rides_with_recent_drivers, sql.RIDES_WITH_RECENT_DRIVERS),
        (queries.rides_with_current_profiles, sql.RIDES_WITH_CURRENT_PROFILES),
    ],
    ids=query_name,
)
def test_query_matches_sql(spark, archive, query, expected):
    assert archive.query(expected).num_rows > 0
    archive.check(query(spark, archive.folder), expected)


def test_hourly_approx_distinct_counts_are_within_tolerance(spark, archive):
    exact_counts = archive.query(f"""
        SELECT since, since + INTERVAL 1 HOUR, count(*), count(DISTINCT customer_id),
               count(DISTINCT driver_id)
        FROM (SELECT *, date_trunc('hour', event_time) AS since FROM ({sql.DECODED_RIDES}))
        WHERE since + INTERVAL 61 MINUTE <= (SELECT max(timestamp) FROM ride_messages)
        GROUP BY since ORDER BY since
    """)
    assert collect_sorted_rows(queries.active_ids_per_hour(spark, archive.folder)) == [
        (
            *exact_fields,
            pytest.approx(customer_count, rel=0.1),
            pytest.approx(driver_count, rel=0.1),
        )
        for *exact_fields, customer_count, driver_count in arrow_rows(exact_counts)
    ]


def test_message_delays_are_independent_of_block_size(spark, archive):
    rides_df = queries.open_archived_topics(archive.folder).rides.backlog(spark)
    assert collect_sorted_rows(
        lateness.compute_message_delays(rides_df, 7)
    ) == collect_sorted_rows(lateness.compute_message_delays(rides_df))


def test_restarted_stream_writes_each_message_exactly_once(topics, deliver, drain):
    deliver(topics.rides, (0, make_ride("a")))
    drain(ingest.log_rides, topics.rides, run_no=1)
    deliver(topics.rides, (0, make_ride("a")), (-900, None))
    drain(ingest.log_rides, topics.rides, run_no=2)
    ride_log_df = drain(ingest.log_rides, topics.rides, run_no=3).read(ingest.RIDE_LOG)
    assert collect_sorted_rows(ride_log_df.select("run_no", "ride_id")) == [
        (1, "a"),
        (2, None),
        (2, "a"),
    ]


def test_each_message_is_accepted_or_quarantined_exactly_once(topics, deliver, drain):
    invalid_payloads = [
        None,
        b" ",
        b"\xff\xfe",
        b'{"ride_id": null}',
        b'{"trip": {"ride_id": 1}}',
    ]
    valid_payloads = [
        make_ride(1),
        make_ride("null"),
        make_ride([1]),
        make_ride(2) | {"fare": "free"},
    ]
    deliver(topics.rides, *((0, value) for value in invalid_payloads + valid_payloads))
    drain(ingest.ingest_with_quarantine, topics)
    app = drain(ingest.ingest_with_quarantine, topics)
    reasons = ["empty", "malformed", "malformed", "missing_id", "missing_id"]
    quarantine_df = app.read(ingest.QUARANTINE)
    assert collect_sorted_rows(quarantine_df.select("reason", "value")) == list(
        zip(reasons, invalid_payloads)
    )
    accepted_df = app.read("rides").select("ride_id")
    assert collect_sorted_rows(accepted_df) == [(None,), ("1",), ("2",), ("null",)]


def test_query_failure_stops_all_queries(spark, lake, topics, deliver):
    deliver(topics.rides, (0, make_ride(1)))
    app = StreamApplication(spark, lake, Pace.every("1 second"))
    with pytest.raises(StreamingQueryException, match="disk full"), app:
        app.deliver(
            payloads.flatten_rides(topics.rides.stream(spark)), "shown", "console"
        )
        failing_column = raise_error("disk full").cast("int").alias("never")
        app.append(topics.rides.stream(spark).select(failing_column), "failing")
    assert not any(query.isActive for query in app.queries.values())


def test_late_ride_is_dropped_only_after_its_window_closes(
    spark, topics, deliver, drain
):
    def aggregate_fares(app):
        app.append(windows.fares_per_minute(topics.rides.stream(spark)), "fares")

    deliver(topics.rides, (10, make_ride(1)), (130, make_ride(2)), (230, make_ride(3)))
    drain(aggregate_fares)
    deliver(
        topics.rides,
        (20, make_ride(4)),
        (119.999, make_ride(5)),
        (120, make_ride(6)),
        (240, None),
    )
    fares_df = drain(aggregate_fares).read("fares")
    assert collect_sorted_rows(fares_df.select("window_start", "ride_count")) == [
        (timestamp_at(0), 1),
        (timestamp_at(120), 2),
    ]


def test_rate_limited_backlog_logs_dropped_late_rows(
    spark, topics, deliver, drain, caplog
):
    for seconds in (600, 610, 0):
        deliver(topics.rides, (seconds, make_ride(seconds)))
    rate_limited_topic = open_topic(topics.rides.path, {"maxFilesPerTrigger": "1"})
    drain(
        StreamApplication.append,
        windows.fares_per_minute(rate_limited_topic.stream(spark)),
        "fares",
    )
    assert "fares dropped at least 1 rows" in caplog.text


def test_gap_of_exactly_ten_minutes_extends_session(spark, topics, deliver, drain):
    def sessionize_drivers(app):
        app.append(windows.driver_sessions(topics.drivers.stream(spark)), "sessions")

    driver = {"driver_id": 1}
    deliver(topics.drivers, (600, driver), (0, driver))
    drain(sessionize_drivers)
    deliver(topics.drivers, (1200, driver), (1800.001, driver), (2100, driver))
    assert collect_sorted_rows(drain(sessionize_drivers).read("sessions")) == [
        ("1", timestamp_at(0), timestamp_at(1800), 3)
    ]


def test_hot_key_rides_join_customer_arriving_in_later_run(topics, deliver, drain):
    deliver(topics.rides, *((0, make_ride(i)) for i in range(30)))
    drain(joins.join_customers, topics.rides, topics.customers)
    deliver(topics.customers, (86_400, {"customer_id": "1", "name": "Ann"}))
    # The first run's hot-key splits fix the state partitioning, so new splits must be ignored.
    app = drain(
        joins.join_customers, topics.rides, topics.customers, [HotKeySplit("1", 2)]
    )
    assert (
        collect_sorted_rows(app.read(joins.WITH_CUSTOMERS).select("customer_name"))
        == [("Ann",)] * 30
    )


def test_new_hot_key_is_distributed_across_state_partitions(
    spark, lake, topics, deliver, drain
):
    drain(joins.join_customers, topics.rides, topics.customers)
    rides = [make_ride(i, customer_id=i if i % 3 else "hot") for i in range(600)]
    deliver(topics.rides, *((0, ride) for ride in rides))
    deliver(
        topics.customers,
        *((0, {"customer_id": customer_id}) for customer_id in ("hot", "hot", 1)),
    )
    joined_df = drain(joins.join_customers, topics.rides, topics.customers).read(
        joins.WITH_CUSTOMERS
    )
    assert collect_sorted_rows(joined_df.groupBy("customer_id").count()) == [
        ("1", 1),
        ("hot", 400),
    ]
    reader = spark.read.format("statestore").option("joinSide", "left")
    state_df = reader.load(lake.progress_path(joins.WITH_CUSTOMERS)).filter(
        "value.customer_id = 'hot'"
    )
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                state_df.groupBy("partition_id").count()
            )
        )
        <= 100
    )


def test_running_stream_commits_one_micro_batch_per_new_file(
    spark, lake, topics, deliver
):
    with StreamApplication(
        spark, lake, ingest.get_lowest_latency_trigger(topics.rides)
    ) as app:
        ingest.ingest_rides(app, topics.rides)
        for i in range(1, 4):
            deliver(topics.rides, (0, make_ride(i)))
            wait_until(lambda: app.read(ingest.DECODED_RIDES).count() == i)
    assert (
        len(list(Path(lake.progress_path(ingest.DECODED_RIDES)).glob("commits/[0-9]*")))
        == 3
    )


def test_running_enrichment_uses_updated_profile(spark, lake, topics, deliver):
    deliver(topics.customers, (0, {"customer_id": 1, "name": "old"}))
    with StreamApplication(
        spark, lake, Pace.every("1 second", until_caught_up=True)
    ) as app:
        joins.join_current_profiles(app, topics)
        deliver(topics.customers, (1, {"customer_id": 1, "name": "new"}))
        wait_until(
            lambda: ProfileTable(lake, CUSTOMER).read(spark).first().name == "new"
        )
        deliver(topics.rides, (2, make_ride(1)))
    enriched_df = app.read(joins.WITH_PROFILES, joins.WITH_PROFILES_SCHEMA)
    assert collect_sorted_rows(enriched_df.select("customer_name")) == [("new",)]


def test_recent_driver_join_evicts_expired_state(topics, deliver, drain):
    deliver(topics.drivers, (0, {"driver_id": 1}), (9000, {"driver_id": 1}))
    deliver(topics.rides, (3600, make_ride("a")), (9500, make_ride("b")))
    first_run = drain(joins.join_recent_drivers, topics.rides, topics.drivers, spread=1)
    # Evicted rows: the early ride, plus the early driver message in both of its time buckets.
    [state_metrics] = first_run.queries[
        joins.WITH_RECENT_DRIVERS
    ].lastProgress.stateOperators
    assert state_metrics.numRowsRemoved == 3
    deliver(topics.rides, (12_600, make_ride("c")), (12_600.001, make_ride("d")))
    second_run = drain(joins.join_recent_drivers, topics.rides, topics.drivers)
    joined_df = second_run.read(joins.WITH_RECENT_DRIVERS).select(
        "ride_id", "driver_time"
    )
    assert collect_sorted_rows(joined_df) == [
        ("a", timestamp_at(0)),
        ("b", timestamp_at(9000)),
        ("c", timestamp_at(9000)),
    ]


def test_failure_between_table_writes_does_not_duplicate_alerts(
    spark, lake, topics, deliver
):
    deliver(topics.customers, (0, {"customer_id": 1}))
    deliver(topics.drivers, (0, {"driver_id": 1}))
    deliver(topics.rides, *((0, make_ride(i)) for i in range(6)), (120, None))
    second_table = "customer_alerts_with_drivers"
    failing_lake = FailingLake(lake.root, failures=Counter([second_table]))
    with pytest.raises(StreamingQueryException), StreamApplication(
        spark, failing_lake
    ) as app:
        fraud.start_driver_and_customer_alerts(app, topics)
    assert Path(lake.path("driver_alerts")).exists()

    with StreamApplication(spark, lake) as app:
        fraud.start_driver_and_customer_alerts(app, topics)
    alert_key = (timestamp_at(0), timestamp_at(60), "1")
    assert collect_sorted_rows(fraud.read_alerts(app, "driver_alerts")) == [
        (*alert_key, 6, ["1"] * 6)
    ]
    assert collect_sorted_rows(fraud.read_alerts(app, second_table)) == [
        (*alert_key, 12.0, 6)
    ]


def test_open_window_counts_rides_and_profiles_across_runs(topics, deliver, drain):
    deliver(topics.customers, (0, {"customer_id": 1}))
    deliver(topics.rides, (0, make_ride(1)), (1, make_ride(2)))
    drain(fraud.watch_customers, topics.rides, topics.customers)
    deliver(topics.customers, (50, {"customer_id": 1}))
    deliver(topics.rides, (2, make_ride(3)), (120, None))
    app = drain(fraud.watch_customers, topics.rides, topics.customers)
    assert collect_sorted_rows(fraud.read_alerts(app, "customer_alerts")) == [
        (timestamp_at(0), timestamp_at(60), "1", 12, 6)
    ]


def test_running_alert_query_uses_newly_arrived_profiles(spark, lake, topics, deliver):
    deliver(topics.rides, *((0, make_ride(i)) for i in range(6)))
    with StreamApplication(
        spark, lake, Pace.every("1 second", until_caught_up=True)
    ) as app:
        fraud.watch_customers(app, topics.rides, topics.customers)
        deliver(topics.customers, (0, {"customer_id": 1}))
        wait_until(
            lambda: fraud.get_message_count_table(lake, CUSTOMER).read(spark).count()
        )
        deliver(topics.rides, (120, None))
        wait_until(lambda: not fraud.read_alerts(app, "customer_alerts").isEmpty())
    assert collect_sorted_rows(fraud.read_alerts(app, "customer_alerts")) == [
        (timestamp_at(0), timestamp_at(60), "1", 12, 6)
    ]


def test_duplicate_rides_do_not_trigger_alerts(topics, deliver, drain):
    duplicates = [(second, make_ride("a")) for second in range(9)]
    deliver(
        topics.rides,
        *duplicates,
        (0, make_ride("b", 2, 2)),
        (0, make_ride("c", 2, 2)),
        (120, None),
    )
    app = drain(fraud.watch_distinct_rides, topics.rides)
    alerts_df = fraud.read_alerts(app, "distinct_ride_alerts")
    assert collect_sorted_rows(alerts_df) == [
        (timestamp_at(0), timestamp_at(60), "driver", "2", 2)
    ]


def test_late_and_duplicate_updates_do_not_overwrite_newer_profiles(
    spark, lake, topics, deliver, drain
):
    profile_table = ProfileTable(lake, CUSTOMER)
    initial_events = [(10, {"customer_id": i, "name": "first"}) for i in (1, 2, 3)]
    deliver(topics.customers, *initial_events)
    drain(profile_table.follow, topics.customers)
    late_update = (5, {"customer_id": "1", "name": "late"})
    null_name_update = (11, {"customer_id": 2})
    deliver(
        topics.customers, late_update, null_name_update, *initial_events[1:], (99, None)
    )
    drain(profile_table.follow, topics.customers)
    assert collect_sorted_rows(
        profile_table.read(spark).select("customer_id", "name", "updated_at")
    ) == [
        ("1", "first", timestamp_at(10)),
        ("2", None, timestamp_at(11)),
        ("3", "first", timestamp_at(10)),
    ]


def test_profile_merge_is_atomic_and_retryable(spark, lake):
    class FailAfterWriteLake(Lake):
        def overwrite(self, name, df, partition_by=()):
            super().overwrite(name, df, partition_by)
            raise OSError("stopped halfway")

    def upsert_customer(target_lake, customer_id):
        messages_df = make_table(
            spark, schemas.MESSAGES, *make_messages([(0, {"customer_id": customer_id})])
        )
        ProfileTable(target_lake, CUSTOMER).merge(CUSTOMER.decode(messages_df))

    upsert_customer(lake, 1)
    with pytest.raises(OSError):
        upsert_customer(FailAfterWriteLake(lake.root), 2)
    assert ProfileTable(lake, CUSTOMER).read(spark).count() == 1
    upsert_customer(lake, 2)
    assert collect_sorted_rows(
        ProfileTable(lake, CUSTOMER).read(spark).select("customer_id")
    ) == [("1",), ("2",)]


def test_small_batches_are_compacted_without_rewriting_base_files(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(increments, "RETIRED_PARTS", 2)
    count_table = fraud.get_message_count_table(lake, CUSTOMER)

    def add_batch(num_customers, batch_id):
        batch_df = spark.range(num_customers).selectExpr(
            "string(id) AS customer_id", "1 AS row_count"
        )
        count_table.add(batch_df, batch_id)

    add_batch(50_000, 0)
    base_files = set(count_table.read(spark).inputFiles())
    for batch_id in (*range(1, 17), 16):
        add_batch(2, batch_id)
        current_files = set(count_table.read(spark).inputFiles())
        assert base_files < current_files and len(current_files - base_files) <= 4
    assert collect_sorted_rows(
        count_table.read(spark).groupBy("row_count").count()
    ) == [(1, 49_998), (17, 2)]
    assert len(list(Path(lake.path(count_table.name)).glob("part-*"))) <= 8


def test_rides_are_decoded_under_continuous_processing(spark, lake):
    rate_df = spark.readStream.format("rate").load(rowsPerSecond=20, numPartitions=1)
    kafka_df = rate_df.selectExpr(
        "NULL AS key",
        "binary(to_json(named_struct('ride_id', value, 'fare', 2))) AS value",
        "'rides' AS topic",
        "0 AS partition",
        "value AS offset",
        "timestamp",
    )
    trigger_config = ingest.get_lowest_latency_trigger(
        KafkaTopic("broker.example:9092", "rides"), "console"
    )
    assert trigger_config.trigger == {"continuous": "100 milliseconds"}
    writer = payloads.flatten_rides(from_kafka_records(kafka_df)).writeStream.trigger(
        **trigger_config.trigger
    )
    query = writer.start(
        format="memory", queryName="at_once", checkpointLocation=lake.root
    )
    try:
        wait_until(lambda: not query.isActive or not spark.table("at_once").isEmpty())
    finally:
        query.stop()
    assert collect_sorted_rows(
        spark.table("at_once").select("offset_no", "ride_id", "fare")
    )[0] == (0, "0", 2.0)


def test_open_topic_resolves_source_from_uri(spark):
    assert open_topic("s3a://archive/rides") == ArchivedTopic("s3a://archive/rides")
    kafka_topic = open_topic("kafka://a.example:9092,b.example:9092/rides")
    assert kafka_topic == KafkaTopic("a.example:9092,b.example:9092", "rides")
    with pytest.raises(FormatUnavailableError, match="kafka"):
        kafka_topic.stream(spark)
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic("kafka://rides")
