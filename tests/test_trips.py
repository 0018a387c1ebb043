import logging
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelake.operators.inspection import join_strategies, explain_plan
from farelake.plans.trips import extracts, gate, load, queries, rides, sql, totals
from farelake.sources import schemas
from farelake.sources.formats import FormatUnavailableError
from farelake.sources.inline import create_inline_table
from farelake.sources.lake import Lake
from tests.support import (
    INFINITY,
    NAN,
    FailingLake,
    SampleData,
    arrow_rows,
    assert_same_rows,
    make_edge_case_records,
    query_name,
    collect_sorted_rows,
    make_table,
)

MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)

TRIP = {
    "hvfhs_license_num": "HV0003",
    "pulocationid": 1,
    "dolocationid": 2,
    "pickup_datetime": datetime(2022, 1, 5, 8, 0),
    "dropoff_datetime": datetime(2022, 1, 5, 8, 30),
    "trip_miles": 2.0,
    "trip_time": 1800,
    **dict.fromkeys(rides.FARE_COLUMNS, 1.0),
}


def make_trips(spark, *overrides):
    return make_table(
        spark, schemas.TRIPS, *(TRIP | override for override in overrides)
    )


@pytest.fixture
def zones(spark):
    rows = [
        (1, "North", 'Docks, "Old"', "Core"),
        (2, "South", "Park", "Outer"),
        (3, *[None] * 3),
    ]
    return create_inline_table(spark, rows, schemas.ZONES)


@pytest.fixture(scope="module")
def odd_trips(spark, tmp_path_factory):
    timestamps = [
        None,
        datetime.min,
        datetime.max,
        datetime(2022, 1, 1),
        datetime(2022, 3, 13, 2, 30),
    ]
    timestamps += [
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2022, 1, 31, 23, 59, 59, 999_999),
    ]
    trips = make_edge_case_records(
        150,
        hvfhs_license_num=[
            None,
            "",
            "HV0002",
            "HV0003",
            "hv0003",
            "HV0003 ",
            "Uber",
            "Unknown",
        ],
        **dict.fromkeys(rides.ZONE_ID_COLUMNS, [None, -1, 1, 2, 3, 4, 99]),
        **dict.fromkeys(
            ["request_datetime", "pickup_datetime", "dropoff_datetime"], timestamps
        ),
        **dict.fromkeys(
            ["base_passenger_fare", "tolls", "bcf", "sales_tax"], [-2.5, 0.0, 8.25]
        ),
        **dict.fromkeys(
            ["congestion_surcharge", "trip_miles"], [None, NAN, *[1.5] * 20]
        ),
        tips=[INFINITY, *[1.0] * 20],
        trip_time=[None, -1, 2**40],
    )
    zone_names = {
        -1: ("", None),
        1: ("A", "x"),
        2: ("A", "x"),
        3: (None, None),
        4: ("a", "x"),
    }
    zones = [
        {"locationid": zone_id, "borough": borough, "zone": zone}
        for zone_id, (borough, zone) in zone_names.items()
    ]
    return SampleData.of(tmp_path_factory.mktemp("odd"), trips=trips, zones=zones)


parametrize_queries = pytest.mark.parametrize(
    "query, expected",
    [
        (queries.loaded_rides, sql.LOADED_RIDES),
        (queries.route_totals, sql.ROUTE_TOTALS),
        (queries.service_totals, sql.SERVICE_TOTALS),
        (queries.service_totals_keeping_codes, sql.SERVICE_TOTALS_KEEPING_CODES),
        (queries.service_totals_by_rule, sql.SERVICE_TOTALS_BY_UDF),
        (queries.zone_table, sql.ZONE_TABLE),
        (queries.month_extract, sql.MONTH_EXTRACT),
        (queries.rejected_trips, sql.REJECTED_TRIPS),
        (queries.gate_losses, sql.MONTHLY_VALIDATION_SUMMARY),
    ],
    ids=query_name,
)


@parametrize_queries
def test_query_matches_sql(spark, sample, query, expected):
    sample.check(query(spark, sample.folder), expected)


@parametrize_queries
def test_query_matches_sql_on_edge_cases(spark, odd_trips, query, expected):
    odd_trips.check(query(spark, odd_trips.folder), expected)


@pytest.mark.parametrize(
    "pickup, dropoff, seconds",
    [
        (datetime(2022, 3, 13, 1, 30), datetime(2022, 3, 13, 3, 30), 7200),
        (
            datetime(2022, 1, 1, 0, 0, 0, 900_000),
            datetime(2022, 1, 1, 0, 0, 1, 100_000),
            1,
        ),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000), datetime(1970, 1, 1), 1),
        (datetime(2022, 1, 1, 0, 1), datetime(2022, 1, 1), -60),
        (None, datetime(2022, 1, 1), None),
    ],
)
def test_durations_are_whole_wall_clock_seconds(spark, zones, pickup, dropoff, seconds):
    trips_df = make_trips(
        spark, {"pickup_datetime": pickup, "dropoff_datetime": dropoff}
    )
    assert (
        rides.build_ride_table(trips_df, zones, MONDAY).first().time_taken_seconds
        == seconds
    )


def test_unmapped_service_codes_become_unknown_or_pass_through(spark):
    trips_df = make_trips(
        spark,
        *({rides.SERVICE_COLUMN: code} for code in ("HV0005", "hv0005", "", None)),
    )
    mapped_df = rides.map_service_names(trips_df).select(rides.SERVICE_COLUMN)
    passthrough_df = rides.map_service_names(trips_df, unlisted=None).select(
        rides.SERVICE_COLUMN
    )
    assert collect_sorted_rows(mapped_df) == [
        ("Lyft",),
        ("Unknown",),
        ("Unknown",),
        ("Unknown",),
    ]
    assert collect_sorted_rows(passthrough_df) == [
        (None,),
        ("",),
        ("Lyft",),
        ("hv0005",),
    ]


def test_fare_with_null_component_is_excluded_from_total(spark, zones):
    preaggregated_df = totals.preaggregate_by_service(
        make_trips(spark, {}, {"tips": None}, {"dolocationid": 9}), zones
    )
    assert collect_sorted_rows(totals.roll_up_keeping_codes(preaggregated_df)) == [
        ("Uber", 6.0, 4.0, 3600)
    ]


def test_custom_udf_receives_nulls_and_is_callable_in_sql(spark, zones):
    trips_df = make_trips(
        spark, {}, {rides.SERVICE_COLUMN: " hv0003"}, {rides.SERVICE_COLUMN: None}
    )
    report_df = totals.roll_up_with_udf(
        totals.preaggregate_by_service(trips_df, zones),
        lambda code: "none" if code is None else code.strip().upper(),
        "tidy_code",
    )
    assert collect_sorted_rows(
        report_df.select(rides.SERVICE_COLUMN, "total_fare")
    ) == [("HV0003", 12.0), ("none", 6.0)]
    assert collect_sorted_rows(spark.sql("SELECT tidy_code(' a ')")) == [("A",)]


def test_read_zones_parses_csv(spark, zones, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(
        b'"LocationID","Borough","Zone","service_zone"\r\n'
        b'1,North,"Docks, ""Old""",Core\r\n"2",South,Park,Outer\r\n3,,,\r\n'
    )
    assert collect_sorted_rows(
        rides.read_zones(spark, str(path))
    ) == collect_sorted_rows(zones.drop("service_zone"))


@pytest.mark.parametrize("failing_table", ["rides", "route_totals", "service_totals"])
def test_retrying_failed_load_is_idempotent(spark, zones, lake, failing_table):
    load.load_trips(
        make_trips(spark, {}, {rides.SERVICE_COLUMN: "HV0002"}),
        zones,
        lake,
        MONDAY,
        "daily",
    )
    monday_files = sorted(Path(lake.root).glob(f"**/*={MONDAY}/**/*.parquet"))
    tuesday_df = make_trips(spark, {}, {})
    failing_lake = FailingLake(lake.root, failures=Counter([failing_table]))
    with pytest.raises(OSError):
        load.load_trips(tuesday_df, zones, failing_lake, TUESDAY, "daily")
    load.load_trips(tuesday_df, zones, lake, TUESDAY, "daily")
    tables = load.load_trips(tuesday_df, zones, lake, TUESDAY, "daily")

    assert collect_sorted_rows(tables.rides.groupBy(rides.RUN_DATE_COLUMN).count()) == [
        (MONDAY, 2),
        (TUESDAY, 2),
    ]
    assert collect_sorted_rows(tables.route_totals.select("total_fare")) == [
        (12.0,),
        (12.0,),
    ]
    assert collect_sorted_rows(
        tables.service_totals.select(
            rides.RUN_DATE_COLUMN, rides.SERVICE_COLUMN, "total_fare"
        )
    ) == [
        (MONDAY, "Juno", 6.0),
        (MONDAY, "Uber", 6.0),
        (TUESDAY, "Uber", 12.0),
    ]
    assert (
        sorted(Path(lake.root).glob(f"**/*={MONDAY}/**/*.parquet"))
        == monday_files
        != []
    )
    assert Path(lake.path("service_totals"), "hvfhs_license_num=Uber").is_dir()


@pytest.mark.parametrize("corrected", [[{}], []], ids=["lacks_a_service", "empty"])
def test_reloading_corrected_batch_keeps_tables_consistent(
    spark, zones, lake, corrected
):
    batch_name = "it's {50%} a/b"
    lyft = {rides.SERVICE_COLUMN: "HV0005"}
    load.load_trips(make_trips(spark, lyft), zones, lake, MONDAY, "other")
    load.load_trips(make_trips(spark, lyft, lyft, {}), zones, lake, MONDAY, batch_name)
    tables = load.load_trips(
        make_trips(spark, *corrected), zones, lake, MONDAY, batch_name
    )
    services = ["Lyft", "Uber"][: 1 + len(corrected)]
    assert collect_sorted_rows(load.summarize_loads(tables)) == [
        (MONDAY, service, 1, 2.0) for service in services
    ]
    assert collect_sorted_rows(tables.route_totals.select("total_trip_miles")) == [
        (2.0,)
    ] * len(services)


def test_overwritten_input_file_is_loaded_as_new_batch(spark, zones, lake, tmp_path):
    zones.write.parquet(zones_path := str(tmp_path / "zones"))
    for count in (1, 2):
        pq.write_table(
            make_trips(spark, *[{}] * count).toArrow(),
            input_path := tmp_path / "drop.parquet",
        )
        tables = load.load_files(spark, [str(input_path)], zones_path, lake, MONDAY)
    assert tables.rides.count() == 3


def test_load_logs_input_file_and_row_count(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "farelake"):
        queries.loaded_rides(spark, data_dir)
    row_count = pq.read_metadata(f"{data_dir}/trips.parquet").num_rows
    assert "trips.parquet" in caplog.text and f"read {row_count} trips" in caplog.text


def test_ride_table_needs_no_shuffle(spark, data_dir):
    rides_df = rides.build_ride_table(
        *queries.load_trips_and_zones(spark, data_dir), MONDAY
    )
    assert join_strategies(rides_df) == ["broadcast", "broadcast"]
    assert " Exchange" not in explain_plan(rides_df)


def test_zone_table_is_overwritten_on_rerun(spark, zones, lake):
    load.rebuild_zone_table(make_trips(spark, {}, {}), zones, lake)
    assert load.rebuild_zone_table(make_trips(spark, {}), zones, lake).count() == 1


def test_zone_table_rebuild_raises_on_unavailable_format(spark, zones, lake):
    with pytest.raises(FormatUnavailableError, match="delta"):
        load.rebuild_zone_table(make_trips(spark, {}), zones, Lake(lake.root, "delta"))


def test_month_bounds_are_half_open(spark, caplog):
    pickups = [
        datetime(2022, 12, 1),
        datetime(2022, 12, 31, 23, 59, 59),
        datetime(2023, 1, 1),
    ]
    trips_df = make_trips(
        spark, *({"pickup_datetime": pickup} for pickup in [*pickups, None])
    )
    with caplog.at_level(logging.INFO, "farelake"):
        december_df = extracts.extract_month(trips_df, date(2022, 12, 15))
    assert "2 of 4 trips" in caplog.text
    assert collect_sorted_rows(december_df.select("pickup_datetime")) == [
        (pickups[0],),
        (pickups[1],),
    ]


def test_month_extract_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = explain_plan(queries.month_extract(spark, data_dir))
    assert "GreaterThanOrEqual(pickup_datetime" in plan and "tips" not in plan


def test_validation_reports_first_failed_rule_and_preserves_all_rows(
    spark, zones, lake
):
    trips_df = make_trips(
        spark,
        {"trip_time": 1, "pulocationid": None, "dolocationid": 9},
        {"trip_time": 2, "dolocationid": 9, "tips": None},
        {"trip_time": 3, "tolls": NAN, "pickup_datetime": None},
        {"trip_time": 4, "dropoff_datetime": None},
        {"trip_time": 5, "dropoff_datetime": datetime(2021, 1, 1)},
        {"trip_time": 6, "dropoff_datetime": TRIP["pickup_datetime"], "tips": -1.0},
        {"trip_time": 7, "pulocationid": 3},
    )
    accepted_df, rejected_df = gate.validate_trips(trips_df, zones, lake)
    assert collect_sorted_rows(rejected_df.select("trip_time", "reason")) == [
        (1, "pickup_zone"),
        (2, "dropoff_zone"),
        (3, "fare"),
        (4, "duration"),
        (5, "duration"),
    ]
    assert_same_rows(
        collect_sorted_rows(accepted_df)
        + collect_sorted_rows(rejected_df.drop("reason")),
        collect_sorted_rows(trips_df),
    )


def test_validation_summary_includes_partial_fare_amounts(spark, zones):
    trips_df = make_trips(spark, {}, {}, {"tips": None}, {"tips": NAN, "tolls": None})
    assert collect_sorted_rows(gate.summarize_validation_by_month(trips_df, zones)) == [
        (date(2022, 1, 1), "accepted", 2, 12.0, 0.5),
        (date(2022, 1, 1), "fare", 2, 9.0, 0.5),
    ]


def test_sorted_export_and_full_sample_preserve_edge_case_trips(spark, odd_trips):
    columns = ", ".join(extracts.ROUTE_AND_TIME_COLUMNS)
    expected = odd_trips.query(
        f"SELECT {columns} FROM trips ORDER BY 4 DESC NULLS LAST"
    )
    exported_rows = collect_sorted_rows(
        queries.export_sorted_trips(spark, odd_trips.folder)
    )
    assert [row[4] for row in exported_rows] == expected["request_datetime"].to_pylist()
    assert_same_rows([row[1:] for row in exported_rows], arrow_rows(expected))
    full_sample_df = queries.random_sample(spark, odd_trips.folder, size=1_000)
    assert_same_rows(collect_sorted_rows(full_sample_df), arrow_rows(expected))


def test_sorted_export_assigns_row_numbers_by_descending_request_time(spark, sample):
    exported_rows = collect_sorted_rows(
        queries.export_sorted_trips(spark, sample.folder)
    )
    columns = ", ".join(extracts.ROUTE_AND_TIME_COLUMNS)
    expected = arrow_rows(
        sample.query(f"SELECT {columns} FROM trips ORDER BY 4 DESC NULLS LAST")
    )
    assert [row[0] for row in exported_rows] == list(range(1, len(expected) + 1))
    assert [row[4] for row in exported_rows] == [row[3] for row in expected]
    assert_same_rows([row[1:] for row in exported_rows], expected)


def test_random_sample_is_subset_of_trips(spark, sample):
    sampled_rows = collect_sorted_rows(queries.random_sample(spark, sample.folder))
    columns = ", ".join(extracts.ROUTE_AND_TIME_COLUMNS)
    assert len(sampled_rows) == 100
    assert Counter(sampled_rows) <= Counter(
        arrow_rows(sample.query(f"SELECT {columns} FROM trips"))
    )
