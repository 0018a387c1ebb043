"""Fare, distance and duration totals per route and per service.

Trips are pre-aggregated by licence code, zone IDs or both into ``subtotals``, whose size does not
grow with the number of trips. Names are added to that table, and reports are rolled up from it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from farelake.functions.codes import TextTransform, register_text_udf
from farelake.plans.trips import rides
from farelake.plans.trips.rides import (
    RUN_DATE_COLUMN,
    SERVICE_COLUMN,
    ZONE_ID_COLUMNS,
    ZONE_NAME_COLUMNS,
)

METERED_TOTALS = ("total_fare", "total_trip_miles", "total_trip_time")
ALL_TOTALS = (*METERED_TOTALS, "total_time_taken_seconds")


def aggregate_trips(trips: DataFrame, *keys: str) -> DataFrame:
    """Compute the trip count and totals per group. Fares with a null component are not summed."""
    return trips.groupBy(*keys).agg(
        count("*").alias("trip_count"),
        F.sum(expr(" + ".join(rides.FARE_COLUMNS))).alias("total_fare"),
        F.sum("trip_miles").alias("total_trip_miles"),
        F.sum("trip_time").alias("total_trip_time"),
        F.sum(rides.trip_duration_seconds()).alias("total_time_taken_seconds"),
    )


def preaggregate_by_route(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips by pair of known zones and add the zone names."""
    return rides.join_zones(aggregate_trips(trips, *ZONE_ID_COLUMNS), zones)


def preaggregate_by_service(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips between known zones by licence code."""
    return aggregate_trips(rides.join_zones(trips, zones), SERVICE_COLUMN)


def _roll_up(
    subtotals: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    return subtotals.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in metrics))


def _roll_up_with_run_date(
    subtotals: DataFrame, keys: Sequence[str], run_date: date
) -> DataFrame:
    totals = _roll_up(subtotals, keys, ALL_TOTALS).select(
        lit(run_date).alias(RUN_DATE_COLUMN), "*"
    )
    return rides.with_minutes_and_hours(totals, "total_time_taken")


def route_totals(subtotals: DataFrame, run_date: date) -> DataFrame:
    """Roll up ``subtotals`` by pickup and drop-off names, merging identically named zones."""
    return _roll_up_with_run_date(subtotals, ZONE_NAME_COLUMNS, run_date)


def service_totals(subtotals: DataFrame, run_date: date) -> DataFrame:
    """Roll up ``subtotals`` by service name, with a single row for all unmapped codes."""
    return _roll_up_with_run_date(
        rides.map_service_names(subtotals), [SERVICE_COLUMN], run_date
    )


def roll_up_keeping_codes(subtotals: DataFrame) -> DataFrame:
    """Roll up ``subtotals`` by service name, with a separate row for each unmapped code."""
    return _roll_up(
        rides.map_service_names(subtotals, unlisted=None),
        [SERVICE_COLUMN],
        METERED_TOTALS,
    )


def roll_up_with_udf(
    subtotals: DataFrame, transform: TextTransform, udf_name: str = "service_name"
) -> DataFrame:
    """Roll up ``subtotals`` by service name, mapping codes with ``transform`` as a Python UDF.

    The UDF runs on the subtotals rather than on every trip, and stays registered as ``udf_name``
    for use in SQL.
    """
    name_udf = register_text_udf(subtotals.sparkSession, udf_name, transform)
    return _roll_up(
        subtotals.withColumn(SERVICE_COLUMN, name_udf(SERVICE_COLUMN)),
        [SERVICE_COLUMN],
        METERED_TOTALS,
    )
