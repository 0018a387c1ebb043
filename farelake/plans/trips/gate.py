"""Quarantine invalid trips that the load would silently drop or that would distort its totals."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    trunc,
    when,
)

from farelake.functions.sql_text import is_missing, nan_to_null
from farelake.operators.joins import join_lookups
from farelake.plans.trips.rides import FARE_COLUMNS, ZONE_ID_COLUMNS
from farelake.runs import labelled_run, run_concurrently
from farelake.sources.lake import Lake


class TripValidationResult(NamedTuple):
    """The accepted and rejected output tables, which together contain every input trip."""

    accepted: DataFrame
    rejected: DataFrame


def with_rejection_reason(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Prepend a ``reason`` column with the first failed validation rule, or null if valid."""
    lookups = [
        (
            zones.select(col("locationid").alias(key), lit(True).alias(f"known_{key}")),
            key,
        )
        for key in ZONE_ID_COLUMNS
    ]
    fare_missing = expr(" OR ".join(is_missing(trips.schema[c]) for c in FARE_COLUMNS))
    duration_valid = (col("pickup_datetime") <= col("dropoff_datetime")).eqNullSafe(
        True
    )
    reason = (
        when(isnull("known_pulocationid"), "pickup_zone")
        .when(isnull("known_dolocationid"), "dropoff_zone")
        .when(fare_missing, "fare")
        .when(~duration_valid, "duration")
    )
    joined = join_lookups(trips, lookups, strategy="broadcast")
    return joined.select(reason.alias("reason"), *trips.columns)


def validate_trips(
    trips: DataFrame, zones: DataFrame, lake: Lake
) -> TripValidationResult:
    """Write valid trips to the accepted table and quarantine the rest with a rejection reason."""
    spark = trips.sparkSession
    with labelled_run(spark, "gate-trips"):
        validated = with_rejection_reason(trips, zones)
        accepted = validated.filter(isnull("reason")).drop("reason")
        # Rejected rows are sparse, so rebalance to avoid writing one small file per task.
        rejected = validated.filter(isnotnull("reason")).hint("rebalance")
        output_tables = run_concurrently(
            spark,
            lambda: lake.overwrite("accepted_trips", accepted),
            lambda: lake.overwrite("quarantined_trips", rejected),
        )
        return TripValidationResult(*output_tables)


def summarize_validation_by_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, fares and monthly trip share by pickup month and validation ``outcome``.

    ``known_fare`` sums all available fare components, so it includes amounts that the load's
    totals exclude because a component is missing.
    """
    known_fare_sql = " + ".join(
        f"zeroifnull({nan_to_null(trips.schema[c])})" for c in FARE_COLUMNS
    )
    summary = (
        with_rejection_reason(trips, zones)
        .groupBy(
            trunc(to_date("pickup_datetime"), "month").alias("pickup_month"),
            coalesce("reason", lit("accepted")).alias("outcome"),
        )
        .agg(
            count("*").alias("trip_count"),
            F.sum(expr(known_fare_sql)).alias("known_fare"),
        )
    )
    monthly_trip_count = F.sum("trip_count").over(Window.partitionBy("pickup_month"))
    return summary.withColumn("trip_share", col("trip_count") / monthly_trip_count)
