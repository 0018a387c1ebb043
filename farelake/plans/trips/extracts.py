"""Extracts and exports of raw trips for analysts."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from farelake.functions.times import in_month
from farelake.operators.aggregates import count_rows
from farelake.operators.ordering import write_sorted

logger = logging.getLogger(__name__)

ROUTE_AND_TIME_COLUMNS = (
    "hvfhs_license_num",
    "pulocationid",
    "dolocationid",
    "request_datetime",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_miles",
    "trip_time",
)


def extract_month(trips: DataFrame, month: date) -> DataFrame:
    """Return route and time columns for trips picked up in ``month`` and log the row count."""
    month_trips = trips.filter(in_month(col("pickup_datetime"), month))
    # Count separately so the total reads no columns and the month filter can prune row groups.
    total_count, month_count = (
        count_rows(trips).select("*", count_rows(month_trips).scalar()).first()
    )
    logger.info(
        "%d of %d trips were picked up in %s",
        month_count,
        total_count,
        f"{month:%Y-%m}",
    )
    return month_trips.select(*ROUTE_AND_TIME_COLUMNS)


def export_newest_first(trips: DataFrame, path: str) -> DataFrame:
    """Write all trips sorted by descending request time, with file names following sort order."""
    return write_sorted(trips, path, [desc_nulls_last("request_datetime")])
