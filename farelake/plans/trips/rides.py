"""Transform raw trips into rides by adding service names, zone names and durations."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.functions.codes import map_codes
from farelake.functions.times import seconds_between
from farelake.operators.joins import join_lookups
from farelake.operators.reshape import normalize_column_names
from farelake.sources.formats import read_written_table

SERVICE_COLUMN = "hvfhs_license_num"
RUN_DATE_COLUMN = "ingestion_timestamp"

# Licence codes of the high-volume for-hire services.
SERVICE_NAMES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}
UNKNOWN_SERVICE = "Unknown"

ZONE_ID_COLUMNS = ("pulocationid", "dolocationid")
ZONE_NAME_COLUMNS = ("pu_borough", "pu_zone", "do_borough", "do_zone")

# Components of the total passenger fare.
FARE_COLUMNS = (
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "tips",
)


def read_zones(
    spark: SparkSession, path: str, zones_format: str | None = None
) -> DataFrame:
    """Read the zone lookup from a typed format or CSV with a header (the default for ``*.csv``)."""
    zones_format = zones_format or (
        "csv" if path.lower().endswith(".csv") else "parquet"
    )
    zones = normalize_column_names(read_written_table(spark, path, zones_format))
    return zones.select(col("locationid").cast("bigint"), "borough", "zone")


def map_service_names(
    trips: DataFrame, unlisted: str | None = UNKNOWN_SERVICE
) -> DataFrame:
    """Map licence codes to service names; ``unlisted=None`` leaves unmapped codes unchanged."""
    return trips.withColumn(
        SERVICE_COLUMN, map_codes(col(SERVICE_COLUMN), SERVICE_NAMES, unlisted)
    )


def join_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace both zone IDs with borough and zone names, dropping trips with an unknown zone."""

    def build_lookup(prefix: str) -> tuple[DataFrame, str]:
        join_key = f"{prefix}locationid"
        zone_names = zones.select("locationid", "borough", "zone")
        return (
            zone_names.toDF(join_key, f"{prefix}_borough", f"{prefix}_zone"),
            join_key,
        )

    joined = join_lookups(
        trips,
        [build_lookup("pu"), build_lookup("do")],
        kind="inner",
        strategy="broadcast",
    )
    other_columns = [name for name in trips.columns if name not in ZONE_ID_COLUMNS]
    insert_at = min(map(trips.columns.index, ZONE_ID_COLUMNS))
    return joined.select(
        *other_columns[:insert_at], *ZONE_NAME_COLUMNS, *other_columns[insert_at:]
    )


def trip_duration_seconds() -> Column:
    """Return the wall-clock time from pickup to drop-off in whole seconds."""
    return seconds_between(col("pickup_datetime"), col("dropoff_datetime"))


def with_minutes_and_hours(df: DataFrame, prefix: str) -> DataFrame:
    """Add ``<prefix>_minutes`` and ``<prefix>_hours``, derived from ``<prefix>_seconds``."""
    seconds = col(f"{prefix}_seconds")
    return df.withColumns(
        {f"{prefix}_minutes": seconds / 60, f"{prefix}_hours": seconds / 3600}
    )


def build_ride_table(trips: DataFrame, zones: DataFrame, run_date: date) -> DataFrame:
    """Build the lake's ride table, one row per trip between known zones. Requires no shuffle."""
    rides = join_zones(map_service_names(trips), zones).withColumns(
        {RUN_DATE_COLUMN: lit(run_date), "time_taken_seconds": trip_duration_seconds()}
    )
    return with_minutes_and_hours(rides, "time_taken")
