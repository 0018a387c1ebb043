"""Run the daily trip load and rebuild the trip table enriched with zone names."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from farelake.functions.sql_text import string_literal
from farelake.operators.aggregates import count_rows
from farelake.operators.layout import kept
from farelake.plans.trips import rides, totals
from farelake.plans.trips.rides import RUN_DATE_COLUMN, SERVICE_COLUMN, ZONE_ID_COLUMNS
from farelake.runs import labelled_run, run_concurrently
from farelake.sources import schemas
from farelake.sources.files import list_files, log_files
from farelake.sources.formats import read_table
from farelake.sources.lake import Lake

logger = logging.getLogger(__name__)


class TripTables(NamedTuple):
    """The output tables of the trip load, including rows from all previous loads."""

    rides: DataFrame
    route_totals: DataFrame
    service_totals: DataFrame


@dataclass(frozen=True)
class Load:
    """An idempotent load into a lake, identified by run date and batch ID (``delivery``).

    Both are partition columns in every table. An interrupted load can safely be rerun: it
    overwrites all of its own partitions, across all services, and leaves the others unchanged.
    """

    lake: Lake
    run_date: date
    delivery: str

    def append_rides(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Append this load's rides, partitioned by run date."""
        return self._append(
            "rides",
            rides.build_ride_table(trips, zones, self.run_date),
            RUN_DATE_COLUMN,
        )

    def append_route_totals(self, subtotals: DataFrame) -> DataFrame:
        """Append this load's route totals, partitioned by run date."""
        return self._append(
            "route_totals",
            totals.route_totals(subtotals, self.run_date),
            RUN_DATE_COLUMN,
        )

    def append_service_totals(self, subtotals: DataFrame) -> DataFrame:
        """Append this load's service totals, partitioned by service and then run date."""
        service_totals = totals.service_totals(subtotals, self.run_date)
        return self._append(
            "service_totals", service_totals, SERVICE_COLUMN, RUN_DATE_COLUMN
        )

    def _append(self, table_name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        batch = df.withColumn("delivery", lit(self.delivery))
        predicate = f"{RUN_DATE_COLUMN} = DATE '{self.run_date}' AND delivery = {string_literal(self.delivery)}"
        return self.lake.replace_where(
            table_name, batch, [*partition_by, "delivery"], predicate
        ).drop("delivery")


def load_files(
    spark: SparkSession,
    trip_paths: Sequence[str],
    zones_path: str,
    lake: Lake,
    run_date: date,
    batch_id: str | None = None,
) -> TripTables:
    """List and load a batch of Parquet files.

    ``batch_id`` defaults to a fingerprint of the file paths, sizes and modification times.
    Loading the same files is therefore a rerun, while a repopulated directory is a new batch.
    """
    files = list_files(spark, trip_paths)
    fingerprint = F.hex(bit_xor(xxhash64("path", "size_bytes", "modified_at")))
    batch_id, zones, _ = run_concurrently(
        spark,
        lambda: batch_id or f"files-{files.agg(fingerprint).first()[0]}",
        lambda: rides.read_zones(spark, zones_path),
        lambda: log_files(files, "trips"),
    )
    logger.info("zones: %s", zones_path)
    trips = read_table(spark, trip_paths, schema=schemas.TRIPS)
    return load_trips(trips, zones, lake, run_date, batch_id)


def load_trips(
    trips: DataFrame, zones: DataFrame, lake: Lake, run_date: date, batch_id: str
) -> TripTables:
    """Append a batch to the rides table and both rollup tables.

    An existing batch with the same ID and run date is replaced, so reruns create no duplicates.
    """
    spark = trips.sparkSession
    load = Load(lake, run_date, batch_id)
    with labelled_run(spark, "load-trips"), kept(
        totals.aggregate_trips(trips, SERVICE_COLUMN, *ZONE_ID_COLUMNS)
    ) as subtotals:
        rides_table, trip_count = run_concurrently(
            spark,
            lambda: load.append_rides(trips, zones),
            lambda: subtotals.agg(F.sum("trip_count")).first()[0] or 0,
        )
        logger.info(
            "read %d trips for delivery %s of %s", trip_count, batch_id, run_date
        )
        subtotals_with_zones = rides.join_zones(subtotals, zones)
        rollups = run_concurrently(
            spark,
            lambda: load.append_route_totals(subtotals_with_zones),
            lambda: load.append_service_totals(subtotals_with_zones),
        )
        return TripTables(rides_table, *rollups)


def summarize_loads(tables: TripTables) -> DataFrame:
    """Return ride counts and total miles (from the service totals) by run date and service."""
    ride_counts = count_rows(
        tables.rides, RUN_DATE_COLUMN, SERVICE_COLUMN, alias="ride_count"
    )
    total_miles = tables.service_totals.groupBy(RUN_DATE_COLUMN, SERVICE_COLUMN).agg(
        F.sum("total_trip_miles").alias("total_trip_miles")
    )
    return ride_counts.join(total_miles, [RUN_DATE_COLUMN, SERVICE_COLUMN], "outer")


def rebuild_zone_table(trips: DataFrame, zones: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the table of trips enriched with zone names, leaving license codes unchanged."""
    with labelled_run(trips.sparkSession, "rebuild-zone-table"):
        return lake.overwrite("trips_with_zones", rides.join_zones(trips, zones))
