"""Select join strategies with the cost-based optimizer (CBO) and catalog table statistics."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.inspection import estimated_rows, join_strategies
from farelake.session import session_settings
from farelake.sources.lake import Lake

logger = logging.getLogger(__name__)

# Base broadcast decisions on table statistics only. AQE still splits skewed partitions in a
# shuffle join.
CBO_SETTINGS = {
    "spark.sql.cbo.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


class PlannedJoin(NamedTuple):
    """A stored join result, the strategy of each lookup join, and the estimated row count."""

    table: DataFrame
    strategies: list[str]
    expected_rows: int | None


def join_with_cbo(
    spark: SparkSession, trips_table: str, zones_table: str, lake: Lake
) -> PlannedJoin:
    """Left join the trips and zones catalog tables and overwrite ``located_trips``.

    No join hint is used. Stale or missing statistics can change the plan, but not the result.
    """
    with session_settings(spark, CBO_SETTINGS):
        joined = spark.sql(f"""
            SELECT hvfhs_license_num, pulocationid, dolocationid, pickup_datetime, dropoff_datetime,
                   trip_miles, base_passenger_fare,
                   pickup.borough AS pu_borough, pickup.zone AS pu_zone,
                   dropoff.borough AS do_borough, dropoff.zone AS do_zone
            FROM {trips_table}
            LEFT JOIN {zones_table} AS pickup ON pickup.locationid = pulocationid
            LEFT JOIN {zones_table} AS dropoff ON dropoff.locationid = dolocationid
        """)
        strategies = join_strategies(joined)
        expected_rows = estimated_rows(joined)
        logger.info(
            "joining by %s; rows expected: %s", " and ".join(strategies), expected_rows
        )
        return PlannedJoin(
            lake.overwrite("located_trips", joined), strategies, expected_rows
        )
