"""Trip queries over a data directory. Each returns its result; writes go to a new temp path."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.codes import TextTransform
from farelake.operators.ordering import with_stored_position
from farelake.operators.sampling import sample_rows
from farelake.plans.trips import extracts, gate, load, rides, totals
from farelake.sources.lake import Lake
from farelake.sources.tables import load_table, get_table_path
from farelake.sources.workspace import new_temp_path

DEFAULT_RUN_DATE = date(2024, 7, 2)


def load_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the trips and zones input tables."""
    return load_table(spark, data_dir, "trips"), load_table(spark, data_dir, "zones")


def loaded_rides(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the full trip load and return the stored ride table."""
    lake = Lake(new_temp_path(spark, "trip-load"))
    trips_path, zones_path = (
        get_table_path(data_dir, name) for name in ("trips", "zones")
    )
    return load.load_files(spark, [trips_path], zones_path, lake, run_date).rides


def route_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write and return the load's totals per pickup and drop-off zone."""
    subtotals = totals.preaggregate_by_route(*load_trips_and_zones(spark, data_dir))
    lake = Lake(new_temp_path(spark, "route-totals"))
    return load.Load(lake, run_date, "all").append_route_totals(subtotals)


def service_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write and return the load's totals per service."""
    subtotals = totals.preaggregate_by_service(*load_trips_and_zones(spark, data_dir))
    lake = Lake(new_temp_path(spark, "service-totals"))
    return load.Load(lake, run_date, "all").append_service_totals(subtotals)


def service_totals_keeping_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per service, with a separate row for each unmapped licence code."""
    return totals.roll_up_keeping_codes(
        totals.preaggregate_by_service(*load_trips_and_zones(spark, data_dir))
    )


def service_totals_by_rule(
    spark: SparkSession, data_dir: str, rule: TextTransform | None = None
) -> DataFrame:
    """Return totals per service, mapping codes with a Python UDF (default: ``SERVICE_NAMES``)."""
    names = rides.SERVICE_NAMES
    fallback = rides.UNKNOWN_SERVICE
    subtotals = totals.preaggregate_by_service(*load_trips_and_zones(spark, data_dir))
    return totals.roll_up_with_udf(
        subtotals, rule or (lambda code: names.get(code, fallback))
    )


def zone_table(
    spark: SparkSession, data_dir: str, table_format: str = "parquet"
) -> DataFrame:
    """Build the table of trips with zone names, overwrite it with a rebuild, and return it."""
    lake = Lake(new_temp_path(spark, "zone-table"), table_format)
    load.rebuild_zone_table(*load_trips_and_zones(spark, data_dir), lake)
    return load.rebuild_zone_table(*load_trips_and_zones(spark, data_dir), lake)


def month_extract(
    spark: SparkSession, data_dir: str, month: date = date(2022, 1, 1)
) -> DataFrame:
    """Return the route and time columns for one month of trips."""
    return extracts.extract_month(load_table(spark, data_dir, "trips"), month)


def export_sorted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trips newest first and return each row with its position in the output files."""
    trips = load_table(spark, data_dir, "trips")
    exported = extracts.export_newest_first(trips, new_temp_path(spark, "sorted-trips"))
    return with_stored_position(exported).select(
        "position", *extracts.ROUTE_AND_TIME_COLUMNS
    )


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the trips and return the quarantined rows."""
    lake = Lake(new_temp_path(spark, "trip-gate"))
    return gate.validate_trips(*load_trips_and_zones(spark, data_dir), lake).rejected


def gate_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and fare totals by month and validation outcome."""
    return gate.summarize_validation_by_month(*load_trips_and_zones(spark, data_dir))


def random_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return the route and time columns for a reproducible random sample of trips."""
    trips = load_table(spark, data_dir, "trips").select(
        *extracts.ROUTE_AND_TIME_COLUMNS
    )
    return sample_rows(trips, size, seed)
