"""Tuning queries over a data directory. Writes go to a new temp path."""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.aggregates import count_rows, top_values
from farelake.operators.layout import rebalance_report
from farelake.operators.reshape import stack_tables
from farelake.plans.reviews.queries import BUSIEST_DATE, load_reviews_and_businesses
from farelake.plans.tuning import forecast, layouts, statistics, synthetic, variants
from farelake.sources import catalog, storage
from farelake.sources.formats import write_table
from farelake.sources.lake import Lake
from farelake.sources.tables import load_table, get_table_path
from farelake.sources.workspace import new_temp_path

BATCH_TABLES = ("trips", "reviews", "businesses", "reviewers")

# The columns that the jobs join, filter and group on.
SHUFFLE_KEYS = {
    "reviews": ["date", "business_id", "user_id"],
    "trips": ["pulocationid"],
}

JOIN_KEYS = {
    "trips": ["pulocationid", "dolocationid"],
    "zones": ["locationid"],
    "reviews": ["business_id"],
    "businesses": ["business_id"],
}

# Joins used by the jobs: name -> ((left table, left key), (right table, right key)).
JOINS = {
    "reviews_to_businesses": (
        ("reviews", "business_id"),
        ("businesses", "business_id"),
    ),
    "reviews_to_reviewers": (("reviews", "user_id"), ("reviewers", "user_id")),
    "trips_to_pickup_zones": (("trips", "pulocationid"), ("zones", "locationid")),
    "trips_to_dropoff_zones": (("trips", "dolocationid"), ("zones", "locationid")),
}

# Metrics on the ``text`` column that a file format round trip is most likely to change.
TEXT_METRICS = {
    "row_count": "count(*)",
    "null_texts": "count_if(isnull(text))",
    "empty_texts": "count_if(text = '')",
    "text_bytes": "zeroifnull(sum(octet_length(text)))",
}


def hot_keys(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most frequent values of each shuffle key, including nulls."""
    reports = {
        name: top_values(
            load_table(spark, data_dir, name), columns, count, count_nulls=True
        )
        for name, columns in SHUFFLE_KEYS.items()
    }
    return stack_tables(reports).withColumnRenamed("value", "key_value")


def get_input_schema_name(spark: SparkSession, data_dir: str) -> str:
    """Return a catalog schema name that is unique to the data directory."""
    return (
        "inputs_"
        + hashlib.sha256(storage.qualify_path(spark, data_dir).encode()).hexdigest()[
            :12
        ]
    )


def _register_and_analyze_tables(
    spark: SparkSession, data_dir: str, tables: Collection[str], schema: str | None
) -> dict[str, str]:
    """Register tables in the catalog, collect join key statistics, and return the catalog names."""
    if schema is None:
        schema = get_input_schema_name(spark, data_dir)
        catalog.create_schema(spark, schema, new_temp_path(spark, "schema"))
    names = {
        table: catalog.register_folder(
            spark, schema, table, get_table_path(data_dir, table)
        )
        for table in tables
    }
    catalog.collect_statistics(
        spark, {names[table]: JOIN_KEYS[table] for table in tables}
    )
    return names


def collect_join_key_statistics(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Register the join inputs in a catalog schema, then store and return their key statistics."""
    names = _register_and_analyze_tables(spark, data_dir, JOIN_KEYS, schema)
    return stack_tables(
        {
            table: catalog.read_stored_statistics(spark, names[table], JOIN_KEYS[table])
            for table in names
        }
    )


def trips_joined_by_statistics(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Left join trips to zones using the cost-based optimizer, then write and return the result."""
    names = _register_and_analyze_tables(spark, data_dir, ("trips", "zones"), schema)
    lake = Lake(new_temp_path(spark, "planned-join"))
    return statistics.join_with_cbo(spark, names["trips"], names["zones"], lake).table


def join_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output size, unmatched rows and fan-out of each join in ``JOINS``."""

    def build_forecast(name: str) -> DataFrame:
        key_dfs = (
            load_table(spark, data_dir, table).select(key) for table, key in JOINS[name]
        )
        return forecast.forecast_join(*key_dfs)

    return stack_tables({name: build_forecast(name) for name in JOINS}, "join_name")


def benchmark_join_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure runtime, shuffle and spill of the reviews-to-businesses join per standard variant."""
    return variants.benchmark_variants(*load_reviews_and_businesses(spark, data_dir))


def measure_review_partitions(
    spark: SparkSession, data_dir: str, spread: int = 24, merged: int = 12
) -> DataFrame:
    """Report partition sizes after repartitioning the reviews evenly and after coalescing them."""
    return rebalance_report(load_table(spark, data_dir, "reviews"), spread, merged)


def describe_table_files(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = BATCH_TABLES
) -> DataFrame:
    """Return file counts, file sizes and row counts for each table."""
    return stack_tables(
        {
            name: layouts.describe_files(spark, get_table_path(data_dir, name))
            for name in tables
        }
    )


def compare_trip_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare folder, file, row and lookup counts with and without partitioning by pickup zone."""
    trips = load_table(spark, data_dir, "trips")
    return layouts.compare_layouts(
        trips, "pulocationid", new_temp_path(spark, "layouts")
    )


def review_formats(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = ("parquet", "csv", "json"),
) -> DataFrame:
    """Write the reviews in each format and return metrics on the data read back."""
    metrics = TEXT_METRICS | {"stars_sum": "zeroifnull(sum(stars))"}
    reviews = load_table(spark, data_dir, "reviews")
    return layouts.compare_formats(
        reviews, formats, new_temp_path(spark, "formats"), metrics
    )


def skewed_review_dates(
    spark: SparkSession, data_dir: str, copies: int = 5, date_text: str = BUSIEST_DATE
) -> DataFrame:
    """Write the reviews with skew injected on one date, and count the written rows per date."""
    reviews = load_table(spark, data_dir, "reviews")
    skewed = synthetic.inject_skew(reviews, "date", date_text, copies)
    return count_rows(
        write_table(skewed, new_temp_path(spark, "skewed-reviews")), "date"
    )


def generate_transaction_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a star schema with as many transactions as trips, and return the joined table."""
    num_rows = load_table(spark, data_dir, "trips").count()
    return synthetic.build_transaction_star_schema(
        spark, num_rows, Lake(new_temp_path(spark, "star"))
    )


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many sensor readings as trips, log two lookups, and return all readings."""
    num_rows = load_table(spark, data_dir, "trips").count()
    readings = synthetic.build_sensor_readings(
        spark, num_rows, Lake(new_temp_path(spark, "sensors"))
    )
    synthetic.log_reading_summary(
        readings, 519220707, "2023-12-04 12:19:00", "2023-12-04 13:01:20"
    )
    return readings
