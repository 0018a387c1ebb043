"""Synthetic tables of any size for load tests, generated on the executors."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, rand, rint, sequence, uuid, when

from farelake.functions.times import format_epoch_seconds
from farelake.operators.joins import join_lookups
from farelake.plans.reviews.reports import compute_period_average
from farelake.runs import run_concurrently
from farelake.session import get_core_count
from farelake.sources.inline import create_inline_table
from farelake.sources.lake import Lake

logger = logging.getLogger(__name__)

MIN_ROWS_PER_FILE = 25_000
MAX_ROWS_PER_FILE = 5_000_000

# Country dimension values, with IDs starting at 0.
COUNTRIES = (
    "Italy",
    "Canada",
    "Mexico",
    "China",
    "Germany",
    "UK",
    "Japan",
    "Korea",
    "Australia",
    "France",
    "Spain",
    "USA",
)

# To exercise outer joins, the last store has no dimension row and the last countries are unused.
REFERENCED_STORE_COUNT = 100
STORE_DIMENSION_SIZE = 99
REFERENCED_COUNTRY_COUNT = 10

READINGS_START_EPOCH_SECONDS = 1_701_692_381


def _generate_ids(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate ``num_rows`` IDs in one partition per core, adjusted for reasonable file sizes."""
    parallelism = min(get_core_count(spark), num_rows // MIN_ROWS_PER_FILE)
    return spark.range(
        num_rows,
        numPartitions=max(1, parallelism, math.ceil(num_rows / MAX_ROWS_PER_FILE)),
    )


def inject_skew(df: DataFrame, column: str, value: str, copies: int) -> DataFrame:
    """Return each row plus ``copies`` duplicates with ``column`` set to ``value``, in one scan."""
    if copies < 0:
        raise ValueError(f"the number of copies cannot be {copies}")
    replicated = df.withColumn("_copy", explode(sequence(lit(0), lit(copies), lit(1))))
    hot_key = lit(value).cast(df.schema[column].dataType)
    skewed_column = when(col("_copy") > 0, hot_key).otherwise(col(column))
    return replicated.withColumn(column, skewed_column).drop("_copy")


def build_transaction_star_schema(
    spark: SparkSession, num_rows: int, lake: Lake, seed: int = 0
) -> DataFrame:
    """Write transactions, stores and countries, then write and return their left join.

    The join reads the tables back from storage, so its random values match the stored ones.
    """
    row_id = col("id")
    country_id = (row_id % REFERENCED_COUNTRY_COUNT).alias("country_id")
    transactions = _generate_ids(spark, num_rows).select(
        row_id,
        F.round(rand(seed) * 10_000, 2).alias("amount"),
        country_id,
        (row_id % REFERENCED_STORE_COUNT).alias("store_id"),
    )
    stores = _generate_ids(spark, STORE_DIMENSION_SIZE).select(
        row_id,
        rint(rand(~seed) * 100).alias("employees"),
        country_id,
        uuid().alias("name"),
    )
    countries = create_inline_table(
        spark, enumerate(COUNTRIES), "id bigint, name string"
    )
    facts, store_dim, country_dim = run_concurrently(
        spark,
        lambda: lake.overwrite("transactions", transactions),
        lambda: lake.overwrite("stores", stores),
        lambda: lake.overwrite("countries", countries.hint("rebalance")),
    )
    lookups = [
        (
            store_dim.selectExpr("id AS store_id", "employees", "name AS store_name"),
            "store_id",
        ),
        (
            country_dim.selectExpr("id AS country_id", "name AS country_name"),
            "country_id",
        ),
    ]
    joined = join_lookups(facts, lookups, strategy="broadcast")
    details = joined.select("id", "amount", "country_name", "employees", "store_name")
    return lake.overwrite("transaction_details", details)


def build_sensor_readings(
    spark: SparkSession, num_rows: int, lake: Lake, seed: int = 0
) -> DataFrame:
    """Write one reading per second, unpartitioned because each ID partition would hold one row."""
    readings = _generate_ids(spark, num_rows).select(
        format_epoch_seconds(col("id") + READINGS_START_EPOCH_SECONDS).alias("time"),
        F.hash("id").alias("id"),
        rand(seed).alias("value"),
    )
    return lake.overwrite("sensor_readings", readings)


def log_reading_summary(
    readings: DataFrame, sensor_id: int, start: str, end: str
) -> None:
    """Log the readings for one sensor and the mean value over a time range.

    IDs are 32-bit hashes, so only about one in four billion rows matches a given ID.
    """
    logger.info(
        "readings of %d: %s",
        sensor_id,
        readings.filter(col("id") == sensor_id).collect(),
    )
    count, mean = compute_period_average(readings, "time", "value", start, end).first()
    logger.info("mean of %d readings from %s to %s: %s", count, start, end, mean)
