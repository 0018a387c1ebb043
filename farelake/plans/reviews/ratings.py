"""Build the ratings table of active businesses and their average review ratings."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct

from farelake.operators.joins import join_tables
from farelake.operators.reshape import stack_tables
from farelake.runs import labelled_run, with_retries
from farelake.sources.formats import read_written_table, require_format
from farelake.sources.lake import Lake

# Minimum star rating for a business to count as active, regardless of whether it is open.
MIN_ACTIVE_STARS = 1


@dataclass(frozen=True)
class RatingsConfig:
    """Input, output and refresh retry settings for the ratings jobs."""

    businesses_path: str
    reviews_path: str
    output_path: str
    input_format: str = "parquet"
    table_format: str = "parquet"
    retries: int = 3
    retry_wait_seconds: float = 10

    @classmethod
    def from_file(cls, path: str) -> "RatingsConfig":
        """Load the configuration from a JSON file whose keys match this class's field names."""
        try:
            return cls(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (TypeError, ValueError) as error:
            raise ValueError(
                f"{path} is no valid ratings configuration: {error}"
            ) from error

    def lake(self) -> Lake:
        """Return the lake that stores the output tables."""
        return Lake(self.output_path, self.table_format)

    def read_inputs(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the input tables and return ``(businesses, reviews)``."""
        return (
            read_written_table(spark, self.businesses_path, self.input_format),
            read_written_table(spark, self.reviews_path, self.input_format),
        )


def compute_average_ratings(reviews: DataFrame, alias: str = "avg_rating") -> DataFrame:
    """Compute the average star rating per ``business_id``."""
    return reviews.groupBy("business_id").agg(avg("stars").alias(alias))


def get_rated_businesses(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return active, reviewed businesses with ``avg_rating``, aggregating before the join."""
    active_businesses = businesses.filter(col("stars") >= MIN_ACTIVE_STARS)
    return join_tables(
        active_businesses.withColumnRenamed("business_id", "id"),
        compute_average_ratings(reviews),
        "id",
        "business_id",
        right_is_unique=True,
    )


def build_ratings(spark: SparkSession, config: RatingsConfig) -> DataFrame:
    """Overwrite the ``business_ratings`` table and return it."""
    with labelled_run(spark, "build-ratings"):
        ratings = get_rated_businesses(*config.read_inputs(spark))
        return config.lake().overwrite("business_ratings", ratings)


def refresh_lake(
    spark: SparkSession, config: RatingsConfig, lake: Lake | None = None
) -> dict[str, DataFrame]:
    """Overwrite and return the ratings table (``join``) and the copies of both inputs.

    Each attempt re-lists the input files and overwrites all three tables, so a retry replaces
    any partial output from a failed attempt. ``lake`` overrides the configured destination.
    """
    lake = lake or config.lake()

    def overwrite_tables() -> dict[str, DataFrame]:
        businesses, reviews = config.read_inputs(spark)
        tables = {
            "join": get_rated_businesses(businesses, reviews),
            "business": businesses,
            "reviews": reviews,
        }
        return {name: lake.overwrite(name, df) for name, df in tables.items()}

    with labelled_run(spark, "refresh-ratings"):
        require_format(spark, lake.table_format)
        return with_retries(overwrite_tables, config.retries, config.retry_wait_seconds)


def count_businesses(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct businesses in each refreshed table."""
    row_count = count("*").alias("row_count")
    business_count = count_distinct("business_id").alias("business_count")
    return stack_tables(
        {name: df.agg(row_count, business_count) for name, df in tables.items()}
    )
