"""Run review jobs against a data directory. Jobs that write output use a new temp path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.aggregates import AGGREGATES, aggregate_by, value_counts
from farelake.operators.ordering import filtered_preview
from farelake.operators.reshape import clean_missing
from farelake.plans.reviews import enrich, ratings, reports
from farelake.sources.formats import write_table
from farelake.sources.tables import load_table, get_table_path
from farelake.sources.workspace import new_temp_path

BUSIEST_DATE = "2024-07-02"


def load_reviews_and_businesses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the reviews and businesses tables used by most review jobs."""
    return load_table(spark, data_dir, "reviews"), load_table(
        spark, data_dir, "businesses"
    )


def build_ratings_config(spark: SparkSession, data_dir: str) -> ratings.RatingsConfig:
    """Build a configuration that reads from ``data_dir`` and writes to a new temp path."""
    return ratings.RatingsConfig(
        businesses_path=get_table_path(data_dir, "businesses"),
        reviews_path=get_table_path(data_dir, "reviews"),
        output_path=new_temp_path(spark, "ratings"),
    )


def business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the ratings table."""
    return ratings.build_ratings(spark, build_ratings_config(spark, data_dir))


def reviews_with_business(
    spark: SparkSession, data_dir: str, strategy: str = "auto"
) -> DataFrame:
    """Join reviews to their full business records."""
    return enrich.join_businesses(
        *load_reviews_and_businesses(spark, data_dir), strategy
    )


def reviews_with_business_by_sort_merge(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run ``reviews_with_business`` with a sort-merge join, which handles tables of any size."""
    return reviews_with_business(spark, data_dir, "sort_merge")


def reviews_with_business_by_shuffle_hash(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run ``reviews_with_business`` with a shuffle hash join, hashing businesses to avoid a sort."""
    return reviews_with_business(spark, data_dir, "shuffle_hash")


def reviews_of_date(
    spark: SparkSession, data_dir: str, date_text: str = BUSIEST_DATE
) -> DataFrame:
    """Return the reviews for a given date with the business name and city."""
    return enrich.get_reviews_for_date(
        *load_reviews_and_businesses(spark, data_dir), date_text
    )


def salted_reviews_with_city(
    spark: SparkSession, data_dir: str, spread: int = 400, keep_unmatched: bool = True
) -> DataFrame:
    """Add business name and city with a salted join, using up to ``spread`` tasks per hot key."""
    return enrich.with_name_and_city(
        *load_reviews_and_businesses(spark, data_dir),
        keep_unmatched=keep_unmatched,
        strategy="salted",
        spread=spread,
    )


def blank_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviews to businesses and flag null or blank user IDs."""
    return enrich.flag_blank_user_ids(*load_reviews_and_businesses(spark, data_dir))


def reconciled_reviews(
    spark: SparkSession, data_dir: str, kind: str = "outer"
) -> DataFrame:
    """Return matched reviews, orphan reviews and unreviewed businesses in one table."""
    return enrich.reconcile_reviews(*load_reviews_and_businesses(spark, data_dir), kind)


def widened_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all reviews, enriched with business and reviewer data where available."""
    enriched = enrich.join_businesses_and_reviewers(
        *load_reviews_and_businesses(spark, data_dir),
        load_table(spark, data_dir, "reviewers"),
    )
    return write_table(enriched, new_temp_path(spark, "widened-reviews"))


def city_average(
    spark: SparkSession, data_dir: str, city: str = "Las Vegas"
) -> DataFrame:
    """Compute the average review rating for a city."""
    return reports.compute_city_average(
        *load_reviews_and_businesses(spark, data_dir), city
    )


def category_lengths(
    spark: SparkSession, data_dir: str, keep_in: str = "memory"
) -> DataFrame:
    """Count reviews by the length of the business category string."""
    return reports.count_by_category_length(
        *load_reviews_and_businesses(spark, data_dir), keep_in
    )


def listed_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average review rating per business, including inactive businesses."""
    return reports.compute_business_averages(
        *load_reviews_and_businesses(spark, data_dir)
    )


def rating_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between computed ratings and those in the businesses table."""
    return reports.find_rating_mismatches(*load_reviews_and_businesses(spark, data_dir))


def period_average(
    spark: SparkSession,
    data_dir: str,
    first: str = "2023-01-01",
    last: str = "2023-12-31 23:59:59",
) -> DataFrame:
    """Compute the review count and average rating for a date range."""
    reviews = load_table(spark, data_dir, "reviews")
    return reports.compute_period_average(reviews, "date", "stars", first, last)


def star_counts(spark: SparkSession, data_dir: str, column: str = "stars") -> DataFrame:
    """Return value counts for a review column, most frequent first."""
    return value_counts(load_table(spark, data_dir, "reviews"), column)


def aggregates_by_user(
    spark: SparkSession, data_dir: str, aggregates: Sequence[str] = tuple(AGGREGATES)
) -> DataFrame:
    """Compute the requested aggregates of review ratings for each user."""
    return aggregate_by(
        load_table(spark, data_dir, "reviews"), "user_id", "stars", aggregates
    )


def reviewer_preview(
    spark: SparkSession,
    data_dir: str,
    condition: str = "review_count > 30",
    count: int = 10,
) -> DataFrame:
    """Return the first ``count`` reviewers matching a SQL condition, with the total match count."""
    reviewers = load_table(spark, data_dir, "reviewers")
    return filtered_preview(
        reviewers, condition, ["user_id", "name", "review_count"], count
    )


def cleaned_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses with NaN replaced by null and missing review counts filled with 0."""
    return clean_missing(load_table(spark, data_dir, "businesses"), {"review_count": 0})
