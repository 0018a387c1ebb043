"""Aggregate reports on reviews and businesses.

Reports over review-business pairs avoid a row-level join by pre-aggregating both sides by
business ID and multiplying the counts.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, length, lit, try_divide

from farelake.operators.aggregates import count_rows
from farelake.operators.compare import table_difference
from farelake.operators.layout import kept
from farelake.plans.reviews.ratings import compute_average_ratings
from farelake.sources.workspace import materialize

logger = logging.getLogger(__name__)


def aggregate_joined_reviews(
    reviews: DataFrame, businesses: DataFrame, group_column: str
) -> DataFrame:
    """Compute pair count, rated pair count and total stars per business ID and ``group_column``."""
    business_counts = count_rows(
        businesses, "business_id", group_column, alias="listings"
    )
    aggs = {"pairs": count("*"), "rated_pairs": count("stars"), "stars": F.sum("stars")}
    review_stats = reviews.groupBy("business_id").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    totals = [(col(name) * col("listings")).alias(name) for name in aggs]
    return business_counts.join(review_stats, "business_id").select(
        "business_id", group_column, *totals
    )


def compute_city_average(
    reviews: DataFrame, businesses: DataFrame, city: str
) -> DataFrame:
    """Compute the average review rating for a city. The result is empty if it has no reviews."""
    totals = aggregate_joined_reviews(
        reviews, businesses.filter(col("city") == city), "city"
    )
    return totals.groupBy("city").agg(
        F.sum("pairs").alias("pair_count"),
        try_divide(F.sum("stars"), F.sum("rated_pairs")).alias("avg_stars"),
    )


def count_by_category_length(
    reviews: DataFrame, businesses: DataFrame, storage: str
) -> DataFrame:
    """Count review-business pairs overall and by category length, reusing one persisted join."""
    with_length = businesses.withColumn("category_length", length("category"))
    with kept(
        aggregate_joined_reviews(reviews, with_length, "category_length"), storage
    ) as persisted:
        total_pairs = persisted.agg(F.sum("pairs")).first()[0] or 0
        logger.info("%d pairs of review and business, kept in %s", total_pairs, storage)
        counts_by_length = persisted.groupBy("category_length").agg(
            F.sum("pairs").alias("pair_count")
        )
        result = counts_by_length.withColumn(
            "total_pairs", lit(total_pairs).cast("bigint")
        )
        return materialize(result, "category-lengths")


def compute_business_averages(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute the average review rating for each business in ``businesses`` that has reviews."""
    business_ids = businesses.select("business_id").distinct()
    return compute_average_ratings(reviews, "average_stars").join(
        business_ids, "business_id"
    )


def find_rating_mismatches(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return mismatches between average review ratings and the ratings in ``businesses``.

    Averages are rounded to the nearest half star, with ties rounded up.
    """
    half_stars = floor(col("avg_rating") * 2 + 0.5)
    actual = compute_average_ratings(reviews).select(
        "business_id", (half_stars / 2).alias("stars")
    )
    expected = businesses.select("business_id", col("stars").cast("double"))
    return table_difference(actual, expected)


def compute_period_average(
    df: DataFrame, time_column: str, measure: str, start: str, end: str
) -> DataFrame:
    """Compute the row count and average of ``measure`` between ``start`` and ``end``.

    Both bounds are inclusive, and times are compared as strings.
    """
    filtered = df.filter(col(time_column).between(start, end))
    return filtered.agg(
        count("*").alias("row_count"), avg(measure).alias(f"avg_{measure}")
    )
