"""Enrich reviews with business and reviewer data. Duplicate join keys fan out rows, as in SQL."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from farelake.functions.columns import is_blank
from farelake.operators.inspection import join_strategies
from farelake.operators.joins import join_lookups, join_tables

logger = logging.getLogger(__name__)

BUSINESS_ID = "business_id"


def join_businesses(
    reviews: DataFrame, businesses: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Join reviews to their full business records and log the join strategy Spark planned."""
    joined = join_tables(
        reviews.withColumnRenamed("stars", "review_stars"),
        businesses.withColumnRenamed("stars", "business_stars"),
        BUSINESS_ID,
        strategy=strategy,
    )
    planned_strategy = next(iter(join_strategies(joined)), "no")
    logger.info(
        "strategy %r joins reviews to businesses with a %s join",
        strategy,
        planned_strategy,
    )
    return joined


def with_name_and_city(
    reviews: DataFrame,
    businesses: DataFrame,
    *,
    keep_unmatched: bool,
    strategy: str = "auto",
    spread: int | None = None,
) -> DataFrame:
    """Return each review's IDs and date with the business name and city."""
    review_columns = ("review_id", "user_id", BUSINESS_ID, "date")
    joined = join_tables(
        reviews.select(*review_columns),
        businesses.select(BUSINESS_ID, "name", "city"),
        BUSINESS_ID,
        kind="left" if keep_unmatched else "inner",
        strategy=strategy,
        spread=spread,
    )
    return joined.select(*review_columns, "name", "city")


def get_reviews_for_date(
    reviews: DataFrame, businesses: DataFrame, date_text: str
) -> DataFrame:
    """Filter reviews by exact date string, log the count, and add the business name and city."""
    filtered = reviews.filter(col("date") == date_text)
    logger.info("%d reviews are dated %s", filtered.count(), date_text)
    return with_name_and_city(filtered, businesses, keep_unmatched=False).drop(
        BUSINESS_ID
    )


def flag_blank_user_ids(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join reviews to businesses and flag null or blank user IDs in ``user_id_empty``."""
    flagged_reviews = reviews.select(
        BUSINESS_ID,
        "review_id",
        "user_id",
        col("stars").alias("review_stars"),
        is_blank(col("user_id")).alias("user_id_empty"),
    )
    business_lookup = businesses.select(
        BUSINESS_ID,
        col("name").alias("business_name"),
        col("stars").alias("business_stars"),
        "review_count",
    )
    return join_tables(flagged_reviews, business_lookup, BUSINESS_ID)


def reconcile_reviews(
    reviews: DataFrame, businesses: DataFrame, join_type: str = "outer"
) -> DataFrame:
    """Join reviews to businesses and label each row as matched, review-only or business-only.

    ``join_type`` determines which unmatched rows are included.
    """
    review_side = reviews.select(
        "review_id",
        col(BUSINESS_ID).alias("review_business_id"),
        col("stars").alias("review_stars"),
        lit(True).alias("has_review"),
    )
    business_side = businesses.select(
        BUSINESS_ID, "name", lit(True).alias("has_business")
    )
    match_status = (
        when(isnull("has_business"), "review_only")
        .when(isnull("has_review"), "business_only")
        .otherwise("both")
    )
    joined = join_tables(
        review_side, business_side, "review_business_id", BUSINESS_ID, kind=join_type
    )
    return joined.select(match_status.alias("side"), "*").drop(
        "has_review", "has_business"
    )


def join_businesses_and_reviewers(
    reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """Add business name and city and reviewer name and fan count, keeping unmatched reviews."""
    facts = reviews.select("review_id", BUSINESS_ID, "user_id", "stars")
    lookups = [
        (
            businesses.select(BUSINESS_ID, col("name").alias("business_name"), "city"),
            BUSINESS_ID,
        ),
        (
            reviewers.select("user_id", col("name").alias("reviewer_name"), "fans"),
            "user_id",
        ),
    ]
    enriched = join_lookups(facts, lookups)
    return enriched.select(
        *facts.columns, "business_name", "city", "reviewer_name", "fans"
    )
