import json
import logging
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from farelake.plans.reviews import queries, ratings, reports, sql
from farelake.session import session_settings
from farelake.sources import schemas
from tests.support import FailingLake, query_name, collect_sorted_rows, make_table

parametrize_queries = pytest.mark.parametrize(
    "query, expected",
    [
        (queries.business_ratings, sql.BUSINESS_RATINGS),
        (queries.reviews_with_business, sql.REVIEWS_WITH_BUSINESS),
        (queries.reviews_with_business_by_sort_merge, sql.REVIEWS_WITH_BUSINESS),
        (queries.reviews_with_business_by_shuffle_hash, sql.REVIEWS_WITH_BUSINESS),
        (queries.reviews_of_date, sql.REVIEWS_FOR_DATE),
        (queries.salted_reviews_with_city, sql.REVIEWS_WITH_CITY),
        (queries.blank_authors, sql.BLANK_USER_IDS),
        (queries.reconciled_reviews, sql.RECONCILED_REVIEWS),
        (queries.widened_reviews, sql.ENRICHED_REVIEWS),
        (queries.city_average, sql.CITY_AVERAGE),
        (queries.category_lengths, sql.CATEGORY_LENGTHS),
        (queries.listed_averages, sql.BUSINESS_AVERAGES),
        (queries.rating_differences, sql.RATING_MISMATCHES),
        (queries.period_average, sql.PERIOD_AVERAGE),
        (queries.star_counts, sql.STAR_COUNTS),
        (queries.aggregates_by_user, sql.AGGREGATES_BY_USER),
        (queries.reviewer_preview, sql.REVIEWER_PREVIEW),
        (queries.cleaned_businesses, sql.CLEANED_BUSINESSES),
    ],
    ids=query_name,
)


@pytest.fixture
def config(spark, odd_reviews):
    return replace(
        queries.build_ratings_config(spark, odd_reviews.folder), retry_wait_seconds=0
    )


@parametrize_queries
def test_query_matches_sql(spark, sample, query, expected):
    sample.check(query(spark, sample.folder), expected)


@parametrize_queries
def test_query_matches_sql_on_edge_cases_without_auto_broadcast(
    spark, odd_reviews, query, expected
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        odd_reviews.check(query(spark, odd_reviews.folder), expected)


def test_join_strategy_and_review_count_for_date_are_logged(spark, odd_reviews, caplog):
    with caplog.at_level(logging.INFO, "farelake"):
        queries.reviews_with_business(spark, odd_reviews.folder)
        queries.reviews_of_date(spark, odd_reviews.folder, "")
    undated_count = sum(
        review["date"] == "" for review in odd_reviews.records("reviews")
    )
    assert (
        "with a broadcast join" in caplog.text
        and f"{undated_count} reviews are dated" in caplog.text
    )


def test_averages_round_half_up_to_nearest_half_star(spark):
    reviews_df = make_table(
        spark,
        schemas.REVIEWS,
        *({"business_id": "a", "stars": stars} for stars in (3, 3, 3, 4)),
    )
    businesses_df = make_table(
        spark, schemas.BUSINESSES, {"business_id": "a", "stars": 3.5}
    )
    assert reports.find_rating_mismatches(reviews_df, businesses_df).isEmpty()


def test_category_lengths_match_sql_when_persisted_to_disk(spark, odd_reviews):
    lengths_df = queries.category_lengths(spark, odd_reviews.folder, keep_in="disk")
    odd_reviews.check(lengths_df, sql.CATEGORY_LENGTHS)


def test_build_ratings_is_idempotent(spark, odd_reviews, config):
    ratings.build_ratings(spark, config)
    odd_reviews.check(ratings.build_ratings(spark, config), sql.BUSINESS_RATINGS)


def test_build_ratings_logs_and_reraises_errors(spark, config, caplog):
    with pytest.raises(AnalysisException):
        ratings.build_ratings(
            spark, replace(config, reviews_path=f"{config.output_path}/nothing")
        )
    assert "build-ratings failed" in caplog.text


def test_refresh_lake_retries_up_to_three_times(spark, config):
    def refresh(failures):
        lake = FailingLake(config.output_path, failures=Counter(business=failures))
        return collect_sorted_rows(
            ratings.count_businesses(ratings.refresh_lake(spark, config, lake))
        )

    assert refresh(failures=0) == refresh(failures=3)
    with pytest.raises(OSError):
        refresh(failures=4)


def test_unknown_config_key_is_named_in_error(tmp_path):
    path = tmp_path / "ratings.json"
    path.write_text(
        json.dumps({"businesses_path": "b", "review_path": "r", "output_path": "o"})
    )
    with pytest.raises(ValueError, match="review_path"):
        ratings.RatingsConfig.from_file(str(path))
