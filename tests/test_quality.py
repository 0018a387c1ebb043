import logging
import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from farelake.operators.inspection import plan_cost
from farelake.quality import (
    analyzers,
    checks,
    distributions,
    profile,
    queries,
    sql,
    suggestions,
)
from farelake.quality.correlations import compute_correlations
from farelake.quality.report import build_profile_report
from farelake.session import session_settings
from farelake.sources.inline import create_empty_table, create_inline_table
from tests.support import (
    INFINITY,
    NAN,
    arrow_rows,
    assert_same_rows,
    query_name,
    collect_sorted_rows,
)

parametrize_review_queries = pytest.mark.parametrize(
    "query, expected",
    [
        (queries.validation_report, sql.VALIDATION_REPORT),
        (queries.duplicate_keys, sql.DUPLICATE_KEYS),
        (queries.invalid_ratings, sql.INVALID_RATINGS),
        (queries.business_checks, sql.BUSINESS_CHECKS),
        (queries.enforced_load, sql.ENFORCED_LOAD),
        (queries.review_description, sql.REVIEW_DESCRIPTION),
        (queries.business_profile, sql.BUSINESS_PROFILE),
        (queries.business_top_values, sql.BUSINESS_TOP_VALUES),
        (queries.table_overviews, sql.TABLE_OVERVIEWS),
        (queries.suggested_constraints, sql.SUGGESTED_CONSTRAINTS),
        (queries.reviewer_histograms, sql.REVIEWER_HISTOGRAMS),
        (queries.reviewer_correlations, sql.REVIEWER_CORRELATIONS),
        (queries.reviewer_column_sizes, sql.REVIEWER_COLUMN_SIZES),
    ],
    ids=query_name,
)


@parametrize_review_queries
def test_query_matches_sql(spark, sample, query, expected):
    sample.check(query(spark, sample.folder), expected)


@parametrize_review_queries
def test_query_matches_sql_on_edge_cases(spark, odd_reviews, query, expected):
    odd_reviews.check(query(spark, odd_reviews.folder), expected)


def test_trip_violations_match_sql(spark, sample):
    violations_df = queries.count_trip_violations_by_month(spark, sample.folder)
    sample.check(violations_df, sql.TRIP_VIOLATIONS_BY_MONTH)


def test_violations_are_counted_only_for_constraints_met_by_baseline(spark):
    june = datetime(2022, 6, 30, 23, 59, 59)
    july = datetime(2022, 7, 1)
    df = create_inline_table(
        spark,
        [
            (june, 1.0, -1, None),
            (july, NAN, -1, None),
            (july, -2.0, 1, 1),
            (None, None, None, 1),
        ],
        "at timestamp_ntz, sound double, negative bigint, unfilled bigint",
    )
    assert collect_sorted_rows(
        suggestions.count_violations_by_month(df, "at", july.date())
    ) == [
        (date(2022, 7, 1), "at", "complete", 2, 0),
        (date(2022, 7, 1), "negative", "complete", 2, 0),
        (date(2022, 7, 1), "sound", "complete", 2, 1),
        (date(2022, 7, 1), "sound", "non_negative", 2, 1),
    ]


def test_rule_violations_and_load_times_are_logged(spark, odd_reviews, caplog):
    with caplog.at_level(logging.INFO, "farelake"):
        queries.validation_report(spark, odd_reviews.folder)
        queries.enforced_load(spark, odd_reviews.folder)
    assert "reviews.review_id breaks rule duplicate_key" in caplog.text
    assert "businesses.stars breaks rule invalid_stars" in caplog.text
    assert caplog.text.count("with the schema") == caplog.text.count("without it") == 3


def test_failed_or_inapplicable_constraint_does_not_block_others(spark):
    passing = [checks.unique("id"), checks.complete("id")]
    assert {
        row[-1]
        for row in collect_sorted_rows(checks.run_checks(spark.range(4), passing))
    } == {"Success"}
    failing = [
        checks.satisfies("even", "id", col("id") % 2 == 0),
        checks.non_negative("absent"),
    ]
    assert collect_sorted_rows(
        checks.run_checks(spark.range(4), passing + failing, level="Warning")
    ) == [
        ("complete", "id", 1.0, "Success", "Warning"),
        ("even", "id", 0.5, "Failure", "Warning"),
        ("non_negative", "absent", None, "Failure", "Warning"),
        ("unique", "id", 1.0, "Success", "Warning"),
    ]


def test_empty_table_has_null_ratios_and_fails_constraints(spark):
    empty_df = create_empty_table(spark, "id string, stars float")
    assert collect_sorted_rows(checks.analyze(empty_df, "id", "stars")) == [
        (0, None, 0, None)
    ]
    results = collect_sorted_rows(
        checks.run_checks(empty_df, [checks.complete("id"), checks.unique("id")])
    )
    assert [result[2:] for result in results] == [(None, "Failure", "Error")] * 2
    assert collect_sorted_rows(profile.profile_columns(empty_df))[0] == (
        "id",
        "string",
        None,
        0,
        True,
        *[None] * 3,
    )
    assert collect_sorted_rows(profile.compute_column_sizes(empty_df)) == [
        ("id", 0, 0.0),
        ("stars", 0, 0.0),
    ]
    assert collect_sorted_rows(profile.summarize_table(empty_df)) == [(0, 2, 0, 0)]
    assert collect_sorted_rows(distributions.compute_quantiles(empty_df, [50])) == [
        ("stars", 50, 0, None)
    ]


def test_business_metrics_are_exact_except_distinct_count(spark, sample):
    exact_metrics = sample.query("""
        SELECT count(*), count(business_id) / count(*), count(DISTINCT business_id),
               avg(stars) FILTER (NOT isnan(stars))
        FROM businesses
    """)
    [(row_count, completeness, distinct_count, mean)] = arrow_rows(exact_metrics)
    assert collect_sorted_rows(
        queries.compute_business_metrics(spark, sample.folder)
    ) == [
        (
            row_count,
            completeness,
            pytest.approx(distinct_count, rel=0.1),
            pytest.approx(mean),
        )
    ]


def test_quantiles_are_within_rank_error_tolerance(spark, sample):
    users = sample.records("reviewers")
    quantiles = collect_sorted_rows(
        queries.compute_reviewer_quantiles(spark, sample.folder)
    )
    assert len(quantiles) == 17 * len(distributions.PERCENTILES)
    for column, percentile, count, value in quantiles:
        values = sorted(
            u[column]
            for u in users
            if u[column] is not None and not math.isnan(u[column])
        )
        ranks = range(bisect_left(values, value) + 1, bisect_right(values, value) + 1)
        assert count == len(values)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 1000 + 1
        )


def test_quantiles_stay_accurate_when_many_sketches_are_merged(spark):
    df = spark.range(1, 200_001, numPartitions=20)
    for _, percentile, _, value in collect_sorted_rows(
        distributions.compute_quantiles(df)
    ):
        assert value == pytest.approx(2_000 * percentile, abs=200)


def test_histograms_skip_non_finite_values(spark):
    rows = [(value, 3) for value in (0.0, 5.0, 10.0, NAN, INFINITY, -INFINITY, None)]
    df = create_inline_table(spark, rows, "spread double, constant int")
    assert collect_sorted_rows(distributions.compute_histograms(df, bins=2)) == [
        ("constant", 0, 3.0, 3.0, 7),
        ("spread", 0, 0.0, 5.0, 1),
        ("spread", 1, 5.0, 10.0, 2),
    ]


def test_correlation_uses_pairwise_complete_rows(spark):
    df = spark.range(90, numPartitions=7).selectExpr(
        "1e12 + id AS a",
        "if(id < 60, -id, NULL) AS b",
        "if(id < 60, 0.1D, double('NaN')) AS c",
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        actual = collect_sorted_rows(compute_correlations(df))
    assert actual == [
        ("a", "b", 60, pytest.approx(-1)),
        ("a", "c", 60, None),
        ("b", "c", 60, None),
    ]


def test_correlation_is_independent_of_partitioning_and_batch_size(spark):
    df = spark.range(1_000, numPartitions=6).selectExpr(
        "id AS a", "id * id % 977 + id AS b"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        [(*_, actual)] = collect_sorted_rows(compute_correlations(df))
    assert actual == pytest.approx(
        statistics.correlation(*zip(*collect_sorted_rows(df))), rel=1e-12
    )


def test_rows_with_nulls_in_different_columns_are_not_duplicates(spark):
    rows = [(1.0, None), (None, 1.0), (NAN, None), (NAN, None), (None, None)]
    df = create_inline_table(spark, rows, "a double, b double")
    assert collect_sorted_rows(profile.summarize_table(df)) == [(5, 2, 8, 1)]


def test_large_integers_stay_distinct_in_profile(spark):
    assert profile.profile_columns(spark.range(2**60, 2**60 + 2)).first().is_unique


def test_nested_column_size_is_sum_of_leaf_sizes(spark):
    nested_df = spark.sql("""
        SELECT array(array('é', NULL), array('ab')) AS a, map('k', 1L) AS m,
               named_struct('x', 1, 'y', CAST(NULL AS double)) AS s
    """)
    sizes_df = profile.compute_column_sizes(nested_df).drop("table_megabytes")
    assert_same_rows(collect_sorted_rows(sizes_df), [("a", 4), ("m", 9), ("s", 4)])


def test_suggestions_skip_value_counts_for_ineligible_columns(spark):
    columns = ["id % 3 AS few", "id % 2000 AS many", "nullif(id, 5) AS gap"]
    df = spark.range(9_000).selectExpr(*columns)
    suggestions_df = suggestions.suggest_constraints(df)
    assert len(suggestions_df.collect()) == 6
    assert plan_cost(suggestions_df).shuffle_rows < 100


def test_stored_suggestion_verification_matches_sql(spark, sample):
    sample.check(
        queries.suggest_and_verify_constraints(spark, sample.folder),
        sql.VERIFIED_SUGGESTIONS,
    )


def test_stored_suggestion_verification_matches_sql_on_edge_cases(spark, odd_reviews):
    verified_df = queries.suggest_and_verify_constraints(spark, odd_reviews.folder)
    odd_reviews.check(verified_df, sql.VERIFIED_SUGGESTIONS)


def test_table_metrics_match_python(spark, sample):
    metric_funcs = {"Mean": statistics.fmean, "Minimum": min, "Maximum": max}
    metric_funcs["StandardDeviation"] = statistics.pstdev
    metrics = collect_sorted_rows(queries.compute_table_metrics(spark, sample.folder))
    assert len(metrics) == 24
    for table, entity, column, name, value, estimate in metrics:
        all_values = [record.get(column) for record in sample.records(table)]
        valid_values = [v for v in all_values if v is not None and v == v]
        assert (entity == "Dataset") == (column == "*") == (name == "Size")
        if name == "ApproxCountDistinct":
            assert value is None and estimate == pytest.approx(
                len(set(valid_values)), rel=0.1
            )
        else:
            count_metrics = {
                "Size": len(all_values),
                "Completeness": len(valid_values) / len(all_values),
            }
            expected = (
                count_metrics[name]
                if name in count_metrics
                else metric_funcs[name](valid_values)
            )
            assert estimate is None and value == pytest.approx(expected)


@pytest.mark.parametrize(
    "metric, named",
    [
        (("Median", "id"), "Median"),
        (("Mean", "text"), "text"),
        (("Completeness", "no"), "'no'"),
    ],
)
def test_unknown_metric_or_invalid_column_is_named_in_error(spark, metric, named):
    with pytest.raises(ValueError, match=named):
        analyzers.measure(
            create_empty_table(spark, "id int, text string"),
            [analyzers.Metric(*metric)],
        )


def test_profile_report_scans_table_four_times(spark):
    task_count = spark.sparkContext.accumulator(0)

    def count_task(batches):
        task_count.add(1)
        return batches

    df = spark.range(50, numPartitions=2).selectExpr("id", "id * id AS square")
    assert (
        collect_sorted_rows(build_profile_report(df.mapInArrow(count_task, df.schema)))
        and task_count.value == 4 * 2
    )


def test_profile_report_detects_semantic_types_and_injected_anomalies(spark):
    df = spark.range(400).selectExpr(
        "concat('u', id) AS user",
        "concat('É', translate(id, '0123456789', 'aeioulmnrs')) AS surname",
        "if(id = 0, 'soon', string(date_add('2020-01-01', int(id % 50)))) AS joined",
        "concat('m', id % 90, '@mail.example') AS mail",
        "elt(int(id % 3) + 1, 'red', 'green', ' blue') AS team",
        "id % 100 AS visits",
        "id % 100 * 1.5D AS spend",
        "CASE id WHEN 0 THEN 900 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE 0 END AS fans",
        "1 AS version",
    )
    findings = collect_sorted_rows(build_profile_report(df, interactions=1))

    def get_section(name):
        return [finding[1:] for finding in findings if finding[0] == name]

    assert {
        column: semantic_type for column, semantic_type, *_ in get_section("meaning")
    } == {
        "user": "identifier",
        "surname": "name",
        "joined": "date_time_text",
        "mail": "email_text",
        "team": "category",
        "visits": "count",
        "spend": "measure",
        "fans": "count",
        "version": "constant",
    }
    assert {alert[:2] for alert in get_section("alert")} == {
        ("joined", "malformed_date_time"),
        ("team", "padded_values"),
        ("spend", "high_correlation"),
        ("version", "constant"),
        *(
            ("fans", name)
            for name in ("missing_values", "mostly_zero", "rare_negatives", "skewed")
        ),
    }
    assert get_section("interaction") == [
        ("spend", "visits", 100.0, f"quarter {quarter} with quarter {quarter}")
        for quarter in range(1, 5)
    ]
    assert ("team", "max_length", 5.0, None) in get_section("text")
    assert ("fans", "1", 397.0, "0") in get_section("top_value")


def test_reviewer_profile_covers_every_column(spark, odd_reviews):
    findings = collect_sorted_rows(queries.profile_reviewers(spark, odd_reviews.folder))
    users = odd_reviews.records("reviewers")
    assert {column for section, column, *_ in findings if section == "meaning"} == set(
        users[0]
    )
    assert ("overview", None, "row_count", len(users), None) in findings
