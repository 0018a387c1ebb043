"""Data quality reports for the tables in a data directory."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.operators.aggregates import top_values
from farelake.operators.reshape import stack_tables
from farelake.quality import (
    analyzers,
    checks,
    distributions,
    profile,
    rules,
    suggestions,
)
from farelake.quality.analyzers import Metric
from farelake.quality.correlations import compute_correlations
from farelake.quality.enforcement import audit_enforced_load
from farelake.quality.report import build_profile_report
from farelake.quality.rules import REVIEW_TABLE_RULES
from farelake.runs import map_concurrently
from farelake.sources import schemas
from farelake.sources.formats import write_table
from farelake.sources.tables import load_raw_table, get_table_path
from farelake.sources.workspace import new_temp_path

DECLARED_SCHEMAS = {
    "businesses": schemas.BUSINESSES,
    "reviews": schemas.REVIEWS,
    "reviewers": schemas.REVIEWERS,
}

DESCRIPTIVE_BUSINESS_COLUMNS = ("name", "city", "state", "postal_code", "category")

# Per table: the row count, plus standard metrics for one dimension and one measure column.
DEFAULT_METRICS = {
    table: [
        Metric("Size"),
        *(Metric(name, dimension) for name in ("Completeness", "ApproxCountDistinct")),
        *(
            Metric(name, measure)
            for name in ("Completeness", "Mean", "Minimum", "Maximum")
        ),
        Metric("StandardDeviation", measure),
    ]
    for table, dimension, measure in [
        ("businesses", "business_id", "stars"),
        ("reviews", "user_id", "useful"),
        ("reviewers", "name", "average_stars"),
    ]
}

BASELINE_FILTERS = {
    "businesses": "city = 'Las Vegas'",
    "reviewers": "member_since < '2015'",
    "zones": "true",
}


def _for_each_table(
    spark: SparkSession,
    data_dir: str,
    names: Collection[str],
    report: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    def run_report(name: str) -> DataFrame:
        return report(name, load_raw_table(spark, data_dir, name))

    return stack_tables(map_concurrently(spark, names, run_report))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicate keys and invalid ratings in the three review tables."""
    tables = map_concurrently(
        spark, REVIEW_TABLE_RULES, lambda name: load_raw_table(spark, data_dir, name)
    )
    return rules.validate_tables(tables)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business, review and user IDs."""

    def build_report(name: str, df: DataFrame) -> DataFrame:
        key_col = REVIEW_TABLE_RULES[name].key
        return rules.find_duplicate_keys(df, key_col).withColumnRenamed(
            key_col, "key_value"
        )

    return _for_each_table(spark, data_dir, REVIEW_TABLE_RULES, build_report)


def invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and rating of each row with an invalid rating in the three review tables."""

    def build_report(name: str, df: DataFrame) -> DataFrame:
        table_rules = REVIEW_TABLE_RULES[name]
        return rules.find_invalid_ratings(df, table_rules).select(
            col(table_rules.key).alias("key_value"),
            col(table_rules.rating).cast("double").alias("rating"),
        )

    return _for_each_table(spark, data_dir, REVIEW_TABLE_RULES, build_report)


def business_checks(
    spark: SparkSession,
    data_dir: str,
    constraints: Sequence[checks.Constraint] | None = None,
) -> DataFrame:
    """Check the businesses table against ``constraints``, or four defaults if none are given."""
    constraints = constraints or [
        checks.complete("business_id"),
        checks.unique("business_id"),
        checks.contained_in("stars", [half_stars / 2 for half_stars in range(1, 11)]),
        checks.non_negative("review_count"),
    ]
    return checks.run_checks(load_raw_table(spark, data_dir, "businesses"), constraints)


def compute_business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the business count, ID completeness, approximate distinct IDs and mean rating."""
    return checks.analyze(
        load_raw_table(spark, data_dir, "businesses"), "business_id", "stars"
    )


def compute_table_metrics(
    spark: SparkSession,
    data_dir: str,
    metrics: Mapping[str, Sequence[Metric]] = DEFAULT_METRICS,
) -> DataFrame:
    """Compute the requested metrics for each table and return them in long format."""
    return _for_each_table(
        spark, data_dir, metrics, lambda name, df: analyzers.measure(df, metrics[name])
    )


def enforced_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and non-null values in the three review tables with their schemas enforced."""

    def audit_table(name: str) -> DataFrame:
        return audit_enforced_load(
            spark, get_table_path(data_dir, name), DECLARED_SCHEMAS[name]
        )

    return stack_tables(map_concurrently(spark, DECLARED_SCHEMAS, audit_table))


def review_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, missing count and summary statistics of each review column."""
    return profile.describe_columns(load_raw_table(spark, data_dir, "reviews"))


def business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness, distinct count, uniqueness, mean and range per business column."""
    return profile.profile_columns(load_raw_table(spark, data_dir, "businesses"))


def business_top_values(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most frequent values of each descriptive business column."""
    businesses = load_raw_table(spark, data_dir, "businesses")
    return top_values(businesses, DESCRIPTIVE_BUSINESS_COLUMNS, count)


def table_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns, missing cells and duplicate rows in each review table."""
    return _for_each_table(
        spark, data_dir, REVIEW_TABLE_RULES, lambda _, df: profile.summarize_table(df)
    )


def suggested_constraints(
    spark: SparkSession, data_dir: str, most_allowed_values: int = 10
) -> DataFrame:
    """Suggest constraints that the businesses, reviewers and zones tables currently satisfy."""
    return _for_each_table(
        spark,
        data_dir,
        ("businesses", "reviewers", "zones"),
        lambda _, df: suggestions.suggest_constraints(df, most_allowed_values),
    )


def suggest_and_verify_constraints(
    spark: SparkSession, data_dir: str, baselines: Mapping[str, str] = BASELINE_FILTERS
) -> DataFrame:
    """Infer and save constraints from each table's baseline rows, then verify them on all rows."""

    def build_report(name: str, df: DataFrame) -> DataFrame:
        suggestions_df = suggestions.suggest_constraints(df.filter(baselines[name]))
        suite = write_table(
            suggestions_df, new_temp_path(spark, f"{name}-constraints"), "json"
        )
        return suggestions.verify_suggestions(df, suite)

    return _for_each_table(spark, data_dir, baselines, build_report)


def count_trip_violations_by_month(
    spark: SparkSession, data_dir: str, baseline_end: date = date(2022, 7, 1)
) -> DataFrame:
    """Infer constraints from the baseline trips and count violations in each later pickup month."""
    trips = load_raw_table(spark, data_dir, "trips")
    report = suggestions.count_violations_by_month(
        trips, "pickup_datetime", baseline_end
    )
    return report.withColumnRenamed("month", "pickup_month")


def profile_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full profiling report for the reviewers table."""
    return build_profile_report(load_raw_table(spark, data_dir, "reviewers"))


def compute_reviewer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, quartiles and tail percentiles of each numeric reviewer column."""
    return distributions.compute_quantiles(load_raw_table(spark, data_dir, "reviewers"))


def reviewer_histograms(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram of each numeric reviewer column."""
    return distributions.compute_histograms(
        load_raw_table(spark, data_dir, "reviewers"), bins
    )


def reviewer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the numeric reviewer columns."""
    return compute_correlations(load_raw_table(spark, data_dir, "reviewers"))


def reviewer_column_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data size in bytes of each reviewer column."""
    return profile.compute_column_sizes(load_raw_table(spark, data_dir, "reviewers"))
