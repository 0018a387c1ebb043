"""Suggest data quality constraints from existing data and track violations in later months."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    size,
    sort_array,
    trunc,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from farelake.functions.columns import named, numeric_fields
from farelake.functions.sql_text import (
    NamedExpressions,
    string_literal,
    is_missing,
    nan_to_null,
    quoted,
)
from farelake.functions.times import timestamp_ntz_literal
from farelake.operators.aggregates import aggregate_rows, aggregate_per_column
from farelake.operators.reshape import clean_missing
from farelake.quality import checks
from farelake.quality.frequencies import compute_value_frequencies
from farelake.sources.inline import create_empty_table, create_inline_table

CATEGORICAL_TYPES = (StringType, IntegralType)

SUGGESTION_SCHEMA = (
    "column_name string, constraint_name string, allowed_values array<string>"
)

CONSTRAINT_FACTORIES = {
    "complete": checks.complete,
    "unique": checks.unique,
    "non_negative": checks.non_negative,
}

# Prune a column only if its approximate distinct count misses the threshold by this factor,
# which is at least ten standard errors.
APPROX_DISTINCT_MARGIN = 2


def suggest_constraints(df: DataFrame, max_allowed_values: int = 10) -> DataFrame:
    """Return one row per column and satisfied constraint, skipping columns with no values.

    ``contained_in`` is suggested for low-cardinality string and integer columns and includes the
    allowed values.

    A single aggregation evaluates ``complete`` and ``non_negative``. Exact value frequencies are
    then computed only for columns that the approximate distinct counts cannot rule out.
    """

    def build_metrics(field: StructField) -> NamedExpressions:
        numeric_expr = (
            nan_to_null(field) if isinstance(field.dataType, NumericType) else "NULL"
        )
        return {
            "filled": f"count({nan_to_null(field)})",
            "estimate": f"approx_count_distinct({nan_to_null(field)})",
            "complete": f"count({nan_to_null(field)}) = count(*)",
            "non_negative": f"min({numeric_expr}) >= 0",
            "listable": str(isinstance(field.dataType, CATEGORICAL_TYPES)),
        }

    profiles = [
        profile
        for profile in aggregate_per_column(df, build_metrics).collect()
        if profile.filled
    ]
    constraint_names = ("complete", "non_negative")
    satisfied_rows = [
        (p.column_name, name, None)
        for p in profiles
        for name in constraint_names
        if p[name]
    ]
    base_suggestions_df = create_inline_table(
        df.sparkSession, satisfied_rows, SUGGESTION_SCHEMA
    )
    max_approx_distinct = APPROX_DISTINCT_MARGIN * max_allowed_values
    categorical_candidates = [
        p.column_name
        for p in profiles
        if p.listable and p.estimate <= max_approx_distinct
    ]
    unique_candidates = [
        p.column_name
        for p in profiles
        if p.complete and APPROX_DISTINCT_MARGIN * p.estimate >= p.filled
    ]
    if not categorical_candidates + unique_candidates:
        return base_suggestions_df

    candidates_df = df.select(
        *map(named, sorted({*categorical_candidates, *unique_candidates}))
    )
    column_name = col("column_name")
    values = col("values")
    sorted_values = sort_array(
        collect_list(when(column_name.isin(categorical_candidates), col("value")))
    )
    frequencies_by_column = compute_value_frequencies(candidates_df).groupBy(
        "column_name"
    )
    stats_df = frequencies_by_column.agg(
        F.max("row_count").alias("most_repeats"), sorted_values.alias("values")
    )
    conditions = {
        "unique": column_name.isin(unique_candidates) & (col("most_repeats") == 1),
        "contained_in": size(values).between(1, max_allowed_values),
    }
    satisfied_names = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    frequency_suggestions_df = stats_df.select(
        "column_name", explode(satisfied_names).alias("name"), values
    )
    allowed_values = when(col("name") == "contained_in", values)
    return base_suggestions_df.union(
        frequency_suggestions_df.withColumn("values", allowed_values)
    )


def as_constraints(suggestions_df: DataFrame) -> list[checks.Constraint]:
    """Convert ``suggest_constraints`` output to constraints for ``checks.run_checks``.

    Collects at most four rows per column to the driver.
    """

    def build_constraint(
        column: str, name: str, allowed_values: list[str] | None
    ) -> checks.Constraint:
        if name == "contained_in":
            return checks.satisfies(
                name, column, named(column).cast("string").isin(allowed_values)
            )
        return CONSTRAINT_FACTORIES[name](column)

    rows = suggestions_df.select(
        "column_name", "constraint_name", "allowed_values"
    ).collect()
    return [build_constraint(*row) for row in rows]


def verify_suggestions(df: DataFrame, suggestions_df: DataFrame) -> DataFrame:
    """Check stored ``suggest_constraints`` rows against ``df`` and return each with its result.

    NaN is treated as missing, as it was when the constraints were suggested.
    """
    if constraints := as_constraints(suggestions_df):
        results_df = checks.run_checks(clean_missing(df), constraints)
    else:
        results_df = create_empty_table(df.sparkSession, checks.CHECK_RESULT_SCHEMA)
    return suggestions_df.join(results_df, ["column_name", "constraint_name"])


def count_violations_by_month(
    df: DataFrame, time_column: str, baseline_end: date
) -> DataFrame:
    """Infer constraints from rows before ``baseline_end`` and count later violations by month.

    The candidate constraints are ``complete`` and ``non_negative``. The baseline is aggregated as
    an extra month, so inference and validation share a single scan. Rows with a null timestamp
    are ignored.
    """

    def build_metrics(
        field: StructField, name: str, violation_predicate: str
    ) -> NamedExpressions:
        return {
            "column_name": string_literal(field.name),
            "constraint_name": string_literal(name),
            "row_count": "count(*)",
            "violations": f"count_if({violation_predicate})",
            "value_count": f"count({nan_to_null(field)})",
        }

    candidate_metrics = [
        build_metrics(field, "complete", is_missing(field)) for field in df.schema
    ]
    for field in numeric_fields(df.schema):
        candidate_metrics.append(
            build_metrics(field, "non_negative", f"{quoted(field.name)} < 0")
        )
    timestamp = named(time_column)
    month = when(
        timestamp >= timestamp_ntz_literal(baseline_end),
        trunc(timestamp.cast("date"), "month"),
    )
    with_month_df = df.filter(timestamp.isNotNull()).withColumn("_month", month)

    passes_baseline = (
        isnull("_month") & (col("violations") == 0) & (col("value_count") > 0)
    )
    is_adopted = bool_or(passes_baseline).over(
        Window.partitionBy("column_name", "constraint_name")
    )
    return (
        aggregate_rows(with_month_df, candidate_metrics, ["_month"])
        .withColumn("adopted", is_adopted)
        .filter(col("adopted") & isnotnull("_month"))
        .drop("adopted", "value_count")
        .withColumnRenamed("_month", "month")
    )
