"""User-defined data quality constraints, evaluated together and reported individually."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    forall,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from farelake.functions.columns import named
from farelake.functions.sql_text import nan_to_null
from farelake.operators.aggregates import count_rows

logger = logging.getLogger(__name__)

# Relative standard deviation of approximate distinct counts.
APPROX_DISTINCT_RSD = 0.025

CHECK_RESULT_SCHEMA = """
    constraint_name string, column_name string, value double, constraint_status string,
    check_status string
"""


@dataclass(frozen=True)
class Constraint:
    """A named constraint on one column, measured as the fraction of rows that satisfy it."""

    name: str
    column: str
    measure: Callable[[DataFrame], Column]


def compliance_ratio(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows matching ``condition``; null for empty input."""
    return try_divide(count_if(condition), count("*"))


def satisfies(name: str, column: str, condition: Column) -> Constraint:
    """Require ``condition`` to hold for every row where ``column`` is not null."""
    return Constraint(
        name, column, lambda _: compliance_ratio(named(column).isNull() | condition)
    )


def contained_in(column: str, allowed_values: Iterable[Any]) -> Constraint:
    """Require every non-null value to be in ``allowed_values``."""
    return satisfies("contained_in", column, named(column).isin(*allowed_values))


def non_negative(column: str) -> Constraint:
    """Require every non-null value to be a non-negative number or numeric string."""
    return satisfies("non_negative", column, named(column).try_cast("double") >= 0)


def complete(column: str) -> Constraint:
    """Require the column to contain no nulls."""
    return Constraint(
        "complete", column, lambda _: compliance_ratio(named(column).isNotNull())
    )


def unique(column: str) -> Constraint:
    """Require non-null values to be unique.

    This is the only constraint that needs a shuffle, and it shuffles only the checked column.
    """

    def uniqueness_ratio(df: DataFrame) -> Column:
        counts = count_rows(df.filter(named(column).isNotNull()), column, alias="_rows")
        return counts.agg(
            try_divide(count_if(col("_rows") == 1), F.sum("_rows"))
        ).scalar()

    return Constraint("unique", column, uniqueness_ratio)


def run_checks(
    df: DataFrame, constraints: Sequence[Constraint], level: str = "Error"
) -> DataFrame:
    """Evaluate all constraints in one pass and return each one's compliance ratio and status.

    ``check_status`` is ``Success`` if all constraints pass, otherwise ``level``. A constraint that
    cannot be resolved against the schema fails with a null value and does not stop the others.
    """
    if not constraints:
        raise ValueError("declare at least one constraint")
    results = [
        struct(
            lit(constraint.name).alias("constraint_name"),
            lit(constraint.column).alias("column_name"),
            _resolve_constraint_metric(df, constraint).alias("value"),
        )
        for constraint in constraints
    ]
    all_passed = forall("results", lambda result: result["value"] == 1)
    return (
        df.agg(array(*results).alias("results"))
        .select(
            inline("results"),
            when(all_passed, "Success").otherwise(level).alias("overall"),
        )
        .select(
            "constraint_name",
            "column_name",
            "value",
            when(col("value") == 1, "Success")
            .otherwise("Failure")
            .alias("constraint_status"),
            col("overall").alias("check_status"),
        )
    )


def _resolve_constraint_metric(df: DataFrame, constraint: Constraint) -> Column:
    try:
        metric = constraint.measure(df).cast("double")
        df.agg(metric)
    except AnalysisException as error:
        logger.error(
            "cannot check %s on %s: %s", constraint.name, constraint.column, error
        )
        return lit(None).cast("double")
    return metric


def analyze(df: DataFrame, key_col: str, measure_col: str) -> DataFrame:
    """Return one row: size, key completeness, approximate distinct keys and the measure's mean."""
    return df.agg(
        count("*").alias("size"),
        compliance_ratio(named(key_col).isNotNull()).alias("completeness"),
        approx_count_distinct(named(key_col), APPROX_DISTINCT_RSD).alias(
            "approx_distinct"
        ),
        avg(expr(nan_to_null(df.schema[measure_col]))).alias(f"mean_{measure_col}"),
    )
