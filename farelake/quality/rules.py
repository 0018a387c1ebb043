"""Validation rules for the review tables: no missing values, duplicate keys or invalid ratings."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelake.functions.sql_text import (
    NamedExpressions,
    string_literal,
    is_missing,
    quoted,
)
from farelake.operators.aggregates import aggregate_rows, count_rows
from farelake.operators.reshape import stack_tables
from farelake.sources.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RatingScale:
    """An inclusive range of valid ratings, optionally restricted to multiples of ``step``."""

    lowest: float
    highest: float
    step: float | None = None

    def rejects(self, column: str) -> str:
        """Build a SQL predicate matching invalid ratings, including NaN; null for a null rating."""
        rating = quoted(column)
        out_of_range = (
            f"isnan({rating}) OR {rating} NOT BETWEEN {self.lowest} AND {self.highest}"
        )
        return (
            out_of_range
            if self.step is None
            else f"{out_of_range} OR {rating} % {self.step} != 0"
        )


@dataclass(frozen=True)
class TableRules:
    """The key column, rating column and rating scale used to validate a table."""

    key: str
    rating: str
    scale: RatingScale


REVIEW_TABLE_RULES = {
    "businesses": TableRules("business_id", "stars", RatingScale(0.5, 5, step=0.5)),
    "reviews": TableRules("review_id", "stars", RatingScale(1, 5)),
    "reviewers": TableRules("user_id", "average_stars", RatingScale(0, 5)),
}


def find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, treating null as a regular key value."""
    return count_rows(df, *key_cols, alias="occurrences").filter(col("occurrences") > 1)


def find_invalid_ratings(df: DataFrame, rules: TableRules) -> DataFrame:
    """Return the rows whose rating is invalid for the table's rating scale."""
    return df.filter(rules.scale.rejects(rules.rating))


def count_violations(df: DataFrame, rules: TableRules) -> DataFrame:
    """Count violations per rule and column, using one full scan and one scan of the key column."""

    def build_violation_exprs(
        rule: str, column: str, condition: str
    ) -> NamedExpressions:
        return {
            "rule": string_literal(rule),
            "column_name": string_literal(column),
            "violations": f"count_if({condition})",
        }

    row_checks = [
        build_violation_exprs("missing", field.name, is_missing(field))
        for field in df.schema
    ]
    row_checks.append(
        build_violation_exprs(
            "invalid_stars", rules.rating, rules.scale.rejects(rules.rating)
        )
    )
    key_checks = [build_violation_exprs("duplicate_key", rules.key, "true")]
    duplicates_df = find_duplicate_keys(df, rules.key)
    return aggregate_rows(df, row_checks).union(
        aggregate_rows(duplicates_df, key_checks)
    )


def validate_tables(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, TableRules] = REVIEW_TABLE_RULES,
) -> DataFrame:
    """Materialize a combined validation report and warn about duplicate keys and invalid ratings."""
    counts = {name: count_violations(df, rules[name]) for name, df in tables.items()}
    report = materialize(stack_tables(counts), "validation")
    for row in report.filter("rule != 'missing' AND violations > 0").collect():
        logger.warning(
            "%s.%s breaks rule %s %d times",
            row.table_name,
            row.column_name,
            row.rule,
            row.violations,
        )
    return report
