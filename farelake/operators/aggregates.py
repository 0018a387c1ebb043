"""Grouped aggregations, value counts and single-pass multi-column summaries."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc, expr, inline
from pyspark.sql.types import StructField

from farelake.functions.columns import named
from farelake.functions.sql_text import (
    NamedExpressions,
    string_literal,
    quoted,
    array_of_structs,
)
from farelake.operators.ordering import top_n_per_group, with_position

AGGREGATES = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max, "avg": avg}


def aggregate_by(
    df: DataFrame,
    group_col: str,
    value_col: str,
    aggregates: Sequence[str] = tuple(AGGREGATES),
) -> DataFrame:
    """Aggregate one column per group, naming each result ``<value_col>_<aggregate>``."""
    for name in aggregates:
        if name not in AGGREGATES:
            raise ValueError(
                f"unknown aggregate {name!r}; choose from {', '.join(AGGREGATES)}"
            )
    agg_exprs = [
        AGGREGATES[name](named(value_col)).alias(f"{value_col}_{name}")
        for name in aggregates
    ]
    return df.groupBy(named(group_col)).agg(*agg_exprs)


def count_rows(df: DataFrame, *group_cols: str, alias: str = "row_count") -> DataFrame:
    """Count rows per group, or in total if no grouping columns are given."""
    return df.groupBy(*map(named, group_cols)).agg(F.count("*").alias(alias))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each value's count and position, ranked by descending count and then by value."""
    order_by = [desc("row_count"), named(column).asc_nulls_last()]
    ranked_df = with_position(count_rows(df, column), order_by)
    return ranked_df.select(named(column), "row_count", "position")


def aggregate_rows(
    df: DataFrame, row_exprs: Iterable[NamedExpressions], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute multiple rows of aggregates in a single pass, optionally per group."""
    summary_df = df.groupBy(*group_cols).agg(
        expr(array_of_structs(row_exprs)).alias("_rows")
    )
    return summary_df.select(*group_cols, inline("_rows"))


def aggregate_per_column(
    df: DataFrame,
    build_aggs: Callable[[StructField], NamedExpressions],
    fields: Iterable[StructField] | None = None,
) -> DataFrame:
    """Compute one row of aggregates for each of ``fields`` (default: all) in a single pass."""
    fields = df.schema if fields is None else fields
    return aggregate_rows(
        df, ({"column_name": string_literal(f.name), **build_aggs(f)} for f in fields)
    )


def top_values(
    df: DataFrame, columns: Sequence[str], count: int, *, count_nulls: bool = False
) -> DataFrame:
    """Return each column's most frequent values as strings, with their share of all rows.

    Ties are broken by ascending string value, nulls last. All columns are counted in one pass.
    """
    value_exprs = (
        {"column_name": string_literal(name), "value": f"string({quoted(name)})"}
        for name in columns
    )
    unpivoted_df = df.selectExpr(f"inline({array_of_structs(value_exprs)})")
    if not count_nulls:
        unpivoted_df = unpivoted_df.filter(col("value").isNotNull())
    order_by = [desc("row_count"), asc_nulls_last("value")]
    counts_df = count_rows(unpivoted_df, "column_name", "value")
    share = col("row_count") / count_rows(df).scalar()
    return top_n_per_group(counts_df, ["column_name"], order_by, count).select(
        "column_name", "position", "value", "row_count", share.alias("share")
    )
