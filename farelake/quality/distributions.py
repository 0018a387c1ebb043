"""Quantiles and histograms of numeric columns. NaN is treated as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, isnotnull, lit, posexplode
from pyspark.sql.types import StructField

from farelake.functions.columns import numeric_fields
from farelake.functions.sql_text import (
    NamedExpressions,
    array_of,
    finite_or_null,
    string_literal,
    nan_to_null,
    quoted,
    array_of_structs,
)
from farelake.operators.aggregates import count_rows, aggregate_per_column
from farelake.sources.inline import create_empty_table

PERCENTILES = (5, 25, 50, 75, 95)

# The maximum rank error of a quantile is the value count divided by this accuracy.
QUANTILE_ACCURACY = 10_000

QUANTILE_SCHEMA = "column_name string, percent int, value_count bigint, value double"
HISTOGRAM_SCHEMA = "column_name string, bin int, lower_edge double, upper_edge double, row_count bigint"


def approx_quantiles_sql(value_expr: str, percentiles: Sequence[int]) -> str:
    """Build a SQL aggregate that returns an array of the requested approximate percentiles."""
    fractions = array_of(f"{percentile} / 100" for percentile in percentiles)
    return f"percentile_approx({value_expr}, {fractions}, {QUANTILE_ACCURACY})"


def compute_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles using one mergeable sketch per numeric column.

    Results are actual column values and are not interpolated.
    """
    fields = numeric_fields(df.schema)
    if not fields:
        return create_empty_table(df.sparkSession, QUANTILE_SCHEMA)

    def build_agg_exprs(field: StructField) -> NamedExpressions:
        value_expr = f"double({nan_to_null(field)})"
        return {
            "value_count": f"count({value_expr})",
            "values": approx_quantiles_sql(value_expr, percentiles),
        }

    exploded_percentiles = posexplode(lit(list(percentiles))).alias("place", "percent")
    return (
        aggregate_per_column(df, build_agg_exprs, fields)
        .select("*", exploded_percentiles)
        .select(
            "column_name",
            "percent",
            "value_count",
            get("values", "place").alias("value"),
        )
    )


def compute_histograms(df: DataFrame, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of each numeric column's finite values, omitting empty bins.

    A first pass finds the min and max, which the counting pass then uses as literals.
    """
    fields = numeric_fields(df.schema)
    if not fields:
        return create_empty_table(df.sparkSession, HISTOGRAM_SCHEMA)
    value_exprs = [finite_or_null(quoted(field.name)) for field in fields]
    column_bounds = df.selectExpr(
        *(f"array(min({x}), max({x}))" for x in value_exprs)
    ).first()
    bin_structs = array_of_structs(
        bin_exprs(field.name, *bounds, bins)
        for field, bounds in zip(fields, column_bounds)
    )
    binned_df = df.selectExpr(f"inline({bin_structs})").filter(isnotnull("bin"))
    edges = [f"{edge} AS {name}" for name, edge in bin_edge_exprs(bins).items()]
    return count_rows(binned_df, *binned_df.columns).selectExpr(
        "column_name", "bin", *edges, "row_count"
    )


def bin_exprs(
    column: str, low: float | None, high: float | None, bins: int
) -> NamedExpressions:
    """Build expressions that assign each row a ``bin`` between ``low`` and ``high``.

    The bounds are the column's min and max. The bin is null for null or non-finite values.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    value_expr = finite_or_null(quoted(column))
    bounds = {"low": f"{low or 0}D", "high": f"{high or 0}D"}
    index_template = (
        "floor(({number} - {low}) * {bins} / ({high} - {low}))" if low != high else "0"
    )
    bin_index = f"least({index_template.format(number=value_expr, bins=bins, **bounds)}, {bins - 1})"
    return {
        "column_name": string_literal(column),
        "bin": f"int(nvl2({value_expr}, {bin_index}, NULL))",
        **bounds,
    }


def bin_edge_exprs(bins: int) -> NamedExpressions:
    """Build expressions for the lower and upper edges of a bin assigned by ``bin_exprs``."""
    edge_indices = {"lower_edge": "bin", "upper_edge": "(bin + 1)"}
    return {
        name: f"low + {index} * (high - low) / {bins}"
        for name, index in edge_indices.items()
    }


def bucket_index_sql(column: str, boundaries: Sequence[float]) -> str:
    """Build SQL for the 1-based bucket index of a finite value, given ascending ``boundaries``.

    A value equal to a boundary falls in the lower bucket.
    """
    return " + ".join(
        [
            "1",
            *(
                f"int({finite_or_null(quoted(column))} > {boundary}D)"
                for boundary in boundaries
            ),
        ]
    )
