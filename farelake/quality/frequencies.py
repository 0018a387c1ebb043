"""Unpivot a DataFrame to long format and compute value frequencies per column."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType, StructField

from farelake.functions.sql_text import (
    FLOATING_TYPES,
    NamedExpressions,
    string_literal,
    nan_to_null,
    array_of_structs,
)
from farelake.operators.aggregates import count_rows


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with ``column_name`` and type-specific value columns.

    ``number`` holds any numeric value as a double, ``whole`` holds integers exactly, and ``text``
    holds types that are neither integral nor floating-point. All three are null for missing values.
    """

    def build_cell_exprs(field: StructField) -> NamedExpressions:
        def value_or_null(type_matches: bool) -> str:
            return nan_to_null(field) if type_matches else "NULL"

        data_type = field.dataType
        return {
            "column_name": string_literal(field.name),
            "text": f"string({value_or_null(not isinstance(data_type, (IntegralType, *FLOATING_TYPES)))})",
            "whole": f"bigint({value_or_null(isinstance(data_type, IntegralType))})",
            "number": f"double({value_or_null(isinstance(data_type, NumericType))})",
        }

    return df.selectExpr(
        f"inline({array_of_structs(map(build_cell_exprs, df.schema))})"
    )


def compute_value_frequencies(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` per column and distinct ``value`` (a string, plus ``number`` if numeric).

    A column's missing values are grouped into one row with a null ``value``. Partial aggregation
    runs before the single shuffle, so a heavily skewed value costs only one row per task.
    """
    counts = count_rows(unpivot_columns(df), "column_name", "text", "whole", "number")
    value_expr = "coalesce(text, string(whole), string(number)) AS value"
    return counts.selectExpr("column_name", value_expr, "number", "row_count")
