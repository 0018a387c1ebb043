"""Table and column profiles, each computed in a single scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, zeroifnull
from pyspark.sql.types import AtomicType, NumericType, StructField

from farelake.functions.columns import as_columns, row_hash
from farelake.functions.sql_text import (
    NamedExpressions,
    string_literal,
    is_missing,
    nan_to_null,
    quoted,
    array_of_structs,
    value_bytes,
)
from farelake.operators.aggregates import aggregate_per_column
from farelake.quality.frequencies import compute_value_frequencies
from farelake.sources.inline import create_inline_table

BYTES_PER_MEGABYTE = 1024 * 1024


def get_column_types(df: DataFrame) -> DataFrame:
    """Return the schema as a DataFrame of ``column_name`` and ``data_type``."""
    return create_inline_table(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, value and missing counts, mean, stddev and range; no shuffle."""

    def build_agg_exprs(field: StructField) -> NamedExpressions:
        value_expr = nan_to_null(field)
        numeric_expr = value_expr if isinstance(field.dataType, NumericType) else "NULL"
        orderable_expr = (
            value_expr if isinstance(field.dataType, AtomicType) else "NULL"
        )
        return {
            "data_type": string_literal(field.dataType.simpleString()),
            "value_count": f"count({value_expr})",
            "missing_count": f"count(*) - count({value_expr})",
            "mean": f"avg(double({numeric_expr}))",
            "stddev": f"stddev_samp(double({numeric_expr}))",
            "min_value": f"string(min({orderable_expr}))",
            "max_value": f"string(max({orderable_expr}))",
        }

    return aggregate_per_column(df, build_agg_exprs)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the completeness, distinct count, uniqueness, mean and range of each column.

    The uniqueness check needs exact value frequencies, so the other metrics are derived from
    them too. As a result, ``approx_distinct`` is exact.
    """
    non_null_count = "nvl2(value, row_count, 0)"
    agg_exprs = {
        "completeness": f"sum({non_null_count}) / sum(row_count)",
        "approx_distinct": "count(value)",
        "is_unique": f"max({non_null_count}) <= 1",
        "mean": f"try_divide(sum(number * row_count), sum({non_null_count}))",
        "minimum": "min(number)",
        "maximum": "max(number)",
    }
    stats_df = (
        compute_value_frequencies(df).groupBy("column_name").agg(*as_columns(agg_exprs))
    )
    profile_df = get_column_types(df).join(broadcast(stats_df), "column_name", "left")
    return profile_df.fillna({"approx_distinct": 0, "is_unique": True})


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row with the counts of rows, columns, missing cells and duplicate rows.

    Shuffles 128-bit fingerprints instead of full rows. For a trillion distinct rows, the
    probability of any hash collision is about 1e-15.
    """
    missing_per_row = expr(
        " + ".join(f"int({is_missing(field)})" for field in df.schema)
    )
    fingerprint = [row_hash(df.columns, seed).alias(f"hash_{seed}") for seed in (1, 2)]
    distinct_df = df.groupBy(*fingerprint).agg(
        count("*").alias("copies"), F.sum(missing_per_row).alias("missing")
    )
    return distinct_df.agg(
        zeroifnull(F.sum("copies")).alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        zeroifnull(F.sum("missing")).alias("missing_cells"),
        (zeroifnull(F.sum("copies")) - count("*")).alias("duplicate_rows"),
    )


def compute_column_sizes(df: DataFrame) -> DataFrame:
    """Compute each column's data size in bytes and the total in megabytes, excluding overhead."""
    sizes_expr = array_of_structs(
        {
            "column_name": string_literal(field.name),
            "data_bytes": f"zeroifnull(sum({value_bytes(quoted(field.name), field.dataType)}))",
        }
        for field in df.schema
    )
    total_bytes_expr = "aggregate(sizes.data_bytes, 0L, (total, size) -> total + size)"
    return df.selectExpr(f"{sizes_expr} AS sizes").selectExpr(
        "inline(sizes)", f"{total_bytes_expr} / {BYTES_PER_MEGABYTE} AS table_megabytes"
    )
