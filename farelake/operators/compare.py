"""Compare DataFrames as multisets of rows: order is ignored, null equals null and NaN equals NaN."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from farelake.functions.columns import named, row_hash


def table_difference(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with the ``side`` that has more and its ``surplus`` count.

    Both directions are computed in one shuffle, with duplicate rows combined map-side first.
    """
    if dict(actual.dtypes) != dict(expected.dtypes):
        raise ValueError(
            f"columns differ: actual {actual.dtypes}, expected {expected.dtypes}"
        )
    columns = [named(name) for name in actual.columns]
    count_diff = col("_balance")
    return (
        actual.withColumn("_sign", lit(1))
        .unionByName(expected.withColumn("_sign", lit(-1)))
        .groupBy(*columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter(count_diff != 0)
        .select(
            *columns,
            when(count_diff > 0, "actual").otherwise("expected").alias("side"),
            F.abs(count_diff).alias("surplus"),
        )
    )


def assert_tables_equal(
    actual: DataFrame, expected: DataFrame, max_rows: int = 20
) -> None:
    """Raise ``AssertionError`` if the DataFrames differ, listing up to ``max_rows`` mismatches."""
    if mismatches := table_difference(actual, expected).take(max_rows):
        raise AssertionError("tables differ:\n" + "\n".join(map(str, mismatches)))


def checksum(df: DataFrame) -> Column:
    """Build an aggregate of two independent 64-bit hash sums to compare data without a shuffle."""
    hashes = (row_hash(df.columns, seed).cast("decimal(28, 0)") for seed in (1, 2))
    return array(*map(F.sum, hashes))
