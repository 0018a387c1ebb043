"""Column expressions for name quoting, blank checks and row hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    expr,
    get,
    lit,
    shiftrightunsigned,
    split,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from farelake.functions.sql_text import NamedExpressions, quoted


def named(name: str) -> Column:
    """Return the top-level column with exactly this name, escaping special characters."""
    return expr(quoted(name))


def as_columns(expressions: NamedExpressions) -> list[Column]:
    """Convert named SQL expressions to aliased columns."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def is_blank(text: Column) -> Column:
    """Return true for null, empty or space-only strings. The result is never null."""
    return text.isNull() | (trim(text) == "")


def numeric_fields(schema: StructType) -> list[StructField]:
    """Return the schema's numeric fields."""
    return [field for field in schema if isinstance(field.dataType, NumericType)]


def prevent_recomputation(column: Column) -> Column:
    """Wrap an expensive expression so Spark does not re-evaluate it in each downstream filter.

    The optimizer only inlines deterministic expressions, and the partition id is nondeterministic.
    """
    return when(expr("spark_partition_id() >= 0"), column)


def row_hash(column_names: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit row hash that treats null as equal to null and NaN as equal to NaN.

    Spark's hash skips nulls, so a null flag per column distinguishes (null, 1) from (1, null).
    """
    hash_inputs = ", ".join(
        f"{column}, isnull({column})" for column in map(quoted, column_names)
    )
    return expr(f"xxhash64({seed:d}L, {hash_inputs})")


def row_distribution_hash(schema: StructType) -> Column:
    """Return a hash that distributes rows evenly and is stable across task retries.

    ``rand()`` depends on row order, which changes when lost shuffle output is recomputed, so rows
    could be dropped or duplicated. This hash depends only on the row's content and input partition
    id. Including the partition id also spreads out identical rows that span many partitions.
    """
    columns = [
        quoted(field.name)
        for field in schema
        if isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
    ]
    return expr(f"xxhash64({', '.join(['spark_partition_id()', *columns])})")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom value in the open interval (0, 1) that depends only on the columns."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array, sent to the JVM as one string to avoid a call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements below ``value`` by binary search over a non-empty ascending sequence."""
    sorted_array = long_array(sorted_values)

    def advance(index: Column, step: Column) -> Column:
        return index + when(
            get(sorted_array, index + step - 1) < value, step
        ).otherwise(0)

    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
