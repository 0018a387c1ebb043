"""SQL string builders for expressions that jobs apply to every column of a table.

Spark parses a whole select list in one call, whereas each step of building a ``Column`` is a
separate call. Using SQL strings saves seconds in a report on a wide table.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# SQL expressions keyed by output column name.
NamedExpressions = Mapping[str, str]

FLOATING_TYPES = (FloatType, DoubleType)

# Bytes per value of the fixed-width types.
VALUE_WIDTHS = {
    NullType: 0,
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    LongType: 8,
    DoubleType: 8,
    TimestampType: 8,
    TimestampNTZType: 8,
    DecimalType: 16,
}


def quoted(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def struct_of(figures: NamedExpressions) -> str:
    """Return SQL for a struct with one field per named expression."""
    fields = ", ".join(
        f"{string_literal(name)}, {expr}" for name, expr in figures.items()
    )
    return f"named_struct({fields})"


def array_of(items: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(items)})"


def array_of_structs(rows: Iterable[NamedExpressions]) -> str:
    """Return SQL for an array with one struct per row, which ``inline`` can expand into rows."""
    return array_of(map(struct_of, rows))


def nan_to_null(field: StructField) -> str:
    """Return SQL that replaces NaN in a column with null, so that both count as missing."""
    column = quoted(field.name)
    return (
        f"nanvl({column}, NULL)"
        if isinstance(field.dataType, FLOATING_TYPES)
        else column
    )


def is_missing(field: StructField) -> str:
    """Return a SQL predicate that matches null, and NaN in floating-point columns only."""
    return f"isnull({nan_to_null(field)})"


def finite_or_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to double, replacing NaN and infinities with null."""
    return f"if(abs(double({expr})) < double('infinity'), double({expr}), NULL)"


def value_bytes(value: str, data_type: DataType) -> str:
    """Return SQL for a value's uncompressed size in bytes, excluding overhead; 0 for null."""
    if isinstance(data_type, (StringType, BinaryType)):
        size = f"octet_length({value})"
    elif isinstance(data_type, StructType):
        field_sizes = [
            value_bytes(f"{value}.{quoted(f.name)}", f.dataType) for f in data_type
        ]
        size = " + ".join(field_sizes) or "0"
    elif isinstance(data_type, ArrayType):
        item_size = value_bytes("item", data_type.elementType)
        size = f"aggregate({value}, 0L, (total, item) -> total + {item_size})"
    elif isinstance(data_type, MapType):
        keys_size = value_bytes(f"map_keys({value})", ArrayType(data_type.keyType))
        values_size = value_bytes(
            f"map_values({value})", ArrayType(data_type.valueType)
        )
        size = f"{keys_size} + {values_size}"
    elif type(data_type) in VALUE_WIDTHS:
        size = VALUE_WIDTHS[type(data_type)]
    else:
        raise TypeError(f"cannot size values of type {data_type.simpleString()}")
    return f"if(isnull({value}), 0L, {size})"
