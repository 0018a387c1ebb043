"""Strict JSON parsing that runs entirely in the JVM, for both batch and streaming.

``from_json`` is too permissive in two ways. It ignores trailing content after the first value, so
the payload is wrapped in an array that ends with a random sentinel. It also coerces any value to
a string for string fields, so ambiguous values are checked with a second parse.
"""

import json
import uuid
from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    octet_length,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from farelake.functions.columns import prevent_recomputation, named
from farelake.functions.sql_text import string_literal, quoted, struct_of

# Disable non-standard JSON and lift the limits on string length, number length and nesting depth.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

JSON_NUMBER_PATTERN = r"^-?\d++(?:[.eE][\deE+-]++)?\z"
QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
BRACE_AFTER_QUOTE_PATTERN = r'"(?:\{|\\u007[bB])'

# Spark parses to any depth, but cannot return a value nested deeper than this as a string.
MAX_COPY_DEPTH = 1000

_SENTINEL = f"_{uuid.uuid4().hex[:16]}"


def with_json_object(
    df: DataFrame,
    source_col: str,
    schema: StructType,
    alias: str,
    ids: Collection[str] = (),
) -> DataFrame:
    """Parse a string or binary column into a struct, or null unless it is one complete object.

    Missing or mistyped fields become null without affecting other fields. Top-level string fields
    listed in ``ids`` also accept numbers, which are kept as strings.
    """
    json_expr = f"string({quoted(source_col)})"

    def quote_path(*path: str) -> str:
        return ".".join(map(quoted, path))

    def build_ambiguity_check(path: tuple[str, ...]) -> str:
        value = quote_path(alias, *path)
        condition = f"ascii({value}) IN (ascii('['), ascii('{{')) OR {value} IN ('true', 'false')"
        if len(path) > 1 or path[0] not in ids:
            condition += f" OR {value} < 'A' AND {value} RLIKE {string_literal(JSON_NUMBER_PATTERN)}"
        return f"({condition})"

    def build_validated_expr(path: tuple[str, ...], data_type: DataType) -> str:
        value = quote_path(alias, *path)
        if isinstance(data_type, StructType):
            fields = {
                f.name: build_validated_expr((*path, f.name), f.dataType)
                for f in data_type
            }
            return f"if(isnull({value}), NULL, {struct_of(fields)})"
        if not isinstance(data_type, StringType):
            return value
        prefixed_value = quote_path("_marked", *(f"_{name}" for name in path))
        is_coerced = f"isnotnull(_marked) AND NOT startswith({prefixed_value}, '_')"
        return f"if({is_coerced} AND {build_ambiguity_check(path)}, NULL, {value})"

    # For the second parse, prefix every JSON string (including field names) with an underscore.
    is_ambiguous = expr(
        " OR ".join(map(build_ambiguity_check, _iter_string_field_paths(schema)))
        or "false"
    )
    prefixed_json = when(
        is_ambiguous,
        regexp_replace(expr(json_expr), f'"({QUOTED_CONTENT_PATTERN})"', '"_$1"'),
    )
    return (
        _with_json_value(df, json_expr, schema, alias)
        .withColumn(
            "_marked",
            prevent_recomputation(
                from_json(
                    prefixed_json, _prefix_field_names(schema), STRICT_JSON_OPTIONS
                )
            ),
        )
        .withColumn(alias, expr(build_validated_expr((), schema)))
        .drop("_marked")
    )


def _iter_string_field_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *path) for path in _iter_string_field_paths(field.dataType)
            )
        elif isinstance(field.dataType, StringType):
            yield (field.name,)


def _prefix_field_names(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [StructField(f"_{f.name}", _prefix_field_names(f.dataType)) for f in data_type]
    )


def with_json_records(df: DataFrame, source_col: str, alias: str) -> DataFrame:
    """Extract the objects in a top-level array, or a single object, as an array of JSON strings.

    The result is null for any other content in ``source_col``, such as empty or truncated JSON.
    """
    # Once parsed, a string element that starts with a brace is indistinguishable from an object.
    # If the payload may contain one, parse a copy with those braces masked to identify the objects.
    payload = named(source_col)
    masked_json = when(
        payload.rlike(BRACE_AFTER_QUOTE_PATTERN),
        regexp_replace(payload, BRACE_AFTER_QUOTE_PATTERN, '"_'),
    )
    masked_df = _with_elements(
        df.withColumn("_copy", masked_json), "_copy", StringType(), "_kinds"
    )
    parsed_df = _with_elements(masked_df, source_col, StringType(), alias)
    objects = F.filter(
        named(alias), lambda text, i: coalesce(get("_kinds", i), text).startswith("{")
    )
    may_exceed_depth = isnull(quoted(alias)) & (octet_length(payload) > MAX_COPY_DEPTH)
    fallback_df = parsed_df.withColumn("_deep", when(may_exceed_depth, payload))
    validated_df = _with_json_value(
        fallback_df, """concat('{"":', _deep, '}')""", StructType(), "_valid"
    )
    records = coalesce(objects, when(isnotnull("_valid"), _split_json_records("_deep")))
    return validated_df.withColumn(alias, records).drop(
        "_copy", "_kinds", "_deep", "_valid"
    )


def _split_json_records(source_col: str) -> Column:
    """Split well-formed JSON into records by bracket depth, or return null on trailing content."""
    token_pattern = string_literal(
        rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^"\[\]{{}}]++)*+[\[\]{{}}]'
    )
    depth_delta = "if(right(piece, 1) IN ('[', '{'), 1, -1)"
    at_record_depth = (
        f"least(at.depth, at.depth + {depth_delta}) = int(NOT {_is_object(source_col)})"
    )
    is_boundary = f"right(piece, 1) IN ('{{', '}}') AND {at_record_depth}"
    return expr(f"""aggregate(
        regexp_extract_all({source_col}, {token_pattern}, 0),
        struct(0 AS depth, 0 AS place, 0 AS ends, cast(array() AS ARRAY<INT>) AS cuts),
        (at, piece) -> struct(
            at.depth + {depth_delta} AS depth,
            at.place + length(piece) AS place,
            if(at.ends = 0 AND at.depth + {depth_delta} = 0, at.place + length(piece), at.ends) AS ends,
            if({is_boundary}, array_append(at.cuts, at.place + length(piece)), at.cuts) AS cuts
        ),
        at -> if(substr({source_col}, at.ends + 1) RLIKE r'\\S', NULL, zip_with(
            filter(at.cuts, (cut, n) -> n % 2 = 0),
            filter(at.cuts, (cut, n) -> n % 2 = 1),
            (first, last) -> substr({source_col}, first, last - first + 1)
        ))
    )""")


def with_typed_records(
    df: DataFrame, source_col: str, schema: StructType, alias: str
) -> DataFrame:
    """Like ``with_json_records``, but return structs. String fields accept any value as JSON text.

    Each payload is parsed once, and reparsed only if it is malformed or has non-object elements.
    """

    def drop_sentinel(record: Column) -> Column:
        return record.dropFields(_SENTINEL) if schema.fields else struct()

    parsed_df = _with_elements(df, source_col, schema, alias)
    fallback_df = parsed_df.withColumn(
        "_unread", when(isnull(quoted(alias)), named(source_col))
    )
    fallback_records = transform(
        "_texts", lambda text: from_json(text, schema, STRICT_JSON_OPTIONS)
    )
    records = coalesce(
        transform(array_compact(quoted(alias)), drop_sentinel), fallback_records
    )
    reparsed_df = with_json_records(fallback_df, "_unread", "_texts")
    return reparsed_df.withColumn(alias, records).drop("_unread", "_texts")


def _is_object(source_col: str) -> str:
    return f"{quoted(source_col)} RLIKE " + string_literal(r"^[ \t\r\n]*\{")


def _as_array(source_col: str) -> str:
    return f"if({_is_object(source_col)}, concat('[', {quoted(source_col)}, ']'), {quoted(source_col)})"


def _with_elements(
    df: DataFrame, source_col: str, element_type: DataType, alias: str
) -> DataFrame:
    """Parse a top-level JSON array, treating a single top-level object as a one-element array."""
    parsed_df = _with_json_value(
        df, _as_array(source_col), ArrayType(element_type), alias
    )
    is_single_value = f"NOT {_is_object(source_col)} OR size({quoted(alias)}) = 1"
    return parsed_df.withColumn(alias, when(expr(is_single_value), named(alias)))


def _build_end_sentinel(data_type: DataType) -> tuple[DataType, object, str]:
    """Return the type extended for the sentinel, the sentinel value and a SQL accessor template."""
    if isinstance(data_type, StructType):
        extended_type = StructType([*data_type, StructField(_SENTINEL, StringType())])
        return extended_type, {_SENTINEL: _SENTINEL}, f"{{}}.{_SENTINEL}"
    if isinstance(data_type, ArrayType):
        extended_type, sentinel, accessor = _build_end_sentinel(data_type.elementType)
        return ArrayType(extended_type), [sentinel], accessor.format("get({}, 0)")
    return data_type, _SENTINEL, "{}"


def _with_json_value(
    df: DataFrame, json_expr: str, data_type: DataType, alias: str
) -> DataFrame:
    """Parse SQL expression ``json_expr`` as ``data_type``, or null unless it is one complete value.

    The outermost structs in the result have an extra field for the sentinel.
    """
    extended_type, sentinel, accessor = _build_end_sentinel(data_type)
    prefix = string_literal(f'{{"{_SENTINEL}":[')
    suffix = string_literal(f",{json.dumps(sentinel)}]}}")
    wrapped_json = expr(f"concat({prefix}, {json_expr}, {suffix})")
    envelope_schema = StructType().add(_SENTINEL, ArrayType(extended_type))
    parsed_df = df.withColumn(
        alias,
        prevent_recomputation(
            from_json(wrapped_json, envelope_schema, STRICT_JSON_OPTIONS)
        ),
    )
    values = f"{quoted(alias)}.{_SENTINEL}"
    is_complete = f"{accessor.format(f'get({values}, 1)')} = '{_SENTINEL}'"
    return parsed_df.withColumn(
        alias, expr(f"if({is_complete}, get({values}, 0), NULL)")
    )
