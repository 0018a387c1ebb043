"""File inventory and schema discovery for the landing folder."""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from farelake.functions.csv_text import split_csv_records
from farelake.operators.json_text import QUOTED_CONTENT_PATTERN, with_json_records
from farelake.operators.layout import ensure_parallelism
from farelake.session import pickle_module_by_value
from farelake.sources.landing import (
    SOURCE_COLUMNS,
    filter_files_by_glob,
    with_source_columns,
)
from farelake.sources.workspace import materialize

pickle_module_by_value(__name__)

# Strips the values from a record to leave its shape: field names, empty strings, decimal point or
# exponent markers, and any unmatched text.
JSON_VALUE_PATTERN = rf'("{QUOTED_CONTENT_PATTERN}")\s*+(:)|("){QUOTED_CONTENT_PATTERN}(")|-?\d++(?:([.eE])[\deE+-]*+)?|\s++'

# Matches a field name with the first character after it, or any other token that affects nesting.
SHAPE_TOKEN_PATTERN = re.compile(
    rf'("{QUOTED_CONTENT_PATTERN}"):(?=(.))|""|([\[\]{{}}])'
)

# Maps the first character after a field name in a record shape to its data type.
VALUE_TYPES = {
    **dict.fromkeys(",}", "bigint"),
    **dict.fromkeys(".eE", "double"),
    **dict.fromkeys("tf", "boolean"),
    "{": "struct",
    "[": "array",
    '"': "string",
    "n": None,
}

# Arrays are not traversed, so their elements are kept as strings.
LEAF_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "array": ArrayType(StringType()),
    "string": StringType(),
}

# Objects are expanded into columns up to these limits. The rest are kept as JSON strings.
MAX_COLUMNS = 2_000
MAX_DEPTH = 20


def file_inventory(files_df: DataFrame, pattern: str = "**") -> DataFrame:
    """Return each matching file's source, size and record count (null for malformed JSON)."""
    body = col("body")
    file_format = col("file_format")
    source_files_df = with_source_columns(
        ensure_parallelism(filter_files_by_glob(files_df, pattern))
    )
    json_body = when(file_format == "json", body)
    parsed_df = with_json_records(
        source_files_df.withColumn("json", json_body), "json", "records"
    )
    csv_row_count = greatest(array_size(split_csv_records(body)) - 1, lit(0))
    record_count = when(file_format == "csv", csv_row_count).otherwise(
        array_size("records")
    )
    return parsed_df.select(
        "path",
        *SOURCE_COLUMNS,
        octet_length(body).cast("bigint").alias("size_bytes"),
        record_count.cast("bigint").alias("record_count"),
    )


def discover_fields(files_df: DataFrame) -> DataFrame:
    """Return every field path in each JSON source, with its inferred type and non-null count.

    A mix of integers and other numbers widens to ``double``; any other mix becomes ``string``.
    """
    dotted_fields = transform(
        "fields", lambda field: field.withField("path", array_join(field["path"], "."))
    )
    shapes_df = _count_record_shapes(files_df).withColumn(
        "fields", array_distinct(dotted_fields)
    )
    return _infer_field_types(shapes_df).withColumnRenamed("path", "field_path")


def infer_schema(files_df: DataFrame, max_columns: int = MAX_COLUMNS) -> DataType:
    """Infer a schema that fits every record of a single JSON source, with fields sorted by name.

    Objects are expanded top-down, narrowest first, up to ``max_columns``. An object with
    high-cardinality dynamic keys therefore stays a string, even if it is the root record.
    """
    fields_df = _infer_field_types(_count_record_shapes(files_df)).filter(
        size("path") <= MAX_DEPTH
    )
    parent_path = F.slice("path", 1, size("path") - 1)
    fields_df = materialize(fields_df.withColumn("parent", parent_path), "fields")
    child_counts_df = fields_df.groupBy(col("parent").alias("ancestor")).count()
    ancestor_paths = transform("path", lambda _, depth: F.slice("path", 1, depth))
    selected_fields = (
        fields_df.withColumn("ancestor", explode(ancestor_paths))
        .join(child_counts_df, "ancestor")
        .groupBy(*fields_df.columns)
        .agg(
            F.max("count").alias("widest"),
            max_by("count", size("ancestor")).alias("width"),
        )
        .orderBy("widest", size("path"), "path")
        .take(max_columns)
    )
    if len({(field.store, field.object_name) for field in selected_fields}) > 1:
        raise ValueError("the files belong to several sources")
    counts_by_parent = Counter(tuple(field.parent) for field in selected_fields)
    complete_struct_fields = [
        field
        for field in selected_fields
        if counts_by_parent[tuple(field.parent)] == field.width
    ]
    structs_by_path = {
        tuple(field.parent): StructType() for field in complete_struct_fields
    }
    for field in complete_struct_fields:
        nested_type = structs_by_path.get(tuple(field.path), StringType())
        structs_by_path[tuple(field.parent)].add(
            field.path[-1], LEAF_TYPES.get(field.data_type, nested_type)
        )
    return structs_by_path.get((), StringType() if selected_fields else StructType())


def _count_record_shapes(files_df: DataFrame) -> DataFrame:
    """Return each source's distinct record shapes, with their ``fields`` and ``records`` count.

    Records are stripped of their values and counted in the JVM. No built-in function traverses
    arbitrarily nested objects, so a Python UDF is used, but only once per shape.
    """
    json_files_df = with_source_columns(files_df).filter(col("file_format") == "json")
    bodies_df = ensure_parallelism(json_files_df.select("store", "object_name", "body"))
    records_df = with_json_records(bodies_df, "body", "texts").withColumn(
        "text", explode("texts")
    )
    shape = regexp_replace("text", JSON_VALUE_PATTERN, "$1$2$3$4$5").alias("layout")
    shapes_df = records_df.groupBy("store", "object_name", shape).agg(
        count("*").alias("records")
    )

    @arrow_udf("array<struct<path: array<string>, data_type: string>>")
    def extract_fields(shapes: pa.Array) -> pa.Array:
        field_type = pa.struct(
            {"path": pa.list_(pa.string()), "data_type": pa.string()}
        )
        return pa.array(
            [list(set(_fields(text))) for text in shapes.to_pylist()],
            pa.list_(field_type),
        )

    return shapes_df.withColumn("fields", extract_fields.asNondeterministic()("layout"))


def _fields(shape: str) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """Yield the path and type of each field that is not inside an array."""
    # Stack of enclosing object paths; None marks an array or anything nested inside one.
    stack, path = [], ()
    for name, type_char, bracket in SHAPE_TOKEN_PATTERN.findall(shape):
        if name and stack[-1] is not None:
            path = (*stack[-1], json.loads(name).encode(errors="replace").decode())
            yield path, VALUE_TYPES[type_char]
        elif bracket in ("{", "["):
            stack.append(None if bracket == "[" or None in stack[-1:] else path)
        elif bracket:
            stack.pop()


def _infer_field_types(shapes_df: DataFrame) -> DataFrame:
    observed_types = sort_array(collect_set("data_type"))
    data_type = (
        when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    non_null_count = when(isnotnull("data_type"), col("records")).otherwise(0)
    fields_df = shapes_df.select("store", "object_name", "records", inline("fields"))
    return fields_df.groupBy("store", "object_name", "path").agg(
        data_type.alias("data_type"), F.sum(non_null_count).alias("value_count")
    )
