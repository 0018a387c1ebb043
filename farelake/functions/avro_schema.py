"""From the JSON text of an Avro schema to column types."""

import json
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from farelake.session import pickle_module_by_value

pickle_module_by_value(__name__)

PRIMITIVE_TYPES = {
    "null": pa.null(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
}


class UnsupportedAvroTypeError(ValueError):
    """A schema uses a type that has no column type here."""


class AvroType(NamedTuple):
    """A resolved Avro type: its kind, its column type, and its parts or enum symbols."""

    kind: str
    column_type: pa.DataType
    parts: tuple = ()


def avro_to_struct(schema_text: str) -> StructType:
    """The columns of an Avro record schema.

    Supported are primitives, enums, arrays, nested and reused records, and unions. A union of
    null and one type is that type; a wider one is a struct of ``member0``, ``member1`` and so on.
    """
    return from_arrow_type(parse_record_type(schema_text).column_type)


def parse_record_type(schema_text: str) -> AvroType:
    """A message's schema with every name replaced by the type it stands for."""
    resolved = _resolve_type(json.loads(schema_text), {}, "")
    if resolved.kind != "record":
        raise UnsupportedAvroTypeError(
            f"a message must be a record, not {resolved.kind!r}"
        )
    return resolved


def _resolve_type(
    schema: Any, defined: dict[str, AvroType], namespace: str
) -> AvroType:
    if isinstance(schema, list):
        branches = tuple(_resolve_type(branch, defined, namespace) for branch in schema)
        types = [branch.column_type for branch in branches if branch.kind != "null"]
        members = pa.struct(
            [(f"member{place}", kind) for place, kind in enumerate(types)]
        )
        return AvroType("union", types[0] if len(types) == 1 else members, branches)
    kind = schema["type"] if isinstance(schema, dict) else schema
    if kind in PRIMITIVE_TYPES:
        return AvroType(kind, PRIMITIVE_TYPES[kind])
    if kind == "array":
        items = _resolve_type(schema["items"], defined, namespace)
        return AvroType(kind, pa.list_(items.column_type), (items,))
    if kind in ("record", "enum"):
        return _register_named_type(schema, defined, namespace)
    if reused := defined.get(kind if "." in kind else f"{namespace}.{kind}"):
        return reused
    raise UnsupportedAvroTypeError(f"unsupported Avro type {kind!r}")


def _register_named_type(
    schema: dict, defined: dict[str, AvroType], namespace: str
) -> AvroType:
    """Resolve a record or enum and note it under its full name, by which it can be reused."""
    prefix, _, name = schema["name"].rpartition(".")
    namespace = prefix or schema.get("namespace", namespace)
    if schema["type"] == "enum":
        resolved = AvroType("enum", pa.string(), tuple(schema["symbols"]))
    else:
        fields = {
            f["name"]: _resolve_type(f["type"], defined, namespace)
            for f in schema["fields"]
        }
        columns = pa.struct(
            [(field, part.column_type) for field, part in fields.items()]
        )
        resolved = AvroType("record", columns, tuple(fields.values()))
    defined[f"{namespace}.{name}"] = resolved
    return resolved
