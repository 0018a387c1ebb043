"""Map codes to labels using a lookup table or a user-defined function."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, when

TextTransform = Callable[[str | None], str | None]


def map_codes(
    code: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Map codes to labels. Null or unmapped codes become ``default`` if set, or pass through."""
    fallback = code if default is None else lit(default)
    return coalesce(
        *(when(code == key, label) for key, label in mapping.items()), fallback
    )


def register_text_udf(
    spark: SparkSession, name: str, transform: TextTransform
) -> Callable[..., Column]:
    """Register a string transform as the SQL UDF ``name`` and return it for use on columns.

    Values are transferred in Arrow batches, and ``transform`` runs once per distinct value in each
    batch. Nulls are passed to it as ``None``.
    """

    @arrow_udf("string")
    def apply_transform(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode(null_encoding="encode")
        results = [transform(value) for value in encoded.dictionary.to_pylist()]
        return pa.array(results, pa.string()).take(encoded.indices)

    return spark.udf.register(name, apply_transform)
