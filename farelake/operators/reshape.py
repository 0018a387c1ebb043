"""DataFrame reshaping utilities: union, flatten, rename columns and fill nulls."""

import re
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from functools import reduce
from itertools import chain, count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, pmod
from pyspark.sql.types import StructType

from farelake.functions.columns import row_hash
from farelake.functions.sql_text import nan_to_null, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def stack_tables(
    dfs_by_name: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames by name, prepending a column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs_by_name.items()
    )


def flatten(df: DataFrame) -> DataFrame:
    """Recursively flatten struct columns, joining nested field names with underscores.

    Duplicate names (case-insensitive) get a numeric suffix.
    """
    df = df.toDF(*_deduplicate_names(df.columns))
    if not any(isinstance(field.dataType, StructType) for field in df.schema):
        return df
    select_exprs, names = [], []
    for field in df.schema:
        if isinstance(field.dataType, StructType):
            select_exprs.append(f"{quoted(field.name)}.*")
            names += [
                f"{field.name}_{child_name}" for child_name in field.dataType.names
            ]
        else:
            select_exprs.append(quoted(field.name))
            names.append(field.name)
    return flatten(df.selectExpr(*select_exprs).toDF(*names))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replace spaces with underscores and remove parentheses.

    Duplicate names get a numeric suffix.
    """
    names = [
        re.sub("[()]", "", name.strip().lower().replace(" ", "_"))
        for name in df.columns
    ]
    return df.toDF(*_deduplicate_names(names))


def clean_missing(
    df: DataFrame, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Replace NaN with null in all columns, then fill nulls in the columns in ``defaults``."""
    defaults = defaults or {}
    if unknown_cols := sorted(set(defaults) - set(df.columns)):
        raise ValueError(f"defaults for unknown columns: {', '.join(unknown_cols)}")
    cleaned_cols = []
    for field in df.schema:
        value = expr(nan_to_null(field))
        if field.name in defaults:
            value = coalesce(value, lit(defaults[field.name]).cast(field.dataType))
        cleaned_cols.append(value.alias(field.name))
    return df.select(*cleaned_cols)


def with_load_time(
    df: DataFrame, loaded_at: datetime, output_col: str = "loaded_at"
) -> DataFrame:
    """Add a load timestamp audit column. The caller supplies it so that reruns are reproducible."""
    if loaded_at.tzinfo is None:
        raise ValueError("the load time needs a time zone")
    return df.withColumn(output_col, lit(loaded_at.isoformat()).cast("timestamp"))


def with_random_key(
    df: DataFrame, output_col: str, max_key: int, seed: int = 0
) -> DataFrame:
    """Add a synthetic key from 1 to ``max_key`` for joining unrelated tables in load tests.

    The key is a seeded hash of the row, so it is stable across reruns and retries.
    """
    return df.withColumn(output_col, pmod(row_hash(df.columns, seed), lit(max_key)) + 1)


def _deduplicate_names(names: Iterable[str]) -> Iterator[str]:
    seen = set()
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen.add(unique_name.lower())
        yield unique_name
