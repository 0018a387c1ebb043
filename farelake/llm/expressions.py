"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and apply ``body`` to the result.

    Otherwise Spark recomputes an array referenced inside a lambda for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def to_group_key(value: Column) -> Column:
    """Cast a value to a string grouping or join key; null becomes empty so that it also matches."""
    return coalesce(value.cast("string"), lit(""))


def temp_column_name(prefix: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
