"""Compute selected data quality metrics in a single pass and return them in long format."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, DataType, NumericType, StructType

from farelake.functions.sql_text import NamedExpressions, string_literal, nan_to_null
from farelake.operators.aggregates import aggregate_rows
from farelake.quality.checks import APPROX_DISTINCT_RSD


class Metric(NamedTuple):
    """An analyzer name from ``ANALYZERS`` and its column, or ``None`` for a table-level metric."""

    name: str
    column: str | None = None


class Analyzer(NamedTuple):
    """A SQL aggregate over column ``x`` and its required data type (``None`` if table-level)."""

    aggregate: str
    needs: type[DataType] | None
    is_estimate: bool = False


ANALYZERS = {
    "Size": Analyzer("count(*)", None),
    "Completeness": Analyzer("try_divide(count({x}), count(*))", DataType),
    "ApproxCountDistinct": Analyzer(
        f"approx_count_distinct({{x}}, {APPROX_DISTINCT_RSD})",
        AtomicType,
        is_estimate=True,
    ),
    "Mean": Analyzer("avg(double({x}))", NumericType),
    "Sum": Analyzer("sum(double({x}))", NumericType),
    "Minimum": Analyzer("min({x})", NumericType),
    "Maximum": Analyzer("max({x})", NumericType),
    "StandardDeviation": Analyzer("stddev_pop({x})", NumericType),
}


def measure(df: DataFrame, metrics: Iterable[Metric]) -> DataFrame:
    """Return one row per metric: ``entity``, ``instance``, ``name``, and ``value`` or ``estimate``.

    Null and NaN are treated as missing. An unknown metric or incompatible column raises a
    ``ValueError`` that names it.
    """
    metric_exprs = [
        _build_metric_exprs(df.schema, metric) for metric in dict.fromkeys(metrics)
    ]
    if not metric_exprs:
        raise ValueError("choose at least one metric")
    return aggregate_rows(df, metric_exprs)


def _build_metric_exprs(schema: StructType, metric: Metric) -> NamedExpressions:
    name, column = metric
    if name not in ANALYZERS:
        raise ValueError(f"unknown metric {name!r}; choose from {', '.join(ANALYZERS)}")
    aggregate, required_type, is_estimate = ANALYZERS[name]
    if (
        column in schema.names
        and required_type
        and isinstance(schema[column].dataType, required_type)
    ):
        aggregate = aggregate.format(x=nan_to_null(schema[column]))
    elif required_type or column is not None:
        actual_type = (
            schema[column].dataType.simpleString()
            if column in schema.names
            else "absent"
        )
        raise ValueError(
            f"{name} cannot be measured on column {column!r}, which is {actual_type}"
        )
    return {
        "entity": "'Column'" if required_type else "'Dataset'",
        "instance": string_literal(column if required_type else "*"),
        "name": string_literal(name),
        "value": f"double({'NULL' if is_estimate else aggregate})",
        "estimate": f"double({aggregate if is_estimate else 'NULL'})",
    }
