"""What event logs tell about SQL queries: the operators that they began with and finally ran."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    inline_outer,
    isnotnull,
    max_by,
)
from pyspark.sql.pandas.types import from_arrow_type

from farelake.functions.columns import as_columns
from farelake.session import pickle_module_by_value
from farelake.sources.event_log import parse_events

pickle_module_by_value(__name__)

QUERY_EVENTS = ["SQLExecutionStart", "SQLAdaptiveExecutionUpdate", "SQLExecutionEnd"]
QUERY_EVENT_SCHEMA = "executionId bigint, description string, time bigint"

ACCUMULATOR_EVENTS = ["StageCompleted", "DriverAccumUpdates"]
ACCUMULATOR_EVENT_SCHEMA = """
    accumUpdates array<array<string>>,
    `Stage Info` struct<Accumulables: array<struct<ID: string, Value: string>>>
"""

# The operator metrics that are totalled, by the name of their column.
METRICS = {
    "output_rows": "number of output rows",
    "files_read": "number of files read",
    "files_written": "number of written files",
}

_METRIC_TYPE = pa.struct({"name": pa.string(), "id": pa.int64()})
_PLAN_NODES_TYPE = pa.list_(
    pa.struct({"node_name": pa.string(), "metrics": pa.list_(_METRIC_TYPE)})
)


def query_operators(lines: DataFrame) -> DataFrame:
    """Per query and kind of operator: how many it had at first and finally, with rows and files.

    An accumulator that several operators of a plan share is counted once.
    """
    start = "struct(line_no, line, description, time)"
    of_query = {
        "start": f"min({start}) FILTER (WHERE kind = 'SQLExecutionStart')",
        "update": "max_by(line, line_no) FILTER (WHERE kind = 'SQLAdaptiveExecutionUpdate')",
        "end_time": "max_by(time, line_no) FILTER (WHERE kind = 'SQLExecutionEnd')",
    }
    queries = (
        parse_events(lines, QUERY_EVENTS, QUERY_EVENT_SCHEMA)
        .groupBy("path", col("executionId").alias("execution_id"))
        .agg(*as_columns(of_query))
        .where(isnotnull("start"))
        .selectExpr("*", "start.description", "end_time - start.time AS duration_ms")
    )
    plans = "posexplode(array(start.line, coalesce(update, start.line))) AS (is_final, plan)"
    list_nodes = arrow_udf(
        _extract_plan_nodes, from_arrow_type(_PLAN_NODES_TYPE)
    ).asNondeterministic()
    nodes = queries.selectExpr("*", plans).withColumn("nodes", list_nodes("plan"))

    operator = ["path", "execution_id", "node_name", "description", "duration_ms"]
    counts = {"first_count": "sum(1 - is_final)", "final_count": "sum(is_final)"}
    final_metrics = (
        "array_distinct(flatten(collect_list(metrics) FILTER (WHERE is_final = 1)))"
    )
    totals = {
        column: f"sum(if(name = '{name}', value, NULL))"
        for column, name in METRICS.items()
    }
    return (
        nodes.select("*", inline("nodes"))
        .groupBy(*operator)
        .agg(*as_columns(counts | {"metrics": final_metrics}))
        .select(*operator, *counts, inline_outer("metrics"))
        .join(_get_latest_accumulator_values(lines), ["path", "id"], "left")
        .groupBy(*operator, *counts)
        .agg(*as_columns(totals))
    )


def _get_latest_accumulator_values(lines: DataFrame) -> DataFrame:
    """The last whole ``value`` that each log has for each accumulator ``id``."""
    of_stage = (
        "transform(`Stage Info`.Accumulables, item -> array(item.ID, item.Value))"
    )
    pairs = f"posexplode(if(kind = 'StageCompleted', {of_stage}, accumUpdates)) AS (place, pair)"
    numbers = [
        "try_cast(get(pair, 0) AS LONG) AS id",
        "try_cast(get(pair, 1) AS LONG) AS value",
    ]
    return (
        parse_events(lines, ACCUMULATOR_EVENTS, ACCUMULATOR_EVENT_SCHEMA)
        .selectExpr("path", "line_no", pairs)
        .selectExpr("path", "struct(line_no, place) AS moment", *numbers)
        .dropna()
        .groupBy("path", "id")
        .agg(max_by("value", "moment").alias("value"))
    )


def _extract_plan_nodes(lines: pa.Array) -> pa.Array:
    """The nodes of each event's plan. No built-in function walks a tree of unknown depth."""
    wanted = set(METRICS.values())

    def nodes_of(line: str) -> list[tuple]:
        pending = [json.loads(line).get("sparkPlanInfo")]
        found = []
        while pending:
            if isinstance(node := pending.pop(), dict):
                listed = node.get("metrics") or ()
                metrics = [
                    (metric.get("name"), metric.get("accumulatorId"))
                    for metric in listed
                ]
                found.append(
                    (node.get("nodeName"), [m for m in metrics if m[0] in wanted])
                )
                pending += node.get("children") or ()
        return found

    return pa.array(map(nodes_of, lines.to_pylist()), _PLAN_NODES_TYPE)
