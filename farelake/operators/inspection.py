"""Query plan inspection: size estimates, join strategies and execution metrics."""

from collections import Counter
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.sql_text import quoted, value_bytes

# Below this size, processing a table in a single task is faster than shuffling it.
SMALL_TABLE_BYTES = 1024 * 1024

# Per-row and per-value memory overhead in a join's hash table.
ROW_OVERHEAD_BYTES = 32
CELL_OVERHEAD_BYTES = 8

# Maps physical join operators to this library's strategy names.
JOIN_NODES = {
    "BroadcastHashJoin": "broadcast",
    "SortMergeJoin": "sort_merge",
    "ShuffledHashJoin": "shuffle_hash",
    "BroadcastNestedLoopJoin": "nested_loop",
    "CartesianProduct": "cartesian",
}


class PlanCost(NamedTuple):
    """Shuffle, spill and broadcast metrics for an executed plan."""

    shuffle_bytes: int
    shuffle_rows: int
    spilled_bytes: int
    most_broadcast_rows: int


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job.

    An unknown size is reported as a very large value, so size checks are conservative.
    """
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimated_rows(table: DataFrame) -> int | None:
    """Return the cost-based optimizer's row count estimate, or ``None`` without statistics."""
    row_count = table._jdf.queryExecution().optimizedPlan().stats().rowCount()
    return int(row_count.get()) if row_count.isDefined() else None


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes (negative if disabled)."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def measured_bytes(table: DataFrame) -> int:
    """Measure a table's in-memory size with a full scan."""
    size_exprs = [
        value_bytes(quoted(field.name), field.dataType) for field in table.schema
    ]
    row_size_expr = " + ".join(
        [f"{ROW_OVERHEAD_BYTES + CELL_OVERHEAD_BYTES * len(size_exprs)}L", *size_exprs]
    )
    if estimated_bytes(table) <= SMALL_TABLE_BYTES:
        table = table.coalesce(1)
    return table.selectExpr(f"zeroifnull(sum({row_size_expr}))").first()[0]


def can_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether a table fits in ``max_bytes`` (default: the session's broadcast threshold).

    The estimate can only rule a table out, since compression ratios can be in the thousands.
    Tables that pass the estimate check are then measured.
    """
    max_bytes = (
        broadcast_threshold(table.sparkSession) if max_bytes is None else max_bytes
    )
    return estimated_bytes(table) <= max_bytes and measured_bytes(table) <= max_bytes


def explain_plan(table: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``table.explain(mode)`` as a string."""
    sql_utils = table.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(table._jdf.queryExecution(), mode)


def _iter_physical_nodes(table: DataFrame) -> Iterator[Any]:
    stack = [table._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == "InMemoryTableScanExec":
            stack.append(node.relation().cachedPlan())
        else:
            children = node.children()
            stack.extend(children.apply(i) for i in range(children.size()))


def join_strategies(table: DataFrame) -> list[str]:
    """List join strategies, outermost first: as planned, or as executed after a ``collect``."""
    names = (node.nodeName().partition("(")[0] for node in _iter_physical_nodes(table))
    return [JOIN_NODES[name] for name in names if name in JOIN_NODES]


def plan_cost(table: DataFrame) -> PlanCost:
    """Return execution metrics for a collected table, including populating the caches it read."""
    metric_names = ("shuffleBytesWritten", "shuffleRecordsWritten", "spillSize")
    totals, broadcast_row_counts = Counter(), [0]
    for node in _iter_physical_nodes(table):
        metrics = node.metrics()
        totals.update(
            {
                key: metrics.apply(key).value()
                for key in metric_names
                if metrics.contains(key)
            }
        )
        if node.nodeName() == "BroadcastExchange":
            broadcast_row_counts.append(metrics.apply("numOutputRows").value())
    return PlanCost(*(totals[key] for key in metric_names), max(broadcast_row_counts))
