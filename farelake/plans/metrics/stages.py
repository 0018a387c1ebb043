"""Summarize, compare and export stage metrics. Metric aggregations ignore nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    try_divide,
)

from farelake.functions.columns import as_columns
from farelake.operators.ordering import top_n_per_group, with_position
from farelake.sources.formats import write_table
from farelake.sources.schemas import STAGE_METRIC_COLUMNS

# Peak metrics are aggregated per run with max instead of sum.
PEAK_METRICS = ("resultsize", "peakexecutionmemory")

# Maps each metric compared between runs to its delta column.
CHANGE_COLUMNS = {
    "elapsed_ms": "elapsed_change_ms",
    "shuffle_bytes": "shuffle_change_bytes",
    "spilled_bytes": "spilled_change_bytes",
}

# Aggregates computed over all executions of a stage within an application.
STAGE_COST_AGGREGATES = {
    "executions": "count(*)",
    "executor_ms": "sum(executorruntime)",
    "gc_ms": "sum(jvmgctime)",
    "shuffle_wait_ms": "sum(shufflefetchwaittime)",
    "shuffle_bytes": "sum(shufflebyteswritten)",
    "spilled_bytes": "sum(diskbytesspilled)",
}


def _elapsed_ms() -> Column:
    """Return a run's wall-clock time, without double-counting overlapping stages."""
    return F.max("completiontime") - F.min("submissiontime")


def summarize_runs(stages: DataFrame) -> DataFrame:
    """Aggregate timing, I/O, shuffle and spill metrics into one row per run."""
    metric_aggs = [
        (F.max if c in PEAK_METRICS else F.sum)(c).alias(c)
        for c in STAGE_METRIC_COLUMNS
    ]
    return stages.groupBy("run_id").agg(
        count("*").alias("numstages"), _elapsed_ms().alias("elapsedtime"), *metric_aggs
    )


def compare_runs(stages: DataFrame) -> DataFrame:
    """Compare each run's elapsed time, shuffle and spill with the application's previous run.

    The previous run is found with a self-join on global row position. A window partitioned by
    application would send all runs of a frequently run application to a single task.
    """
    runs = stages.groupBy("app_name", "run_id").agg(
        F.min("submissiontime").alias("started"),
        _elapsed_ms().alias("elapsed_ms"),
        F.sum("shufflebyteswritten").alias("shuffle_bytes"),
        F.sum("diskbytesspilled").alias("spilled_bytes"),
    )
    ordered_runs = with_position(
        runs, [col("app_name"), asc_nulls_last("started"), col("run_id")]
    )
    previous_runs = ordered_runs.select(
        "app_name",
        (col("position") + 1).alias("position"),
        *(col(name).alias(f"previous_{name}") for name in ("run_id", *CHANGE_COLUMNS)),
    )
    deltas = [
        (col(c) - col(f"previous_{c}")).alias(name)
        for c, name in CHANGE_COLUMNS.items()
    ]
    joined = ordered_runs.join(previous_runs, ["app_name", "position"], "left")
    return joined.select(
        "app_name", "run_id", *CHANGE_COLUMNS, "previous_run_id", *deltas
    )


def rank_stages_by_cost(stages: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each application's ``top_n`` stages by executor time, grouped by stage name.

    ``time_share`` is the stage's fraction of the application's executor time. The other metrics
    guide tuning by showing whether memory, shuffle or spill is the bottleneck.
    """
    stage_costs = stages.groupBy("app_name", "name").agg(
        *as_columns(STAGE_COST_AGGREGATES)
    )
    app_totals = stage_costs.groupBy("app_name").agg(
        F.sum("executor_ms").alias("total_ms")
    )
    order_by = [desc_nulls_last("executor_ms"), asc_nulls_last("name")]
    top_stages = top_n_per_group(stage_costs, ["app_name"], order_by, top_n).join(
        app_totals, "app_name"
    )
    time_share = try_divide("executor_ms", "total_ms").alias("time_share")
    return top_stages.select(
        "app_name", "position", "name", *STAGE_COST_AGGREGATES, time_share
    )


def export_stages(stages: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines, keeping each run in a single file and sorted by job and stage ID."""
    ordered = stages.repartition("run_id").sortWithinPartitions(
        "run_id", "jobid", "stageid"
    )
    return write_table(
        ordered, path, "json", ignoreNullFields="false", maxRecordsPerFile="0"
    )
