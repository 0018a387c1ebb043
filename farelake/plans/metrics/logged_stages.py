"""Extract stage metrics and task skew statistics from Spark event logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    last,
    min_by,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from farelake.functions.columns import as_columns
from farelake.operators.joins import join_tables
from farelake.sources.event_log import parse_events
from farelake.sources.workspace import materialize

STAGE_EVENT_SCHEMA = """
    `App Name` string, `Job ID` bigint, `Stage IDs` array<bigint>,
    `Stage Info` struct<
        `Stage ID`: bigint, `Stage Name`: string, `Number of Tasks`: bigint,
        `Submission Time`: bigint, `Completion Time`: bigint,
        Accumulables: array<struct<Name: string, Value: string>>
    >
"""

TASK_EVENT_SCHEMA = """
    `Stage ID` bigint, `Stage Attempt ID` bigint, `Task End Reason` struct<Reason: string>,
    `Task Info` struct<`Task ID`: bigint, `Launch Time`: bigint, `Finish Time`: bigint>,
    `Task Metrics` struct<
        `Disk Bytes Spilled`: bigint, `Input Metrics`: struct<`Records Read`: bigint>,
        `Shuffle Read Metrics`: struct<`Total Records Read`: bigint>
    >
"""

# Maps each output column to the task metrics (under "internal.metrics.") summed to compute it.
TASK_METRICS = {
    "executorruntime": ["executorRunTime"],
    "executorcputime": ["executorCpuTime"],
    "executordeserializetime": ["executorDeserializeTime"],
    "executordeserializecputime": ["executorDeserializeCpuTime"],
    "resultserializationtime": ["resultSerializationTime"],
    "jvmgctime": ["jvmGCTime"],
    "resultsize": ["resultSize"],
    "diskbytesspilled": ["diskBytesSpilled"],
    "memorybytesspilled": ["memoryBytesSpilled"],
    "peakexecutionmemory": ["peakExecutionMemory"],
    "recordsread": ["input.recordsRead"],
    "bytesread": ["input.bytesRead"],
    "recordswritten": ["output.recordsWritten"],
    "byteswritten": ["output.bytesWritten"],
    "shufflefetchwaittime": ["shuffle.read.fetchWaitTime"],
    "shuffletotalbytesread": [
        "shuffle.read.localBytesRead",
        "shuffle.read.remoteBytesRead",
    ],
    "shuffletotalblocksfetched": [
        "shuffle.read.localBlocksFetched",
        "shuffle.read.remoteBlocksFetched",
    ],
    "shufflelocalblocksfetched": ["shuffle.read.localBlocksFetched"],
    "shuffleremoteblocksfetched": ["shuffle.read.remoteBlocksFetched"],
    "shufflelocalbytesread": ["shuffle.read.localBytesRead"],
    "shuffleremotebytesread": ["shuffle.read.remoteBytesRead"],
    "shuffleremotebytesreadtodisk": ["shuffle.read.remoteBytesReadToDisk"],
    "shufflerecordsread": ["shuffle.read.recordsRead"],
    "shufflewritetime": ["shuffle.write.writeTime"],
    "shufflebyteswritten": ["shuffle.write.bytesWritten"],
    "shufflerecordswritten": ["shuffle.write.recordsWritten"],
}

NANOSECOND_METRICS = (
    "executorcputime",
    "executordeserializecputime",
    "shufflewritetime",
)


def extract_stage_metrics(log_lines: DataFrame) -> DataFrame:
    """Return one row per stage completion event, including failed and retried stages.

    Each stage is assigned to the latest preceding job that lists it, and each run to the first
    application named in its log. Either value is null if the corresponding event is missing.
    """
    events = parse_events(
        log_lines,
        ["ApplicationStart", "JobStart", "StageCompleted"],
        STAGE_EVENT_SCHEMA,
    )
    stage_exprs = {
        "name": "`Stage Info`.`Stage Name`",
        "submissiontime": "`Stage Info`.`Submission Time`",
        "completiontime": "`Stage Info`.`Completion Time`",
        "stageduration": "`Stage Info`.`Completion Time` - `Stage Info`.`Submission Time`",
        "numtasks": "`Stage Info`.`Number of Tasks`",
        **{metric: _stage_metric_sql(metric) for metric in TASK_METRICS},
    }
    stage_ids = "if(kind = 'JobStart', array_compact(`Stage IDs`), array(`Stage Info`.`Stage ID`))"
    id_exprs = {
        "app_name": "`App Name`",
        "jobid": "`Job ID`",
        "stageid": f"explode({stage_ids})",
    }
    stage_events = events.select(
        "path", "line_no", "kind", *as_columns(id_exprs | stage_exprs)
    )
    stage_events = materialize(stage_events, "stage-events")

    stage_window = Window.partitionBy("path", "stageid").orderBy("line_no")
    latest_job = last(when(col("kind") == "JobStart", struct("jobid")), True).over(
        stage_window
    )
    stages = stage_events.withColumn("jobid", latest_job["jobid"]).filter(
        "kind = 'StageCompleted'"
    )
    app_starts = stage_events.filter("kind = 'ApplicationStart'").groupBy("path")
    app_names = app_starts.agg(min_by("app_name", "line_no").alias("app_name"))
    joined = join_tables(
        stages.drop("app_name"), app_names, "path", kind="left", right_is_unique=True
    )
    run_id = regexp_replace(substring_index("path", "/", -1), r"\.inprogress\z", "")
    return joined.select(
        "path", "line_no", run_id.alias("run_id"), *id_exprs, *stage_exprs
    )


def _stage_metric_sql(metric: str) -> str:
    """Build the SQL for a stage-level metric, defaulting to 0 because Spark omits zero values."""

    def last_value_sql(task_metric: str) -> str:
        matches = f"filter(`Stage Info`.Accumulables, it -> it.Name = 'internal.metrics.{task_metric}')"
        return f"zeroifnull(try_cast(try_element_at({matches}, -1).Value AS BIGINT))"

    total = " + ".join(map(last_value_sql, TASK_METRICS[metric]))
    return f"({total}) DIV 1000000" if metric in NANOSECOND_METRICS else total


def task_skew(log_lines: DataFrame) -> DataFrame:
    """Compute task counts and skew statistics for each stage attempt.

    Duration, record and spill metrics cover successful tasks only. The median is exact and is
    derived from cumulative task counts per duration, which avoids collecting individual tasks.
    """
    records_read_sql = (
        "zeroifnull(`Task Metrics`.`Input Metrics`.`Records Read`)"
        " + zeroifnull(`Task Metrics`.`Shuffle Read Metrics`.`Total Records Read`)"
    )
    task_exprs = {
        "ms": "`Task Info`.`Finish Time` - `Task Info`.`Launch Time`",
        "task_id": "`Task Info`.`Task ID`",
        "records": records_read_sql,
        "spilled": "zeroifnull(`Task Metrics`.`Disk Bytes Spilled`)",
    }
    tasks = parse_events(log_lines, ["TaskEnd"], TASK_EVENT_SCHEMA).selectExpr(
        "path",
        "`Stage ID` AS stageid",
        "`Stage Attempt ID` AS attempt",
        "`Task End Reason`.Reason <=> 'Success' AS success",
        *(f"if(success, {expr}, NULL) AS {name}" for name, expr in task_exprs.items()),
    )
    stage_keys = ["path", "stageid", "attempt"]
    duration_aggs = {
        "succeeded": "count_if(success)",
        "unsuccessful": "count_if(NOT success)",
        "timed": "count(ms)",
        "task_id": "min(task_id)",
        "records": "sum(records)",
        "max_records": "max(records)",
        "spilled": "sum(spilled)",
    }
    stage_window = Window.partitionBy(*stage_keys)
    past_midpoint = 2 * F.sum("timed").over(stage_window.orderBy("ms")) > F.sum(
        "timed"
    ).over(stage_window)
    durations = tasks.groupBy(*stage_keys, "ms").agg(*as_columns(duration_aggs))
    median_sql = "min(if(past_half, ms, NULL))"
    stage_aggs = {
        "succeeded": "sum(succeeded)",
        "unsuccessful": "sum(unsuccessful)",
        "min_ms": "min(ms)",
        "median_ms": median_sql,
        "max_ms": "max(ms)",
        "time_skew": f"try_divide(max(ms), {median_sql})",
        "slowest_task_id": "max_by(task_id, ms)",
        "total_records": "sum(records)",
        "max_records": "max(max_records)",
        "spilled_bytes": "sum(spilled)",
    }
    return (
        durations.withColumn("past_half", past_midpoint)
        .groupBy(*stage_keys)
        .agg(*as_columns(stage_aggs))
    )
