"""Independent DuckDB reference queries defining the expected output of the stage reports."""

from farelake.sources.schemas import STAGE_METRIC_COLUMNS

_METRIC_SUMS = ", ".join(
    f"sum({metric})::BIGINT AS {metric}" for metric in STAGE_METRIC_COLUMNS
)

RUN_SUMMARIES = f"""
SELECT * EXCLUDE (largest_result, highest_memory)
         REPLACE (largest_result AS resultsize, highest_memory AS peakexecutionmemory)
FROM (
    SELECT run_id, count(*) AS numstages,
           max(completiontime) - min(submissiontime) AS elapsedtime, {_METRIC_SUMS},
           max(resultsize) AS largest_result, max(peakexecutionmemory) AS highest_memory
    FROM stage_metrics GROUP BY run_id
)
"""

RUN_COMPARISON = """
SELECT * EXCLUDE (started), lag(run_id) OVER history AS previous_run_id,
       elapsed_ms - lag(elapsed_ms) OVER history AS elapsed_change_ms,
       shuffle_bytes - lag(shuffle_bytes) OVER history AS shuffle_change_bytes,
       spilled_bytes - lag(spilled_bytes) OVER history AS spilled_change_bytes
FROM (
    SELECT app_name, run_id, min(submissiontime) AS started,
           max(completiontime) - started AS elapsed_ms,
           sum(shufflebyteswritten)::BIGINT AS shuffle_bytes,
           sum(diskbytesspilled)::BIGINT AS spilled_bytes
    FROM stage_metrics GROUP BY 1, 2
)
WINDOW history AS (PARTITION BY app_name ORDER BY started NULLS LAST, run_id)
"""

COSTLIEST_STAGES = """
SELECT app_name,
       (row_number() OVER (own ORDER BY executor_ms DESC NULLS LAST, name NULLS LAST))::INT
           AS position,
       * EXCLUDE (app_name), executor_ms / nullif(sum(executor_ms) OVER own, 0) AS time_share
FROM (
    SELECT app_name, name, count(*) AS executions, sum(executorruntime)::BIGINT AS executor_ms,
           sum(jvmgctime)::BIGINT AS gc_ms, sum(shufflefetchwaittime)::BIGINT AS shuffle_wait_ms,
           sum(shufflebyteswritten)::BIGINT AS shuffle_bytes,
           sum(diskbytesspilled)::BIGINT AS spilled_bytes
    FROM stage_metrics GROUP BY 1, 2
)
WINDOW own AS (PARTITION BY app_name) QUALIFY position <= 3
"""
