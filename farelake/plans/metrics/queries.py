"""Run stage reports against a data directory. Reports that write output use a new temp path."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.ordering import with_line_numbers
from farelake.plans.metrics import logged_queries, logged_stages, stages
from farelake.sources.formats import write_table
from farelake.sources.tables import load_table
from farelake.sources.workspace import new_temp_path


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary per run as JSON and return the summaries."""
    summaries = stages.summarize_runs(load_table(spark, data_dir, "stage_metrics"))
    return write_table(summaries, new_temp_path(spark, "run-summaries"), "json")


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the previous run of the same application."""
    return stages.compare_runs(load_table(spark, data_dir, "stage_metrics"))


def costliest_stages(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the top ``count`` stages by executor time for each application."""
    return stages.rank_stages_by_cost(
        load_table(spark, data_dir, "stage_metrics"), count
    )


def exported_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sorted stage metrics and return each row with its line number within the run."""
    stage_metrics = load_table(spark, data_dir, "stage_metrics")
    exported = stages.export_stages(stage_metrics, new_temp_path(spark, "stages"))
    stage_columns = ("jobid", "stageid", "name", "stageduration")
    numbered = with_line_numbers(exported.select("run_id", *stage_columns), "run_id")
    return numbered.select("run_id", "line_no", *stage_columns)


def load_logged_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stage metrics extracted from all event logs."""
    stage_metrics = logged_stages.extract_stage_metrics(
        load_table(spark, data_dir, "event_logs")
    )
    return write_table(stage_metrics, new_temp_path(spark, "stage-records"))


def task_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew in task duration and record count for each stage in the event logs."""
    return logged_stages.task_skew(load_table(spark, data_dir, "event_logs"))


def query_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the operators in the initial and final plans of each logged SQL query."""
    return logged_queries.query_operators(load_table(spark, data_dir, "event_logs"))
