"""Commands for the batch jobs: trips, ratings, the landing folder and stage metrics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.commands.options import Arguments, command, get_output_lake
from farelake.plans.landing import compaction, discovery, loads
from farelake.plans.metrics import logged_queries, logged_stages, stages
from farelake.plans.reviews import ratings
from farelake.plans.trips import extracts, gate, load
from farelake.plans.trips.rides import read_zones
from farelake.sources import schemas
from farelake.sources.event_log import read_log_folder
from farelake.sources.formats import read_table
from farelake.sources.lake import Lake
from farelake.sources.landing import read_landing_folder


def _read_trips(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_table(spark, args.trips, schema=schemas.TRIPS)


@command("--trips", "--zones", "--run-date", "--delivery", "--output", "--format")
def load_trips(spark: SparkSession, args: Arguments) -> None:
    """Append a batch of trips to the ride table and its two roll-ups."""
    run_date = args.run_date or datetime.now(UTC).date()
    load.load_files(
        spark, args.trips, args.zones, get_output_lake(args), run_date, args.delivery
    )


@command("--trips", "--zones", "--output", "--format")
def gate_trips(spark: SparkSession, args: Arguments) -> None:
    """Validate trips and split them into accepted and quarantined records."""
    gate.validate_trips(
        _read_trips(spark, args), read_zones(spark, args.zones), get_output_lake(args)
    )


@command("--trips", "--zones", "--output", "--format")
def rebuild_zone_table(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the table of trips enriched with zone names."""
    load.rebuild_zone_table(
        _read_trips(spark, args), read_zones(spark, args.zones), get_output_lake(args)
    )


@command("--trips", "--output")
def export_trips(spark: SparkSession, args: Arguments) -> None:
    """Export all trips globally sorted by request time, newest first."""
    extracts.export_newest_first(
        _read_trips(spark, args), Lake(args.output).path("sorted_trips")
    )


@command("--config")
def build_ratings(spark: SparkSession, args: Arguments) -> None:
    """Write the active businesses with their average review rating."""
    ratings.build_ratings(spark, ratings.RatingsConfig.from_file(args.config))


@command("--config")
def refresh_ratings(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the ratings, business and review tables, retrying on failure."""
    ratings.refresh_lake(spark, ratings.RatingsConfig.from_file(args.config))


@command("--input", "--output", "--format")
def load_landing(spark: SparkSession, args: Arguments) -> None:
    """Read each landing file once into a staging table, then build all landing tables from it."""
    lake = get_output_lake(args)
    files = lake.overwrite("landing_files", read_landing_folder(spark, args.input))
    lake.overwrite("file_inventory", discovery.file_inventory(files))
    lake.overwrite("discovered_fields", discovery.discover_fields(files))
    lake.overwrite("users", loads.flatten_users(files))
    lake.overwrite("payments", loads.parse_payments(files))
    lake.overwrite(
        "vehicles", loads.parse_json_with_inferred_schema(files, loads.VEHICLE_FOLDER)
    )
    lake.overwrite(
        "subscriptions",
        loads.parse_json_with_inferred_schema(files, loads.SUBSCRIPTION_FOLDER),
    )
    lake.overwrite(
        "sign_ins", loads.parse_json_with_inferred_schema(files, loads.SIGN_IN_FOLDER)
    )
    lake.overwrite("card_tokens_per_user", loads.count_card_tokens_by_user(files))
    loads.load_rides(files, lake)
    loads.load_parquet(spark, f"{args.input}/{loads.PARQUET_RIDE_FOLDER}", lake)
    loads.write_records_by_source(files, lake, datetime.now(UTC))


@command("--input", "--output")
def compact_landing(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files in a landing folder, leaving the originals in place."""
    files = read_landing_folder(spark, args.input)
    compaction.compact(files, Lake(args.output).path("bundles")).show(truncate=False)


@command("--input", "--output", "--format")
def load_landed_parquet(spark: SparkSession, args: Arguments) -> None:
    """Load the landed Parquet ride files that match a glob, even if their schemas differ."""
    loads.load_parquet(spark, args.input, get_output_lake(args))


@command("--input", "--as-table", "--output")
def report_stages(spark: SparkSession, args: Arguments) -> None:
    """Extract stage metrics from Spark event logs and report on runs, tasks and SQL operators."""
    lake = Lake(args.output, "json")
    if args.as_table:
        log_lines = read_table(spark, args.input, schema=schemas.EVENT_LOGS)
    else:
        log_lines = read_log_folder(spark, args.input)
    stage_metrics = stages.export_stages(
        logged_stages.extract_stage_metrics(log_lines), lake.path("stages")
    )
    lake.overwrite("run_summaries", stages.summarize_runs(stage_metrics))
    lake.overwrite("run_comparison", stages.compare_runs(stage_metrics))
    lake.overwrite("costliest_stages", stages.rank_stages_by_cost(stage_metrics))
    lake.overwrite("task_skew", logged_stages.task_skew(log_lines))
    lake.overwrite("query_operators", logged_queries.query_operators(log_lines))
