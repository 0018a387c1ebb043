import json
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from farelake import cli
from farelake.plans.trips.load import TripTables
from farelake.sources.lake import Lake
from farelake.sources.tables import get_table_path
from farelake.streaming.fraud import ALERT_TABLES
from tests.support import collect_sorted_rows

# Maps each CLI option to its input table.
INPUTS = {
    "--trips": "trips",
    "--zones": "zones",
    "--rides": "ride_messages",
    "--customers": "customer_messages",
    "--drivers": "driver_messages",
    "--messages": "avro_messages",
    "--registry": "avro_schemas",
    "--input": "zones",
}


@pytest.fixture
def small_data(data_dir):
    return str(Path(data_dir).with_name("sf0.001"))


@pytest.fixture
def run(spark, small_data, lake):
    """Run a CLI command in the test SparkSession, using the small dataset by default."""
    defaults = {
        option: get_table_path(small_data, table) for option, table in INPUTS.items()
    }
    defaults |= {"--output": lake.root, "--data": small_data}

    def run_command(name, *args):
        options = cli.COMMANDS[name].options
        default_args = [
            f"{option}={defaults[option]}" for option in options if option in defaults
        ]
        parsed_args = cli.build_parser().parse_args(
            [name, *default_args, *map(str, args)]
        )
        cli.run_command(spark, parsed_args)

    return run_command


@pytest.fixture
def ratings_file(small_data, lake, tmp_path):
    paths = {
        f"{name}_path": get_table_path(small_data, name)
        for name in ("businesses", "reviews")
    }
    config_path = tmp_path / "ratings.json"
    config_path.write_text(
        json.dumps(paths | {"output_path": lake.root, "table_format": "orc"})
    )
    return config_path


def list_written_tables(lake, suffix="parquet"):
    files = Path(lake.root).glob(f"[!_]*/**/*.{suffix}")
    return {path.relative_to(lake.root).parts[0] for path in files}


@pytest.mark.parametrize(
    "line, tables",
    [
        (
            "load-trips --run-date 2024-07-02",
            {"rides", "route_totals", "service_totals"},
        ),
        ("gate-trips", {"accepted_trips", "quarantined_trips"}),
        ("rebuild-zone-table", {"trips_with_zones"}),
        ("load-landed-parquet", {"landed_parquet_rides"}),
        ("ingest-topics", {"rides", "customers", "drivers"}),
        ("ingest-avro --topic rides-avro", {"rides_avro"}),
        ("deliver-rides --low-latency", set()),
        ("watch-customers", {"customer_alerts", "customer_message_counts"}),
        ("join-customers --spread 2 --split 7=16", {"rides_with_customers"}),
        ("join-drivers --span-minutes 600", {"rides_with_recent_drivers"}),
        ("window-topics", {"tumbling", "sliding", "session"}),
        (
            "enrich-rides",
            {"rides_with_profiles", "current_customers", "current_drivers"},
        ),
        ("track-customers", {"current_customers"}),
    ],
)
def test_command_writes_expected_tables(run, lake, line, tables):
    run(*line.split())
    assert list_written_tables(lake) == tables


def test_load_trips_appends_new_input_for_same_date_and_is_idempotent(
    spark, run, lake, small_data, tmp_path
):
    second_input = shutil.copy(get_table_path(small_data, "trips"), tmp_path)
    counts = []
    for extra_args in ([], ["--trips", second_input], ["--trips", second_input]):
        run("load-trips", "--run-date", "2024-07-02", *extra_args)
        counts.append([lake.read(spark, table).count() for table in TripTables._fields])
    assert counts[1] == counts[2] == [2 * count for count in counts[0]]


def test_rides_are_written_to_configured_sink(run, lake):
    run(
        "deliver-rides",
        "--sink",
        "json",
        "--sink-option",
        f"path={lake.path('delivered')}",
    )
    assert list_written_tables(lake, "json") == {"delivered"}


def test_fraud_alerts_can_be_written_in_another_format(run, lake):
    run("watch-fraud", "--format", "json")
    assert set(ALERT_TABLES) - {"customer_alerts"} < list_written_tables(lake, "json")


@pytest.mark.parametrize(
    "name, table, column",
    [("export-trips", "sorted_trips", "tips"), ("profile", "profile", "section")],
)
def test_command_writes_one_table_and_preserves_others(
    spark, run, lake, name, table, column
):
    lake.overwrite("earlier", spark.range(1))
    run(name)
    assert not lake.read(spark, table).select(column).isEmpty()
    assert list_written_tables(lake) == {"earlier", table}


def test_sql_command_queries_refreshed_tables(
    run, lake, ratings_file, small_data, capsys
):
    run("refresh-ratings", "--config", ratings_file)
    assert list_written_tables(lake, "orc") == {"join", "business", "reviews"}
    statement = "SELECT count(*) FROM lake.reviews"
    run(
        "sql",
        statement,
        "--input",
        lake.root,
        "--input-format",
        "orc",
        "--tables",
        "reviews",
    )
    count = pq.read_metadata(get_table_path(small_data, "reviews")).num_rows
    assert f"{count}|" in capsys.readouterr().out


def test_query_command_saves_result_without_overwriting(spark, run, lake):
    run(
        "query",
        "reviews.star_counts",
        "--save-to",
        lake.path("stars"),
        "--format",
        "csv",
    )
    assert Lake(lake.root, "csv").read(spark, "stars").columns == [
        "stars",
        "row_count",
        "position",
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        run("query", "reviews.star_counts", "--save-to", lake.root)


def test_query_command_accepts_and_lists_parameters(run, capsys):
    run("query", "trips.month_extract", "--set", "month=2022-03-01")
    assert "|2022-03-" in capsys.readouterr().out
    with pytest.raises(SystemExit, match=r"parameters are \['month'\]"):
        run("query", "trips.month_extract", "--set", "year=2022")
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "trips.random_sample [size] [seed]" in capsys.readouterr().out


def test_check_command_fails_on_constraint_violation(run):
    run("check", "--unique", "locationid", "--non-negative", "locationid")
    with pytest.raises(SystemExit, match="breaks its constraints"):
        run(
            "check",
            "--complete",
            "locationid",
            "--satisfies",
            "locationid=locationid = 1",
        )


def test_check_command_runs_saved_constraint_suggestions(run, lake):
    run("suggest")
    run("check", "--suite", lake.path("constraints"))
    run("suggest", "--where", "locationid < 3")
    with pytest.raises(SystemExit, match="breaks its constraints"):
        run("check", "--suite", lake.path("constraints"))


def test_measure_command_prints_requested_metrics(run, capsys):
    run("measure", "--metric", "Size=", "--metric", "Minimum=locationid")
    assert "265.0" in capsys.readouterr().out


def test_command_cleans_up_temporary_tables(spark, run):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("farelake/*"))
    run("query", "metrics.exported_stages")
    assert set(checkpoint_dir.glob("farelake/*")) == paths_before


def test_landing_directory_is_loaded_and_compacted(spark, run, lake, tmp_path):
    json_dir = tmp_path / "incoming" / "postgres" / "vehicle" / "json"
    json_dir.mkdir(parents=True)
    (json_dir / "1.json").write_text('[{"seats": 5}, {"seats": 2}]')
    spark.range(3).selectExpr("string(id) AS id").write.parquet(
        f"{tmp_path}/incoming/mongodb/rides/parquet"
    )
    run("load-landing", "--input", tmp_path / "incoming")
    assert collect_sorted_rows(
        lake.read(spark, "landed_parquet_rides").select("id")
    ) == [("0",), ("1",), ("2",)]
    assert collect_sorted_rows(lake.read(spark, "vehicles").select("seats")) == [
        (2,),
        (5,),
    ]
    run("compact-landing", "--input", tmp_path / "incoming")
    assert (
        lake.read(spark, "bundles").first().path
        == "landing/postgres/vehicle/json/1.json"
    )


def test_report_stages_summarizes_subprocess_event_log(
    spark, run, lake, ratings_file, tmp_path
):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    conf_args = [
        "--conf=spark.eventLog.enabled=true",
        f"--conf=spark.eventLog.dir={log_dir}",
    ]
    args = [
        "--master=local[2]",
        *conf_args,
        "build-ratings",
        f"--config={ratings_file}",
    ]
    project_root = Path(cli.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "farelake", *args],
        cwd=project_root,
        check=True,
        timeout=600,
    )

    reports = Lake(str(tmp_path / "reports"), "json")
    run("report-stages", "--input", log_dir, "--output", reports.root)
    [summary] = reports.read(spark, "run_summaries").collect()
    assert (
        summary.recordswritten
        == spark.read.orc(lake.path("business_ratings")).count()
        > 0
    )
    assert 0 < summary.executorcputime <= 2 * summary.elapsedtime
    assert (
        reports.read(spark, "run_comparison").first().app_name
        == "farelake build-ratings"
    )
    write_operator = (
        reports.read(spark, "query_operators").filter("files_written > 0").first()
    )
    assert write_operator.output_rows == summary.recordswritten
    assert reports.read(spark, "task_skew").count() == summary.numstages
