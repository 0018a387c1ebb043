"""Event log reports, compared with a pure Python reference. The edge-case log is synthetic."""

import json
import re
from collections import Counter, defaultdict
from statistics import median_high

import pytest

from farelake.plans.metrics import logged_queries, logged_stages, queries
from farelake.session import session_settings
from farelake.sources.event_log import read_log_folder
from tests.support import (
    SampleData,
    assert_same_rows,
    collect_sorted_rows,
    parse_strict_json,
)

SQL_EVENT = "org.apache.spark.sql.execution.ui.SparkListener"


def make_plan_node(name, *children, rows_id=None):
    metrics = (
        [{"name": "number of output rows", "accumulatorId": rows_id}] if rows_id else []
    )
    return {"children": list(children), "metrics": metrics, "nodeName": name}


def make_edge_case_log():
    nested_plan = make_plan_node("Scan ", rows_id=1)
    for _ in range(700):
        nested_plan = make_plan_node("Filter", nested_plan)
    metric_name = "internal.metrics.input.recordsRead"
    accumulables = [
        {"ID": 1, "Name": metric_name, "Value": 5},
        {"ID": 1, "Name": metric_name, "Value": "7"},
    ]
    stage_info = {
        "Stage ID": 3,
        "Accumulables": [*accumulables, {"ID": 2, "Name": "x", "Value": "[a]"}],
    }
    stage_completed = {"Event": "SparkListenerStageCompleted", "Stage Info": stage_info}
    task_end = {"Event": "SparkListenerTaskEnd", "Stage ID": 3, "Stage Attempt ID": 0}
    zero_duration = {"Task Info": {"Task ID": 4, "Launch Time": 9, "Finish Time": 9}}
    events = [
        stage_completed,
        {"Event": "SparkListenerJobStart", "Job ID": 1, "Stage IDs": [3, 3]},
        stage_completed,
        {"Event": "SparkListenerStageCompleted"},
        {"Event": "Other", "note": "SparkListenerStageCompleted SparkListenerTaskEnd"},
        task_end | {"Stage Attempt ID": 1},
        task_end | zero_duration | {"Task End Reason": {"Reason": "Success"}},
        {
            "Event": f"{SQL_EVENT}SQLExecutionStart",
            "executionId": 0,
            "sparkPlanInfo": nested_plan,
        },
        {"Event": f"{SQL_EVENT}SQLExecutionEnd", "executionId": 9, "time": 5},
    ]
    return [None, "", json.dumps(stage_completed)[:-1], *map(json.dumps, events)]


@pytest.fixture(scope="module", params=["sample", "odd"])
def logs(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return SampleData(data_dir)
    lines = enumerate(make_edge_case_log(), start=1)
    records = [
        {"path": "logs/a.inprogress", "line_no": n, "line": line} for n, line in lines
    ]
    return SampleData.of(tmp_path_factory.mktemp("odd"), event_logs=records)


def group_events_by_type(logs):
    """Group each log's events by the name after ``SparkListener``, preserving line order."""
    by_path = defaultdict(lambda: defaultdict(list))
    for record in sorted(
        logs.records("event_logs"), key=lambda record: record["line_no"]
    ):
        if isinstance(event := parse_strict_json(record["line"]), dict):
            event_type = event["Event"].rpartition("SparkListener")[2]
            by_path[record["path"]][event_type].append(
                event | {"at": record["line_no"]}
            )
    return by_path.items()


def test_stage_metrics(spark, logs):
    expected = []
    for path, log in group_events_by_type(logs):
        app_name = next(
            (start.get("App Name") for start in log["ApplicationStart"]), None
        )
        run_fields = [re.sub(r".*/|\.inprogress$", "", path), app_name]
        for event in log["StageCompleted"]:
            info = event.get("Stage Info", {})
            stage_id, start_ms, end_ms = map(
                info.get, ("Stage ID", "Submission Time", "Completion Time")
            )
            prior_jobs = [job for job in log["JobStart"] if job["at"] < event["at"]]
            job_id = [
                None,
                *(job["Job ID"] for job in prior_jobs if stage_id in job["Stage IDs"]),
            ][-1]
            values = {
                item["Name"]: item["Value"] for item in info.get("Accumulables", [])
            }
            totals = [
                sum(
                    int(values.get(f"internal.metrics.{metric}", 0))
                    for metric in metrics
                )
                // (10**6 if column.endswith(("cputime", "writetime")) else 1)
                for column, metrics in logged_stages.TASK_METRICS.items()
            ]
            timings = [
                start_ms,
                end_ms,
                None if None in (start_ms, end_ms) else end_ms - start_ms,
            ]
            stage_fields = [
                job_id,
                stage_id,
                info.get("Stage Name"),
                *timings,
                info.get("Number of Tasks"),
            ]
            expected.append((path, event["at"], *run_fields, *stage_fields, *totals))
    assert_same_rows(
        collect_sorted_rows(queries.load_logged_stage_metrics(spark, logs.folder)),
        expected,
    )


def test_task_skew(spark, logs):
    tasks_by_attempt, expected = defaultdict(list), []
    for path, log in group_events_by_type(logs):
        for task in log["TaskEnd"]:
            tasks_by_attempt[path, task["Stage ID"], task["Stage Attempt ID"]].append(
                task
            )
    for key, tasks in tasks_by_attempt.items():
        succeeded = [
            t for t in tasks if t.get("Task End Reason", {}).get("Reason") == "Success"
        ]
        stats = [None] * 8
        if succeeded:
            infos = [task["Task Info"] for task in succeeded]
            metrics = [task.get("Task Metrics", {}) for task in succeeded]
            durations = [info["Finish Time"] - info["Launch Time"] for info in infos]
            records_read = [
                m.get("Input Metrics", {}).get("Records Read", 0)
                + m.get("Shuffle Read Metrics", {}).get("Total Records Read", 0)
                for m in metrics
            ]
            median_ms, max_ms = median_high(durations), max(durations)
            slowest_id = min(
                info["Task ID"]
                for info, duration in zip(infos, durations)
                if duration == max_ms
            )
            stats = [
                min(durations),
                median_ms,
                max_ms,
                max_ms / median_ms if median_ms else None,
                slowest_id,
            ]
            spilled_bytes = sum(m.get("Disk Bytes Spilled", 0) for m in metrics)
            stats += [sum(records_read), max(records_read), spilled_bytes]
        expected.append((*key, len(succeeded), len(tasks) - len(succeeded), *stats))
    assert_same_rows(
        collect_sorted_rows(queries.task_skew(spark, logs.folder)), expected
    )


def flatten_plan(root):
    nodes = [root]
    for node in nodes:
        nodes.extend(node["children"])
    return nodes


def get_final_accumulator_values(log):
    updates = [
        (event["at"], event["accumUpdates"]) for event in log["DriverAccumUpdates"]
    ]
    for event in log["StageCompleted"]:
        accumulables = event.get("Stage Info", {}).get("Accumulables", [])
        updates.append(
            (event["at"], [(item["ID"], item["Value"]) for item in accumulables])
        )
    pairs = (pair for _, event_updates in sorted(updates) for pair in event_updates)
    return {
        key: int(value) for key, value in pairs if re.fullmatch(r"-?\d+", str(value))
    }


def test_query_operators(spark, logs):
    expected = []
    for path, log in group_events_by_type(logs):
        values = get_final_accumulator_values(log)
        aqe_updates = {
            event["executionId"]: event for event in log["SQLAdaptiveExecutionUpdate"]
        }
        end_events = {event["executionId"]: event for event in log["SQLExecutionEnd"]}
        for execution_id, start in {
            e["executionId"]: e for e in log["SQLExecutionStart"][::-1]
        }.items():
            initial_nodes = flatten_plan(start["sparkPlanInfo"])
            final_nodes = flatten_plan(
                aqe_updates.get(execution_id, start)["sparkPlanInfo"]
            )
            counts = [
                Counter(node["nodeName"] for node in nodes)
                for nodes in (initial_nodes, final_nodes)
            ]
            duration = (
                end_events[execution_id]["time"] - start["time"]
                if execution_id in end_events
                else None
            )
            for name in counts[0] | counts[1]:
                operator_metrics = [
                    m
                    for node in final_nodes
                    if node["nodeName"] == name
                    for m in node["metrics"]
                ]
                totals = []
                for metric in logged_queries.METRICS.values():
                    ids = {
                        m["accumulatorId"]
                        for m in operator_metrics
                        if m["name"] == metric
                    } & values.keys()
                    totals.append(sum(values[key] for key in ids) if ids else None)
                metadata = (
                    start.get("description"),
                    duration,
                    counts[0][name],
                    counts[1][name],
                )
                expected.append((path, execution_id, name, *metadata, *totals))
    assert_same_rows(
        collect_sorted_rows(queries.query_operators(spark, logs.folder)), expected
    )


def test_read_log_folder_numbers_lines_across_splits_and_rolled_files(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 601)]
    files = {"app-1.inprogress": lines, "roll/events_2_app-2": lines[:250]}
    for name, content in (files | {"roll/events_10_app-2": lines[250:]}).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(content))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_sorted_rows(read_log_folder(spark, str(tmp_path)))
    assert [
        (path.rpartition("/")[2], line_no, line) for path, line_no, line in actual
    ] == [
        (run, *line)
        for run in ("app-1.inprogress", "app-2")
        for line in enumerate(lines, start=1)
    ]
