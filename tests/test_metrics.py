import json
from collections import Counter
from itertools import groupby

import pytest

from farelake.operators import ordering
from farelake.plans.metrics import queries, sql, stages
from farelake.session import session_settings
from farelake.sources.tables import load_table
from tests.support import (
    SampleData,
    assert_same_rows,
    make_edge_case_records,
    query_name,
    collect_sorted_rows,
)

parametrize_queries = pytest.mark.parametrize(
    "query, expected",
    [
        (queries.run_summaries, sql.RUN_SUMMARIES),
        (queries.run_comparison, sql.RUN_COMPARISON),
        (queries.costliest_stages, sql.COSTLIEST_STAGES),
    ],
    ids=query_name,
)


@pytest.fixture(scope="module")
def odd_stages(spark, tmp_path_factory):
    metric_values = [None, None, 0, 5, 5, 90]
    records = make_edge_case_records(
        40,
        run_id=["", "B", "a", "é", *"cdefgh"],
        app_name=["load", "Load", "report"],
        jobid=[2, 10],
        stageid=[2, 10],
        name=[None, "save", "count", 'two\n"lines"'],
        **dict.fromkeys(
            ["submissiontime", "completiontime", "executorruntime"], metric_values
        ),
        **dict.fromkeys(
            ["resultsize", "shufflebyteswritten", "diskbytesspilled"], metric_values
        ),
    )
    return SampleData.of(tmp_path_factory.mktemp("odd"), stage_metrics=records)


@parametrize_queries
def test_query_matches_sql(spark, sample, query, expected):
    sample.check(query(spark, sample.folder), expected)


@parametrize_queries
def test_query_matches_sql_on_edge_cases_with_distributed_sort(
    spark, odd_stages, monkeypatch, query, expected
):
    monkeypatch.setattr(ordering, "SINGLE_SORT_BYTES", 0)
    odd_stages.check(query(spark, odd_stages.folder), expected)


def test_each_exported_run_is_sorted_in_one_file_regardless_of_input_splits(
    spark, sample, tmp_path
):
    metrics_df = load_table(spark, sample.folder, "stage_metrics")
    exported_df = stages.export_stages(metrics_df, str(tmp_path))
    numbered_rows, segments_per_run = [], Counter()
    for path in tmp_path.glob("*.json"):
        records = map(json.loads, path.read_bytes().splitlines())
        for run_id, run_records in groupby(
            records, key=lambda record: record["run_id"]
        ):
            run_rows = [tuple(record.values()) for record in run_records]
            assert run_rows == sorted(run_rows, key=lambda row: row[2:4])
            numbered_rows += [
                (line_no, *row) for line_no, row in enumerate(run_rows, start=1)
            ]
            segments_per_run[run_id] += 1

    assert set(segments_per_run.values()) == {1}
    assert_same_rows(
        [row[1:] for row in numbered_rows], collect_sorted_rows(metrics_df)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        assert_same_rows(
            collect_sorted_rows(ordering.with_line_numbers(exported_df, "run_id")),
            numbered_rows,
        )


def test_line_numbers_follow_job_and_stage_order_on_edge_cases(spark, odd_stages):
    expected = """
        SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY jobid, stageid) AS line_no,
               jobid, stageid
        FROM stage_metrics
    """
    exported_df = queries.exported_stages(spark, odd_stages.folder)
    odd_stages.check(exported_df.drop("name", "stageduration"), expected)
