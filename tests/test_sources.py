from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.operators.layout import count_partition_rows
from farelake.session import session_settings
from farelake.sources import catalog, files, storage, tables, workspace
from farelake.sources.formats import (
    BUILT_IN_FORMATS,
    FormatUnavailableError,
    read_table,
    write_partitioned,
    write_table,
)
from farelake.sources.inline import create_inline_table
from tests.support import (
    NAN,
    assert_same_rows,
    make_special_char_texts,
    collect_sorted_rows,
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "NaN",
        "null",
        "\\N",
        '""',
        'say "hi", then \\"',
        "ends in \\",
    ),
    *(
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#first",
        "\ttab",
        "nul\0",
        "é😀",
        "long" * 10_000,
    ),
]


@pytest.mark.parametrize("table_format", BUILT_IN_FORMATS)
def test_edge_case_values_round_trip_in_every_format(spark, tmp_path, table_format):
    timestamp = datetime(2022, 3, 13, 2, 30, 0, 123_456)
    other_values = (NAN, date(2024, 2, 29), timestamp, timestamp.replace(tzinfo=UTC))
    df = create_inline_table(
        spark,
        [*((text, *other_values) for text in EDGE_CASE_TEXTS * 2), [None] * 5],
        "text string, number double, day date, clock timestamp_ntz, instant timestamp",
    )
    assert_same_rows(
        collect_sorted_rows(write_table(df, str(tmp_path), table_format)),
        collect_sorted_rows(df),
    )


@pytest.mark.parametrize("table_format", ["csv", "json"])
def test_random_strings_round_trip_in_text_formats(spark, tmp_path, table_format):
    texts = make_special_char_texts(6_000)
    df = create_inline_table(
        spark, zip(texts, reversed(texts)), "first string, last string"
    )
    assert_same_rows(
        collect_sorted_rows(write_table(df, str(tmp_path), table_format)),
        collect_sorted_rows(df),
    )


def test_unknown_and_unavailable_formats_raise(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format 'xlsx'"):
        read_table(spark, str(tmp_path), "xlsx")
    with pytest.raises(FormatUnavailableError, match="iceberg"):
        write_table(spark.range(1), str(tmp_path), "iceberg")


def test_reads_multiple_files_in_one_scan(spark, tmp_path):
    paths = [tmp_path / f"{i}.json" for i in range(1, 4)]
    for i, path in enumerate(paths, start=1):
        path.write_text(f'{{"n": {i}, "extra": true}}\n' * i)
    explicit_df = read_table(spark, list(map(str, paths)), "json", "n int")
    assert collect_sorted_rows(explicit_df) == [(1,), (2,), (2,), (3,), (3,), (3,)]
    assert [
        row[1] for row in collect_sorted_rows(files.count_rows_per_file(explicit_df))
    ] == [1, 2, 3]
    inferred_df = read_table(spark, f"{tmp_path}/*.json", "json")
    assert inferred_df.dtypes == [("extra", "boolean"), ("n", "bigint")]
    assert read_table(spark, [], "json", "n int").isEmpty()


def test_partitioned_write_creates_one_file_per_small_partition(spark, tmp_path):
    df = spark.range(600, numPartitions=6).selectExpr("id", "nullif(id % 3, 0) AS key")
    assert collect_sorted_rows(
        write_partitioned(df, str(tmp_path), ["key"])
    ) == collect_sorted_rows(df)
    assert len(list(tmp_path.glob("key=*/*.parquet"))) == 3


def test_schema_enforcement_drops_extra_columns_and_reports_all_conflicts(
    spark, tmp_path
):
    write_table(
        spark.sql("SELECT 1L AS id, 'x' AS stars, true AS extra"), str(tmp_path)
    )
    assert collect_sorted_rows(
        tables.read_with_schema(spark, str(tmp_path), "id bigint")
    ) == [(1,)]
    expected_error = (
        "stars is declared float but is string; city is declared string but is absent"
    )
    with pytest.raises(tables.SchemaConflictError, match=expected_error):
        tables.read_with_schema(
            spark, str(tmp_path), "id bigint, stars float, city string"
        )


@pytest.mark.parametrize(
    "last, found", [({"useful": pa.array([1], "int32")}, "int"), ({}, "absent")]
)
def test_schema_enforcement_detects_conflict_in_last_file(spark, tmp_path, last, found):
    for i in range(5):
        pq.write_table(
            pa.table({"id": ["a"], "useful": [1]}), tmp_path / f"{i}.parquet"
        )
    assert (
        files.deduplicate_files_by_schema(
            files.list_files(spark, str(tmp_path))
        ).count()
        == 1
    )
    pq.write_table(pa.table({"id": ["a"], **last}), tmp_path / "last [é].parquet")
    expected_error = rf"last \[é\].parquet: useful is declared bigint but is {found}"
    with pytest.raises(tables.SchemaConflictError, match=expected_error):
        tables.read_with_schema(spark, str(tmp_path), "id string, useful bigint")


def test_plain_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("n\n" + "123456789\n" * 1000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        row_counts = dict(
            collect_sorted_rows(
                count_partition_rows(read_table(spark, str(tmp_path), "csv"))
            )
        )
    assert len(row_counts) == 4 and sum(row_counts.values()) == 1000


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    materialized_df = workspace.materialize(spark.range(3), "lasting")
    with pytest.raises(KeyError), workspace.scratch(
        spark, "passing"
    ) as materialize_temp:
        [path] = materialize_temp(spark.range(1, numPartitions=1)).inputFiles()
        assert storage.exists(spark, path)
        raise KeyError
    assert not storage.exists(spark, path) and materialized_df.count() == 3


def test_catalog_registration_is_idempotent_and_copies_no_files(spark, lake):
    lake.add_partitions(
        "facts", spark.range(6).selectExpr("id", "id % 2 AS half"), ["half"]
    )
    files_before = sorted(Path(lake.root).rglob("*"))
    for _ in range(2):
        catalog.register_lake(spark, "registered", lake, ["facts"])
        assert collect_sorted_rows(
            spark.sql("SELECT count(*) FROM registered.facts WHERE half = 1")
        ) == [(3,)]
    assert sorted(Path(lake.root).rglob("*")) == files_before
    with pytest.raises(ValueError, match="already stands for"):
        catalog.register_folder(spark, "registered", "facts", lake.path("elsewhere"))


def test_column_statistics_are_stored_in_catalog(spark, lake):
    rows = [(3, "NULL", None), (-1, "b", None), (3, None, None)]
    lake.overwrite(
        "keys",
        create_inline_table(spark, rows, "number bigint, text string, unused int"),
    )
    table_name = catalog.register_folder(spark, "analyzed", "keys", lake.path("keys"))
    catalog.collect_statistics(spark, {table_name: ["number", "text", "unused"]})
    assert collect_sorted_rows(
        catalog.read_stored_statistics(spark, table_name, ["number", "text", "unused"])
    ) == [
        ("number", 3, 0, -1, 3, 2),
        ("text", 3, 1, None, None, 2),
        ("unused", 3, 3, None, None, 0),
    ]


def test_get_or_create_json_reuses_persisted_value(spark, tmp_path):
    path = f"{tmp_path}/progress/choice.json"
    assert storage.get_or_create_json(spark, path, lambda: ["é", 1]) == ["é", 1]
    assert storage.get_or_create_json(spark, path, lambda: ["other"]) == ["é", 1]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(mock_spark)


def test_overlapping_session_settings_restore_original_config(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first_context, second_context = (
        session_settings(spark, {key: value}) for value in "12"
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key, None) is None
