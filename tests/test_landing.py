"""Compare the landing jobs against plain Python implementations. All test files are synthetic."""

import csv
import io
import json
import logging
import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.operators.inspection import explain_plan
from farelake.plans.landing import compaction, discovery, loads, queries, sql
from farelake.sources import schemas
from farelake.sources.landing import filter_files_by_glob, read_landing_folder
from farelake.sources.tables import load_table
from tests.support import (
    SampleData,
    assert_same_rows,
    make_special_char_texts,
    json_records,
    query_name,
    collect_sorted_rows,
    parse_strict_json,
    make_table,
)

EDGE_CASE_JSON = [
    "",
    "[]",
    "7",
    '[{"user_id": 1}, {"user_id"',
    '{"user_id": 1} trailing',
    '\n{\n  "user_id": 1, "price": 2, "Price": 3.5, "address": {"zip_code": "007"}\n}\n',
    '[3, null, {"user_id": "1", "price": "n/a", "address": null}, [{}], {"user_id": 1.0}, {}]',
    '[{"user_id": 9223372036854775808, "address": {"coordinates": {"lat": "x", "lng": 1}}}]',
    '[{"name": 7, "uid": true, "address": {"zip_code": 12}}, null, {"address": "none", "id": 1}]',
    '[{"user_id": 2}, "", {"user_id": 3}]',
    '[{"user_id": -5, "tags": [{"a": 1}], "flag": true, "a.b": 1e2, "never": null}]',
]
EDGE_CASE_CSV = [
    "",
    "User ID,City",
    ' City ,Currency (Mode),User ID\r\n"A, ""B""",NaN,7\r\n\r\n"two\r\nlines","",7.0\r\n',
    '\n"user id",time,extra\n x ,nan,1\n-3\n,,\n',
]
JSON_FOLDERS = [
    loads.RIDE_FOLDER,
    loads.USER_FOLDER,
    loads.CARD_TOKEN_FOLDER,
    loads.SIGN_IN_FOLDER,
    "landing/too/deep/json/below/",
    "landing/a/b/xml/",
    "landing/007/_a=b %41:é*/json/",
    "landing/1.0/../json/",
    "",
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def landing(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return SampleData(data_dir)
    bodies = {
        **dict.fromkeys(JSON_FOLDERS, EDGE_CASE_JSON),
        loads.PAYMENT_FOLDER: EDGE_CASE_CSV,
    }
    files = [
        {"path": f"{folder}{index}", "body": body}
        for folder in bodies
        for index, body in enumerate(bodies[folder] * 2)
    ]
    return SampleData.of(tmp_path_factory.mktemp("odd"), landing_files=files)


def iter_source_files(landing):
    for file in landing.records("landing_files"):
        parts = file["path"].split("/")
        if len(parts) == 5 and parts[0] == "landing":
            yield file["path"], *parts[1:4], file["body"]


def iter_records(landing):
    for path, store, object_name, file_format, body in iter_source_files(landing):
        if file_format == "json":
            for position, record in enumerate(json_records(body) or [], start=1):
                yield store, object_name, path, position, record


def parse_csv_rows(body):
    return [row for row in csv.reader(io.StringIO(body, newline="")) if row]


def walk_fields(record, prefix=""):
    for name, value in record.items():
        yield prefix + name, value
        if isinstance(value, dict):
            yield from walk_fields(value, f"{prefix}{name}.")


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.user_totals, sql.USER_TOTALS),
        (queries.landed_rides, sql.LANDED_RIDES),
        (queries.flat_users, sql.FLAT_USERS),
    ],
    ids=query_name,
)
def test_query_matches_sql(spark, landing, query, expected):
    landing.check(query(spark, landing.folder), expected)


def test_file_inventory_matches_python(spark, landing):
    expected = []
    for *source, file_format, body in iter_source_files(landing):
        parsers = {"json": json_records, "csv": lambda text: parse_csv_rows(text)[1:]}
        records = parsers[file_format](body) if file_format in parsers else None
        count = None if records is None else len(records)
        expected.append((*source, file_format, len(body.encode()), count))
    assert_same_rows(
        collect_sorted_rows(queries.file_inventory(spark, landing.folder)), expected
    )


def test_payments_match_python(spark, landing):
    expected = []
    for path, *_, body in iter_source_files(landing):
        if path.startswith(loads.PAYMENT_FOLDER):
            header, *rows = parse_csv_rows(body) or [[]]
            columns = [
                re.sub("[()]", "", cell.strip().lower().replace(" ", "_"))
                for cell in header
            ]
            for row in rows:
                record = {
                    name: cell
                    for name, cell in zip(columns, row)
                    if cell not in ("", "NaN")
                }
                user_id, *other_values = map(record.get, loads.PAYMENT_COLUMNS)
                is_integer = re.fullmatch(r"[+-]?\d+", user_id or "")
                expected.append(
                    (path, int(user_id) if is_integer else None, *other_values)
                )
    assert_same_rows(
        collect_sorted_rows(queries.payments(spark, landing.folder)), expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_special_characters_round_trip(spark, line_end):
    texts = make_special_char_texts(3_000)
    buffer = io.StringIO()
    rows = list(zip(texts, reversed(texts)))
    csv.writer(buffer, lineterminator=line_end).writerows([("A", "B"), *rows])
    files_df = make_table(spark, schemas.LANDING_FILES, {"body": buffer.getvalue()})
    actual = collect_sorted_rows(
        loads.parse_csv_files(files_df, ["a", "b"]).drop("path")
    )
    assert_same_rows(actual, [(a or None, b or None) for a, b in rows])


def test_discovered_fields_match_python(spark, landing):
    types_by_field = defaultdict(list)
    for store, object_name, _, _, record in iter_records(landing):
        for path, value in walk_fields(record):
            types_by_field[store, object_name, path] += (
                [] if value is None else [type(value)]
            )

    def infer_data_type(types):
        spark_types = {
            int: "bigint",
            float: "double",
            bool: "boolean",
            dict: "struct",
            list: "array",
        }
        if len(types) == 1:
            return spark_types.get(*types, "string")
        return "double" if types == {int, float} else "string"

    expected = [
        (*field, infer_data_type(set(types)), len(types))
        for field, types in types_by_field.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.discovered_fields(spark, landing.folder)), expected
    )


def test_loads_records_partitioned_by_source(spark, landing):
    expected = []
    for *source, record in iter_records(landing):
        user_id = record.get("user_id")
        is_bigint = type(user_id) is int and abs(user_id) < 2**63
        expected.append(
            (*source, user_id if is_bigint else None, queries.DEFAULT_LOAD_TIME, record)
        )
    stored_df = queries.load_records_by_source(spark, landing.folder)
    assert_same_rows(
        [(*row[:-1], json.loads(row[-1])) for row in collect_sorted_rows(stored_df)],
        expected,
    )
    assert any(
        "/store=redis/object_name=auth/" in path for path in stored_df.inputFiles()
    )


@pytest.mark.parametrize(
    "query, folder",
    [
        (queries.sign_ins, loads.SIGN_IN_FOLDER),
        (queries.vehicles, loads.VEHICLE_FOLDER),
        (queries.subscriptions, loads.SUBSCRIPTION_FOLDER),
    ],
)
def test_schema_inference_preserves_all_records_and_values(
    spark, landing, query, folder
):
    def count_leaves(value):
        # Fields that mix objects with other types store the objects as JSON strings.
        parsed = value if isinstance(value, dict) else parse_strict_json(value)
        return (
            sum(map(count_leaves, parsed.values()))
            if isinstance(parsed, dict)
            else value is not None
        )

    expected = Counter(
        (path, count_leaves(record))
        for _, _, path, _, record in iter_records(landing)
        if path.startswith(folder)
    )
    actual = collect_sorted_rows(query(spark, landing.folder))
    assert (
        Counter((path, sum(map(count_leaves, values))) for path, *values in actual)
        == expected
    )


def test_schema_inference_widens_mixed_types(spark):
    bodies = [
        '{"n": 1, "mixed": 5, "at": {"x": true}}',
        '[{"n": 2.5, "mixed": "a", "tags": [1]}]',
    ]
    df = load_inferred_table(spark, *bodies)
    assert df.columns == ["at_x", "mixed", "n", "tags"]
    assert_same_rows(
        collect_sorted_rows(df), [(True, "5", 1.0, None), (None, "a", 2.5, ["1"])]
    )


def load_inferred_table(spark, *bodies):
    files = (
        {"path": f"landing/s/o/json/{index}", "body": body}
        for index, body in enumerate(bodies)
    )
    files_df = make_table(spark, schemas.LANDING_FILES, *files)
    return loads.parse_json_with_inferred_schema(files_df, "landing/s/o/json/").drop(
        "path"
    )


def test_object_with_too_many_keys_is_kept_as_json_string(spark):
    wide_object = {f"key {index}": {"n": index} for index in range(2_001)}
    df = load_inferred_table(
        spark, json.dumps({"id": 1, "by_key": wide_object, "at": {"x": {"y": 2}}})
    )
    [(at_x_y, by_key, record_id)] = collect_sorted_rows(df)
    assert (at_x_y, json.loads(by_key), record_id) == (2, wide_object, 1)
    df = load_inferred_table(spark, json.dumps(wide_object))
    assert [json.loads(record) for (record,) in collect_sorted_rows(df)] == [
        wide_object
    ]


def test_field_discovery_handles_deep_nesting_and_huge_integers(spark):
    nested_json = '{"a":' * 1100 + "1" + "}" * 1100
    body = f'{{"list": {"[" * 20_000}{"]" * 20_000}, "number": {"9" * 5000}, "a": {nested_json}}}'
    files_df = make_table(
        spark, schemas.LANDING_FILES, {"path": "landing/s/o/json/1", "body": body}
    )
    actual = Counter(
        row[3:] for row in collect_sorted_rows(discovery.discover_fields(files_df))
    )
    assert actual == {("array", 1): 1, ("bigint", 1): 2, ("struct", 1): 1100}


def test_card_token_counts_accept_overlapping_or_empty_path_lists(spark):
    files = [
        {"path": path, "body": '{"user_id": 4}'}
        for path in ("a/1", "a/2", "b/1", "b/2")
    ]
    files_df = make_table(spark, schemas.LANDING_FILES, *files)
    assert collect_sorted_rows(
        loads.count_card_tokens_by_user(files_df, ["a/", "a/1", "b/2"])
    ) == [(4, 3)]
    assert collect_sorted_rows(loads.count_card_tokens_by_user(files_df, [])) == []


@pytest.mark.parametrize(
    "pattern, count", [("**", 4), ("a/*.json", 1), ("a/**.json", 2), ("?/1?json", 3)]
)
def test_glob_matches_across_directories_only_with_double_star(spark, pattern, count):
    paths = ("a/1.json", "a/1xjson", "a/b/2.json", "c/1.json")
    files_df = make_table(
        spark, schemas.LANDING_FILES, *({"path": path} for path in paths)
    )
    assert filter_files_by_glob(files_df, pattern).count() == count


def test_load_rides_logs_record_and_file_counts(spark, lake, caplog):
    bodies = enumerate(["[{}, {}, {}]", "[{"])
    files = (
        {"path": f"{loads.RIDE_FOLDER}{index}", "body": body} for index, body in bodies
    )
    with caplog.at_level(logging.INFO, "farelake"):
        loads.load_rides(make_table(spark, schemas.LANDING_FILES, *files), lake)
    assert "read 3 ride records from 2 files" in caplog.text


@pytest.mark.parametrize("cores, piece_bytes", [(6, 2**27), (1, 5_000)])
def test_compaction_includes_each_file_exactly_once(
    spark, landing, tmp_path, cores, piece_bytes
):
    files_df = load_table(spark, landing.folder, "landing_files")
    report = collect_sorted_rows(
        compaction.compact(files_df, str(tmp_path), cores, piece_bytes=piece_bytes)
    )
    sizes = defaultdict(list)
    for file in landing.records("landing_files"):
        sizes[file["path"].rpartition("/")[0]].append(len(file["body"].encode()))

    assert [row[:3] for row in report] == [
        (f, len(s), sum(s)) for f, s in sorted(sizes.items())
    ]
    for (
        _,
        input_files,
        total_bytes,
        planned_files,
        target_bytes,
        written_files,
    ) in report:
        assert planned_files == min(
            input_files, max(4 * cores, math.ceil(total_bytes / piece_bytes))
        )
        assert (
            target_bytes == math.ceil(total_bytes / planned_files)
            and 1 <= written_files <= planned_files
        )
    assert sum(row[-1] for row in report) == len(list(tmp_path.rglob("*.parquet")))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).select(*files_df.columns)
    ) == collect_sorted_rows(files_df)


def test_load_parquet_merges_schemas(spark, lake, tmp_path, caplog):
    pq.write_table(pa.table({"id": ["a"], "price": [1.5]}), tmp_path / "1.parquet")
    pq.write_table(pa.table({"note": [7, 8], "id": ["b", "b"]}), tmp_path / "2.parquet")
    load_kwargs = {"expected": "id string, channel string, price double"}
    with caplog.at_level(logging.INFO, "farelake"):
        loaded_df = loads.load_parquet(
            spark, f"{tmp_path}/*.parquet", lake, **load_kwargs
        )
    assert collect_sorted_rows(loaded_df) == [
        ("a", None, 1.5, None),
        ("b", None, None, 7),
        ("b", None, None, 8),
    ]
    assert "read 3 records from 2 files in 2 partitions" in caplog.text
    assert (
        collect_sorted_rows(
            loads.load_parquet(spark, f"{tmp_path}/none*", lake, **load_kwargs)
        )
        == []
    )


@pytest.mark.parametrize("executors_list", [True, False])
def test_read_landing_folder_includes_empty_files(
    spark, tmp_path, monkeypatch, executors_list
):
    monkeypatch.setattr(
        "farelake.sources.landing.arrow_reaches", lambda _: executors_list
    )
    bodies = {
        "s/o/json/a b%20é.json": '{"é": 1}',
        "s/o/json/no bytes": "",
        "s/p/csv/c": "a\r\n",
    }
    bodies |= {"t/only/empty/files/below é": "", "top": ""}
    for name, body in (bodies | {"s/o/json/_SUCCESS": "", "s/.hidden/x": ""}).items():
        path = Path(tmp_path, "drop zone", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())
    files_df = read_landing_folder(spark, f"{tmp_path}/drop zone")
    assert collect_sorted_rows(files_df.select("path", "body")) == [
        (f"landing/{n}", b) for n, b in bodies.items()
    ]
    assert ("LocalTableScan" in explain_plan(files_df)) != executors_list
