"""Strict JSON decoding, compared with Python's parser. All malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql.types import DoubleType, StringType, StructType

from farelake.operators.inspection import explain_plan
from farelake.operators.json_text import (
    with_json_object,
    with_json_records,
    with_typed_records,
)
from farelake.sources.inline import to_struct_type, create_inline_table
from farelake.sources.tables import load_table
from tests.support import json_records, collect_sorted_rows, parse_strict_json

SCHEMA = "id string, name string, seats bigint, fare double, at struct<lat: double, city: string>"

VALUES = [
    *("7", "-7", "2.5", "1e2", "9223372036854775807", "9223372036854775808"),
    *(
        "true",
        "null",
        "[]",
        "[1, {}]",
        "{}",
        '{"lat": 1, "city": "X"}',
        '{"lat": "n", "city": 5}',
    ),
    *('"7"', '""', '"NaN"', '"true"', '"[1]"', '"{"', r'"é\n😀"', '"é😀"'),
]

VALID_JSON = '{"id": 1, "name": "a", "at": {"lat": 2.5}, "fare": 3}'
MALFORMED = [
    *(VALID_JSON[:length] for length in range(len(VALID_JSON))),
    *(
        VALID_JSON + suffix
        for suffix in (" x", "}", ",", "]", ",null", VALID_JSON, " \n")
    ),
    *(
        None,
        "null",
        "7",
        '"text"',
        f"[{VALID_JSON}]",
        "{'id': 1}",
        "{id: 1}",
        '{"id": 1,}',
    ),
    *('{"fare": NaN}', '{"seats": 01}', '{"name": "line\nbreak"}', r'{"name": "\x"}'),
    *('{"id": 1}],"values":[{"id": 2}', '{"id": 1},null],"other":[1', '{"id": 1},{}]}'),
]


def coerce_to_type(value, data_type, is_id=False):
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            f.name: coerce_to_type(value.get(f.name), f.dataType, f.name == "id")
            for f in data_type
        }
    is_number = type(value) in (int, float)
    if isinstance(data_type, StringType):
        return str(value) if isinstance(value, str) or (is_id and is_number) else None
    if isinstance(data_type, DoubleType):
        return float(value) if is_number else None
    return value if type(value) is int and abs(value) < 2**63 else None


def assert_decoded_like_python(spark, texts):
    schema = to_struct_type(SCHEMA)
    df = create_inline_table(spark, enumerate(texts), "n int, text string")
    decoded_df = with_json_object(df, "text", schema, "record", ids=["id"])
    for _, text, record in collect_sorted_rows(decoded_df):
        assert record == coerce_to_type(parse_strict_json(text), schema), text


def test_type_mismatch_does_not_affect_other_fields(spark):
    rng = random.Random(1)
    field_names = [*to_struct_type(SCHEMA).names, "extra", "NAME"]

    def make_random_object():
        fields = (
            f'"{name}": {rng.choice(VALUES)}' for name in rng.sample(field_names, 5)
        )
        return "{" + ", ".join(fields) + "}"

    assert_decoded_like_python(spark, [make_random_object() for _ in range(1500)])


def test_decodes_only_a_single_complete_object(spark):
    assert_decoded_like_python(spark, [VALID_JSON, *MALFORMED])


def test_json_records_extracts_objects_only_from_valid_documents(spark):
    mixed_array = r'[1, {"a": [{}]}, null, "{\"b\": 2}", "{}", [{"c": 3}], {}]'
    bodies = [
        *MALFORMED,
        "[]",
        f"\n [{VALID_JSON},\n{VALID_JSON}] ",
        f"[{VALID_JSON}, {{",
        f"{VALID_JSON},{VALID_JSON}",
    ]
    bodies += [mixed_array, r'[{"a": 1, "a": "\"{"}, "{", "\u007B}"]']
    df = create_inline_table(spark, enumerate(bodies), "n int, body string")
    for _, body, records in collect_sorted_rows(
        with_json_records(df, "body", "records")
    ):
        expected = json_records(body)
        assert (
            records and [json.loads(record) for record in records]
        ) == expected, body


def test_typed_records_skip_non_objects_and_truncated_documents(spark):
    rng = random.Random(2)
    schema = to_struct_type("seats bigint, at struct<lat: double>")

    def make_random_element():
        record = f'{{"at": {rng.choice(VALUES)}, "seats": {rng.choice(VALUES)}}}'
        return rng.choice([record, record, record, rng.choice(VALUES)])

    arrays = [
        f"[{', '.join(make_random_element() for _ in range(i % 5))}]"
        for i in range(600)
    ]
    truncated = [body[: rng.randrange(len(body))] for body in arrays]
    bodies = [
        *arrays,
        *truncated,
        *MALFORMED,
        *(make_random_element() for _ in range(50)),
    ]
    df = create_inline_table(spark, enumerate(bodies), "n int, body string")
    for _, body, records in collect_sorted_rows(
        with_typed_records(df, "body", schema, "records")
    ):
        expected = json_records(body)
        assert records == (
            expected and [coerce_to_type(record, schema) for record in expected]
        ), body


def test_duplicate_keys_do_not_bypass_type_validation(spark):
    texts = [
        '{"id": true, "x": 1, "x": 2}',
        '{"name": "a", "name": 5}',
        '{"name": 5, "name": "5"}',
    ]
    assert_decoded_like_python(spark, texts)


@pytest.mark.parametrize(
    "extra", ["[" * 1100 + "]" * 1100, "9" * 1100], ids=["deep", "long"]
)
def test_decodes_valid_records_that_exceed_parser_limits(spark, extra):
    text = f'{{"id":"7","name":true,"extra":{extra},"seats":2}}'
    assert_decoded_like_python(spark, [text])
    df = create_inline_table(
        spark, [(f'[1, "]", {text}, [{{}}], {{}}]',)], "body string"
    )
    assert collect_sorted_rows(
        with_json_records(df, "body", "records").select("records")
    ) == [([text, "{}"],)]
    typed_df = with_typed_records(df, "body", to_struct_type("seats bigint"), "records")
    assert collect_sorted_rows(typed_df.select("records.seats")) == [([2, None],)]


def test_long_string_is_not_truncated(spark):
    body_expr = (
        """concat('{"name": "', repeat('x', 21000000 + int(id)), '"}') AS body"""
    )
    df = spark.range(1).selectExpr(body_expr)
    decoded_df = with_json_object(df, "body", to_struct_type("name string"), "record")
    assert collect_sorted_rows(decoded_df.selectExpr("length(record.name)")) == [
        (21_000_000,)
    ]


def test_json_is_not_reparsed_for_each_field_reference(spark, data_dir):
    messages_df = load_table(spark, data_dir, "ride_messages")
    decoded_df = with_json_object(
        messages_df, "value", to_struct_type(SCHEMA), "record"
    ).select("record.*")
    plan = explain_plan(decoded_df.filter("id = '1' AND fare > 2"))
    # The second from_json is a fallback that reparses only the few ambiguous inputs.
    assert plan.count("from_json(") == 2
    assert "ReadSchema: struct<value:binary>" in plan
