"""Avro decoding, compared with the Avro library for Java that ships with Spark."""

import json
import random

import numpy as np
import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from farelake.functions.avro import decode_avro
from farelake.functions.avro_schema import UnsupportedAvroTypeError, avro_to_struct
from farelake.session import session_settings
from farelake.sources import schemas
from farelake.sources.inline import create_inline_table
from farelake.streaming import avro_topics, queries
from tests.support import assert_same_rows, collect_sorted_rows, make_table


def make_record_schema(record_name, **fields):
    avro_fields = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return {"type": "record", "name": record_name, "fields": avro_fields}


SHIFT_SCHEMA = json.dumps(
    make_record_schema(
        "fleet.Shift",
        small="int",
        large="long",
        hours="double",
        night="boolean",
        photo="bytes",
        start=make_record_schema("Point", lat="float", lon="float"),
        depot=["null", "Point"],
        stops={"type": "array", "items": {"type": "array", "items": "string"}},
        badge=["int", "null", "string"],
        grade={"type": "enum", "name": "Grade", "symbols": ["low", "high"]},
    )
)


class JavaAvroCodec:
    """Converts between Avro's JSON and binary encodings for a given schema."""

    def __init__(self, spark, schema_json):
        self.avro = spark._jvm.org.apache.avro
        self.buffer = spark._jvm.java.io.ByteArrayOutputStream
        self.schema = self.avro.Schema.Parser().parse(schema_json)
        self.reader = self.avro.generic.GenericDatumReader(self.schema)
        self.decoders = self.avro.io.DecoderFactory.get()

    def encode(self, value):
        datum = self.reader.read(
            None, self.decoders.jsonDecoder(self.schema, json.dumps(value))
        )
        output = self.buffer()
        encoder = self.avro.io.EncoderFactory.get().directBinaryEncoder(output, None)
        self.avro.generic.GenericDatumWriter(self.schema).write(datum, encoder)
        return bytes(output.toByteArray())

    def leaves(self, payload):
        """Return the record's leaf values in field order, or ``None`` if decoding fails."""
        try:
            datum = self.reader.read(None, self.decoders.binaryDecoder(payload, None))
        except (Py4JError, PySparkException):
            return None

        def flatten_fields(fields):
            return [
                v
                for _, inner in fields
                for v in (inner if type(inner) is list else [inner])
            ]

        text = datum.toString()
        return json.loads(
            text,
            object_pairs_hook=flatten_fields,
            parse_float=lambda f: float(np.float32(f)),
        )


def decode_payloads(spark, payloads, schema_json):
    df = create_inline_table(
        spark, enumerate(payloads), "n int, payload binary"
    ).coalesce(2)
    return [
        row[1]
        for row in collect_sorted_rows(
            df.select("n", decode_avro(col("payload"), schema_json))
        )
    ]


def read_topic_messages(sample, topic):
    """Yield (partition, offset), schema ID and payload; the last two are None for a bad header."""
    for message in sample.records("avro_messages"):
        if message["topic"] == topic:
            value = message["value"] or b""
            has_valid_header = len(value) >= 5 and value[0] == 0
            id_and_payload = (
                (int.from_bytes(value[1:5]), value[5:])
                if has_valid_header
                else (None, None)
            )
            yield (message["partition_no"], message["offset_no"]), *id_and_payload


def build_readers(spark, sample, topic):
    versions = sorted(sample.records("avro_schemas"), key=lambda row: row["version_no"])
    topic_versions = [row for row in versions if row["subject"] == f"{topic}-value"]
    return {
        row["schema_id"]: JavaAvroCodec(spark, row["schema_text"])
        for row in topic_versions
    }


def test_converts_avro_schema_to_struct_type():
    assert avro_to_struct(SHIFT_SCHEMA).simpleString() == (
        "struct<small:int,large:bigint,hours:double,night:boolean,photo:binary,"
        "start:struct<lat:float,lon:float>,depot:struct<lat:float,lon:float>,"
        "stops:array<array<string>>,badge:struct<member0:int,member1:string>,grade:string>"
    )


@pytest.mark.parametrize(
    "kind, name",
    [({"type": "map", "values": "int"}, "map"), (["null", "Chain"], "Chain")],
)
def test_unsupported_type_error_includes_type_name(kind, name):
    with pytest.raises(UnsupportedAvroTypeError, match=name):
        avro_to_struct(json.dumps(make_record_schema("Chain", part=kind)))


def test_round_trips_supported_types_and_rejects_truncated_payloads(spark):
    point = {"lat": 1.5, "lon": -2.25}
    min_record = {
        "small": -(2**31),
        "large": -(2**63),
        "hours": -0.1,
        "night": False,
        "photo": b"",
    }
    max_record = {
        "small": 2**31 - 1,
        "large": 2**63 - 1,
        "hours": 1e300,
        "night": True,
        "photo": b"\xff",
    }
    min_record |= {
        "start": point,
        "depot": None,
        "stops": [],
        "badge": None,
        "grade": "low",
    }
    max_record |= {
        "start": point,
        "depot": point,
        "stops": [["é" * 70, ""], [], ["😀"]],
        "grade": "high",
    }
    codec = JavaAvroCodec(spark, SHIFT_SCHEMA)
    min_payload = codec.encode(min_record | {"photo": ""})
    unions = {"depot": {"fleet.Point": point}, "badge": {"int": 4}}
    max_payload = codec.encode(max_record | unions | {"photo": "ÿ"})
    max_record["badge"] = {"member0": 4, "member1": None}

    truncated = [max_payload[:length] for length in range(len(max_payload))]
    actual = decode_payloads(
        spark, [min_payload, *truncated, None, max_payload + b"left over"], SHIFT_SCHEMA
    )
    assert actual == [min_record, *[None] * len(truncated), None, max_record]


def test_invalid_values_do_not_affect_other_messages(spark):
    # Synthetic cases: int overflow, negative length, invalid UTF-8 and an unknown union branch.
    malformed = [b"\xff\xff\xff\xff\x7f\0", b"\2\2\1", b"\2\2\2\xff", b"\2\4"]
    schema_json = json.dumps(
        make_record_schema("Note", id="int", text=["null", "string"])
    )
    actual = decode_payloads(spark, [*malformed, b"\2\2\2a"], schema_json)
    assert actual == [None, None, None, None, {"id": 1, "text": "a"}]


def test_fuzzed_payloads_decode_independently_without_raising(spark):
    nested_type = {
        "type": "array",
        "items": ["null", "string", {"type": "array", "items": "long"}],
    }
    schema_json = json.dumps(
        make_record_schema("Noise", parts=nested_type, flag="boolean", text="string")
    )
    rng = random.Random(3)
    alphabet = [0, 0, 0, 1, 2, 2, 3, 4, 0x41, 0x80, 0xFF]
    payloads = [bytes(rng.choices(alphabet, k=i % 24)) for i in range(1_500)]
    batched_results = decode_payloads(spark, payloads, schema_json)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert decode_payloads(spark, payloads, schema_json) == batched_results
    assert 0 < batched_results.count(None) < 1_450


@pytest.mark.parametrize("unused_versions", [1, 10_001])
def test_older_versions_are_aligned_to_latest_schema(spark, unused_versions):
    old_schema = json.dumps(
        make_record_schema("Rider", name="string", retired="boolean", id="int")
    )
    new_schema = json.dumps(
        make_record_schema("Rider", id="long", name="string", tier="string")
    )
    # No message references these versions, so their count and unsupported type must not matter.
    unused_schema = json.dumps(
        make_record_schema("Rider", tags={"type": "map", "values": "int"})
    )
    versions = [
        (1000 + i, "t-value", -i, unused_schema) for i in range(unused_versions)
    ]
    versions += [(300, "t-value", 2, new_schema), (9, "t-value", 1, old_schema)]
    registry_df = create_inline_table(spark, versions, schemas.AVRO_SCHEMAS)
    values = [b"\0\0\0\0\x09\2a\1\2", b"\0\0\0\1\x2c\4\2b\2c"]
    values += [b"\0\xff\0\0\0", b"\0\0\0\0\x09", b"\1"]
    records = (
        {"topic": "t", "offset_no": n, "value": value} for n, value in enumerate(values)
    )
    messages_df = make_table(spark, schemas.MESSAGES, *records)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        decoded_df = avro_topics.decode_with_writer_schema(
            messages_df, registry_df, "t"
        )
    assert collect_sorted_rows(decoded_df.drop("partition_no")) == [
        (0, 9, "ok", 1, "a", None),
        (1, 300, "ok", 2, "b", "c"),
        (2, 0xFF000000, "unknown_schema", None, None, None),
        (3, 9, "broken", None, None, None),
        (4, None, "broken", None, None, None),
    ]
    with pytest.raises(LookupError, match="other-value"):
        avro_topics.get_latest_schema(registry_df, "other")


@pytest.mark.parametrize(
    "query, topic, width",
    [(queries.avro_drivers, "drivers-avro", 4), (queries.avro_rides, "rides-avro", 10)],
)
def test_streams_match_java_reader(spark, sample, query, topic, width):
    *_, latest_reader = build_readers(spark, sample, topic).values()
    expected = []
    for partition_offset, _, payload in read_topic_messages(sample, topic):
        leaf_values = payload and latest_reader.leaves(payload)
        expected.append(
            (*partition_offset, bool(leaf_values), *(leaf_values or [None] * width))
        )
    assert_same_rows(collect_sorted_rows(query(spark, sample.folder)), expected)


def test_replay_with_writer_schema_matches_java_reader(spark, sample):
    readers = build_readers(spark, sample, "customers-avro")
    expected = []
    for partition_offset, schema_id, payload in read_topic_messages(
        sample, "customers-avro"
    ):
        leaf_values = (
            schema_id in readers and readers[schema_id].leaves(payload)
        ) or []
        status = (
            "ok"
            if leaf_values
            else "broken" if schema_id in (None, *readers) else "unknown_schema"
        )
        expected.append(
            (
                *partition_offset,
                schema_id,
                status,
                *leaf_values,
                *[None] * (6 - len(leaf_values)),
            )
        )
    assert_same_rows(
        collect_sorted_rows(queries.avro_customers(spark, sample.folder)), expected
    )
