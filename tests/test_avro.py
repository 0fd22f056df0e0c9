"""Test Avro decoding, encoding and schema compatibility against the Python reference and Java library."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from chatmere.audits.schemas import schema_backward_audit
from chatmere.avro import encoder
from chatmere.avro.decoder import decode_batch
from chatmere.avro.schema import (
    IncompatibleSchemaError,
    UnsupportedSchemaError,
    parse_schema,
)
from chatmere.operators.codec import decode_as_json, decode_topic, encode_records
from chatmere.records import CHAT_TOPIC
from chatmere.sources.registry import SchemaRegistry, SchemaVersion
from tests import plain_avro
from tests.comparing import assert_same_rows
from tests.made_up import chat, frame, read_rows, make_topic_record
from tests.plain_avro import write_long


def record_schema(name: str = "R", **fields) -> dict:
    avro_fields = [
        {
            "name": field_name,
            **(
                spec if isinstance(spec, dict) and "default" in spec else {"type": spec}
            ),
        }
        for field_name, spec in fields.items()
    ]
    return {"type": "record", "name": name, "fields": avro_fields}


def array_schema(items) -> dict:
    return {"type": "array", "items": items}


def decode(
    writer_schema: dict, bodies: list[bytes], reader_schema: dict | None = None
) -> list:
    writer = parse_schema(json.dumps(writer_schema))
    reader = parse_schema(json.dumps(reader_schema)) if reader_schema else writer
    schema_ids = pa.array([1] * len(bodies), pa.int64())
    return decode_batch(
        schema_ids, pa.array(bodies, pa.binary()), {1: writer}, reader
    ).to_pylist()


ALL_TYPES_SCHEMA = record_schema(
    text="string",
    note=["string", "null"],
    big="long",
    parts=array_schema(
        record_schema("Part", flag="boolean", tags=array_schema(["null", "string"]))
    ),
    extra=["null", record_schema("Extra", small="int")],
)
TEXT = st.text(max_size=80)
VALUES = st.fixed_dictionaries(
    {
        "text": TEXT,
        "note": st.none() | TEXT,
        "big": st.integers(-(2**63), 2**63 - 1),
        "parts": st.lists(
            st.fixed_dictionaries(
                {"flag": st.booleans(), "tags": st.lists(st.none() | TEXT, max_size=3)}
            ),
            max_size=3,
        ),
        "extra": st.none()
        | st.fixed_dictionaries({"small": st.integers(-(2**31), 2**31 - 1)}),
    }
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(VALUES, max_size=6))
def test_decoder_round_trips_records(values):
    assert (
        decode(
            ALL_TYPES_SCHEMA,
            [plain_avro.write(ALL_TYPES_SCHEMA, value) for value in values],
        )
        == values
    )


@settings(deadline=None, database=None, derandomize=True)
@given(VALUES, st.integers())
def test_decoder_matches_reference_on_corrupt_bodies(value, seed):
    rng = random.Random(seed)
    valid_body = plain_avro.write(ALL_TYPES_SCHEMA, value)
    bodies = [valid_body]
    for _ in range(60):
        pos = rng.randrange(len(valid_body))
        bodies.append(
            valid_body[:pos]
            + rng.randbytes(rng.randrange(3))
            + valid_body[pos + rng.randrange(3) :]
        )
    assert decode(ALL_TYPES_SCHEMA, bodies) == [
        plain_avro.decode_single_record(ALL_TYPES_SCHEMA, body) for body in bodies
    ]


def test_decodes_multi_block_arrays_with_byte_sizes():
    body = (
        write_long(1) + b"\x02" + write_long(-2) + write_long(2) + b"\x04\x06" + b"\0"
    )
    assert decode(record_schema(numbers=array_schema("int")), [body]) == [
        {"numbers": [1, 2, 3]}
    ]


# Synthetic bodies, each malformed in one way.
@pytest.mark.parametrize(
    "kind, body",
    [
        ("string", b""),
        ("string", write_long(-1)),
        ("string", write_long(2**62)),
        ("string", b"\x06\xed\xa0\x80"),
        ("string", b"\x04\xc0\x80"),
        ("string", b"\0\0"),
        ("boolean", b"\2"),
        ("int", write_long(2**31)),
        ("long", b"\xff" * 9 + b"\2"),
        ("long", b"\x80" * 10 + b"\0"),
        (["null", "int"], b"\4\0"),
        (array_schema("int"), write_long(2**40) + b"\0"),
        (array_schema("int"), write_long(-(2**63)) + b"\0\0"),
    ],
)
def test_malformed_bodies_decode_to_null(kind, body):
    assert decode(record_schema(value=kind), [body]) == [None]


def test_decoder_resolves_reader_schema_and_validates_dropped_fields():
    writer_schema = record_schema(
        gone="string", count="int", inner=record_schema("Inner", a="int")
    )
    reader_schema = record_schema(
        inner=record_schema("Inner", b={"type": "string", "default": "x"}),
        added={"type": array_schema("string"), "default": []},
        count=["null", "long"],
    )
    decoded = decode(writer_schema, [b"\2a\x06\2", b"\2\xff\x06\2"], reader_schema)
    assert decoded == [{"inner": {"b": "x"}, "added": [], "count": 3}, None]


def test_encoder_matches_reference_writer_and_java_reader(spark):
    boundary_values = [0, -1, 63, 64, -65, 8191, 8192, 2**31 - 1, -(2**31)]
    values = [
        {
            "text": "é😂" * (abs(n) % 5000),
            "note": None if n % 2 else "x" * (n % 200),
            "big": n * 2**32 + max(n, 0) * 2 + (n > 0),
            "parts": [{"flag": n > 0, "tags": [None, ""]}] * (n % 70),
            "extra": {"small": n} if n else None,
        }
        for n in boundary_values
    ]
    schema = parse_schema(json.dumps(ALL_TYPES_SCHEMA))
    df = spark.createDataFrame(values, schema.spark_type()).select(
        struct("*").alias("value")
    )
    bodies = [row[0] for row in df.select(encoder.encode("value", schema)).collect()]
    assert bodies == [plain_avro.write(ALL_TYPES_SCHEMA, value) for value in values]

    avro = spark._jvm.org.apache.avro
    java_reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(json.dumps(ALL_TYPES_SCHEMA))
    )
    for body, value in zip(bodies, values):
        decoded = java_reader.read(
            None, avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
        )
        assert json.loads(decoded.toString()) == value


def test_encode_records_fills_defaults_drops_extra_columns_and_reports_first_missing_field(
    spark,
):
    schema = record_schema(
        id="string",
        level={"type": "long", "default": 7},
        badges=array_schema(
            record_schema(
                "Badge",
                set_id="string",
                info={"type": ["null", "string"], "default": None},
            )
        ),
    )
    df = spark.createDataFrame(
        [([("vip",)], "a"), ([("vip",), (None,)], "b"), (None, "c"), (None, None)],
        "badges array<struct<set_id: string>>, id string",
    ).withColumns({"broadcaster_user_id": lit("7"), "stream_id": lit("s")})

    def encode_with_schema(latest_schema: dict):
        registry = SchemaRegistry(
            (SchemaVersion(258, "t-value", 1, json.dumps(latest_schema)),)
        )
        return encode_records(df, registry, "t").select("record_value", "missing_field")

    body = plain_avro.write(
        schema, {"id": "a", "level": 7, "badges": [{"set_id": "vip", "info": None}]}
    )
    rejected_rows = [(None, "badges.set_id"), (None, "badges"), (None, "id")]
    assert_same_rows(
        encode_with_schema(schema), [(b"\0\0\0\1\2" + body, None), *rejected_rows]
    )
    with pytest.raises(IncompatibleSchemaError):
        encode_with_schema(record_schema(id="int"))


def test_decode_as_json_escapes_only_required_characters(spark, registry, plain):
    row = make_topic_record(
        plain, CHAT_TOPIC, chat(0, message_text='"\\/\n\x1f\x7f\u2028😂')
    )
    record_json = (
        decode_as_json(frame(spark, "topic_log", [row]), registry).first().record_json
    )
    assert '"message_text":"\\"\\\\/\\n\\u001F\x7f\u2028😂"' in record_json


@pytest.mark.parametrize(
    "kind",
    ["double", ["int", "string"], {"type": "map", "values": "int"}, record_schema("E")],
)
def test_parse_schema_rejects_unsupported_types(kind):
    with pytest.raises(UnsupportedSchemaError):
        parse_schema(json.dumps(record_schema(value=kind)))


def test_resolves_named_record_references():
    schema = record_schema(
        first=record_schema("chat.Pair", a={"type": "int"}), second="Pair"
    )
    assert decode(schema, [b"\2\4"]) == [{"first": {"a": 1}, "second": {"a": 2}}]


def test_decode_topic_fails_fast_on_backward_incompatible_schema(spark):
    schemas = [record_schema(a="int"), record_schema(a="int", b="int")]
    versions = [
        SchemaVersion(9 - n, "t-value", n, json.dumps(schema))
        for n, schema in enumerate(schemas)
    ]
    with pytest.raises(IncompatibleSchemaError, match="cannot read version 0"):
        decode_topic(
            frame(spark, "topic_log", []), SchemaRegistry(tuple(versions)), "t"
        )


def test_backward_audit_matches_java_compatibility_check(spark, any_dir):
    avro = spark._jvm.org.apache.avro

    def can_read(reader: dict, writer: dict) -> bool:
        schemas = [
            avro.Schema.Parser().parse(row["schema_json"]) for row in (reader, writer)
        ]
        compatibility = avro.SchemaCompatibility.checkReaderWriterCompatibility(
            *schemas
        )
        return compatibility.getType().toString() == "COMPATIBLE"

    reference_registry = plain_avro.ReferenceRegistry(any_dir)
    headers = [
        (f"{row['topic']}-value", row["schema_id"]) for row in reference_registry.log()
    ]
    expected = [
        candidate
        | version
        | {
            "can_read": can_read(candidate, version),
            "accepted": can_read(
                candidate,
                reference_registry.entry(version["subject"].removesuffix("-value")),
            ),
            "n_records": headers.count((version["subject"], version["schema_id"])),
        }
        for candidate in read_rows(any_dir, "schema_candidates")
        for version in reference_registry.by_id.values()
        if candidate["subject"] == version["subject"]
    ]
    assert {row["can_read"] for row in expected} == {True, False}
    assert_same_rows(schema_backward_audit(spark, any_dir), expected)
