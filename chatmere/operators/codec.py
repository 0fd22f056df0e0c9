"""Avro encoding and decoding of topic records.

The wire format is magic byte 0, the four-byte big-endian writer schema id, and one Avro record.
Headers are parsed with native Spark expressions. Only the bodies are sent to Python, in Arrow
batches, and only the requested fields are returned.
"""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    crc32,
    length,
    lit,
    struct,
    substr,
    substring,
    to_json,
    when,
)

from chatmere.avro import decoder, encoder, schema
from chatmere.avro.schema import (
    AvroType,
    IncompatibleSchemaError,
    UnsupportedSchemaError,
)
from chatmere.functions.fields import message_key
from chatmere.operators.projection import with_column_evaluated_once
from chatmere.sources.registry import SchemaRegistry, SchemaVersion

MAGIC_BYTE = b"\0"
SCHEMA_ID_BYTES = 4
HEADER_BYTES = len(MAGIC_BYTE) + SCHEMA_ID_BYTES

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(schema)
cloudpickle.register_pickle_by_value(decoder)


def extract_schema_id(value: Column | str = "record_value") -> Column:
    """Return the schema id from a value's header, or null if it has no valid header."""
    has_header = (length(value) >= HEADER_BYTES) & (
        substring(value, 1, 1) == lit(MAGIC_BYTE)
    )
    return when(
        has_header,
        conv(F.hex(substring(value, 2, SCHEMA_ID_BYTES)), 16, 10).cast("long"),
    )


def decode_topic(
    records: DataFrame,
    registry: SchemaRegistry,
    topic: str,
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """Decode a topic's records into its latest schema, regardless of writer version.

    Adds `schema_id`, `writer_version`, `record` and `error`; exactly one of the last two is null.
    If `fields` is given, the record contains only those fields, but the whole body is still validated.
    """
    return decode_with_schema(
        records, registry, topic, get_latest_reader_schema(registry, topic, fields)
    )


def get_latest_reader_schema(
    registry: SchemaRegistry, topic: str, fields: Iterable[str] | None = None
) -> AvroType:
    """Return the latest schema, optionally pruned to `fields`. Raise unless it can read every version."""
    reader_schema = registry.latest(topic).schema
    if fields is not None:
        reader_schema = reader_schema.only(list(fields))
    for writer in registry.versions(topic):
        if not reader_schema.can_read(writer.schema):
            raise IncompatibleSchemaError(
                f"the latest schema of {writer.subject} cannot read version {writer.version}"
            )
    return reader_schema


def decode_with_schema(
    records: DataFrame, registry: SchemaRegistry, topic: str, reader_schema: AvroType
) -> DataFrame:
    """Like `decode_topic`, with a fixed reader schema. Incompatible versions get `unknown_schema`."""

    def is_compatible(writer: SchemaVersion) -> bool:
        try:
            return reader_schema.can_read(writer.schema)
        except UnsupportedSchemaError:
            return False

    versions = list(filter(is_compatible, registry.versions(topic)))
    decoded = with_column_evaluated_once(
        _with_header_columns(records, {topic: versions}),
        "record",
        _decode_body(versions, reader_schema),
    )
    return decoded.withColumn(
        "error", _classify_decode_error(col("record").isNotNull())
    )


def select_valid_records(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `extra_columns` and the record fields from rows that `decode_topic` decoded successfully."""
    return decoded.filter(col("record").isNotNull()).select(*extra_columns, "record.*")


def validate_records(
    records: DataFrame, registry: SchemaRegistry, topics: Sequence[str] = ()
) -> DataFrame:
    """Add `schema_id`, `writer_version` and `error` for `topics` (default: all) without materializing fields."""
    topics = topics or registry.topics
    versions = registry.versions(*topics)
    writer_schemas = {version.schema_id: version.schema for version in versions}

    @arrow_udf("boolean")
    def check_avro(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return decoder.decode_batch(
            schema_ids, bodies, writer_schemas, AvroType("record")
        ).is_valid()

    validated = with_column_evaluated_once(
        _with_header_columns(records, _get_versions_by_topic(registry, topics)),
        "_intact",
        check_avro(_known_schema_id(versions), _extract_body()),
    )
    return validated.withColumn("error", _classify_decode_error(col("_intact"))).drop(
        "_intact"
    )


def with_writer_version(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Add `schema_id` and `writer_version` to records of any topic, reading only their headers."""
    return _with_header_columns(
        records, _get_versions_by_topic(registry, registry.topics)
    )


def decode_as_json(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Add `record_json`: each record decoded with its writer schema, or null if decoding fails."""
    versions = registry.versions(*registry.topics)
    json_exprs = [
        to_json(_decode_body([version], version.schema), {"ignoreNullFields": "false"})
        for version in versions
    ]
    return with_writer_version(records, registry).withColumn(
        "record_json", coalesce(*json_exprs, lit(None).cast("string"))
    )


def encode_by_topic(
    df: DataFrame, registry: SchemaRegistry, records_by_topic: Mapping[str, Column]
) -> DataFrame:
    """Add `record_key`, and encode the struct for each row's `topic` as `record_value`.

    The struct is first conformed to the topic's latest schema. If a required field is still null,
    the value is null and `missing_field` names that field.
    """
    input_schema = df.select(*records_by_topic.values()).schema
    conformed, values, missing_fields = {}, [], []
    for (topic, record), field in zip(records_by_topic.items(), input_schema):
        latest = registry.latest(topic)
        is_topic = col("topic") == topic
        name = f"_record_{latest.schema_id}"
        header = lit(MAGIC_BYTE + latest.schema_id.to_bytes(SCHEMA_ID_BYTES, "big"))
        conformed[name] = when(
            is_topic, encoder.conform_to_schema(record, field.dataType, latest.schema)
        )
        values.append(
            when(is_topic, concat(header, encoder.encode(name, latest.schema)))
        )
        missing_fields.append(
            when(is_topic, encoder.missing_field(name, latest.schema))
        )
    encoded = {
        "record_key": message_key().cast("binary"),
        "record_value": coalesce(*values),
        "missing_field": coalesce(*missing_fields),
    }
    return df.withColumns(conformed).withColumns(encoded).drop(*conformed)


def encode_records(df: DataFrame, registry: SchemaRegistry, topic: str) -> DataFrame:
    """Apply `encode_by_topic` to a DataFrame whose columns are a single topic's record fields."""
    return encode_by_topic(
        df.withColumn("topic", lit(topic)), registry, {topic: struct(*df.columns)}
    )


def partition_for_key(num_partitions: int | Column) -> Column:
    """Return a record's partition, determined only by the hash of its key."""
    return crc32("record_key") % num_partitions


def _get_versions_by_topic(
    registry: SchemaRegistry, topics: Sequence[str]
) -> dict[str, list[SchemaVersion]]:
    return {topic: registry.versions(topic) for topic in topics}


def _with_header_columns(
    records: DataFrame, versions_by_topic: Mapping[str, list[SchemaVersion]]
) -> DataFrame:
    version_exprs = [
        when(
            (col("schema_id") == entry.schema_id) & (col("topic") == topic),
            entry.version,
        )
        for topic, entries in versions_by_topic.items()
        for entry in entries
    ]
    return records.withColumn("schema_id", extract_schema_id()).withColumn(
        "writer_version", coalesce(*version_exprs, lit(None).cast("int"))
    )


def _decode_body(versions: list[SchemaVersion], reader_schema: AvroType) -> Column:
    writer_schemas = {version.schema_id: version.schema for version in versions}

    @arrow_udf(reader_schema.spark_type())
    def read_avro(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return decoder.decode_batch(schema_ids, bodies, writer_schemas, reader_schema)

    return read_avro(_known_schema_id(versions), _extract_body())


def _known_schema_id(versions: list[SchemaVersion]) -> Column:
    is_known = col("schema_id").isin([version.schema_id for version in versions])
    return when(col("writer_version").isNotNull() & is_known, col("schema_id"))


def _extract_body() -> Column:
    return substr("record_value", lit(HEADER_BYTES + 1))


def _classify_decode_error(is_body_valid: Column) -> Column:
    return (
        when(col("record_value").isNull(), "no_value")
        .when(col("schema_id").isNull(), "bad_header")
        .when(col("writer_version").isNull(), "unknown_schema")
        .when(~is_body_valid, "bad_body")
    )
