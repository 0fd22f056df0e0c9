"""Ingest all three topics together, storing each record's partition, offset and writer schema version."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatmere.functions.times import format_date, processing_time
from chatmere.operators.codec import (
    validate_records,
    decode_topic,
    get_latest_reader_schema,
    select_valid_records,
)
from chatmere.plans.quarantine import (
    quarantine_invalid_records,
    clear_decoded_raw_bytes,
)
from chatmere.records import DELIVERY_COLUMNS, TOPIC_FIELDS, TOPIC_RECORD_COLUMNS
from chatmere.session import kept_on_disk
from chatmere.sinks.lake import LakeTable
from chatmere.sinks.tables import QUARANTINE_SPEC
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import Topics
from chatmere.streaming.ingest import TopicSink, start_topic_ingest
from chatmere.streaming.runner import MicroBatch, Progress


def start_topics_ingest(
    source: Topics,
    registry: SchemaRegistry,
    tables: Mapping[str, LakeTable],
    progress: Progress,
    *,
    topic_names: Mapping[str, str] | None = None,
    readers: SchemaRegistry | None = None,
) -> StreamingQuery:
    """Ingest topics in a single stream, picking up new schema versions as they are registered.

    `tables` and `topic_names` are keyed by default topic name. Reader schemas are the latest versions at
    startup, taken from `readers` if given (for tables ahead of the registry) and otherwise from `registry`.
    """
    sinks = []
    for default_name, table in tables.items():
        topic = (topic_names or {}).get(default_name, default_name)
        reader_schema = get_latest_reader_schema(
            readers or registry, topic, TOPIC_FIELDS[default_name]
        )
        sinks.append(
            TopicSink(topic, reader_schema, table, partial(_write_landing_batch, table))
        )
    return start_topic_ingest(
        source.stream([sink.topic for sink in sinks]), registry, sinks, progress
    )


def load_topics(
    records: DataFrame, registry: SchemaRegistry, tables: Mapping[str, LakeTable]
) -> None:
    """Decode only records whose offsets are not yet in the tables, then append or quarantine them."""
    for topic, table in tables.items():
        new_df = records.filter(records.topic == topic)
        if table.ensure().holds_data():
            new_df = new_df.join(table.read(), list(table.spec.key), "left_anti")
        decoded_df = clear_decoded_raw_bytes(
            decode_topic(new_df, registry, topic, TOPIC_FIELDS[topic])
        )
        with kept_on_disk(decoded_df):
            invalid_df = decoded_df.filter("error IS NOT NULL").select(
                *TOPIC_RECORD_COLUMNS
            )
            quarantine_invalid_records(
                validate_records(invalid_df, registry, [topic]),
                table.companion(QUARANTINE_SPEC).ensure(),
            )
            # Append last, because writing to the table invalidates cached DataFrames derived from it.
            table.append(_to_landing_rows(decoded_df))


def _write_landing_batch(table: LakeTable, batch: MicroBatch) -> None:
    if batch.may_repeat:
        table.append_new(
            _to_landing_rows(batch.rows), table.spec.key, span="arrival_ts"
        )
    else:
        table.append(_to_landing_rows(batch.rows))


def _to_landing_rows(decoded_df: DataFrame) -> DataFrame:
    audit_columns = {
        "landed_at": processing_time(),
        "arrival_date": format_date("arrival_ts"),
    }
    return select_valid_records(
        decoded_df, *DELIVERY_COLUMNS, "writer_version"
    ).withColumns(audit_columns)
