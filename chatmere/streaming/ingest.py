"""Exactly-once ingestion of topics into the raw tables.

Each job decodes a micro-batch once, appends valid records to its table and writes invalid ones to
the associated quarantine table. The reader schema is fixed at job startup, but the registry is
reloaded for every batch, so producers can switch to a new schema version at any time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from chatmere.avro.schema import AvroType
from chatmere.functions.times import MINUTE, processing_time
from chatmere.operators.codec import (
    decode_with_schema,
    get_latest_reader_schema,
    select_valid_records,
)
from chatmere.operators.dedup import deduplicate_per_window
from chatmere.operators.projection import (
    to_dated_records,
    to_storage_schema,
    flatten_nested_fields,
)
from chatmere.plans.quarantine import (
    quarantine_invalid_records,
    clear_decoded_raw_bytes,
)
from chatmere.records import (
    CHAT_FIELDS,
    CHAT_TOPIC,
    NOTICE_FIELDS,
    NOTICE_TOPIC,
    POSITION_COLUMNS,
    UPDATE_FIELDS,
    UPDATE_TOPIC,
)
from chatmere.session import cached
from chatmere.sinks.lake import Lake, LakeTable
from chatmere.sinks.tables import (
    CHANNEL_UPDATES_SPEC,
    NOTIFICATIONS_SPEC,
    QUARANTINE_SPEC,
    RAW_MESSAGES_SPEC,
    RAW_MESSAGES_WINDOWED_SPEC,
    STORED_CHAT_COLUMNS,
)
from chatmere.sources.datasets import Datasets
from chatmere.sources.offsets import checkpoint_initial_offsets, get_committed_offsets
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import Topics
from chatmere.streaming.runner import (
    MicroBatch,
    Progress,
    available_now_config,
    start_stream,
)
from chatmere.streaming.windows import FINGERPRINTS, append_unseen

INGEST_GROUP = "stream_ingest"
INGEST_INTERVAL = "5 minutes"
WINDOWED_INTERVAL = "1 minute"
WINDOWED_INITIAL_START_DATE = "2025-03-05"
START_OFFSETS = "start_offsets"


@dataclass(frozen=True)
class TopicSink:
    """A topic with its reader schema, target table and callback for writing decoded batches."""

    topic: str
    reader: AvroType
    table: LakeTable
    land: Callable[[MicroBatch], None]


def start_topic_ingest(
    records: DataFrame,
    registry: SchemaRegistry,
    sinks: Sequence[TopicSink],
    progress: Progress,
    default_interval: str = INGEST_INTERVAL,
) -> StreamingQuery:
    """Decode each micro-batch with a refreshed registry, writing valid records and quarantining the rest."""
    quarantine_tables = [
        sink.table.ensure().companion(QUARANTINE_SPEC).ensure() for sink in sinks
    ]

    def process_batch(batch: MicroBatch) -> None:
        writer_registry = registry.reloaded()
        for sink, quarantine_table in zip(sinks, quarantine_tables):
            topic_df = batch.rows.filter(col("topic") == sink.topic)
            decoded_df = clear_decoded_raw_bytes(
                decode_with_schema(topic_df, writer_registry, sink.topic, sink.reader)
            )
            with cached(decoded_df):
                sink.land(replace(batch, rows=decoded_df))
                quarantine_invalid_records(decoded_df, quarantine_table)

    return start_stream(
        records, process_batch, progress, default_interval=default_interval
    )


def start_chat_ingest(
    source: Topics,
    registry: SchemaRegistry,
    table: LakeTable,
    progress: Progress,
    *,
    topic: str = CHAT_TOPIC,
    commits: DataFrame | None = None,
    group: str = INGEST_GROUP,
) -> StreamingQuery:
    """Ingest every chat record with its processing time.

    The first run starts from the consumer group's committed offsets in `commits`, falling back to
    the earliest offsets. Later runs resume from the job's checkpoint.
    """
    start_offsets = None
    if commits is not None:
        start_offsets = checkpoint_initial_offsets(
            get_committed_offsets(commits, group, topic), progress.path(START_OFFSETS)
        )

    def write_batch(batch: MicroBatch) -> None:
        valid_df = to_storage_schema(
            select_valid_records(batch.rows, "processing_time")
        )
        _append_idempotently(table, valid_df, batch, span="processing_time")

    records = source.stream(topic, start_offsets).withColumn(
        "processing_time", processing_time()
    )
    sink = TopicSink(
        topic,
        get_latest_reader_schema(registry, topic, CHAT_FIELDS),
        table,
        write_batch,
    )
    return start_topic_ingest(records, registry, [sink], progress)


def start_windowed_chat_ingest(
    source: Topics,
    registry: SchemaRegistry,
    table: LakeTable,
    progress: Progress,
    *,
    topic: str = CHAT_TOPIC,
    first_start: str | None = None,
    window_seconds: int = MINUTE,
) -> StreamingQuery:
    """Ingest chat records after the backlog, dropping exact duplicates within each arrival-time window.

    The backlog ends at `first_start`, or at the first run if it is unset. Each batch is checked only
    against the stored fingerprints for the hours of its windows. No state is retained for closed
    windows and, unlike with a watermark, records are never dropped for arriving out of order.
    """
    table.ensure().companion(FINGERPRINTS).ensure()

    def write_batch(batch: MicroBatch) -> None:
        valid_df = to_storage_schema(select_valid_records(batch.rows, "arrival_ts"))
        deduplicated_df = deduplicate_per_window(
            valid_df, STORED_CHAT_COLUMNS, "arrival_ts", window_seconds
        ).withColumn("processing_time", greatest(processing_time(), "window_start"))
        append_unseen(table, deduplicated_df, list(STORED_CHAT_COLUMNS), batch)

    records = source.stream_new(topic, progress.path(START_OFFSETS), first_start)
    sink = TopicSink(
        topic,
        get_latest_reader_schema(registry, topic, CHAT_FIELDS),
        table,
        write_batch,
    )
    return start_topic_ingest(records, registry, [sink], progress, WINDOWED_INTERVAL)


def start_notification_ingest(
    source: Topics,
    registry: SchemaRegistry,
    table: LakeTable,
    progress: Progress,
    *,
    topic: str = NOTICE_TOPIC,
) -> StreamingQuery:
    """Ingest every notification with its partition and offset, keeping badges and resub nested."""

    def write_batch(batch: MicroBatch) -> None:
        _append_idempotently(
            table,
            to_storage_schema(select_valid_records(batch.rows, *POSITION_COLUMNS)),
            batch,
        )

    sink = TopicSink(
        topic,
        get_latest_reader_schema(registry, topic, NOTICE_FIELDS),
        table,
        write_batch,
    )
    return start_topic_ingest(source.stream(topic), registry, [sink], progress)


def start_update_ingest(
    source: Topics,
    registry: SchemaRegistry,
    table: LakeTable,
    progress: Progress,
    *,
    topic: str = UPDATE_TOPIC,
) -> StreamingQuery:
    """Ingest every channel update, with its topic partition and offset, into its event-date partition."""

    def write_batch(batch: MicroBatch) -> None:
        _append_idempotently(
            table,
            to_dated_records(select_valid_records(batch.rows, *POSITION_COLUMNS)),
            batch,
        )

    sink = TopicSink(
        topic,
        get_latest_reader_schema(registry, topic, UPDATE_FIELDS),
        table,
        write_batch,
    )
    return start_topic_ingest(source.stream(topic), registry, [sink], progress)


def chat_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the chat topic into a new raw table, starting from the consumer group's committed offsets."""
    datasets = Datasets(spark, data_dir)
    lake = Lake.temporary(spark)
    table = lake.table(RAW_MESSAGES_SPEC)
    start_chat_ingest(
        datasets.topics(),
        datasets.registry(),
        table,
        available_now_config(lake),
        commits=datasets.read("group_offsets"),
    ).awaitTermination()
    return flatten_nested_fields(table.read())


def chat_windowed_ingest(
    spark: SparkSession, data_dir: str, first_start: str = WINDOWED_INITIAL_START_DATE
) -> DataFrame:
    """Ingest the chat topic from `first_start` into a new table, deduplicating within one-minute windows."""
    datasets = Datasets(spark, data_dir)
    lake = Lake.temporary(spark)
    table = lake.table(RAW_MESSAGES_WINDOWED_SPEC)
    start_windowed_chat_ingest(
        datasets.topics(),
        datasets.registry(),
        table,
        available_now_config(lake),
        first_start=first_start,
    ).awaitTermination()
    return flatten_nested_fields(table.read())


def notification_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the notification topic into a new table and return its contents."""
    datasets = Datasets(spark, data_dir)
    lake = Lake.temporary(spark)
    table = lake.table(NOTIFICATIONS_SPEC)
    start_notification_ingest(
        datasets.topics(), datasets.registry(), table, available_now_config(lake)
    ).awaitTermination()
    return flatten_nested_fields(table.read())


def channel_update_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the channel-update topic into a new table and return its contents."""
    datasets = Datasets(spark, data_dir)
    lake = Lake.temporary(spark)
    table = lake.table(CHANNEL_UPDATES_SPEC)
    start_update_ingest(
        datasets.topics(), datasets.registry(), table, available_now_config(lake)
    ).awaitTermination()
    return flatten_nested_fields(table.read())


def _append_idempotently(
    table: LakeTable, df: DataFrame, batch: MicroBatch, span: str | None = None
) -> None:
    """Append rows without duplicating them on replay. Offsets or batch timestamps make them unique across batches."""
    if batch.may_repeat:
        table.append_again(df, span)
    else:
        table.append(df)
