"""Streaming jobs that publish, archive and classify events from the raw feed."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from chatmere.operators.channels import classify_events, is_live
from chatmere.operators.codec import encode_by_topic, partition_for_key
from chatmere.operators.envelopes import parse_envelopes, extract_record_fields
from chatmere.plans.flatten import ENVELOPES_SQL, write_rejected_envelopes
from chatmere.plans.live_channels import LIVE_CHANNELS_SQL, load_target_accounts
from chatmere.records import (
    CHANNEL_ID_COL,
    FEED_COLUMNS,
    LONG,
    LINEAGE_COLUMNS,
    STRING,
    TOPICS,
    to_struct_type,
)
from chatmere.scratch import Scratch, materialize
from chatmere.session import cached
from chatmere.sinks.lake import Lake, LakeTable
from chatmere.sinks.tables import REJECTED_ENVELOPES_SPEC
from chatmere.sources.datasets import Datasets
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import DEFAULT_PARTITIONS, TopicArchive, Topics
from chatmere.streaming.runner import (
    MicroBatch,
    Progress,
    available_now_config,
    build_stream_writer,
    run_available_now,
    start_stream,
)

log = logging.getLogger(__name__)

PUBLISH_INTERVAL = "10 seconds"

UNROUTED = "unrouted"
ARCHIVE_COLUMNS = {**FEED_COLUMNS, "route": STRING, "received_date": DateType()}
# Spark's default JSON format would truncate timestamps to milliseconds.
ARCHIVE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def start_feed_publisher(
    feed: DataFrame,
    channels: DataFrame,
    registry: SchemaRegistry,
    target: Topics,
    rejects_table: LakeTable,
    progress: Progress,
    *,
    partitions: int = DEFAULT_PARTITIONS,
    topic_names: Mapping[str, str] | None = None,
) -> StreamingQuery | None:
    """Publish events from live target channels to the three topics as keyed, encoded records.

    `channels` comes from `resolve_targets` and is materialized once per run. If no channel is live, no
    stream starts and the checkpoint does not advance. The receipt ID serves as the source offset, which
    lets an archive deduplicate replayed batches. Envelopes that yield no valid record go to `rejects_table`.
    `topic_names` maps default topic names to destination topic names.
    """
    channels = materialize(channels.filter(is_live()), "live-channels")
    if channels.isEmpty():
        log.warning("no target channel is live; nothing is published")
        return None
    rejects_table.ensure()

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            target.publish(
                batch_df.filter(col("reason").isNull()), may_repeat=batch.may_repeat
            )
            write_rejected_envelopes(batch_df, rejects_table)

    classified_df = classify_events(parse_envelopes(feed), channels)
    records_and_rejects = _build_records_and_rejects(
        classified_df, registry, partitions, topic_names or {}
    )
    return start_stream(
        records_and_rejects, process_batch, progress, default_interval=PUBLISH_INTERVAL
    )


def start_feed_archive(
    feed: DataFrame, archive_dir: str, progress: Progress
) -> StreamingQuery:
    """Archive every feed row, valid or not, as JSON Lines partitioned by route and date."""
    routed_df = parse_envelopes(feed).select(
        *FEED_COLUMNS,
        coalesce("topic", lit(UNROUTED)).alias("route"),
        to_date("received_at").alias("received_date"),
    )
    writer = (
        build_stream_writer(routed_df, progress)
        .format("json")
        .options(**ARCHIVE_OPTIONS)
    )
    return writer.partitionBy("route", "received_date").start(archive_dir)


def read_feed_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived feed. Filters on `route` or `received_date` enable partition pruning."""
    return (
        spark.read.schema(to_struct_type(ARCHIVE_COLUMNS))
        .options(**ARCHIVE_OPTIONS)
        .json(archive_dir)
    )


def publish_captured_feed(
    spark: SparkSession, data_dir: str, lake: Lake
) -> TopicArchive:
    """Publish the feed events currently in `data_dir` to a topic archive alongside the lake's tables."""
    datasets = Datasets(spark, data_dir)
    archive = TopicArchive.create(spark, lake.path("topics"))
    query = start_feed_publisher(
        datasets.stream("event_feed"),
        load_target_accounts(datasets),
        datasets.registry(),
        archive,
        lake.table(REJECTED_ENVELOPES_SPEC),
        available_now_config(lake),
    )
    if query:
        query.awaitTermination()
    return archive


def feed_normalize_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed to new topics and return the published records."""
    archive = publish_captured_feed(spark, data_dir, Lake.temporary(spark))
    return archive.scan_published().select(
        col("source_offset").alias("receipt_id"),
        "topic",
        col("record_key").cast("string"),
        F.hex("record_value").alias("value_hex"),
    )


def route_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed by event type in a new directory and return the archived rows."""
    scratch = Scratch(spark, "feed-archive")
    feed = Datasets(spark, data_dir).stream("event_feed")
    stream_config = Progress(scratch.path("progress"), drain=True)
    start_feed_archive(feed, scratch.path("archive"), stream_config).awaitTermination()
    archived_df = read_feed_archive(spark, scratch.path("archive"))
    return archived_df.select(
        "receipt_id", "route", "received_date", "received_at", "payload"
    )


def live_channel_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed event with its channel's live stream ID or the reason it was excluded."""
    datasets = Datasets(spark, data_dir)
    channels = materialize(load_target_accounts(datasets), "channels")
    envelopes = parse_envelopes(datasets.stream("event_feed"))
    classified_df = classify_events(
        envelopes.filter(col("envelope").isNotNull()), channels
    )
    return run_available_now(
        classified_df.select("receipt_id", CHANNEL_ID_COL, "outcome", "stream_id")
    )


def _build_records_and_rejects(
    classified_df: DataFrame,
    registry: SchemaRegistry,
    partitions: int,
    topic_names: Mapping[str, str],
) -> DataFrame:
    """Encode admitted envelopes as topic records, and keep rejected ones with their `reason` and payload."""
    filtered_df = classified_df.filter(
        (col("outcome") == "admitted") | col("reason").isNotNull()
    )
    if topic_names:
        filtered_df = filtered_df.replace(dict(topic_names), subset=["topic"])
    structs_by_topic = {
        topic_names.get(t, t): struct("stream_id", *extract_record_fields(t))
        for t in TOPICS
    }
    reject_reason = coalesce("reason", concat(lit("missing_"), "missing_field"))
    return (
        encode_by_topic(filtered_df, registry, structs_by_topic)
        .withColumns(
            {
                "reason": reject_reason,
                "partition_id": partition_for_key(partitions),
                "arrival_ts": col("received_at"),
                "source_partition": lit(0).cast(LONG),
                "source_offset": col("receipt_id"),
                "source_checksum": xxhash64(*FEED_COLUMNS),
            }
        )
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
        .select(
            "topic",
            "partition_id",
            "arrival_ts",
            "record_key",
            "record_value",
            *LINEAGE_COLUMNS,
            *FEED_COLUMNS,
            "reason",
        )
    )


ROUTED_ENVELOPES_SQL = f"""
SELECT receipt_id, coalesce(topic, '{UNROUTED}') AS route, received_at::DATE AS received_date,
    received_at, payload
FROM ({ENVELOPES_SQL})
"""

ENVELOPE_VALIDATION_SQL = f"""
SELECT receipt_id, broadcaster_user_id,
    CASE
        WHEN coalesce(broadcaster_user_id, '') = '' THEN 'no_broadcaster'
        WHEN user_id IS NULL THEN 'not_target'
        WHEN stream_id IS NULL THEN 'offline'
        ELSE 'admitted'
    END AS outcome,
    stream_id
FROM ({ENVELOPES_SQL}) LEFT JOIN ({LIVE_CHANNELS_SQL}) ON broadcaster_user_id = user_id
WHERE doc IS NOT NULL
"""
