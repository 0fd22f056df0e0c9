"""Republish stored records to topics and copy offset ranges between topic stores."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, xxhash64

from chatmere.operators.codec import encode_records, partition_for_key
from chatmere.operators.projection import with_column_evaluated_once
from chatmere.records import (
    CHAT_TOPIC,
    DELIVERY_COLUMNS,
    NOTICE_TOPIC,
    LINEAGE_COLUMNS,
    POSITION_COLUMNS,
    UPDATE_TOPIC,
)
from chatmere.scratch import Scratch
from chatmere.sources.datasets import Datasets
from chatmere.sources.offsets import get_offset_range_for_times
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import DEFAULT_PARTITIONS, TopicArchive, Topics

OUTAGE_START = "2025-03-08"
OUTAGE_END = "2025-03-13"


def republish(
    deliveries: Mapping[str, DataFrame],
    registry: SchemaRegistry,
    target: Topics,
    partitions: int = DEFAULT_PARTITIONS,
) -> None:
    """Publish each topic's decoded records with its latest schema, deduplicated by source position.

    An archive target keeps its existing records and skips any it has already received with the same source
    position and content. A schema violation fails the job, since stored records have already passed validation.
    """
    with Scratch(next(iter(deliveries.values())).sparkSession, "republish") as scratch:
        positions = [
            df.select(lit(topic).alias("topic"), *POSITION_COLUMNS)
            for topic, df in deliveries.items()
        ]
        counts = (
            reduce(DataFrame.union, positions)
            .groupBy("topic", *POSITION_COLUMNS)
            .count()
        )
        duplicate_positions = scratch.save(counts.filter("count > 1"))
        deduplicated = {
            topic: _deduplicate_by_position(
                df, duplicate_positions.filter(col("topic") == topic), scratch
            )
            for topic, df in deliveries.items()
        }
        encoded = [
            for_publishing(df, registry, topic, partitions)
            for topic, df in deduplicated.items()
        ]
        target.publish(reduce(DataFrame.unionByName, encoded))


def for_publishing(
    deliveries: DataFrame, registry: SchemaRegistry, topic: str, partitions: int
) -> DataFrame:
    """Encode deliveries for `publish`, recording their source position and checksum as lineage."""
    lineage = [
        col("partition_id"),
        col("log_offset"),
        xxhash64(*sorted(deliveries.columns)),
    ]
    encoded = encode_records(
        deliveries.withColumns(dict(zip(LINEAGE_COLUMNS, lineage))), registry, topic
    )
    error_message = concat(lit(f"a record for {topic} lacks "), "missing_field")
    return encoded.select(
        "topic",
        partition_for_key(partitions).alias("partition_id"),
        "arrival_ts",
        "record_key",
        coalesce("record_value", raise_error(error_message)).alias("record_value"),
        *LINEAGE_COLUMNS,
    )


def copy_range(
    source: Topics, target: TopicArchive, topic: str, start_time: str, end_time: str
) -> None:
    """Copy raw records between the offsets a consumer would seek to for `start_time` and `end_time`."""
    target.copy(
        source.scan(
            topic, get_offset_range_for_times(source.scan(topic), start_time, end_time)
        )
    )


def records_encode_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three record tables to new topics and return the published records."""
    datasets = Datasets(spark, data_dir)
    deliveries = {
        CHAT_TOPIC: datasets.read("chat_records"),
        NOTICE_TOPIC: datasets.read("notice_records"),
        UPDATE_TOPIC: datasets.read("update_records"),
    }
    target = TopicArchive(spark, Scratch(spark, "topics").path())
    republish(deliveries, datasets.registry(), target)
    return target.scan_published().select(
        "topic",
        "source_partition",
        "source_offset",
        col("record_key").cast("string"),
        F.hex("record_value").alias("value_hex"),
    )


def topic_range_replay(
    spark: SparkSession,
    data_dir: str,
    topic: str = CHAT_TOPIC,
    start_time: str = OUTAGE_START,
    end_time: str = OUTAGE_END,
) -> DataFrame:
    """Copy the records covering an outage to a new replay directory and return the copied records."""
    replay = TopicArchive(spark, Scratch(spark, "replay").path())
    copy_range(Datasets(spark, data_dir).topics(), replay, topic, start_time, end_time)
    return replay.scan(topic).select(
        *DELIVERY_COLUMNS,
        F.hex("record_key").alias("key_hex"),
        F.hex("record_value").alias("value_hex"),
    )


def _deduplicate_by_position(
    deliveries: DataFrame, dup_positions: DataFrame, scratch: Scratch
) -> DataFrame:
    """Remove duplicate rows, shuffling only those at positions known to have duplicates.

    The deduplicated subset is materialized so that the offset assignment pass reads only position columns.
    """
    unique, dups = (
        deliveries.join(dup_positions, list(POSITION_COLUMNS), how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = unique.union(scratch.save(dups.distinct()))
    # Without a generator in between, Spark would compile the encoder once for each side of the union.
    return with_column_evaluated_once(deduplicated, "log_offset", col("log_offset"))


OUTAGE_RECORDS_SQL = f"""
SELECT partition_id, log_offset, arrival_ts, hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM topic_log WHERE topic = 'chat_messages'
WINDOW same AS (PARTITION BY partition_id)
QUALIFY log_offset >= min(log_offset) FILTER (arrival_ts >= '{OUTAGE_START}') OVER same
    AND coalesce(log_offset < min(log_offset) FILTER (arrival_ts >= '{OUTAGE_END}') OVER same, true)
"""
