"""Migration of topics to new names, re-encoding every record with the latest schema of its source subject."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from chatmere.functions.fields import fingerprint
from chatmere.operators.codec import (
    validate_records,
    decode_topic,
    select_valid_records,
    with_writer_version,
)
from chatmere.plans.quarantine import quarantine_invalid_records
from chatmere.plans.republish import for_publishing
from chatmere.records import DELIVERY_COLUMNS, POSITION_COLUMNS, TOPICS
from chatmere.sinks.lake import Lake, LakeTable
from chatmere.sinks.tables import QUARANTINE_SPEC
from chatmere.sources.datasets import Datasets
from chatmere.sources.offsets import get_full_offset_range
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import DEFAULT_PARTITIONS, TopicArchive, Topics

MIGRATED_PREFIX = "migrated_"
SOURCE_POSITION_COLUMNS = ["source_partition", "source_offset"]


class MigrationMismatchError(RuntimeError):
    """A valid source record is missing from the target topic, or decodes to different content there."""


def migrate(
    source: Topics,
    target: Topics,
    registry: SchemaRegistry,
    topic_mapping: Mapping[str, str],
    quarantine_table: LakeTable,
    partitions: int = DEFAULT_PARTITIONS,
) -> None:
    """Copy a snapshot of each source topic in `topic_mapping` to its target, rekeyed, and verify the copy.

    Target topics reuse the source topics' registry subjects and retain their existing records.
    Undecodable records are quarantined. A rerun against an archive adds only the missing records.
    """
    registry = registry.with_subjects(
        {
            new_topic: registry.subject(old_topic)
            for old_topic, new_topic in topic_mapping.items()
        }
    )
    raw_df = source.scan(
        list(topic_mapping), get_full_offset_range(source.scan(list(topic_mapping)))
    )
    quarantine_invalid_records(
        validate_records(raw_df, registry, list(topic_mapping)),
        quarantine_table.ensure(),
    )
    decoded_by_topic = {
        new_topic: decode_topic(
            raw_df.filter(raw_df.topic == old_topic), registry, old_topic
        )
        for old_topic, new_topic in topic_mapping.items()
    }
    encoded_dfs = [
        for_publishing(
            select_valid_records(decoded_df, *DELIVERY_COLUMNS),
            registry,
            new_topic,
            partitions,
        )
        for new_topic, decoded_df in decoded_by_topic.items()
    ]
    target.publish(reduce(DataFrame.unionByName, encoded_dfs))
    record_fingerprint = fingerprint(["record"])
    for new_topic, decoded_df in decoded_by_topic.items():
        migrated_df = decode_topic(
            target.scan_published(new_topic), registry, new_topic
        ).select(*SOURCE_POSITION_COLUMNS, record_fingerprint)
        if (
            not decoded_df.filter("error IS NULL")
            .select(*POSITION_COLUMNS, record_fingerprint)
            .subtract(migrated_df)
            .isEmpty()
        ):
            raise MigrationMismatchError(
                f"{new_topic} does not hold the content of its source"
            )


def topic_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the three topics and return each migrated record with its source position and schema version."""
    datasets = Datasets(spark, data_dir)
    lake = Lake.temporary(spark)
    source = datasets.topics()
    target = TopicArchive.create(spark, lake.path("topics"))
    registry = datasets.registry()
    migrate(
        source,
        target,
        registry,
        {topic: MIGRATED_PREFIX + topic for topic in TOPICS},
        lake.table(QUARANTINE_SPEC),
    )
    source_df = with_writer_version(source.scan(), registry)
    versions_df = source_df.select(
        concat(lit(MIGRATED_PREFIX), "topic"), *POSITION_COLUMNS, "writer_version"
    )
    return (
        target.scan_published()
        .join(
            versions_df.toDF("topic", *SOURCE_POSITION_COLUMNS, "source_version"),
            ["topic", *SOURCE_POSITION_COLUMNS],
        )
        .select(
            "topic",
            *SOURCE_POSITION_COLUMNS,
            "source_version",
            col("record_key").cast("string"),
            F.hex("record_value").alias("value_hex"),
            *POSITION_COLUMNS,
        )
    )
