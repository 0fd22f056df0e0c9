"""Backfill of the date-partitioned chat table from the full chat topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, count

from chatmere.operators.codec import (
    validate_records,
    decode_topic,
    select_valid_records,
)
from chatmere.operators.projection import (
    to_dated_records,
    flatten_nested_fields,
    drop_null_stream_ids,
)
from chatmere.plans.quarantine import quarantine_invalid_records
from chatmere.records import CHAT_FIELDS, CHAT_TOPIC, to_struct_type
from chatmere.sinks.lake import Lake, LakeTable
from chatmere.sinks.tables import CHAT_MESSAGES_SPEC, QUARANTINE_SPEC
from chatmere.sources.datasets import Datasets
from chatmere.sources.offsets import get_full_offset_range
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import Topics

log = logging.getLogger(__name__)

SAMPLE_COLUMNS = ("broadcaster_user_name", "message_text", "timestamp")
SAMPLE_SIZE = 2


@dataclass(frozen=True)
class BackfillReport:
    """Backfill results. `table_rows` includes earlier loads, and is None if the load was skipped."""

    valid_rows: int
    sample: list[Row]
    table_rows: int | None


def backfill(
    source: Topics, registry: SchemaRegistry, table: LakeTable, topic: str = CHAT_TOPIC
) -> BackfillReport:
    """Append every decodable chat record that has a stream id. Not idempotent: a rerun adds duplicates.

    The offset range is pinned first, so every pass sees the same records even while the topic grows.
    Nothing is cached: sampling stops at the first valid records, rows are counted during the write, and
    invalid records are found by a pass that materializes no fields. If there are no valid records, the
    table is not created.
    """
    raw_df = source.scan(topic, get_full_offset_range(source.scan(topic)))
    preview_df = select_valid_records(
        decode_topic(raw_df, registry, topic, ["stream_id", *SAMPLE_COLUMNS])
    )
    sample = drop_null_stream_ids(preview_df).select(*SAMPLE_COLUMNS).take(SAMPLE_SIZE)
    invalid_df = validate_records(raw_df, registry, [topic]).filter(
        col("error").isNotNull()
    )
    if sample or not invalid_df.isEmpty():
        quarantine_invalid_records(
            invalid_df, table.companion(QUARANTINE_SPEC).ensure()
        )
    if not sample:
        log.warning("the topic holds no valid record; nothing is loaded")
        return BackfillReport(0, [], None)

    log.info("the topic holds valid records, such as %s", sample)
    valid_df = drop_null_stream_ids(
        select_valid_records(decode_topic(raw_df, registry, topic, CHAT_FIELDS))
    )
    observation = Observation()
    table.ensure().append(
        to_dated_records(valid_df.observe(observation, count("*").alias("rows")))
    )
    report = BackfillReport(observation.get["rows"], sample, table.read().count())
    log.info(
        "loaded %d records; %s now holds %d rows",
        report.valid_rows,
        table.name,
        report.table_rows,
    )
    return report


def read_loaded_rows(table: LakeTable) -> DataFrame:
    """Read the table, or return an empty DataFrame if the backfill did not create it."""
    if table.exists():
        return table.read()
    return table.spark.createDataFrame([], to_struct_type(table.spec.columns))


def preview_backfill(chat_df: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Return an arbitrary sample of the rows a backfill would load, each with the total valid row count."""
    valid_df = drop_null_stream_ids(chat_df)
    valid_count = valid_df.agg(count("*")).scalar()
    return (
        valid_df.select(*SAMPLE_COLUMNS)
        .limit(sample_size)
        .withColumn("n_valid", valid_count)
    )


def chat_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chat topic into a new date-partitioned table and return its rows."""
    datasets = Datasets(spark, data_dir)
    table = Lake.temporary(spark).table(CHAT_MESSAGES_SPEC)
    backfill(datasets.topics(), datasets.registry(), table)
    return flatten_nested_fields(read_loaded_rows(table))


def source_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two valid chat rows and the valid row count as a preview before loading."""
    return preview_backfill(Datasets(spark, data_dir).read("chat_records"))
