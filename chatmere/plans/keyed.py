"""Upserts into chat tables that enforce a primary key."""

from pyspark.sql import DataFrame, SparkSession

from chatmere.check_sql import BADGES_TEXT, EVENT_DATE_TEXT, ORDER_BY_ARRIVAL_DESC
from chatmere.functions.text import not_null
from chatmere.operators.projection import (
    to_dated_records,
    flatten_nested_fields,
    split_by_arrival_time,
)
from chatmere.records import ARRIVAL_ORDER, CHATTER_ID_COL, POSITION_COLUMNS
from chatmere.sinks.lake import Lake, LakeTable, TableSpec
from chatmere.sinks.merge import drop_old_versions
from chatmere.sinks.tables import (
    CHAT_MESSAGES_SPEC,
    DATED_DELIVERY_COLUMNS,
    RAW_MESSAGES_SPEC,
)
from chatmere.sources.datasets import Datasets

LATEST_MESSAGES_SPEC = TableSpec(
    "latest_messages",
    DATED_DELIVERY_COLUMNS,
    partition_by=("event_date",),
    key=CHAT_MESSAGES_SPEC.key,
    newest_by=ARRIVAL_ORDER,
)
NULL_KEYS_SPEC = TableSpec(
    "null_keys",
    DATED_DELIVERY_COLUMNS,
    partition_by=("event_date",),
    key=tuple(POSITION_COLUMNS),
)

SECOND_BATCH_START = "2025-03-10"


def quarantine_null_keys(chat: DataFrame, table: LakeTable) -> DataFrame:
    """Return the dated records that have non-null channel, stream and message ids.

    The remaining records are written to the `NULL_KEYS_SPEC` companion table.
    """
    dated_df = to_dated_records(chat)
    has_key = not_null(*RAW_MESSAGES_SPEC.key)
    table.companion(NULL_KEYS_SPEC).append_new(
        dated_df.filter(~has_key).distinct(), NULL_KEYS_SPEC.key, span="arrival_ts"
    )
    return dated_df.filter(has_key)


def upsert_chat(chat: DataFrame, table: LakeTable) -> None:
    """Upsert a batch of deliveries into the table. Idempotent and independent of batch order.

    The batch's latest delivery of each message is appended, and no stored message is read or rewritten.
    Superseded rows are filtered out on read, and physically deleted by the next `drop_old_versions`.
    """
    table.ensure().companion(NULL_KEYS_SPEC).ensure()
    table.append(table.spec.current(quarantine_null_keys(chat, table)))


def chat_upsert(
    spark: SparkSession, data_dir: str, second_from: str = SECOND_BATCH_START
) -> DataFrame:
    """Upsert chat records into a new table in two batches and return the latest delivery of each message."""
    table = Lake.temporary(spark).table(LATEST_MESSAGES_SPEC)
    for batch_df in split_by_arrival_time(
        Datasets(spark, data_dir).read("chat_records"), second_from
    ):
        upsert_chat(batch_df, table)
    drop_old_versions(table)
    value_cols = [
        "stream_id",
        CHATTER_ID_COL,
        "message_text",
        "badges",
        "source_timestamp",
        "event_date",
    ]
    # The files now contain one row per key, so the read can skip deduplication.
    return flatten_nested_fields(
        table.read_stored().select(*table.spec.key, *value_cols, "arrival_ts")
    )


LATEST_MESSAGES_SQL = f"""
SELECT broadcaster_user_id, message_id, stream_id, chatter_user_id, message_text,
    {BADGES_TEXT} AS badges, timestamp AS source_timestamp, {EVENT_DATE_TEXT} AS event_date, arrival_ts
FROM chat_records
WHERE stream_id IS NOT NULL AND broadcaster_user_id IS NOT NULL AND message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY broadcaster_user_id, message_id {ORDER_BY_ARRIVAL_DESC}) = 1
"""
