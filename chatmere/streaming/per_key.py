"""Streaming jobs that maintain exactly one row per key, using the target table as their state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chatmere.check_sql import (
    ORDER_BY_ARRIVAL_ASC,
    LABELS_TEXT,
    ORDER_BY_EVENT_TIME_DESC,
    timestamped_rows_sql,
)
from chatmere.functions.text import non_empty
from chatmere.functions.times import format_date
from chatmere.operators.dedup import filter_valid_event_time
from chatmere.operators.projection import flatten_nested_fields
from chatmere.plans.keyed import NULL_KEYS_SPEC, quarantine_null_keys
from chatmere.records import (
    ARRIVAL_ORDER,
    CHANNEL_ID_COL,
    CHATTER_ID_COL,
    DELIVERY_COLUMNS,
    LABELS_TYPE,
    STRING,
    TIMESTAMP_NTZ,
    string_columns,
)
from chatmere.sinks.lake import Lake, LakeTable, TableSpec
from chatmere.sinks.merge import append_versions, merge
from chatmere.sinks.tables import DATED_DELIVERY_COLUMNS, RAW_MESSAGES_SPEC
from chatmere.sources.datasets import Datasets
from chatmere.streaming.runner import Progress, available_now_config, start_stream

UNIQUE_MESSAGES = TableSpec(
    "unique_messages",
    DATED_DELIVERY_COLUMNS,
    partition_by=RAW_MESSAGES_SPEC.partition_by,
    key=RAW_MESSAGES_SPEC.key,
)

CURRENT_STATE = {
    CHANNEL_ID_COL: STRING,
    "updated_at": TIMESTAMP_NTZ,
    **string_columns("stream_id", "title", "language", "category_id", "category_name"),
    "content_classification_labels": LABELS_TYPE,
}
CHANNEL_STATE = TableSpec(
    "channel_state",
    {**CURRENT_STATE, **DELIVERY_COLUMNS, "update_date": STRING},
    partition_by=("update_date",),
    key=(CHANNEL_ID_COL,),
    newest_by=("updated_at", *ARRIVAL_ORDER),
)


def start_key_dedup(
    chat: DataFrame, table: LakeTable, progress: Progress
) -> StreamingQuery:
    """Deduplicate messages by channel, stream and message ID, keeping the earliest delivery.

    Each batch reads existing keys only for its own broadcasts. In-order data is simply appended;
    an earlier delivery that is processed out of order replaces the stored row.
    """
    table.ensure().companion(NULL_KEYS_SPEC).ensure()
    return start_stream(
        chat,
        lambda batch: merge(
            table, quarantine_null_keys(batch.rows, table), ARRIVAL_ORDER, "first"
        ),
        progress,
    )


def start_channel_state(
    updates: DataFrame, table: LakeTable, progress: Progress
) -> StreamingQuery:
    """Maintain the latest update per channel by event time, ignoring stale updates that arrive late.

    Each batch appends its latest update per channel without reading the table; `newest_by` picks the current row.
    """
    table.ensure()
    channel_states = (
        filter_valid_event_time(updates.filter(non_empty(CHANNEL_ID_COL)))
        .withColumns(
            {"updated_at": col("event_time"), "update_date": format_date("event_time")}
        )
        .select(*table.spec.columns)
    )
    return start_stream(
        channel_states,
        lambda batch: append_versions(
            table, table.spec.current(batch.rows), batch.number
        ),
        progress,
    )


def live_key_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream chat records into a new table of deduplicated messages and return its contents."""
    lake = Lake.temporary(spark)
    table = lake.table(UNIQUE_MESSAGES)
    chat = Datasets(spark, data_dir).stream("chat_records")
    start_key_dedup(chat, table, available_now_config(lake)).awaitTermination()
    return table.read().select(
        *table.spec.key,
        CHATTER_ID_COL,
        "message_text",
        "source_timestamp",
        "arrival_ts",
    )


def live_channel_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream updates into a new table of each channel's current state and return its contents."""
    lake = Lake.temporary(spark)
    table = lake.table(CHANNEL_STATE)
    updates = Datasets(spark, data_dir).stream("update_records")
    start_channel_state(updates, table, available_now_config(lake)).awaitTermination()
    return flatten_nested_fields(table.read().select(*CURRENT_STATE))


FIRST_DELIVERIES_SQL = f"""
SELECT broadcaster_user_id, stream_id, message_id, chatter_user_id, message_text,
    timestamp AS source_timestamp, arrival_ts
FROM chat_records
WHERE broadcaster_user_id IS NOT NULL AND stream_id IS NOT NULL AND message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY broadcaster_user_id, stream_id, message_id {ORDER_BY_ARRIVAL_ASC}) = 1
"""

CHANNEL_STATE_SQL = f"""
SELECT broadcaster_user_id, event_time AS updated_at, stream_id, title, language, category_id,
    category_name, {LABELS_TEXT} AS content_classification_labels
FROM {timestamped_rows_sql("update_records")} WHERE broadcaster_user_id <> ''
QUALIFY row_number() OVER (PARTITION BY broadcaster_user_id {ORDER_BY_EVENT_TIME_DESC}) = 1
"""
