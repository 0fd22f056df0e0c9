"""Specs for the raw tables shared by multiple jobs."""

from chatmere.records import (
    CHANNEL_ID_COL,
    CHAT_FIELDS,
    DELIVERY_COLUMNS,
    FEED_COLUMNS,
    INT,
    LONG,
    NOTICE_FIELDS,
    POSITION_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    TOPIC_FIELDS,
    TOPIC_RECORD_COLUMNS,
    UPDATE_FIELDS,
    Columns,
    string_columns,
)
from chatmere.sinks.lake import TableSpec
from chatmere.sinks.writing import MIB


def to_stored_fields(fields: Columns) -> Columns:
    """Map record fields to table columns, renaming `timestamp` to `source_timestamp`."""
    return {
        "source_timestamp" if name == "timestamp" else name: dtype
        for name, dtype in fields.items()
    }


STORED_CHAT_COLUMNS = to_stored_fields(CHAT_FIELDS)
DATED_DELIVERY_COLUMNS = {
    **STORED_CHAT_COLUMNS,
    **DELIVERY_COLUMNS,
    "event_date": STRING,
}

CHAT_MESSAGES_SPEC = TableSpec(
    "chat_messages",
    {**STORED_CHAT_COLUMNS, "event_date": STRING},
    partition_by=(CHANNEL_ID_COL, "event_date"),
    key=(CHANNEL_ID_COL, "message_id"),
)

RAW_MESSAGES_SPEC = TableSpec(
    "raw_messages",
    {**STORED_CHAT_COLUMNS, "processing_time": TIMESTAMP_NTZ},
    partition_by=(CHANNEL_ID_COL, "stream_id"),
    key=(CHANNEL_ID_COL, "stream_id", "message_id"),
    file_bytes=512 * MIB,
)

RAW_MESSAGES_WINDOWED_SPEC = TableSpec(
    "raw_messages_windowed",
    {**RAW_MESSAGES_SPEC.columns, "window_start": TIMESTAMP_NTZ},
    partition_by=RAW_MESSAGES_SPEC.partition_by,
    key=RAW_MESSAGES_SPEC.key,
    file_bytes=32 * MIB,
)

NOTIFICATIONS_SPEC = TableSpec(
    "notifications",
    {**POSITION_COLUMNS, **to_stored_fields(NOTICE_FIELDS)},
    partition_by=(CHANNEL_ID_COL, "stream_id"),
    key=tuple(POSITION_COLUMNS),
)

CHANNEL_UPDATES_SPEC = TableSpec(
    "channel_updates",
    {**POSITION_COLUMNS, **to_stored_fields(UPDATE_FIELDS), "event_date": STRING},
    partition_by=("event_date",),
    key=tuple(POSITION_COLUMNS),
)

# One landing table per topic, holding its records with full delivery metadata and the ingestion time.
LANDING_SPECS = {
    topic: TableSpec(
        f"landed_{topic}",
        {
            **DELIVERY_COLUMNS,
            "writer_version": INT,
            **fields,
            "landed_at": TIMESTAMP_NTZ,
            "arrival_date": STRING,
        },
        partition_by=("arrival_date",),
        key=tuple(POSITION_COLUMNS),
    )
    for topic, fields in TOPIC_FIELDS.items()
}

QUARANTINE_SPEC = TableSpec(
    "quarantine",
    {
        **TOPIC_RECORD_COLUMNS,
        "error": STRING,
        "schema_id": LONG,
        "arrival_date": STRING,
    },
    partition_by=("arrival_date",),
    key=("topic", *POSITION_COLUMNS),
)

REJECTED_ENVELOPES_SPEC = TableSpec(
    "rejected_envelopes",
    {**FEED_COLUMNS, **string_columns("reason", "received_date")},
    partition_by=("received_date",),
    key=("receipt_id",),
)
