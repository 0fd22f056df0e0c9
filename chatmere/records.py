"""Topic names and schemas for the three record types."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Columns = dict[str, DataType]

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP_NTZ = TimestampNTZType()


def string_columns(*names: str) -> Columns:
    """Map each column name to the string type."""
    return dict.fromkeys(names, STRING)


def to_struct_type(columns: Columns) -> StructType:
    """Build a Spark schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CHAT_TOPIC = "chat_messages"
NOTICE_TOPIC = "notifications"
UPDATE_TOPIC = "channel_updates"
TOPICS = (CHAT_TOPIC, NOTICE_TOPIC, UPDATE_TOPIC)

# Destination topic for each of the feed's subscription types.
TOPIC_BY_SUBSCRIPTION_TYPE = {
    "channel.chat.message": CHAT_TOPIC,
    "channel.chat.notification": NOTICE_TOPIC,
    "channel.update": UPDATE_TOPIC,
}

BADGES_TYPE = ArrayType(to_struct_type(string_columns("set_id", "id", "info")))
LABELS_TYPE = ArrayType(STRING)
RESUB_TYPE = to_struct_type(
    {
        "cumulative_months": INT,
        "duration_months": INT,
        "sub_tier": STRING,
        "is_prime": BOOLEAN,
        "is_gift": BOOLEAN,
    }
)

# Fields of the three record types, in wire order.
CHAT_FIELDS: Columns = {
    **string_columns("stream_id", "subscription_id", "subscription_type", "message_id"),
    **string_columns(
        "broadcaster_user_id", "broadcaster_user_name", "broadcaster_user_login"
    ),
    **string_columns("chatter_user_id", "chatter_user_name", "chatter_user_login"),
    **string_columns("message_text", "message_type"),
    "badges": BADGES_TYPE,
    "timestamp": STRING,
}
NOTICE_FIELDS: Columns = {
    **string_columns("stream_id", "subscription_id", "subscription_type"),
    **string_columns(
        "broadcaster_user_id", "broadcaster_user_name", "broadcaster_user_login"
    ),
    **string_columns("chatter_user_id", "chatter_user_name"),
    **string_columns("message_id", "message_text", "notice_type"),
    "badges": BADGES_TYPE,
    "resub": RESUB_TYPE,
    "timestamp": STRING,
}
UPDATE_FIELDS: Columns = {
    **string_columns(
        "stream_id", "subscription_id", "broadcaster_user_id", "broadcaster_user_name"
    ),
    **string_columns("title", "language", "category_id", "category_name"),
    "content_classification_labels": LABELS_TYPE,
    "timestamp": STRING,
}
TOPIC_FIELDS = {
    CHAT_TOPIC: CHAT_FIELDS,
    NOTICE_TOPIC: NOTICE_FIELDS,
    UPDATE_TOPIC: UPDATE_FIELDS,
}

# A record's log position and arrival time. Rows with the same position are duplicates.
POSITION_COLUMNS: Columns = {"partition_id": LONG, "log_offset": LONG}
DELIVERY_COLUMNS: Columns = {**POSITION_COLUMNS, "arrival_ts": TIMESTAMP_NTZ}

# Sort keys that totally order deliveries, by arrival time and by event time.
ARRIVAL_ORDER = ("arrival_ts", "partition_id", "log_offset")
EVENT_ORDER = ("event_time", *ARRIVAL_ORDER)

TOPIC_RECORD_COLUMNS: Columns = {
    "topic": STRING,
    **DELIVERY_COLUMNS,
    "record_key": BINARY,
    "record_value": BINARY,
}
# Source position and source checksum of a published record. Records with the same lineage are duplicates.
LINEAGE_COLUMNS: Columns = {
    "source_partition": LONG,
    "source_offset": LONG,
    "source_checksum": LONG,
}
FEED_COLUMNS: Columns = {
    "receipt_id": LONG,
    "received_at": TIMESTAMP_NTZ,
    "payload": STRING,
}

CHANNEL_ID_COL = "broadcaster_user_id"
CHATTER_ID_COL = "chatter_user_id"
