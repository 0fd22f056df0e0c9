"""Parse, validate and flatten the JSON envelopes of the event feed.

Every step is a narrow transformation using built-in expressions, so it works in batch and streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    create_map,
    exists,
    get,
    lit,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from chatmere.functions.times import format_iso_timestamp
from chatmere.operators.strict_json import with_parsed_json
from chatmere.records import (
    BADGES_TYPE,
    CHANNEL_ID_COL,
    CHAT_FIELDS,
    CHAT_TOPIC,
    LABELS_TYPE,
    NOTICE_FIELDS,
    NOTICE_TOPIC,
    RESUB_TYPE,
    STRING,
    TOPIC_BY_SUBSCRIPTION_TYPE,
    UPDATE_FIELDS,
    UPDATE_TOPIC,
    to_struct_type,
    string_columns,
)

MESSAGE_SCHEMA = to_struct_type(
    {"text": STRING, "fragments": ArrayType(to_struct_type(string_columns("type")))}
)
EVENT_SCHEMA = to_struct_type(
    {
        **string_columns("message_id", "color", "notice_type"),
        **string_columns(
            "broadcaster_user_id", "broadcaster_user_name", "broadcaster_user_login"
        ),
        **string_columns("chatter_user_id", "chatter_user_name", "chatter_user_login"),
        **string_columns("title", "language", "category_id", "category_name"),
        "message": MESSAGE_SCHEMA,
        "badges": BADGES_TYPE,
        "resub": RESUB_TYPE,
        "content_classification_labels": LABELS_TYPE,
    }
)
ENVELOPE_SCHEMA = to_struct_type(
    {
        "subscription": to_struct_type(string_columns("id", "type")),
        "event": EVENT_SCHEMA,
    }
)

FIELDS_BY_TOPIC = {
    CHAT_TOPIC: CHAT_FIELDS,
    NOTICE_TOPIC: NOTICE_FIELDS,
    UPDATE_TOPIC: UPDATE_FIELDS,
}


def parse_envelopes(feed: DataFrame) -> DataFrame:
    """Add `envelope`, `topic` and `reason` to feed rows.

    `envelope` is null unless the payload is a single JSON object whose known fields match their
    declared types. `topic` is null for an unknown subscription type. `reason` explains why the
    envelope was rejected, and is null for valid envelopes.
    """
    topic_map = create_map(
        *[lit(name) for pair in TOPIC_BY_SUBSCRIPTION_TYPE.items() for name in pair]
    )
    return (
        with_parsed_json(feed, "envelope", "payload", ENVELOPE_SCHEMA)
        .withColumn(
            "topic", try_element_at(topic_map, col("envelope.subscription.type"))
        )
        .withColumn("reason", _reject_reason())
    )


def flatten(envelopes: DataFrame, topic: str, *extra_columns: str) -> DataFrame:
    """Select `extra_columns` and the record fields, except `stream_id`, from a topic's valid envelopes."""
    valid_envelopes = envelopes.filter((col("topic") == topic) & col("reason").isNull())
    return valid_envelopes.select(*extra_columns, *extract_record_fields(topic))


def extract_record_fields(topic: str) -> list[Column]:
    """Return expressions that extract a topic's record fields from a parsed envelope, with defaults."""
    event = col("envelope.event")
    overrides = {
        "subscription_id": col("envelope.subscription.id"),
        "subscription_type": col("envelope.subscription.type"),
        CHANNEL_ID_COL: event[CHANNEL_ID_COL],
        "notice_type": event["notice_type"],
        "message_text": _coalesce_to_empty(event["message"]["text"], STRING),
        "message_type": _coalesce_to_empty(
            get(event["message"]["fragments"], 0)["type"], STRING
        ),
        "timestamp": format_iso_timestamp("received_at"),
    }
    return [
        (
            overrides[name]
            if name in overrides
            else _coalesce_to_empty(event[name], dtype)
        ).alias(name)
        for name, dtype in FIELDS_BY_TOPIC[topic].items()
        if name != "stream_id"
    ]


def _coalesce_to_empty(value: Column, dtype: DataType) -> Column:
    """Replace null with an empty string, an empty array or a struct of nulls, depending on `dtype`."""
    if isinstance(dtype, StructType):
        return struct(*[value[name].alias(name) for name in dtype.names])
    return coalesce(
        value, array().cast(dtype) if isinstance(dtype, ArrayType) else lit("")
    )


def _reject_reason() -> Column:
    event = col("envelope.event")
    topic = col("topic")
    is_chat = topic == CHAT_TOPIC
    no_broadcaster = event[CHANNEL_ID_COL].isNull() | (
        (topic == NOTICE_TOPIC) & (event[CHANNEL_ID_COL] == "")
    )
    has_invalid_badge = exists(
        event["badges"], lambda badge: badge.set_id.isNull() | badge.id.isNull()
    )
    return (
        when(col("envelope").isNull(), "malformed")
        .when(topic.isNull(), "unknown_type")
        .when(~is_chat & col("envelope.subscription.id").isNull(), "no_subscription_id")
        .when(~is_chat & no_broadcaster, "no_broadcaster")
        .when(is_chat & event["message_id"].isNull(), "no_message_id")
        .when(
            is_chat & (array_size(event["message"]["fragments"]) == 0),
            "empty_fragments",
        )
        .when((topic != UPDATE_TOPIC) & has_invalid_badge, "bad_badge")
    )
