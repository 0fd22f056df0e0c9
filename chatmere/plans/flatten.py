"""Jobs that flatten event feed envelopes into records and store the rejected envelopes."""

from pyspark.sql import DataFrame, SparkSession

from chatmere.check_sql import BADGES_TEXT, LABELS_TEXT
from chatmere.functions.times import format_date
from chatmere.operators.envelopes import flatten, parse_envelopes
from chatmere.operators.projection import flatten_nested_fields
from chatmere.records import CHAT_TOPIC, FEED_COLUMNS, NOTICE_TOPIC, UPDATE_TOPIC
from chatmere.sinks.lake import Lake, LakeTable
from chatmere.sinks.tables import REJECTED_ENVELOPES_SPEC
from chatmere.sources.datasets import Datasets


def write_rejected_envelopes(envelopes_df: DataFrame, table: LakeTable) -> None:
    """Append envelopes that have a rejection `reason`, with their raw payload, skipping any already stored."""
    rejected_df = envelopes_df.filter(envelopes_df["reason"].isNotNull()).select(
        *FEED_COLUMNS, "reason", format_date("received_at").alias("received_date")
    )
    table.append_new(rejected_df, table.spec.key, span="receipt_id")


def flatten_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed's chat envelopes into records, with defaults for missing fields."""
    return _load_flattened_records(spark, data_dir, CHAT_TOPIC)


def flatten_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed's notification envelopes into records, including resubscription details."""
    return _load_flattened_records(spark, data_dir, NOTICE_TOPIC)


def flatten_channel_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed's channel-update envelopes into records, including content labels."""
    return _load_flattened_records(spark, data_dir, UPDATE_TOPIC)


def envelope_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected envelopes to a new table and return its rows."""
    table = Lake.temporary(spark).table(REJECTED_ENVELOPES_SPEC).ensure()
    write_rejected_envelopes(
        parse_envelopes(Datasets(spark, data_dir).read("event_feed")), table
    )
    return table.read().select("receipt_id", "received_at", "reason", "payload")


def _load_flattened_records(
    spark: SparkSession, data_dir: str, topic: str
) -> DataFrame:
    envelopes_df = parse_envelopes(Datasets(spark, data_dir).read("event_feed"))
    return flatten_nested_fields(flatten(envelopes_df, topic, "receipt_id"))


ENVELOPES_SQL = """
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc FROM event_feed
), members(path, allowed) AS (
    SELECT unnest(['subscription', 'event', 'event.message', 'event.resub']), ['OBJECT', 'NULL']
    UNION ALL SELECT unnest([
        'event.message.fragments', 'event.badges', 'event.content_classification_labels'
    ]), ['ARRAY', 'NULL']
    UNION ALL SELECT unnest(['event.message.fragments[*]', 'event.badges[*]']), ['OBJECT']
    UNION ALL SELECT 'event.content_classification_labels[*]', ['VARCHAR']
    UNION ALL SELECT unnest(['event.resub.is_prime', 'event.resub.is_gift']), ['BOOLEAN', 'NULL']
    UNION ALL SELECT unnest([
        'event.resub.cumulative_months', 'event.resub.duration_months'
    ]), ['BIGINT', 'UBIGINT', 'NULL']
    UNION ALL SELECT unnest([
        'subscription.id', 'subscription.type', 'event.message_id', 'event.color',
        'event.broadcaster_user_id', 'event.broadcaster_user_name', 'event.broadcaster_user_login',
        'event.chatter_user_id', 'event.chatter_user_name', 'event.chatter_user_login',
        'event.message.text', 'event.message.fragments[*].type', 'event.notice_type',
        'event.badges[*].set_id', 'event.badges[*].id', 'event.badges[*].info',
        'event.resub.sub_tier', 'event.title', 'event.language', 'event.category_id',
        'event.category_name'
    ]), ['VARCHAR', 'NULL']
), mistyped AS (
    SELECT receipt_id
    FROM documents, json_tree(doc) node
    JOIN members ON '$.' || members.path = regexp_replace(node.fullkey, '\\[\\d+\\]', '[*]', 'g')
    WHERE NOT list_contains(allowed, node.type)
        OR (node.type LIKE '%BIGINT' AND try_cast(node.atom AS INTEGER) IS NULL)
), checked AS (
    SELECT receipt_id, received_at, payload,
        CASE WHEN json_type(doc) = 'OBJECT' AND receipt_id NOT IN (FROM mistyped) THEN doc END AS doc
    FROM documents
), opened AS (
    SELECT *, doc->'event' AS event,
        doc->>'$.subscription.id' AS subscription_id,
        doc->>'$.subscription.type' AS subscription_type,
        doc->>'$.event.broadcaster_user_id' AS broadcaster_user_id,
        from_json(doc->'$.event.badges', '[{"set_id": "TEXT", "id": "TEXT", "info": "TEXT"}]') AS badges,
        doc->>'$.event.content_classification_labels[*]' AS content_classification_labels,
        replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp,
        CASE subscription_type
            WHEN 'channel.chat.message' THEN 'chat_messages'
            WHEN 'channel.chat.notification' THEN 'notifications'
            WHEN 'channel.update' THEN 'channel_updates'
        END AS topic
    FROM checked
)
SELECT *, CASE
    WHEN doc IS NULL THEN 'malformed'
    WHEN topic IS NULL THEN 'unknown_type'
    WHEN topic <> 'chat_messages' AND subscription_id IS NULL THEN 'no_subscription_id'
    WHEN topic <> 'chat_messages' AND broadcaster_user_id IS NULL THEN 'no_broadcaster'
    WHEN topic = 'notifications' AND broadcaster_user_id = '' THEN 'no_broadcaster'
    WHEN topic = 'chat_messages' AND (event->>'message_id') IS NULL THEN 'no_message_id'
    WHEN topic = 'chat_messages' AND (event->>'$.message.fragments') = '[]' THEN 'empty_fragments'
    WHEN topic <> 'channel_updates'
        AND len([b FOR b IN badges IF b.set_id IS NULL OR b.id IS NULL]) > 0 THEN 'bad_badge'
END AS reason
FROM opened
"""

FLAT_CHAT_MESSAGES_SQL = f"""
SELECT receipt_id, subscription_id, subscription_type, event->>'message_id' AS message_id,
    broadcaster_user_id,
    coalesce(event->>'broadcaster_user_name', '') AS broadcaster_user_name,
    coalesce(event->>'broadcaster_user_login', '') AS broadcaster_user_login,
    coalesce(event->>'chatter_user_id', '') AS chatter_user_id,
    coalesce(event->>'chatter_user_name', '') AS chatter_user_name,
    coalesce(event->>'chatter_user_login', '') AS chatter_user_login,
    coalesce(event->>'$.message.text', '') AS message_text,
    coalesce(event->>'$.message.fragments[0].type', '') AS message_type,
    {BADGES_TEXT} AS badges, timestamp
FROM ({ENVELOPES_SQL}) WHERE topic = 'chat_messages' AND reason IS NULL
"""

FLAT_NOTIFICATIONS_SQL = f"""
SELECT receipt_id, subscription_id, subscription_type, broadcaster_user_id,
    coalesce(event->>'broadcaster_user_name', '') AS broadcaster_user_name,
    coalesce(event->>'broadcaster_user_login', '') AS broadcaster_user_login,
    coalesce(event->>'chatter_user_id', '') AS chatter_user_id,
    coalesce(event->>'chatter_user_name', '') AS chatter_user_name,
    coalesce(event->>'message_id', '') AS message_id,
    coalesce(event->>'$.message.text', '') AS message_text,
    event->>'notice_type' AS notice_type, {BADGES_TEXT} AS badges, true AS has_resub,
    (event->>'$.resub.cumulative_months')::INTEGER AS cumulative_months,
    (event->>'$.resub.duration_months')::INTEGER AS duration_months,
    event->>'$.resub.sub_tier' AS sub_tier,
    (event->>'$.resub.is_prime')::BOOLEAN AS is_prime,
    (event->>'$.resub.is_gift')::BOOLEAN AS is_gift, timestamp
FROM ({ENVELOPES_SQL}) WHERE topic = 'notifications' AND reason IS NULL
"""

FLAT_CHANNEL_UPDATES_SQL = f"""
SELECT receipt_id, subscription_id, broadcaster_user_id,
    coalesce(event->>'broadcaster_user_name', '') AS broadcaster_user_name,
    coalesce(event->>'title', '') AS title, coalesce(event->>'language', '') AS language,
    coalesce(event->>'category_id', '') AS category_id,
    coalesce(event->>'category_name', '') AS category_name,
    {LABELS_TEXT} AS content_classification_labels, timestamp
FROM ({ENVELOPES_SQL}) WHERE topic = 'channel_updates' AND reason IS NULL
"""

ENVELOPE_REJECTS_SQL = f"""
SELECT receipt_id, received_at, reason, payload FROM ({ENVELOPES_SQL}) WHERE reason IS NOT NULL
"""
