"""End-to-end pipeline from raw envelopes through encoded topics to the date-partitioned chat table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, size

from chatmere.functions.text import count_distinct_ids
from chatmere.plans.backfill import BackfillReport, backfill, read_loaded_rows
from chatmere.plans.flatten import ENVELOPES_SQL
from chatmere.plans.live_channels import LIVE_CHANNELS_SQL
from chatmere.records import CHANNEL_ID_COL, CHAT_TOPIC, CHATTER_ID_COL
from chatmere.sinks.lake import Lake, LakeTable
from chatmere.sinks.tables import CHAT_MESSAGES_SPEC
from chatmere.sources.datasets import Datasets
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import Topics
from chatmere.streaming.feed import publish_captured_feed


class RowCountMismatchError(RuntimeError):
    """The number of rows loaded differs from the number of records published."""


def land_published_chat(
    topics: Topics, registry: SchemaRegistry, table: LakeTable
) -> BackfillReport:
    """Backfill a topic written by the feed publisher, and raise if the loaded and published counts differ."""
    initial_count = table.ensure().read().count() if table.holds_data() else 0
    report = backfill(topics, registry, table)
    loaded_count = 0 if report.table_rows is None else report.table_rows - initial_count
    published_count = topics.scan(CHAT_TOPIC).count()
    if loaded_count != published_count:
        raise RowCountMismatchError(
            f"{published_count} chat records were published, but {loaded_count} landed"
        )
    return report


def summarize_landed(messages_df: DataFrame) -> DataFrame:
    """Aggregate chat volume and audience metrics by channel, date and stream."""
    return messages_df.groupBy(CHANNEL_ID_COL, "event_date", "stream_id").agg(
        count("*").alias("n_rows"),
        count_distinct_ids("message_id").alias("n_messages"),
        count_distinct_ids(CHATTER_ID_COL).alias("n_chatters"),
        F.sum(size("badges")).alias("n_badges"),
        F.sum(octet_length("message_text")).alias("text_bytes"),
    )


def feed_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed, load the chat topic into a new table, and summarize the loaded rows."""
    lake = Lake.temporary(spark)
    table = lake.table(CHAT_MESSAGES_SPEC)
    topics = publish_captured_feed(spark, data_dir, lake)
    land_published_chat(topics, Datasets(spark, data_dir).registry(), table)
    return summarize_landed(read_loaded_rows(table))


LANDED_FEED_SUMMARY_SQL = f"""
SELECT broadcaster_user_id, strftime(received_at, '%Y-%m-%d') AS event_date, stream_id,
    count(*) AS n_rows,
    count(DISTINCT nullif(event->>'message_id', '')) AS n_messages,
    count(DISTINCT nullif(event->>'chatter_user_id', '')) AS n_chatters,
    sum(coalesce(len(badges), 0))::BIGINT AS n_badges,
    sum(coalesce(strlen(event->>'$.message.text'), 0))::BIGINT AS text_bytes
FROM ({ENVELOPES_SQL}) JOIN ({LIVE_CHANNELS_SQL}) ON broadcaster_user_id = user_id
WHERE topic = 'chat_messages' AND reason IS NULL AND status = 'live'
GROUP BY ALL
"""
