"""Reports with one row per broadcast."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from chatmere.check_sql import (
    EVENT_TIME,
    ORDER_BY_EVENT_TIME_DESC,
    MESSAGES,
    TIMESTAMPED_MESSAGES,
    deduplicated_messages_sql,
)
from chatmere.functions.text import count_distinct_ids, non_empty
from chatmere.functions.times import HOUR, event_time
from chatmere.operators.dedup import deduplicate_messages, get_messages_with_event_time
from chatmere.operators.sessions import sessionize
from chatmere.records import (
    CHANNEL_ID_COL,
    CHATTER_ID_COL,
    DELIVERY_COLUMNS,
    EVENT_ORDER,
)
from chatmere.sources.datasets import Datasets

STREAM_KEY = [CHANNEL_ID_COL, "stream_id"]
BROADCAST_SILENCE_SECONDS = 6 * HOUR


def summarize_streams(
    chat_df: DataFrame, notices_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Return chat volume, subscription counts and the latest title for each stream in any of the inputs."""
    event_time_col = event_time().alias("event_time")
    chat_stats_df = (
        deduplicate_messages(chat_df, "stream_id", CHATTER_ID_COL, event_time_col)
        .groupBy(*STREAM_KEY)
        .agg(
            count("*").alias("n_messages"),
            count_distinct_ids(CHATTER_ID_COL).alias("n_chatters"),
            F.min("event_time").alias("first_message"),
            F.max("event_time").alias("last_message"),
        )
    )
    sub_stats_df = (
        deduplicate_messages(notices_df, "stream_id", "notice_type")
        .groupBy(*STREAM_KEY)
        .agg(
            count_if(col("notice_type") == "sub").alias("n_subs"),
            count_if(col("notice_type") == "resub").alias("n_resubs"),
        )
    )
    sort_key = when(col("event_time").isNotNull(), struct(*EVENT_ORDER))
    update_stats_df = (
        updates_df.select(*STREAM_KEY, *DELIVERY_COLUMNS, "title", event_time_col)
        .distinct()
        .groupBy(*STREAM_KEY)
        .agg(
            count("*").alias("n_updates"), max_by("title", sort_key).alias("last_title")
        )
    )
    stats_dfs = [
        df.filter(non_empty(*STREAM_KEY))
        for df in (chat_stats_df, sub_stats_df, update_stats_df)
    ]
    return reduce(
        lambda left, right: left.join(right, STREAM_KEY, "full"), stats_dfs
    ).fillna(0)


def split_broadcasts(
    chat_df: DataFrame, gap_seconds: int = BROADCAST_SILENCE_SECONDS
) -> DataFrame:
    """Sessionize each stream id into broadcasts by inactivity gap, flagging all but the first as stale."""
    messages_df = get_messages_with_event_time(chat_df, "stream_id").filter(
        non_empty("stream_id")
    )
    return (
        sessionize(messages_df, STREAM_KEY, gap_seconds)
        .withColumn("stale", col("session_no") > 1)
        .withColumnsRenamed({"session_no": "broadcast_no", "n_events": "n_messages"})
    )


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each broadcast from its chat messages, notifications and channel updates."""
    datasets = Datasets(spark, data_dir)
    return summarize_streams(
        datasets.read("chat_records"),
        datasets.read("notice_records"),
        datasets.read("update_records"),
    )


def stale_stream_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split broadcasts that share a stream id because the capture process looks up the id only once."""
    return split_broadcasts(Datasets(spark, data_dir).read("chat_records"))


STREAM_SUMMARY_SQL = f"""
WITH everything AS (
    SELECT 'message' AS kind, * FROM {MESSAGES}
    UNION ALL BY NAME SELECT 'notice' AS kind, * FROM {deduplicated_messages_sql("notice_records")}
    UNION ALL BY NAME SELECT DISTINCT 'update' AS kind, *, {EVENT_TIME} AS event_time FROM update_records
)
SELECT broadcaster_user_id, stream_id,
    count(*) FILTER (kind = 'message') AS n_messages,
    count(DISTINCT nullif(chatter_user_id, '')) FILTER (kind = 'message') AS n_chatters,
    min(event_time) FILTER (kind = 'message') AS first_message,
    max(event_time) FILTER (kind = 'message') AS last_message,
    count(*) FILTER (notice_type = 'sub') AS n_subs,
    count(*) FILTER (notice_type = 'resub') AS n_resubs,
    count(*) FILTER (kind = 'update') AS n_updates,
    first(title {ORDER_BY_EVENT_TIME_DESC}) FILTER (kind = 'update' AND event_time IS NOT NULL) AS last_title
FROM everything WHERE broadcaster_user_id <> '' AND stream_id <> ''
GROUP BY ALL
"""

BROADCASTS_SQL = f"""
WITH flagged AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY broadcaster_user_id, stream_id ORDER BY event_time) + INTERVAL 6 HOURS AS is_new
    FROM {TIMESTAMPED_MESSAGES} WHERE stream_id <> ''
), numbered AS (
    SELECT *, 1 + count(*) FILTER (is_new) OVER (
        PARTITION BY broadcaster_user_id, stream_id ORDER BY event_time) AS broadcast_no
    FROM flagged
)
SELECT broadcaster_user_id, stream_id, broadcast_no, min(event_time) AS first_event,
    max(event_time) AS last_event, count(*) AS n_messages, broadcast_no > 1 AS stale
FROM numbered GROUP BY ALL
"""
