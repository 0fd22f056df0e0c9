"""Chat response metrics for raids and announcements, computed from the chat and notice streams.

A stream-stream join without a watermark would hold all chat in state and pair every message with
every earlier notice. Instead, both streams feed one history table, and each micro-batch recomputes
the counts for the notices it can affect, so late data on either side is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from chatmere.check_sql import timestamped_rows_sql
from chatmere.functions.text import non_empty
from chatmere.functions.times import MINUTE, format_date, window_index
from chatmere.operators.dedup import filter_valid_event_time
from chatmere.operators.following import count_distinct_following
from chatmere.operators.joins import null_safe_join
from chatmere.records import (
    CHANNEL_ID_COL,
    CHATTER_ID_COL,
    LONG,
    TIMESTAMP_NTZ,
    string_columns,
)
from chatmere.scratch import materialize
from chatmere.sinks.lake import Lake, LakeTable
from chatmere.sources.datasets import Datasets
from chatmere.streaming.recounting import (
    BatchWithHistory,
    hourly_table_spec,
    result_table_spec,
    start_incremental_recompute,
)
from chatmere.streaming.runner import Progress, available_now_config

NOTICE_TYPES = ("raid", "announcement")
RESPONSE_WINDOW_SECONDS = MINUTE

NOTICE_KEY = {
    **string_columns(CHANNEL_ID_COL, "message_id", "notice_type"),
    "notice_time": TIMESTAMP_NTZ,
}
NOTICE_RESPONSES = result_table_spec(
    "notice_responses",
    NOTICE_KEY,
    {"n_messages": LONG, "n_chatters": LONG},
    "event_date",
)
# Events from both streams; `notice_type` is null for chat messages.
RESPONSE_EVENTS = hourly_table_spec(
    "timeline",
    {
        **string_columns(CHANNEL_ID_COL, "message_id", CHATTER_ID_COL, "notice_type"),
        "event_time": TIMESTAMP_NTZ,
    },
)


def start_notice_responses(
    notices: DataFrame, chat: DataFrame, table: LakeTable, progress: Progress
) -> StreamingQuery:
    """Maintain distinct message and chatter counts for the minute after each raid or announcement."""
    common_columns = [CHANNEL_ID_COL, "message_id", "timestamp"]
    combined = chat.select(*common_columns, CHATTER_ID_COL).unionByName(
        notices.filter(col("notice_type").isin(*NOTICE_TYPES)).select(
            *common_columns, "notice_type"
        ),
        allowMissingColumns=True,
    )
    events = filter_valid_event_time(combined.filter(non_empty(CHANNEL_ID_COL)))
    return start_incremental_recompute(
        events, RESPONSE_EVENTS, _recompute_notice_responses, table, progress
    )


def live_notice_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream notices and chat into a new notice response table and return its contents."""
    datasets = Datasets(spark, data_dir)
    lake = Lake.temporary(spark)
    table = lake.table(NOTICE_RESPONSES)
    start_notice_responses(
        datasets.stream("notice_records"),
        datasets.stream("chat_records"),
        table,
        available_now_config(lake),
    ).awaitTermination()
    return table.read().drop("written_at", "event_date")


def _recompute_notice_responses(known: BatchWithHistory) -> DataFrame:
    """Recompute counts for notices in the same time bucket as a new event or in the preceding bucket."""
    bucket = window_index("event_time", RESPONSE_WINDOW_SECONDS)

    def filter_to_buckets(
        df: DataFrame, reference_df: DataFrame, offset: int
    ) -> DataFrame:
        buckets = reference_df.select(
            CHANNEL_ID_COL, explode(array(bucket, bucket + offset)).alias("slot")
        ).distinct()
        # A semi join would be pushed into both sides of the new/history union, computing the buckets twice.
        return null_safe_join(
            df.withColumn("slot", bucket), buckets, [CHANNEL_ID_COL, "slot"]
        ).drop("slot")

    events = known.near(2 * RESPONSE_WINDOW_SECONDS)
    is_chat = col("notice_type").isNull()
    notices = events.filter(~is_chat)
    # With no history, every notice is itself a new event, so there is nothing to filter out.
    if known.history.holds_data():
        notices = filter_to_buckets(notices, known.new, -1)
    notices = materialize(
        notices.drop(CHATTER_ID_COL, "event_hour").distinct(), "touched-notices"
    )
    response_counts = count_distinct_following(
        notices,
        filter_to_buckets(events.filter(is_chat), notices, +1),
        key=CHANNEL_ID_COL,
        counts={"n_messages": "message_id", "n_chatters": CHATTER_ID_COL},
        seconds=RESPONSE_WINDOW_SECONDS,
    )
    with_date = response_counts.withColumn("event_date", format_date("event_time"))
    return with_date.withColumnRenamed("event_time", "notice_time")


NOTICE_RESPONSES_SQL = f"""
WITH notices AS (
    SELECT DISTINCT broadcaster_user_id, message_id, notice_type, event_time AS notice_time
    FROM {timestamped_rows_sql("notice_records")}
    WHERE broadcaster_user_id <> '' AND notice_type IN ('raid', 'announcement')
)
SELECT notices.*, count(DISTINCT nullif(chat.message_id, '')) AS n_messages,
    count(DISTINCT nullif(chat.chatter_user_id, '')) AS n_chatters
FROM notices LEFT JOIN {timestamped_rows_sql("chat_records")} chat
    ON chat.broadcaster_user_id = notices.broadcaster_user_id
    AND event_time >= notice_time AND event_time < notice_time + INTERVAL 60 SECONDS
GROUP BY ALL
"""
