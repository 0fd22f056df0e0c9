"""Exact distinct counts per channel and window that remain correct with arbitrarily late data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, explode, when
from pyspark.sql.streaming import StreamingQuery

from chatmere.check_sql import timestamped_rows_sql
from chatmere.functions.fields import has_badge
from chatmere.functions.text import count_distinct_ids, non_empty
from chatmere.functions.times import MINUTE, format_date, add_seconds, window_start
from chatmere.operators.dedup import filter_valid_event_time
from chatmere.operators.joins import null_safe_join
from chatmere.records import (
    CHANNEL_ID_COL,
    CHATTER_ID_COL,
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    string_columns,
)
from chatmere.sinks.lake import Lake, LakeTable
from chatmere.sources.datasets import Datasets
from chatmere.streaming.recounting import (
    BatchWithHistory,
    hourly_table_spec,
    result_table_spec,
    start_incremental_recompute,
)
from chatmere.streaming.runner import Progress, available_now_config

WINDOW_KEY_COLUMNS = {CHANNEL_ID_COL: STRING, "window_start": TIMESTAMP_NTZ}
GRACE_SECONDS = 5
AUDIENCE_MINUTES = 5

MINUTE_COUNTS_SPEC = result_table_spec(
    "minute_counts",
    WINDOW_KEY_COLUMNS,
    dict.fromkeys(["n_messages", "n_chatters", "n_late"], LONG),
    "window_date",
)
SLIDING_AUDIENCE_SPEC = result_table_spec(
    "sliding_audience",
    WINDOW_KEY_COLUMNS,
    dict.fromkeys(["n_chatters", "n_subscribers"], LONG),
    "window_date",
)
# History tables of the IDs counted so far. Both truncate `event_time` to the minute.
COUNTED_MESSAGES_SPEC = hourly_table_spec(
    "messages",
    {
        **string_columns(CHANNEL_ID_COL, "message_id", CHATTER_ID_COL),
        "event_time": TIMESTAMP_NTZ,
        "on_time": BOOLEAN,
    },
)
COUNTED_CHATTERS_SPEC = hourly_table_spec(
    "chatters",
    {
        **string_columns(CHANNEL_ID_COL, CHATTER_ID_COL),
        "event_time": TIMESTAMP_NTZ,
        "subscribed": BOOLEAN,
    },
)


def start_minute_counts(
    chat: DataFrame, table: LakeTable, progress: Progress
) -> StreamingQuery:
    """Maintain message, chatter and late-message counts per channel and event-time minute.

    A message counts as late if none of its deliveries arrived by the window end plus a five-second grace period.
    """
    events = (
        filter_valid_event_time(chat.filter(non_empty(CHANNEL_ID_COL, "message_id")))
        .withColumn("event_time", window_start("event_time", MINUTE))
        .withColumn(
            "on_time",
            col("arrival_ts") <= add_seconds("event_time", MINUTE + GRACE_SECONDS),
        )
    )
    aggregations = {
        "n_messages": count_distinct("message_id"),
        "n_chatters": count_distinct_ids(CHATTER_ID_COL),
        "n_late": count_distinct("message_id")
        - _count_distinct_if("message_id", "on_time"),
    }
    return start_incremental_recompute(
        events,
        COUNTED_MESSAGES_SPEC,
        lambda batch: _recompute_affected_windows(batch, 1, aggregations),
        table,
        progress,
    )


def start_sliding_audience(
    chat: DataFrame,
    table: LakeTable,
    progress: Progress,
    *,
    minutes: int = AUDIENCE_MINUTES,
) -> StreamingQuery:
    """Maintain chatter and subscriber counts per channel over arrival-time windows that slide by one minute."""
    events = chat.filter(non_empty(CHANNEL_ID_COL, CHATTER_ID_COL)).withColumns(
        {
            "event_time": window_start("arrival_ts", MINUTE),
            "subscribed": has_badge("subscriber"),
        }
    )
    aggregations = {
        "n_chatters": count_distinct(CHATTER_ID_COL),
        "n_subscribers": _count_distinct_if(CHATTER_ID_COL, "subscribed"),
    }
    return start_incremental_recompute(
        events,
        COUNTED_CHATTERS_SPEC,
        lambda batch: _recompute_affected_windows(batch, minutes, aggregations),
        table,
        progress,
    )


def live_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream chat records into a new table of per-minute counts and return its contents."""
    lake = Lake.temporary(spark)
    table = lake.table(MINUTE_COUNTS_SPEC)
    chat = Datasets(spark, data_dir).stream("chat_records")
    start_minute_counts(chat, table, available_now_config(lake)).awaitTermination()
    return table.read().drop("written_at", "window_date")


def live_sliding_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream chat records into a new table of five-minute audience counts and return its contents."""
    lake = Lake.temporary(spark)
    table = lake.table(SLIDING_AUDIENCE_SPEC)
    chat = Datasets(spark, data_dir).stream("chat_records")
    start_sliding_audience(chat, table, available_now_config(lake)).awaitTermination()
    return table.read().drop("written_at", "window_date")


def _count_distinct_if(value_col: str, condition_col: str) -> Column:
    return count_distinct(when(col(condition_col), col(value_col)))


def _recompute_affected_windows(
    batch: BatchWithHistory, minutes: int, aggregations: dict[str, Column]
) -> DataFrame:
    """Recompute the aggregations for each window of length `minutes` that contains a new event."""
    window_starts = explode(
        array(*[add_seconds("event_time", -lag * MINUTE) for lag in range(minutes)])
    )
    windowed_df = batch.near((minutes - 1) * MINUTE).withColumn(
        "window_start", window_starts
    )
    if batch.history.holds_data():
        affected_windows = batch.new.select(
            CHANNEL_ID_COL, window_starts.alias("window_start")
        ).distinct()
        windowed_df = null_safe_join(
            windowed_df, affected_windows, WINDOW_KEY_COLUMNS, "left_semi"
        )
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return (
        windowed_df.groupBy(*WINDOW_KEY_COLUMNS)
        .agg(*agg_exprs)
        .withColumn("window_date", format_date("window_start"))
    )


MINUTE_COUNTS_SQL = f"""
WITH deliveries AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
        min(arrival_ts) OVER (
            PARTITION BY broadcaster_user_id, date_trunc('minute', event_time), message_id) AS earliest
    FROM {timestamped_rows_sql("chat_records")} WHERE broadcaster_user_id <> '' AND message_id <> ''
)
SELECT broadcaster_user_id, window_start, count(DISTINCT message_id) AS n_messages,
    count(DISTINCT nullif(chatter_user_id, '')) AS n_chatters,
    count(DISTINCT message_id) FILTER (earliest > window_start + INTERVAL 65 SECONDS) AS n_late
FROM deliveries GROUP BY ALL
"""

SLIDING_AUDIENCE_SQL = """
SELECT broadcaster_user_id, date_trunc('minute', arrival_ts) - to_minutes(back) AS window_start,
    count(DISTINCT chatter_user_id) AS n_chatters,
    count(DISTINCT chatter_user_id) FILTER ('subscriber' IN [b.set_id FOR b IN badges]) AS n_subscribers
FROM (SELECT *, unnest(range(5)) AS back FROM chat_records)
WHERE broadcaster_user_id <> '' AND chatter_user_id <> '' GROUP BY ALL
"""
