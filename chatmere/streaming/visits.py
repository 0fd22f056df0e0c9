"""Incremental sessionization per channel and chatter, with support for out-of-order messages.

Spark's built-in session windows require a watermark, which drops late rows, and cannot count distinct
IDs. Instead, message IDs and event times are stored in a history table, and each micro-batch
recomputes only the sessions its messages affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from chatmere.check_sql import timestamped_rows_sql
from chatmere.functions.text import non_empty
from chatmere.functions.times import MINUTE, format_date
from chatmere.operators.dedup import filter_valid_event_time
from chatmere.operators.joins import null_safe_join
from chatmere.operators.sessions import time_bucket, build_session_buckets
from chatmere.records import (
    CHANNEL_ID_COL,
    CHATTER_ID_COL,
    BOOLEAN,
    LONG,
    TIMESTAMP_NTZ,
    string_columns,
)
from chatmere.scratch import materialize
from chatmere.sinks.lake import TOMBSTONE_COL, Lake, LakeTable
from chatmere.sources.datasets import Datasets
from chatmere.streaming.recounting import (
    BatchWithHistory,
    explode_event_hours,
    event_time_bounds,
    hourly_table_spec,
    result_table_spec,
    start_incremental_recompute,
)
from chatmere.streaming.runner import Progress, available_now_config

SESSION_GROUP_COLUMNS = (CHANNEL_ID_COL, CHATTER_ID_COL)
SESSION_GAP_SECONDS = 30 * MINUTE

SESSION_KEY = {**string_columns(*SESSION_GROUP_COLUMNS), "session_start": TIMESTAMP_NTZ}
CHATTER_SESSIONS = result_table_spec(
    "chatter_sessions",
    SESSION_KEY,
    {"session_end": TIMESTAMP_NTZ, "n_messages": LONG, TOMBSTONE_COL: BOOLEAN},
    "start_date",
)
SESSION_EVENTS = hourly_table_spec(
    "posts",
    {
        **string_columns(*SESSION_GROUP_COLUMNS, "message_id"),
        "event_time": TIMESTAMP_NTZ,
    },
)
# Every version of a session's bounds, stored under each hour it spans, to look up sessions near an event.
SESSION_BOUNDS = hourly_table_spec(
    "extents", {**SESSION_KEY, "session_end": TIMESTAMP_NTZ}
)


def start_chatter_sessions(
    chat: DataFrame,
    table: LakeTable,
    progress: Progress,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain one row per session, including open sessions. A late row may extend a session or merge two."""
    bounds_table = table.companion(SESSION_BOUNDS).ensure()

    def recompute_sessions(batch: BatchWithHistory) -> DataFrame:
        if bounds_table.holds_data():
            changes = _recompute_affected_sessions(batch, bounds_table, gap_seconds)
        else:
            changes = _sessionize(batch.new, gap_seconds)
        upserts = changes.filter(~col(TOMBSTONE_COL))
        bounds_table.append(
            upserts.select(
                *SESSION_KEY,
                "session_end",
                explode_event_hours("session_start", "session_end"),
            )
        )
        return changes.withColumn("start_date", format_date("session_start"))

    events = filter_valid_event_time(
        chat.filter(non_empty(*SESSION_GROUP_COLUMNS, "message_id"))
    )
    return start_incremental_recompute(
        events, SESSION_EVENTS, recompute_sessions, table, progress
    )


def live_chatter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream chat into a new sessions table and return its contents."""
    lake = Lake.temporary(spark)
    table = lake.table(CHATTER_SESSIONS)
    chat = Datasets(spark, data_dir).stream("chat_records")
    start_chatter_sessions(chat, table, available_now_config(lake)).awaitTermination()
    return table.read().drop(TOMBSTONE_COL, "written_at", "start_date")


def _recompute_affected_sessions(
    batch: BatchWithHistory, bounds_table: LakeTable, gap_seconds: int
) -> DataFrame:
    """Recompute the sessions affected by new events and emit tombstones for superseded session keys.

    An event can only affect sessions that overlap its own time bucket or an adjacent one. Sessions
    only grow, so stale bounds lie within a later version and add no extra buckets.
    """
    join_keys = [*SESSION_GROUP_COLUMNS, "cell"]
    new_buckets = batch.new.select(
        *SESSION_GROUP_COLUMNS, time_bucket("event_time", gap_seconds).alias("cell")
    ).distinct()
    candidate_buckets = new_buckets.withColumn(
        "cell", explode(sequence(col("cell") - 1, col("cell") + 1))
    )
    spanned_buckets = explode(
        sequence(
            time_bucket("session_start", gap_seconds),
            time_bucket("session_end", gap_seconds),
        )
    )

    nearby_bounds = bounds_table.read_near(
        batch.new.select(*event_time_bounds(2 * gap_seconds)).select(
            explode_event_hours("start", "end")
        )
    )
    matched_bounds = nearby_bounds.withColumn("cell", spanned_buckets).join(
        candidate_buckets, join_keys, "left_semi"
    )
    affected = materialize(
        matched_bounds.select(*SESSION_KEY, "session_end").distinct(),
        "touched-sessions",
    )
    time_ranges = affected.select("session_start", "session_end").union(
        batch.new.select(*event_time_bounds(0))
    )
    events = batch.during(time_ranges.toDF("start", "end")).withColumn(
        "cell", time_bucket("event_time", gap_seconds)
    )
    recomputed = _sessionize(
        events.join(
            new_buckets.union(affected.select(*SESSION_GROUP_COLUMNS, spanned_buckets)),
            join_keys,
            "left_semi",
        ),
        gap_seconds,
    )
    tombstones = (
        affected.select(*SESSION_KEY)
        .subtract(recomputed.select(*SESSION_KEY))
        .withColumn(TOMBSTONE_COL, lit(True))
    )
    return recomputed.unionByName(tombstones, allowMissingColumns=True)


def _sessionize(events: DataFrame, gap_seconds: int) -> DataFrame:
    session_buckets = build_session_buckets(
        events, SESSION_GROUP_COLUMNS, gap_seconds
    ).select(*SESSION_GROUP_COLUMNS, "cell", "session_no")
    sessions = (
        null_safe_join(
            events.withColumn("cell", time_bucket("event_time", gap_seconds)),
            session_buckets,
            [*SESSION_GROUP_COLUMNS, "cell"],
        )
        .groupBy(*SESSION_GROUP_COLUMNS, "session_no")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count_distinct("message_id").alias("n_messages"),
            lit(False).alias(TOMBSTONE_COL),
        )
    )
    return materialize(sessions.drop("session_no"), "sessions")


CHATTER_SESSIONS_SQL = f"""
WITH flagged AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY broadcaster_user_id, chatter_user_id ORDER BY event_time
    ) + INTERVAL 30 MINUTES AS is_new
    FROM {timestamped_rows_sql("chat_records")}
    WHERE broadcaster_user_id <> '' AND chatter_user_id <> '' AND message_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (
        PARTITION BY broadcaster_user_id, chatter_user_id ORDER BY event_time) AS session_no
    FROM flagged
)
SELECT broadcaster_user_id, chatter_user_id, min(event_time) AS session_start,
    max(event_time) AS session_end, count(DISTINCT message_id) AS n_messages
FROM numbered GROUP BY broadcaster_user_id, chatter_user_id, session_no
"""
