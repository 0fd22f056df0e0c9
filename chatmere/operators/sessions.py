"""Sessionization of events per key, based on an inactivity gap.

Time is divided into buckets as long as the allowed gap. Events in one bucket always share a session,
so they are pre-aggregated and only the buckets are sorted. The number of rows a task must sort is
therefore bounded by the time range, not by the number of events per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from chatmere.functions.times import add_seconds, window_index


def time_bucket(time: Column | str, gap_seconds: int) -> Column:
    """Return the index of the bucket containing `time`."""
    return window_index(time, gap_seconds)


def build_session_buckets(
    events: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Return `first_event`, `last_event`, `n_events` and `session_no` per key and non-empty bucket (`cell`)."""
    buckets = events.groupBy(
        *keys, time_bucket("event_time", gap_seconds).alias("cell")
    ).agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        count("*").alias("n_events"),
    )
    bucket_window = Window.partitionBy(*keys).orderBy("cell")
    is_new_session = col("first_event") > add_seconds(
        lag("last_event").over(bucket_window), gap_seconds
    )
    return (
        buckets.withColumn("_after_silence", is_new_session)
        .withColumn("session_no", count_if("_after_silence").over(bucket_window) + 1)
        .drop("_after_silence")
    )


def sessionize(events: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Return `first_event`, `last_event` and `n_events` per key and 1-based `session_no`.

    A new session starts when the gap in `event_time` is strictly greater than `gap_seconds`.
    """
    return (
        build_session_buckets(events, keys, gap_seconds)
        .groupBy(*keys, "session_no")
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            F.sum("n_events").alias("n_events"),
        )
    )
