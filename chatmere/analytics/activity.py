"""Daily and per-minute chat activity metrics for each channel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    to_date,
    try_divide,
    zeroifnull,
)

from chatmere.check_sql import TIMESTAMPED_MESSAGES
from chatmere.functions.text import count_distinct_ids, non_empty
from chatmere.functions.times import MINUTE, window_index, window_start
from chatmere.operators.dedup import (
    filter_valid_event_time,
    get_messages_with_event_time,
)
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.sources.datasets import Datasets

# 2^14 HLL registers give a standard error of 0.8%; low-cardinality sketches stay small and nearly exact.
SKETCH_PRECISION = 14


def aggregate_daily_activity(chat_df: DataFrame) -> DataFrame:
    """Aggregate message and chatter counts, peak rate and mean length per channel and event date."""
    group_cols = [CHANNEL_ID_COL, "event_date"]
    messages_df = get_messages_with_event_time(
        chat_df, CHATTER_ID_COL, "message_type", length("message_text").alias("length")
    ).withColumn("event_date", to_date("event_time"))

    per_minute_df = messages_df.groupBy(
        *group_cols, window_index("event_time", MINUTE)
    ).agg(
        count("*").alias("n_messages"),
        count_if(col("message_type") == "mention").alias("n_mentions"),
        count_if(col("message_type") == "emote").alias("n_emotes"),
        count("length").alias("n_texts"),
        F.sum("length").alias("length"),
    )
    message_stats_df = per_minute_df.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in ("n_messages", "n_mentions", "n_emotes")],
        F.max("n_messages").alias("peak_per_minute"),
        try_divide(F.sum("length"), F.sum("n_texts")).alias("mean_length"),
    )
    chatter_counts_df = (
        get_daily_visits(messages_df)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_chatters"),
            count_if(col("event_date") == col("first_date")).alias("n_new_chatters"),
        )
    )
    return message_stats_df.join(chatter_counts_df, group_cols, "left").select(
        *group_cols,
        "n_messages",
        "n_mentions",
        "n_emotes",
        zeroifnull("n_chatters").alias("n_chatters"),
        zeroifnull("n_new_chatters").alias("n_new_chatters"),
        "peak_per_minute",
        "mean_length",
    )


def get_daily_visits(messages_df: DataFrame) -> DataFrame:
    """Return one row per channel, chatter and `event_date`, with the chatter's `first_date` in that channel."""
    visits_df = messages_df.filter(non_empty(CHATTER_ID_COL)).select(
        CHANNEL_ID_COL, CHATTER_ID_COL, to_date("event_time").alias("event_date")
    )
    return visits_df.distinct().withColumn(
        "first_date",
        F.min("event_date").over(Window.partitionBy(CHANNEL_ID_COL, CHATTER_ID_COL)),
    )


def find_spikes(
    chat_df: DataFrame,
    min_messages: int = 10,
    spike_factor: int = 3,
    baseline_minutes: int = 10,
) -> DataFrame:
    """Find minutes whose message count is at least `spike_factor` times the channel's trailing average.

    The average covers the preceding `baseline_minutes`, including minutes with no messages.
    """
    per_minute_df = (
        get_messages_with_event_time(chat_df, CHATTER_ID_COL)
        .groupBy(
            CHANNEL_ID_COL, window_start("event_time", MINUTE).alias("minute_start")
        )
        .agg(
            count("*").alias("n_messages"),
            count_distinct_ids(CHATTER_ID_COL).alias("n_chatters"),
        )
    )
    # The input is pre-aggregated, so this window holds one row per minute regardless of message volume.
    baseline_window = (
        Window.partitionBy(CHANNEL_ID_COL)
        .orderBy(window_index("minute_start", MINUTE))
        .rangeBetween(-baseline_minutes, -1)
    )
    message_count = col("n_messages")
    prior_count = col("prior_messages")
    return (
        per_minute_df.withColumn(
            "prior_messages", zeroifnull(F.sum(message_count).over(baseline_window))
        )
        .filter(
            (message_count >= min_messages)
            & (message_count * baseline_minutes >= prior_count * spike_factor)
        )
        .select(
            CHANNEL_ID_COL, "minute_start", message_count, prior_count, "n_chatters"
        )
    )


def estimate_unique_chatters(
    chat_df: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate unique chatters over a cube of channel and date; null marks a rolled-up dimension.

    HyperLogLog sketches are built once per channel and date, then merged for the roll-ups.
    """
    sketches_df = (
        filter_valid_event_time(
            chat_df.filter(non_empty(CHANNEL_ID_COL, CHATTER_ID_COL))
        )
        .groupBy(CHANNEL_ID_COL, to_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(CHATTER_ID_COL, precision).alias("sketch"),
        )
    )
    return sketches_df.cube(CHANNEL_ID_COL, "event_date").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_chatters"),
    )


def channel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's daily message volume, active and new chatters, and peak messages per minute."""
    return aggregate_daily_activity(Datasets(spark, data_dir).read("chat_records"))


def chat_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute spikes in each channel's message volume, for use as highlight markers."""
    return find_spikes(Datasets(spark, data_dir).read("chat_records"))


def approx_unique_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique chatters per channel and day, per channel, per day and overall."""
    return estimate_unique_chatters(Datasets(spark, data_dir).read("chat_records"))


DAILY_ACTIVITY_SQL = f"""
WITH posts AS (
    SELECT *, event_time::DATE AS event_date, nullif(chatter_user_id, '') AS chatter,
        min(event_time::DATE) OVER (PARTITION BY broadcaster_user_id, chatter_user_id) AS first_date,
        count(*) OVER (PARTITION BY broadcaster_user_id, date_trunc('minute', event_time)) AS in_minute
    FROM {TIMESTAMPED_MESSAGES}
)
SELECT broadcaster_user_id, event_date, count(*) AS n_messages,
    count(*) FILTER (message_type = 'mention') AS n_mentions,
    count(*) FILTER (message_type = 'emote') AS n_emotes,
    count(DISTINCT chatter) AS n_chatters,
    count(DISTINCT chatter) FILTER (event_date = first_date) AS n_new_chatters,
    max(in_minute) AS peak_per_minute, avg(length(message_text)) AS mean_length
FROM posts GROUP BY ALL
"""

SPIKES_SQL = f"""
WITH minutes AS (
    SELECT broadcaster_user_id, date_trunc('minute', event_time) AS minute_start,
        count(*) AS n_messages, count(DISTINCT nullif(chatter_user_id, '')) AS n_chatters
    FROM {TIMESTAMPED_MESSAGES} GROUP BY ALL
)
SELECT broadcaster_user_id, minute_start, n_messages,
    coalesce(sum(n_messages) OVER (
        PARTITION BY broadcaster_user_id ORDER BY minute_start
        RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), 0)::BIGINT AS prior_messages,
    n_chatters
FROM minutes QUALIFY n_messages >= 10 AND 10 * n_messages >= 3 * prior_messages
"""
