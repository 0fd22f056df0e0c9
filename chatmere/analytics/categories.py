"""Chat volume and content label usage by channel category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode_outer,
    to_date,
)

from chatmere.check_sql import (
    ORDER_BY_ARRIVAL_DESC,
    ORDER_BY_EVENT_TIME_DESC,
    TIMESTAMPED_MESSAGES,
    timestamped_rows_sql,
)
from chatmere.functions.text import count_distinct_ids, non_empty
from chatmere.operators.dedup import (
    deduplicate_by_key,
    filter_valid_event_time,
    get_messages_with_event_time,
)
from chatmere.operators.ordered import join_as_of
from chatmere.records import ARRIVAL_ORDER, CHANNEL_ID_COL, CHATTER_ID_COL, EVENT_ORDER
from chatmere.sources.datasets import Datasets


def attribute_to_categories(chat_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Count messages by the channel's category and language as of event time (null before its first update)."""
    group_cols = ["category_id", "language"]
    valid_updates_df = filter_valid_event_time(
        updates_df.filter(non_empty(CHANNEL_ID_COL))
    ).select(CHANNEL_ID_COL, *EVENT_ORDER, *group_cols)
    channel_states_df = deduplicate_by_key(
        valid_updates_df, [CHANNEL_ID_COL, "event_time"], ARRIVAL_ORDER, "last"
    ).drop(*ARRIVAL_ORDER)
    messages_df = get_messages_with_event_time(chat_df, CHATTER_ID_COL).drop(
        "message_id"
    )
    return (
        join_as_of(
            messages_df, channel_states_df, keys=[CHANNEL_ID_COL], time="event_time"
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_messages"),
            count_distinct(CHANNEL_ID_COL).alias("n_channels"),
            count_distinct_ids(CHATTER_ID_COL).alias("n_chatters"),
        )
    )


def count_label_usage(updates_df: DataFrame) -> DataFrame:
    """Count channels per date, category and label, using each channel's latest update of the day.

    Channels with no labels are counted under a null label.
    """
    valid_updates_df = filter_valid_event_time(
        updates_df.filter(non_empty(CHANNEL_ID_COL))
    ).select(
        CHANNEL_ID_COL,
        *EVENT_ORDER,
        to_date("event_time").alias("event_date"),
        "category_id",
        array_distinct("content_classification_labels").alias("labels"),
    )
    latest_updates_df = deduplicate_by_key(
        valid_updates_df, [CHANNEL_ID_COL, "event_date"], EVENT_ORDER, "last"
    )
    group_cols = ["event_date", "category_id"]
    return (
        latest_updates_df.select(*group_cols, explode_outer("labels").alias("label"))
        .groupBy(*group_cols, "label")
        .agg(count("*").alias("n_channels"))
        .join(latest_updates_df.groupBy(*group_cols).count(), group_cols)
        .withColumn("channel_share", col("n_channels") / col("count"))
        .drop("count")
    )


def chat_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chat volume by the channel's category and language at the time of each message."""
    datasets = Datasets(spark, data_dir)
    return attribute_to_categories(
        datasets.read("chat_records"), datasets.read("update_records")
    )


def content_label_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of channels with each content label, per day and category."""
    return count_label_usage(Datasets(spark, data_dir).read("update_records"))


CHAT_BY_CATEGORY_SQL = f"""
WITH states AS (
    SELECT broadcaster_user_id, event_time, category_id, language FROM {timestamped_rows_sql("update_records")}
    QUALIFY row_number() OVER (PARTITION BY broadcaster_user_id, event_time {ORDER_BY_ARRIVAL_DESC}) = 1
)
SELECT category_id, language, count(*) AS n_messages,
    count(DISTINCT broadcaster_user_id) AS n_channels,
    count(DISTINCT nullif(chatter_user_id, '')) AS n_chatters
FROM {TIMESTAMPED_MESSAGES} ASOF LEFT JOIN states USING (broadcaster_user_id, event_time)
GROUP BY ALL
"""

LABEL_USAGE_SQL = f"""
WITH closing AS (
    SELECT broadcaster_user_id, event_time::DATE AS event_date, category_id,
        content_classification_labels AS labels
    FROM {timestamped_rows_sql("update_records")} WHERE broadcaster_user_id <> ''
    QUALIFY row_number() OVER (PARTITION BY broadcaster_user_id, event_date {ORDER_BY_EVENT_TIME_DESC}) = 1
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY event_date, category_id) AS total FROM closing
)
SELECT event_date, category_id, label, count(DISTINCT broadcaster_user_id) AS n_channels,
    n_channels / max(total) AS channel_share
FROM (SELECT *, unnest(if(len(labels) = 0, [NULL], labels)) AS label FROM counted)
GROUP BY event_date, category_id, label
"""
