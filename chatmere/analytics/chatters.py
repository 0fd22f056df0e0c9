"""Chatter reports: activity rankings, badge distribution, cohort retention and the chatter directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode_outer,
    max_by,
    struct,
    when,
)

from chatmere.analytics.activity import get_daily_visits
from chatmere.check_sql import ORDER_BY_EVENT_TIME_DESC, MESSAGES, TIMESTAMPED_MESSAGES
from chatmere.functions.fields import hash_bucket
from chatmere.functions.text import count_distinct_ids, non_empty
from chatmere.operators.dedup import deduplicate_messages, get_messages_with_event_time
from chatmere.operators.ordered import top_n_per_group
from chatmere.records import (
    ARRIVAL_ORDER,
    CHANNEL_ID_COL,
    CHATTER_ID_COL,
    EVENT_ORDER,
    INT,
    LONG,
    TIMESTAMP_NTZ,
    string_columns,
)
from chatmere.sinks.lake import Lake, LakeTable, TableSpec
from chatmere.sinks.merge import upsert
from chatmere.sources.datasets import Datasets

DIRECTORY_NUM_BUCKETS = 16
CHATTER_DIRECTORY = TableSpec(
    "chatter_directory",
    {
        **string_columns(CHATTER_ID_COL, "login", "display_name"),
        "n_logins": LONG,
        "first_seen": TIMESTAMP_NTZ,
        "last_seen": TIMESTAMP_NTZ,
        "n_messages": LONG,
        "n_channels": LONG,
        "bucket": INT,
    },
    partition_by=("bucket",),
    key=(CHATTER_ID_COL,),
)


def rank_chatters(chat_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each channel's `top_n` chatters by message count, with their share of its messages."""
    chatter_stats_df = (
        deduplicate_messages(chat_df, CHATTER_ID_COL, "stream_id")
        .filter(non_empty(CHATTER_ID_COL))
        .groupBy(CHANNEL_ID_COL, CHATTER_ID_COL)
        .agg(
            count("*").alias("n_messages"),
            count_distinct_ids("stream_id").alias("n_streams"),
        )
    )
    channel_totals_df = chatter_stats_df.groupBy(CHANNEL_ID_COL).agg(
        F.sum("n_messages").alias("total")
    )
    top_chatters_df = top_n_per_group(
        chatter_stats_df,
        top_n,
        keys=[CHANNEL_ID_COL],
        order=[desc("n_messages"), CHATTER_ID_COL],
    )
    share = col("n_messages") / col("total")
    return top_chatters_df.join(channel_totals_df, CHANNEL_ID_COL).select(
        CHANNEL_ID_COL,
        "place",
        CHATTER_ID_COL,
        "n_messages",
        "n_streams",
        share.alias("message_share"),
    )


def compute_badge_distribution(chat_df: DataFrame) -> DataFrame:
    """Count messages per channel and badge set; messages without badges have a null `set_id`."""
    messages_df = deduplicate_messages(
        chat_df, CHATTER_ID_COL, array_distinct("badges.set_id").alias("sets")
    )
    channel_totals_df = messages_df.groupBy(CHANNEL_ID_COL).agg(
        count("sets").alias("total")
    )
    return (
        messages_df.select(
            CHANNEL_ID_COL, CHATTER_ID_COL, explode_outer("sets").alias("set_id")
        )
        .groupBy(CHANNEL_ID_COL, "set_id")
        .agg(
            count("*").alias("n_messages"),
            count_distinct_ids(CHATTER_ID_COL).alias("n_chatters"),
        )
        .join(channel_totals_df, CHANNEL_ID_COL)
        .withColumn("message_share", col("n_messages") / col("total"))
        .drop("total")
    )


def compute_cohort_retention(chat_df: DataFrame) -> DataFrame:
    """Compute daily retention per channel, with chatters grouped into cohorts by first message date."""
    cohort_activity_df = (
        get_daily_visits(get_messages_with_event_time(chat_df, CHATTER_ID_COL))
        .groupBy(
            CHANNEL_ID_COL,
            col("first_date").alias("cohort_date"),
            datediff("event_date", "first_date").alias("days_later"),
        )
        .agg(count("*").alias("n_active"))
    )
    # The whole cohort is active on day 0, so the maximum daily count equals the cohort size.
    cohort_size = F.max("n_active").over(
        Window.partitionBy(CHANNEL_ID_COL, "cohort_date")
    )
    return cohort_activity_df.select(
        CHANNEL_ID_COL,
        "cohort_date",
        "days_later",
        cohort_size.alias("cohort_size"),
        "n_active",
    ).withColumn("retention", col("n_active") / col("cohort_size"))


def build_chatter_directory(chat_df: DataFrame) -> DataFrame:
    """Return each chatter's latest login and display name, first and last seen times, and activity counts."""
    login_col = "chatter_user_login"
    messages_df = get_messages_with_event_time(
        chat_df, CHATTER_ID_COL, login_col, "chatter_user_name", *ARRIVAL_ORDER
    )
    latest_names = max_by(
        struct(login_col, "chatter_user_name"),
        when(non_empty(login_col), struct(*EVENT_ORDER)),
    )
    return (
        messages_df.filter(non_empty(CHATTER_ID_COL))
        .groupBy(CHATTER_ID_COL)
        .agg(
            latest_names[login_col].alias("login"),
            latest_names["chatter_user_name"].alias("display_name"),
            count_distinct_ids(login_col).alias("n_logins"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("n_messages"),
            count_distinct(CHANNEL_ID_COL).alias("n_channels"),
        )
    )


def upsert_chatter_directory(chat_df: DataFrame, table: LakeTable) -> None:
    """Upsert the output of `build_chatter_directory` into `table`.

    Matching rows are replaced, so `chat_df` must contain the full chat history.
    """
    directory_df = build_chatter_directory(chat_df).withColumn(
        "bucket", hash_bucket(CHATTER_ID_COL, DIRECTORY_NUM_BUCKETS)
    )
    upsert(table.ensure(), directory_df)


def top_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most active chatters in each channel."""
    return rank_chatters(Datasets(spark, data_dir).read("chat_records"))


def badge_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each channel's messages sent by holders of each badge."""
    return compute_badge_distribution(Datasets(spark, data_dir).read("chat_records"))


def chatter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each channel's daily cohorts of new chatters."""
    return compute_cohort_retention(Datasets(spark, data_dir).read("chat_records"))


def chatter_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all chatters to a temporary table and return its rows. `n_logins` > 1 indicates a login change."""
    table = Lake.temporary(spark).table(CHATTER_DIRECTORY)
    upsert_chatter_directory(Datasets(spark, data_dir).read("chat_records"), table)
    return table.read().drop("bucket")


TOP_CHATTERS_SQL = f"""
SELECT broadcaster_user_id,
    (row_number() OVER (
        PARTITION BY broadcaster_user_id ORDER BY count(*) DESC, chatter_user_id))::INTEGER AS place,
    chatter_user_id, count(*) AS n_messages, count(DISTINCT nullif(stream_id, '')) AS n_streams,
    count(*) / sum(count(*)) OVER (PARTITION BY broadcaster_user_id) AS message_share
FROM {MESSAGES} WHERE chatter_user_id <> ''
GROUP BY broadcaster_user_id, chatter_user_id QUALIFY place <= 10
"""

BADGE_MIX_SQL = f"""
WITH posts AS (
    SELECT *, count(*) OVER (PARTITION BY broadcaster_user_id) AS total FROM {MESSAGES}
), worn AS (
    SELECT *, unnest(if(len(badges) = 0, [NULL], [badge.set_id FOR badge IN badges])) AS set_id
    FROM posts
)
SELECT broadcaster_user_id, set_id, count(DISTINCT message_id) AS n_messages,
    count(DISTINCT nullif(chatter_user_id, '')) AS n_chatters, n_messages / max(total) AS message_share
FROM worn GROUP BY broadcaster_user_id, set_id
"""

RETENTION_SQL = f"""
WITH posts AS (
    SELECT broadcaster_user_id, chatter_user_id, event_time::DATE AS event_date,
        min(event_time::DATE) OVER (PARTITION BY broadcaster_user_id, chatter_user_id) AS cohort_date
    FROM {TIMESTAMPED_MESSAGES} WHERE chatter_user_id <> ''
), cohorts AS (
    SELECT broadcaster_user_id, cohort_date, count(DISTINCT chatter_user_id) AS cohort_size
    FROM posts GROUP BY ALL
)
SELECT broadcaster_user_id, cohort_date, (event_date - cohort_date)::INTEGER AS days_later,
    cohort_size, count(DISTINCT chatter_user_id) AS n_active, n_active / cohort_size AS retention
FROM posts JOIN cohorts USING (broadcaster_user_id, cohort_date)
GROUP BY broadcaster_user_id, cohort_date, days_later, cohort_size
"""

CHATTER_DIRECTORY_SQL = f"""
SELECT chatter_user_id,
    first(chatter_user_login {ORDER_BY_EVENT_TIME_DESC}) FILTER (chatter_user_login <> '') AS login,
    first(chatter_user_name {ORDER_BY_EVENT_TIME_DESC}) FILTER (chatter_user_login <> '') AS display_name,
    count(DISTINCT nullif(chatter_user_login, '')) AS n_logins,
    min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(*) AS n_messages, count(DISTINCT broadcaster_user_id) AS n_channels
FROM {TIMESTAMPED_MESSAGES} WHERE chatter_user_id <> '' GROUP BY chatter_user_id
"""
