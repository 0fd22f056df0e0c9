"""Message text reports: term frequency and flood detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, desc, explode, to_date

from chatmere.check_sql import MESSAGES, TIMESTAMPED_MESSAGES
from chatmere.functions.text import count_distinct_ids, non_empty, terms
from chatmere.operators.dedup import deduplicate_messages, get_messages_with_event_time
from chatmere.operators.heavy_hitters import heavy_hitters
from chatmere.operators.ordered import top_n_per_group
from chatmere.operators.sessions import sessionize
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.sources.datasets import Datasets


def rank_terms(chat_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each broadcast's `top_n` terms by message count, with distinct chatter counts."""
    stream_key = [CHANNEL_ID_COL, "stream_id"]
    term_counts_df = (
        deduplicate_messages(chat_df, "stream_id", CHATTER_ID_COL, "message_text")
        .filter(non_empty("stream_id"))
        .select(
            *stream_key,
            CHATTER_ID_COL,
            explode(array_distinct(terms("message_text"))).alias("term"),
        )
        .groupBy(*stream_key, "term")
        .agg(
            count("*").alias("n_messages"),
            count_distinct_ids(CHATTER_ID_COL).alias("n_chatters"),
        )
    )
    top_terms_df = top_n_per_group(
        term_counts_df, top_n, keys=stream_key, order=[desc("n_messages"), "term"]
    )
    return top_terms_df.select(*stream_key, "place", "term", "n_messages", "n_chatters")


def find_frequent_terms(
    chat_df: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find terms that account for at least `min_share` of a day's term occurrences.

    Counts are approximate, to within `max_error` times the daily total.
    """
    occurrences_df = get_messages_with_event_time(chat_df, "message_text").select(
        to_date("event_time").alias("event_date"),
        explode(terms("message_text")).alias("term"),
    )
    return heavy_hitters(
        occurrences_df, "event_date", "term", min_share, max_error
    ).withColumnsRenamed({"total": "total_terms", "estimate": "estimated_count"})


def find_floods(
    chat_df: DataFrame, gap_seconds: int = 30, min_messages: int = 3
) -> DataFrame:
    """Find bursts of identical message text per channel and chatter. Redelivered messages count once."""
    messages_df = get_messages_with_event_time(
        chat_df, CHATTER_ID_COL, "message_text"
    ).filter(non_empty(CHATTER_ID_COL, "message_text"))
    return (
        sessionize(
            messages_df, [CHANNEL_ID_COL, CHATTER_ID_COL, "message_text"], gap_seconds
        )
        .filter(col("n_events") >= min_messages)
        .withColumnRenamed("n_events", "n_messages")
        .drop("session_no")
    )


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each broadcast's top ten words or emotes by message count."""
    return rank_terms(Datasets(spark, data_dir).read("chat_records"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's most frequent words and emotes across all channels, with approximate counts."""
    return find_frequent_terms(Datasets(spark, data_dir).read("chat_records"))


def message_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report floods in which a chatter repeatedly posts the same text."""
    return find_floods(Datasets(spark, data_dir).read("chat_records"))


TOP_TERMS_SQL = rf"""
WITH used AS (
    SELECT *, unnest(regexp_split_to_array(lower(message_text), '[ \t\r\n]')) AS term
    FROM {MESSAGES} WHERE stream_id <> ''
)
SELECT broadcaster_user_id, stream_id,
    (row_number() OVER (
        PARTITION BY broadcaster_user_id, stream_id ORDER BY count(DISTINCT message_id) DESC, term
    ))::INTEGER AS place,
    term, count(DISTINCT message_id) AS n_messages,
    count(DISTINCT nullif(chatter_user_id, '')) AS n_chatters
FROM used WHERE term <> '' GROUP BY broadcaster_user_id, stream_id, term QUALIFY place <= 10
"""

FLOODS_SQL = f"""
WITH flagged AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY broadcaster_user_id, chatter_user_id, message_text ORDER BY event_time
    ) + INTERVAL 30 SECONDS AS is_new
    FROM {TIMESTAMPED_MESSAGES} WHERE chatter_user_id <> '' AND message_text <> ''
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (
        PARTITION BY broadcaster_user_id, chatter_user_id, message_text ORDER BY event_time) AS run
    FROM flagged
)
SELECT broadcaster_user_id, chatter_user_id, message_text, min(event_time) AS first_event,
    max(event_time) AS last_event, count(*) AS n_messages
FROM numbered GROUP BY broadcaster_user_id, chatter_user_id, message_text, run HAVING n_messages >= 3
"""
