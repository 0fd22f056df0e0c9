"""Audits for duplicate chat records and primary key violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from chatmere.check_sql import BADGES_TEXT, CHAT_FIELD_LIST
from chatmere.functions.fields import explode_rows, fingerprint
from chatmere.functions.text import non_empty, not_null
from chatmere.functions.times import DAY, HOUR, MINUTE, floor_div, window_index
from chatmere.operators.dedup import MESSAGE_KEY
from chatmere.operators.projection import flatten_nested_fields
from chatmere.records import CHANNEL_ID_COL, CHAT_FIELDS
from chatmere.scratch import materialize
from chatmere.sinks.tables import CHAT_MESSAGES_SPEC, RAW_MESSAGES_SPEC
from chatmere.sources.datasets import Datasets

DEDUP_WINDOW_SECONDS = (10, MINUTE, 5 * MINUTE, HOUR, DAY)


def count_duplicates(chat_df: DataFrame) -> DataFrame:
    """Return each distinct chat record with its delivery count and earliest arrival time."""
    return chat_df.groupBy(*CHAT_FIELDS).agg(
        count("*").alias("n_copies"), F.min("arrival_ts").alias("first_arrival")
    )


def find_key_violations(chat_df: DataFrame) -> DataFrame:
    """Find primary keys that would be duplicated or contain nulls in the dated and raw chat tables.

    `n_variants` > 1 means that rows sharing the key have conflicting values.
    """
    variants_df = chat_df.groupBy(
        *RAW_MESSAGES_SPEC.key, fingerprint(CHAT_FIELDS)
    ).count()
    is_raw = col("table_name") == RAW_MESSAGES_SPEC.name
    return (
        variants_df.withColumn(
            "table_name",
            explode(lit([CHAT_MESSAGES_SPEC.name, RAW_MESSAGES_SPEC.name])),
        )
        .filter(is_raw | not_null("stream_id"))
        .groupBy(
            "table_name",
            CHANNEL_ID_COL,
            when(is_raw, col("stream_id")).alias("stream_id"),
            "message_id",
            (~not_null(*RAW_MESSAGES_SPEC.key)).alias("has_null"),
        )
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_variants"))
        .filter("has_null OR n_rows > 1")
    )


def find_conflicting_fields(chat_df: DataFrame) -> DataFrame:
    """Count messages with conflicting values across deliveries, per channel and field.

    Field values are only read for the small subset of messages delivered more than once.
    """
    deliveries_df = chat_df.filter(non_empty(*MESSAGE_KEY))
    duplicate_keys_df = materialize(
        deliveries_df.groupBy(*MESSAGE_KEY).count().filter("count > 1"), "repeated"
    )
    conflict_exprs = [
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in CHAT_FIELDS
        if name not in MESSAGE_KEY
    ]
    return (
        deliveries_df.join(duplicate_keys_df, list(MESSAGE_KEY), "left_semi")
        .groupBy(*MESSAGE_KEY)
        .agg(array_compact(array(*conflict_exprs)).alias("fields"))
        .select(CHANNEL_ID_COL, explode("fields").alias("field_name"))
        .groupBy(CHANNEL_ID_COL, "field_name")
        .agg(count("*").alias("n_messages"))
    )


def evaluate_dedup_windows(
    chat_df: DataFrame, window_sizes: Sequence[int] = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Count the duplicates removed and missed by tumbling arrival-time windows of each size, in seconds.

    Records are shuffled only for the smallest size. A larger window keeps a record if its
    previous occurrence falls in a different window, which is evaluated for all sizes in one pass.
    """
    min_size = min(window_sizes)
    if any(size % min_size for size in window_sizes):
        raise ValueError("every window length must be a multiple of the shortest")
    occurrences_df = chat_df.groupBy(
        fingerprint(CHAT_FIELDS).alias("value"),
        (window_index("arrival_ts", min_size) * min_size).alias("second"),
    ).count()
    previous_window_start = lag("second").over(
        Window.partitionBy("value").orderBy("second")
    )
    window_exprs = [
        (lit(size), window_id, ~floor_div("previous", size).eqNullSafe(window_id))
        for size in window_sizes
        for window_id in [floor_div("second", size)]
    ]
    window_stats_df = (
        occurrences_df.withColumn("previous", previous_window_start)
        .select(
            "count",
            "previous",
            explode_rows(["window_seconds", "window", "is_kept"], *window_exprs),
        )
        .groupBy("window_seconds", "window")
        .agg(
            F.sum("count").alias("arrived"),
            count_if("is_kept").alias("kept"),
            count_if(col("previous").isNull()).alias("new_values"),
        )
    )
    retained_count = zeroifnull(F.sum("kept"))
    return (
        chat_df.sparkSession.range(1)
        .select(explode(lit(list(window_sizes))).alias("window_seconds"))
        .unionByName(window_stats_df, allowMissingColumns=True)
        .groupBy("window_seconds")
        .agg(
            retained_count.alias("rows_kept"),
            (zeroifnull(F.sum("arrived")) - retained_count).alias("copies_removed"),
            (retained_count - zeroifnull(F.sum("new_values"))).alias("copies_left"),
            zeroifnull(F.max("kept")).alias("largest_window"),
        )
    )


def distinct_chat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chat records with exact duplicates removed, regardless of arrival time."""
    return flatten_nested_fields(
        count_duplicates(Datasets(spark, data_dir).read("chat_records"))
    )


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that would violate the declared but unenforced primary keys of the two chat tables."""
    return find_key_violations(Datasets(spark, data_dir).read("chat_records"))


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that differ across a message's deliveries, to help choose keep-first or keep-last."""
    return find_conflicting_fields(Datasets(spark, data_dir).read("chat_records"))


def dedup_window_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many duplicates each deduplication window size would remove and miss."""
    return evaluate_dedup_windows(Datasets(spark, data_dir).read("chat_records"))


DISTINCT_CHAT_ROWS_SQL = f"""
SELECT * REPLACE ({BADGES_TEXT} AS badges) FROM (
    SELECT {CHAT_FIELD_LIST}, count(*) AS n_copies, min(arrival_ts) AS first_arrival
    FROM chat_records GROUP BY ALL
)
"""

KEY_VIOLATIONS_SQL = f"""
SELECT * FROM (
    SELECT 'chat_messages' AS table_name, broadcaster_user_id, NULL::TEXT AS stream_id, message_id,
        broadcaster_user_id IS NULL OR message_id IS NULL AS has_null,
        count(*) AS n_rows, count(DISTINCT ({CHAT_FIELD_LIST})) AS n_variants
    FROM chat_records WHERE stream_id IS NOT NULL GROUP BY broadcaster_user_id, message_id
    UNION ALL
    SELECT 'raw_messages', broadcaster_user_id, stream_id, message_id,
        broadcaster_user_id IS NULL OR stream_id IS NULL OR message_id IS NULL,
        count(*), count(DISTINCT ({CHAT_FIELD_LIST}))
    FROM chat_records GROUP BY broadcaster_user_id, stream_id, message_id
) WHERE has_null OR n_rows > 1
"""

CONFLICTING_FIELDS_SQL = " UNION ALL ".join(f"""
    SELECT broadcaster_user_id, '{field}' AS field_name, count(*) AS n_messages FROM (
        SELECT broadcaster_user_id FROM chat_records WHERE broadcaster_user_id <> '' AND message_id <> ''
        GROUP BY broadcaster_user_id, message_id HAVING count(DISTINCT [{field}]) > 1
    ) GROUP BY broadcaster_user_id
    """ for field in CHAT_FIELDS)

DEDUP_WINDOW_SIZES_SQL = f"""
WITH windows AS (
    SELECT window_seconds, time_bucket(to_seconds(window_seconds), arrival_ts) AS start,
        count(DISTINCT ({CHAT_FIELD_LIST})) AS kept
    FROM (SELECT *, unnest([10, 60, 300, 3600, 86400]) AS window_seconds FROM chat_records)
    GROUP BY ALL
)
SELECT window_seconds, sum(kept)::BIGINT AS rows_kept,
    (SELECT count(*) FROM chat_records) - rows_kept AS copies_removed,
    rows_kept - (SELECT count(DISTINCT ({CHAT_FIELD_LIST})) FROM chat_records) AS copies_left,
    max(kept) AS largest_window
FROM windows GROUP BY window_seconds
"""
