"""Subscription conversion and subscriber tenure reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, zeroifnull

from chatmere.check_sql import (
    TIMESTAMPED_MESSAGES,
    deduplicated_messages_sql,
    timestamped_rows_sql,
)
from chatmere.functions.text import non_empty
from chatmere.functions.times import DAY, HOUR, MICROS_PER_SECOND, epoch_micros
from chatmere.operators.dedup import (
    deduplicate_messages,
    filter_valid_event_time,
    get_messages_with_event_time,
)
from chatmere.operators.joins import null_safe_join
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.sources.datasets import Datasets


def summarize_resubs(notices_df: DataFrame) -> DataFrame:
    """Aggregate resubscriptions per channel and tier, with prime and gift counts and subscriber tenure."""
    group_cols = [CHANNEL_ID_COL, "sub_tier"]
    resubs_df = deduplicate_messages(notices_df, "notice_type", "resub").filter(
        col("notice_type") == "resub"
    )
    tenure_histogram_df = (
        resubs_df.select(CHANNEL_ID_COL, "resub.*")
        .groupBy(*group_cols, "cumulative_months")
        .agg(
            count("*").alias("n_resubs"),
            count_if("is_prime").alias("n_prime"),
            count_if("is_gift").alias("n_gift"),
            F.sum(zeroifnull("duration_months")).alias("months_bought"),
        )
    )
    return (
        _flag_median_rows(
            tenure_histogram_df, group_cols, "cumulative_months", "n_resubs"
        )
        .groupBy(*group_cols)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_resubs", "n_prime", "n_gift", "months_bought")
            ],
            avg(when(col("is_middle"), col("cumulative_months"))).alias(
                "median_months"
            ),
            F.max("cumulative_months").alias("max_months"),
        )
    )


def compute_subscription_conversion(
    chat_df: DataFrame, notices_df: DataFrame, within_days: int = 7
) -> DataFrame:
    """Compute each channel's conversion rate and mean hours to conversion.

    A chatter converts by subscribing within `within_days` days of their first message.
    """
    chatter_key = [CHANNEL_ID_COL, CHATTER_ID_COL]
    first_messages_df = (
        get_messages_with_event_time(chat_df, CHATTER_ID_COL)
        .filter(non_empty(CHATTER_ID_COL))
        .groupBy(*chatter_key)
        .agg(F.min("event_time").alias("start"))
    )
    subs_df = filter_valid_event_time(
        notices_df.filter(col("notice_type") == "sub")
    ).select(*chatter_key, "event_time")
    elapsed_micros = epoch_micros("event_time") - epoch_micros("start")
    conversions_df = (
        null_safe_join(subs_df, first_messages_df, chatter_key)
        .filter(
            (elapsed_micros >= 0)
            & (elapsed_micros < within_days * DAY * MICROS_PER_SECOND)
        )
        .groupBy(*chatter_key)
        .agg((F.min(elapsed_micros) / (HOUR * MICROS_PER_SECOND)).alias("hours"))
    )
    return (
        first_messages_df.unionByName(conversions_df, allowMissingColumns=True)
        .groupBy(CHANNEL_ID_COL)
        .agg(
            count("start").alias("n_chatters"),
            count("hours").alias("n_converted"),
            (count("hours") / count("start")).alias("conversion_rate"),
            avg("hours").alias("mean_hours"),
        )
    )


def resub_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resubscriptions per channel and tier, with prime and gift counts and subscriber tenure."""
    return summarize_resubs(Datasets(spark, data_dir).read("notice_records"))


def chat_to_sub_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each channel's chatters subscribe within a week of their first message."""
    datasets = Datasets(spark, data_dir)
    return compute_subscription_conversion(
        datasets.read("chat_records"), datasets.read("notice_records")
    )


def _flag_median_rows(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Flag the one or two values per group whose mean is the exact median, without collecting values."""
    weight = when(col(value_col).isNotNull(), col(count_col))
    group_window = Window.partitionBy(*group_cols)
    cumulative_weight = F.sum(weight).over(group_window.orderBy(value_col))
    midpoint = F.sum(weight).over(group_window) / 2
    return histogram_df.withColumn(
        "is_middle", midpoint.between(cumulative_weight - weight, cumulative_weight)
    )


RESUB_SUMMARY_SQL = f"""
SELECT broadcaster_user_id, resub.sub_tier AS sub_tier, count(*) AS n_resubs,
    count(*) FILTER (resub.is_prime) AS n_prime, count(*) FILTER (resub.is_gift) AS n_gift,
    coalesce(sum(resub.duration_months), 0)::BIGINT AS months_bought,
    median(resub.cumulative_months) AS median_months, max(resub.cumulative_months) AS max_months
FROM {deduplicated_messages_sql("notice_records")} WHERE notice_type = 'resub' GROUP BY ALL
"""

CONVERSION_SQL = f"""
WITH starts AS (
    SELECT broadcaster_user_id, chatter_user_id, min(event_time) AS start
    FROM {TIMESTAMPED_MESSAGES} WHERE chatter_user_id <> '' GROUP BY ALL
), waits AS (
    SELECT broadcaster_user_id, (
        SELECT min(epoch_us(event_time)) FROM {timestamped_rows_sql("notice_records")} notice
        WHERE notice_type = 'sub' AND notice.broadcaster_user_id = starts.broadcaster_user_id
            AND notice.chatter_user_id = starts.chatter_user_id
            AND event_time >= start AND event_time < start + INTERVAL 7 DAYS
    ) - epoch_us(start) AS micros
    FROM starts
)
SELECT broadcaster_user_id, count(*) AS n_chatters, count(micros) AS n_converted,
    n_converted / n_chatters AS conversion_rate, avg(micros / 3600e6) AS mean_hours
FROM waits GROUP BY broadcaster_user_id
"""
