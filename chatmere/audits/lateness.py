"""Chat record lateness audits, used to estimate how much data a watermark would drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, to_date

from chatmere.check_sql import timestamped_rows_sql
from chatmere.functions.times import epoch_micros, add_seconds
from chatmere.operators.dedup import filter_valid_event_time
from chatmere.operators.ordered import offset_block, with_preceding_max
from chatmere.records import CHANNEL_ID_COL, POSITION_COLUMNS
from chatmere.sources.datasets import Datasets

WATERMARK_SECONDS = 5

QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def find_late_rows(
    chat_df: DataFrame, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Return records whose event time is behind their partition's watermark when they are read."""
    events = (
        filter_valid_event_time(chat_df)
        .select(*POSITION_COLUMNS, CHANNEL_ID_COL, "message_id", "event_time")
        .distinct()
    )
    with_watermark = with_preceding_max(
        events,
        "watermark",
        add_seconds("event_time", -delay_seconds),
        keys=["partition_id"],
        order=["log_offset"],
        block=offset_block(),
    )
    return with_watermark.filter(col("event_time") < col("watermark")).withColumn(
        "behind_us", epoch_micros("watermark") - epoch_micros("event_time")
    )


def estimate_delay_quantiles(
    chat_df: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the min, max and approximate quantiles of arrival minus event time per arrival date."""
    delay = epoch_micros("arrival_ts") - epoch_micros("event_time")
    quantiles = percentile_approx(delay, list(QUANTILES.values()), accuracy)
    return (
        filter_valid_event_time(chat_df)
        .groupBy(to_date("arrival_ts").alias("arrival_date"))
        .agg(
            count("*").alias("n_rows"),
            F.min(delay).alias("min_us"),
            F.max(delay).alias("max_us"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def watermark_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat records that a five-second event-time watermark would drop."""
    return find_late_rows(Datasets(spark, data_dir).read("chat_records"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily quantiles of the delay between receipt and arrival, to help choose a watermark."""
    return estimate_delay_quantiles(Datasets(spark, data_dir).read("chat_records"))


LATE_ROWS_SQL = f"""
SELECT partition_id, log_offset, broadcaster_user_id, message_id, event_time,
    max(event_time) OVER (
        PARTITION BY partition_id ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 5 SECONDS AS watermark,
    epoch_us(watermark) - epoch_us(event_time) AS behind_us
FROM (SELECT DISTINCT * FROM {timestamped_rows_sql("chat_records")})
QUALIFY event_time < watermark
"""
