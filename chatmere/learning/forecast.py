"""Forecast each channel's chat volume one window ahead for ingest capacity planning."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, pmod, zeroifnull

from chatmere.functions.text import count_distinct_ids
from chatmere.functions.times import (
    MINUTE,
    epoch_seconds,
    timestamp_literal,
    add_seconds,
    window_index,
    window_start,
)
from chatmere.learning.linear import fit_linear_regression
from chatmere.operators.dedup import get_messages_with_event_time
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.scratch import materialize
from chatmere.sources.datasets import Datasets

CUTOFF_DATE = "2025-03-13"
WINDOW_SECONDS = 10 * MINUTE

FEATURES = (
    "n_messages",
    "n_chatters",
    "n_closing",
    "first_at",
    "last_at",
    "one_before",
    "two_before",
)


def forecast_volume(
    chat_df: DataFrame, cutoff: str = CUTOFF_DATE, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return actual and forecast next-window counts for each channel's active windows from the cutoff on.

    The model is trained on windows whose next window ends by the cutoff. Features cover activity in the
    current and two previous windows, and whether chat was still active at the end of the current one.
    """
    window_progress = (
        pmod(epoch_seconds("event_time"), lit(window_seconds)) / window_seconds
    )
    counts_df = (
        get_messages_with_event_time(chat_df, CHATTER_ID_COL)
        .groupBy(
            CHANNEL_ID_COL,
            window_start("event_time", window_seconds).alias("window_start"),
        )
        .agg(
            count("*").alias("n_messages"),
            count_distinct_ids(CHATTER_ID_COL).alias("n_chatters"),
            count_if(window_progress >= 0.8).alias("n_closing"),
            F.min(window_progress).alias("first_at"),
            F.max(window_progress).alias("last_at"),
        )
    )
    window_spec = Window.partitionBy(CHANNEL_ID_COL).orderBy(
        window_index("window_start", window_seconds)
    )

    def count_at_offset(offset: int) -> Column:
        return zeroifnull(
            F.sum("n_messages").over(window_spec.rangeBetween(offset, offset))
        )

    lag_lead_cols = {
        "two_before": count_at_offset(-2),
        "one_before": count_at_offset(-1),
        "next_messages": count_at_offset(1),
    }
    windows_df = materialize(counts_df.withColumns(lag_lead_cols), "windows")

    train_df = windows_df.filter(
        add_seconds("window_start", 2 * window_seconds) <= timestamp_literal(cutoff)
    )
    prediction = fit_linear_regression(
        train_df, [col(name) for name in FEATURES], "next_messages"
    )
    forecast = greatest(
        col("n_messages") if prediction is None else prediction, lit(0.0)
    )
    return windows_df.filter(col("window_start") >= timestamp_literal(cutoff)).select(
        CHANNEL_ID_COL,
        "window_start",
        "n_messages",
        "next_messages",
        forecast.alias("forecast"),
    )


def chat_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's chat volume for the next ten minutes."""
    return forecast_volume(Datasets(spark, data_dir).read("chat_records"))
