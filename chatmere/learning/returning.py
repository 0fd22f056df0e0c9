"""Predict short-term chatter retention."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, log1p, when

from chatmere.functions.text import non_empty
from chatmere.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    timestamp_literal,
)
from chatmere.learning.linear import fit_logistic_regression
from chatmere.operators.dedup import get_messages_with_event_time
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.scratch import materialize
from chatmere.sources.datasets import Datasets

CUTOFF_DATE = "2025-03-13"


def predict_return_probability(
    chat_df: DataFrame, cutoff: str = CUTOFF_DATE, horizon_days: int = 4
) -> DataFrame:
    """Predict the probability that each chatter seen before the cutoff posts within `horizon_days` after it.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the cutoff.
    The output column `returned` is the actual outcome and is for evaluation only.
    """
    micros_since_cutoff = epoch_micros("event_time") - epoch_micros(
        timestamp_literal(cutoff)
    )
    visits_df = materialize(
        get_messages_with_event_time(chat_df, CHATTER_ID_COL)
        .filter(non_empty(CHATTER_ID_COL))
        .groupBy(
            CHATTER_ID_COL,
            CHANNEL_ID_COL,
            floor_div(micros_since_cutoff, DAY * MICROS_PER_SECOND).alias("day"),
        )
        .agg(count("*").alias("n_messages"), F.max("event_time").alias("last_seen")),
        "visits",
    )
    features = [
        log1p(name)
        for name in ("n_messages", "n_visits", "n_days", "n_channels", "days_silent")
    ]
    score = fit_logistic_regression(
        _build_examples_as_of(visits_df, -horizon_days, horizon_days),
        features,
        "returned",
    )
    return _build_examples_as_of(visits_df, 0, horizon_days).select(
        CHATTER_ID_COL,
        "n_messages",
        "last_seen",
        "returned",
        score.alias("return_score"),
    )


def chatter_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known chatter's probability of posting again in the next four days."""
    return predict_return_probability(Datasets(spark, data_dir).read("chat_records"))


def _build_examples_as_of(
    visits_df: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build per-chatter features as of the start of `as_of_day`, with a `returned` label for the horizon."""

    def mask_future(name: str) -> Column:
        return when(col("day") < as_of_day, col(name))

    return (
        visits_df.groupBy(CHATTER_ID_COL)
        .agg(
            F.sum(mask_future("n_messages")).alias("n_messages"),
            F.max(mask_future("last_seen")).alias("last_seen"),
            count(mask_future("day")).alias("n_visits"),
            count_distinct(mask_future("day")).alias("n_days"),
            count_distinct(mask_future(CHANNEL_ID_COL)).alias("n_channels"),
            (as_of_day - F.max(mask_future("day"))).alias("days_silent"),
            bool_or(col("day").between(as_of_day, as_of_day + horizon_days - 1)).alias(
                "returned"
            ),
        )
        .filter(col("n_visits") > 0)
    )
