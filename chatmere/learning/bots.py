"""Bot detection model trained on moderator labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    log1p,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chatmere.functions.fields import has_badge
from chatmere.functions.text import (
    URL_PATTERN,
    MENTION_PATTERN,
    count_distinct_ids,
    non_empty,
)
from chatmere.functions.times import timestamp_literal
from chatmere.learning.linear import fit_logistic_regression
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.scratch import materialize
from chatmere.sources.datasets import Datasets

HOLDOUT_START_DATE = "2025-03-25"


def score_bots(
    chat_df: DataFrame, labels_df: DataFrame, holdout_start: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each chatter's `bot_score`, latest label and dataset `split`.

    Chatters last reviewed on or after `holdout_start` form the test split and are excluded from training.
    """
    latest_review = F.max(struct("reviewed_at", "is_bot"))
    split = when(
        latest_review["reviewed_at"] < timestamp_literal(holdout_start), "train"
    ).otherwise("test")
    latest_labels_df = (
        labels_df.filter(col("is_bot").isNotNull())
        .groupBy(col("user_id").alias(CHATTER_ID_COL))
        .agg(split.alias("split"), latest_review["is_bot"].alias("is_bot"))
    )
    features_df = build_chatter_features(chat_df)
    features = [col(name) for name in features_df.columns if name != CHATTER_ID_COL]
    chatters_df = materialize(
        features_df.join(latest_labels_df, CHATTER_ID_COL, "left"), "habits"
    )
    score = fit_logistic_regression(
        chatters_df.filter("split = 'train'"), features, "is_bot"
    )
    return chatters_df.fillna({"split": "unlabelled"}).select(
        CHATTER_ID_COL, "split", "is_bot", score.alias("bot_score")
    )


def build_chatter_features(chat_df: DataFrame) -> DataFrame:
    """Compute per-chatter features for message volume, channel reach, text diversity, content and badges."""
    text = coalesce("message_text", lit(""))
    message_features: dict[str, Column] = {
        "links": text.rlike(URL_PATTERN),
        "mentions": text.rlike(MENTION_PATTERN),
        "badged": array_size("badges") > 0,
        "subscribed": has_badge("subscriber"),
        "length": log1p(length(text)),
    }
    messages_df = chat_df.filter(non_empty(CHATTER_ID_COL)).select(
        CHATTER_ID_COL,
        CHANNEL_ID_COL,
        "message_id",
        xxhash64(text).alias("wording"),
        *[
            zeroifnull(feature.cast("double")).alias(name)
            for name, feature in message_features.items()
        ],
    )
    return (
        messages_df.distinct()
        .groupBy(CHATTER_ID_COL)
        .agg(
            log1p(count("*")).alias("volume"),
            log1p(count_distinct_ids(CHANNEL_ID_COL)).alias("reach"),
            (count_distinct("wording") / count("*")).alias("variety"),
            *[avg(name).alias(name) for name in message_features],
        )
    )


def bot_chatter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chatter's probability of being a bot."""
    datasets = Datasets(spark, data_dir)
    return score_bots(datasets.read("chat_records"), datasets.read("chatter_labels"))
