"""Channel recommendations using item-based nearest-neighbour collaborative filtering.

Each chatter's channels are ordered by first message, and two channels co-occur when they are close in
that sequence. A chatter in n channels therefore generates O(n) pairs and O(n) neighbour lookups, so
the cost stays linear even for a bot that posts in every channel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    desc,
    explode,
    floor,
    lit,
    sequence,
    struct,
)

from chatmere.functions.fields import explode_rows
from chatmere.functions.text import non_empty
from chatmere.functions.times import timestamp_literal
from chatmere.operators.dedup import get_messages_with_event_time
from chatmere.operators.joins import null_safe_join
from chatmere.operators.ordered import time_block, top_n_per_group, with_row_number
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.scratch import materialize
from chatmere.sources.datasets import Datasets

CUTOFF_DATE = "2025-03-13"

# Hyperparameters: the number of subsequent channels each channel is paired with in a chatter's history,
# the minimum number of chatters per pair, and the maximum number of neighbours kept per channel.
CONTEXT_SIZE = 4
MIN_CHATTERS = 2
MAX_NEIGHBOURS = 20

# Channels tied on audience size are split into this many blocks for ranking.
TIE_BLOCKS = 256


def recommend_channels(
    chat_df: DataFrame, cutoff: str = CUTOFF_DATE, top_n: int = 5
) -> DataFrame:
    """For each chatter seen before the cutoff, return the top channels they had not yet posted in.

    A candidate's score is the sum of its similarities to the chatter's channels that have it as a
    neighbour. All other channels get a negative fallback score that ranks larger audiences first.
    """
    history_df = materialize(
        get_messages_with_event_time(chat_df, CHATTER_ID_COL)
        .filter(
            non_empty(CHATTER_ID_COL) & (col("event_time") < timestamp_literal(cutoff))
        )
        .groupBy(CHATTER_ID_COL, CHANNEL_ID_COL)
        .agg(F.min("event_time").alias("since")),
        "history",
    )
    audiences_df = materialize(
        history_df.groupBy(CHANNEL_ID_COL).agg(count("*").alias("size")), "audiences"
    )
    related_df = (
        null_safe_join(
            history_df.withColumnRenamed(CHANNEL_ID_COL, "source"),
            _find_nearest_neighbours(history_df, audiences_df),
            ["source"],
        )
        .groupBy(CHATTER_ID_COL, CHANNEL_ID_COL)
        .agg(F.sum("similarity").cast("double").alias("score"))
    )
    candidates_df = (
        related_df.unionByName(_get_popular_candidates(history_df, audiences_df, top_n))
        .groupBy(CHATTER_ID_COL, CHANNEL_ID_COL)
        .agg(F.max("score").alias("score"))
        .join(history_df, [CHATTER_ID_COL, CHANNEL_ID_COL], "left_anti")
    )
    recommendations_df = top_n_per_group(
        candidates_df,
        top_n,
        keys=[CHATTER_ID_COL],
        order=[desc("score"), crc32(CHANNEL_ID_COL), CHANNEL_ID_COL],
    )
    return recommendations_df.select(CHATTER_ID_COL, "place", CHANNEL_ID_COL, "score")


def channel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five channels to each chatter that they have not yet posted in."""
    return recommend_channels(Datasets(spark, data_dir).read("chat_records"))


def _find_nearest_neighbours(
    history_df: DataFrame, audiences_df: DataFrame
) -> DataFrame:
    """Return each `source` channel's neighbours. Cosine `similarity` is a decimal to keep sums exact."""
    steps_df = with_row_number(
        history_df,
        "step",
        keys=[CHATTER_ID_COL],
        order=["since", CHANNEL_ID_COL],
        block=time_block("since"),
    )
    next_steps = explode(sequence(col("step") + 1, col("step") + CONTEXT_SIZE)).alias(
        "step"
    )
    a, b = col("earlier"), col(CHANNEL_ID_COL)
    cooccurrences_df = (
        steps_df.select(CHATTER_ID_COL, b.alias("earlier"), next_steps)
        .join(steps_df, [CHATTER_ID_COL, "step"])
        .select(explode_rows(["source", CHANNEL_ID_COL], (a, b), (b, a)))
        .groupBy("source", CHANNEL_ID_COL)
        .count()
        .filter(col("count") >= MIN_CHATTERS)
    )
    with_sizes_df = null_safe_join(
        null_safe_join(cooccurrences_df, audiences_df, [CHANNEL_ID_COL]),
        audiences_df.toDF("source", "source_size"),
        ["source"],
    )
    similarities_df = with_sizes_df.selectExpr(
        "source",
        CHANNEL_ID_COL,
        "CAST(count / sqrt(size * source_size) AS DECIMAL(13, 12)) similarity",
    )
    return top_n_per_group(
        similarities_df,
        MAX_NEIGHBOURS,
        keys=["source"],
        order=[desc("similarity"), CHANNEL_ID_COL],
    )


def _get_popular_candidates(
    history_df: DataFrame, audiences_df: DataFrame, top_n: int
) -> DataFrame:
    """Return enough of the most popular channels per chatter to leave `top_n` after excluding their history."""
    sort_keys_df = audiences_df.withColumns(
        {"smallness": -col("size"), "lot": crc32(CHANNEL_ID_COL)}
    )
    block = struct("smallness", floor(col("lot") / (2**32 // TIE_BLOCKS)))
    ranked_df = with_row_number(
        sort_keys_df,
        "rank",
        keys=[],
        order=["smallness", "lot", CHANNEL_ID_COL],
        block=block,
    )
    ranks = explode(sequence(lit(1), col("count") + top_n)).alias("rank")
    candidate_ranks_df = (
        history_df.groupBy(CHATTER_ID_COL).count().select(CHATTER_ID_COL, ranks)
    )
    return null_safe_join(candidate_ranks_df, ranked_df, ["rank"]).select(
        CHATTER_ID_COL, CHANNEL_ID_COL, (-1 / col("size")).alias("score")
    )
