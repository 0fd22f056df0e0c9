"""Channel audience analysis: pairwise overlap, approximate similarity and community detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, pmod, when, xxhash64

from chatmere.functions.fields import explode_rows
from chatmere.functions.text import non_empty
from chatmere.operators.communities import find_communities, modularity
from chatmere.operators.joins import null_safe_join
from chatmere.operators.overlap import count_shared_members
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.scratch import materialize
from chatmere.sources.datasets import Datasets

MIN_SHARED_CHATTERS = 5

# This many chatters per sketch keeps the standard error of similarity estimates below 0.01.
SKETCH_SIZE = 4096
# Leaves enough margin that estimation error rarely drops a pair above 0.1 or includes one below 0.05.
SIMILARITY_THRESHOLD = 0.075
# Sampling variance can leave a sketch smaller than its target size, but rarely below this fraction.
MIN_SKETCH_FRACTION = 0.8


def compute_audience_overlap(
    chat: DataFrame, min_shared: int = MIN_SHARED_CHATTERS
) -> DataFrame:
    """Compute exact counts and the Jaccard index for channel pairs sharing at least `min_shared` chatters."""
    audiences = _get_audience_members(chat)
    sizes = audiences.groupBy("set").agg(count("*").alias("size"))
    pairs = count_shared_members(
        null_safe_join(audiences, sizes, ["set"]),
        lambda smaller_size, larger_size: lit(min_shared),
    )
    shared_count = col("n_shared")
    return _join_channel_columns(
        pairs.filter(shared_count >= min_shared), sizes
    ).withColumn(
        "jaccard", shared_count / (col("size_a") + col("size_b") - shared_count)
    )


def estimate_audience_similarity(
    chat: DataFrame,
    min_similarity: float = SIMILARITY_THRESHOLD,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Return channel pairs whose audiences have an estimated Jaccard index of at least `min_similarity`.

    Each channel's sketch samples about `sketch_size` chatters using a hash threshold, so small
    audiences remain exact. Any shared chatter in the larger channel's sketch is also in the smaller
    channel's sketch, so their overlap estimates the fraction of the larger audience that is shared.
    """

    def get_min_overlap(smaller_size: Column, larger_size: Column) -> Column:
        # A Jaccard index of t requires an overlap of t / (1 + t) times the sum of the set sizes.
        capped_total = least(
            smaller_size + larger_size, lit(MIN_SKETCH_FRACTION * sketch_size)
        )
        return capped_total * (min_similarity / (1 + min_similarity)) - 1e-9

    audiences = _get_audience_members(chat)
    normalized_hash = pmod(xxhash64("member"), lit(2**40)) / 2**40
    sizes = audiences.groupBy("set").agg(count("*").alias("size"))
    sketches = materialize(
        null_safe_join(audiences, sizes, ["set"]).filter(
            normalized_hash * col("size") < sketch_size
        ),
        "sketches",
    )
    channel_stats = sketches.groupBy("set", "size").agg(count("*").alias("drawn"))
    pairs = _join_channel_columns(
        count_shared_members(sketches, get_min_overlap), channel_stats
    )

    size_a, size_b = col("size_a"), col("size_b")
    scale = when(size_a >= size_b, size_a / col("drawn_a")).otherwise(
        size_b / col("drawn_b")
    )
    estimated_overlap = least(col("n_shared") * scale, size_a, size_b)
    similarity = estimated_overlap / (size_a + size_b - estimated_overlap)
    return pairs.filter(similarity >= min_similarity).select(
        "channel_a", "channel_b", similarity.alias("estimated_similarity")
    )


def detect_channel_communities(
    chat: DataFrame, min_shared: int = MIN_SHARED_CHATTERS
) -> DataFrame:
    """Detect communities among overlapping channels, weighting edges by shared chatter count."""
    a, b = col("channel_a"), col("channel_b")
    edges = materialize(
        compute_audience_overlap(chat, min_shared).select(
            explode_rows(["src", "dst"], (a, b), (b, a)),
            col("n_shared").alias("weight"),
        ),
        "channel-graph",
    )
    assignment = find_communities(edges)
    communities = assignment.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    return null_safe_join(assignment, communities, ["community"]).select(
        col("node").alias(CHANNEL_ID_COL),
        "strength",
        "community_id",
        "community_size",
        lit(modularity(edges, assignment)).cast("double").alias("modularity"),
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audience overlap for channel pairs that share at least five chatters."""
    return compute_audience_overlap(Datasets(spark, data_dir).read("chat_records"))


def approx_similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels with similar audiences by comparing bounded-size sketches."""
    return estimate_audience_similarity(Datasets(spark, data_dir).read("chat_records"))


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into communities by audience overlap."""
    return detect_channel_communities(Datasets(spark, data_dir).read("chat_records"))


def _get_audience_members(chat: DataFrame) -> DataFrame:
    return (
        chat.filter(non_empty(CHANNEL_ID_COL, CHATTER_ID_COL))
        .select(CHANNEL_ID_COL, CHATTER_ID_COL)
        .distinct()
        .toDF("set", "member")
    )


def _join_channel_columns(pairs: DataFrame, channel_stats: DataFrame) -> DataFrame:
    """Join both channels' columns onto each pair, suffixed with `_a` and `_b`."""
    for side in "ab":
        suffixed_stats = channel_stats.toDF(
            *[f"{name}_{side}" for name in channel_stats.columns]
        )
        pairs = null_safe_join(pairs, suffixed_stats, [f"set_{side}"])
    return pairs.withColumnsRenamed({"set_a": "channel_a", "set_b": "channel_b"})


AUDIENCE_OVERLAP_SQL = """
WITH audiences AS (
    SELECT broadcaster_user_id AS channel, chatter_user_id,
        count(*) OVER (PARTITION BY broadcaster_user_id) AS size
    FROM chat_records WHERE broadcaster_user_id <> '' AND chatter_user_id <> ''
    GROUP BY broadcaster_user_id, chatter_user_id
)
SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS n_shared,
    a.size AS size_a, b.size AS size_b, n_shared / (size_a + size_b - n_shared) AS jaccard
FROM audiences a JOIN audiences b ON a.chatter_user_id = b.chatter_user_id AND a.channel < b.channel
GROUP BY channel_a, channel_b, size_a, size_b HAVING n_shared >= 5
"""
