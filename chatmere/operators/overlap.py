"""Exact set intersection counts without an all-pairs comparison.

A single member common to all sets would generate every pair, so candidates are found by prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006): if two sets must share at least n members, the smaller one can
defer its n - 1 most frequent members and the pair still matches on another one. The deferred
members are then looked up for the candidate pairs, which makes every count exact.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chatmere.operators.joins import null_safe_join
from chatmere.operators.ordered import top_n_per_group
from chatmere.scratch import materialize

# For a member in fewer sets than this, generating its pairs is cheaper than a deferred lookup.
HIGH_FANOUT_THRESHOLD = 32
# Deferring fewer members than allowed is still exact; it only generates more candidates to discard.
MAX_DEFERRED_MEMBERS = 500
# Salt the join into slices of about this many sets to distribute a member's pairs across tasks.
SETS_PER_SLICE = 256

PAIR_KEY = ["set", "other"]


def count_shared_members(
    members: DataFrame,
    min_overlap: Callable[[Column, Column], Column],
    wide_spread: int = HIGH_FANOUT_THRESHOLD,
) -> DataFrame:
    """Return `n_shared` for pairs `set_a` < `set_b`, given distinct rows of `set`, `member` and set `size`.

    `min_overlap` maps the smaller and larger set sizes to the required overlap, and must be non-decreasing
    in the larger size. Every pair that meets the threshold is returned; some below it may be too.
    """
    size, rank = col("size"), col("place")
    fanouts = (
        members.groupBy("member").agg(count("*").alias("spread")).filter("spread > 1")
    )
    shared_members = materialize(
        null_safe_join(members, fanouts, ["member"]), "overlap"
    )
    frequent_members = shared_members.filter(col("spread") >= wide_spread)
    top_members = top_n_per_group(
        frequent_members,
        MAX_DEFERRED_MEMBERS,
        keys=["set"],
        order=[desc("spread"), "member"],
    )
    top_members = top_members.select("set", "member", "place")

    prefix_members = null_safe_join(
        shared_members, top_members, ["set", "member"], "left"
    ).filter(rank.isNull() | (rank >= min_overlap(size, size)))
    candidate_pairs = (
        _with_larger_sets(prefix_members, shared_members)
        .withColumn("needed", min_overlap(size, col("other_size")))
        .filter(coalesce(rank, size) >= col("needed"))
        .groupBy(*PAIR_KEY, "needed")
        .agg(count("*").alias("n_shared"))
    )
    ranks = sequence(lit(0), least(ceil("needed") - 1, lit(MAX_DEFERRED_MEMBERS)))
    deferred = null_safe_join(
        candidate_pairs.withColumn("place", explode(ranks)),
        top_members,
        ["set", "place"],
    )
    other_members = frequent_members.select(col("set").alias("other"), "member")
    deferred_matches = null_safe_join(
        deferred, other_members, ["other", "member"], "left_semi"
    ).select(*PAIR_KEY, lit(1))
    return (
        candidate_pairs.select(*PAIR_KEY, "n_shared")
        .union(deferred_matches)
        .groupBy(least(*PAIR_KEY).alias("set_a"), greatest(*PAIR_KEY).alias("set_b"))
        .agg(F.sum("n_shared").alias("n_shared"))
    )


def _with_larger_sets(asking: DataFrame, sharing: DataFrame) -> DataFrame:
    num_slices = ceil(col("spread") / SETS_PER_SLICE)
    salted_members = sharing.select(
        "member",
        pmod(xxhash64("set"), num_slices).alias("slice"),
        col("set").alias("other"),
        col("size").alias("other_size"),
    )
    return (
        asking.withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
        .join(salted_members, ["member", "slice"])
        .filter("size < other_size OR size = other_size AND set < other")
    )
