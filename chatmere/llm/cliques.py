"""Proving, without comparing them, that the sets of a large family of near copies all link.

A family's core is the tokens that most sets of one of its groups have. Two sets that have a and b of
the core's c tokens share at least a + b - c, so all sets that lie close enough to the core are similar
to each other. They form a clique, whose links follow from its size alone. Which cores are found, and
which one a group is measured against, changes the work but never the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    explode,
    inline,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatmere.llm.selection import broadcast_if_small
from chatmere.llm.set_groups import (
    STORED_GROUP_SCHEMA,
    SetGroup,
    assign_groups,
    aggregate_groups,
)
from chatmere.operators.joins import null_safe_join
from chatmere.scratch import Scratch

SPLIT_GROUP_SCHEMA = (
    f"group bigint, clique bigint, content struct<{STORED_GROUP_SCHEMA}>, "
    "far array<struct<set_no bigint, copies bigint, tokens array<bigint>>>"
)


def separate_cliques(
    groups: DataFrame, percent: int, group_sets: int, scratch: Scratch
) -> DataFrame:
    """Regroup the sets as `group`, `clique` and `content`, so that all sets of one clique link.

    The clique is null for the groups of all other sets. Those that resemble a core but are too far from
    it are gathered in groups of their own, or else a few of them would have every group opened.
    """
    cores = scratch.save(_find_cores(groups, percent)).where("core is not null")
    nearest = broadcast_if_small(_match_nearest_cores(groups, cores))
    measured = groups.join(nearest, "group").join(cores, "clique")
    divided = scratch.save(
        _split_by_core_distance(
            measured.select("group", "clique", "content", "core"), percent
        )
    )
    far = divided.select(xxhash64("clique").alias("anchor"), inline("far"))
    far = assign_groups(far.withColumn("n_shingles", size("tokens")), group_sets)
    regrouped = scratch.save(
        aggregate_groups(
            far, "tokens", lambda sets: sets.to_numpy(zero_copy_only=False)
        )
    )
    others = (
        groups.join(nearest, "group", "left_anti").unionByName(regrouped).drop("anchor")
    )
    return (
        divided.where("content is not null")
        .drop("far")
        .unionByName(others, allowMissingColumns=True)
    )


def build_clique_links(groups: DataFrame) -> DataFrame:
    """The `LINKS` within cliques: each set links to the documents of all the others."""
    pairs = arrays_zip(
        col("content.numbers").alias("set_no"), col("content.copies").alias("copies")
    )
    members = groups.where("clique is not null").select("clique", inline(pairs))
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("set_no").alias("lowest")
    )
    return null_safe_join(members, totals, ["clique"]).selectExpr(
        "set_no", "total - copies as links", "lowest"
    )


def _find_cores(groups: DataFrame, percent: int) -> DataFrame:
    """For each anchor that fills several groups, the first one's core; null if no set is close to it."""

    @arrow_udf("array<bigint>")
    def core_of(contents: pa.Array) -> pa.Array:
        cores = ((group, group.core()) for group in map(SetGroup.restore, contents))
        useful = [
            core if group.close_to(core, percent).any() else None
            for group, core in cores
        ]
        return pa.array(useful, pa.list_(pa.int64()))

    families = groups.groupBy(col("anchor").alias("clique")).agg(
        count("*").alias("n_groups"), F.min("group").alias("group")
    )
    samples = groups.join(broadcast_if_small(families.where("n_groups > 1")), "group")
    return samples.select(
        "clique", "n_groups", "content.signature", core_of("content").alias("core")
    )


def _match_nearest_cores(groups: DataFrame, cores: DataFrame) -> DataFrame:
    """The `clique` whose signature a `group` shares most of. A token speaks for its largest family only.

    So the near copies whose edits gave them another anchor find their way back to the main family.
    """
    claims = cores.select(explode("signature").alias("token"), "n_groups", "clique")
    owners = claims.groupBy("token").agg(
        F.max(struct("n_groups", "clique")).alias("family")
    )
    votes = null_safe_join(
        groups.select("group", explode("content.signature").alias("token")),
        owners,
        ["token"],
    )
    tallies = votes.groupBy("group", "family").count()
    return tallies.groupBy("group").agg(
        F.max(struct("count", "family")).family.clique.alias("clique")
    )


def _split_by_core_distance(measured: DataFrame, percent: int) -> DataFrame:
    """Leave in each group's `content` the sets that are close to its `core`, and list the `far` ones."""
    columns = StructType.fromDDL(SPLIT_GROUP_SCHEMA)
    schema = to_arrow_schema(columns)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, clique, content, core in zip(*batch.columns):
                sets = SetGroup.restore(content)
                close = sets.close_to(core.values.to_numpy(), percent)
                far = [
                    (sets.numbers[at], sets.copies[at], sets.tokens(at))
                    for at in np.flatnonzero(~close)
                ]
                kept = sets.only(close).stored() if close.any() else None
                row = {
                    "group": group.as_py(),
                    "clique": clique.as_py(),
                    "content": kept,
                    "far": far,
                }
                yield pa.RecordBatch.from_pylist([row], schema)

    return measured.mapInArrow(divide, columns)
