"""Louvain community detection on a weighted graph, with node moves applied in parallel.

Moves that each improve modularity can reduce it when combined. A batch of moves is therefore accepted
only if modularity increases, and is otherwise retried with half as many nodes. On convergence, each
community is collapsed into one node and the search repeats on the coarsened graph.

Edges are rows of `src`, `dst` and `weight`, given in both directions.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from chatmere.operators.joins import null_safe_join
from chatmere.scratch import Scratch, materialize

# The search stops when the estimated modularity gain of the candidate moves falls below this.
MIN_MODULARITY_GAIN = 1e-4


def find_communities(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `strength` (weighted degree) and `community` label."""
    with Scratch(edges.sparkSession, "communities") as scratch:
        nodes = scratch.save(
            edges.groupBy(col("src").alias("node")).agg(
                F.sum("weight").alias("strength")
            )
        )
        total_weight = nodes.agg(F.sum("strength")).first()[0]
        assignment = nodes.withColumn("community", col("node"))
        while (
            total_weight
            and (communities := _move_nodes(nodes, edges, float(total_weight), scratch))
            is not None
        ):
            assignment = _relabel(assignment, "community", communities)
            nodes = scratch.save(
                communities.groupBy(col("community").alias("node")).agg(
                    F.sum("strength").alias("strength")
                )
            )
            cut_edges = _relabel(
                _relabel(edges, "src", communities), "dst", communities
            ).filter("src <> dst")
            edges = scratch.save(
                cut_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
            )
        return materialize(assignment, "communities")


def modularity(edges: DataFrame, assignment: DataFrame) -> float | None:
    """Return the modularity of a community assignment at resolution 1, or None if there are no edges."""
    internal_weight = when(col("src") == col("dst"), col("weight")).otherwise(0)
    communities = (
        _relabel(_relabel(edges, "src", assignment), "dst", assignment)
        .groupBy("src")
        .agg(
            F.sum(internal_weight).alias("inside"),
            F.sum("weight").cast("double").alias("volume"),
        )
    )
    total_weight = F.sum("volume")
    return communities.agg(
        F.sum("inside") / total_weight - F.sum(col("volume") ** 2) / total_weight**2
    ).first()[0]


def _move_nodes(
    nodes: DataFrame, edges: DataFrame, total_weight: float, scratch: Scratch
) -> DataFrame | None:
    """Run the local moving phase from singleton communities. Return the assignment, or None if unchanged."""

    def evaluate_assignment(assignment: DataFrame) -> tuple[DataFrame, dict]:
        return scratch.save_measuring(
            _find_best_moves(assignment, edges, total_weight),
            quality=F.sum("fit") / total_weight,
            promise=2 * F.sum(col("best_fit") - col("fit")) / total_weight,
        )

    singletons, metrics = evaluate_assignment(
        nodes.withColumn("community", col("node"))
    )
    current, sample_modulus = singletons, 1
    for attempt in count():
        if metrics["promise"] / sample_modulus < MIN_MODULARITY_GAIN:
            break
        is_sampled = pmod(xxhash64("node", lit(attempt)), lit(sample_modulus)) == 0
        new_community = when(is_sampled, col("best")).otherwise(col("community"))
        trial, trial_metrics = evaluate_assignment(
            current.select("node", "strength", new_community.alias("community"))
        )
        if trial_metrics["quality"] > metrics["quality"] + MIN_MODULARITY_GAIN / 100:
            current, metrics = trial, trial_metrics
        else:
            sample_modulus *= 2
    return (
        None
        if current is singletons
        else current.select("node", "strength", "community")
    )


def _find_best_moves(
    assignment: DataFrame, edges: DataFrame, total_weight: float
) -> DataFrame:
    """Score each node's current community (`fit`) and find its `best` candidate community (`best_fit`)."""
    volumes = assignment.groupBy("community").agg(F.sum("strength").alias("volume"))
    community_weights = (
        _relabel(edges, "dst", assignment)
        .select("src", "dst", "weight")
        .union(assignment.select("node", "community", lit(0)))
        .groupBy(col("src").alias("node"), col("dst").alias("option"))
        .agg(F.sum("weight").alias("pull"))
    )
    candidates = null_safe_join(
        null_safe_join(
            community_weights,
            null_safe_join(assignment, volumes, ["community"]),
            ["node"],
        ),
        volumes.toDF("option", "option_volume"),
        ["option"],
    )
    strength = col("strength")
    is_current = col("option") == col("community")
    other_volume = col("option_volume") - when(is_current, strength).otherwise(0)
    score = col("pull") - strength / total_weight * other_volume
    # Singletons only join higher-volume communities (ties broken by label), or two could swap labels.
    is_larger = (other_volume > strength) | (
        (other_volume == strength) & (col("option") > col("community"))
    )
    best = F.max(struct(score.alias("fit"), is_current, "option"))
    return (
        candidates.filter(is_current | (col("volume") > strength) | is_larger)
        .groupBy("node", "strength", "community")
        .agg(
            F.max(when(is_current, score)).alias("fit"),
            best["option"].alias("best"),
            best["fit"].alias("best_fit"),
        )
    )


def _relabel(df: DataFrame, column: str, assignment: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their community labels."""
    labels = assignment.select(
        col("node").alias(column), col("community").alias("_label")
    )
    return (
        null_safe_join(df, labels, [column])
        .withColumn(column, col("_label"))
        .drop("_label")
    )
