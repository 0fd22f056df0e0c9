"""Weighted PageRank using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from chatmere.functions.fields import explode_rows
from chatmere.operators.joins import null_safe_join
from chatmere.scratch import Scratch, materialize


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return `node`, `weight_in`, `weight_out` and `score`, given unique (`src`, `dst`) edges with a `weight`.

    Scores start uniform and always sum to 1; dangling nodes distribute their score evenly across
    all nodes. The dangling and teleport terms are the same for every node, so they are tracked
    as one scalar, and each iteration stores only the contributions received along edges.
    """
    with Scratch(edges.sparkSession, "pagerank") as scratch:
        edges = scratch.save(edges)
        weight = col("weight")
        zero = col("weight") * 0
        endpoints = explode_rows(
            ["node", "incoming", "outgoing"],
            (col("dst"), weight, zero),
            (col("src"), zero, weight),
        )
        nodes = scratch.save(
            edges.select(endpoints)
            .groupBy("node")
            .agg(
                F.sum("incoming").alias("weight_in"),
                F.sum("outgoing").alias("weight_out"),
            )
        )
        num_nodes = nodes.count()
        if num_nodes == 0:
            return materialize(nodes.withColumn("score", lit(0.0)), "scores")

        transitions = scratch.save(
            null_safe_join(
                edges.withColumnRenamed("src", "node"), nodes, ["node"]
            ).select("node", "dst", (weight / col("weight_out")).alias("share"))
        )
        base_score = 1 / num_nodes
        received = nodes.select("node", lit(0.0).alias("received"))
        for _ in range(iterations):
            contribution = (
                damping * col("share") * (base_score + zeroifnull("received"))
            )
            received, metrics = scratch.save_measuring(
                null_safe_join(transitions, received, ["node"], "left")
                .groupBy(col("dst").alias("node"))
                .agg(F.sum(contribution).alias("received")),
                along_edges=F.sum("received"),
            )
            base_score = (1 - metrics["along_edges"]) / num_nodes

        scored = nodes.join(received, "node", "left").withColumn(
            "score", base_score + zeroifnull("received")
        )
        return materialize(scored.drop("received"), "scores")
