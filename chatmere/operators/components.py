"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and a node's neighbours are aggregated to their minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    when,
    xxhash64,
    zeroifnull,
)

from chatmere.operators.joins import null_safe_join
from chatmere.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `src` or `dst` with its `component`, labelled by the minimum node id.

    Nodes that have only self-loops are excluded.
    """
    checksum = zeroifnull(F.sum(xxhash64("high", "low").cast("decimal(20, 0)")))
    oriented_edges = edges.select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    with Scratch(edges.sparkSession, "components") as scratch:
        star_edges = scratch.save(oriented_edges.filter("high > low").distinct())
        previous_metrics, metrics = (
            None,
            star_edges.agg(checksum.alias("checksum")).first().asDict(),
        )
        while metrics["checksum"] and metrics != previous_metrics:
            previous_metrics = metrics
            star_edges, metrics = scratch.save_measuring(
                _small_star(_large_star(star_edges)), checksum=checksum
            )
        members = star_edges.union(star_edges.select("low", "low").distinct())
        return materialize(members.toDF("node", "component"), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = null_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    child = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    new_edges = null_safe_join(edges, min_neighbours, ["high"]).select(
        child.alias("high"), col("lowest").alias("low")
    )
    return new_edges.distinct()
