"""Cluster chatters by message count, active days and channel count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    log1p,
    to_date,
)

from chatmere.functions.text import non_empty
from chatmere.operators.dedup import get_messages_with_event_time
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.scratch import materialize
from chatmere.session import cached
from chatmere.sources.datasets import Datasets

FEATURE_COLUMNS = ("n_messages", "n_days", "n_channels")
MAX_ITERATIONS = 300
MAX_RESTARTS = 20


def segment_chatters(chat_df: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each chatter's three activity features and zero-based cluster index.

    Many chatters have identical features, so k-means runs on the distinct points,
    each weighted by its number of chatters.
    """
    chatters_df = materialize(
        get_messages_with_event_time(chat_df, CHATTER_ID_COL)
        .filter(non_empty(CHATTER_ID_COL))
        .groupBy(CHATTER_ID_COL)
        .agg(
            count("*").alias("n_messages"),
            count_distinct(to_date("event_time")).alias("n_days"),
            count_distinct(CHANNEL_ID_COL).alias("n_channels"),
        ),
        "chatters",
    )
    point = array(*map(log1p, FEATURE_COLUMNS))
    with cached(chatters_df.groupBy(point.alias("point")).count()) as points_df:
        centroids = _fit_centroids(points_df, n_segments)
    return chatters_df.withColumn("segment", _nearest_centroid(point, centroids))


def chatter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster chatters into five segments."""
    return segment_chatters(Datasets(spark, data_dir).read("chat_records"))


def _fit_centroids(points_df: DataFrame, n_segments: int) -> list[list[float]]:
    """Fit centroids with no empty clusters and return them sorted from least to most active."""
    sample_rows = points_df.take(n_segments + 1)
    if len(sample_rows) <= n_segments:
        return sorted(row.point for row in sample_rows)
    train_df = points_df.select(
        array_to_vector(col("point")).alias("features"), "count"
    )
    for seed in range(MAX_RESTARTS):
        kmeans = KMeans(
            k=n_segments, weightCol="count", maxIter=MAX_ITERATIONS, tol=1e-9, seed=seed
        )
        model = kmeans.fit(train_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_segments:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(f"k-means left a segment empty in each of {MAX_RESTARTS} tries")


def _nearest_centroid(point: Column, centroids: list[list[float]]) -> Column:
    squared_distances = array(
        *[
            sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid))
            for centroid in centroids
        ]
    ).cast("array<double>")
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )
