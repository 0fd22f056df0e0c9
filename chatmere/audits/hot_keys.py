"""Hot key detection and partition count sizing for topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from chatmere.operators.codec import partition_for_key
from chatmere.operators.heavy_hitters import heavy_hitters
from chatmere.sources.datasets import Datasets

PARTITION_COUNTS = (3, 6, 12, 24, 48, 96)


def find_hot_keys(
    records_df: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find keys that account for at least `min_share` of their topic's records.

    Counts are approximate, to within `max_error` times the topic total.
    """
    keys_df = records_df.select("topic", F.hex("record_key").alias("key_hex"))
    return heavy_hitters(
        keys_df, "topic", "key_hex", min_share, max_error
    ).withColumnsRenamed({"total": "topic_records", "estimate": "estimated_records"})


def evaluate_partition_skew(
    records_df: DataFrame, partition_counts: Sequence[int] = PARTITION_COUNTS
) -> DataFrame:
    """Simulate the distribution of each topic's keyed records for each candidate partition count.

    `imbalance` is the ratio of the largest partition's size to the mean. Hot keys make it grow with
    the partition count, which shows where adding partitions stops helping.
    """
    partition_sizes_df = (
        records_df.filter(col("record_key").isNotNull())
        .groupBy("topic", "record_key")
        .count()
        .withColumn("n_partitions", explode(lit(list(partition_counts))))
        .groupBy("topic", "n_partitions", partition_for_key(col("n_partitions")))
        .agg(F.sum("count").alias("records"))
    )
    return partition_sizes_df.groupBy("topic", "n_partitions").agg(
        count("*").alias("used_partitions"),
        F.max("records").alias("busiest_records"),
        (F.max("records") * col("n_partitions") / F.sum("records")).alias("imbalance"),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message keys that account for at least 0.5% of a topic's records."""
    return find_hot_keys(Datasets(spark, data_dir).topics().scan())


def partition_count_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's simulated partition skew for 3 to 96 partitions."""
    return evaluate_partition_skew(Datasets(spark, data_dir).topics().scan())
