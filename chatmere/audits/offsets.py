"""Offset audits: consumer lag and offset gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from chatmere.functions.times import floor_div
from chatmere.operators.ordered import (
    OFFSETS_PER_BLOCK,
    offset_block,
    with_preceding_max,
)
from chatmere.records import DELIVERY_COLUMNS
from chatmere.scratch import materialize
from chatmere.sources.datasets import Datasets
from chatmere.sources.offsets import get_latest_commits

PARTITION_KEY = ["topic", "partition_id"]


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag and commit status for every partition of its topics.

    Record counts are pre-aggregated by offset block and shared across groups. Individual records are
    joined only for the block containing the committed offset, so the log is not duplicated per group.
    """
    log = records.select("topic", *DELIVERY_COLUMNS, offset_block().alias("block"))
    block_stats = log.groupBy(*PARTITION_KEY, "block").agg(
        count("*").alias("n"),
        F.min("arrival_ts").alias("arrival_ts"),
        F.min("log_offset").alias("lowest"),
        F.max("log_offset").alias("highest"),
    )
    blocks = materialize(block_stats, "blocks")
    offset_ranges = blocks.groupBy(*PARTITION_KEY).agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )
    consumer_key = ["group_id", *PARTITION_KEY]
    assignments = (
        commits.select("group_id", "topic").distinct().join(offset_ranges, "topic")
    )
    consumers = materialize(
        assignments.join(get_latest_commits(commits), consumer_key, "left"), "readers"
    )

    next_offset = col("next_offset")
    commit_block = floor_div(next_offset, OFFSETS_PER_BLOCK)
    unread_blocks = consumers.join(blocks, PARTITION_KEY).filter(
        next_offset.isNull() | (col("block") > commit_block)
    )
    unread_in_commit_block = (
        consumers.withColumn("block", commit_block)
        .join(log, [*PARTITION_KEY, "block"])
        .filter(col("log_offset") >= next_offset)
    )
    lag_stats = (
        unread_blocks.select(*consumer_key, "arrival_ts", "n")
        .union(unread_in_commit_block.select(*consumer_key, "arrival_ts", lit(1)))
        .groupBy(*consumer_key)
        .agg(
            F.sum("n").alias("lag_records"), F.min("arrival_ts").alias("oldest_unread")
        )
    )
    status = (
        when(next_offset.isNull(), "no_commit")
        .when(next_offset < col("lowest"), "expired")
        .when(next_offset > col("highest") + 1, "ahead")
        .when(col("lag_records").isNull(), "caught_up")
        .otherwise("behind")
    )
    return consumers.join(lag_stats, consumer_key, "left").select(
        *consumer_key,
        "next_offset",
        zeroifnull("lag_records").alias("lag_records"),
        "oldest_unread",
        status.alias("status"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets, with the arrival times of the records before and after it."""
    with_previous = with_preceding_max(
        records.select("topic", *DELIVERY_COLUMNS),
        "previous",
        struct("log_offset", "arrival_ts"),
        keys=PARTITION_KEY,
        order=["log_offset"],
        block=offset_block(),
    )
    offset = col("log_offset")
    previous_offset = col("previous.log_offset")
    return with_previous.filter(offset - previous_offset > 1).select(
        *PARTITION_KEY,
        (previous_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - previous_offset - 1).alias("n_missing"),
        col("previous.arrival_ts").alias("arrival_before"),
        col("arrival_ts").alias("arrival_after"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition."""
    datasets = Datasets(spark, data_dir)
    return compute_consumer_lag(
        datasets.topics().scan(), datasets.read("group_offsets")
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges missing from each topic partition."""
    return find_offset_gaps(Datasets(spark, data_dir).topics().scan())


CONSUMER_LAG_SQL = """
WITH latest AS (
    SELECT * FROM group_offsets QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1
)
SELECT group_id, topic, partition_id, next_offset,
    count(*) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS lag_records,
    min(arrival_ts) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS oldest_unread,
    CASE
        WHEN next_offset IS NULL THEN 'no_commit'
        WHEN next_offset < min(log_offset) THEN 'expired'
        WHEN next_offset > max(log_offset) + 1 THEN 'ahead'
        WHEN lag_records = 0 THEN 'caught_up'
        ELSE 'behind'
    END AS status
FROM (SELECT DISTINCT group_id, topic FROM group_offsets)
JOIN topic_log USING (topic)
LEFT JOIN latest USING (group_id, topic, partition_id)
GROUP BY group_id, topic, partition_id, next_offset
"""

OFFSET_GAPS_SQL = """
SELECT topic, partition_id, lag(log_offset) OVER log + 1 AS gap_start, log_offset - 1 AS gap_end,
    log_offset - gap_start AS n_missing,
    lag(arrival_ts) OVER log AS arrival_before, arrival_ts AS arrival_after
FROM topic_log WINDOW log AS (PARTITION BY topic, partition_id ORDER BY log_offset)
QUALIFY n_missing > 0
"""
