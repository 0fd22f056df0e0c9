"""Topic offset ranges, represented as DataFrames with one row per topic partition.

A range has `topic`, `partition_id` and one or both of `start_offset` (inclusive) and `end_offset`
(exclusive). Ranges are applied as literal predicates so they can be pushed down to Parquet scans.
"""

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from chatmere import files
from chatmere.functions.fields import any_of
from chatmere.functions.times import timestamp_literal

TOPIC_PARTITION_KEY = ("topic", "partition_id")

# Offsets are embedded in query plans or connector options, so the partition count is capped.
MAX_PARTITIONS = 100_000


def get_full_offset_range(records_df: DataFrame) -> DataFrame:
    """Return the offset range covering all records in each partition."""
    return records_df.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.min("log_offset").alias("start_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
    )


def get_offset_range_for_times(
    records_df: DataFrame, start_time: str, end_time: str
) -> DataFrame:
    """Return the range between the first offsets that arrived at or after `start_time` and `end_time`."""
    start_offset, end_offset = (
        F.min(when(col("arrival_ts") >= timestamp_literal(time), col("log_offset")))
        for time in (start_time, end_time)
    )
    return (
        records_df.groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            start_offset.alias("start_offset"),
            coalesce(end_offset, F.max("log_offset") + 1).alias("end_offset"),
        )
        .filter(col("start_offset") < col("end_offset"))
    )


def get_offsets_after_backlog(
    records_df: DataFrame, as_of: str | None = None
) -> DataFrame:
    """Return start offsets that skip records that arrived before `as_of`, or all existing records if unset."""
    backlog_df = (
        records_df.filter(col("arrival_ts") < timestamp_literal(as_of))
        if as_of
        else records_df
    )
    return backlog_df.groupBy(*TOPIC_PARTITION_KEY).agg(
        (F.max("log_offset") + 1).alias("start_offset")
    )


def get_latest_commits(commits_df: DataFrame) -> DataFrame:
    """Return each group's latest `next_offset` per partition, which may not be the highest after a rewind."""
    latest_commit = F.max(struct("committed_at", "next_offset"))
    return commits_df.groupBy("group_id", *TOPIC_PARTITION_KEY).agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def get_committed_offsets(
    commits_df: DataFrame, group_id: str, topic: str
) -> DataFrame:
    """Return start offsets for the partitions where the consumer group has a committed offset."""
    group_commits_df = commits_df.filter(
        (col("group_id") == group_id) & (col("topic") == topic)
    )
    return get_latest_commits(group_commits_df).select(
        *TOPIC_PARTITION_KEY, col("next_offset").alias("start_offset")
    )


def checkpoint_initial_offsets(offsets: DataFrame, checkpoint_path: str) -> DataFrame:
    """Return the offsets saved at `checkpoint_path`, computing and saving them on the first call only."""
    spark = offsets.sparkSession
    if not files.holds_data(spark, checkpoint_path):
        # There is only one row per topic partition, and a single file makes the write atomic.
        offsets.coalesce(1).write.mode("append").parquet(checkpoint_path)
    return spark.read.schema(offsets.schema).parquet(checkpoint_path)


def collect_partition_rows(partitions_df: DataFrame) -> list[Row]:
    """Collect and sort a DataFrame that has at most one row per topic partition."""
    rows = partitions_df.take(MAX_PARTITIONS + 1)
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"there are more than {MAX_PARTITIONS} topic partitions")
    return sorted(rows)


def filter_by_offset_range(records_df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep records in `[start_offset, end_offset)`. Partitions missing from `offsets` are excluded."""

    def build_range_predicate(row: Row) -> str:
        return f"log_offset >= {row.start_offset}L AND log_offset < {row.end_offset}L"

    return records_df.filter(
        _build_partition_predicate(
            collect_partition_rows(offsets), build_range_predicate
        )
    )


def filter_from_offsets(records_df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep records at or after the start offsets. Partitions without a start offset are read in full.

    Those partitions are scanned separately, since a combined predicate would not bound the offsets.
    """
    if not (offset_rows := collect_partition_rows(offsets)):
        return records_df
    resumed_df = records_df.filter(
        _build_partition_predicate(
            offset_rows, lambda row: f"log_offset >= {row.start_offset}L"
        )
    )
    return resumed_df.union(
        records_df.filter(~_build_partition_predicate(offset_rows, lambda row: "true"))
    )


def _build_partition_predicate(
    offset_rows: list[Row], build_condition: Callable[[Row], str]
) -> Column:
    """Build a binary search predicate that matches the listed partitions and applies each one's condition."""

    def build_search_tree(rows: list[Row]) -> str:
        middle = len(rows) // 2
        pivot = f"{rows[middle].partition_id}L"
        if not middle:
            return f"(partition_id = {pivot} AND {build_condition(rows[0])})"
        left = build_search_tree(rows[:middle])
        right = build_search_tree(rows[middle:])
        return f"(partition_id < {pivot} AND {left} OR partition_id >= {pivot} AND {right})"

    topic_groups = groupby(offset_rows, lambda row: row.topic)
    return any_of(
        [
            (col("topic") == topic) & expr(build_search_tree(list(group)))
            for topic, group in topic_groups
        ]
    )
