"""Backfill late-arriving chat rows into the date-partitioned table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date

from chatmere.check_sql import EVENT_DATE_TEXT
from chatmere.operators.dedup import (
    find_duplicate_key_hashes,
    split_duplicate_candidates,
)
from chatmere.operators.joins import null_safe_join
from chatmere.operators.projection import to_dated_records, drop_null_stream_ids
from chatmere.records import POSITION_COLUMNS
from chatmere.scratch import Scratch, materialize
from chatmere.session import scoped_settings
from chatmere.sinks.lake import MANY_FILES_PER_TASK, Lake, LakeTable, TableSpec
from chatmere.sinks.tables import CHAT_MESSAGES_SPEC, DATED_DELIVERY_COLUMNS
from chatmere.sources.datasets import Datasets

DAILY_CHAT_SPEC = TableSpec(
    "daily_chat",
    DATED_DELIVERY_COLUMNS,
    partition_by=CHAT_MESSAGES_SPEC.partition_by,
    key=tuple(POSITION_COLUMNS),
)


def load_on_time_rows(chat_df: DataFrame, table: LakeTable) -> None:
    """Deduplicate and load the valid rows that arrived by the end of their event date."""
    on_time_df = to_dated_records(drop_null_stream_ids(chat_df)).filter(~_is_late())
    key_columns = list(POSITION_COLUMNS)
    with Scratch(table.spark, "load") as scratch:
        unique_df, duplicate_candidates = split_duplicate_candidates(
            on_time_df,
            key_columns,
            scratch.save(find_duplicate_key_hashes(chat_df, key_columns)),
        )
        table.ensure().append_new(
            unique_df.union(duplicate_candidates.distinct()), table.spec.key
        )


def repair_late_rows(chat_df: DataFrame, table: LakeTable) -> int:
    """Backfill missing late rows, rewriting only the affected partitions. Returns the number of rows added."""
    spec = table.ensure().spec
    with Scratch(table.spark, "repair") as scratch, scoped_settings(
        table.spark, MANY_FILES_PER_TASK
    ):
        late_df = scratch.save(
            to_dated_records(drop_null_stream_ids(chat_df))
            .filter(_is_late())
            .distinct()
        )
        missing_df = scratch.save(
            null_safe_join(
                late_df, table.read_matching(late_df, spec.key), spec.key, "left_anti"
            )
        )
        n_missing = missing_df.count()
        if n_missing:
            partitions = missing_df.select(*spec.partition_by).distinct()
            repaired_df = table.read_partitions(partitions).unionByName(missing_df)
            table.rewrite_partitions(partitions, repaired_df, may_empty=False)
    return n_missing


def late_partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time rows into a new table, backfill late rows, and count each partition's rows before and after.

    The load writes only on-time rows and the backfill only late rows, so a single scan gives both counts.
    """
    chat_df = Datasets(spark, data_dir).read("chat_records")
    table = Lake.temporary(spark).table(DAILY_CHAT_SPEC)
    load_on_time_rows(chat_df, table)
    repair_late_rows(chat_df, table)
    by_partition = table.read().groupBy(*table.spec.partition_by)
    counts_df = by_partition.agg(
        count_if(~_is_late()).alias("rows_before"), count("*").alias("rows_after")
    )
    with scoped_settings(spark, MANY_FILES_PER_TASK):
        counts_df = materialize(counts_df, "counts")
    return counts_df.withColumn("repaired", col("rows_after") > col("rows_before"))


def _is_late() -> Column:
    """Return whether a row arrived after its event date. Never null: false if either date is missing."""
    return coalesce(to_date("arrival_ts") > to_date("event_date"), lit(False))


REPAIRED_PARTITIONS_SQL = f"""
SELECT broadcaster_user_id, event_date,
    count(*) FILTER ((arrival_ts::DATE > event_date::DATE) IS NOT TRUE) AS rows_before,
    count(*) AS rows_after, rows_after > rows_before AS repaired
FROM (SELECT DISTINCT *, {EVENT_DATE_TEXT} AS event_date FROM chat_records WHERE stream_id IS NOT NULL)
GROUP BY broadcaster_user_id, event_date
"""
