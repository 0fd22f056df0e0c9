"""Enforce retention on the date-partitioned chat table: delete expired days and keep only their totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    to_date,
    zeroifnull,
)
from pyspark.sql.types import DateType

from chatmere.check_sql import EVENT_TIME
from chatmere.operators.projection import (
    to_dated_records,
    split_by_arrival_time,
    drop_null_stream_ids,
)
from chatmere.records import CHANNEL_ID_COL, LONG, STRING
from chatmere.scratch import Scratch
from chatmere.sinks.lake import Lake, LakeTable, TableSpec
from chatmere.sinks.tables import DATED_DELIVERY_COLUMNS
from chatmere.sources.datasets import Datasets

# Partition by date first so that one statement drops a whole day, regardless of the number of channels.
RETAINED_CHAT_SPEC = TableSpec(
    "retained_chat", DATED_DELIVERY_COLUMNS, partition_by=("event_date", CHANNEL_ID_COL)
)
# Totals are keyed by source file so that rerunning an expiry does not double-count a file.
EXPIRED_TOTALS_SPEC = TableSpec(
    "expired_totals",
    {
        CHANNEL_ID_COL: STRING,
        "day": DateType(),
        "source_file": STRING,
        "rows_expired": LONG,
        "text_bytes_expired": LONG,
    },
    key=(CHANNEL_ID_COL, "day", "source_file"),
)

SECOND_LOAD_START = "2025-03-10"
CUTOFFS = ("2025-03-09", "2025-03-12")


class ExpiryIncompleteError(RuntimeError):
    """Raised when expired rows remain on disk."""


def append_retained_chat(chat_df: DataFrame, table: LakeTable) -> None:
    """Append the chat rows that have a stream id."""
    table.ensure().append(to_dated_records(drop_null_stream_ids(chat_df)))


def expire_rows(table: LakeTable, summary: LakeTable, cutoff: str) -> None:
    """Aggregate rows dated before `cutoff` into `summary`, then delete them, including from superseded files.

    Rows without an event date expire by arrival date; only their partitions are rewritten. An interrupted
    run is safe to retry, and must be retried before the table is compacted or rewritten.
    """
    cutoff = date.fromisoformat(cutoff).isoformat()
    stored_df = table.ensure().read_stored(
        col("_metadata.file_path").alias("source_file")
    )
    totals = (
        stored_df.filter(_is_expired(cutoff))
        .groupBy(CHANNEL_ID_COL, _retention_date(), "source_file")
        .agg(
            count("*").alias("rows_expired"),
            _sum_text_bytes().alias("text_bytes_expired"),
        )
    )
    summary.ensure().append_new(totals, summary.spec.key, span="day")
    _delete_expired(table, cutoff)
    for copy in table.copies():
        with copy:
            _delete_expired(copy, cutoff)
    if not table.read_leftovers().filter(_is_expired(cutoff)).isEmpty():
        raise ExpiryIncompleteError(
            f"failed runs left expired rows in {table.staging_folder}; delete it"
        )


def compute_daily_totals(table: LakeTable, summary: LakeTable) -> DataFrame:
    """Return the retained row count, expired row count and expired text bytes per channel and day."""
    retained_df = table.read().select(
        CHANNEL_ID_COL, _retention_date(), lit(1).alias("rows_kept")
    )
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("rows_kept", "rows_expired", "text_bytes_expired")
    ]
    return (
        retained_df.unionByName(summary.read(), allowMissingColumns=True)
        .groupBy(CHANNEL_ID_COL, "day")
        .agg(*sums)
    )


def expire_old_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new table in two batches, expire rows after each, and return the retained and expired totals."""
    lake = Lake.temporary(spark)
    table = lake.table(RETAINED_CHAT_SPEC)
    summary = lake.table(EXPIRED_TOTALS_SPEC)
    batches = split_by_arrival_time(
        Datasets(spark, data_dir).read("chat_records"), SECOND_LOAD_START
    )
    for chat_df, cutoff in zip(batches, CUTOFFS):
        append_retained_chat(chat_df, table)
        expire_rows(table, summary, cutoff)
    return compute_daily_totals(table, summary)


def _delete_expired(table: LakeTable, cutoff: str) -> None:
    with Scratch(table.spark, "expiry") as scratch:
        partitions = (
            table.read_stored()
            .filter(_is_expired(cutoff))
            .select(*table.spec.partition_by)
        )
        partitions = scratch.save(partitions.distinct())
        undated_partitions = partitions.filter("event_date IS NULL")
        if not undated_partitions.isEmpty():
            table.rewrite_partitions(
                undated_partitions,
                table.read_partitions(undated_partitions).filter(~_is_expired(cutoff)),
            )
        table.drop_partitions(partitions.select("event_date").dropna().distinct())


def _retention_date() -> Column:
    return coalesce(to_date("event_date"), to_date("arrival_ts")).alias("day")


def _is_expired(cutoff: str) -> Column:
    """Return whether a row is dated before `cutoff`. The first condition is only there for partition pruning."""
    return (col("event_date").isNull() | (col("event_date") < cutoff)) & (
        _retention_date() < lit(cutoff).cast("date")
    )


def _sum_text_bytes() -> Column:
    return zeroifnull(F.sum(octet_length("message_text")))


KEPT_AND_EXPIRED_SQL = f"""
SELECT broadcaster_user_id, day, count(*) FILTER (day >= '{CUTOFFS[-1]}') AS rows_kept,
    count(*) - rows_kept AS rows_expired,
    coalesce(sum(strlen(message_text)) FILTER (day < '{CUTOFFS[-1]}'), 0)::BIGINT AS text_bytes_expired
FROM (SELECT *, coalesce({EVENT_TIME}, arrival_ts)::DATE AS day FROM chat_records WHERE stream_id IS NOT NULL)
GROUP BY broadcaster_user_id, day
"""
