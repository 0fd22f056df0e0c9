"""Erase content authored by closed accounts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from chatmere.functions.text import non_empty
from chatmere.functions.times import format_date
from chatmere.operators.joins import null_safe_join
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL, STRING
from chatmere.scratch import Scratch, materialize
from chatmere.sinks.lake import Lake, LakeTable, TableSpec
from chatmere.sinks.merge import drop_old_versions
from chatmere.sources.datasets import DATASET_COLUMNS, Datasets

USER_CONTENT_TABLES = tuple(
    TableSpec(
        name,
        {**DATASET_COLUMNS[name], "arrival_date": STRING},
        partition_by=("arrival_date",),
    )
    for name in ("chat_records", "notice_records")
)


class ErasureIncompleteError(RuntimeError):
    """Raised when rows from a closed account remain on disk after erasure."""


def erase_closed_accounts(table: LakeTable, accounts: DataFrame) -> DataFrame:
    """Delete rows from chatters missing from `accounts` by rewriting the affected partitions.

    Also applies to files superseded by compaction. Anonymous rows are retained. Fails if closed-account
    rows remain in a failed run's staging directory, which only its owner may delete. Returns `rows_kept`,
    `rows_erased` and `accounts_erased` per channel; the closed account ids are not retained.
    """
    # Drop old versions first so that erasing a key's latest version cannot expose an older one.
    drop_old_versions(table.ensure())
    erased_counts = _erase_from_table(table, accounts)
    for copy in table.copies():
        with copy:
            _erase_from_table(copy, accounts)
    _verify_erasure(
        table.read_leftovers(),
        accounts,
        f"what failed runs left in {table.staging_folder}; delete it",
    )
    retained_counts = (
        table.read().groupBy(CHANNEL_ID_COL).agg(count("*").alias("rows_kept"))
    )
    count_columns = ("rows_kept", "rows_erased", "accounts_erased")
    return (
        retained_counts.unionByName(erased_counts, allowMissingColumns=True)
        .groupBy(CHANNEL_ID_COL)
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_columns])
    )


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load chat and notifications into new tables, erase closed accounts, and return per-channel counts."""
    datasets = Datasets(spark, data_dir)
    lake = Lake.temporary(spark)
    reports = []
    for spec in USER_CONTENT_TABLES:
        table = lake.table(spec).ensure()
        table.append(
            datasets.read(spec.name).withColumn(
                "arrival_date", format_date("arrival_ts")
            )
        )
        report = erase_closed_accounts(table, datasets.read("user_accounts"))
        reports.append(report.select(lit(spec.name).alias("table_name"), "*"))
    return reduce(DataFrame.union, reports)


def _erase_from_table(table: LakeTable, accounts: DataFrame) -> DataFrame:
    with Scratch(table.spark, "erasure") as scratch:
        closed_accounts = scratch.save(
            _find_closed_accounts(table.read_stored(), accounts)
        )
        to_erase_df = table.read_stored().join(
            closed_accounts, CHATTER_ID_COL, "left_semi"
        )
        erased_counts = materialize(
            to_erase_df.groupBy(CHANNEL_ID_COL).agg(
                count("*").alias("rows_erased"),
                count_distinct(CHATTER_ID_COL).alias("accounts_erased"),
            ),
            "erased",
        )
        if not closed_accounts.isEmpty():
            partitions = scratch.save(
                to_erase_df.select(*table.spec.partition_by).distinct()
            )
            retained_df = table.read_partitions(partitions).join(
                closed_accounts, CHATTER_ID_COL, "left_anti"
            )
            table.rewrite_partitions(partitions, retained_df)
    _verify_erasure(table.read_stored(), accounts, table.location)
    return erased_counts


def _verify_erasure(df: DataFrame, accounts: DataFrame, location: str) -> None:
    if not _find_closed_accounts(df, accounts).isEmpty():
        raise ErasureIncompleteError(f"rows of closed accounts remain in {location}")


def _find_closed_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    authors = df.filter(non_empty(CHATTER_ID_COL)).select(CHATTER_ID_COL).distinct()
    return null_safe_join(
        authors,
        accounts.select(col("user_id").alias(CHATTER_ID_COL)),
        [CHATTER_ID_COL],
        "left_anti",
    )


ERASURE_REPORT_SQL = """
WITH authored AS (
    SELECT *, chatter_user_id <> '' AND chatter_user_id NOT IN (SELECT user_id FROM user_accounts) AS closed
    FROM (
        SELECT 'chat_records' AS table_name, broadcaster_user_id, chatter_user_id FROM chat_records
        UNION ALL SELECT 'notice_records', broadcaster_user_id, chatter_user_id FROM notice_records
    )
)
SELECT table_name, broadcaster_user_id, count(*) FILTER (closed IS NOT TRUE) AS rows_kept,
    count(*) FILTER (closed) AS rows_erased,
    count(DISTINCT chatter_user_id) FILTER (closed) AS accounts_erased
FROM authored GROUP BY ALL
"""
