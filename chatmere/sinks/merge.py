"""Key-based upserts and merges.

Rarely updated tables use copy-on-write: the affected partitions are rewritten. Tables updated in every
batch use merge-on-read: new versions are appended, and superseded ones are dropped periodically.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from chatmere.operators.dedup import (
    deduplicate_by_key,
    find_duplicate_key_hashes,
    split_duplicate_candidates,
)
from chatmere.operators.joins import null_safe_join
from chatmere.scratch import Scratch
from chatmere.session import cached
from chatmere.sinks.lake import TOMBSTONE_COL, LakeTable

CLEANUP_INTERVAL_BATCHES = 240


def replace_rows(
    table: LakeTable, deletes_df: DataFrame, inserts_df: DataFrame
) -> None:
    """Apply deletes and inserts in one step. `deletes_df` must include the key and partition columns."""
    if deletes_df.isEmpty():
        table.append(inserts_df)
        return
    spec = table.spec
    partitions_df = (
        deletes_df.select(*spec.partition_by)
        .union(inserts_df.select(*spec.partition_by))
        .distinct()
    )
    with cached(partitions_df):
        unchanged_df = null_safe_join(
            table.read_partitions(partitions_df), deletes_df, spec.key, "left_anti"
        )
        table.rewrite_partitions(partitions_df, unchanged_df.unionByName(inserts_df))


def upsert(table: LakeTable, df: DataFrame) -> None:
    """Insert rows, replacing stored rows with the same key. A key must never change partition."""
    if not table.holds_data():
        table.append(df)
        return
    with cached(df):
        replace_rows(table, table.read_matching(df, table.spec.key), df)


def merge(
    table: LakeTable,
    df: DataFrame,
    order_by: Sequence[str],
    keep: Literal["first", "last"] = "last",
) -> None:
    """Merge `df` into the table, keeping the first or last row per key according to `order_by`.

    The result depends only on the set of rows merged so far, so batches can arrive out of order
    and be replayed safely.
    """
    spec = table.spec
    source_df = deduplicate_by_key(df, spec.key, order_by, keep)
    if not table.holds_data():
        table.append(source_df)
        return
    with cached(source_df):
        non_key_partition_cols = [
            name for name in spec.partition_by if name not in spec.key
        ]
        target_df = (
            table.read() if non_key_partition_cols else table.read_near(source_df)
        )
        matched_df = null_safe_join(target_df, source_df, spec.key, "left_semi").select(
            *spec.key,
            struct(struct(*order_by).alias("rank"), *non_key_partition_cols).alias(
                "_stored"
            )
        )
        source_rank = struct(*order_by)
        target_rank = col("_stored.rank")
        should_update = (
            source_rank > target_rank if keep == "last" else source_rank < target_rank
        )
        joined_df = null_safe_join(source_df, matched_df, spec.key, "left")
        with cached(
            joined_df.filter(target_rank.isNull() | should_update)
        ) as upserts_df:
            superseded_df = upserts_df.filter(target_rank.isNotNull()).select(
                *spec.key, "_stored.*"
            )
            replace_rows(table, superseded_df, upserts_df.drop("_stored"))


def append_versions(table: LakeTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch to a versioned table, periodically dropping superseded versions."""
    table.append(batch_df)
    if (batch_id + 1) % CLEANUP_INTERVAL_BATCHES == 0:
        drop_old_versions(table)


def drop_old_versions(table: LakeTable) -> None:
    """Rewrite partitions to remove superseded versions and tombstones, without changing what `read` returns.

    Only keys with multiple versions are deduplicated. Afterwards, `read_stored` equals `read`.
    """
    spec = table.spec
    if not spec.newest_by:
        return
    stored_df = table.read_stored()
    is_active = (
        col(TOMBSTONE_COL).eqNullSafe(False)
        if TOMBSTONE_COL in spec.columns
        else lit(True)
    )
    with Scratch(table.spark, "versions") as scratch:
        duplicate_hashes_df = scratch.save(
            find_duplicate_key_hashes(stored_df, spec.key)
        )
        unique_df, versions_df = split_duplicate_candidates(
            stored_df, spec.key, duplicate_hashes_df
        )
        cleanup_candidates_df = versions_df.union(unique_df.filter(~is_active))
        partitions_df = scratch.save(
            cleanup_candidates_df.select(*spec.partition_by).distinct()
        )
        if not partitions_df.isEmpty():
            unique_df, versions_df = split_duplicate_candidates(
                table.read_partitions(partitions_df), spec.key, duplicate_hashes_df
            )
            table.rewrite_partitions(
                partitions_df,
                unique_df.filter(is_active).union(spec.current(versions_df)),
            )
