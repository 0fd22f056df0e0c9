"""Skew-resistant window operations for groups that may be too large for a single task.

A plain window sends a whole group to one task. Here each group is range-partitioned into blocks.
Windows run within each block, and a second, small window over one row per block propagates the result
to later blocks. `block` must be non-decreasing in `order`, and keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, zeroifnull

from chatmere.functions.times import MINUTE, floor_div, window_index

OFFSETS_PER_BLOCK = 2**14
SECONDS_PER_BLOCK = 10 * MINUTE


def offset_block() -> Column:
    """Return the block index for rows ordered by log offset."""
    return floor_div("log_offset", OFFSETS_PER_BLOCK)


def time_block(time: str) -> Column:
    """Return the block index for rows ordered by time."""
    return window_index(time, SECONDS_PER_BLOCK)


def with_preceding_max(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the maximum `value` over the group's preceding rows, or null for its first row.

    If `value` is a struct that starts with the order columns, this is equivalent to `lag`.
    """
    return _aggregate_preceding_rows(
        rows, name, value, F.max, greatest, keys, order, block
    )


def with_row_number(
    rows: DataFrame,
    name: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add a 1-based row number within each group."""

    def compute_row_number(
        count_in_block: Column, count_before_block: Column
    ) -> Column:
        return zeroifnull(count_in_block) + zeroifnull(count_before_block) + 1

    return _aggregate_preceding_rows(
        rows, name, lit(1), F.sum, compute_row_number, keys, order, block
    )


def join_as_of(
    rows: DataFrame, states: DataFrame, *, keys: Sequence[str], time: str
) -> DataFrame:
    """Join each row to its key's latest state at or before its time, with nulls if there is none.

    `states` must have one row per key and time. Both sides are unioned into one ordered sequence, so
    the work is linear in the number of states and rows per key.
    """
    value_columns = [name for name in states.columns if name not in (*keys, time)]
    changes = states.select(*keys, time, struct(time, *value_columns).alias("_state"))
    merged = rows.unionByName(changes, allowMissingColumns=True).withColumn(
        "_is_row", col("_state").isNull()
    )
    forward_filled = with_preceding_max(
        merged,
        "_latest",
        col("_state"),
        keys=keys,
        order=[time, "_is_row"],
        block=time_block(time),
    )
    return forward_filled.filter("_is_row").select(
        *rows.columns, *[f"_latest.{name}" for name in value_columns]
    )


def top_n_per_group(
    rows: DataFrame, n: int, *, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first `n` rows per group by `order`, with their 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so a large group does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def _aggregate_preceding_rows(
    rows: DataFrame,
    name: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    rows_with_block = rows.withColumn("_block", block)
    block_totals = rows_with_block.groupBy(*keys, "_block").agg(
        aggregate(value).alias("_carried")
    )
    preceding_totals = block_totals.withColumn(
        "_carried",
        aggregate(col("_carried")).over(
            preceding_window.partitionBy(*keys).orderBy("_block")
        ),
    )
    in_block_agg = aggregate(value).over(
        preceding_window.partitionBy(*keys, "_block").orderBy(*order)
    )
    for key in (*keys, "_block"):
        rows_with_block = rows_with_block.filter(col(key).isNotNull())
    # Every row has a matching block. Unlike an inner join, a left join is pruned by Spark when the
    # added column is unused, so the block totals of a chained call do not recompute this step.
    return (
        rows_with_block.withColumn(name, in_block_agg)
        .join(preceding_totals, [*keys, "_block"], "left")
        .select(*rows.columns, combine(col(name), col("_carried")).alias(name))
    )
