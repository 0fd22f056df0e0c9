"""Helpers for joining filter decisions computed on narrow projections back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64, zeroifnull

from chatmere.llm.batches import temp_column_name
from chatmere.operators.joins import null_safe_join
from chatmere.scratch import Scratch

BROADCAST_BYTES = 32 * 2**20
# Estimated size of a row with a few numbers and a digest, including its entry in the join's hash table.
ROW_BYTES = 96


def broadcast_if_small(rows: DataFrame, extra_row_bytes: Column | int = 0) -> DataFrame:
    """Materialize narrow rows, adding a broadcast hint if their estimated size is at most `BROADCAST_BYTES`.

    A broadcast join avoids shuffling the texts on the other side; above the threshold they are shuffled.
    """
    size = zeroifnull(F.sum(lit(extra_row_bytes) + ROW_BYTES))
    saved_df, metrics = Scratch(rows.sparkSession, "join-side").save_measuring(
        rows, size=size
    )
    return broadcast(saved_df) if metrics["size"] <= BROADCAST_BYTES else saved_df


def text_key(text: Column | str) -> Column:
    """Return a hash that distinguishes rows with the same id but different texts."""
    return xxhash64(text)


def filter_retained_rows(
    docs: DataFrame, decisions_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the rows of `docs` marked as `kept`, deduplicated by id and text.

    `decisions_df` has `id`, `text_key` and `kept` for every row. Only the exceptions (dropped rows and
    duplicates) are joined to the texts.
    """
    join_keys = {
        temp_column_name(): col(id_column).cast("long"),
        temp_column_name(): text_key(text_column),
    }
    counts_df = decisions_df.groupBy("id", "text_key").agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    exceptions_df = broadcast_if_small(
        counts_df.filter("not kept or n > 1").drop("n").toDF(*join_keys, "kept")
    )
    keyed_df = docs.withColumns(join_keys)
    duplicates_df = exceptions_df.filter("kept")
    retained_df = null_safe_join(keyed_df, exceptions_df, join_keys, "left_anti")
    if not duplicates_df.isEmpty():
        retained_df = retained_df.union(
            null_safe_join(
                keyed_df, duplicates_df, join_keys, "left_semi"
            ).dropDuplicates(list(join_keys))
        )
    return retained_df.drop(*join_keys)
