"""Null-safe joins."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns using null-safe equality.

    Also use this when `left` has a skewed join key and `right` is aggregated by that key. A plain
    join would reuse the aggregation's shuffle, preventing Spark from splitting the skewed partition.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )
