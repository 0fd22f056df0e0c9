"""Deduplication of records and redelivered messages.

Deduplication is done by aggregation, so Spark combines duplicates before the shuffle and a skewed
key shuffles only one row per task.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, xxhash64

from chatmere.functions.text import non_empty
from chatmere.functions.times import MINUTE, event_time, window_start
from chatmere.operators.projection import with_column_evaluated_once
from chatmere.records import ARRIVAL_ORDER, CHANNEL_ID_COL

MESSAGE_KEY = (CHANNEL_ID_COL, "message_id")


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Literal["first", "last"],
) -> DataFrame:
    """Return the first or last row for each key, ordered by `order`."""
    agg_func = min_by if keep == "first" else max_by
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def find_duplicate_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate key hashes for `split_duplicate_candidates`. Only hashes are shuffled."""
    return (
        df.groupBy(xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter("count > 1")
        .drop("count")
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], duplicate_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with unique keys and candidate duplicates that still need comparing.

    If `duplicate_hashes` is small, Spark broadcasts it and the rows are split without a shuffle.
    """
    join_condition = xxhash64(*keys) == col("_key_hash")
    return df.join(duplicate_hashes, join_condition, "left_anti"), df.join(
        duplicate_hashes, join_condition, "left_semi"
    )


def deduplicate_messages(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the channel id, message id and `columns` from each message's first delivery.

    Deliveries without a channel id or message id are dropped. The columns are computed before
    the shuffle, so selecting a text's length does not shuffle the text itself.
    """
    projected = deliveries.filter(non_empty(*MESSAGE_KEY)).select(
        *MESSAGE_KEY,
        struct(*ARRIVAL_ORDER).alias("_arrival"),
        struct(*columns).alias("_row")
    )
    first_deliveries = projected.groupBy(*MESSAGE_KEY).agg(
        min_by("_row", "_arrival").alias("_row")
    )
    return first_deliveries.select(*MESSAGE_KEY, "_row.*")


def get_messages_with_event_time(
    deliveries: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate messages and add `event_time`, dropping those whose first delivery has none."""
    messages = deduplicate_messages(
        deliveries, event_time().alias("event_time"), *columns
    )
    return messages.filter(col("event_time").isNotNull())


def filter_valid_event_time(deliveries: DataFrame) -> DataFrame:
    """Add `event_time` and drop deliveries where it is null."""
    timestamped = with_column_evaluated_once(deliveries, "event_time", event_time())
    return timestamped.filter(col("event_time").isNotNull())


def deduplicate_per_window(
    df: DataFrame, columns: Sequence[str], time: Column | str, seconds: int = MINUTE
) -> DataFrame:
    """Return the distinct values of `columns` per tumbling window over `time`, with `window_start`."""
    return df.select(
        *columns, window_start(time, seconds).alias("window_start")
    ).distinct()
