"""Column expressions for the fields of chat, notification and update records."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from chatmere.records import CHANNEL_ID_COL, RESUB_TYPE

# Placeholder for a null ID in a message key.
NULL_KEY_PART = "None"


def message_key(
    channel: Column | str = CHANNEL_ID_COL, stream: Column | str = "stream_id"
) -> Column:
    """Build the `<channel>_<stream>` message key, which preserves record order within a broadcast."""
    return concat_ws(
        "_", *[coalesce(part, lit(NULL_KEY_PART)) for part in (channel, stream)]
    )


def fingerprint(col_names: Iterable[str]) -> Column:
    """Return a SHA-256 hash of the columns, for grouping by wide values without shuffling them.

    As in a GROUP BY, null is distinct from '' and arrays are compared by value and order.
    """
    return unhex(sha2(to_json(struct(*col_names)), 256))


def hash_bucket(col_name: str, num_buckets: int) -> Column:
    """Hash the column's value to a deterministic, zero-based bucket number."""
    return pmod(xxhash64(col_name), lit(num_buckets)).cast("int")


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree to support thousands of them."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def explode_rows(col_names: Sequence[str], *rows: Sequence[Column]) -> Column:
    """Explode each input row into the given rows, naming the output columns with `col_names`."""
    structs = [
        struct(*[value.alias(name) for value, name in zip(row, col_names)])
        for row in rows
    ]
    return inline(array(*structs))


def has_badge(set_id: str) -> Column:
    """Return whether the record's author has a badge from the given set."""
    return array_contains("badges.set_id", set_id)


def badges_text(badges: Column | str = "badges") -> Column:
    """Format badges in order as comma-separated `set_id/id/info` values, omitting a null `info`."""
    formatted = transform(
        badges, lambda badge: concat_ws("/", badge.set_id, badge.id, badge.info)
    )
    return array_join(formatted, ",")


def flatten_columns(col_names: Iterable[str]) -> list[Column]:
    """Flatten columns for reports and exports by joining arrays into strings and expanding `resub`."""
    columns = []
    for name in col_names:
        if name == "badges":
            columns.append(badges_text().alias(name))
        elif name == "content_classification_labels":
            columns.append(array_join(name, ",").alias(name))
        elif name == "resub":
            columns.append(col(name).isNotNull().alias("has_resub"))
            columns.extend(col(name)[field].alias(field) for field in RESUB_TYPE.names)
        else:
            columns.append(col(name))
    return columns
