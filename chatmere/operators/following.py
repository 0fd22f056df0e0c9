"""Distinct id counts over the forward-looking time window of each anchor row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, when, zeroifnull

from chatmere.functions.fields import explode_rows
from chatmere.functions.text import non_empty
from chatmere.functions.times import MICROS_PER_SECOND, epoch_micros, floor_div


def count_distinct_following(
    anchors: DataFrame,
    events: DataFrame,
    *,
    key: str,
    counts: Mapping[str, str],
    seconds: int
) -> DataFrame:
    """For each anchor row, count the distinct non-empty ids in its key's events over the next `seconds`.

    Both inputs need an `event_time`; `counts` maps each new column to the id column it counts.

    A range join would pair each event with every anchor shortly before it, which is quadratic in a
    busy channel. Instead, time is bucketed into slots of the window length. Within a slot, an id counts
    for anchors up to its last event there, and again for anchors whose window includes its first
    event in the next slot. Each id thus contributes three deltas to a running sum, which is evaluated
    at each anchor.
    """
    window_micros = seconds * MICROS_PER_SECOND
    slot = floor_div(epoch_micros("event_time"), window_micros)
    offset = pmod(epoch_micros("event_time"), lit(window_micros))

    ids = explode_rows(
        ["counter", "id"],
        *[(lit(name), col(column)) for name, column in counts.items()]
    )
    slot_offsets = explode_rows(
        ["slot", "last_here", "first_next"],
        (slot, offset, lit(window_micros).cast("long")),
        (slot - 1, lit(-1).cast("long"), offset),
    )
    intervals = (
        events.select(key, "event_time", ids)
        .filter(non_empty("id"))
        .select(key, "counter", "id", slot_offsets)
        .groupBy(key, "slot", "counter", "id")
        .agg(
            (F.max("last_here") + 1).alias("leaves"),
            (F.min("first_next") + 1).alias("returns"),
        )
    )
    deltas = explode_rows(
        ["offset", "step"],
        (lit(0).cast("long"), lit(1)),
        (col("leaves"), lit(-1)),
        (greatest("leaves", "returns"), lit(1)),
    )
    deltas_by_offset = (
        intervals.select(key, "slot", "counter", deltas)
        .groupBy(key, "slot", "offset")
        .agg(
            *[
                F.sum(when(col("counter") == name, col("step"))).alias(name)
                for name in counts
            ]
        )
    )

    bucketed_anchors = anchors.withColumns({"slot": slot, "offset": offset})
    cumulative_window = Window.partitionBy(key, "slot").orderBy("offset")
    return (
        bucketed_anchors.unionByName(deltas_by_offset, allowMissingColumns=True)
        .withColumns(
            {name: zeroifnull(F.sum(name).over(cumulative_window)) for name in counts}
        )
        .filter(col("event_time").isNotNull())
        .select(*anchors.columns, *counts)
    )
