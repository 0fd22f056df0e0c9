"""Incremental recomputation for live tables that must stay correct with arbitrarily late data.

A watermark would drop late rows, and without one the state store would grow unbounded, so these
streams are stateless. The few columns they need go to a history table partitioned by hour. Each
micro-batch reads only the relevant partitions, recomputes the affected results, and appends them
as new versions. Cost scales with the size of the batch rather than the size of the history.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, sequence, transform
from pyspark.sql.streaming import StreamingQuery

from chatmere.functions.times import (
    HOUR,
    format_hour,
    processing_time,
    add_seconds,
    window_start,
)
from chatmere.records import STRING, TIMESTAMP_NTZ, Columns
from chatmere.scratch import tidying_up
from chatmere.session import cached
from chatmere.sinks.lake import LakeTable, TableSpec
from chatmere.sinks.merge import append_versions
from chatmere.streaming.runner import MicroBatch, Progress, start_stream


def hourly_table_spec(name: str, columns: Columns) -> TableSpec:
    """Build the spec for a companion table partitioned by `event_hour`."""
    return TableSpec(
        name, columns | {"event_hour": STRING}, partition_by=("event_hour",)
    )


def result_table_spec(
    name: str, key_columns: Columns, value_columns: Columns, date_col: str
) -> TableSpec:
    """Build the spec for a last-write-wins result table. `date_col` must be determined by the key."""
    columns = (
        key_columns | value_columns | {"written_at": TIMESTAMP_NTZ, date_col: STRING}
    )
    return TableSpec(
        name,
        columns,
        partition_by=(date_col,),
        key=(*key_columns, date_col),
        newest_by=("written_at",),
    )


def explode_event_hours(start: Column | str, end: Column | str) -> Column:
    """Generate one row per `event_hour`, from the hour of `start` through the hour of `end`."""
    hours = sequence(window_start(start, HOUR), end, expr("INTERVAL 1 HOUR"))
    return explode(transform(hours, lambda hour: format_hour(hour))).alias("event_hour")


def event_time_bounds(seconds: int) -> list[Column]:
    """Return `start` and `end` columns for the range of `seconds` on either side of `event_time`."""
    return [
        add_seconds("event_time", -seconds).alias("start"),
        add_seconds("event_time", seconds).alias("end"),
    ]


@dataclass(frozen=True)
class BatchWithHistory:
    """The `new` events of a micro-batch and the `history` table of events from earlier batches."""

    new: DataFrame
    history: LakeTable

    def near(self, seconds: int) -> DataFrame:
        """Return the new events plus a superset of the historical events within `seconds` of any of them."""
        return self.during(self.new.select(*event_time_bounds(seconds)))

    def during(self, time_ranges: DataFrame) -> DataFrame:
        """Return the new events plus a superset of the historical events in the `start` to `end` ranges."""
        if not self.history.holds_data():
            return self.new
        endpoints = explode(array("start", "end")).alias("event_time")
        scan_bounds = time_ranges.select(
            "start", "end", explode_event_hours("start", "end")
        ).select("event_hour", endpoints)
        return self.new.unionByName(
            self.history.read_near(scan_bounds, span="event_time")
        )


def start_incremental_recompute(
    events: DataFrame,
    history_spec: TableSpec,
    recompute: Callable[[BatchWithHistory], DataFrame],
    table: LakeTable,
    progress: Progress,
) -> StreamingQuery:
    """Apply `recompute` to each micro-batch and store the results. Events must have an `event_time`.

    A replayed batch may find its own events in the history, so `recompute` must tolerate duplicates.
    """
    history_table = table.ensure().companion(history_spec).ensure()

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows.distinct()) as new_events, tidying_up():
            results = recompute(BatchWithHistory(new_events, history_table)).withColumn(
                "written_at", processing_time()
            )
            append_versions(table, results, batch.number)
            history_table.append(new_events)

    with_hour = events.withColumn("event_hour", format_hour("event_time"))
    return start_stream(
        with_hour.select(*history_spec.columns), process_batch, progress
    )
