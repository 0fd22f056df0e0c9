"""Helpers for starting streaming queries and passing their micro-batches to a job."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatmere.scratch import Scratch
from chatmere.session import configure, scoped_settings
from chatmere.sinks.lake import Lake

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "1 minute"


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a stream.

    With `drain`, the stream processes all available data and stops. Otherwise it keeps running,
    using `every` as the trigger interval, or the job's default if that is not set.
    """

    folder: str
    drain: bool = False
    every: str | None = None

    def path(self, name: str) -> str:
        """Return a path inside the progress directory."""
        return f"{self.folder}/{name}"


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a stream.

    Spark commits the checkpoint after each batch, so the first batch of a run may replay one that an
    earlier run partly or fully wrote, as flagged by `may_repeat`. A replayed batch has the same batch
    ID, rows and processing time.
    """

    rows: DataFrame
    number: int
    may_repeat: bool


def available_now_config(lake: Lake) -> Progress:
    """Return a config for a single `availableNow` run, checkpointed alongside the lake's tables."""
    return Progress(lake.path("progress"), drain=True)


def build_stream_writer(
    df: DataFrame, progress: Progress, default_interval: str = DEFAULT_INTERVAL
) -> DataStreamWriter:
    """Build a stream writer with its checkpoint location and trigger set."""
    configure(df.sparkSession)
    writer = df.writeStream.option("checkpointLocation", progress.path("checkpoint"))
    if progress.drain:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=progress.every or default_interval)


def start_stream(
    df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    progress: Progress,
    *,
    default_interval: str = DEFAULT_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on every micro-batch. A failed batch stops the stream and is retried on restart."""
    is_first_batch = True

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        # Stateful streams disable adaptive query execution. The stateful operators are already
        # planned at this point, so re-enable it to handle skewed keys in the job's own queries.
        with scoped_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(MicroBatch(batch_df, batch_id, is_first_batch))
        is_first_batch = False
        log.info("finished batch %d of the stream at %s", batch_id, progress.folder)

    writer = build_stream_writer(df, progress, default_interval)
    return writer.outputMode(output_mode).foreachBatch(on_batch).start()


def start_file_sink(
    df: DataFrame, output_dir: str, progress: Progress
) -> StreamingQuery:
    """Write a stream to Parquet, relying on Spark's commit log for exactly-once output."""
    return build_stream_writer(df, progress).format("parquet").start(output_dir)


def run_available_now(df: DataFrame) -> DataFrame:
    """Run a stream over all currently available data and return its full output."""
    scratch = Scratch(df.sparkSession, "stream")
    output_dir = scratch.path("output")
    start_file_sink(
        df, output_dir, Progress(scratch.path("progress"), drain=True)
    ).awaitTermination()
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)
