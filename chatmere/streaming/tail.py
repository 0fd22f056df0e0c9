"""Archive raw topic records as they arrive, in numbered batches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from chatmere.operators.ordered import offset_block, with_row_number
from chatmere.records import DELIVERY_COLUMNS, INT
from chatmere.scratch import Scratch
from chatmere.sources.datasets import Datasets
from chatmere.sources.offsets import (
    TOPIC_PARTITION_KEY,
    get_offsets_after_backlog,
    filter_from_offsets,
)
from chatmere.sources.topics import TopicArchive
from chatmere.streaming.ingest import START_OFFSETS
from chatmere.streaming.runner import MicroBatch, Progress, start_stream

INITIAL_START_DATE = "2025-03-05"
CATCH_UP_BATCHES = 4
BATCH_NO = {"batch_no": INT}


def start_tail_archive(
    records: DataFrame, archive: TopicArchive, progress: Progress, max_batch_size: int
) -> StreamingQuery:
    """Archive each streamed record exactly once, undecoded, with a 1-based batch number.

    A micro-batch larger than `max_batch_size`, as file sources may produce, is split in offset order. Each
    batch is committed separately, and after a failure the archived offsets determine where to resume.
    """
    last_batch_no = 0

    def process_batch(batch: MicroBatch) -> None:
        nonlocal last_batch_no
        df = batch.rows
        if batch.may_repeat:
            df = archive.lacking(df)
            last_batch_no = (
                archive.scan_with(BATCH_NO)
                .agg(zeroifnull(F.max("batch_no")))
                .first()[0]
            )
        block = struct(*TOPIC_PARTITION_KEY, offset_block())
        numbered = with_row_number(
            df, "number", keys=[], order=["log_offset"], block=block
        )
        batch_no = (last_batch_no + ceil(col("number") / max_batch_size)).cast(INT)
        with Scratch(df.sparkSession, "tail") as scratch:
            batched, metrics = scratch.save_measuring(
                numbered.withColumn("batch_no", batch_no), last=F.max("batch_no")
            )
            while last_batch_no < (metrics["last"] or 0):
                last_batch_no += 1
                archive.add(
                    batched.filter(col("batch_no") == last_batch_no), list(BATCH_NO)
                )

    return start_stream(records, process_batch, progress)


def topic_tail_archive(
    spark: SparkSession, data_dir: str, first_start: str = INITIAL_START_DATE
) -> DataFrame:
    """Archive all records after the backlog at `first_start`, a quarter per batch, and return the archive."""
    source = Datasets(spark, data_dir).topics()
    scratch = Scratch(spark, "tail-archive")
    remaining_count = filter_from_offsets(
        source.scan(), get_offsets_after_backlog(source.scan(), first_start)
    ).count()
    archive = TopicArchive.create(spark, scratch.path("archive"))
    progress = Progress(scratch.path("progress"), drain=True)
    records = source.stream_new(None, progress.path(START_OFFSETS), first_start)
    max_batch_size = max(-(-remaining_count // CATCH_UP_BATCHES), 1)
    start_tail_archive(records, archive, progress, max_batch_size).awaitTermination()
    return archive.scan_with(BATCH_NO).select(
        "topic",
        *DELIVERY_COLUMNS,
        F.hex("record_key").alias("key_hex"),
        F.hex("record_value").alias("value_hex"),
        "batch_no",
    )
