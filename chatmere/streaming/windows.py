"""Event-time watermarks and windowed deduplication for streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_unixtime, window
from pyspark.sql.streaming import StreamingQuery

from chatmere.check_sql import BADGES_TEXT, CHAT_FIELD_LIST, EVENT_TIME
from chatmere.functions.fields import fingerprint
from chatmere.functions.times import (
    MINUTE,
    format_date,
    epoch_seconds,
    event_time,
    format_hour,
    processing_time,
)
from chatmere.operators.dedup import deduplicate_per_window
from chatmere.operators.projection import flatten_nested_fields
from chatmere.records import (
    BINARY,
    CHAT_FIELDS,
    POSITION_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
)
from chatmere.session import cached
from chatmere.sinks.lake import Lake, LakeTable, TableSpec
from chatmere.sources.datasets import Datasets
from chatmere.streaming.runner import (
    MicroBatch,
    Progress,
    available_now_config,
    run_available_now,
    start_stream,
)

DISTINCT_CHAT = TableSpec(
    "distinct_chat",
    {**CHAT_FIELDS, "window_start": TIMESTAMP_NTZ, "window_date": STRING},
    partition_by=("window_date",),
)
FINGERPRINTS = TableSpec(
    "fingerprints",
    {"window_start": TIMESTAMP_NTZ, "fingerprint": BINARY, "window_hour": STRING},
    partition_by=("window_hour",),
    key=("window_start", "fingerprint"),
)


def with_event_watermark(records: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Add `event_time` with a watermark. Late rows are only dropped by a downstream stateful operator."""
    return records.withColumn(
        "event_time", event_time().cast("timestamp")
    ).withWatermark("event_time", delay)


def dedup_in_window(
    df: DataFrame, columns: Sequence[str], size: str = "1 minute"
) -> DataFrame:
    """Deduplicate on `columns` within each processing-time window. Requires update output mode.

    Each key is emitted with its `window_start` by the first batch that contains it. State is evicted
    when the window ends; no row can be late in processing time, so the watermark drops none. Unlike
    `dropDuplicates`, the aggregation combines duplicates before the shuffle.
    """
    processing_ts = processing_time().cast("timestamp")
    watermarked = df.withColumn("_clock", processing_ts).withWatermark(
        "_clock", "0 seconds"
    )
    aggregated = watermarked.groupBy(window("_clock", size), *columns).agg(
        (F.min("_clock") == F.max("_clock")).alias("_new")
    )
    return aggregated.filter("_new").select(
        *columns, col("window.start").cast(TIMESTAMP_NTZ).alias("window_start")
    )


def append_unseen(
    table: LakeTable, df: DataFrame, columns: Sequence[str], batch: MicroBatch
) -> None:
    """Append deduplicated rows, skipping those that match an earlier batch on `columns` and `window_start`.

    This works for any time column, since there is no lateness limit. Seen keys are tracked in the
    table's `FINGERPRINTS` companion, which must exist, and only the hourly partitions of the batch's
    windows are read. Fingerprints are written last, so only a replayed batch has to check the table itself.
    """
    fingerprint_table = table.companion(FINGERPRINTS)
    fingerprinted = df.withColumns(
        {
            "fingerprint": fingerprint(columns),
            "window_hour": format_hour("window_start"),
        }
    )
    if fingerprint_table.holds_data():
        fingerprinted = fingerprinted.join(
            fingerprint_table.read_near(fingerprinted, span="window_start"),
            list(FINGERPRINTS.key),
            "left_anti",
        )
    with cached(fingerprinted):
        if batch.may_repeat:
            table.append_new(
                fingerprinted.select(*df.columns),
                [*columns, "window_start"],
                span="window_start",
            )
        else:
            table.append(fingerprinted.select(*df.columns))
        fingerprint_table.append(fingerprinted.select(*FINGERPRINTS.columns))


def start_arrival_dedup(
    chat: DataFrame,
    table: LakeTable,
    progress: Progress,
    *,
    window_seconds: int = MINUTE,
) -> StreamingQuery:
    """Store decoded chat, dropping exact duplicates per arrival-time window regardless of input order."""
    table.ensure().companion(FINGERPRINTS).ensure()

    def process_batch(batch: MicroBatch) -> None:
        deduplicated = deduplicate_per_window(
            batch.rows, CHAT_FIELDS, "arrival_ts", window_seconds
        )
        with_date = deduplicated.withColumn("window_date", format_date("window_start"))
        append_unseen(table, with_date, list(CHAT_FIELDS), batch)

    return start_stream(chat, process_batch, progress)


def event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream chat with a five-second watermark and return each record's event time in every format used."""
    chat = with_event_watermark(Datasets(spark, data_dir).stream("chat_records"))
    seconds = epoch_seconds("event_time")
    return run_available_now(
        chat.select(
            *POSITION_COLUMNS,
            "timestamp",
            col("event_time").cast(TIMESTAMP_NTZ).alias("event_time"),
            seconds.alias("epoch_seconds"),
            from_unixtime(seconds).alias("second_text"),
            format_date("event_time").alias("event_date"),
        )
    )


def windowed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream chat into a new table, dropping exact duplicates within each arrival minute."""
    lake = Lake.temporary(spark)
    table = lake.table(DISTINCT_CHAT)
    chat = Datasets(spark, data_dir).stream("chat_records")
    start_arrival_dedup(chat, table, available_now_config(lake)).awaitTermination()
    return flatten_nested_fields(table.read().drop("window_date"))


EVENT_TIMES_SQL = f"""
SELECT partition_id, log_offset, timestamp, {EVENT_TIME} AS event_time,
    floor(epoch(event_time))::BIGINT AS epoch_seconds,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS second_text,
    strftime(event_time, '%Y-%m-%d') AS event_date
FROM chat_records
"""

DISTINCT_PER_MINUTE_SQL = f"""
SELECT * REPLACE ({BADGES_TEXT} AS badges) FROM (
    SELECT DISTINCT {CHAT_FIELD_LIST}, date_trunc('minute', arrival_ts) AS window_start FROM chat_records
)
"""
