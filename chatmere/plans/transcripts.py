"""Export each broadcast's chat as JSON Lines in event-time order, for replay alongside its recording."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmere.check_sql import BADGES_TEXT, EVENT_TIME, ORDER_BY_ARRIVAL_ASC
from chatmere.functions.text import non_empty
from chatmere.functions.times import epoch_micros
from chatmere.operators.dedup import get_messages_with_event_time
from chatmere.operators.joins import null_safe_join
from chatmere.operators.ordered import time_block, with_row_number
from chatmere.operators.projection import flatten_nested_fields
from chatmere.records import (
    ARRIVAL_ORDER,
    BADGES_TYPE,
    CHANNEL_ID_COL,
    CHATTER_ID_COL,
    EVENT_ORDER,
    LONG,
    to_struct_type,
    string_columns,
)
from chatmere.scratch import Scratch
from chatmere.sinks.folders import encode_partition_value
from chatmere.sources.datasets import Datasets

STREAM_KEY = [CHANNEL_ID_COL, "stream_id"]
# Each line includes the stream key, so the partition columns use different names, no longer than the key's.
PARTITION_COLUMNS = ["channel", "stream"]
MESSAGE_COLUMNS = {
    **string_columns(CHATTER_ID_COL, "chatter_user_name", "message_text"),
    "badges": BADGES_TYPE,
}
LINE_COLUMNS = {
    **string_columns(*STREAM_KEY),
    "line_no": LONG,
    "elapsed_us": LONG,
    **string_columns("message_id"),
    **MESSAGE_COLUMNS,
}


def export_transcripts(chat: DataFrame, output_dir: str) -> None:
    """Write one partition per broadcast in `chat`, overwriting only those broadcasts' transcripts.

    Lines are range-partitioned and sorted across tasks, so a long transcript spans files in filename order.
    """
    messages = get_messages_with_event_time(
        chat, "stream_id", *MESSAGE_COLUMNS, *ARRIVAL_ORDER
    ).filter(non_empty("stream_id"))
    start_times = messages.groupBy(*STREAM_KEY).agg(F.min("event_time").alias("start"))
    numbered = with_row_number(
        messages,
        "line_no",
        keys=STREAM_KEY,
        order=EVENT_ORDER,
        block=time_block("event_time"),
    )
    elapsed = epoch_micros("event_time") - epoch_micros("start")
    partition_cols = [
        encode_partition_value(name).alias(alias)
        for name, alias in zip(STREAM_KEY, PARTITION_COLUMNS)
    ]
    lines = (
        null_safe_join(numbered, start_times, STREAM_KEY)
        .withColumn("elapsed_us", elapsed)
        .select(*partition_cols, *LINE_COLUMNS)
    )
    writer = lines.orderBy(*PARTITION_COLUMNS, "line_no").write.partitionBy(
        *PARTITION_COLUMNS
    )
    writer.options(partitionOverwriteMode="dynamic", ignoreNullFields=False).json(
        output_dir, mode="overwrite"
    )


def read_transcripts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of all transcripts under a directory."""
    return (
        spark.read.schema(to_struct_type(LINE_COLUMNS))
        .option("recursiveFileLookup", True)
        .json(input_dir)
    )


def chat_replay_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every broadcast's transcript to a new directory and read the lines back."""
    output_dir = Scratch(spark, "transcripts").path()
    export_transcripts(Datasets(spark, data_dir).read("chat_records"), output_dir)
    return flatten_nested_fields(read_transcripts(spark, output_dir))


TRANSCRIPT_LINES_SQL = f"""
SELECT broadcaster_user_id, stream_id, row_number() OVER broadcast AS line_no,
    epoch_us(event_time) - epoch_us(min(event_time) OVER broadcast) AS elapsed_us,
    message_id, chatter_user_id, chatter_user_name, message_text, {BADGES_TEXT} AS badges
FROM (
    SELECT *, {EVENT_TIME} AS event_time FROM chat_records
    WHERE broadcaster_user_id <> '' AND message_id <> ''
    QUALIFY row_number() OVER (PARTITION BY broadcaster_user_id, message_id {ORDER_BY_ARRIVAL_ASC}) = 1
)
WHERE stream_id <> '' AND event_time IS NOT NULL
WINDOW broadcast AS (
    PARTITION BY broadcaster_user_id, stream_id ORDER BY event_time, arrival_ts, partition_id, log_offset)
"""
