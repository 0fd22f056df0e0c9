"""Idempotent incremental load of chat records into a date-partitioned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from chatmere.check_sql import EVENT_DATE_TEXT
from chatmere.functions.times import timestamp_literal, processing_time
from chatmere.operators.projection import (
    to_dated_records,
    split_by_arrival_time,
    drop_null_stream_ids,
)
from chatmere.records import (
    CHANNEL_ID_COL,
    DELIVERY_COLUMNS,
    INT,
    LONG,
    POSITION_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
)
from chatmere.scratch import Scratch
from chatmere.sinks.lake import Lake, LakeTable, TableSpec
from chatmere.sinks.tables import DATED_DELIVERY_COLUMNS
from chatmere.sources.datasets import Datasets

CHAT_DELIVERIES_SPEC = TableSpec(
    "chat_deliveries",
    {**DATED_DELIVERY_COLUMNS, "run_no": INT},
    partition_by=("event_date",),
    key=tuple(POSITION_COLUMNS),
)
COMPLETED_RUNS_SPEC = TableSpec(
    "runs",
    {"run_no": INT, "n_rows": LONG, "finished_at": TIMESTAMP_NTZ},
    key=("run_no",),
)

RUN_TIMES = ("2025-03-08", "2025-03-13", None, None)


def load_new_rows(chat_df: DataFrame, table: LakeTable) -> int:
    """Append the valid rows whose position (partition and offset) is not stored yet, and return the run number.

    Progress is tracked by the stored positions. Unlike a high-water mark, they also catch late rows
    with a lower offset than one already loaded, and they stay consistent with the table after a failure.
    Only positions are compared; full rows are read from the earliest new arrival time onward.
    """
    runs_table = table.ensure().companion(COMPLETED_RUNS_SPEC).ensure()
    run_no = 1 + (runs_table.read().agg(F.max("run_no")).first()[0] or 0)
    valid_df = drop_null_stream_ids(chat_df)
    with Scratch(table.spark, "incremental") as scratch:
        new_positions_df = scratch.save(
            valid_df.select(*DELIVERY_COLUMNS)
            .join(table.read(), list(POSITION_COLUMNS), "left_anti")
            .distinct()
        )
        n_rows, min_arrival_ts = new_positions_df.agg(
            count("*"), F.min("arrival_ts").cast(STRING)
        ).first()
        if n_rows:
            recent_df = valid_df.filter(
                col("arrival_ts") >= timestamp_literal(min_arrival_ts)
            )
            new_rows_df = recent_df.join(
                new_positions_df, list(POSITION_COLUMNS), "left_semi"
            ).distinct()
            table.append(
                to_dated_records(new_rows_df).withColumn("run_no", lit(run_no))
            )
    runs_table.append(
        table.spark.range(1).select(
            lit(run_no).alias("run_no"),
            lit(n_rows).cast(LONG).alias("n_rows"),
            processing_time().alias("finished_at"),
        )
    )
    return run_no


def chat_incremental_load(
    spark: SparkSession, data_dir: str, run_times: Sequence[str | None] = RUN_TIMES
) -> DataFrame:
    """Run one load per arrival cutoff in `run_times` (None means no cutoff) and return the new table's rows."""
    chat_df = Datasets(spark, data_dir).read("chat_records")
    table = Lake.temporary(spark).table(CHAT_DELIVERIES_SPEC)
    for cutoff in run_times:
        load_new_rows(
            split_by_arrival_time(chat_df, cutoff)[0] if cutoff else chat_df, table
        )
    return table.read().select(
        *POSITION_COLUMNS,
        CHANNEL_ID_COL,
        "stream_id",
        "message_id",
        "message_text",
        "event_date",
        "run_no",
    )


INCREMENTAL_LOAD_SQL = f"""
SELECT DISTINCT partition_id, log_offset, broadcaster_user_id, stream_id, message_id, message_text,
    {EVENT_DATE_TEXT} AS event_date,
    CASE WHEN arrival_ts < '{RUN_TIMES[0]}' THEN 1 WHEN arrival_ts < '{RUN_TIMES[1]}' THEN 2 ELSE 3 END
        AS run_no
FROM chat_records WHERE stream_id IS NOT NULL
"""
