"""Monitor all topics for undecodable records and producers using outdated schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from chatmere.functions.times import HOUR, format_date, window_start
from chatmere.operators.codec import validate_records
from chatmere.records import DOUBLE, LONG, STRING, TIMESTAMP_NTZ
from chatmere.sinks.lake import Lake, LakeTable, TableSpec
from chatmere.sinks.merge import upsert
from chatmere.sources.datasets import Datasets
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import Topics
from chatmere.streaming.runner import Progress, available_now_config, start_stream

TOPIC_HOURS = TableSpec(
    "topic_hours",
    {
        "topic": STRING,
        "hour_start": TIMESTAMP_NTZ,
        **dict.fromkeys(["n_records", "n_unreadable", "n_old_schema"], LONG),
        "error_rate": DOUBLE,
        "arrival_date": STRING,
    },
    partition_by=("arrival_date",),
    key=("topic", "hour_start"),
)


def start_topic_monitor(
    source: Topics, registry: SchemaRegistry, table: LakeTable, progress: Progress
) -> StreamingQuery:
    """Maintain hourly counts of total, undecodable and outdated-schema records per topic.

    State is only three counters per topic and hour, so no watermark is needed and late records are counted.
    """
    table.ensure()
    latest_schema_ids = [registry.latest(topic).schema_id for topic in registry.topics]
    has_outdated_schema = col("error").isNull() & ~col("schema_id").isin(
        latest_schema_ids
    )
    hourly_metrics = (
        validate_records(source.stream(), registry)
        .groupBy("topic", window_start("arrival_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_records"),
            count("error").alias("n_unreadable"),
            count_if(has_outdated_schema).alias("n_old_schema"),
            (count("error") / count("*")).alias("error_rate"),
        )
        .withColumn("arrival_date", format_date("hour_start"))
    )
    return start_stream(
        hourly_metrics,
        lambda batch: upsert(table, batch.rows),
        progress,
        output_mode="update",
    )


def live_topic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics into a new table of hourly metrics and return its contents."""
    datasets = Datasets(spark, data_dir)
    lake = Lake.temporary(spark)
    table = lake.table(TOPIC_HOURS)
    start_topic_monitor(
        datasets.topics(), datasets.registry(), table, available_now_config(lake)
    ).awaitTermination()
    return table.read().drop("arrival_date")
