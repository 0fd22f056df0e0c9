"""Stream a topic as typed rows, for consumers that provide their own sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from chatmere.operators.codec import decode_topic, select_valid_records
from chatmere.operators.projection import flatten_nested_fields
from chatmere.records import CHAT_TOPIC, DELIVERY_COLUMNS, POSITION_COLUMNS
from chatmere.sources.datasets import Datasets
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import Topics
from chatmere.streaming.runner import run_available_now


def read_decoded_stream(
    source: Topics, registry: SchemaRegistry, topic: str = CHAT_TOPIC
) -> DataFrame:
    """Stream all records using the latest schema. Undecodable records keep only their partition and offset."""
    return decode_topic(source.stream(topic), registry, topic).select(
        *POSITION_COLUMNS,
        col("error").isNull().alias("readable"),
        when(col("error").isNull(), col("writer_version")).alias("writer_version"),
        "record.*",
    )


def read_delivery_stream(
    source: Topics, registry: SchemaRegistry, topic: str = CHAT_TOPIC
) -> DataFrame:
    """Stream valid records with their partition, offset and arrival time, as the reports expect."""
    return select_valid_records(
        decode_topic(source.stream(topic), registry, topic), *DELIVERY_COLUMNS
    )


def chat_consume_latest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all available chat records, resolving every writer schema to the latest version."""
    datasets = Datasets(spark, data_dir)
    return flatten_nested_fields(
        run_available_now(read_decoded_stream(datasets.topics(), datasets.registry()))
    )
