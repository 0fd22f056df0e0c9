"""Reconciliation of the date-partitioned chat table against its source topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from chatmere.functions.fields import fingerprint
from chatmere.operators.codec import decode_topic, select_valid_records
from chatmere.operators.projection import to_dated_records, drop_null_stream_ids
from chatmere.records import CHAT_FIELDS, CHAT_TOPIC
from chatmere.sinks.lake import LakeTable
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import Topics


def compare_with_table(expected_df: DataFrame, table: LakeTable) -> DataFrame:
    """Count source, table, missing and surplus rows for each table partition.

    Rows are compared on all columns and duplicates are counted, so a row loaded twice is one surplus row.
    Only a fingerprint of each row is shuffled.
    """
    partition_cols = table.spec.partition_by

    def fingerprint_rows(df: DataFrame, is_source: bool) -> DataFrame:
        row_hash = fingerprint(table.spec.columns).alias("value")
        return df.select(*partition_cols, row_hash, lit(is_source).alias("is_source"))

    row_counts = (
        fingerprint_rows(expected_df, True)
        .union(fingerprint_rows(table.read(), False))
        .groupBy(*partition_cols, "value")
        .agg(
            count_if("is_source").alias("wanted"),
            count_if(~col("is_source")).alias("stored"),
        )
    )
    count_diff = col("wanted") - col("stored")
    return row_counts.groupBy(*partition_cols).agg(
        F.sum("wanted").alias("source_rows"),
        F.sum("stored").alias("table_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
        F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
    )


def reconcile_backfill(
    source: Topics, registry: SchemaRegistry, table: LakeTable, topic: str = CHAT_TOPIC
) -> DataFrame:
    """Compare the table with the expected output of a single backfill of the topic."""
    decoded = decode_topic(source.scan(topic), registry, topic, CHAT_FIELDS)
    return compare_with_table(
        to_dated_records(drop_null_stream_ids(select_valid_records(decoded))), table
    )
