"""Projections between record fields and lake table columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer

from chatmere.functions.fields import flatten_columns
from chatmere.functions.times import format_event_date, timestamp_literal


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Predicate pushdown would inline a plain column's expression into every downstream filter on it.
    Passing the value through `explode_outer` acts as an optimizer barrier.
    """
    return df.withColumn(name, value).withColumn(name, explode_outer(array(name)))


def drop_null_stream_ids(records: DataFrame) -> DataFrame:
    """Drop records with a null `stream_id` for the date-based loads. Empty strings are kept."""
    return records.filter(col("stream_id").isNotNull())


def to_storage_schema(records: DataFrame) -> DataFrame:
    """Rename the raw `timestamp` string to `source_timestamp` to match the table schema."""
    return records.withColumnRenamed("timestamp", "source_timestamp")


def to_dated_records(records: DataFrame) -> DataFrame:
    """Add `event_date`, which is null for unparseable timestamps, and convert to the storage schema."""
    return to_storage_schema(records.withColumn("event_date", format_event_date()))


def flatten_nested_fields(df: DataFrame) -> DataFrame:
    """Flatten nested record fields into scalar columns."""
    return df.select(*flatten_columns(df.columns))


def split_by_arrival_time(
    deliveries: DataFrame, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into those that arrived before `cutoff` and those at or after it."""
    is_before_cutoff = col("arrival_ts") < timestamp_literal(cutoff)
    return deliveries.filter(is_before_cutoff), deliveries.filter(~is_before_cutoff)
