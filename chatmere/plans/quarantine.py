"""Jobs that inspect records as producers wrote them and quarantine those that cannot be decoded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chatmere.functions.times import format_date
from chatmere.operators.codec import validate_records, decode_as_json
from chatmere.records import DELIVERY_COLUMNS, POSITION_COLUMNS, TOPIC_RECORD_COLUMNS
from chatmere.sinks.lake import Lake, LakeTable
from chatmere.sinks.tables import QUARANTINE_SPEC
from chatmere.sources.datasets import Datasets
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import TopicArchive


def clear_decoded_raw_bytes(decoded_df: DataFrame) -> DataFrame:
    """Null out the raw key and value of successfully decoded records, which halves the data to cache."""
    has_error = col("error").isNotNull()
    return decoded_df.withColumns(
        {
            col_name: when(has_error, col(col_name))
            for col_name in ("record_key", "record_value")
        }
    )


def quarantine_invalid_records(
    decoded_df: DataFrame, quarantine_table: LakeTable
) -> None:
    """Quarantine records that have an `error`, with their raw key and value, skipping any already stored."""
    invalid_df = (
        decoded_df.filter(col("error").isNotNull())
        .withColumn("arrival_date", format_date("arrival_ts"))
        .select(*quarantine_table.spec.columns)
    )
    quarantine_table.append_new(
        invalid_df, quarantine_table.spec.key, span="arrival_ts"
    )


def redrive(
    quarantine_table: LakeTable, registry: SchemaRegistry, target: TopicArchive
) -> None:
    """Copy the quarantined records that can now be decoded to the target archive for reprocessing."""
    revalidated_df = validate_records(
        quarantine_table.ensure().read().select(*TOPIC_RECORD_COLUMNS), registry
    )
    target.copy(revalidated_df.filter(col("error").isNull()))


def decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the undecodable records of all topics to a new quarantine table and return its rows."""
    datasets = Datasets(spark, data_dir)
    quarantine_table = Lake.temporary(spark).table(QUARANTINE_SPEC).ensure()
    quarantine_invalid_records(
        validate_records(datasets.topics().scan(), datasets.registry()),
        quarantine_table,
    )
    return quarantine_table.read().select(
        "topic",
        *DELIVERY_COLUMNS,
        "error",
        "schema_id",
        F.hex("record_value").alias("value_hex"),
    )


def topic_decode_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the records of all topics to JSON using their writer schemas, falling back to hex."""
    datasets = Datasets(spark, data_dir)
    is_decoded = col("record_json").isNotNull()
    return decode_as_json(datasets.topics().scan(), datasets.registry()).select(
        "topic",
        *POSITION_COLUMNS,
        when(is_decoded, col("schema_id")).alias("schema_id"),
        "record_json",
        when(~is_decoded, F.hex("record_value")).alias("raw_hex"),
    )
