"""Validation of candidate schemas against stored records, and of new records against the latest schemas."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, lit, max_by, struct, udf, zeroifnull

from chatmere.avro.schema import parse_schema
from chatmere.operators.channels import classify_events
from chatmere.operators.codec import encode_by_topic, extract_schema_id
from chatmere.operators.envelopes import parse_envelopes, extract_record_fields
from chatmere.plans.flatten import ENVELOPES_SQL
from chatmere.plans.live_channels import LIVE_CHANNELS_SQL, load_target_accounts
from chatmere.records import TOPICS
from chatmere.scratch import materialize
from chatmere.sources.datasets import Datasets
from chatmere.sources.registry import SUBJECT_SUFFIX


def check_schema_compatibility(
    candidates: DataFrame, versions: DataFrame, records: DataFrame
) -> DataFrame:
    """Check whether each candidate can read each version of its subject, and count records per version.

    A registry in backward compatibility mode checks only the latest version; `accepted` holds that
    result. Records are counted by the schema ID in their header, so no payload is decoded.
    """

    @udf("boolean", useArrow=True)
    def can_read(reader_json: str, writer_json: str) -> bool:
        return parse_schema(reader_json).can_read(parse_schema(writer_json))

    record_counts = records.groupBy(
        concat("topic", lit(SUBJECT_SUFFIX)).alias("subject"),
        extract_schema_id().alias("schema_id"),
    ).count()
    compatibility = (
        candidates.withColumnRenamed("schema_json", "candidate_json")
        .join(versions, "subject")
        .withColumn("can_read", can_read("candidate_json", "schema_json"))
    )
    return compatibility.join(record_counts, ["subject", "schema_id"], "left").select(
        "candidate_id",
        "schema_id",
        "subject",
        "schema_version",
        "can_read",
        max_by("can_read", "schema_version")
        .over(Window.partitionBy("candidate_id"))
        .alias("accepted"),
        zeroifnull("count").alias("n_records"),
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run publishing without the channel filter and report each record's missing required field, if any."""
    datasets = Datasets(spark, data_dir)
    envelopes = parse_envelopes(datasets.read("event_feed")).filter(
        col("reason").isNull()
    )
    classified = classify_events(
        envelopes, materialize(load_target_accounts(datasets), "channels")
    )
    records_by_topic = {
        topic: struct("stream_id", *extract_record_fields(topic)) for topic in TOPICS
    }
    return encode_by_topic(classified, datasets.registry(), records_by_topic).select(
        "receipt_id", "topic", col("record_key").cast("string"), "missing_field"
    )


def schema_backward_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate schema's backward compatibility and how many stored records it cannot read."""
    datasets = Datasets(spark, data_dir)
    return check_schema_compatibility(
        datasets.read("schema_candidates"),
        datasets.read("schema_versions"),
        datasets.topics().scan(),
    )


CONFORMANCE_SQL = f"""
SELECT receipt_id, topic,
    coalesce(broadcaster_user_id, 'None') || '_' || coalesce(stream_id, 'None') AS record_key,
    CASE WHEN topic <> 'chat_messages' AND stream_id IS NULL THEN 'stream_id' END AS missing_field
FROM ({ENVELOPES_SQL}) LEFT JOIN ({LIVE_CHANNELS_SQL}) ON broadcaster_user_id = user_id
WHERE reason IS NULL
"""
