"""Topic inventory and throughput audits. Counts include records that cannot be decoded."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    length,
    lit,
    min_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from chatmere.functions.fields import any_of, message_key
from chatmere.functions.times import (
    MINUTE,
    epoch_micros,
    timestamp_literal,
    add_seconds,
    window_start,
)
from chatmere.operators.codec import decode_topic, select_valid_records
from chatmere.operators.sessions import sessionize
from chatmere.records import ARRIVAL_ORDER, CHANNEL_ID_COL, TOPICS
from chatmere.scratch import materialize
from chatmere.sources.datasets import Datasets
from chatmere.sources.offsets import collect_partition_rows
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import Topics

EXPECTED_TOPICS = (*TOPICS, "subscriptions")
PROBE_SECONDS = 10
SILENCE_SECONDS = 30 * MINUTE


def check_topic_health(
    records: DataFrame,
    expected_topics: Sequence[str] = EXPECTED_TOPICS,
    probe_seconds: int = PROBE_SECONDS,
) -> DataFrame:
    """Flag missing or unexpected topics and return each topic's first record and initial probe count.

    The first pass skips record values. The second pushes each topic's probe window down to the scan.
    """
    totals = records.groupBy("topic").agg(
        count("*").alias("n_records"), F.min("arrival_ts").alias("first_arrival")
    )
    topic_stats = materialize(totals, "topics")
    probe_filters = [
        (col("topic") == topic)
        & (col("arrival_ts") < add_seconds(timestamp_literal(first_ts), probe_seconds))
        for topic, first_ts in collect_partition_rows(
            topic_stats.select("topic", col("first_arrival").cast("string"))
        )
    ]
    probe_stats = (
        records.filter(any_of(probe_filters))
        .groupBy("topic")
        .agg(
            count("*").alias("probe_count"),
            F.min(struct(*ARRIVAL_ORDER, "record_value")).alias("first"),
        )
        .join(topic_stats, "topic")
    )
    expected_df = records.sparkSession.range(1).select(
        explode(lit(sorted(set(expected_topics)))).alias("topic"),
        lit(True).alias("expected"),
    )
    status = (
        when(col("expected").isNull(), "unexpected")
        .when(col("n_records").isNull(), "missing")
        .otherwise("ok")
    )
    return probe_stats.join(expected_df, "topic", "full").select(
        "topic",
        status.alias("status"),
        zeroifnull("n_records").alias("n_records"),
        zeroifnull("probe_count").alias("probe_count"),
        "first_arrival",
        col("first.partition_id").alias("first_partition"),
        col("first.log_offset").alias("first_offset"),
        F.hex("first.record_value").alias("first_value_hex"),
    )


def summarize_partitions(records: DataFrame) -> DataFrame:
    """Compute each partition's record count, offset and time ranges, distinct keys, bytes and topic share."""
    partition_stats = records.groupBy("topic", "partition_id").agg(
        count("*").alias("n_records"),
        F.min("log_offset").alias("min_offset"),
        F.max("log_offset").alias("max_offset"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        count_distinct("record_key").alias("n_keys"),
        _sum_value_bytes().alias("value_bytes"),
    )
    topic_total = F.sum("n_records").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("topic_share", col("n_records") / topic_total)


def find_daily_peaks(
    records: DataFrame, window_seconds: int = PROBE_SECONDS
) -> DataFrame:
    """Return each topic's busiest window per day (earliest on a tie), for ingestion capacity planning."""
    window_stats = records.groupBy(
        "topic", window_start("arrival_ts", window_seconds).alias("start")
    ).agg(count("*").alias("records"), _sum_value_bytes().alias("bytes"))
    peak = min_by(struct("start", "records", "bytes"), struct(-col("records"), "start"))
    return window_stats.groupBy("topic", to_date("start").alias("arrival_date")).agg(
        F.sum("records").alias("n_records"),
        count("*").alias("active_slices"),
        *[peak[name].alias(f"peak_{name}") for name in ("start", "records", "bytes")],
    )


def find_idle_periods(
    records: DataFrame, threshold_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Return gaps longer than the threshold between a topic's consecutive arrivals, across all partitions."""
    arrivals = records.select("topic", col("arrival_ts").alias("event_time"))
    next_session_start = lead("first_event").over(
        Window.partitionBy("topic").orderBy("session_no")
    )
    return (
        sessionize(arrivals, ["topic"], threshold_seconds)
        .select(
            "topic",
            col("last_event").alias("silent_from"),
            next_session_start.alias("silent_until"),
        )
        .filter(col("silent_until").isNotNull())
        .withColumn(
            "silent_us", epoch_micros("silent_until") - epoch_micros("silent_from")
        )
    )


def find_misrouted_streams(
    source: Topics, registry: SchemaRegistry, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Return streams whose valid records have null or incorrect keys, or span multiple partitions."""
    topic_dfs = [
        select_valid_records(
            decode_topic(
                source.scan(topic), registry, topic, [CHANNEL_ID_COL, "stream_id"]
            ),
            "topic",
            "partition_id",
            "record_key",
        )
        for topic in topics
    ]
    key = col("record_key")
    return (
        reduce(DataFrame.union, topic_dfs)
        .groupBy("topic", message_key().alias("expected_key"))
        .agg(
            count("*").alias("n_records"),
            count_if(key.isNull()).alias("n_null_keys"),
            count_if(key != message_key().cast("binary")).alias("n_wrong_keys"),
            count_distinct("partition_id").alias("n_partitions"),
        )
        .filter("n_null_keys > 0 OR n_wrong_keys > 0 OR n_partitions > 1")
    )


def topic_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the expected topics exist, probe the first ten seconds of each and show its first record."""
    return check_topic_health(Datasets(spark, data_dir).topics().scan())


def topic_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every topic partition with its record count, offset range, size and share of the topic."""
    return summarize_partitions(Datasets(spark, data_dir).topics().scan())


def topic_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's busiest ten-second window per day."""
    return find_daily_peaks(Datasets(spark, data_dir).topics().scan())


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's idle periods longer than 30 minutes, which may indicate capture outages."""
    return find_idle_periods(Datasets(spark, data_dir).topics().scan())


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streams that lose ordering guarantees because they have incorrect keys or span partitions."""
    datasets = Datasets(spark, data_dir)
    return find_misrouted_streams(datasets.topics(), datasets.registry())


def _sum_value_bytes() -> Column:
    return F.sum(zeroifnull(length("record_value")))


TOPIC_HEALTH_SQL = """
WITH ranked AS (
    SELECT *, count(*) OVER same AS n_records, min(arrival_ts) OVER same AS first_arrival
    FROM topic_log WINDOW same AS (PARTITION BY topic)
), firsts AS (
    SELECT *, count(*) FILTER (arrival_ts < first_arrival + INTERVAL 10 SECONDS)
        OVER (PARTITION BY topic) AS probe_count
    FROM ranked
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY arrival_ts, partition_id, log_offset) = 1
), wanted AS (
    SELECT unnest(['chat_messages', 'notifications', 'channel_updates', 'subscriptions']) AS topic,
        true AS expected
)
SELECT topic,
    CASE WHEN expected IS NULL THEN 'unexpected' WHEN n_records IS NULL THEN 'missing' ELSE 'ok' END
        AS status,
    coalesce(n_records, 0) AS n_records, coalesce(probe_count, 0) AS probe_count, first_arrival,
    partition_id AS first_partition, log_offset AS first_offset, hex(record_value) AS first_value_hex
FROM firsts FULL JOIN wanted USING (topic)
"""

TOPIC_INVENTORY_SQL = """
SELECT topic, partition_id, count(*) AS n_records,
    min(log_offset) AS min_offset, max(log_offset) AS max_offset,
    min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
    count(DISTINCT record_key) AS n_keys,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM topic_log GROUP BY topic, partition_id
"""

DAILY_PEAKS_SQL = """
WITH slices AS (
    SELECT topic, time_bucket(INTERVAL 10 SECONDS, arrival_ts) AS start, count(*) AS records,
        coalesce(sum(octet_length(record_value)), 0)::BIGINT AS bytes
    FROM topic_log GROUP BY ALL
)
SELECT topic, start::DATE AS arrival_date, (sum(records) OVER day)::BIGINT AS n_records,
    count(*) OVER day AS active_slices,
    start AS peak_start, records AS peak_records, bytes AS peak_bytes
FROM slices WINDOW day AS (PARTITION BY topic, start::DATE)
QUALIFY row_number() OVER (day ORDER BY records DESC, start) = 1
"""

TOPIC_SILENCES_SQL = """
SELECT topic, arrival_ts AS silent_from,
    lead(arrival_ts) OVER (PARTITION BY topic ORDER BY arrival_ts) AS silent_until,
    epoch_us(silent_until) - epoch_us(silent_from) AS silent_us
FROM topic_log QUALIFY silent_until > silent_from + INTERVAL 30 MINUTES
"""
