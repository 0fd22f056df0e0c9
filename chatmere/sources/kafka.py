"""Read and write Kafka topics. Requires Spark's Kafka connector."""

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, struct

from chatmere.records import LINEAGE_COLUMNS, TOPIC_RECORD_COLUMNS
from chatmere.session import configure
from chatmere.sources.offsets import collect_partition_rows
from chatmere.sources.topics import DEFAULT_PARTITIONS, TopicNames, to_topic_list

# Maps topic record columns to the Kafka connector's column names.
KAFKA_COLUMNS = {
    "topic": "topic",
    "partition_id": "partition",
    "log_offset": "offset",
    "arrival_ts": "timestamp",
    "record_key": "key",
    "record_value": "value",
}
EARLIEST_OFFSET = -2

# Large Kafka partitions are split into multiple tasks of up to this many records.
RECORDS_PER_TASK = 500_000


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka implementation of the `TopicArchive` interface. `partitions` is the partition count per topic."""

    spark: SparkSession
    servers: str
    partitions: int = DEFAULT_PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict)

    def scan(
        self, topic: TopicNames = None, offsets: DataFrame | None = None
    ) -> DataFrame:
        """Batch-read the given topics (all by default), optionally limited to an offset range."""
        reader = configure(self.spark).read.format("kafka")
        options = self.scan_options(topic, offsets)
        records_df = to_topic_records(reader.options(**options).load())
        return (
            records_df
            if offsets is None or "assign" in options
            else records_df.limit(0)
        )

    def scan_published(self, topic: TopicNames = None) -> DataFrame:
        """Batch-read records with their `LINEAGE_COLUMNS`, which are null unless written by `publish`."""
        reader = (
            configure(self.spark)
            .read.format("kafka")
            .options(**self._subscription(topic))
        )
        return to_topic_records(
            reader.option("includeHeaders", True).load(),
            *map(_extract_header, LINEAGE_COLUMNS),
        )

    def stream(
        self, topic: TopicNames = None, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream records from `start_offsets`, defaulting to the earliest offsets."""
        return self._stream(self.stream_options(topic, start_offsets))

    def stream_new(
        self, topic: TopicNames, start_offsets_path: str, as_of: str | None = None
    ) -> DataFrame:
        """Stream records after the backlog. No scan is needed: Spark checkpoints the broker's end offsets."""
        return self._stream(self.new_stream_options(topic, as_of))

    def publish(self, records_df: DataFrame, *, may_repeat: bool = True) -> None:
        """Publish records to their specified partitions; the broker assigns offsets and arrival times.

        Spark's Kafka sink is not transactional, so retries produce duplicates with identical lineage headers.
        """
        to_kafka_messages(records_df).write.format("kafka").options(
            **self._connection()
        ).save()

    def scan_options(
        self, topic: TopicNames, offsets: DataFrame | None
    ) -> dict[str, str]:
        """Build the connector options for `scan`."""
        offset_rows = [] if offsets is None else collect_partition_rows(offsets)
        if not offset_rows:
            return self._subscription(topic)
        start_offsets = _to_offset_map(offset_rows, "start_offset")
        return self._connection() | {
            "assign": json.dumps(
                {name: list(partitions) for name, partitions in start_offsets.items()}
            ),
            "startingOffsets": json.dumps(start_offsets),
            "endingOffsets": json.dumps(_to_offset_map(offset_rows, "end_offset")),
        }

    def stream_options(
        self, topic: TopicNames, start_offsets: DataFrame | None
    ) -> dict[str, str]:
        """Build the connector options for `stream`. Explicit start offsets must cover every partition."""
        if start_offsets is None:
            return self._subscription(topic)
        default_offsets = dict.fromkeys(range(self.partitions), EARLIEST_OFFSET)
        overrides = _to_offset_map(
            collect_partition_rows(start_offsets), "start_offset"
        )
        offsets_by_topic = {
            name: default_offsets | overrides[name]
            for name in to_topic_list(topic or list(overrides))
        }
        return self._subscription(topic) | {
            "startingOffsets": json.dumps(offsets_by_topic)
        }

    def new_stream_options(
        self, topic: TopicNames, as_of: str | None
    ) -> dict[str, str]:
        """Build the connector options for `stream_new`."""
        options = self._subscription(topic) | {"startingOffsets": "latest"}
        if as_of:
            millis = round(
                datetime.fromisoformat(as_of).replace(tzinfo=UTC).timestamp() * 1000
            )
            options |= {
                "startingTimestamp": str(millis),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return options

    def _stream(self, options: Mapping[str, str]) -> DataFrame:
        return to_topic_records(
            configure(self.spark).readStream.format("kafka").options(**options).load()
        )

    def _connection(self) -> dict[str, str]:
        servers = {"kafka.bootstrap.servers": self.servers}
        return {
            **servers,
            "maxRecordsPerPartition": str(RECORDS_PER_TASK),
            **self.options,
        }

    def _subscription(self, topic: TopicNames) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(to_topic_list(topic))}
            if topic
            else {"subscribePattern": "[^_].*"}
        )
        return self._connection() | subscription | {"startingOffsets": "earliest"}


def to_topic_records(messages_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Rename and cast the Kafka connector's columns to the topic record schema."""
    return messages_df.select(
        *[
            col(KAFKA_COLUMNS[name]).cast(dtype).alias(name)
            for name, dtype in TOPIC_RECORD_COLUMNS.items()
        ],
        *extra_cols,
    )


def to_kafka_messages(records_df: DataFrame) -> DataFrame:
    """Convert topic records to the Kafka sink schema, with lineage columns as headers."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in LINEAGE_COLUMNS
    ]
    return records_df.select(
        "topic",
        col("partition_id").cast("int").alias("partition"),
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        array(*headers).alias("headers"),
    )


def _extract_header(name: str) -> Column:
    first_match = get(F.filter("headers", lambda header: header.key == name), 0)
    return first_match.value.cast("string").try_cast("long").alias(name)


def _to_offset_map(
    offset_rows: list[Row], offset_col: str
) -> dict[str, dict[int, int]]:
    offsets_by_topic = defaultdict(dict)
    for row in offset_rows:
        offsets_by_topic[row.topic][row.partition_id] = row[offset_col]
    return offsets_by_topic
