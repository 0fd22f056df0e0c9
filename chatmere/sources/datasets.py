"""Readers for a directory of captured datasets, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatmere.records import (
    CHAT_FIELDS,
    DELIVERY_COLUMNS,
    FEED_COLUMNS,
    BOOLEAN,
    INT,
    LONG,
    NOTICE_FIELDS,
    STRING,
    TIMESTAMP_NTZ,
    TOPIC_RECORD_COLUMNS,
    UPDATE_FIELDS,
    Columns,
    to_struct_type,
    string_columns,
)
from chatmere.session import configure
from chatmere.sources.file_streams import stream_files
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import TopicArchive

DATASET_COLUMNS: dict[str, Columns] = {
    "chat_records": {**CHAT_FIELDS, **DELIVERY_COLUMNS},
    "notice_records": {**NOTICE_FIELDS, **DELIVERY_COLUMNS},
    "update_records": {**UPDATE_FIELDS, **DELIVERY_COLUMNS},
    "topic_log": TOPIC_RECORD_COLUMNS,
    "schema_versions": {
        "schema_id": LONG,
        "subject": STRING,
        "schema_version": INT,
        "schema_json": STRING,
    },
    "schema_candidates": {
        "candidate_id": LONG,
        **string_columns("subject", "schema_json"),
    },
    "group_offsets": {
        **string_columns("group_id", "topic"),
        "partition_id": LONG,
        "next_offset": LONG,
        "committed_at": TIMESTAMP_NTZ,
    },
    "event_feed": FEED_COLUMNS,
    "user_accounts": string_columns("user_id", "login", "display_name"),
    "live_streams": {**string_columns("stream_id", "user_id"), "list_rank": INT},
    "target_channels": {"login": STRING, "added_at": TIMESTAMP_NTZ},
    "chatter_labels": {
        "user_id": STRING,
        "is_bot": BOOLEAN,
        "reviewed_at": TIMESTAMP_NTZ,
    },
}


@dataclass(frozen=True)
class Datasets:
    """Reads the datasets in a directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure(self.spark)

    def read(self, name: str) -> DataFrame:
        """Read a dataset as a batch DataFrame."""
        return self.spark.read.schema(to_struct_type(DATASET_COLUMNS[name])).parquet(
            self._path(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a dataset as a stream that also picks up files added later."""
        return stream_files(self.spark, self._path(name), DATASET_COLUMNS[name])

    def topics(self) -> TopicArchive:
        """Return the topic archive backed by `topic_log`."""
        return TopicArchive(self.spark, self._path("topic_log"))

    def registry(self) -> SchemaRegistry:
        """Return the schema registry backed by `schema_versions`."""
        return SchemaRegistry.following(lambda: self.read("schema_versions"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
