"""Topics as DataFrames of topic, partition_id, log_offset, arrival_ts, record_key, record_value."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from chatmere import files
from chatmere.functions.times import floor_div
from chatmere.records import (
    LINEAGE_COLUMNS,
    POSITION_COLUMNS,
    TOPIC_RECORD_COLUMNS,
    Columns,
    to_struct_type,
)
from chatmere.scratch import Scratch
from chatmere.session import configure, scoped_settings
from chatmere.sinks.writing import TASK_BYTES, rebalance_for_write, get_write_settings
from chatmere.sources.file_streams import stream_files
from chatmere.sources.offsets import (
    get_offsets_after_backlog,
    checkpoint_initial_offsets,
    filter_from_offsets,
    get_full_offset_range,
    filter_by_offset_range,
)

DEFAULT_PARTITIONS = 3
PARTITION_COLUMNS = ("topic", "partition_id")
# Publishing preserves the relative spacing of source offsets within blocks of this size.
OFFSET_BLOCK_SIZE = 2**24

# A single topic, a sequence of topics, or None for all topics.
TopicNames = str | Sequence[str] | None


class Topics(Protocol):
    """Interface for reading and writing topics. See the `offsets` module for the offset range format."""

    def scan(
        self, topic: TopicNames = None, offsets: DataFrame | None = None
    ) -> DataFrame:
        """Read stored records, optionally within an offset range. `offsets` is evaluated once, eagerly."""

    def scan_published(self, topic: TopicNames = None) -> DataFrame:
        """Read stored records with `LINEAGE_COLUMNS`, which are null unless written by `publish`."""

    def stream(
        self, topic: TopicNames = None, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream records from `start_offsets`, defaulting to the earliest offsets."""

    def stream_new(
        self, topic: TopicNames, start_offsets_dir: str, as_of: str | None = None
    ) -> DataFrame:
        """Stream records, skipping the backlog at `as_of` (by default, the stream's first run)."""

    def publish(self, records: DataFrame, *, may_repeat: bool = True) -> None:
        """Append records to the end of the log. Input has `LINEAGE_COLUMNS` instead of an offset."""


@dataclass
class TopicArchive:
    """Single-writer topic store backed by a Parquet file or a directory partitioned by topic and partition ID."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    _next_offset: int | None = field(
        default=None, init=False, repr=False, compare=False
    )

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "TopicArchive":
        """Create an archive and its directory so that it is readable before the first publish."""
        files.make_directory(spark, path)
        return cls(spark, path)

    def scan(
        self, topic: TopicNames = None, offsets: DataFrame | None = None
    ) -> DataFrame:
        """Read stored records, optionally within an offset range. `offsets` is evaluated once, eagerly."""
        records = _filter_by_topic(self.scan_with({}), topic)
        return records if offsets is None else filter_by_offset_range(records, offsets)

    def scan_published(self, topic: TopicNames = None) -> DataFrame:
        """Read stored records with `LINEAGE_COLUMNS`, which are null unless written by `publish`."""
        return _filter_by_topic(self.scan_with(LINEAGE_COLUMNS), topic)

    def scan_with(self, extra_columns: Columns) -> DataFrame:
        """Read all stored records with `extra_columns`, which are null for records written without them."""
        records = (
            configure(self.spark)
            .read.schema(to_struct_type(TOPIC_RECORD_COLUMNS | extra_columns))
            .parquet(self.path)
        )
        return records.select(*TOPIC_RECORD_COLUMNS, *extra_columns)

    def stream(
        self, topic: TopicNames = None, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream records from `start_offsets`, defaulting to the earliest offsets."""
        # Spark puts partition columns last, even if the first partition directory is only created later.
        columns = dict(
            sorted(
                TOPIC_RECORD_COLUMNS.items(),
                key=lambda column: column[0] in PARTITION_COLUMNS,
            )
        )
        stream_df = stream_files(
            self.spark, self.path, columns, files_per_batch=self.files_per_batch
        )
        records = _filter_by_topic(stream_df.select(*TOPIC_RECORD_COLUMNS), topic)
        return (
            records
            if start_offsets is None
            else filter_from_offsets(records, start_offsets)
        )

    def stream_new(
        self, topic: TopicNames, start_offsets_dir: str, as_of: str | None = None
    ) -> DataFrame:
        """Stream records after the backlog. The first run saves its start offsets in `start_offsets_dir`."""
        return self.stream(
            topic,
            checkpoint_initial_offsets(
                get_offsets_after_backlog(self.scan(topic), as_of), start_offsets_dir
            ),
        )

    def publish(self, records: DataFrame, *, may_repeat: bool = True) -> None:
        """Append records to the end of the log. Input has `LINEAGE_COLUMNS` instead of an offset.

        Order is preserved within each source partition, but offsets are not contiguous. If
        `may_repeat` is true, records whose lineage already exists in their topic are skipped.
        """
        has_data = files.holds_data(self.spark, self.path)
        if may_repeat or self._next_offset is None:
            end_offset = zeroifnull(F.max("log_offset") + 1)
            self._next_offset = (
                self.scan().agg(end_offset).first()[0] if has_data else 0
            )
        block_keys = ["source_partition", "stretch"]
        records = records.withColumn(
            "stretch", floor_div("source_offset", OFFSET_BLOCK_SIZE)
        )
        block_bounds = records.groupBy(*block_keys).agg(
            F.min("source_offset").alias("low"), F.max("source_offset").alias("high")
        )
        block_size = col("high") - col("low") + 1
        block_offsets = block_bounds.withColumn(
            "start",
            F.sum(block_size).over(Window.orderBy(*block_keys))
            - block_size
            + self._next_offset,
        )
        with Scratch(records.sparkSession, "publish") as scratch:
            block_offsets, metrics = scratch.save_measuring(
                block_offsets, size=zeroifnull(F.sum(block_size)), low=F.min("low")
            )
            self._next_offset += metrics["size"]
            if may_repeat and has_data:
                existing_df = self.scan_published().filter(
                    col("source_offset") >= metrics["low"]
                )
                records = records.join(
                    existing_df, ["topic", *LINEAGE_COLUMNS], "left_anti"
                )
            records_with_offsets = records.join(block_offsets, block_keys).withColumn(
                "log_offset", expr("start + (source_offset - low)")
            )
            self.add(records_with_offsets, LINEAGE_COLUMNS)

    def copy(self, records: DataFrame) -> None:
        """Idempotently copy records from another log, preserving their partitions and offsets."""
        self.add(self.lacking(records))

    def lacking(self, records: DataFrame) -> DataFrame:
        """Return the records whose (topic, partition, offset) is not yet in the archive."""
        if not files.holds_data(self.spark, self.path):
            return records
        return records.join(
            self.scan(offsets=get_full_offset_range(records)),
            ["topic", *POSITION_COLUMNS],
            "left_anti",
        )

    def add(self, records: DataFrame, extra_columns: Sequence[str] = ()) -> None:
        """Append records, including `extra_columns`. The caller must ensure their offsets are unused.

        Even large topics have few partitions, so each partition is split across tasks of bounded size.
        """
        records = rebalance_for_write(
            records.select(*TOPIC_RECORD_COLUMNS, *extra_columns), PARTITION_COLUMNS
        )
        with scoped_settings(records.sparkSession, get_write_settings(TASK_BYTES)):
            records.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(
                self.path
            )


def to_topic_list(topic: str | Sequence[str]) -> list[str]:
    """Normalize a topic name or sequence of names to a list."""
    return [topic] if isinstance(topic, str) else list(topic)


def _filter_by_topic(records: DataFrame, topic: TopicNames) -> DataFrame:
    return (
        records
        if topic is None
        else records.filter(col("topic").isin(to_topic_list(topic)))
    )
