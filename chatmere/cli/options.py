"""CLI option definitions and the context that resolves their values to sources and tables."""

import argparse
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chatmere.analytics.chatters import CHATTER_DIRECTORY
from chatmere.maintenance.repair import DAILY_CHAT_SPEC
from chatmere.maintenance.retention import RETAINED_CHAT_SPEC
from chatmere.plans.curated import CURATED_CHAT_SPEC
from chatmere.plans.history import CHANNEL_HISTORY_SPEC, OBSERVED_STATES_SPEC
from chatmere.plans.incremental import CHAT_DELIVERIES_SPEC
from chatmere.plans.keyed import LATEST_MESSAGES_SPEC, NULL_KEYS_SPEC
from chatmere.queries import QUERIES
from chatmere.records import CHAT_TOPIC, TOPICS, to_struct_type
from chatmere.session import build_session
from chatmere.sinks import tables
from chatmere.sinks.iceberg import IcebergLake
from chatmere.sinks.lake import DEFAULT_DATABASE, Lake, LakeTable, TableSpec
from chatmere.sources.datasets import DATASET_COLUMNS
from chatmere.sources.file_streams import stream_files
from chatmere.sources.kafka import KafkaTopics
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import DEFAULT_PARTITIONS, TopicArchive, Topics
from chatmere.streaming import counts
from chatmere.streaming.ingest import INGEST_GROUP
from chatmere.streaming.per_key import CHANNEL_STATE, UNIQUE_MESSAGES
from chatmere.streaming.reactions import NOTICE_RESPONSES, RESPONSE_EVENTS
from chatmere.streaming.runner import Progress
from chatmere.streaming.visits import CHATTER_SESSIONS, SESSION_EVENTS, SESSION_BOUNDS
from chatmere.streaming.windows import DISTINCT_CHAT, FINGERPRINTS

KAFKA_SCHEME = "kafka://"

# Table specs that the maintenance commands accept through --layout.
TABLE_SPECS = {
    spec.name: spec
    for spec in (
        tables.CHAT_MESSAGES_SPEC,
        tables.RAW_MESSAGES_SPEC,
        tables.RAW_MESSAGES_WINDOWED_SPEC,
        tables.NOTIFICATIONS_SPEC,
        tables.CHANNEL_UPDATES_SPEC,
        tables.QUARANTINE_SPEC,
        tables.REJECTED_ENVELOPES_SPEC,
        CHAT_DELIVERIES_SPEC,
        DAILY_CHAT_SPEC,
        LATEST_MESSAGES_SPEC,
        UNIQUE_MESSAGES,
        NULL_KEYS_SPEC,
        OBSERVED_STATES_SPEC,
        CHATTER_DIRECTORY,
        CHATTER_SESSIONS,
        SESSION_EVENTS,
        SESSION_BOUNDS,
        RESPONSE_EVENTS,
        NOTICE_RESPONSES,
        CHANNEL_HISTORY_SPEC,
        CHANNEL_STATE,
        counts.MINUTE_COUNTS_SPEC,
        counts.SLIDING_AUDIENCE_SPEC,
        counts.COUNTED_MESSAGES_SPEC,
        counts.COUNTED_CHATTERS_SPEC,
        DISTINCT_CHAT,
        FINGERPRINTS,
        *tables.LANDING_SPECS.values(),
        CURATED_CHAT_SPEC,
        RETAINED_CHAT_SPEC,
    )
}


def key_value_option(key: str, value: str, help_text: str) -> dict:
    """Return the argparse settings for a repeatable option that takes a key and a value."""
    return dict(
        nargs=2, action="append", default=[], metavar=(key, value), help=help_text
    )


OPTIONS: dict[str, dict] = {
    "query": dict(
        choices=QUERIES, metavar="NAME", help="a name shown by the list command"
    ),
    "--data": dict(required=True, help="folder of <dataset>.parquet files or folders"),
    "--save": dict(
        help="new folder for the result as Parquet; without it, rows are shown"
    ),
    "--output": dict(required=True, help="folder to write to"),
    "--topics": dict(required=True, help=f"topic archive, or {KAFKA_SCHEME}HOST:PORT"),
    "--topic": dict(help="topic name, if not the usual one"),
    "--new-topic": dict(required=True, help="name of the topic to move the records to"),
    "--only": dict(nargs="+", metavar="TOPIC", help="these topics instead of all"),
    "--rename-topic": key_value_option(
        "USUAL", "NAME", "a topic has another name than usual"
    ),
    "--subject": dict(help="the topic's subject, if not <topic>-value"),
    "--topic-subject": key_value_option(
        "TOPIC", "SUBJECT", "a topic's subject, if not <topic>-value"
    ),
    "--source-option": key_value_option(
        "KEY", "VALUE", "an option of the Kafka connector, such as maxOffsetsPerTrigger"
    ),
    "--partitions": dict(
        type=int, default=DEFAULT_PARTITIONS, help="partitions per topic"
    ),
    "--schemas": dict(required=True, help="the schema registry's table"),
    "--feed": dict(required=True, help="folder of captured envelopes"),
    "--feed-format": dict(
        choices=["parquet", "json"], default="parquet", help="the feed's file format"
    ),
    "--targets": dict(required=True, help="the logins to capture"),
    "--accounts": dict(required=True, help="the platform's open accounts"),
    "--streams": dict(required=True, help="the broadcasts on the air"),
    "--chat": dict(required=True, help="decoded chat records"),
    "--notices": dict(required=True, help="decoded notifications"),
    "--updates": dict(required=True, help="decoded channel updates"),
    "--commits": dict(help="consumer groups' commits, to start where a group left off"),
    "--group": dict(default=INGEST_GROUP, help="the group whose commits count"),
    "--first-start": dict(help="skip what had arrived by this time instead of by now"),
    "--start": dict(required=True, help="first arrival time, included"),
    "--end": dict(required=True, help="last arrival time, excluded"),
    "--lake": dict(required=True, help="root folder of the lake"),
    "--database": dict(default=DEFAULT_DATABASE, help="database of the table"),
    "--iceberg-catalog": dict(
        help="keep the table in this Iceberg catalog instead of in Parquet"
    ),
    "--table": dict(help="table name, if not the usual one"),
    "--layout": dict(required=True, choices=TABLE_SPECS, help="the kind of table"),
    "--file-mib": dict(type=int, help="target file size, if not the table's own"),
    "--progress": dict(required=True, help="folder for the stream's saved progress"),
    "--every": dict(
        help="time between batches, such as '30 seconds', if not the job's own"
    ),
    "--from-earliest": dict(
        action="store_true", help="take the backlog too on the first start"
    ),
    "--batch-records": dict(
        type=int, required=True, help="the most records in one batch"
    ),
    "--cutoff": dict(required=True, help="the first day to keep"),
    "--summary": dict(help="name of the table of totals, if not the usual one"),
    "--raw-table": key_value_option(
        "USUAL", "NAME", "a raw table has another name than usual"
    ),
    "--drain": dict(action="store_true", help="work off what is there now, then stop"),
}


def command_name(command: Callable) -> str:
    """Return the CLI name of a command function."""
    return command.__name__.strip("_").replace("_", "-")


def build_parser(commands: Mapping[Callable, Sequence[str]]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, using its name and docstring."""
    parser = argparse.ArgumentParser(
        prog="chatmere", description="Jobs on live-stream chat events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in commands.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command_name(command), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


@dataclass
class Invocation:
    """Resolves a command's options to its inputs and outputs. Spark is started lazily."""

    options: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, created on first access."""
        return build_session()

    def topics(self) -> Topics:
        """Return the topic archive or Kafka cluster specified by --topics."""
        location = self.options.topics
        if location.startswith(KAFKA_SCHEME):
            servers = location.removeprefix(KAFKA_SCHEME)
            kafka_options = dict(self.options.source_option)
            return KafkaTopics(
                self.spark, servers, self.options.partitions, kafka_options
            )
        return TopicArchive(self.spark, location)

    def topic(self, default: str) -> str:
        """Return the topic specified by --topic, falling back to the job's default."""
        return self.options.topic or default

    def registry(self, default_topic: str = CHAT_TOPIC) -> SchemaRegistry:
        """Return the schema registry specified by --schemas, with any subject overrides applied."""
        subjects = dict(getattr(self.options, "topic_subject", []))
        if subject := getattr(self.options, "subject", None):
            subjects[self.topic(default_topic)] = subject
        registry = SchemaRegistry.following(
            lambda: self.read(self.options.schemas, "schema_versions")
        )
        return registry.with_subjects(subjects)

    def raw_tables(self) -> dict[str, LakeTable]:
        """Return the landing tables for the three topics, keyed by default topic name."""
        overrides = dict(self.options.raw_table)
        specs = [
            replace(spec, name=overrides.get(spec.name, spec.name))
            for spec in tables.LANDING_SPECS.values()
        ]
        return dict(zip(TOPICS, map(self.lake().table, specs)))

    def lake(self) -> Lake:
        """Return the configured Parquet or Iceberg lake."""
        options = self.options
        if getattr(options, "iceberg_catalog", None):
            return IcebergLake(
                self.spark,
                options.lake,
                f"{options.iceberg_catalog}.{options.database}",
            )
        return Lake(self.spark, options.lake, options.database)

    def table(self, spec: TableSpec) -> LakeTable:
        """Return the lake table for `spec`, applying any --table name override."""
        return self.lake().table(replace(spec, name=self.options.table or spec.name))

    def stored_table(self, spec: TableSpec) -> LakeTable:
        """Like `table`, but exit if no table or data exists, so a typo cannot silently skip maintenance."""
        table = self.table(spec)
        if not (table.exists() or table.holds_data()):
            raise SystemExit(
                f"there is no table {table.name} and no data in {table.location}"
            )
        return table

    def progress(self) -> Progress:
        """Return the stream's checkpoint directory and trigger settings."""
        return Progress(self.options.progress, self.options.drain, self.options.every)

    def read(self, path: str, dataset: str) -> DataFrame:
        """Read Parquet from `path` using the dataset's schema."""
        return self.spark.read.schema(to_struct_type(DATASET_COLUMNS[dataset])).parquet(
            path
        )

    def stream(
        self, path: str, dataset: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the files at `path` as a stream using the dataset's schema."""
        return stream_files(
            self.spark, path, DATASET_COLUMNS[dataset], file_format=file_format
        )

    def deliver(self, result: DataFrame) -> None:
        """Write the result as Parquet to the --save path if set; otherwise show its first rows."""
        if self.options.save:
            result.write.parquet(self.options.save)
        else:
            result.show(truncate=40)
