"""CLI subcommands. Each opens its inputs and delegates to a library function."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql.streaming import StreamingQuery

from chatmere.analytics import chatters
from chatmere.audits.reconciliation import reconcile_backfill
from chatmere.cli.options import TABLE_SPECS, Invocation
from chatmere.maintenance import compaction, erasure, repair, retention, upgrade
from chatmere.operators.channels import resolve_targets
from chatmere.plans import backfill as backfill_job
from chatmere.plans import (
    curated,
    history,
    incremental,
    keyed,
    migration,
    quarantine,
    republish,
    transcripts,
)
from chatmere.queries import QUERIES
from chatmere.records import CHAT_TOPIC, NOTICE_TOPIC, UPDATE_TOPIC
from chatmere.sinks import merge, tables
from chatmere.sinks.writing import MIB
from chatmere.sources.topics import TopicArchive
from chatmere.streaming import (
    all_topics,
    consume,
    counts,
    feed,
    ingest,
    monitor,
    per_key,
    reactions,
    tail,
    visits,
)
from chatmere.streaming.runner import start_file_sink

SOURCE_OPTIONS = ("--topics", "--partitions", "--source-option")
MULTI_TOPIC_OPTIONS = (*SOURCE_OPTIONS, "--schemas", "--topic-subject")
SINGLE_TOPIC_OPTIONS = (*SOURCE_OPTIONS, "--schemas", "--topic", "--subject")
LAKE_OPTIONS = ("--lake", "--database", "--iceberg-catalog")
TABLE_OPTIONS = (*LAKE_OPTIONS, "--table")
STREAM_OPTIONS = ("--progress", "--every", "--drain")
FEED_OPTIONS = ("--feed", "--feed-format")

COMMANDS: dict[Callable, tuple[str, ...]] = {}


def command(*options: str) -> Callable[[Callable], Callable]:
    """Register the decorated function as a subcommand that accepts the given options."""

    def register(function: Callable) -> Callable:
        COMMANDS[function] = options
        return function

    return register


@command()
def list_(call: Invocation) -> None:
    """List the queries available to the run command."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


@command("query", "--data", "--save")
def run(call: Invocation) -> None:
    """Run a query against a directory of datasets."""
    call.deliver(QUERIES[call.options.query](call.spark, call.options.data))


@command(
    *FEED_OPTIONS,
    "--targets",
    "--accounts",
    "--streams",
    *MULTI_TOPIC_OPTIONS,
    "--rename-topic",
    *TABLE_OPTIONS,
    *STREAM_OPTIONS,
)
def publish_feed(call: Invocation) -> StreamingQuery | None:
    """Publish events from live target channels to the topics, writing rejected envelopes to the table."""
    options = call.options
    channels = resolve_targets(
        call.read(options.targets, "target_channels"),
        call.read(options.accounts, "user_accounts"),
        call.read(options.streams, "live_streams"),
    )
    return feed.start_feed_publisher(
        call.stream(options.feed, "event_feed", options.feed_format),
        channels,
        call.registry(),
        call.topics(),
        call.table(tables.REJECTED_ENVELOPES_SPEC),
        call.progress(),
        partitions=options.partitions,
        topic_names=dict(options.rename_topic),
    )


@command(*FEED_OPTIONS, "--output", *STREAM_OPTIONS)
def archive_feed(call: Invocation) -> StreamingQuery:
    """Archive the feed as JSON Lines, partitioned by event type and date."""
    envelopes = call.stream(call.options.feed, "event_feed", call.options.feed_format)
    return feed.start_feed_archive(envelopes, call.options.output, call.progress())


@command("--chat", "--notices", "--updates", *MULTI_TOPIC_OPTIONS)
def publish_records(call: Invocation) -> None:
    """Republish decoded records to the topics using the latest schemas."""
    records_by_topic = {
        CHAT_TOPIC: call.read(call.options.chat, "chat_records"),
        NOTICE_TOPIC: call.read(call.options.notices, "notice_records"),
        UPDATE_TOPIC: call.read(call.options.updates, "update_records"),
    }
    republish.republish(
        records_by_topic, call.registry(), call.topics(), call.options.partitions
    )


@command(*SOURCE_OPTIONS, "--topic", "--start", "--end", "--output")
def replay(call: Invocation) -> None:
    """Copy a topic's records within a time range to a separate archive."""
    options = call.options
    target = TopicArchive(call.spark, options.output)
    republish.copy_range(
        call.topics(), target, call.topic(CHAT_TOPIC), options.start, options.end
    )


@command(*SINGLE_TOPIC_OPTIONS, "--output", *STREAM_OPTIONS)
def decode(call: Invocation) -> StreamingQuery:
    """Write a topic's decodable records to a directory as input for reports and live tables."""
    deliveries = consume.read_delivery_stream(
        call.topics(), call.registry(), call.topic(CHAT_TOPIC)
    )
    return start_file_sink(deliveries, call.options.output, call.progress())


@command(*SINGLE_TOPIC_OPTIONS, *TABLE_OPTIONS)
def backfill(call: Invocation) -> None:
    """Backfill the date-partitioned chat table from the entire chat topic."""
    table = call.table(tables.CHAT_MESSAGES_SPEC)
    backfill_job.backfill(call.topics(), call.registry(), table, call.topic(CHAT_TOPIC))


@command(*SINGLE_TOPIC_OPTIONS, "--commits", "--group", *TABLE_OPTIONS, *STREAM_OPTIONS)
def ingest_chat(call: Invocation) -> StreamingQuery:
    """Ingest all chat records into the raw table."""
    commits_path = call.options.commits
    return ingest.start_chat_ingest(
        call.topics(),
        call.registry(),
        call.table(tables.RAW_MESSAGES_SPEC),
        call.progress(),
        topic=call.topic(CHAT_TOPIC),
        commits=call.read(commits_path, "group_offsets") if commits_path else None,
        group=call.options.group,
    )


@command(*SINGLE_TOPIC_OPTIONS, "--first-start", *TABLE_OPTIONS, *STREAM_OPTIONS)
def ingest_windowed(call: Invocation) -> StreamingQuery:
    """Ingest new chat records, dropping exact duplicates within each one-minute window."""
    return ingest.start_windowed_chat_ingest(
        call.topics(),
        call.registry(),
        call.table(tables.RAW_MESSAGES_WINDOWED_SPEC),
        call.progress(),
        topic=call.topic(CHAT_TOPIC),
        first_start=call.options.first_start,
    )


@command(*SINGLE_TOPIC_OPTIONS, *TABLE_OPTIONS, *STREAM_OPTIONS)
def ingest_notifications(call: Invocation) -> StreamingQuery:
    """Ingest all notifications."""
    table = call.table(tables.NOTIFICATIONS_SPEC)
    topic = call.topic(NOTICE_TOPIC)
    return ingest.start_notification_ingest(
        call.topics(), call.registry(topic), table, call.progress(), topic=topic
    )


@command(*SINGLE_TOPIC_OPTIONS, *TABLE_OPTIONS, *STREAM_OPTIONS)
def ingest_updates(call: Invocation) -> StreamingQuery:
    """Ingest all channel updates."""
    table = call.table(tables.CHANNEL_UPDATES_SPEC)
    topic = call.topic(UPDATE_TOPIC)
    return ingest.start_update_ingest(
        call.topics(), call.registry(topic), table, call.progress(), topic=topic
    )


@command(
    *MULTI_TOPIC_OPTIONS,
    "--rename-topic",
    *LAKE_OPTIONS,
    "--raw-table",
    *STREAM_OPTIONS,
)
def ingest_all(call: Invocation) -> StreamingQuery:
    """Ingest all three topics into separate tables with a single streaming query."""
    topic_names = dict(call.options.rename_topic)
    return all_topics.start_topics_ingest(
        call.topics(),
        call.registry(),
        call.raw_tables(),
        call.progress(),
        topic_names=topic_names,
    )


@command(*MULTI_TOPIC_OPTIONS, *TABLE_OPTIONS, "--raw-table")
def curate(call: Invocation) -> None:
    """Load new records from all three topics and refresh the curated chat table."""
    raw_tables = call.raw_tables()
    all_topics.load_topics(call.topics().scan(), call.registry(), raw_tables)
    curated.refresh_curated(raw_tables, call.table(curated.CURATED_CHAT_SPEC))


@command(*SINGLE_TOPIC_OPTIONS, "--new-topic", *TABLE_OPTIONS)
def migrate(call: Invocation) -> None:
    """Copy records to a new topic using the latest schema, quarantining undecodable ones in the table."""
    topics = call.topics()
    topic_mapping = {call.topic(CHAT_TOPIC): call.options.new_topic}
    migration.migrate(
        topics,
        topics,
        call.registry(),
        topic_mapping,
        call.table(tables.QUARANTINE_SPEC),
        call.options.partitions,
    )


@command(
    *SOURCE_OPTIONS,
    "--only",
    "--first-start",
    "--from-earliest",
    "--batch-records",
    "--output",
    *STREAM_OPTIONS,
)
def archive_tail(call: Invocation) -> StreamingQuery:
    """Archive raw records in size-limited batches, starting at the latest offsets by default."""
    options = call.options
    stream_config = call.progress()
    if options.from_earliest:
        records = call.topics().stream(options.only)
    else:
        records = call.topics().stream_new(
            options.only, stream_config.path(ingest.START_OFFSETS), options.first_start
        )
    archive = TopicArchive.create(call.spark, options.output)
    return tail.start_tail_archive(
        records, archive, stream_config, options.batch_records
    )


@command("--chat", "--output")
def export_transcripts(call: Invocation) -> None:
    """Export each broadcast's chat as time-ordered JSON Lines, overwriting its previous export."""
    transcripts.export_transcripts(
        call.read(call.options.chat, "chat_records"), call.options.output
    )


@command("--chat", *TABLE_OPTIONS)
def load_retained(call: Invocation) -> None:
    """Append chat rows to the table whose retention is enforced by the expire command."""
    retention.append_retained_chat(
        call.read(call.options.chat, "chat_records"),
        call.table(retention.RETAINED_CHAT_SPEC),
    )


@command("--chat", *TABLE_OPTIONS)
def load_new(call: Invocation) -> None:
    """Incrementally append chat rows that previous runs have not loaded."""
    chat = call.read(call.options.chat, "chat_records")
    incremental.load_new_rows(chat, call.table(incremental.CHAT_DELIVERIES_SPEC))


@command("--chat", *TABLE_OPTIONS)
def load_on_time(call: Invocation) -> None:
    """Append chat rows that arrived on their event date."""
    repair.load_on_time_rows(
        call.read(call.options.chat, "chat_records"), call.table(repair.DAILY_CHAT_SPEC)
    )


@command("--chat", *TABLE_OPTIONS)
def repair_late(call: Invocation) -> None:
    """Rewrite the partitions of the on-time load that are affected by late-arriving rows."""
    repair.repair_late_rows(
        call.read(call.options.chat, "chat_records"), call.table(repair.DAILY_CHAT_SPEC)
    )


@command("--chat", *TABLE_OPTIONS)
def upsert(call: Invocation) -> None:
    """Upsert chat deliveries by channel and message ID, keeping the latest per key."""
    keyed.upsert_chat(
        call.read(call.options.chat, "chat_records"),
        call.table(keyed.LATEST_MESSAGES_SPEC),
    )


@command("--updates", *TABLE_OPTIONS)
def merge_history(call: Invocation) -> None:
    """Merge channel updates into the channel history table."""
    updates = call.read(call.options.updates, "update_records")
    history.merge_updates(updates, call.table(history.CHANNEL_HISTORY_SPEC))


@command("--chat", *TABLE_OPTIONS)
def refresh_directory(call: Invocation) -> None:
    """Rebuild the chatter directory table from the full chat history."""
    chat = call.read(call.options.chat, "chat_records")
    chatters.upsert_chatter_directory(chat, call.table(chatters.CHATTER_DIRECTORY))


@command("--layout", *TABLE_OPTIONS)
def drop_old_versions(call: Invocation) -> None:
    """Remove superseded rows from a versioned table's data files."""
    merge.drop_old_versions(
        call.stored_table(TABLE_SPECS[call.options.layout]).ensure()
    )


@command("--cutoff", "--summary", *TABLE_OPTIONS)
def expire(call: Invocation) -> None:
    """Delete retained chat rows older than the cutoff, preserving their daily totals."""
    totals_spec = replace(
        retention.EXPIRED_TOTALS_SPEC,
        name=call.options.summary or retention.EXPIRED_TOTALS_SPEC.name,
    )
    retention.expire_rows(
        call.stored_table(retention.RETAINED_CHAT_SPEC),
        call.lake().table(totals_spec),
        call.options.cutoff,
    )


@command("--layout", "--file-mib", "--lake", "--database", "--table")
def compact(call: Invocation) -> None:
    """Compact a Parquet table's small files into larger ones."""
    target_mib = call.options.file_mib
    compaction.compact(
        call.stored_table(TABLE_SPECS[call.options.layout]),
        target_mib and target_mib * MIB,
    )


@command("--layout", "--accounts", *TABLE_OPTIONS, "--save")
def erase_closed(call: Invocation) -> None:
    """Delete all rows authored by closed accounts from a table."""
    table = call.stored_table(TABLE_SPECS[call.options.layout])
    call.deliver(
        erasure.erase_closed_accounts(
            table, call.read(call.options.accounts, "user_accounts")
        )
    )


@command(*TABLE_OPTIONS)
def upgrade_raw(call: Invocation) -> None:
    """Add window_start to a raw chat table so the windowed ingest can write to it."""
    upgrade.evolve_schema(
        call.stored_table(tables.RAW_MESSAGES_SPEC), tables.RAW_MESSAGES_WINDOWED_SPEC
    )


@command(*SINGLE_TOPIC_OPTIONS, *TABLE_OPTIONS, "--save")
def reconcile(call: Invocation) -> None:
    """Reconcile the date-partitioned chat table against its source topic."""
    table = call.stored_table(tables.CHAT_MESSAGES_SPEC).ensure()
    call.deliver(
        reconcile_backfill(
            call.topics(), call.registry(), table, call.topic(CHAT_TOPIC)
        )
    )


@command("--schemas", "--topic-subject", *TABLE_OPTIONS, "--output")
def redrive(call: Invocation) -> None:
    """Copy quarantined records that can now be decoded to a separate archive."""
    target = TopicArchive.create(call.spark, call.options.output)
    quarantine.redrive(
        call.stored_table(tables.QUARANTINE_SPEC), call.registry(), target
    )


@command(*MULTI_TOPIC_OPTIONS, *TABLE_OPTIONS, *STREAM_OPTIONS)
def live_topics(call: Invocation) -> StreamingQuery:
    """Maintain hourly counts of undecodable and outdated records per topic."""
    table = call.table(monitor.TOPIC_HOURS)
    return monitor.start_topic_monitor(
        call.topics(), call.registry(), table, call.progress()
    )


@command("--chat", *TABLE_OPTIONS, *STREAM_OPTIONS)
def live_minutes(call: Invocation) -> StreamingQuery:
    """Maintain chat counts per channel and minute."""
    chat = call.stream(call.options.chat, "chat_records")
    table = call.table(counts.MINUTE_COUNTS_SPEC)
    return counts.start_minute_counts(chat, table, call.progress())


@command("--chat", *TABLE_OPTIONS, *STREAM_OPTIONS)
def live_audience(call: Invocation) -> StreamingQuery:
    """Maintain audience counts per channel over five-minute sliding windows."""
    chat = call.stream(call.options.chat, "chat_records")
    table = call.table(counts.SLIDING_AUDIENCE_SPEC)
    return counts.start_sliding_audience(chat, table, call.progress())


@command("--chat", *TABLE_OPTIONS, *STREAM_OPTIONS)
def live_sessions(call: Invocation) -> StreamingQuery:
    """Sessionize the chat stream by chatter and channel."""
    chat = call.stream(call.options.chat, "chat_records")
    return visits.start_chatter_sessions(
        chat, call.table(visits.CHATTER_SESSIONS), call.progress()
    )


@command("--chat", *TABLE_OPTIONS, *STREAM_OPTIONS)
def live_unique(call: Invocation) -> StreamingQuery:
    """Ingest chat messages, dropping duplicates no matter how late they arrive."""
    chat = call.stream(call.options.chat, "chat_records")
    return per_key.start_key_dedup(
        chat, call.table(per_key.UNIQUE_MESSAGES), call.progress()
    )


@command("--updates", *TABLE_OPTIONS, *STREAM_OPTIONS)
def live_channels(call: Invocation) -> StreamingQuery:
    """Maintain each channel's current title, category and labels."""
    updates = call.stream(call.options.updates, "update_records")
    return per_key.start_channel_state(
        updates, call.table(per_key.CHANNEL_STATE), call.progress()
    )


@command("--notices", "--chat", *TABLE_OPTIONS, *STREAM_OPTIONS)
def live_responses(call: Invocation) -> StreamingQuery:
    """Track chat activity in response to each raid and announcement."""
    return reactions.start_notice_responses(
        call.stream(call.options.notices, "notice_records"),
        call.stream(call.options.chat, "chat_records"),
        call.table(reactions.NOTICE_RESPONSES),
        call.progress(),
    )
