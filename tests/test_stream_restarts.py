"""Test that streaming results are consistent across micro-batches, restarts and batch failures.

All records built here, including the malformed ones, are synthetic test data.
"""

import json
import time
from collections.abc import Callable
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatmere.operators.projection import flatten_nested_fields
from chatmere.plans.flatten import ENVELOPE_REJECTS_SQL
from chatmere.plans.keyed import NULL_KEYS_SPEC
from chatmere.plans.live_channels import resolve_live_channels
from chatmere.records import CHAT_TOPIC, NOTICE_TOPIC
from chatmere.sinks import tables
from chatmere.sinks.lake import LakeTable, SchemaMismatchError
from chatmere.sources.datasets import DATASET_COLUMNS, Datasets
from chatmere.sources.file_streams import stream_files
from chatmere.sources.registry import SchemaRegistry, SchemaVersion
from chatmere.sources.topics import TopicArchive
from chatmere.streaming import (
    all_topics,
    counts,
    feed,
    ingest,
    monitor,
    per_key,
    reactions,
    tail,
    visits,
    windows,
)
from chatmere.streaming.consume import read_decoded_stream
from chatmere.streaming.runner import (
    Progress,
    available_now_config,
    start_file_sink,
    start_stream,
)
from tests.comparing import assert_same_rows, list_data_files, connect_duckdb
from tests.failures import failing
from tests.made_up import (
    LONG_IDS,
    add_file,
    time_after_noon,
    chat,
    make_envelope,
    make_feed_rows,
    frame,
    notice,
    read_rows,
    make_topic_record,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "input")


@pytest.fixture
def follow(spark, folder):
    return lambda dataset: stream_files(
        spark,
        f"{folder}/{dataset}.parquet",
        DATASET_COLUMNS[dataset],
        files_per_batch=1,
    )


@pytest.fixture
def archive(spark, folder):
    return TopicArchive(spark, f"{folder}/topic_log.parquet", files_per_batch=1)


@pytest.fixture
def send(folder, plain):
    def append_records(*rows: dict, topic: str = CHAT_TOPIC) -> None:
        add_file(
            folder,
            "topic_log",
            [make_topic_record(plain, topic, row) | row for row in rows],
        )

    return append_records


def run_with_failure_and_restart(
    start_query: Callable[[], StreamingQuery],
    source_dir: str,
    folder: str,
    *datasets: str,
) -> None:
    """Stream the datasets out of order in three chunks. The second fails after its write and is replayed."""
    for chunk_index in range(3):
        for dataset in datasets:
            add_file(folder, dataset, read_rows(source_dir, dataset)[chunk_index::3])
        if chunk_index == 1:
            with failing(LakeTable, "_insert", after=True):
                start_query().awaitTermination()
        else:
            start_query().awaitTermination()


def assert_table_matches(table: LakeTable, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert_same_rows(
        flatten_nested_fields(table.read()).select(*expected.columns),
        expected.fetchall(),
    )


STREAMING_TABLES = {
    "minutes": (
        counts.start_minute_counts,
        counts.MINUTE_COUNTS_SPEC,
        counts.MINUTE_COUNTS_SQL,
    ),
    "audience": (
        counts.start_sliding_audience,
        counts.SLIDING_AUDIENCE_SPEC,
        counts.SLIDING_AUDIENCE_SQL,
    ),
    "sessions": (
        visits.start_chatter_sessions,
        visits.CHATTER_SESSIONS,
        visits.CHATTER_SESSIONS_SQL,
    ),
    "windows": (
        windows.start_arrival_dedup,
        windows.DISTINCT_CHAT,
        windows.DISTINCT_PER_MINUTE_SQL,
    ),
    "unique": (
        per_key.start_key_dedup,
        per_key.UNIQUE_MESSAGES,
        per_key.FIRST_DELIVERIES_SQL,
    ),
    "state": (
        per_key.start_channel_state,
        per_key.CHANNEL_STATE,
        per_key.CHANNEL_STATE_SQL,
    ),
    "notices": (
        reactions.start_notice_responses,
        reactions.NOTICE_RESPONSES,
        reactions.NOTICE_RESPONSES_SQL,
    ),
}
STREAMING_INPUTS = {
    "state": ["update_records"],
    "notices": ["notice_records", "chat_records"],
}


@pytest.mark.parametrize("job", STREAMING_TABLES)
def test_streaming_tables_are_unaffected_by_batch_boundaries_and_failures(
    lake, odd_dir, folder, follow, job
):
    start_query, spec, sql = STREAMING_TABLES[job]
    table = lake.table(spec)
    datasets = STREAMING_INPUTS.get(job, ["chat_records"])
    run_with_failure_and_restart(
        lambda: start_query(*map(follow, datasets), table, available_now_config(lake)),
        odd_dir,
        folder,
        *datasets,
    )
    assert_table_matches(table, sql, odd_dir)


def test_late_message_merges_sessions_across_midnight(lake, folder, follow):
    midnight = 12 * 3600
    before_midnight = [
        chat(0, midnight - 3600),
        chat(1, midnight - 1800, message_id="twice"),
    ]
    after_midnight = [
        chat(2, midnight + 1800, message_id="twice"),
        chat(3, midnight + 3600.5),
    ]
    add_file(folder, "chat_records", before_midnight + after_midnight)
    add_file(folder, "chat_records", [chat(4, midnight)])
    add_file(folder, "chat_records", [chat(5, timestamp="junk")])
    table = lake.table(visits.CHATTER_SESSIONS)

    with failing(LakeTable, "_insert", call=5, after=True):
        visits.start_chatter_sessions(
            follow("chat_records"), table, available_now_config(lake)
        ).awaitTermination()
    visits.start_chatter_sessions(
        follow("chat_records"), table, available_now_config(lake)
    ).awaitTermination()
    assert_same_rows(
        table.read().select("session_start", "session_end", "n_messages"),
        [
            (time_after_noon(midnight - 3600), time_after_noon(midnight + 1800), 3),
            (time_after_noon(midnight + 3600.5), time_after_noon(midnight + 3600.5), 1),
        ],
    )


def test_key_dedup_is_append_only_for_in_order_arrivals(lake, folder, follow):
    table = lake.table(per_key.UNIQUE_MESSAGES)
    seen_files = set()
    for day, text in enumerate(["first", "second"]):
        seconds = day * 86_400
        rows = [
            chat(2 * day, seconds, message_id="m", message_text=text),
            chat(2 * day + 1, stream_id=None),
        ]
        add_file(folder, "chat_records", rows)
        per_key.start_key_dedup(
            follow("chat_records"), table, available_now_config(lake)
        ).awaitTermination()
        seen_files |= list_data_files(table)
    assert_same_rows(table.read().select("message_text"), [("first",)])
    assert_same_rows(
        table.companion(NULL_KEYS_SPEC).read().select("log_offset"), [(1,), (3,)]
    )
    assert list_data_files(table) == seen_files


@pytest.mark.parametrize("job, windows_per_row", [("minutes", 1), ("audience", 5)])
def test_counts_are_stateless_and_include_month_late_rows(
    lake, folder, follow, job, windows_per_row
):
    for rows in (
        [chat(0)],
        [chat(1, 40 * 86_400)],
        [chat(0), chat(2, chatter_user_id="late")],
    ):
        add_file(folder, "chat_records", rows)
    start_query, spec, _ = STREAMING_TABLES[job]
    query = start_query(
        follow("chat_records"), lake.table(spec), available_now_config(lake)
    )
    query.awaitTermination()
    assert_same_rows(
        lake.table(spec).read().select("n_chatters"), [(2,), (1,)] * windows_per_row
    )
    assert not query.lastProgress.stateOperators


def test_arrival_dedup_keeps_rows_after_far_future_timestamp(lake, folder, follow):
    for row in (chat(0), chat(1, 40 * 86_400), chat(2, 1), chat(0), chat(3, 2)):
        add_file(folder, "chat_records", [row])
    table = lake.table(windows.DISTINCT_CHAT)
    windows.start_arrival_dedup(
        follow("chat_records"), table, available_now_config(lake)
    ).awaitTermination()
    assert_same_rows(
        table.read().select("message_id"), [("m0",), ("m1",), ("m2",), ("m3",)]
    )


def test_monitor_is_unaffected_by_batch_boundaries_and_failures(
    spark, lake, odd_dir, folder, archive, registry
):
    table = lake.table(monitor.TOPIC_HOURS)
    start_query = partial(
        monitor.start_topic_monitor,
        archive,
        registry,
        table,
        available_now_config(lake),
    )
    run_with_failure_and_restart(start_query, odd_dir, folder, "topic_log")
    assert_same_rows(
        table.read().drop("arrival_date"),
        monitor.live_topic_monitor(spark, odd_dir).collect(),
    )


def test_chat_ingest_recovers_from_partial_write_and_keeps_redeliveries(
    lake, archive, registry, send
):
    table = lake.table(tables.RAW_MESSAGES_SPEC)

    def run_ingest() -> None:
        ingest.start_chat_ingest(
            archive, registry, table, available_now_config(lake)
        ).awaitTermination()

    send(chat(0, message_id="same"))
    run_ingest()
    send(
        chat(1, message_id="same"), chat(2, message_id="same"), chat(3, stream_id=None)
    )
    send(chat(4, message_id="same"), chat(5, record_value=b"broken on purpose"))
    existing_files = list_data_files(table)
    with failing(LakeTable, "_insert", after=True):
        run_ingest()
    next(
        path
        for path in list_data_files(table) - existing_files
        if "stream_id=s" in str(path)
    ).unlink()

    for _ in range(2):
        run_ingest()
        assert_same_rows(
            table.read().groupBy("message_id").count(), [("same", 4), ("m3", 1)]
        )
    assert_same_rows(
        table.companion(tables.QUARANTINE_SPEC).read().select("log_offset"), [(5,)]
    )


def test_oversized_partition_values_are_written_once_across_restart(
    lake, archive, registry, send
):
    table = lake.table(tables.RAW_MESSAGES_SPEC)
    send(
        *[
            chat(offset, stream_id=stream_id)
            for offset, stream_id in enumerate([*LONG_IDS, "s"])
        ]
    )
    with failing(LakeTable, "_insert", after=True):
        ingest.start_chat_ingest(
            archive, registry, table, available_now_config(lake)
        ).awaitTermination()
    ingest.start_chat_ingest(
        archive, registry, table, available_now_config(lake)
    ).awaitTermination()
    assert_same_rows(
        table.read().select("stream_id"),
        [(stream_id,) for stream_id in [*LONG_IDS, "s"]],
    )


def test_schema_registered_between_batches_is_used_without_restart(
    spark, lake, folder, archive, plain, send
):
    base_entry = plain.entry(CHAT_TOPIC)
    extended_schema = base_entry["schema"] | {
        "fields": [*base_entry["schema"]["fields"], {"name": "more", "type": "int"}]
    }
    incompatible_schema = base_entry["schema"] | {"fields": []}
    table = lake.table(tables.RAW_MESSAGES_SPEC)
    avro_body = plain.frame(CHAT_TOPIC, chat(1))[5:]
    add_file(folder, "schema_versions", [base_entry])
    send(chat(0))
    config = Progress(lake.path("progress"), every="100 milliseconds")
    query = ingest.start_chat_ingest(
        archive, Datasets(spark, folder).registry(), table, config
    )
    try:
        query.processAllAvailable()
        for schema_id, schema in ((8, extended_schema), (9, incompatible_schema)):
            overrides = {
                "schema_id": schema_id,
                "schema_version": schema_id,
                "schema_json": json.dumps(schema),
            }
            add_file(folder, "schema_versions", [base_entry | overrides])
        send(
            chat(1, record_value=b"\0\0\0\0\x08" + avro_body + b"\x02"),
            chat(2, record_value=b"\0\0\0\0\x09"),
        )
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(table.read().select("message_id"), [("m0",), ("m1",)])
    assert_same_rows(
        table.companion(tables.QUARANTINE_SPEC).read().select("error"),
        [("unknown_schema",)],
    )


@pytest.mark.parametrize(
    "start, spec, seconds, file_mib",
    [
        (ingest.start_chat_ingest, tables.RAW_MESSAGES_SPEC, 300, 512),
        (ingest.start_windowed_chat_ingest, tables.RAW_MESSAGES_WINDOWED_SPEC, 60, 32),
    ],
)
def test_ingest_default_trigger_interval_and_file_size(
    spark, lake, registry, start, spec, seconds, file_mib
):
    empty_archive = TopicArchive.create(spark, lake.path("topics"))
    query = start(
        empty_archive, registry, lake.table(spec), Progress(lake.path("progress"))
    )
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 1000 * seconds
    finally:
        query.stop()
    assert spec.file_bytes == file_mib * 2**20


def test_all_topics_are_ingested_once_after_failure_between_table_writes(
    lake, folder, archive, registry, plain
):
    raw_tables = {
        topic: lake.table(tables.LANDING_SPECS[topic])
        for topic in (CHAT_TOPIC, NOTICE_TOPIC)
    }
    add_file(
        folder,
        "topic_log",
        [
            make_topic_record(plain, *topic_and_row)
            for topic_and_row in zip(raw_tables, (chat(0), notice(0)))
        ],
    )
    with failing(LakeTable, "_insert", after=True):
        all_topics.start_topics_ingest(
            archive, registry, raw_tables, available_now_config(lake)
        ).awaitTermination()
    all_topics.start_topics_ingest(
        archive, registry, raw_tables, available_now_config(lake)
    ).awaitTermination()
    assert [table.read().count() for table in raw_tables.values()] == [1, 1]


def test_tail_archive_skips_initial_backlog_and_resumes_between_batches(
    spark, lake, archive, send
):
    target = TopicArchive.create(spark, lake.path("tail"))
    config = available_now_config(lake)

    def run_tail_archive() -> None:
        tail.start_tail_archive(
            archive.stream_new(None, config.path("start")), target, config, 2
        ).awaitTermination()

    send(chat(0))
    run_tail_archive()
    send(*map(chat, range(1, 6)))
    with failing(TopicArchive, "add", after=True):
        run_tail_archive()
    run_tail_archive()
    archived_df = target.scan_with(tail.BATCH_NO).select("log_offset", "batch_no")
    assert_same_rows(archived_df, [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3)])


def test_checkpoint_takes_precedence_over_consumer_group_offsets(
    spark, lake, archive, registry, send
):
    table = lake.table(tables.RAW_MESSAGES_SPEC)
    commit = {
        "group_id": "stream_ingest",
        "topic": CHAT_TOPIC,
        "partition_id": 0,
        "committed_at": time_after_noon(0),
    }
    for first_offset, next_offset in ((0, 1), (2, 99)):
        send(chat(first_offset), chat(first_offset + 1))
        commits_df = frame(
            spark, "group_offsets", [commit | {"next_offset": next_offset}]
        )
        ingest.start_chat_ingest(
            archive, registry, table, available_now_config(lake), commits=commits_df
        ).awaitTermination()
    assert_same_rows(table.read().select("message_id"), [("m1",), ("m2",), ("m3",)])


def test_ingest_raises_on_table_schema_mismatch(lake, archive, registry, send):
    send(chat(0))
    lake.table(
        replace(tables.RAW_MESSAGES_WINDOWED_SPEC, name=tables.RAW_MESSAGES_SPEC.name)
    ).ensure()
    with pytest.raises(SchemaMismatchError, match="window_start"):
        ingest.start_chat_ingest(
            archive,
            registry,
            lake.table(tables.RAW_MESSAGES_SPEC),
            available_now_config(lake),
        )


def test_ingest_with_processing_time_trigger_runs_until_stopped(
    lake, archive, registry, send
):
    table = lake.table(tables.NOTIFICATIONS_SPEC)
    send(notice(0), topic=NOTICE_TOPIC)
    config = Progress(lake.path("progress"), every="100 milliseconds")
    query = ingest.start_notification_ingest(archive, registry, table, config)
    try:
        query.processAllAvailable()
        send(notice(1), topic=NOTICE_TOPIC)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(table.read().select("log_offset"), [(0,), (1,)])


def test_windowed_ingest_skips_initial_backlog_and_resumes_mid_window(
    lake, archive, registry, send
):
    table = lake.table(tables.RAW_MESSAGES_WINDOWED_SPEC)

    def run_ingest() -> None:
        ingest.start_windowed_chat_ingest(
            archive, registry, table, available_now_config(lake)
        ).awaitTermination()

    def make_duplicate(offset: int, arrival_seconds: float, **overrides) -> dict:
        return chat(
            offset,
            message_id="m",
            stream_id=None,
            arrival_ts=time_after_noon(arrival_seconds),
            **overrides,
        )

    send(chat(0, message_text="backlog"))
    run_ingest()
    send(make_duplicate(1, 0))
    run_ingest()
    send(
        make_duplicate(2, 59.999999, partition_id=1),
        make_duplicate(3, 60),
        make_duplicate(4, 30, message_text="edited"),
    )
    with failing(LakeTable, "_insert", after=True):
        run_ingest()
    send(make_duplicate(5, 9000))
    send(make_duplicate(6, 1), make_duplicate(7, 2, message_text="straggler"))
    run_ingest()
    assert_same_rows(
        table.read().select("message_text", "window_start"),
        [
            ("hi", time_after_noon(0)),
            ("hi", time_after_noon(60)),
            ("edited", time_after_noon(0)),
            ("hi", time_after_noon(9000)),
            ("straggler", time_after_noon(0)),
        ],
    )


def test_processing_time_dedup_spans_batches_and_keeps_late_events(
    lake, folder, follow
):
    for seconds, message_ids in [(0, "aab"), (-(10**7), "bc")]:
        add_file(
            folder,
            "chat_records",
            [chat(0, seconds, message_id=message_id) for message_id in message_ids],
        )
    output_rows = []
    deduplicated_df = windows.dedup_in_window(
        follow("chat_records"), ["message_id"], size="10000 days"
    )
    start_stream(
        deduplicated_df,
        lambda batch: output_rows.extend(batch.rows.collect()),
        available_now_config(lake),
        output_mode="update",
    ).awaitTermination()
    assert sorted(row.message_id for row in output_rows) == ["a", "b", "c"]


def test_processing_time_dedup_evicts_state_for_closed_windows(lake, folder, follow):
    output_rows = []
    for _ in range(3):
        add_file(folder, "chat_records", [chat(0)])
        time.sleep(0.1)
        deduplicated_df = windows.dedup_in_window(
            follow("chat_records"), ["message_id"], size="100 milliseconds"
        )
        query = start_stream(
            deduplicated_df,
            lambda batch: output_rows.extend(batch.rows.collect()),
            available_now_config(lake),
            output_mode="update",
        )
        query.awaitTermination()
    assert (
        len(set(output_rows)) == 3
        and query.lastProgress.stateOperators[0].numRowsTotal == 1
    )


def test_watermark_lags_max_event_time_by_five_seconds(lake, folder, follow):
    for seconds in (100, 0):
        add_file(folder, "chat_records", [chat(0, seconds)])
    query = start_file_sink(
        windows.with_event_watermark(follow("chat_records")),
        lake.path("output"),
        available_now_config(lake),
    )
    query.awaitTermination()
    assert (
        query.lastProgress.eventTime["watermark"]
        == f"{time_after_noon(95).isoformat()}.000Z"
    )


def test_consumer_resumes_from_checkpoint(spark, lake, archive, registry, send):
    for run_index in range(2):
        send(chat(2 * run_index), chat(2 * run_index + 1, record_value=None))
        decoded_df = read_decoded_stream(archive, registry)
        start_file_sink(
            decoded_df, lake.path("output"), available_now_config(lake)
        ).awaitTermination()
    consumed_df = spark.read.parquet(lake.path("output")).select(
        "log_offset", "readable"
    )
    assert_same_rows(consumed_df, [(0, True), (1, False), (2, True), (3, False)])


def test_publisher_is_unaffected_by_batch_boundaries_and_failures(
    spark, lake, odd_dir, folder, follow, registry
):
    target = TopicArchive(spark, lake.path("topics"))
    rejects_table = lake.table(tables.REJECTED_ENVELOPES_SPEC)
    channels_df = resolve_live_channels(spark, odd_dir)

    def start_publisher() -> StreamingQuery:
        return feed.start_feed_publisher(
            follow("event_feed"),
            channels_df,
            registry,
            target,
            rejects_table,
            available_now_config(lake),
        )

    run_with_failure_and_restart(start_publisher, odd_dir, folder, "event_feed")
    expected = (
        feed.feed_normalize_publish(spark, odd_dir)
        .select("receipt_id", "value_hex")
        .collect()
    )
    assert_same_rows(
        target.scan_published().select("source_offset", F.hex("record_value")), expected
    )
    assert_table_matches(rejects_table, ENVELOPE_REJECTS_SQL, odd_dir)


def test_replayed_batch_is_not_republished_under_new_stream_id(
    spark, lake, folder, follow, registry
):
    add_file(folder, "event_feed", make_feed_rows([make_envelope()]))
    target = TopicArchive(spark, lake.path("topics"))
    rejects_table = lake.table(tables.REJECTED_ENVELOPES_SPEC)

    def run_publisher(stream_id: str) -> None:
        channels_df = spark.createDataFrame(
            [("7", stream_id, "live")], ["user_id", "stream_id", "status"]
        )
        feed.start_feed_publisher(
            follow("event_feed"),
            channels_df,
            registry,
            target,
            rejects_table,
            available_now_config(lake),
            partitions=1000,
        ).awaitTermination()

    with failing(TopicArchive, "publish", after=True):
        run_publisher("old")
    run_publisher("new")
    assert_same_rows(target.scan().select("record_key"), [(b"7_old",)])


def test_publisher_rejects_records_that_violate_latest_schema(
    spark, lake, odd_dir, folder, follow, registry
):
    latest_version = registry.latest(NOTICE_TOPIC)
    nullable_field = '"notice_type", "type": ["null", "string"], "default": null'
    strict_schema_json = latest_version.schema_json.replace(
        nullable_field, '"notice_type", "type": "string"'
    )
    registry = SchemaRegistry(
        (*registry.entries, SchemaVersion(99, "strict-value", 1, strict_schema_json))
    )
    payloads = [
        make_envelope("channel.chat.notification", notice_type=notice_type)
        for notice_type in ("sub", None)
    ]
    add_file(folder, "event_feed", make_feed_rows(payloads))
    target = TopicArchive(spark, lake.path("topics"))
    rejects_table = lake.table(tables.REJECTED_ENVELOPES_SPEC)
    channels_df = resolve_live_channels(spark, odd_dir)

    def start_publisher(selected_channels_df):
        args = (
            follow("event_feed"),
            selected_channels_df,
            registry,
            target,
            rejects_table,
            available_now_config(lake),
        )
        return feed.start_feed_publisher(*args, topic_names={NOTICE_TOPIC: "strict"})

    assert start_publisher(channels_df.filter("status <> 'live'")) is None
    start_publisher(channels_df).awaitTermination()
    assert_same_rows(
        target.scan_published().select("topic", "source_offset"), [("strict", 0)]
    )
    assert_same_rows(
        rejects_table.read().select("reason", "payload"),
        [("missing_notice_type", payloads[1])],
    )


def test_feed_archive_resumes_and_partitions_by_route(
    spark, lake, odd_dir, folder, follow
):
    for chunk_index in range(2):
        add_file(folder, "event_feed", read_rows(odd_dir, "event_feed")[chunk_index::2])
        feed.start_feed_archive(
            follow("event_feed"), lake.path("archive"), available_now_config(lake)
        ).awaitTermination()
    expected = connect_duckdb(odd_dir).sql(feed.ROUTED_ENVELOPES_SQL)
    archived_df = feed.read_feed_archive(spark, lake.path("archive"))
    assert_same_rows(archived_df.select(*expected.columns), expected.fetchall())
    assert all(
        "/route=" in path and path.endswith(".json")
        for path in archived_df.inputFiles()
    )
