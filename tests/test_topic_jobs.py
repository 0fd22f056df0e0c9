"""Test the jobs that read or write Avro against a record-at-a-time reference implementation.

All records built here, including the malformed ones, are synthetic test data.
"""

import json
import zlib
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    localtimestamp,
    sha2,
    unhex,
)

from chatmere.audits.hot_keys import PARTITION_COUNTS, partition_count_sizing
from chatmere.audits.topics import key_routing_audit
from chatmere.plans import migration
from chatmere.plans.backfill import backfill, chat_backfill, source_sample
from chatmere.plans.curated import topics_to_curated
from chatmere.plans.end_to_end import RowCountMismatchError, land_published_chat
from chatmere.plans.flatten import ENVELOPES_SQL
from chatmere.plans.live_channels import LIVE_CHANNELS_SQL
from chatmere.plans.quarantine import (
    decode_quarantine,
    redrive,
    topic_decode_as_written,
)
from chatmere.plans.republish import records_encode_publish, republish
from chatmere.records import (
    CHANNEL_ID_COL,
    CHAT_TOPIC,
    CHATTER_ID_COL,
    EVENT_ORDER,
    NOTICE_TOPIC,
    TOPICS,
    UPDATE_TOPIC,
)
from chatmere.sinks.tables import CHAT_MESSAGES_SPEC, QUARANTINE_SPEC
from chatmere.sources.registry import SchemaRegistry
from chatmere.sources.topics import TopicArchive
from chatmere.streaming.consume import chat_consume_latest_schema
from chatmere.streaming.feed import feed_normalize_publish
from chatmere.streaming.ingest import (
    channel_update_ingest,
    chat_stream_ingest,
    chat_windowed_ingest,
    notification_ingest,
)
from chatmere.streaming.monitor import live_topic_monitor
from chatmere.streaming.tail import topic_tail_archive
from tests.by_hand import event_time, flatten_record, hex_or_none, deduplicate_messages
from tests.comparing import assert_same_rows, connect_duckdb
from tests.made_up import LONG_IDS, add_file, chat, frame, read_rows, make_topic_record
from tests.plain_avro import ReferenceRegistry


def read_decodable_records(data_dir: str, topic: str | None = None) -> list[dict]:
    return [
        row | flatten_record(row["record"])
        for row in ReferenceRegistry(data_dir).log(topic)
        if row["record"]
    ]


def make_archive(spark, data_dir, records: list[dict]) -> TopicArchive:
    return TopicArchive(spark, add_file(data_dir, "topic_log", records))


def test_backfill_loads_all_decodable_records_with_stream_id(spark, any_dir):
    expected = [
        row
        for row in read_decodable_records(any_dir, CHAT_TOPIC)
        if row["stream_id"] is not None
    ]
    assert_same_rows(chat_backfill(spark, any_dir), expected)


def test_backfill_rerun_duplicates_valid_rows_but_not_quarantined_rows(
    spark, lake, registry, plain, tmp_path
):
    rows = [chat(0), chat(1, stream_id=""), chat(2, stream_id=None), chat(3)]
    records = [make_topic_record(plain, CHAT_TOPIC, row) for row in rows]
    records[3]["record_value"] = b"broken on purpose"
    source = make_archive(spark, tmp_path, records)
    table = lake.table(CHAT_MESSAGES_SPEC)

    first_result = backfill(source, registry, table)
    second_result = backfill(source, registry, table)

    assert (
        first_result.valid_rows,
        len(first_result.sample),
        first_result.table_rows,
    ) == (2, 2, 2)
    assert (second_result.valid_rows, second_result.table_rows) == (2, 4)
    quarantined_df = (
        table.companion(QUARANTINE_SPEC)
        .read()
        .select("log_offset", "error", "record_value")
    )
    assert_same_rows(quarantined_df, [(3, "bad_header", b"broken on purpose")])


def test_backfill_loads_oversized_partition_values(
    spark, lake, registry, plain, tmp_path
):
    records = [
        make_topic_record(
            plain, CHAT_TOPIC, chat(offset, broadcaster_user_id=channel_id)
        )
        for offset, channel_id in enumerate(LONG_IDS)
    ]
    backfill(
        make_archive(spark, tmp_path, records), registry, lake.table(CHAT_MESSAGES_SPEC)
    )
    assert_same_rows(
        lake.table(CHAT_MESSAGES_SPEC).read().select(CHANNEL_ID_COL),
        [(channel_id,) for channel_id in LONG_IDS],
    )


def test_backfill_without_valid_rows_creates_no_table(
    spark, lake, registry, plain, tmp_path
):
    source = make_archive(
        spark, tmp_path, [make_topic_record(plain, CHAT_TOPIC, chat(0, stream_id=None))]
    )
    table = lake.table(CHAT_MESSAGES_SPEC)
    assert backfill(source, registry, table).table_rows is None
    assert not table.exists()


def test_redrive_recovers_records_quarantined_for_unknown_schema(
    spark, lake, registry, plain, tmp_path
):
    records = [
        make_topic_record(plain, CHAT_TOPIC, chat(version), version)
        for version in (1, 2, 3)
    ]
    records[1]["record_value"] += b"broken on purpose"
    table = lake.table(CHAT_MESSAGES_SPEC)
    recovered_archive = TopicArchive(spark, lake.path("recovered"))
    backfill(
        make_archive(spark, tmp_path, records),
        SchemaRegistry((registry.latest(CHAT_TOPIC),)),
        table,
    )

    for _ in range(2):
        redrive(table.companion(QUARANTINE_SPEC), registry, recovered_archive)
    backfill(recovered_archive, registry, table)
    assert_same_rows(table.read().select("message_id"), [("m1",), ("m3",)])


def test_landing_raises_on_row_count_mismatch(spark, lake, registry, plain, tmp_path):
    records = [
        make_topic_record(plain, CHAT_TOPIC, row)
        for row in (chat(0), chat(1, stream_id=None))
    ]
    with pytest.raises(
        RowCountMismatchError, match="2 chat records were published, but 1 landed"
    ):
        land_published_chat(
            make_archive(spark, tmp_path, records),
            registry,
            lake.table(CHAT_MESSAGES_SPEC),
        )


def test_sample_returns_two_valid_rows_with_total_valid_count(spark, odd_dir):
    valid_rows = [
        row
        for row in read_rows(odd_dir, "chat_records")
        if row["stream_id"] is not None
    ]
    candidate_rows = {
        (r["broadcaster_user_name"], r["message_text"], r["timestamp"], len(valid_rows))
        for r in valid_rows
    }
    sample = source_sample(spark, odd_dir).collect()
    assert len(sample) == 2 and set(map(tuple, sample)) <= candidate_rows


def test_stream_ingest_starts_from_latest_committed_group_offsets(spark, any_dir):
    commits = sorted(
        read_rows(any_dir, "group_offsets"),
        key=lambda c: (c["committed_at"], c["next_offset"]),
    )
    starting_offsets = {
        commit["partition_id"]: commit["next_offset"]
        for commit in commits
        if (commit["group_id"], commit["topic"]) == ("stream_ingest", CHAT_TOPIC)
    }
    started_at = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    ingested_df = chat_stream_ingest(spark, any_dir)

    expected = [
        r
        for r in read_decodable_records(any_dir, CHAT_TOPIC)
        if r["log_offset"] >= starting_offsets.get(r["partition_id"], 0)
    ]
    assert_same_rows(ingested_df.drop("processing_time"), expected)
    assert all(
        row[0] >= started_at for row in ingested_df.select("processing_time").collect()
    )


def test_windowed_ingest_skips_backlog_and_deduplicates_per_minute(spark, any_dir):
    max_backlog_offsets = defaultdict(lambda: -1)
    for row in ReferenceRegistry(any_dir).log(CHAT_TOPIC):
        if row["arrival_ts"] < datetime(2025, 3, 5):
            max_backlog_offsets[row["partition_id"]] = max(
                max_backlog_offsets[row["partition_id"]], row["log_offset"]
            )
    expected = {
        (repr(row["record"]), window_start): row | {"window_start": window_start}
        for row in read_decodable_records(any_dir, CHAT_TOPIC)
        if row["log_offset"] > max_backlog_offsets[row["partition_id"]]
        for window_start in [row["arrival_ts"].replace(second=0, microsecond=0)]
    }
    ingested_df = chat_windowed_ingest(spark, any_dir)
    assert_same_rows(
        ingested_df.filter("processing_time >= window_start").drop("processing_time"),
        [*expected.values()],
    )


@pytest.mark.parametrize(
    "query, topic",
    [(notification_ingest, NOTICE_TOPIC), (channel_update_ingest, UPDATE_TOPIC)],
)
def test_notification_and_update_ingest_preserve_partitions_and_offsets(
    spark, any_dir, query, topic
):
    assert_same_rows(query(spark, any_dir), read_decodable_records(any_dir, topic))


def test_consumer_reads_all_versions_with_latest_schema(spark, any_dir):
    consumed_df = chat_consume_latest_schema(spark, any_dir)
    expected = [
        dict.fromkeys(consumed_df.columns)
        | row
        | {"readable": not row["error"]}
        | (flatten_record(row["record"]) if row["record"] else {})
        for row in ReferenceRegistry(any_dir).log(CHAT_TOPIC)
    ]
    assert_same_rows(consumed_df, expected)


def test_records_are_decoded_with_writer_schema(spark, any_dir):
    def build_expected_row(row: dict) -> dict:
        if row["error"]:
            return row | {
                "schema_id": None,
                "record_json": None,
                "raw_hex": hex_or_none(row["record_value"]),
            }
        record_json = json.dumps(
            row["written"], ensure_ascii=False, separators=(",", ":")
        )
        return row | {"record_json": record_json, "raw_hex": None}

    assert_same_rows(
        topic_decode_as_written(spark, any_dir),
        [*map(build_expected_row, ReferenceRegistry(any_dir).log())],
    )


def test_quarantine_contains_exactly_the_undecodable_records(spark, any_dir):
    undecodable_rows = [row for row in ReferenceRegistry(any_dir).log() if row["error"]]
    expected = [
        row | {"value_hex": hex_or_none(row["record_value"])}
        for row in undecodable_rows
    ]
    assert {row["error"] for row in expected} == {
        "no_value",
        "bad_header",
        "unknown_schema",
        "bad_body",
    }
    assert_same_rows(decode_quarantine(spark, any_dir), expected)


def test_routing_audit_reports_null_mismatched_and_multi_partition_keys(spark, any_dir):
    rows_by_stream = defaultdict(list)
    for row in read_decodable_records(any_dir):
        rows_by_stream[
            row["topic"], f"{row['broadcaster_user_id']}_{row['stream_id']}"
        ].append(row)
    expected = []
    for (topic, expected_key), rows in rows_by_stream.items():
        record_keys = [row["record_key"] for row in rows]
        null_count = record_keys.count(None)
        match_count = record_keys.count(expected_key.encode())
        partition_count = len({row["partition_id"] for row in rows})
        if match_count < len(rows) or partition_count > 1:
            expected.append(
                (
                    topic,
                    expected_key,
                    len(rows),
                    null_count,
                    len(rows) - null_count - match_count,
                    partition_count,
                )
            )
    assert_same_rows(key_routing_audit(spark, any_dir), expected)


def test_partition_sizing_distributes_keys_by_crc32(spark, any_dir):
    distributions = defaultdict(Counter)
    for row in read_rows(any_dir, "topic_log"):
        for partition_count in (
            PARTITION_COUNTS if row["record_key"] is not None else ()
        ):
            distributions[row["topic"], partition_count][
                zlib.crc32(row["record_key"]) % partition_count
            ] += 1
    expected = [
        (
            topic,
            partition_count,
            len(sizes),
            max(sizes.values()),
            max(sizes.values()) * partition_count / sizes.total(),
        )
        for (topic, partition_count), sizes in distributions.items()
    ]
    assert_same_rows(partition_count_sizing(spark, any_dir), expected)


def test_monitor_counts_undecodable_and_outdated_schema_records(spark, any_dir):
    reference_registry = ReferenceRegistry(any_dir)
    rows_by_topic_hour = defaultdict(list)
    for row in reference_registry.log():
        rows_by_topic_hour[
            row["topic"], row["arrival_ts"].replace(minute=0, second=0, microsecond=0)
        ].append(row)
    expected = []
    for (topic, hour), rows in rows_by_topic_hour.items():
        decodable_rows = [row for row in rows if not row["error"]]
        outdated_count = sum(
            row["schema_id"] != reference_registry.entry(topic)["schema_id"]
            for row in decodable_rows
        )
        error_count = len(rows) - len(decodable_rows)
        expected.append(
            (
                topic,
                hour,
                len(rows),
                error_count,
                outdated_count,
                error_count / len(rows),
            )
        )
    assert_same_rows(live_topic_monitor(spark, any_dir), expected)


def test_republished_bytes_match_reference_encoding(spark, any_dir, plain):
    expected = {
        (
            topic,
            row["partition_id"],
            row["log_offset"],
            key.decode(),
            hex_or_none(value),
        )
        for topic, dataset in zip(
            TOPICS, ("chat_records", "notice_records", "update_records")
        )
        for row in read_rows(any_dir, dataset)
        for record in [make_topic_record(plain, topic, row)]
        for key, value in [(record["record_key"], record["record_value"])]
    }
    assert_same_rows(records_encode_publish(spark, any_dir), list(expected))


def test_republish_partitions_by_key_and_is_idempotent(spark, registry, tmp_path):
    rows = [chat(n, stream_id=f"s{n % 9}", partition_id=n % 4) for n in range(40)]
    target = TopicArchive(spark, str(tmp_path / "topics"))
    for batch in (rows[:25], rows):
        republish({CHAT_TOPIC: frame(spark, "chat_records", batch)}, registry, target)
    assignments = target.scan().select("record_key", "partition_id").collect()
    assert (
        len(assignments),
        len(set(assignments)),
        len({row.partition_id for row in assignments}),
    ) == (40, 9, 3)


def test_republish_to_non_empty_topic_keeps_records_with_overlapping_or_extreme_offsets(
    spark, registry, plain, tmp_path
):
    target = TopicArchive(spark, str(tmp_path / "topics"))
    target.copy(
        frame(
            spark,
            "topic_log",
            [make_topic_record(plain, CHAT_TOPIC, chat(n)) for n in range(3)],
        )
    )
    source_positions = [(0, 0), (0, 1), (70_000, 2**47), (-1, 2**63 - 1), (-1, -5)]
    for text in ("one source", "another source", "one source"):
        rows = [
            chat(offset, partition_id=partition, message_text=text)
            for partition, offset in source_positions
        ]
        republish({CHAT_TOPIC: frame(spark, "chat_records", rows)}, registry, target)
    published_df = target.scan_published()
    assert_same_rows(
        published_df.select("source_partition", "source_offset"),
        [(None, None)] * 3 + source_positions * 2,
    )
    assert published_df.select("log_offset").distinct().count() == 13


def test_large_topic_partition_is_published_by_multiple_tasks(spark, tmp_path):
    # Synthetic, incompressible 1 KiB values, about 160 MiB in total.
    value_col = concat(
        *[unhex(sha2(expr(f"string(id * 16 + {n})"), 512)) for n in range(16)]
    )
    records_df = spark.range(0, 160_000, 1, 16).select(
        lit(CHAT_TOPIC).alias("topic"),
        localtimestamp().alias("arrival_ts"),
        lit(b"c_s").alias("record_key"),
        value_col.alias("record_value"),
        *[
            expr("id div 160000").alias(name)
            for name in ("partition_id", "source_partition")
        ],
        *[col("id").alias(name) for name in ("source_offset", "source_checksum")],
    )
    target = TopicArchive(spark, str(tmp_path / "topics"))
    target.publish(records_df)
    file_sizes = [path.stat().st_size for path in tmp_path.rglob("*.parquet")]
    assert len(file_sizes) >= 3 and max(file_sizes) < 80 * 1024**2
    assert_same_rows(
        target.scan().agg(count("*"), count_distinct("log_offset")),
        [(160_000, 160_000)],
    )


def test_migration_reencodes_with_latest_schema_in_source_order(spark, any_dir, plain):
    expected = [
        (
            f"migrated_{row['topic']}",
            row["partition_id"],
            row["log_offset"],
            row["writer_version"],
        )
        + (reencoded["record_key"].decode(), hex_or_none(reencoded["record_value"]))
        for row in read_decodable_records(any_dir)
        for reencoded in [make_topic_record(plain, row["topic"], row["record"])]
    ]
    rows = migration.topic_schema_migration(spark, any_dir).collect()
    assert sorted(row[:6] for row in rows) == sorted(expected)
    assert len({(row.topic, row.log_offset) for row in rows}) == len(rows)
    assert all(
        row.partition_id == zlib.crc32(row.record_key.encode()) % 3 for row in rows
    )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.topic, row.source_partition, row.log_offset)
    )


def test_migration_is_idempotent_and_raises_on_content_mismatch(
    spark, lake, registry, plain, tmp_path, monkeypatch
):
    source = make_archive(
        spark, tmp_path, [make_topic_record(plain, CHAT_TOPIC, chat(0), version=1)]
    )
    target = TopicArchive.create(spark, lake.path("new"))
    original_encode = migration.for_publishing

    def run_migration(target_topic: str) -> None:
        migration.migrate(
            source,
            target,
            registry,
            {CHAT_TOPIC: target_topic},
            lake.table(QUARANTINE_SPEC),
        )

    for _ in range(2):
        run_migration("intact")
    assert target.scan().count() == 1
    monkeypatch.setattr(
        migration,
        "for_publishing",
        lambda df, *args: original_encode(df.replace("hi", "ho"), *args),
    )
    with pytest.raises(migration.MigrationMismatchError):
        run_migration("changed")


def test_tail_archive_writes_records_after_backlog_in_four_ordered_batches(
    spark, any_dir
):
    log_rows = read_rows(any_dir, "topic_log")
    max_backlog_offsets = defaultdict(lambda: -1)
    for row in sorted(log_rows, key=lambda row: row["log_offset"]):
        if row["arrival_ts"] < datetime(2025, 3, 5):
            max_backlog_offsets[row["topic"], row["partition_id"]] = row["log_offset"]
    tail_rows = sorted(
        (
            r["topic"],
            r["partition_id"],
            r["log_offset"],
            r["arrival_ts"],
            *map(hex_or_none, (r["record_key"], r["record_value"])),
        )
        for r in log_rows
        if r["log_offset"] > max_backlog_offsets[r["topic"], r["partition_id"]]
    )
    batch_size = -(-len(tail_rows) // 4)
    assert_same_rows(
        topic_tail_archive(spark, any_dir),
        [(*row, n // batch_size + 1) for n, row in enumerate(tail_rows)],
    )


def test_incremental_curated_refresh_matches_full_build(spark, any_dir):
    def read_sorted_events(topic: str) -> list[dict]:
        rows = [
            row | {"event_time": event_time(row["timestamp"])}
            for row in read_decodable_records(any_dir, topic)
        ]
        return sorted(
            (row for row in rows if row["event_time"]),
            key=lambda row: [row[name] for name in EVENT_ORDER],
        )

    def lookup_as_of(message: dict, events: list[dict], *join_keys: str) -> dict:
        matching_events = [
            row
            for row in events
            if all(row[key] and row[key] == message[key] for key in join_keys)
        ]
        return [
            {},
            *(
                row
                for row in matching_events
                if message["event_time"] and row["event_time"] <= message["event_time"]
            ),
        ][-1]

    updates = read_sorted_events(UPDATE_TOPIC)
    subscriptions = [
        row
        for row in read_sorted_events(NOTICE_TOPIC)
        if row["notice_type"] in ("sub", "resub")
    ]
    expected = [
        message
        | {
            name: channel_state.get(name)
            for name in ("title", "language", "category_id")
        }
        | {
            "last_sub_at": lookup_as_of(
                message, subscriptions, CHANNEL_ID_COL, CHATTER_ID_COL
            ).get("event_time")
        }
        for message in deduplicate_messages(read_decodable_records(any_dir, CHAT_TOPIC))
        for channel_state in [lookup_as_of(message, updates, CHANNEL_ID_COL)]
    ]
    assert_same_rows(topics_to_curated(spark, any_dir), expected)


def test_republish_raises_on_missing_required_field(spark, registry, tmp_path):
    invalid_df = frame(spark, "chat_records", [chat(0, timestamp=None)])
    with pytest.raises(Exception, match="a record for chat_messages lacks timestamp"):
        republish(
            {CHAT_TOPIC: invalid_df},
            registry,
            TopicArchive(spark, str(tmp_path / "topics")),
        )


def test_published_feed_matches_reference_flattening_and_encoding(
    spark, any_dir, plain
):
    accepted_envelopes = connect_duckdb(any_dir).sql(
        f"""SELECT receipt_id, topic, stream_id, received_at, payload
        FROM ({ENVELOPES_SQL}) JOIN ({LIVE_CHANNELS_SQL}) ON broadcaster_user_id = user_id
        WHERE reason IS NULL AND status = 'live'"""
    )
    expected = []
    for (
        receipt_id,
        topic,
        stream_id,
        received_at,
        payload,
    ) in accepted_envelopes.fetchall():
        envelope = json.loads(
            payload,
            object_hook=lambda obj: {k: v for k, v in obj.items() if v is not None},
        )
        event = envelope["event"]
        message = envelope["event"].get("message", {})
        record = (
            {field["name"]: "" for field in plain.entry(topic)["schema"]["fields"]}
            | {
                "notice_type": None,
                "badges": [],
                "resub": {},
                "content_classification_labels": [],
            }
            | event
            | {
                f"subscription_{name}": envelope["subscription"].get(name)
                for name in ("id", "type")
            }
            | {"stream_id": stream_id, "timestamp": received_at.isoformat()}
            | {"message_text": message.get("text", "")}
            | {
                "message_type": next(iter(message.get("fragments", [])), {}).get(
                    "type", ""
                )
            }
        )
        key = f"{event['broadcaster_user_id']}_{stream_id}"
        expected.append(
            (receipt_id, topic, key, hex_or_none(plain.frame(topic, record)))
        )
    assert {row[1] for row in expected} == set(TOPICS)
    assert_same_rows(feed_normalize_publish(spark, any_dir), expected)
