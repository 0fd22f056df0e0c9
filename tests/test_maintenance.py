"""Tests for load and maintenance jobs: idempotency, failure recovery and minimal file rewrites."""

import json
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from chatmere.audits.reconciliation import compare_with_table
from chatmere.maintenance.erasure import ErasureIncompleteError, erase_closed_accounts
from chatmere.maintenance.repair import (
    DAILY_CHAT_SPEC,
    late_partition_repair,
    load_on_time_rows,
    repair_late_rows,
)
from chatmere.maintenance.retention import (
    EXPIRED_TOTALS_SPEC,
    RETAINED_CHAT_SPEC,
    compute_daily_totals,
    expire_rows,
    append_retained_chat,
)
from chatmere.maintenance.upgrade import evolve_schema
from chatmere.operators.projection import to_dated_records, to_storage_schema
from chatmere.plans.curated import CURATED_CHAT_SPEC, refresh_curated
from chatmere.plans.history import CHANNEL_HISTORY_SPEC, merge_updates
from chatmere.plans.incremental import (
    CHAT_DELIVERIES_SPEC,
    COMPLETED_RUNS_SPEC,
    load_new_rows,
)
from chatmere.plans.keyed import LATEST_MESSAGES_SPEC, NULL_KEYS_SPEC, upsert_chat
from chatmere.plans.transcripts import export_transcripts
from chatmere.records import CHANNEL_ID_COL, CHAT_TOPIC, NOTICE_TOPIC, UPDATE_TOPIC
from chatmere.session import scoped_settings
from chatmere.sinks.lake import LakeTable, SchemaMismatchError
from chatmere.sinks.tables import (
    CHAT_MESSAGES_SPEC,
    LANDING_SPECS,
    QUARANTINE_SPEC,
    RAW_MESSAGES_SPEC,
    RAW_MESSAGES_WINDOWED_SPEC,
)
from chatmere.sources.datasets import Datasets
from chatmere.sources.topics import TopicArchive
from chatmere.streaming.all_topics import load_topics
from tests.comparing import assert_same_rows, list_data_files
from tests.failures import failing
from tests.made_up import (
    LONG_IDS,
    add_file,
    time_after_noon,
    chat,
    frame,
    notice,
    make_topic_record,
    update,
)
from tests.measuring import rows_moved

SECONDS_PER_DAY = 86_400


def make_raw_messages(spark, rows: list[dict]):
    stored_df = to_storage_schema(frame(spark, "chat_records", rows)).withColumnRenamed(
        "arrival_ts", "processing_time"
    )
    return stored_df.select(*RAW_MESSAGES_SPEC.columns)


def read_values_on_disk(lake, table: LakeTable, column: str) -> set:
    """Return a column's distinct values across all of a table's files: live, superseded and staged."""
    paths = Path(lake.root, lake.database).glob(f"{table.spec.name}*/**/*.parquet")
    return {
        row[column]
        for path in paths
        for row in pq.ParquetFile(path).read().to_pylist()
        if column in row
    }


@pytest.fixture
def fragmented(spark, lake):
    table = lake.table(RAW_MESSAGES_SPEC).ensure()
    table.append(make_raw_messages(spark, [chat(9, stream_id="whole")]))
    for _ in range(2):
        table.append(
            make_raw_messages(
                spark, [chat(0, stream_id=stream_id) for stream_id in ("", None, "s")]
            )
        )
    return table


def test_erasure_deletes_rows_from_disk_idempotently_and_preserves_other_data(
    spark, lake
):
    chatters_by_channel = {
        "mixed": ["7", "007", "007", "", None],
        "gone": ["8"],
        "clean": ["7"],
    }
    rows = [
        chat(0, broadcaster_user_id=channel, chatter_user_id=chatter)
        for channel, chatters in chatters_by_channel.items()
        for chatter in chatters
    ]
    table = lake.table(RAW_MESSAGES_SPEC).ensure()
    table.append(make_raw_messages(spark, rows))
    unaffected_files = {path for path in list_data_files(table) if "clean" in str(path)}
    accounts_df = frame(spark, "user_accounts", [{"user_id": "7", "login": "seven"}])

    report_df = erase_closed_accounts(table, accounts_df)
    assert_same_rows(
        report_df, [("mixed", 3, 2, 1), ("gone", 0, 1, 1), ("clean", 1, 0, 0)]
    )
    files = list_data_files(table)
    assert (
        read_values_on_disk(lake, table, "chatter_user_id") == {"7", "", None}
        and unaffected_files < files
    )

    assert_same_rows(
        erase_closed_accounts(table, accounts_df),
        [("mixed", 3, 0, 0), ("clean", 1, 0, 0)],
    )
    assert list_data_files(table) == files


def test_erasure_fails_if_rows_remain(spark, fragmented, monkeypatch):
    monkeypatch.setattr(LakeTable, "rewrite_partitions", lambda *args: None)
    with pytest.raises(ErasureIncompleteError):
        erase_closed_accounts(fragmented, frame(spark, "user_accounts", []))


def test_erasure_fails_if_rows_remain_in_staging_from_failed_run(spark, lake):
    table = lake.table(RAW_MESSAGES_SPEC).ensure()
    df = make_raw_messages(spark, [chat(0)])
    with failing(LakeTable, "_finish_rewrite"):
        table.rewrite_partitions(df, df)
    with pytest.raises(ErasureIncompleteError, match="raw_messages-rewrites"):
        erase_closed_accounts(table, frame(spark, "user_accounts", []))


@pytest.mark.parametrize("step", ["append", "_finish_rewrite"])
def test_retried_expiry_counts_each_row_once_and_leaves_no_expired_rows_on_disk(
    spark, lake, step
):
    table = lake.table(RETAINED_CHAT_SPEC)
    totals_table = lake.table(EXPIRED_TOTALS_SPEC)
    rows = [
        chat(0),
        chat(0),
        chat(1, timestamp="junk"),
        chat(2, SECONDS_PER_DAY),
        chat(3, SECONDS_PER_DAY, timestamp="junk"),
    ]
    append_retained_chat(frame(spark, "chat_records", rows), table)
    unaffected_files = {
        path for path in list_data_files(table) if "2025-03-07" in str(path)
    }
    with failing(LakeTable, step, after=True):
        expire_rows(table, totals_table, "2025-03-07")
    append_retained_chat(
        frame(spark, "chat_records", [chat(4, message_text="é")]), table
    )
    for _ in range(2):
        expire_rows(table, totals_table, "2025-03-07")
    assert_same_rows(
        compute_daily_totals(table, totals_table),
        [
            ("c", time_after_noon(0).date(), 0, 4, 8),
            ("c", time_after_noon(SECONDS_PER_DAY).date(), 2, 0, 0),
        ],
    )
    assert read_values_on_disk(lake, table, "log_offset") == {
        2,
        3,
    } and unaffected_files < list_data_files(table)


def test_expiry_statement_count_is_independent_of_channel_count(spark, lake, tmp_path):
    statement_counts = []
    for num_channels in (2, 30):
        table = lake.table(replace(RETAINED_CHAT_SPEC, name=f"chat_of_{num_channels}"))
        expired_rows = [
            chat(n, broadcaster_user_id=str(n), timestamp="junk")
            for n in range(num_channels)
        ]
        append_retained_chat(
            frame(
                spark,
                "chat_records",
                [*expired_rows, chat(99, SECONDS_PER_DAY, timestamp="junk")],
            ),
            table,
        )
        unaffected_files = {
            path
            for path in list_data_files(table)
            if path.parent.name == f"{CHANNEL_ID_COL}=c"
        }
        with rows_moved(spark, tmp_path) as metrics:
            expire_rows(table, table.companion(EXPIRED_TOTALS_SPEC), "2025-03-07")
        statement_counts.append(metrics.statements)
        assert (
            read_values_on_disk(lake, table, "log_offset") == {99}
            and list_data_files(table) == unaffected_files
        )
        assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 1
    assert statement_counts[0] == statement_counts[1]
    assert (
        spark.sql(f"SHOW TABLES IN {lake.database}").filter("NOT isTemporary").count()
        == 4
    )


def test_schema_evolution_adds_column_without_rewriting_files(spark, fragmented):
    files = list_data_files(fragmented)
    windowed_df = make_raw_messages(spark, [chat(1)]).withColumn(
        "window_start", col("processing_time")
    )
    with pytest.raises(SchemaMismatchError):
        fragmented.append(windowed_df)

    evolve_schema(fragmented, RAW_MESSAGES_WINDOWED_SPEC)
    evolved_table = evolve_schema(fragmented, RAW_MESSAGES_WINDOWED_SPEC)
    assert list_data_files(evolved_table) == files
    evolved_table.append(windowed_df)
    assert_same_rows(
        spark.table(fragmented.name).groupBy("window_start").count(),
        [(None, 7), (time_after_noon(0), 1)],
    )
    with pytest.raises(SchemaMismatchError):
        evolve_schema(evolved_table, RAW_MESSAGES_SPEC)


def test_repair_is_idempotent_and_rewrites_only_partitions_with_late_rows(spark, lake):
    rows = [
        chat(0),
        chat(1, arrival_ts=time_after_noon(SECONDS_PER_DAY)),
        chat(2, SECONDS_PER_DAY),
        chat(3, 2 * SECONDS_PER_DAY, arrival_ts=time_after_noon(3 * SECONDS_PER_DAY)),
    ]
    source_df = frame(spark, "chat_records", rows)
    table = lake.table(DAILY_CHAT_SPEC)
    load_on_time_rows(source_df, table)
    files_before = list_data_files(table)

    assert repair_late_rows(source_df, table) == 2
    files_after = list_data_files(table)
    assert [path.parent.name for path in files_before & files_after] == [
        "event_date=2025-03-07"
    ]
    assert (
        repair_late_rows(source_df, table) == 0
        and list_data_files(table) == files_after
    )
    assert_same_rows(table.read().select("log_offset"), [(0,), (1,), (2,), (3,)])


def test_repair_reads_staged_rows_once(spark, lake, tmp_path):
    late_rows = [
        chat(
            n, broadcaster_user_id=channel, arrival_ts=time_after_noon(SECONDS_PER_DAY)
        )
        for n, channel in enumerate(["c", "", None], 500)
    ]
    table = lake.table(DAILY_CHAT_SPEC)
    load_on_time_rows(
        frame(spark, "chat_records", [chat(n) for n in range(500)]), table
    )
    with rows_moved(spark, tmp_path) as metrics:
        assert repair_late_rows(frame(spark, "chat_records", 2 * late_rows), table) == 3
    assert_same_rows(
        table.read().groupBy(CHANNEL_ID_COL).count(), [("c", 501), ("", 1), (None, 1)]
    )
    # Expect one scan each of the stored log positions, the stored rows and the staged rows.
    assert metrics.read < 3.5 * 500


def test_repair_report_scans_table_once_and_counts_edge_case_rows(
    spark, lake, tmp_path
):
    late_arrival = {"arrival_ts": time_after_noon(SECONDS_PER_DAY)}
    edge_case_rows = [
        chat(500, **late_arrival),
        chat(501, broadcaster_user_id=None, **late_arrival),
        chat(502, broadcaster_user_id=""),
        chat(503, timestamp="junk", **late_arrival),
        chat(504, arrival_ts=None),
        chat(505, stream_id=None, **late_arrival),
    ]
    add_file(
        tmp_path,
        "chat_records",
        [chat(n, SECONDS_PER_DAY) for n in range(500)] + 2 * edge_case_rows,
    )
    source_df = Datasets(spark, str(tmp_path)).read("chat_records")
    table = lake.table(DAILY_CHAT_SPEC)
    with rows_moved(spark, tmp_path) as baseline_metrics:
        load_on_time_rows(source_df, table)
        repair_late_rows(source_df, table)
    with rows_moved(spark, tmp_path) as report_metrics:
        assert_same_rows(
            late_partition_repair(spark, str(tmp_path)),
            [
                ("c", "2025-03-06", 1, 2, True),
                (None, "2025-03-06", 0, 1, True),
                ("", "2025-03-06", 1, 1, False),
                ("c", None, 1, 1, False),
                ("c", "2025-03-07", 500, 500, False),
            ],
        )
    assert report_metrics.read - baseline_metrics.read < 1.5 * table.read().count()


def test_on_time_load_deduplicates_and_shuffles_non_duplicate_texts_once(
    spark, lake, tmp_path
):
    # Synthetic, incompressible message texts, 2 MB in total.
    rows = [chat(n, message_text=Random(n).randbytes(2000).hex()) for n in range(500)]
    table = lake.table(DAILY_CHAT_SPEC)
    with rows_moved(spark, tmp_path) as metrics:
        load_on_time_rows(
            frame(spark, "chat_records", [*rows, *rows[:3], chat(0)]), table
        )
    assert_same_rows(
        table.read().select("log_offset"), [(n,) for n in (0, *range(500))]
    )
    assert metrics.shuffled_bytes < 3_000_000


def test_incremental_load_picks_up_lower_offsets_and_recovers_from_failed_run(
    spark, lake
):
    table = lake.table(CHAT_DELIVERIES_SPEC)
    load_new_rows(frame(spark, "chat_records", [chat(5)]), table)
    updated_source_df = frame(
        spark,
        "chat_records",
        [
            chat(5),
            chat(2, -SECONDS_PER_DAY),
            chat(2, -SECONDS_PER_DAY),
            chat(6, stream_id=None),
        ],
    )
    with failing(LakeTable, "append", after=True):
        load_new_rows(updated_source_df, table)

    assert load_new_rows(updated_source_df, table) == 2
    assert_same_rows(table.read().select("log_offset", "run_no"), [(5, 1), (2, 2)])
    assert_same_rows(
        table.companion(COMPLETED_RUNS_SPEC).read().select("run_no"), [(1,), (2,)]
    )


def test_upsert_is_order_independent_and_quarantines_null_keys(spark, lake):
    early_batch = [
        chat(0, message_id="m"),
        chat(1, message_id=None),
        chat(1, message_id=None),
    ]
    late_batch = [
        chat(2, SECONDS_PER_DAY, message_id="m", message_text=None),
        chat(3, 2 * SECONDS_PER_DAY, message_id="m", stream_id=None),
    ]
    for name, batches in {
        "forward": (early_batch, late_batch),
        "backward": (late_batch, early_batch, late_batch),
    }.items():
        table = lake.table(replace(LATEST_MESSAGES_SPEC, name=name))
        for batch in batches:
            upsert_chat(frame(spark, "chat_records", batch), table)
        assert_same_rows(
            table.read().select("message_text", "event_date"), [(None, "2025-03-07")]
        )
        assert_same_rows(
            table.companion(NULL_KEYS_SPEC).read().select("log_offset"), [(1,), (3,)]
        )


def test_late_update_can_turn_noop_update_into_version_or_remove_version(spark, lake):
    history_table = lake.table(CHANNEL_HISTORY_SPEC)

    def merge_and_read(*updates: dict):
        merge_updates(frame(spark, "update_records", list(updates)), history_table)
        return history_table.read().select(
            "version_no", "title", "valid_from", "valid_to"
        )

    assert_same_rows(
        merge_and_read(update(0, 0, title="a"), update(1, 20, title="a")),
        [(1, "a", time_after_noon(0), None)],
    )
    assert_same_rows(
        merge_and_read(update(2, 10, title="b")),
        [
            (1, "a", time_after_noon(0), time_after_noon(10)),
            (2, "b", time_after_noon(10), time_after_noon(20)),
            (3, "a", time_after_noon(20), None),
        ],
    )
    assert_same_rows(
        merge_and_read(update(3, 10, title="a")), [(1, "a", time_after_noon(0), None)]
    )


def test_history_merge_can_be_retried_after_failure_between_appends(spark, lake):
    history_table = lake.table(CHANNEL_HISTORY_SPEC)
    first_df, second_df = (
        frame(spark, "update_records", [update(n, n * SECONDS_PER_DAY, title=str(n))])
        for n in range(2)
    )
    merge_updates(first_df, history_table)
    with failing(LakeTable, "append", call=3):
        merge_updates(second_df, history_table)
    merge_updates(second_df, history_table)
    assert_same_rows(
        history_table.read().select("version_no", "valid_to"),
        [(1, time_after_noon(SECONDS_PER_DAY)), (2, None)],
    )


def test_curated_refresh_applies_late_records_after_failed_run(
    spark, lake, registry, plain
):
    landing_tables = {topic: lake.table(spec) for topic, spec in LANDING_SPECS.items()}
    table = lake.table(CURATED_CHAT_SPEC)
    records = [
        make_topic_record(plain, CHAT_TOPIC, row) for row in (chat(0), chat(1, 20))
    ]
    load_topics(frame(spark, "topic_log", records), registry, landing_tables)
    refresh_curated(landing_tables, table)
    records.append(make_topic_record(plain, UPDATE_TOPIC, update(0, 20, title="late")))
    records.append(
        make_topic_record(
            plain, NOTICE_TOPIC, notice(0, 10, notice_type="sub", chatter_user_id="u")
        )
    )
    load_topics(frame(spark, "topic_log", records), registry, landing_tables)
    with failing(LakeTable, "append", after=True):
        refresh_curated(landing_tables, table)
    refresh_curated(landing_tables, table)
    assert_same_rows(
        table.read().select("title", "last_sub_at"),
        [(None, None), ("late", time_after_noon(10))],
    )
    assert landing_tables[CHAT_TOPIC].read().count() == 2


def test_topic_load_scans_log_once_keeps_duplicates_and_quarantines_malformed_records(
    spark, lake, registry, plain, tmp_path
):
    valid_records = [
        make_topic_record(plain, CHAT_TOPIC, chat(n)) for n in (0, *range(500))
    ]
    # Synthetic malformed record values, keyed by expected error.
    malformed_values = {
        "no_value": None,
        "bad_header": b"",
        "unknown_schema": b"\0\x7f\0\0\0",
        "bad_body": valid_records[0]["record_value"][:-1],
    }
    malformed_records = [
        valid_records[0] | {"log_offset": n, "record_value": v}
        for n, v in enumerate(malformed_values.values(), 500)
    ]
    log_df = TopicArchive(
        spark, add_file(tmp_path, "topic_log", valid_records + malformed_records)
    ).scan()
    table = lake.table(LANDING_SPECS[CHAT_TOPIC])
    for stored_count in (0, len(valid_records)):
        with rows_moved(spark, tmp_path) as metrics:
            load_topics(log_df, registry, {CHAT_TOPIC: table})
        assert_same_rows(
            table.read().select("message_id"),
            [(row["message_id"],) for row in valid_records],
        )
        quarantined_rows = (
            table.companion(QUARANTINE_SPEC)
            .read()
            .select("error", "record_value")
            .collect()
        )
        assert sorted(map(tuple, quarantined_rows)) == sorted(malformed_values.items())
        assert metrics.read < stored_count + 1.5 * len(valid_records)


def test_export_orders_lines_across_files_and_overwrites_only_exported_transcripts(
    spark, tmp_path
):
    long_stream_rows = [
        chat(n, 3600 * (60 - n), stream_id=LONG_IDS[1]) for n in range(60)
    ]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for rows in ([*long_stream_rows[:30], chat(99)], long_stream_rows):
            export_transcripts(frame(spark, "chat_records", rows), str(tmp_path))
    other_stream_files, long_stream_files = (
        sorted(directory.glob("*.json")) for directory in sorted(tmp_path.glob("*/*"))
    )
    lines = [
        json.loads(line)
        for path in long_stream_files
        for line in path.read_text().splitlines()
    ]
    assert [(line["line_no"], line["message_id"]) for line in lines] == [
        (n, f"m{60 - n}") for n in range(1, 61)
    ]
    assert len(long_stream_files) > 1 and len(other_stream_files) == 1


def test_reconciliation_counts_duplicates_in_source_and_target(spark, lake):
    def make_dated_records(*rows: dict):
        return to_dated_records(frame(spark, "chat_records", list(rows))).select(
            *CHAT_MESSAGES_SPEC.columns
        )

    table = lake.table(CHAT_MESSAGES_SPEC).ensure()
    table.append(
        make_dated_records(
            chat(0),
            chat(1),
            chat(1),
            chat(2, message_text=""),
            chat(3, broadcaster_user_id=""),
        )
    )
    source_df = make_dated_records(
        chat(0),
        chat(0),
        chat(1),
        chat(2, message_text=None),
        chat(3, broadcaster_user_id=None),
    )
    report_df = compare_with_table(source_df, table).drop("event_date")
    assert report_df.columns[0] == CHANNEL_ID_COL
    assert_same_rows(
        report_df, [("c", 4, 4, 2, 2), ("", 0, 1, 0, 1), (None, 1, 0, 1, 0)]
    )
