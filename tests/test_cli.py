"""CLI tests that run and chain jobs as an operator would."""

import json
import shlex

import pytest

from chatmere.cli import main
from chatmere.cli.commands import COMMANDS
from chatmere.cli.options import OPTIONS, Invocation, build_parser, command_name
from chatmere.maintenance.retention import RETAINED_CHAT_SPEC
from chatmere.queries import QUERIES
from chatmere.records import CHAT_TOPIC
from chatmere.sinks.tables import CHAT_MESSAGES_SPEC, QUARANTINE_SPEC, RAW_MESSAGES_SPEC
from chatmere.sources.topics import TopicArchive
from tests.comparing import assert_same_rows
from tests.made_up import add_file, chat, make_envelope, make_topic_record


@pytest.fixture
def cli(spark):
    return lambda command_line: main(shlex.split(command_line))


def test_list_describes_every_query(cli, capsys):
    cli("list")
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_every_option_belongs_to_a_command():
    assert {
        option for options in COMMANDS.values() for option in options
    } == OPTIONS.keys()


def test_run_saves_result_and_fails_if_output_exists(spark, cli, data_dir, tmp_path):
    command_line = f"run topic_inventory --data {data_dir} --save {tmp_path}/out"
    cli(command_line)
    expected = QUERIES["topic_inventory"](spark, data_dir).collect()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli(command_line)


def test_maintenance_command_exits_on_missing_table(cli, lake, odd_dir):
    table_args = f"--lake {lake.root} --database {lake.database} --table mistyped"
    with pytest.raises(SystemExit, match="no table"):
        cli(
            f"erase-closed --layout raw_messages --accounts {odd_dir}/user_accounts.parquet {table_args}"
        )


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_runs_on_empty_input(cli, lake, empty_dir, tmp_path, command):
    dataset_by_option = {
        "--feed": "event_feed",
        "--targets": "target_channels",
        "--accounts": "user_accounts",
        "--streams": "live_streams",
        "--schemas": "schema_versions",
        "--commits": "group_offsets",
        "--chat": "chat_records",
        "--notices": "notice_records",
        "--updates": "update_records",
    }
    option_values = {
        option: f"{empty_dir}/{name}.parquet"
        for option, name in dataset_by_option.items()
    } | {
        "--topics": TopicArchive.create(lake.spark, lake.path("topics")).path,
        "--output": tmp_path / "output",
        "--progress": tmp_path / "progress",
        "--lake": lake.root,
        "--database": lake.database,
        "--layout": "raw_messages",
        "--start": "2025-03-08",
        "--end": "2025-03-09",
        "--cutoff": "2025-03-09",
        "--new-topic": "moved",
        "--batch-records": 10,
        "--data": f"{empty_dir} source_sample",
        "--drain": "",
    }
    for spec in (
        CHAT_MESSAGES_SPEC,
        QUARANTINE_SPEC,
        RAW_MESSAGES_SPEC,
        RETAINED_CHAT_SPEC,
    ):
        lake.table(spec).ensure()
    args = [
        f"{option} {option_values[option]}"
        for option in COMMANDS[command]
        if option in option_values
    ]
    cli(" ".join([command_name(command), *args]))


def test_subject_option_overrides_default_subject(cli, lake, data_dir, plain, tmp_path):
    log_path = add_file(
        tmp_path,
        "topic_log",
        [make_topic_record(plain, CHAT_TOPIC, chat(0)) | {"topic": "renamed"}],
    )
    source_args = f"--topics {log_path} --schemas {data_dir}/schema_versions.parquet --topic renamed"
    cli(
        f"backfill {source_args} --subject chat_messages-value --lake {lake.root} --database {lake.database}"
    )
    assert_same_rows(
        lake.table(CHAT_MESSAGES_SPEC).read().select("message_id"), [("m0",)]
    )


def test_source_options_are_passed_to_kafka(spark):
    command_line = "decode --topics kafka://broker.example:9092 --source-option maxOffsetsPerTrigger 9"
    options = build_parser(COMMANDS).parse_args(
        f"{command_line} --schemas s --output o --progress p".split()
    )
    assert (
        Invocation(options)
        .topics()
        .stream_options(CHAT_TOPIC, None)["maxOffsetsPerTrigger"]
        == "9"
    )


def test_json_lines_to_tables_end_to_end(spark, cli, lake, odd_dir, tmp_path):
    # Synthetic feed with a duplicate message and a truncated payload.
    payloads = [
        make_envelope(chatter_user_id="1"),
        make_envelope(chatter_user_id="1"),
        "{",
    ]
    lines = [
        json.dumps(
            {
                "receipt_id": index,
                "received_at": "2025-03-16T21:00:00.000001",
                "payload": payload,
            }
        )
        for index, payload in enumerate(payloads)
    ]
    (tmp_path / "feed.json").write_text("\n".join(lines))
    topic_args = (
        f"--topics {tmp_path}/topics --schemas {odd_dir}/schema_versions.parquet"
    )
    lake_args = f"--lake {lake.root} --database {lake.database}"
    drain_args = f"--drain --progress {tmp_path}/progress"

    cli(
        f"publish-feed --feed {tmp_path}/feed.json --feed-format json {topic_args} {lake_args} {drain_args}/publish"
        f" --targets {odd_dir}/target_channels.parquet --accounts {odd_dir}/user_accounts.parquet"
        f" --streams {odd_dir}/live_streams.parquet"
    )
    cli(f"backfill {topic_args} {lake_args} --table dated")
    cli(f"reconcile {topic_args} {lake_args} --table dated --save {tmp_path}/report")
    cli(f"ingest-chat {topic_args} {lake_args} {drain_args}/ingest")
    cli(f"upgrade-raw {lake_args}")
    cli(
        f"ingest-windowed {topic_args} {lake_args} --table raw_messages --first-start 2025-01-01 {drain_args}/windowed"
    )
    cli(f"compact --layout raw_messages_windowed {lake_args} --table raw_messages")
    cli(f"decode {topic_args} --output {tmp_path}/chat {drain_args}/decode")
    cli(f"live-minutes --chat {tmp_path}/chat {lake_args} {drain_args}/minutes")

    def read_table(name: str):
        return spark.table(f"{lake.database}.{name}")

    assert_same_rows(
        read_table("rejected_envelopes").select("reason"), [("malformed",)]
    )
    assert_same_rows(
        read_table("dated").select("stream_id", "source_timestamp"),
        [("10", "2025-03-16T21:00:00.000001")] * 2,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), [("7", "2025-03-16", 2, 2, 0, 0)]
    )
    assert_same_rows(
        read_table("raw_messages").selectExpr("window_start IS NULL"),
        [(True,), (True,), (False,)],
    )
    assert len(read_table("raw_messages").inputFiles()) == 1
    assert_same_rows(
        read_table("minute_counts").select("n_messages", "n_chatters"), [(1, 1)]
    )
