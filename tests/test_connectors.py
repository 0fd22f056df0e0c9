"""Kafka and Iceberg tests that run without the connector JARs."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit
from chatmere.records import (
    CHAT_TOPIC,
    LINEAGE_COLUMNS,
    TOPIC_RECORD_COLUMNS,
    to_struct_type,
)
from chatmere.scratch import get_shared_dir
from chatmere.sinks.iceberg import IcebergLake
from chatmere.sinks.tables import RAW_MESSAGES_WINDOWED_SPEC
from chatmere.sources.kafka import KafkaTopics, to_kafka_messages, to_topic_records
from chatmere.sources.offsets import get_offsets_after_backlog, get_full_offset_range
from tests.comparing import assert_same_rows
from tests.made_up import chat, frame, make_topic_record


@pytest.fixture
def records(spark, plain):
    rows = [chat(4, partition_id=1), chat(2**33, partition_id=1)]
    return frame(
        spark, "topic_log", [make_topic_record(plain, CHAT_TOPIC, row) for row in rows]
    )


def test_offset_ranges_map_to_connector_options(spark, records):
    kafka = KafkaTopics(
        spark, "broker.example:9092", options={"maxOffsetsPerTrigger": "10"}
    )
    scan_options = kafka.scan_options(CHAT_TOPIC, get_full_offset_range(records))
    assert json.loads(scan_options["assign"]) == {CHAT_TOPIC: [1]}
    assert json.loads(scan_options["startingOffsets"]) == {CHAT_TOPIC: {"1": 4}}
    assert json.loads(scan_options["endingOffsets"]) == {CHAT_TOPIC: {"1": 2**33 + 1}}

    stream_options = kafka.stream_options(
        CHAT_TOPIC, get_offsets_after_backlog(records)
    )
    assert json.loads(stream_options.pop("startingOffsets")) == {
        CHAT_TOPIC: {"0": -2, "1": 2**33 + 1, "2": -2}
    }
    assert stream_options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": CHAT_TOPIC,
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "10",
    }


def test_stream_new_delegates_starting_offsets_to_broker(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(KafkaTopics, "_stream", lambda kafka, options: options)
    kafka = KafkaTopics(spark, "broker.example:9092")
    assert kafka.stream_new(CHAT_TOPIC, str(tmp_path))["startingOffsets"] == "latest"
    timestamp_options = kafka.stream_new(["a", "b"], str(tmp_path), "1970-01-02")
    assert (timestamp_options["subscribe"], timestamp_options["startingTimestamp"]) == (
        "a,b",
        "86400000",
    )


def test_records_round_trip_through_kafka_schema(records):
    sent_df = to_kafka_messages(
        records.filter("log_offset = 4").withColumns(
            dict.fromkeys(LINEAGE_COLUMNS, lit(7))
        )
    )
    assert sent_df.first().headers == [(name, b"7") for name in LINEAGE_COLUMNS]
    with_metadata_df = sent_df.withColumns(
        {"offset": lit(4), "timestamp": lit("2025-03-06 12:00:00").cast("timestamp")}
    )
    received_df = to_topic_records(with_metadata_df)
    assert (
        received_df.schema.simpleString()
        == to_struct_type(TOPIC_RECORD_COLUMNS).simpleString()
    )
    assert_same_rows(received_df, records.filter("log_offset = 4").collect())


def test_iceberg_ddl_includes_partitioning_and_target_file_size(spark, tmp_path):
    lake = IcebergLake(spark, str(tmp_path), "lake.raw_db")
    ddl = lake.table(RAW_MESSAGES_WINDOWED_SPEC).create_statement()
    spark._jsparkSession.sessionState().sqlParser().parsePlan(ddl)
    assert "`lake`.`raw_db`.`raw_messages_windowed`" in ddl and "USING iceberg" in ddl
    assert "PARTITIONED BY (broadcaster_user_id, stream_id)" in ddl
    assert "'write.target-file-size-bytes' = '33554432'" in ddl


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))
