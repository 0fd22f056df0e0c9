"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from chatmere import scratch
from chatmere.analytics import activity, categories, chatters, wording
from chatmere.audits import lateness, offsets, topics
from chatmere.graphs import audiences
from chatmere.operators.codec import decode_topic, encode_records, select_valid_records
from chatmere.operators.envelopes import parse_envelopes
from chatmere.operators.joins import null_safe_join
from chatmere.operators.projection import drop_null_stream_ids
from chatmere.plans import backfill, flatten, quarantine
from chatmere.records import CHAT_TOPIC
from chatmere.session import create_isolated_session, scoped_settings
from chatmere.sources.datasets import Datasets
from chatmere.sources.offsets import filter_from_offsets
from chatmere.sources.topics import TopicArchive


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    with scoped_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def test_topic_filter_is_pushed_down_and_records_are_decoded_once(
    spark, data_dir, registry
):
    decoded_df = decode_topic(
        Datasets(spark, data_dir).topics().scan(CHAT_TOPIC), registry, CHAT_TOPIC
    )
    plan = get_executed_plan(drop_null_stream_ids(select_valid_records(decoded_df)))
    assert "EqualTo(topic,chat_messages)" in plan
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_offset_bounds_are_pushed_down_for_single_file_and_partitioned_archives(
    spark, data_dir, tmp_path
):
    file_archive = Datasets(spark, data_dir).topics()
    partitioned_archive = TopicArchive(spark, str(tmp_path))
    partitioned_archive.copy(file_archive.scan())
    schema = "topic string, partition_id long, start_offset long, end_offset long"
    bounds_df = spark.createDataFrame(
        [(CHAT_TOPIC, 0, 1234, 5678), (CHAT_TOPIC, 1, 10, 2**40)], schema
    )
    for source in (file_archive, partitioned_archive):
        range_plan = get_executed_plan(source.scan(CHAT_TOPIC, bounds_df))
        resume_plan = get_executed_plan(
            filter_from_offsets(source.scan(CHAT_TOPIC), bounds_df)
        )
        assert (
            "GreaterThanOrEqual(log_offset,1234)" in range_plan
            and "LessThan(log_offset,5678)" in range_plan
        )
        assert (
            "GreaterThanOrEqual(log_offset,1234)" in resume_plan
            and "Join" not in range_plan + resume_plan
        )


def test_health_check_reads_record_values_only_within_probe_windows(spark, data_dir):
    scans = [
        line
        for line in get_executed_plan(
            topics.topic_health_check(spark, data_dir)
        ).splitlines()
        if "FileScan" in line
    ]
    assert [
        "LessThan(arrival_ts" in scan for scan in scans if "record_value" in scan
    ] == [True]


def test_all_writer_schemas_share_one_python_udf_evaluation(spark, data_dir):
    assert (
        get_executed_plan(quarantine.topic_decode_as_written(spark, data_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_payload_is_parsed_once_regardless_of_selected_fields(spark, data_dir):
    routes_df = parse_envelopes(Datasets(spark, data_dir).read("event_feed")).select(
        "topic"
    )
    for df in (routes_df, flatten.flatten_chat_messages(spark, data_dir)):
        plan = get_executed_plan(df)
        assert (
            plan.count("from_json(") == 1
            and "Python" not in plan
            and "Exchange" not in plan
        )


def test_encoding_stays_in_the_jvm(spark, data_dir, registry):
    encoded_df = encode_records(
        Datasets(spark, data_dir).read("chat_records"), registry, CHAT_TOPIC
    )
    assert "Python" not in get_executed_plan(encoded_df.select("record_value"))


@pytest.mark.parametrize(
    "query",
    [
        chatters.top_chatters,
        chatters.badge_mix,
        activity.channel_daily_activity,
        categories.chat_by_category,
    ],
)
def test_multi_branch_reports_scan_chat_records_once(spark, data_dir, query):
    assert get_executed_plan(query(spark, data_dir)).count("chat_records.parquet") == 1


def test_reports_prune_unused_columns(spark, data_dir):
    assert "message_text" not in get_executed_plan(
        chatters.chatter_retention(spark, data_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    assert "row_number(), 10, Partial" in get_executed_plan(
        wording.stream_top_terms(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        audiences.audience_overlap,
        backfill.source_sample,
        lateness.watermark_late_rows,
        offsets.consumer_lag,
        topics.topic_health_check,
    ],
)
def test_joins_do_not_require_broadcast_or_cartesian_product(spark, data_dir, query):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(query(spark, data_dir))
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_skewed_partition_is_split_when_joined_with_its_own_aggregate(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        greatest(col("id") - 60_000, lit(0)).alias("key"), "id"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with scoped_settings(spark, settings):
        joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined_df.filter("id > count"))


def test_isolated_session_inherits_settings_without_modifying_parent(spark):
    conf_key = "spark.sql.sources.partitionOverwriteMode"
    with scoped_settings(spark, {"fs.made.up.setting": "1"}):
        isolated_session = create_isolated_session(spark)
    isolated_session.conf.set(conf_key, "dynamic")
    assert (
        isolated_session.conf.get("fs.made.up.setting"),
        spark.conf.get(conf_key, None),
    ) == ("1", None)


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "not-ours").touch()
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {scratch.CHECKPOINT_DIR_SETTING: str(tmp_path)}):
            with scratch.Scratch(spark, "test") as scratch_space:
                assert all(
                    str(tmp_path) in path
                    for path in scratch_space.save(spark.range(3)).inputFiles()
                )
    assert [path.name for path in tmp_path.iterdir()] == ["not-ours"]
