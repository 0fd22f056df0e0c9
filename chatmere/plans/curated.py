"""One row per chat message, enriched with channel state and the author's last subscription as of event time."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from chatmere.functions.text import non_empty
from chatmere.functions.times import (
    format_date,
    event_time,
    timestamp_literal,
    processing_time,
)
from chatmere.operators.dedup import (
    MESSAGE_KEY,
    deduplicate_messages,
    deduplicate_by_key,
    filter_valid_event_time,
)
from chatmere.operators.joins import null_safe_join
from chatmere.operators.ordered import join_as_of
from chatmere.operators.projection import split_by_arrival_time
from chatmere.records import (
    ARRIVAL_ORDER,
    CHANNEL_ID_COL,
    CHAT_FIELDS,
    CHAT_TOPIC,
    CHATTER_ID_COL,
    NOTICE_TOPIC,
    STRING,
    TIMESTAMP_NTZ,
    UPDATE_TOPIC,
    string_columns,
)
from chatmere.scratch import Scratch
from chatmere.sinks.lake import Lake, LakeTable, TableSpec
from chatmere.sinks.tables import LANDING_SPECS
from chatmere.sources.datasets import Datasets
from chatmere.streaming.all_topics import load_topics

CHANNEL_STATE_COLUMNS = string_columns("title", "language", "category_id")
SUBSCRIPTION_NOTICE_TYPES = ("sub", "resub")
CURATED_CHAT_SPEC = TableSpec(
    "curated_chat",
    {
        **CHAT_FIELDS,
        "event_time": TIMESTAMP_NTZ,
        **CHANNEL_STATE_COLUMNS,
        "last_sub_at": TIMESTAMP_NTZ,
        "written_at": TIMESTAMP_NTZ,
        "event_date": STRING,
    },
    partition_by=("event_date",),
    key=MESSAGE_KEY,
    newest_by=("written_at",),
)
COMPLETED_REFRESHES_SPEC = TableSpec("refreshes", {"started_at": TIMESTAMP_NTZ})

SECOND_LOAD_START = {
    CHAT_TOPIC: "2025-03-10",
    NOTICE_TOPIC: "2025-03-08",
    UPDATE_TOPIC: "2025-03-08",
}


def refresh_curated(raw_tables: Mapping[str, LakeTable], table: LakeTable) -> None:
    """Recompute the messages that may be affected by records landed since the last completed refresh.

    These are the messages with a new delivery, and those at or after a new update to their channel or a
    new subscription by their author. They are appended as newer versions, so the refresh is idempotent.
    The raw tables must not be written to while this runs.
    """
    refreshes_table = table.ensure().companion(COMPLETED_REFRESHES_SPEC).ensure()
    chat_df, updates_df, notices_df = (
        raw_tables[topic].ensure().read()
        for topic in (CHAT_TOPIC, UPDATE_TOPIC, NOTICE_TOPIC)
    )
    updates_df = filter_valid_event_time(updates_df.filter(non_empty(CHANNEL_ID_COL)))
    subscriptions_df = filter_valid_event_time(
        notices_df.filter(
            non_empty(CHANNEL_ID_COL, CHATTER_ID_COL)
            & col("notice_type").isin(*SUBSCRIPTION_NOTICE_TYPES)
        )
    )
    last_started_at, started_at = (
        refreshes_table.read()
        .agg(F.max("started_at").cast(STRING), processing_time().cast(STRING))
        .first()
    )
    with Scratch(table.spark, "curation") as scratch:
        if last_started_at:
            is_new = col("landed_at") > timestamp_literal(last_started_at)
            affected_key_dfs = [
                chat_df.filter(is_new).select(*MESSAGE_KEY),
                _find_affected_message_keys(
                    table, updates_df.filter(is_new), [CHANNEL_ID_COL]
                ),
                _find_affected_message_keys(
                    table,
                    subscriptions_df.filter(is_new),
                    [CHANNEL_ID_COL, CHATTER_ID_COL],
                ),
            ]
            chat_df = chat_df.join(
                scratch.save(reduce(DataFrame.union, affected_key_dfs).distinct()),
                list(MESSAGE_KEY),
                "left_semi",
            )
        value_cols = [name for name in CHAT_FIELDS if name not in MESSAGE_KEY]
        messages_df = scratch.save(
            deduplicate_messages(chat_df, *value_cols, event_time().alias("event_time"))
        )
        metadata_cols = {
            "written_at": timestamp_literal(started_at),
            "event_date": format_date("event_time"),
        }
        table.append(
            _enrich_messages(messages_df, updates_df, subscriptions_df).withColumns(
                metadata_cols
            )
        )
    refreshes_table.append(
        table.spark.range(1).select(timestamp_literal(started_at).alias("started_at"))
    )


def topics_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topics in two batches, refresh a new curated table after each, and return its rows."""
    datasets = Datasets(spark, data_dir)
    lake = Lake.temporary(spark)
    raw_tables = {topic: lake.table(spec) for topic, spec in LANDING_SPECS.items()}
    table = lake.table(CURATED_CHAT_SPEC)
    topic_splits = [
        split_by_arrival_time(datasets.topics().scan(topic), cutoff)
        for topic, cutoff in SECOND_LOAD_START.items()
    ]
    for batch_dfs in zip(*topic_splits):
        load_topics(reduce(DataFrame.union, batch_dfs), datasets.registry(), raw_tables)
        refresh_curated(raw_tables, table)
    output_cols = [
        "stream_id",
        CHATTER_ID_COL,
        "message_text",
        "message_type",
        "event_time",
        *CHANNEL_STATE_COLUMNS,
        "last_sub_at",
    ]
    return table.read().select(*MESSAGE_KEY, *output_cols)


def _find_affected_message_keys(
    table: LakeTable, events_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the keys of stored messages at or after the earliest event with the same `join_keys`."""
    min_event_date = events_df.agg(format_date(F.min("event_time"))).first()[0]
    earliest_df = events_df.groupBy(*join_keys).agg(F.min("event_time").alias("since"))
    recent_df = table.read_stored().filter(col("event_date") >= min_event_date)
    return (
        null_safe_join(recent_df, earliest_df, join_keys)
        .filter("event_time >= since")
        .select(*MESSAGE_KEY)
    )


def _enrich_messages(
    messages_df: DataFrame, updates_df: DataFrame, subscriptions_df: DataFrame
) -> DataFrame:
    as_of_cols = [CHANNEL_ID_COL, "event_time"]
    states_df = deduplicate_by_key(
        updates_df.select(*as_of_cols, *CHANNEL_STATE_COLUMNS, *ARRIVAL_ORDER),
        as_of_cols,
        ARRIVAL_ORDER,
        "last",
    )
    subscription_times_df = subscriptions_df.select(
        *as_of_cols,
        col(CHATTER_ID_COL).alias("author"),
        col("event_time").alias("last_sub_at")
    )
    enriched_df = messages_df.filter("event_time IS NOT NULL").withColumn(
        "author", coalesce(CHATTER_ID_COL, lit(""))
    )
    enriched_df = join_as_of(
        enriched_df,
        states_df.select(*as_of_cols, *CHANNEL_STATE_COLUMNS),
        keys=[CHANNEL_ID_COL],
        time="event_time",
    )
    enriched_df = join_as_of(
        enriched_df,
        subscription_times_df.distinct(),
        keys=[CHANNEL_ID_COL, "author"],
        time="event_time",
    )
    return enriched_df.drop("author").unionByName(
        messages_df.filter("event_time IS NULL"), allowMissingColumns=True
    )
