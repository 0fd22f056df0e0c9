"""SCD Type 2 history of each channel's title, language, category and labels, one row per version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    lit,
    struct,
    zeroifnull,
)

from chatmere.check_sql import ORDER_BY_ARRIVAL_DESC, timestamped_rows_sql
from chatmere.functions.text import non_empty
from chatmere.functions.times import format_date, processing_time
from chatmere.operators.dedup import deduplicate_by_key, filter_valid_event_time
from chatmere.operators.joins import null_safe_join
from chatmere.operators.ordered import time_block, with_preceding_max, with_row_number
from chatmere.operators.projection import split_by_arrival_time
from chatmere.records import (
    ARRIVAL_ORDER,
    CHANNEL_ID_COL,
    DELIVERY_COLUMNS,
    BOOLEAN,
    LONG,
    POSITION_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    string_columns,
)
from chatmere.scratch import Scratch
from chatmere.sinks.lake import TOMBSTONE_COL, Lake, LakeTable, TableSpec
from chatmere.sources.datasets import Datasets

CHANNEL_STATE_COLUMNS = string_columns(
    "title", "language", "category_id", "category_name", "labels"
)
# Partition value for current versions; it sorts after all dates.
CURRENT_PARTITION = "current"

VERSION_COLUMNS = {
    CHANNEL_ID_COL: STRING,
    "version_no": LONG,
    **CHANNEL_STATE_COLUMNS,
    "valid_from": TIMESTAMP_NTZ,
    "valid_to": TIMESTAMP_NTZ,
}
CHANNEL_HISTORY_SPEC = TableSpec(
    "channel_history",
    {
        **VERSION_COLUMNS,
        TOMBSTONE_COL: BOOLEAN,
        "written_at": TIMESTAMP_NTZ,
        "end_date": STRING,
    },
    partition_by=("end_date",),
    key=(CHANNEL_ID_COL, "version_no", "end_date"),
    newest_by=("written_at",),
)
OBSERVED_STATES_SPEC = TableSpec(
    "states",
    {
        CHANNEL_ID_COL: STRING,
        "event_time": TIMESTAMP_NTZ,
        **DELIVERY_COLUMNS,
        **CHANNEL_STATE_COLUMNS,
        "event_date": STRING,
    },
    partition_by=("event_date",),
    key=tuple(POSITION_COLUMNS),
)

SECOND_BATCH_START = "2025-03-10"


def merge_updates(updates: DataFrame, history: LakeTable) -> None:
    """Merge a batch of channel updates into the history. Idempotent and independent of batch order.

    A companion table stores all updates, including no-ops, because a late-arriving update can precede
    a no-op and turn it into a change. A channel's versions are rebuilt only from its earliest update
    in the batch onward, so earlier partitions are not read, and only the rebuilt rows are written.
    """
    states_table = history.ensure().companion(OBSERVED_STATES_SPEC).ensure()
    labels = array_join(
        array_sort(array_distinct("content_classification_labels")), ","
    )
    states_df = (
        filter_valid_event_time(updates.filter(non_empty(CHANNEL_ID_COL)))
        .withColumns({"labels": labels, "event_date": format_date("event_time")})
        .select(*OBSERVED_STATES_SPEC.columns)
    )
    states_table.append_new(
        states_df.distinct(), OBSERVED_STATES_SPEC.key, span="arrival_ts"
    )
    with Scratch(history.spark, "history") as scratch:
        channels_df, batch_metrics = scratch.save_measuring(
            states_df.groupBy(CHANNEL_ID_COL).agg(F.min("event_time").alias("since")),
            first_date=format_date(F.min("since")),
        )
        stale_versions_df = scratch.save(
            history.read()
            .filter(col("end_date") >= batch_metrics["first_date"])
            .join(channels_df, CHANNEL_ID_COL)
            .filter("valid_to IS NULL OR valid_to >= since")
        )
        # The preceding version is unchanged except for its end time, and version numbering continues from it.
        prior_version_df = deduplicate_by_key(
            stale_versions_df.filter("valid_from < since"),
            [CHANNEL_ID_COL],
            ["written_at"],
            "last",
        )
        recent_states_df = (
            states_table.read()
            .filter(col("event_date") >= batch_metrics["first_date"])
            .join(channels_df, CHANNEL_ID_COL)
        )
        replay_states_df = recent_states_df.filter("event_time >= since").unionByName(
            prior_version_df.select(
                CHANNEL_ID_COL,
                col("valid_from").alias("event_time"),
                *CHANNEL_STATE_COLUMNS,
            ),
            allowMissingColumns=True,
        )
        version_offsets_df = prior_version_df.select(
            CHANNEL_ID_COL, (col("version_no") - 1).alias("earlier")
        )
        versions_df = scratch.save(
            _build_scd2_versions(
                scratch.save(_detect_state_changes(replay_states_df)),
                version_offsets_df,
            )
        )
        deleted_df = stale_versions_df.join(
            versions_df, list(history.spec.key), "left_anti"
        ).drop("since")
        # Write versions before tombstones so a retry after an interrupted run can still find the preceding version.
        for df, is_tombstone in ((versions_df, False), (deleted_df, True)):
            history.append(
                df.withColumns(
                    {TOMBSTONE_COL: lit(is_tombstone), "written_at": processing_time()}
                )
            )


def channel_history(
    spark: SparkSession, data_dir: str, second_from: str = SECOND_BATCH_START
) -> DataFrame:
    """Build a new history table from the updates in two batches and return its rows."""
    history = Lake.temporary(spark).table(CHANNEL_HISTORY_SPEC)
    for batch_df in split_by_arrival_time(
        Datasets(spark, data_dir).read("update_records"), second_from
    ):
        merge_updates(batch_df, history)
    return history.read().select(*VERSION_COLUMNS)


def _detect_state_changes(states_df: DataFrame) -> DataFrame:
    """Return the states that differ from the previous state of the same channel."""
    state = struct(*CHANNEL_STATE_COLUMNS).alias("state")
    with_previous_df = with_preceding_max(
        deduplicate_by_key(
            states_df, [CHANNEL_ID_COL, "event_time"], ARRIVAL_ORDER, "last"
        ),
        "previous",
        struct("event_time", state),
        keys=[CHANNEL_ID_COL],
        order=["event_time"],
        block=time_block("event_time"),
    )
    changes_df = with_previous_df.filter(~col("previous.state").eqNullSafe(state))
    return changes_df.select(
        CHANNEL_ID_COL, *CHANNEL_STATE_COLUMNS, col("event_time").alias("valid_from")
    )


def _build_scd2_versions(
    changes_df: DataFrame, version_offsets_df: DataFrame
) -> DataFrame:
    numbered_df = with_row_number(
        changes_df,
        "version_no",
        keys=[CHANNEL_ID_COL],
        order=["valid_from"],
        block=time_block("valid_from"),
    )
    end_times_df = numbered_df.select(
        CHANNEL_ID_COL,
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    versions_df = null_safe_join(
        numbered_df.join(end_times_df, [CHANNEL_ID_COL, "version_no"], "left"),
        version_offsets_df,
        [CHANNEL_ID_COL],
        "left",
    )
    return versions_df.withColumns(
        {
            "version_no": col("version_no") + zeroifnull("earlier"),
            "end_date": coalesce(format_date("valid_to"), lit(CURRENT_PARTITION)),
        }
    ).drop("earlier")


CHANNEL_HISTORY_SQL = f"""
WITH states AS (
    SELECT *, coalesce(array_to_string(
        list_sort(list_distinct(content_classification_labels)), ','), '') AS labels
    FROM {timestamped_rows_sql("update_records")} WHERE broadcaster_user_id <> ''
    QUALIFY row_number() OVER (PARTITION BY broadcaster_user_id, event_time {ORDER_BY_ARRIVAL_DESC}) = 1
), changes AS (
    SELECT *, [title, language, category_id, category_name, labels] AS state FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY broadcaster_user_id ORDER BY event_time)
)
SELECT broadcaster_user_id, row_number() OVER channel AS version_no,
    title, language, category_id, category_name, labels,
    event_time AS valid_from, lead(event_time) OVER channel AS valid_to
FROM changes WINDOW channel AS (PARTITION BY broadcaster_user_id ORDER BY event_time)
"""
