"""Resolve the live status of target channels and classify events by that status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trim, when

from chatmere.functions.text import lower_login, non_empty
from chatmere.operators.dedup import deduplicate_by_key
from chatmere.records import CHANNEL_ID_COL


def resolve_targets(
    targets: DataFrame, accounts: DataFrame, streams: DataFrame
) -> DataFrame:
    """Return `user_id`, the first `stream_id` and `status` for each target login and matching account."""
    logins = targets.select(trim(lower_login("login")).alias("login")).filter(
        non_empty("login")
    )
    first_streams = (
        streams.filter(non_empty("stream_id"))
        .groupBy("user_id")
        .agg(F.min(struct("list_rank", "stream_id"))["stream_id"].alias("stream_id"))
    )
    status = (
        when(col("user_id").isNull(), "not_found")
        .when(col("stream_id").isNull(), "offline")
        .otherwise("live")
    )
    return (
        logins.distinct()
        .join(accounts.select("login", "user_id"), "login", "left")
        .join(first_streams, "user_id", "left")
        .select("login", "user_id", "stream_id", status.alias("status"))
    )


def deduplicate_by_login(channels: DataFrame) -> DataFrame:
    """Keep one account per login, preferring live accounts and then the lowest user id."""
    ranked = channels.withColumn("_offline", ~is_live())
    return deduplicate_by_key(ranked, ["login"], ["_offline", "user_id"], "first").drop(
        "_offline"
    )


def is_live() -> Column:
    """Return a predicate that is true when a resolved target is live."""
    return col("status") == "live"


def classify_events(envelopes: DataFrame, channels: DataFrame) -> DataFrame:
    """Add each envelope's channel id, that channel's live `stream_id`, and the filter `outcome`.

    `channels` is the result of `resolve_targets`. It has no broadcast hint: the list grows
    with the platform, so Spark chooses the join strategy based on its size.
    """
    targets = channels.filter(col("user_id").isNotNull()).select(
        col("user_id").alias(CHANNEL_ID_COL), "stream_id", "status"
    )
    outcome = (
        when(~non_empty(CHANNEL_ID_COL), "no_broadcaster")
        .when(col("status").isNull(), "not_target")
        .when(~is_live(), "offline")
        .otherwise("admitted")
    )
    return (
        envelopes.withColumn(CHANNEL_ID_COL, col("envelope.event")[CHANNEL_ID_COL])
        .join(targets, CHANNEL_ID_COL, "left")
        .withColumn("outcome", outcome)
        .drop("status")
    )
