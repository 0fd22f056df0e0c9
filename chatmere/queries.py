"""Registry of queries that can be run on a dataset directory with `python -m chatmere run NAME`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatmere.analytics import (
    activity,
    broadcasts,
    categories,
    chatters,
    subscriptions,
    wording,
)
from chatmere.audits import (
    completeness,
    copies,
    hot_keys,
    lateness,
    offsets,
    schemas,
    topics,
)
from chatmere.graphs import audiences, mentions, rings
from chatmere.learning import (
    bots,
    forecast,
    recommendations,
    returning,
    segments,
    themes,
)
from chatmere.maintenance import erasure, repair, retention
from chatmere.plans import (
    backfill,
    curated,
    end_to_end,
    flatten,
    history,
    incremental,
    keyed,
    live_channels,
    migration,
    quarantine,
    republish,
    transcripts,
)
from chatmere.streaming import (
    consume,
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

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in (
        backfill.chat_backfill,
        backfill.source_sample,
        end_to_end.feed_to_lake,
        flatten.flatten_chat_messages,
        flatten.flatten_notifications,
        flatten.flatten_channel_updates,
        flatten.envelope_rejects,
        history.channel_history,
        incremental.chat_incremental_load,
        keyed.chat_upsert,
        live_channels.resolve_live_channels,
        quarantine.topic_decode_as_written,
        quarantine.decode_quarantine,
        republish.records_encode_publish,
        republish.topic_range_replay,
        migration.topic_schema_migration,
        curated.topics_to_curated,
        transcripts.chat_replay_export,
        tail.topic_tail_archive,
        retention.expire_old_chat,
        consume.chat_consume_latest_schema,
        counts.live_minute_counts,
        counts.live_sliding_audience,
        feed.feed_normalize_publish,
        feed.route_envelopes,
        feed.live_channel_gate,
        ingest.chat_stream_ingest,
        ingest.chat_windowed_ingest,
        ingest.notification_ingest,
        ingest.channel_update_ingest,
        monitor.live_topic_monitor,
        per_key.live_key_dedup,
        per_key.live_channel_state,
        reactions.live_notice_response,
        visits.live_chatter_sessions,
        windows.event_time_watermark,
        windows.windowed_dedup,
        erasure.closed_account_erasure,
        repair.late_partition_repair,
        completeness.field_completeness,
        copies.distinct_chat_rows,
        copies.primary_key_audit,
        copies.dedup_window_sizing,
        copies.redelivery_conflicts,
        hot_keys.approx_hot_keys,
        hot_keys.partition_count_sizing,
        lateness.watermark_late_rows,
        lateness.approx_delay_quantiles,
        offsets.consumer_lag,
        offsets.offset_gap_audit,
        schemas.schema_backward_audit,
        schemas.conform_to_schema,
        topics.topic_health_check,
        topics.topic_inventory,
        topics.topic_peak_rate,
        topics.key_routing_audit,
        topics.topic_silences,
        activity.channel_daily_activity,
        activity.chat_spikes,
        activity.approx_unique_chatters,
        broadcasts.stale_stream_split,
        broadcasts.stream_summary,
        categories.chat_by_category,
        categories.content_label_usage,
        chatters.top_chatters,
        chatters.badge_mix,
        chatters.chatter_retention,
        chatters.chatter_directory,
        subscriptions.resub_summary,
        subscriptions.chat_to_sub_conversion,
        wording.stream_top_terms,
        wording.message_floods,
        wording.approx_frequent_terms,
        audiences.audience_overlap,
        audiences.approx_similar_channels,
        audiences.channel_communities,
        mentions.mention_influence,
        rings.link_sharing_rings,
        bots.bot_chatter_scores,
        forecast.chat_rate_forecast,
        recommendations.channel_recommendations,
        returning.chatter_return_scores,
        segments.chatter_segments,
        themes.chat_themes,
    )
}
