"""Compare query results with reference SQL run in DuckDB, on captured and edge-case data."""

import pytest

from chatmere.analytics import (
    activity,
    broadcasts,
    categories,
    chatters,
    subscriptions,
    wording,
)
from chatmere.audits import completeness, copies, lateness, offsets, schemas, topics
from chatmere.graphs import audiences, rings
from chatmere.maintenance import erasure, repair, retention
from chatmere.plans import (
    end_to_end,
    flatten,
    history,
    incremental,
    keyed,
    live_channels,
    republish,
    transcripts,
)
from chatmere.streaming import counts, feed, per_key, reactions, visits, windows
from tests.comparing import assert_collected_matches_sql
from tests.side_by_side import run_queries_concurrently

REFERENCE_SQL = {
    end_to_end.feed_to_lake: end_to_end.LANDED_FEED_SUMMARY_SQL,
    flatten.flatten_chat_messages: flatten.FLAT_CHAT_MESSAGES_SQL,
    flatten.flatten_notifications: flatten.FLAT_NOTIFICATIONS_SQL,
    flatten.flatten_channel_updates: flatten.FLAT_CHANNEL_UPDATES_SQL,
    flatten.envelope_rejects: flatten.ENVELOPE_REJECTS_SQL,
    history.channel_history: history.CHANNEL_HISTORY_SQL,
    incremental.chat_incremental_load: incremental.INCREMENTAL_LOAD_SQL,
    keyed.chat_upsert: keyed.LATEST_MESSAGES_SQL,
    live_channels.resolve_live_channels: live_channels.LIVE_CHANNELS_SQL,
    republish.topic_range_replay: republish.OUTAGE_RECORDS_SQL,
    transcripts.chat_replay_export: transcripts.TRANSCRIPT_LINES_SQL,
    retention.expire_old_chat: retention.KEPT_AND_EXPIRED_SQL,
    counts.live_minute_counts: counts.MINUTE_COUNTS_SQL,
    counts.live_sliding_audience: counts.SLIDING_AUDIENCE_SQL,
    feed.route_envelopes: feed.ROUTED_ENVELOPES_SQL,
    feed.live_channel_gate: feed.ENVELOPE_VALIDATION_SQL,
    per_key.live_key_dedup: per_key.FIRST_DELIVERIES_SQL,
    per_key.live_channel_state: per_key.CHANNEL_STATE_SQL,
    reactions.live_notice_response: reactions.NOTICE_RESPONSES_SQL,
    visits.live_chatter_sessions: visits.CHATTER_SESSIONS_SQL,
    windows.event_time_watermark: windows.EVENT_TIMES_SQL,
    windows.windowed_dedup: windows.DISTINCT_PER_MINUTE_SQL,
    erasure.closed_account_erasure: erasure.ERASURE_REPORT_SQL,
    repair.late_partition_repair: repair.REPAIRED_PARTITIONS_SQL,
    completeness.field_completeness: completeness.FIELD_COMPLETENESS_SQL,
    copies.distinct_chat_rows: copies.DISTINCT_CHAT_ROWS_SQL,
    copies.primary_key_audit: copies.KEY_VIOLATIONS_SQL,
    copies.dedup_window_sizing: copies.DEDUP_WINDOW_SIZES_SQL,
    copies.redelivery_conflicts: copies.CONFLICTING_FIELDS_SQL,
    lateness.watermark_late_rows: lateness.LATE_ROWS_SQL,
    offsets.consumer_lag: offsets.CONSUMER_LAG_SQL,
    offsets.offset_gap_audit: offsets.OFFSET_GAPS_SQL,
    schemas.conform_to_schema: schemas.CONFORMANCE_SQL,
    topics.topic_health_check: topics.TOPIC_HEALTH_SQL,
    topics.topic_inventory: topics.TOPIC_INVENTORY_SQL,
    topics.topic_peak_rate: topics.DAILY_PEAKS_SQL,
    topics.topic_silences: topics.TOPIC_SILENCES_SQL,
    activity.channel_daily_activity: activity.DAILY_ACTIVITY_SQL,
    activity.chat_spikes: activity.SPIKES_SQL,
    broadcasts.stale_stream_split: broadcasts.BROADCASTS_SQL,
    broadcasts.stream_summary: broadcasts.STREAM_SUMMARY_SQL,
    categories.chat_by_category: categories.CHAT_BY_CATEGORY_SQL,
    categories.content_label_usage: categories.LABEL_USAGE_SQL,
    chatters.top_chatters: chatters.TOP_CHATTERS_SQL,
    chatters.badge_mix: chatters.BADGE_MIX_SQL,
    chatters.chatter_retention: chatters.RETENTION_SQL,
    chatters.chatter_directory: chatters.CHATTER_DIRECTORY_SQL,
    subscriptions.resub_summary: subscriptions.RESUB_SUMMARY_SQL,
    subscriptions.chat_to_sub_conversion: subscriptions.CONVERSION_SQL,
    wording.stream_top_terms: wording.TOP_TERMS_SQL,
    wording.message_floods: wording.FLOODS_SQL,
    audiences.audience_overlap: audiences.AUDIENCE_OVERLAP_SQL,
    rings.link_sharing_rings: rings.LINK_RINGS_SQL,
}


@pytest.fixture(scope="module")
def results(spark, any_dir):
    return run_queries_concurrently(spark, REFERENCE_SQL, any_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, any_dir, query):
    assert_collected_matches_sql(
        *results[query].result(), REFERENCE_SQL[query], any_dir
    )
