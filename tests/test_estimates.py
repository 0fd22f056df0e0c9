"""Check that approximate reports match exact results within their documented error bounds."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

from chatmere.analytics.activity import approx_unique_chatters
from chatmere.analytics.wording import approx_frequent_terms
from chatmere.audits.hot_keys import approx_hot_keys
from chatmere.audits.lateness import QUANTILES, approx_delay_quantiles
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from tests import by_hand
from tests.made_up import read_rows


def read_timestamped_chat(data_dir: str) -> list[dict]:
    rows = [
        r | {"time": by_hand.event_time(r["timestamp"])}
        for r in read_rows(data_dir, "chat_records")
    ]
    return [row for row in rows if row["time"]]


def assert_heavy_hitters(actual: list, counts: Counter, totals: Counter) -> None:
    assert {key for key, n in counts.items() if n >= 0.005 * totals[key[0]]} <= {
        row[:2] for row in actual
    }
    for group, value, total, estimate in actual:
        assert total == totals[group] and counts[group, value] >= 0.004 * total
        assert abs(estimate - counts[group, value]) <= 0.001 * total


def test_unique_chatters_at_every_grouping_level(spark, any_dir):
    chatters = defaultdict(list)
    for row in read_timestamped_chat(any_dir):
        for channel in (
            (row[CHANNEL_ID_COL], None)
            if row[CHANNEL_ID_COL] and row[CHATTER_ID_COL]
            else ()
        ):
            for day in (row["time"].date(), None):
                chatters[channel, day].append(row[CHATTER_ID_COL])
    actual = approx_unique_chatters(spark, any_dir).collect()

    assert Counter(row[:3] for row in actual) == Counter(
        (*key, len(ids)) for key, ids in chatters.items()
    )
    for row in actual:
        exact = len(set(chatters[row[:2]]))
        assert abs(row.unique_chatters - exact) <= max(2, 0.05 * exact)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    delays = defaultdict(list)
    for row in read_timestamped_chat(any_dir):
        delays[row["arrival_ts"].date()].append(
            (row["arrival_ts"] - row["time"]) // timedelta(microseconds=1)
        )
    actual = approx_delay_quantiles(spark, any_dir).collect()

    assert sorted(row[:4] for row in actual) == sorted(
        (d, len(v), min(v), max(v)) for d, v in delays.items()
    )
    for row in actual:
        daily_delays = delays[row.arrival_date]
        for name, quantile in QUANTILES.items():
            assert row[name] in daily_delays
            assert sum(delay < row[name] for delay in daily_delays) <= (
                quantile + 0.005
            ) * len(daily_delays)
            assert sum(delay <= row[name] for delay in daily_delays) >= (
                quantile - 0.005
            ) * len(daily_delays)


def test_hot_keys(spark, any_dir):
    records = read_rows(any_dir, "topic_log")
    key_counts = Counter(
        (r["topic"], r["record_key"].hex().upper())
        for r in records
        if r["record_key"] is not None
    )
    assert_heavy_hitters(
        approx_hot_keys(spark, any_dir).collect(),
        key_counts,
        Counter(r["topic"] for r in records),
    )


def test_frequent_terms(spark, any_dir):
    term_counts = Counter(
        (row["event_time"].date(), term.lower())
        for row in by_hand.deduplicate_messages(read_rows(any_dir, "chat_records"))
        for term in re.split("[ \t\r\n]", row["message_text"] or "")
        if term and row["event_time"]
    )
    totals = Counter(day for day, _ in term_counts.elements())
    assert_heavy_hitters(
        approx_frequent_terms(spark, any_dir).collect(), term_counts, totals
    )
