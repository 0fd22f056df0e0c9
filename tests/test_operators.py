"""Tests comparing distributed operators with brute-force results on inputs spanning multiple blocks and slices."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, explode, floor, lit, when

from chatmere.operators import overlap
from chatmere.operators.following import count_distinct_following
from chatmere.operators.heavy_hitters import heavy_hitters
from chatmere.operators.ordered import join_as_of, with_preceding_max, with_row_number
from chatmere.operators.sessions import sessionize
from tests.comparing import assert_same_rows
from tests.made_up import time_after_noon


@pytest.fixture
def dice():
    return random.Random(7)


def test_preceding_max_and_row_number_carry_across_blocks_and_gaps(spark, dice):
    positions = [(key, n) for key in "ab" for n in dice.sample(range(300), 60)]
    rows = [
        (key, n, dice.choice([None, dice.randrange(n + 1)])) for key, n in positions
    ]
    window_kwargs = dict(keys=["key"], order=["n"], block=floor(col("n") / 7))
    df = spark.createDataFrame(rows, "key string, n int, value int")
    df = with_row_number(
        with_preceding_max(df, "highest", col("value"), **window_kwargs),
        "place",
        **window_kwargs,
    )

    expected = []
    for key, n, value in rows:
        preceding_values = [row[2] for row in rows if row[0] == key and row[1] < n]
        expected.append(
            (
                key,
                n,
                value,
                max((v for v in preceding_values if v is not None), default=None),
                len(preceding_values) + 1,
            )
        )
    assert_same_rows(df, expected)


def test_as_of_join_matches_latest_state_at_or_before_row_time_including_nulls(spark):
    states = [
        ("a", time_after_noon(10), "x"),
        ("a", time_after_noon(599), None),
        ("a", time_after_noon(600), "z"),
        ("b", time_after_noon(0), "other"),
    ]
    expected = {9.999999: None, 10: "x", 598: "x", 599.5: None, 600: "z", 10**6: "z"}
    rows = [("a", time_after_noon(second)) for second in expected] * 2 + [
        ("unknown", time_after_noon(10))
    ]
    joined_df = join_as_of(
        spark.createDataFrame(rows, "key string, time timestamp_ntz"),
        spark.createDataFrame(states, "key string, time timestamp_ntz, state string"),
        keys=["key"],
        time="time",
    )
    assert_same_rows(
        joined_df,
        [("a", time_after_noon(s), state) for s, state in expected.items()] * 2
        + [(*rows[-1], None)],
    )


def test_chained_as_of_join_does_not_recompute_first_join(spark):
    def make_timeline(column: str, *rows: tuple):
        return spark.createDataFrame(
            list(rows), f"key string, time timestamp_ntz, {column} string"
        )

    df = make_timeline(
        "id",
        *[("a", time_after_noon(700), "twice")] * 2,
        (None, time_after_noon(700), "no key"),
        ("a", None, "no time"),
    )
    for column in ("title", "tier"):
        states_df = make_timeline(
            column,
            ("a", time_after_noon(0), column),
            (None, time_after_noon(650), "no key"),
            ("a", None, "no time"),
        )
        df = join_as_of(df, states_df, keys=["key"], time="time")
    assert_same_rows(df, [("a", time_after_noon(700), "twice", "title", "tier")] * 2)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2


def test_rows_with_null_block_are_dropped_but_count_as_preceding(spark):
    df = spark.createDataFrame([("a", None), ("a", 1), (None, 2)], "key string, n int")
    numbered_df = with_row_number(
        df, "place", keys=["key"], order=["n"], block=col("n")
    )
    assert_same_rows(numbered_df, [("a", 1, 2)])


def test_sessions_end_only_when_inactivity_gap_is_exceeded(spark):
    seconds = [0, 0, 29, 59, 89.000001, 119.000001, 500]
    events_df = spark.createDataFrame(
        [("k", time_after_noon(s)) for s in seconds],
        "key string, event_time timestamp_ntz",
    )
    assert_same_rows(
        sessionize(events_df, ["key"], 30).drop("key"),
        [
            (1, time_after_noon(0), time_after_noon(59), 4),
            (2, time_after_noon(89.000001), time_after_noon(119.000001), 2),
            (3, time_after_noon(500), time_after_noon(500), 1),
        ],
    )


def test_count_distinct_following_matches_range_join(spark, dice):
    def random_timestamp():
        return time_after_noon(
            dice.randrange(30) * 10 + dice.choice([-1e-6, 0, 0, 1e-6])
        )

    events = [
        (dice.choice("ab"), random_timestamp(), dice.choice([*"stuvwxyz", "", None]))
        for _ in range(150)
    ]
    anchors = [(dice.choice("abc"), random_timestamp()) for _ in range(80)]
    counts_df = count_distinct_following(
        spark.createDataFrame(anchors, "key string, event_time timestamp_ntz"),
        spark.createDataFrame(
            events, "key string, event_time timestamp_ntz, who string"
        ),
        key="key",
        counts={"people": "who"},
        seconds=60,
    )

    def count_distinct_users(key, start) -> int:
        users_in_window = [
            user
            for k, event_time, user in events
            if k == key and 0 <= (event_time - start).total_seconds() < 60
        ]
        return len(set(users_in_window) - {"", None})

    assert_same_rows(
        counts_df, [(*anchor, count_distinct_users(*anchor)) for anchor in anchors]
    )


def test_overlap_is_exact_when_frequent_members_are_deferred_and_sliced(
    spark, dice, monkeypatch
):
    monkeypatch.setattr(overlap, "SETS_PER_SLICE", 3)
    sets = defaultdict(set)
    for member, num_sets in enumerate(
        [30, 30, 29, 15, 12, 9, 8] + [dice.randrange(1, 6) for _ in range(120)]
    ):
        for set_id in dice.sample(range(30), num_sets):
            sets[set_id].add(member)
    rows = [
        (set_id, member, len(sets[set_id]))
        for set_id in sets
        for member in sets[set_id]
    ]
    members_df = spark.createDataFrame(rows, "set int, member int, size int")

    def min_overlap(smaller_size, larger_size):
        return (smaller_size + larger_size) / 7

    actual = {
        (a, b): shared
        for a, b, shared in overlap.count_shared_members(
            members_df, min_overlap, wide_spread=4
        ).collect()
    }
    expected = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2)
    }
    assert actual.items() <= expected.items()
    assert {
        (a, b)
        for (a, b), n in expected.items()
        if n >= min_overlap(len(sets[a]), len(sets[b]))
    } <= actual.keys()


def test_members_of_all_sets_do_not_produce_all_pairs(spark):
    members_df = spark.range(2000).select(
        col("id").alias("set"),
        explode(lit([1, 2, 3])).alias("member"),
        lit(30).alias("size"),
    )
    assert (
        overlap.count_shared_members(
            members_df, lambda smaller_size, larger_size: lit(5)
        ).count()
        == 0
    )


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark):
    total = 200_000
    true_counts = Counter(hot=60_000, just_enough=1000, too_rare=799)
    value, start = col("id").cast("string"), 0
    for name, count in true_counts.items():
        value = when(
            (col("id") * 7919 % total).between(start, start + count - 1), name
        ).otherwise(value)
        start += count
    df = spark.range(0, total, 1, 8).select(
        lit("g").alias("group"), value.alias("value")
    )

    estimates = {
        row.value: row.estimate
        for row in heavy_hitters(df, "group", "value", 0.005, 0.001).collect()
    }
    assert estimates.keys() == {"hot", "just_enough"}
    assert all(
        abs(estimate - true_counts[name]) <= 0.001 * total
        for name, estimate in estimates.items()
    )
