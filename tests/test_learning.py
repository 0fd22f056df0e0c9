"""Check the models for correct features and labels, held-out accuracy, and absence of data leakage."""

import random
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, pmod, xxhash64

from chatmere.learning.bots import bot_chatter_scores, score_bots
from chatmere.learning.forecast import chat_rate_forecast, forecast_volume
from chatmere.learning.recommendations import channel_recommendations
from chatmere.learning.returning import (
    chatter_return_scores,
    predict_return_probability,
)
from chatmere.learning.segments import chatter_segments, segment_chatters
from chatmere.learning.themes import find_themes, fit_themes, compute_term_weights
from chatmere.records import CHANNEL_ID_COL, CHATTER_ID_COL
from chatmere.sources.datasets import Datasets
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.made_up import chat, frame, read_rows

CUTOFF = datetime(2025, 3, 13)


def posts_by_chatter(data_dir: str) -> dict[str, list[dict]]:
    posts = defaultdict(list)
    for row in by_hand.authored_messages(read_rows(data_dir, "chat_records")):
        posts[row[CHATTER_ID_COL]].append(row)
    return posts


def messages_before(spark, data_dir: str, cutoff: datetime):
    unique_messages = by_hand.deduplicate_messages(read_rows(data_dir, "chat_records"))
    return frame(
        spark,
        "chat_records",
        [row for row in unique_messages if (row["event_time"] or cutoff) < cutoff],
    )


def test_bot_scores_meet_auc_threshold_on_test_split(spark, large_data_dir):
    test_rows = (
        bot_chatter_scores(spark, large_data_dir).filter("split = 'test'").collect()
    )
    assert by_hand.roc_auc([(row.bot_score, row.is_bot) for row in test_rows]) >= 0.85


def test_bot_scores_use_latest_label_and_ignore_test_labels(spark, odd_dir):
    latest_labels = {}
    labelled_rows = [
        row for row in read_rows(odd_dir, "chatter_labels") if row["is_bot"] is not None
    ]
    for row in sorted(
        labelled_rows, key=lambda row: (row["reviewed_at"], row["is_bot"])
    ):
        latest_labels[row["user_id"]] = (
            "train" if row["reviewed_at"].day < 25 else "test",
            row["is_bot"],
        )
    chatters = {
        row[CHATTER_ID_COL]
        for row in read_rows(odd_dir, "chat_records")
        if row[CHATTER_ID_COL]
    }
    scores_df = bot_chatter_scores(spark, odd_dir)
    assert_same_rows(
        scores_df.drop("bot_score"),
        [(c, *latest_labels.get(c, ("unlabelled", None))) for c in chatters],
    )

    chat_df, labels_df = map(
        Datasets(spark, odd_dir).read, ("chat_records", "chatter_labels")
    )
    flipped_df = labels_df.withColumn(
        "is_bot", col("is_bot") != expr("reviewed_at >= '2025-03-25'")
    )
    assert_same_rows(
        score_bots(chat_df, flipped_df).drop("is_bot"),
        scores_df.drop("is_bot").collect(),
    )
    assert_same_rows(
        score_bots(chat_df, labels_df.filter("is_bot")).select("bot_score").distinct(),
        [(0.5,)],
    )


def test_returning_chatters_score_higher(spark, large_data_dir):
    rows = chatter_return_scores(spark, large_data_dir).collect()
    assert by_hand.roc_auc([(row.return_score, row.returned) for row in rows]) >= 0.65


def test_return_scores_report_observed_activity_and_ignore_future_messages(
    spark, odd_dir
):
    expected = []
    for chatter, posts in posts_by_chatter(odd_dir).items():
        times = [post["event_time"] for post in posts]
        if prior_times := [time for time in times if time < CUTOFF]:
            returned = any(
                CUTOFF <= time < CUTOFF + timedelta(days=4) for time in times
            )
            expected.append((chatter, len(prior_times), max(prior_times), returned))
    scores_df = chatter_return_scores(spark, odd_dir)
    assert_same_rows(scores_df.drop("return_score"), expected)
    history_only_df = predict_return_probability(
        messages_before(spark, odd_dir, CUTOFF)
    )
    assert_same_rows(
        history_only_df.drop("returned"), scores_df.drop("returned").collect()
    )


def test_forecast_beats_naive_baseline(spark, data_dir):
    rows = chat_rate_forecast(spark, data_dir).collect()
    squared_errors = [
        sum((row[prediction_col] - row.next_messages) ** 2 for row in rows)
        for prediction_col in ("forecast", "n_messages")
    ]
    assert (
        squared_errors[0] < 0.8 * squared_errors[1]
        and min(row.forecast for row in rows) >= 0
    )


def test_forecast_reports_observed_counts_and_ignores_future_messages(spark, odd_dir):
    counts = Counter(
        (
            row[CHANNEL_ID_COL],
            time.replace(minute=time.minute // 10 * 10, second=0, microsecond=0),
        )
        for row in by_hand.deduplicate_messages(read_rows(odd_dir, "chat_records"))
        if (time := row["event_time"])
    )
    step = timedelta(minutes=10)
    expected = [
        (c, start, n, counts[c, start + step])
        for (c, start), n in counts.items()
        if start >= CUTOFF
    ]
    forecasts_df = chat_rate_forecast(spark, odd_dir)
    assert_same_rows(forecasts_df.drop("forecast"), expected)

    history_only_df = forecast_volume(
        messages_before(spark, odd_dir, CUTOFF + step)
    ).drop("next_messages")
    assert_same_rows(
        history_only_df,
        forecasts_df.filter("window_start = '2025-03-13'")
        .drop("next_messages")
        .collect(),
    )


def test_segments_have_low_inertia_and_assign_nearest_centroid(spark, data_dir):
    rows = chatter_segments(spark, data_dir).collect()
    assert {row[:4] for row in rows} == {
        (
            chatter,
            len(posts),
            len({p["event_time"].date() for p in posts}),
            len({p[CHANNEL_ID_COL] for p in posts}),
        )
        for chatter, posts in posts_by_chatter(data_dir).items()
    }
    points = np.log1p([row[1:4] for row in rows])
    assignments = np.array([row.segment for row in rows])
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[assignments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).all()
    assert (
        distances.min(axis=1).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 4
    )


def test_assigns_one_segment_per_distinct_point_when_fewer_than_k(spark):
    rows = [
        chat(n, chatter_user_id=chatter)
        for n, chatter in enumerate(["a", "b", "c", "c", "", None])
    ]
    segments_df = segment_chatters(frame(spark, "chat_records", rows))
    assert_same_rows(
        segments_df.select(CHATTER_ID_COL, "segment"), [("a", 0), ("b", 0), ("c", 1)]
    )


def test_recommendations_match_exact_top_unvisited_channels(spark, any_dir):
    visited, cooccurrences = {}, defaultdict(Counter)
    for chatter, posts in posts_by_chatter(any_dir).items():
        sorted_visits = sorted(
            (post["event_time"], post[CHANNEL_ID_COL])
            for post in posts
            if post["event_time"] < CUTOFF
        )
        if channels := list(dict.fromkeys(channel for _, channel in sorted_visits)):
            visited[chatter] = channels
        for a, b in (
            pair for offset in range(1, 5) for pair in zip(channels, channels[offset:])
        ):
            cooccurrences[a][b] += 1
            cooccurrences[b][a] += 1
    audience_size = Counter(
        channel for channels in visited.values() for channel in channels
    )
    neighbours = {
        a: sorted(
            (-round(1e12 * n / np.sqrt(audience_size[a] * audience_size[b])), b)
            for b, n in cooccurrences[a].items()
            if n >= 2
        )[:20]
        for a in audience_size
    }
    expected = []
    for chatter, channels in visited.items():
        scores = sum(
            (
                Counter({b: -neg_score for neg_score, b in neighbours[a]})
                for a in channels
            ),
            Counter(),
        )
        ranked = sorted(
            (-scores[c] / 1e12 or 1 / audience_size[c], zlib.crc32(c.encode()), c)
            for c in audience_size.keys() - channels
        )
        expected += [
            (chatter, rank, c, -neg_score)
            for rank, (neg_score, _, c) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(channel_recommendations(spark, any_dir), expected)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, data_dir):
    recommended = defaultdict(set)
    for row in channel_recommendations(spark, data_dir).collect():
        recommended[row[CHATTER_ID_COL]].add(row[CHANNEL_ID_COL])
    posts = posts_by_chatter(data_dir)
    visited = {
        c: {post[CHANNEL_ID_COL] for post in posts[c] if post["event_time"] < CUTOFF}
        for c in recommended
    }
    popular = [
        c
        for c, _ in Counter(
            sorted(c for channels in visited.values() for c in channels)
        ).most_common()
    ]
    hits = Counter()
    for chatter, channels in visited.items():
        new_channels = {post[CHANNEL_ID_COL] for post in posts[chatter]} - channels
        hits["model"] += bool(new_channels & recommended[chatter])
        hits["popularity"] += bool(
            new_channels.intersection([c for c in popular if c not in channels][:5])
        )
    assert hits["model"] > 1.5 * hits["popularity"]


def test_themes_recover_synthetic_vocabularies(spark):
    # Synthetic chat: three themes with disjoint vocabularies, plus noise tokens shared by all.
    rng = random.Random(5)
    vocabularies = {
        name: [f"{name}{n}" for n in range(12)] for name in ("cook", "race", "chess")
    }
    rows = [
        chat(
            n,
            stream_id=f"{name}-{n % 6}",
            message_id=f"{name}-{n}",
            chatter_user_id=str(n),
            message_text=" ".join(
                [*rng.sample(words, 4), "The,", "@someone", "https://x.example"]
            ),
        )
        for name, words in vocabularies.items()
        for n in range(120)
    ]
    rows += [chat(0, stream_id="silent", message_text=None), chat(1, stream_id=None)]
    theme_shares = find_themes(frame(spark, "chat_records", rows), themes=3).collect()

    assert len(theme_shares) == 18 * 3 and sum(
        row.share for row in theme_shares
    ) == pytest.approx(18)
    dominant = [row for row in theme_shares if row.share > 0.9]
    assert len(dominant) == 18 and len({row.theme for row in dominant}) == 3
    for row in dominant:
        assert set(row.theme_terms.split()) <= set(
            vocabularies[row.stream_id.split("-")[0]]
        )


def test_themes_have_no_term_collisions_in_large_vocabulary(spark):
    weights_df = spark.range(40_000).selectExpr(
        f"'c' AS {CHANNEL_ID_COL}",
        "string(id % 2) stream_id",
        "string(id) term",
        "1d weight",
    )
    assignment_counts_df = (
        fit_themes(weights_df, 2)
        .terms.groupBy(expr("int(term) % 2"), expr("chances[0] < chances[1]"))
        .count()
    )
    assert_same_rows(assignment_counts_df, [(0, False, 20_000), (1, True, 20_000)])


def test_themes_beat_single_theme_baseline_on_held_out_log_likelihood(
    spark, large_data_dir
):
    chat_df = Datasets(spark, large_data_dir).read("chat_records")
    is_held_out = pmod(xxhash64(CHATTER_ID_COL), 5) == 0
    train_df, test_df = (
        compute_term_weights(chat_df.filter(condition))
        for condition in (~is_held_out, is_held_out)
    )

    def log_likelihood(num_themes: int) -> float:
        model = fit_themes(train_df, num_themes)
        joined_df = test_df.join(model.mixes, [CHANNEL_ID_COL, "stream_id"]).join(
            model.terms, "term"
        )
        probability_expr = "aggregate(zip_with(mix, chances, (share, chance) -> share * chance), 0d, (a, b) -> a + b)"
        return joined_df.selectExpr(
            f"sum(weight * ln({probability_expr})) / sum(weight)"
        ).first()[0]

    assert log_likelihood(12) > log_likelihood(1)
