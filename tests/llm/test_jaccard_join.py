"""Tests that the Jaccard join matches an all-pairs reference while pruning candidate pairs."""

import random

import numpy as np
import pytest

from chatmere.llm import jaccard_join, shingles
from chatmere.llm.jaccard_join import (
    drop_near_duplicates,
    link_near_duplicates,
    ngram_jaccard_join,
)
from chatmere.llm.shingles import _iter_posting_batches, count_shared_shingles
from tests.comparing import assert_same_rows
from tests.llm.by_hand import similar_documents
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, generate_text, table_rows

RESULT_COLUMNS = ("id", "n_shingles", "component_id", "n_links")


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices("xyz", k=rng.randrange(2))
    return " ".join(words)


@pytest.fixture
def opened(monkeypatch):
    """Record the number of groups and the number of expanded group pairs for each join."""
    counts = []
    original_open_groups = jaccard_join._open_groups

    def open_groups_spy(groups, pairs, percent):
        counts.append((groups.count(), pairs.count()))
        return original_open_groups(groups, pairs, percent)

    monkeypatch.setattr(jaccard_join, "_open_groups", open_groups_spy)
    return counts


def test_jaccard_join_matches_all_pairs_reference(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in table_rows(data_dir, "documents")}
    assert_same_rows(ngram_jaccard_join(spark, data_dir), similar_documents(texts))


def test_handles_split_groups_transitive_links_threshold_boundary_and_edge_cases(spark):
    rng = random.Random(0)
    base = generate_text(90, 1)
    words = generate_text(400, 2).split()
    near_duplicates = [
        apply_random_edits(base, rng.randrange(4), rng) for _ in range(150)
    ]
    chain = [" ".join(words[start : start + 60]) for start in range(0, 340, 5)]
    boundary_texts = [
        " ".join(generate_text(104, seed).split()[:length])
        for seed, lengths in {3: (84, 104), 4: (83, 104)}.items()
        for length in lengths
    ]
    texts = [
        *near_duplicates,
        *chain,
        *boundary_texts,
        *EDGE_CASE_TEXTS * 2,
        "two\twords",
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    rng.shuffle(texts)
    linked = link_near_duplicates(make_documents(spark, texts), group_sets=8)
    assert_same_rows(
        linked.select(*RESULT_COLUMNS), similar_documents(dict(enumerate(texts)))
    )


def test_links_small_vocabulary_texts_with_custom_width_and_threshold(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randrange(1, 14)))
        for _ in range(300)
    ]
    linked = link_near_duplicates(
        make_documents(spark, texts), width=1, percent=60, group_sets=16
    )
    assert_same_rows(
        linked.select(*RESULT_COLUMNS),
        similar_documents(dict(enumerate(texts)), width=1, percent=60),
    )


def test_large_near_duplicate_cluster_expands_group_pairs_only_for_outliers(
    spark, opened
):
    rng = random.Random(2)
    base = generate_text(200, 8)
    near_duplicates = [apply_random_edits(base, 2, rng) for _ in range(800)]
    texts = [
        *near_duplicates,
        *near_duplicates[:50],
        *(apply_random_edits(base, 8, rng) for _ in range(8)),
    ]
    linked = link_near_duplicates(make_documents(spark, texts), group_sets=8)
    assert_same_rows(
        linked.select(*RESULT_COLUMNS), similar_documents(dict(enumerate(texts)))
    )
    [(n_groups, n_pairs)] = opened
    assert n_groups > 80 and 0 < n_pairs < 3 * n_groups


def test_finds_all_links_in_partially_overlapping_clusters(spark):
    rng = random.Random(3)
    words = generate_text(217, 9).split()
    bases = [" ".join(words[:200]), " ".join(words[17:])]
    texts = [
        apply_random_edits(base, rng.randrange(4), rng)
        for base in bases
        for _ in range(120)
    ]
    linked = link_near_duplicates(make_documents(spark, texts), group_sets=8)
    assert_same_rows(
        linked.select(*RESULT_COLUMNS), similar_documents(dict(enumerate(texts)))
    )


def test_shared_boilerplate_does_not_expand_group_pairs(spark, opened):
    boilerplate = generate_text(86, 5)
    texts = [f"{boilerplate} {generate_text(18, seed)}" for seed in range(100, 400)]
    assert (
        link_near_duplicates(make_documents(spark, texts), group_sets=4)
        .filter("n_links > 0")
        .isEmpty()
    )
    assert opened[0][0] > 50 and opened[0][1] == 0


@pytest.mark.parametrize("holders", [1, 2, 1000])
def test_emits_at_most_two_postings_per_shingle_per_chunk(holders):
    postings, _ = _iter_posting_batches(
        np.full(holders, 2**40, np.uint64), np.arange(holders), buckets=7
    )
    assert [len(marks) // 4 for marks in postings["marks"].to_pylist()] == [
        min(holders, 2)
    ]


@pytest.mark.parametrize("buckets", [1, 3 * shingles.BUCKETS_PER_RANGE, 8_000_000])
def test_shared_shingle_counts_are_independent_of_bucket_count(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(shingles, "MOST_TASKS", 5)
    prefix = generate_text(24, 10)
    duplicate = generate_text(50, 11)
    texts = [
        *(f"{prefix} {generate_text(9, seed)}" for seed in range(100, 140)),
        duplicate,
        duplicate,
        None,
        "",
        "alone",
    ]
    docs = make_documents(spark, texts).selectExpr("doc_id as id", "text")
    counts_df = count_shared_shingles(docs, 5, buckets * shingles.SHINGLES_PER_BUCKET)
    expected = [*((doc_id, 20) for doc_id in range(40)), (40, 46), (41, 46)]
    assert_same_rows(counts_df.select("id", "shared"), expected)


def test_drop_near_duplicates_keeps_one_per_cluster_and_all_unlinkable_rows(spark):
    text = generate_text(60, 6)
    other_text = generate_text(60, 7)
    expected = [(1, text), (2, other_text), (None, text), (3, None), (4, "")]
    docs = make_documents(
        spark, [(5, text + " x"), (1, text), (2, text.upper()), *expected]
    )
    assert_same_rows(
        drop_near_duplicates(docs), make_documents(spark, expected).collect()
    )
