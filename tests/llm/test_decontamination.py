"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatmere.llm.decontamination import (
    BenchmarkBlock,
    benchmark_decontamination,
    drop_contaminated,
    find_contamination,
)
from chatmere.llm.suffix_array import SuffixArray
from tests.comparing import assert_same_rows
from tests.llm.by_hand import quoted_words
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, generate_text, table_rows

WORDS = st.lists(st.integers(0, 2), max_size=60).map(lambda words: [*words, 0])
TEXTS = st.lists(st.text("ab", max_size=25).map(" ".join), min_size=1, max_size=4)


def make_benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


@given(WORDS, WORDS)
def test_suffix_array_finds_all_ngram_occurrences(words, patterns):
    suffix_array = SuffixArray(np.array(words), depth=len(patterns))
    actual = {
        (start, length, position)
        for length, *ranges in suffix_array.search(
            np.array(patterns), all_up_to=len(patterns)
        )
        for start, low, high in zip(*ranges)
        for position in suffix_array.order[low:high]
    }
    assert actual == {
        (start, length, position)
        for start in range(len(patterns))
        for length in range(1, patterns.index(0, start) - start + 1)
        for position in range(len(words))
        if words[position : position + length] == patterns[start : start + length]
    }


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS)
def test_matches_are_maximal_spans_contained_in_benchmark_items(texts, items):
    results = (
        BenchmarkBlock(items, pa.array(items), window=3)
        .find_in(pa.array(texts))
        .to_pylist()
    )
    for text, result in zip(texts, results):
        words = text.split()
        spans = [
            (start, end)
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
            for ngram in [" ".join(words[start:end])]
            if any(
                ngram == item or (end - start >= 3 and ngram in item) for item in items
            )
        ]
        maximal = [
            (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
        ]
        assert [
            (match["start"], match["start"] + match["length"])
            for match in result["matches"]
        ] == maximal


def test_long_benchmark_item_is_matched_in_full():
    item = EDGE_CASE_TEXTS[-1]
    results = BenchmarkBlock(["1"], pa.array([item]), window=13).find_in(
        pa.array([f"before {item} after"])
    )
    assert results[0]["matches"].as_py() == [{"start": 1, "length": len(item.split())}]


def test_decontamination_matches_sliding_window_reference(spark, data_dir):
    docs = table_rows(data_dir, "documents")
    items = [tuple(row.values()) for row in table_rows(data_dir, "benchmark")]
    expected = [
        (
            row["doc_id"],
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            0 < n_words <= 20 * n_hit,
        )
        for row, (n_words, n_hit, item_ids) in zip(
            docs, quoted_words([row["text"] for row in docs], items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        benchmark_decontamination(spark, data_dir).drop("longest_match"), expected
    )


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_handles_short_duplicate_and_edge_case_items_across_block_sizes(
    spark, block_bytes
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("-".join(rng.choices("abC", k=rng.randrange(40))) for _ in range(100)),
        "a " * 3000,
    ]
    items = [
        (n, " ".join(rng.choices("Abc", k=rng.randrange(3, 12)))) for n in range(5, 20)
    ]
    items += [
        items[0],
        (5, "two, WORDS"),
        (None, "one"),
        (1, None),
        (2, "?!"),
        (3, "a a a a a a a"),
        (4, "漢字 😂"),
    ]
    result_df = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        window=5,
        block_bytes=block_bytes,
    )
    rows = result_df.orderBy("doc_id").select("contamination.*").collect()
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == quoted_words(
        texts, items, window=5
    )


def test_reports_match_offsets_and_drops_documents_at_five_percent_overlap(spark):
    item = generate_text(30, 1).split()
    excerpt = " ".join(item[4:19])
    texts = [
        f"{generate_text(285, 2)} {excerpt}",
        f"{generate_text(286, 2)} {excerpt}",
        " ".join(item[:12]),
        " ".join(item[12:24]),
        None,
    ]
    docs = make_documents(spark, [*texts, (4, None)])
    items = make_benchmark(spark, [(1, " ".join(item))])
    contamination = find_contamination(docs, items).first().contamination
    assert (contamination.matches, contamination.longest_match) == ([(285, 15)], 15)
    assert_same_rows(drop_contaminated(docs, items), docs.collect()[1:])
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 6
