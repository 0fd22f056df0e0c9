"""Tests that packing preserves all tokens, leaves no gaps, and uses a near-optimal number of sequences."""

import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatmere.llm import token_pieces
from chatmere.llm.corpus import get_tokenizer_path
from chatmere.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    best_fit_packing,
    pack_pieces,
)
from chatmere.llm.packing_plan import plan_layouts
from chatmere.llm.token_pieces import Encoder, tokenize_and_chunk
from tests.llm.by_hand import best_fit_decreasing
from tests.llm.made_up import EDGE_CASE_TEXTS, make_edge_case_documents, table_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\xa0",
        ".",
        ",",
        "'",
        "s",
        "ll",
        "It",
        "é",
        "\u0301",
        "İ",
        "7",
        "<|endoftext|>",
    ]
)


def expected_chunks(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in docs
    ]
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(chunk := ids[start : start + capacity]),
            np.array(chunk, "<u4").tobytes(),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


def validate_and_group_sequences(rows: list, capacity: int) -> dict[int, list]:
    """Group chunks by sequence in offset order, asserting that they are contiguous and within capacity."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        seq_id: list(chunks)
        for seq_id, chunks in groupby(sorted_rows, lambda row: row.sequence_id)
    }
    for chunks in sequences.values():
        ends = np.cumsum([row.length for row in chunks]).tolist()
        assert [row.offset for row in chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return sequences


def count_planned_sequences(histogram: dict[int, int], capacity: int, **options) -> int:
    layouts = plan_layouts(histogram, capacity, **options)
    placed_counts = Counter()
    for layout in layouts:
        assert layout.count > 0 and 0 <= layout.room == capacity - sum(
            n * count for n, count in layout.runs
        )
        for length, count in layout.runs:
            placed_counts[length] += count * layout.count
    assert placed_counts == histogram
    return sum(layout.count for layout in layouts)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 40),
)
def test_plan_assigns_each_chunk_exactly_once(histogram, groups):
    count_planned_sequences(histogram, 60, groups=groups)


def test_plan_beats_best_fit_decreasing_on_adversarial_input():
    assert (
        count_planned_sequences({40: 100, 30: 200}, 100)
        == 100
        < best_fit_decreasing([40] * 100 + [30] * 200, 100)
    )


def test_plan_for_billions_of_chunks_is_within_half_percent_of_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 200_000).astype(int) % 4096 + 1
    histogram = {
        length: count * 10**5 for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        count_planned_sequences(histogram, 4096) <= 1.005 * lengths.sum() * 10**5 / 4096
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(token_pieces, "REMEMBERED_WORDS", 10)
    encoder = Encoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for text in [*EDGE_CASE_TEXTS[1:-1], "a ́b 's <|endoftext|>x", "one two"] * 2:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.fixture(scope="module")
def encoders():
    return Encoder(get_tokenizer_path(TOKENIZER_FILE)), Tokenizer.from_file(
        get_tokenizer_path(TOKENIZER_FILE)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer_on_arbitrary_text(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_packing_preserves_all_tokens_with_low_padding(spark, data_dir):
    expected = expected_chunks(
        [(row["doc_id"], row["text"]) for row in table_rows(data_dir, "documents")],
        4096,
    )
    rows = best_fit_packing(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in sorted(expected)
    ]
    assert (
        len(validate_and_group_sequences(rows, 4096))
        <= 1.01 * sum(row.length for row in rows) / 4096
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    docs = make_edge_case_documents(spark)
    packed = pack_pieces(
        tokenize_and_chunk(
            docs, Encoder(get_tokenizer_path(TOKENIZER_FILE)), 64, end_id=1
        ),
        64,
    )
    rows = packed.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        expected_chunks([row[:2] for row in docs.collect()], 64)
    )
    expected = {
        seq_id: b"".join(row.ids for row in chunks)
        for seq_id, chunks in validate_and_group_sequences(rows, 64).items()
    }
    assert dict(assemble_sequences(packed).collect()) == expected


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
