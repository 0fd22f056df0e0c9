"""Tests that token counts match SentencePiece."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatmere.llm import token_counts
from chatmere.llm.corpus import get_tokenizer_path
from chatmere.llm.token_counts import MODEL_FILE, TokenCounter, count_tokens
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_documents, table_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "the",
        "ing",
        "a",
        ";",
        "<s>",
        "<0x41>",
        "漢",
    ]
)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load(get_tokenizer_path(MODEL_FILE))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_counts_match_sentencepiece_on_arbitrary_text(counter, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(counter.model.encode(text)) for text in texts
    ]


def test_merges_only_distinct_out_of_vocabulary_pre_tokens(counter, monkeypatch):
    merged_pre_tokens = []
    original_merged_lengths = token_counts._merged_lengths

    def merged_lengths_spy(model, pre_tokens):
        merged_pre_tokens.extend(pre_tokens.to_pylist())
        return original_merged_lengths(model, pre_tokens)

    monkeypatch.setattr(token_counts, "_merged_lengths", merged_lengths_spy)
    counter.count(pa.array(["the house zzxqj and the zzxqj"]))
    assert merged_pre_tokens == [" zzxqj"]


def test_counts_tokens_in_every_document_without_truncation(spark, data_dir, counter):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n := len(counter.model.encode(row["text"])),
            n > 4096,
        )
        for row in table_rows(data_dir, "documents")
    ]
    assert_same_rows(token_counts.token_counts(spark, data_dir), expected)


def test_counts_tokens_in_edge_case_rows(spark, counter):
    docs = make_edge_case_documents(spark)
    texts = [(row.doc_id, row.text or "") for row in docs.collect()]
    expected = [
        (doc_id, len(text.encode()), len(counter.model.encode(text)))
        for doc_id, text in texts
    ]
    assert_same_rows(
        count_tokens(docs, counter).select("doc_id", "n_bytes", "n_tokens"), expected
    )
