"""Tests for exact deduplication within a batch and against the stored index."""

import pyarrow.parquet as pq
import pytest

from chatmere.llm import selection
from chatmere.llm.digest_index import (
    EXACT_DEDUP_SQL,
    DigestIndex,
    exact_dedup,
    text_digest,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    make_documents,
    write_corpus,
)


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "an index"), buckets=4)


def admit_documents(index: DigestIndex, docs):
    return index.admit(docs).select("id", "keep_id", "group_size", "kept")


def test_exact_dedup_matches_reference_sql(spark, data_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "Two Words",
        " Two\t\nWords\r",
        "two words",
        EDGE_CASE_TEXTS[-1] + "!",
        EDGE_CASE_TEXTS[-1],
    ]
    edge_case_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(-n, text, None, None, None) for n, text in enumerate(texts)],
    )
    for corpus_dir in (data_dir, edge_case_dir):
        assert_same_rows(
            exact_dedup(spark, corpus_dir), query_duckdb(EXACT_DEDUP_SQL, corpus_dir)
        )


def test_reopened_index_retains_earlier_batches_and_admit_is_idempotent(
    spark, tmp_path, index
):
    index.admit(make_documents(spark, [(7, "old"), (8, "other")]))
    index.close()
    reopened = DigestIndex(spark, str(tmp_path / "an index"), buckets=9)
    for _ in range(2):
        result_df = admit_documents(
            reopened, make_documents(spark, [(1, "old"), (3, "new"), (2, "new")])
        )
        assert_same_rows(
            result_df, [(1, 7, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        )
    assert reopened.buckets == 4 and reopened.read().count() == 3


def test_index_buckets_are_sorted_and_join_does_not_shuffle_index(
    spark, tmp_path, index
):
    docs = make_documents(spark, [str(i) for i in range(200)])
    index.admit(docs)
    stored = [
        pq.ParquetFile(path).read()["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(stored) == 4 and all(digests == sorted(digests) for digests in stored)
    plan = (
        index.unseen(docs.select(text_digest("text").alias("digest")))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        "SortMergeJoin" in str(plan)
        and "LeftAnti" in str(plan)
        and str(plan).count("Exchange") == 1
    )


@pytest.mark.parametrize("broadcast_bytes", [selection.BROADCAST_BYTES, -1])
def test_deduplicates_identical_rows_and_rows_with_null_ids(
    spark, index, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(selection, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    expected_df = make_documents(spark, [(1, "a"), (2, "b"), (None, "c"), (3, None)])
    assert_same_rows(
        index.drop_copies(make_documents(spark, rows)), expected_df.collect()
    )


@pytest.mark.parametrize("buckets", [None, 6])
def test_copy_to_compacts_to_one_sorted_file_per_bucket_and_preserves_rows(
    spark, tmp_path, index, buckets
):
    for start in (0, 100):
        index.admit(
            make_documents(
                spark, [(doc_id, str(doc_id)) for doc_id in range(start, start + 100)]
            )
        )
    for _ in range(2):
        compacted = index.copy_to(str(tmp_path / "copy"), buckets)
    stored = [
        pq.ParquetFile(path).read()["digest"].to_pylist()
        for path in tmp_path.glob("copy/*/*.parquet")
    ]
    assert len(stored) == (buckets or 4) and all(
        digests == sorted(digests) for digests in stored
    )
    assert sorted(compacted.read().collect()) == sorted(index.read().collect())
    assert_same_rows(
        admit_documents(compacted, make_documents(spark, [(-1, "150")])),
        [(-1, 150, 1, False)],
    )
