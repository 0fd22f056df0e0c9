"""Tests for language identification: the kernel, held-out accuracy, and edge cases."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from chatmere.llm.corpus import read_table
from chatmere.llm.language import (
    Landmarks,
    drop_unidentified,
    fit_language_model,
    identify_languages,
    language_id,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    table_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_language_model(
        read_table(spark, data_dir, "documents"), texts_per_language=40, landmarks=32
    )


def grams_of(text: str) -> set[bytes]:
    normalized = b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()) + b" "
    return {
        normalized[start : start + n]
        for n in range(1, 5)
        for start in range(len(normalized) - n + 1)
    }


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    texts = ["a", "Der Bär, der Bär!", "the\0cat 9", "漢字"] * 20
    landmarks = ["der cat", "b", "Bär 漢"] * 3
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(grams_of, landmarks)]
        for a in map(grams_of, texts)
    ]
    np.testing.assert_allclose(
        Landmarks.of(pa.array(landmarks)).kernel(pa.array(texts)), expected, rtol=1e-5
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in table_rows(data_dir, "documents")}
    rows = language_id(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = {
        n: "leaked" if zlib.crc32(str(n).encode()) % 3 == 1 else "learned"
        for n in range(12)
    }
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(n, label, label, "s", 1) for n, label in labels.items()],
    )
    assert {row.lang_pred for row in language_id(spark, corpus_dir).collect()} == {
        "learned"
    }


def test_predict_does_not_truncate_long_text(data_dir, model):
    german = " ".join(
        row["text"] for row in table_rows(data_dir, "documents") if row["lang"] == "de"
    )
    assert (
        model.predict(pa.array(["the and " * 600_000 + german[:3000]]))[0][
            "lang_pred"
        ].as_py()
        == "de"
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs = make_edge_case_documents(spark)
    rows = identify_languages(docs, model).collect()
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0.0)] * 4
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        row.lang_pred in model.languages for row in rows[4:]
    )
    assert drop_unidentified(docs, model, min_score=0).collect() == docs.collect()[4:]
    assert (
        drop_unidentified(
            make_documents(spark, ["漢字 かな"]), model, min_score=0.99
        ).count()
        == 0
    )


def test_model_without_training_data_predicts_undetermined(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "lang", when(col("doc_id") < 4, "en")
    )
    model = fit_language_model(docs)
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert drop_unidentified(docs, model).count() == docs.count() - 4


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more languages"):
        fit_language_model(
            make_documents(spark, ["a", "b", "c"]).withColumn("lang", col("text")),
            landmarks=2,
        )
