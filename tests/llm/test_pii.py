"""Tests for PII detection. All addresses, numbers, names and keys in this file are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatmere.llm.pii import (
    PiiModel,
    find_pii,
    fit_pii_model,
    pii_spans,
    fit_label_model,
)
from tests.comparing import assert_same_rows
from tests.llm.by_hand import find_pattern_pii_spans
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    table_rows,
)

UNTRAINED_MODEL = PiiModel({}, {})
FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    " ",
    "-",
    "+",
    "(",
    "1",
    "0255.",
    "256",
    "4111111111111111",
    "+1 555",
    "é",
]


def spans(model: PiiModel, text: str) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in model.find(text)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    templates = [
        "call me on (###) ###-#### today",
        "phone: ###-###-####",
        "order ###-###-#### was sent",
        "invoice 19##-##-## is due",
        "my ssn is 1##-1#-1###",
        "Dear Maria Quell, welcome",
        "signed John Brack",
        "The Times met North Street",
        'token = "a#b#c#d#e#f#a#b#c#d#e#f#a#b#c#d#"',
        "commit a#b#c#d#e#f#a#b#c#d#e#f#a#b#c#d#",
        "write to sam# [at] gmail [dot] com",
    ]
    texts = [
        "".join(str(rng.randrange(10)) if char == "#" else char for char in template)
        for template in templates * 30
    ]
    return fit_pii_model(make_documents(spark, texts))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_regex_reference(text):
    assert spans(UNTRAINED_MODEL, text) == find_pattern_pii_spans(text)


def test_long_repetitive_input_is_scanned_in_linear_time():
    start = time.process_time()
    for fragment in ("a", "1", "A_", "1.", "1 ", "a-"):
        assert all(
            kind == "ip"
            for kind, _, _ in spans(UNTRAINED_MODEL, f"{fragment * 100_000} @ 1")
        )
    assert time.process_time() - start < 20


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        labels
        * np.where(rng.random((50_000, 5)) < accuracy, 1, -1)
        * (rng.random((50_000, 5)) < 0.8)
    )
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    probabilities, estimated_accuracy = fit_label_model(patterns, counts)
    np.testing.assert_allclose(estimated_accuracy, accuracy, atol=0.02)
    is_pii = labels[:, 0] > 0
    majority_vote = votes.sum(axis=1) > 0
    assert np.mean((probabilities[inverse] > 0.5) == is_pii) > np.mean(
        majority_vote == is_pii
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("please call (415) 555-0134 soon", [("phone", "(415) 555-0134")]),
        ("ssn 123-45-6789", [("national_id", "123-45-6789")]),
        ("Dear Anna Wexler, hello", [("name", "Anna Wexler")]),
        ("contact kim [at] yahoo [dot] org", [("email", "kim [at] yahoo [dot] org")]),
        (f"secret: {'9f' * 20}", [("secret", "9f" * 20)]),
        ("😂 call +1 (415) 555-0134", [("phone", "+1 (415) 555-0134")]),
        ("version 1.2.3.4", [("ip", "1.2.3.4")]),
        (f"commit {'9f' * 20} of 2021-03-04, see The Guide", []),
    ],
)
def test_classifier_adds_to_base_spans_and_ignores_hard_negatives(
    model, text, expected
):
    assert [
        (kind, text[start:end]) for kind, start, end in spans(model, text)
    ] == expected


def test_pii_spans_preserves_base_spans_without_adding_false_positives(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in table_rows(data_dir, "documents")}
    rows = pii_spans(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = find_pattern_pii_spans(texts[row.doc_id])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        added_kinds = {
            span.split(":")[0]
            for span in row.spans.split(",")
            if span and span not in serialized
        }
        assert added_kinds == (
            {"secret"} if re.search("(?i)[0-9a-f]{40}", texts[row.doc_id]) else set()
        )


def test_edge_case_rows_have_no_spans(spark):
    docs = make_edge_case_documents(spark)
    assert_same_rows(
        find_pii(docs, fit_pii_model(docs)).selectExpr("size(pii)"),
        [(0,)] * (len(EDGE_CASE_TEXTS) + 2),
    )
