"""Tests for license detection on synthetic notices that the model was not trained on."""

import pyarrow as pa
import pytest

from chatmere.llm.corpus import read_table
from chatmere.llm.licenses import fit_license_model, license_scan, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, generate_text, table_rows

LICENSE_KEYWORDS = {
    "general public license": "GPL",
    "all rights reserved": "proprietary",
    "cc by-nc": "CC-BY-NC",
    "mit license": "MIT",
    "apache license": "Apache",
}
HELD_OUT = {
    "Everything in this repository is made available under the MIT license.": "MIT",
    "We ship this tool under the Apache License 2.0, see the notice file.": "Apache",
    "You may share it under the GNU General Public License, either version 2 or later.": "GPL",
    "The bindings are covered by the GNU Lesser General Public License.": "LGPL",
    "The server code is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Photo by a visitor, licensed CC BY-SA 4.0": "CC-BY-SA",
    "These notes are shared under CC BY-NC 4.0 for teaching.": "CC-BY-NC",
    "Our data is published under a Creative Commons Attribution 4.0 International license.": "CC-BY",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided"
    " that the following conditions\nare met:": "BSD",
    "Copyright 2031 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "This file is covered by the Mozilla Public License 2.0.": "MPL",
    "Licensed under the Purple Teapot License.": "unknown",
    "This work is released under the Harbor Research Public License, version 4.": "unknown",
    "The general idea is that the public can use the park.": None,
    "He was told to renew his license before the summer.": None,
    "Der Hund spielt mit dem Ball, und die Kinder gehen mit.": None,
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_license_model(read_table(spark, data_dir, "documents"))


@pytest.mark.parametrize("text", HELD_OUT)
def test_predicts_license_family_of_held_out_notices(model, text):
    families = [notice["family"] for notice in model.scan(pa.array([text]))[0].as_py()]
    assert (families or [None]) == [HELD_OUT[text]]


def test_scans_every_paragraph_of_long_text(model):
    text = f"Released under the MIT License.\n{generate_text(50_000, 1)}.\n\nAll rights reserved."
    notices = model.scan(pa.array([text]))[0].as_py()
    assert [
        (notice["paragraph"], notice["family"], notice["template_match"])
        for notice in notices
    ] == [
        (0, "MIT", 1.0),
        (2, "proprietary", 1.0),
    ]


def test_license_scan_matches_keyword_reference(spark, large_data_dir):
    def match_families(text: str) -> str:
        normalized = " ".join(
            word.strip("!|#$%&*") for word in text.lower().split() if word != "|"
        )
        return ",".join(
            sorted(
                family
                for phrase, family in LICENSE_KEYWORDS.items()
                if phrase in normalized
            )
        )

    expected = {
        row["doc_id"]: match_families(row["text"])
        for row in table_rows(large_data_dir, "documents")
    }
    rows = license_scan(spark, large_data_dir).collect()
    assert {row.doc_id: row.families for row in rows} == expected
    assert all(row.license in (row.families or "none").split(",") for row in rows)


def test_edge_case_texts_have_no_notices_and_null_id_rows_are_scanned(spark):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (None, "All rights reserved."),
            (None, "All rights reserved."),
        ],
    )
    counts_df = scan_licenses(docs, fit_license_model(docs)).selectExpr(
        "doc_id", "size(notices)"
    )
    assert_same_rows(
        counts_df,
        [
            *((doc_id, 0) for doc_id in range(len(EDGE_CASE_TEXTS))),
            (None, 1),
            (None, 1),
        ],
    )
