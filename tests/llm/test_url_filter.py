"""Tests that trie-based URL filtering matches a linear scan of the rules. All URLs are synthetic."""

import random
from itertools import product

import pytest

from chatmere.llm.url_filter import (
    ALLOW,
    BLOCK,
    URL_VERDICTS_SQL,
    build_tries,
    classify_urls,
    url_filter,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import query_duckdb, make_documents, write_corpus

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/x?a=/b#c",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://notexample.com/en/",
    "http://a.www.example.com/en//",
    "http://example.com:80/en/",
    "http://É.net/es/\nnext",
    "x?to=http://a.net/fr/http://b.com/",
    "http://a.net#/es/",
    "http://" + "a." * 5000 + "net/es/" + "b/" * 5000,
]


def test_url_filter_matches_reference_sql(spark, data_dir, tmp_path):
    edge_case_dir = write_corpus(
        spark,
        tmp_path,
        pages=[(page_id, url, None) for page_id, url in enumerate(EDGE_CASE_URLS)],
    )
    for corpus_dir in (data_dir, edge_case_dir):
        assert_same_rows(
            url_filter(spark, corpus_dir), query_duckdb(URL_VERDICTS_SQL, corpus_dir)
        )


@pytest.mark.parametrize("trie_characters", [10**6, 100])
def test_selects_longest_match_and_prefers_block_on_ties_across_trie_sizes(
    spark, trie_characters
):
    hosts = ["a", "b", "a.a", "b.a", "ba.a", "a.b.a"]
    paths = ["", "/", "/x", "/x/", "/xy", "/xy/z", "/x/y", "/x//", "/y/"]
    host_paths = list(product(hosts, paths))
    rules = random.Random(0).sample(
        [
            (verdict, *host_path)
            for verdict in (ALLOW, BLOCK)
            for host_path in host_paths
        ],
        40,
    )

    def match_by_scan(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return (host, path, *max(matching_rules, default=(0, "unlisted", None))[:0:-1])

    pages = make_documents(
        spark, [f"http://{host}{path}" for host, path in host_paths * 2]
    )
    tries = build_tries(
        [(verdict, domain + prefix) for verdict, domain, prefix in rules],
        trie_characters,
    )
    result_df = classify_urls(pages, tries, default="unlisted", url_column="text")
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [match_by_scan(*host_path) for host_path in host_paths * 2],
    )


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="neither"):
        list(build_tries([("maybe", "com/")]))
