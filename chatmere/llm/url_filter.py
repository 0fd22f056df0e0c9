"""Allow or block URLs by the longest matching rule.

Rules are stored in a broadcast trie. A lookup traverses the host labels in reverse order and, from
each host node it visits, the path segments, so its cost is independent of the number of rules.
"""

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type

from chatmere.llm.batches import temp_column_name
from chatmere.llm.corpus import read_table
from chatmere.operators.projection import with_column_evaluated_once
from chatmere.scratch import materialize

ALLOW, BLOCK = "allow", "block"
SITE_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Every Python worker holds a trie in memory, which takes about 50 times the size of its rule text.
MAX_TRIE_CHARS = 2**22
# Matches are compared by these fields in order. "block" sorts after "allow", so it wins ties.
RULE_MATCH_TYPE = pa.struct(
    {"length": pa.int32(), "verdict": pa.string(), "rule": pa.string()}
)

# Reserved trie keys; labels and segments contain no slash, so they cannot collide. PATHS holds a host's
# path subtree, and ENDINGS the rules that end at this node, keyed by the text after their last slash.
PATHS, ENDINGS = "/", "//"


def build_tries(
    rules: Iterable[tuple[str, str]], max_trie_chars: int = MAX_TRIE_CHARS
) -> Iterator[dict]:
    """Build size-limited tries from (verdict, rule) pairs. A rule is a host followed by an optional path."""
    trie, n_chars = {}, 0
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {rule!r} is neither {ALLOW} nor {BLOCK}")
        if (n_chars := n_chars + len(rule)) > max_trie_chars:
            yield trie
            trie, n_chars = {}, len(rule)
        host, slash, path = rule.partition("/")
        *segments, segment_prefix = (slash + path).split("/")
        node = trie
        for key in (
            *reversed(host.translate(LOWER_CASE).split(".")),
            PATHS,
            *segments,
            ENDINGS,
        ):
            node = node.setdefault(key, {})
        if segment_prefix not in node or verdict == BLOCK:
            node[segment_prefix] = (len(rule), verdict, rule)
    yield trie


def classify_urls(
    pages: DataFrame,
    tries: Iterable[dict],
    default: str = ALLOW,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to each row, replacing existing columns with those names.

    A rule matches its host and all subdomains when its path is a prefix of the URL's. The longest rule
    wins, and block wins ties. If no rule matches, `rule` is null and the verdict is `default`.
    The host is everything between `://` and the path, including any port, with A-Z lowercased. A URL that
    is null or lacks `://` has an empty host and path. URL length is unlimited, duplicate rows are preserved,
    and empty input produces empty output. Each additional trie costs another pass over the data.
    """
    url = coalesce(url_column, lit(""))
    best_match_col = temp_column_name()
    host = translate(
        regexp_extract(url, HOST_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = regexp_extract(url, HOST_PATH_PATTERN, 2)
    for trie_index, trie in enumerate(tries):
        rule_match = _find_longest_match(pages.sparkSession, trie, host, path)
        if trie_index:
            pages = materialize(pages, "url-rules")
            rule_match = greatest(best_match_col, rule_match)
        pages = with_column_evaluated_once(pages, best_match_col, rule_match)
    verdict = coalesce(col(best_match_col).verdict, lit(default))
    new_columns = {
        "host": host,
        "path": path,
        "rule": col(best_match_col).rule,
        "verdict": verdict,
    }
    return pages.withColumns(new_columns).drop(best_match_col)


def _find_longest_match(
    spark: SparkSession, trie: dict, host: Column, path: Column
) -> Column:
    broadcast_trie = spark.sparkContext.broadcast(trie)

    @arrow_udf(from_arrow_type(RULE_MATCH_TYPE))
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        url_parts = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                max(_iter_matching_rules(broadcast_trie.value, *parts), default=None)
                for parts in url_parts
            ],
            RULE_MATCH_TYPE,
        )

    return match_urls(host, path)


def _iter_matching_rules(node: dict, host: str, path: str) -> Iterator[tuple]:
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        path_node = node.get(PATHS)
        for segment in segments:
            if path_node is None:
                break
            yield from _match_segment_prefixes(path_node.get(ENDINGS, {}), segment)
            path_node = path_node.get(segment)


def _match_segment_prefixes(rules: dict, segment: str) -> list[tuple]:
    """Return rules keyed by a prefix of `segment`, scanning the keys or the prefixes, whichever are fewer."""
    candidates = (
        rules
        if len(rules) <= len(segment)
        else (segment[:end] for end in range(len(segment) + 1))
    )
    return [
        rules[prefix]
        for prefix in candidates
        if prefix in rules and segment.startswith(prefix)
    ]


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL against the site rules."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), build_tries(SITE_RULES)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(verdict, site, folder) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || folder AS rule, coalesce(verdict, 'allow') AS verdict
FROM places LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || folder) DESC) = 1
"""
