"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Based on the token-group matrix of Li, Yu and Koudas (2021):

1. Identical shingle sets are deduplicated. A set that shares too few shingles with the rest of the
   corpus cannot have a link and is pruned from the matrix.
2. The remaining sets are partitioned by MinHash, so that similar ones tend to share a group.
   Oversized groups are split. Each group is stored with the union of its shingles.
3. When near-duplicates span several groups, those close to their common core provably form a clique
   (see `cliques`). Groups in the same clique are never compared.
4. The unions form the matrix. Its rarest tokens identify the candidate groups for each member.
5. A query's overlap with a group's union is an upper bound on its overlap with each member. Exact
   overlaps are computed, by matrix multiplication, only if that bound is high enough.

Grouping affects performance but never the result. Links are counted and reduced to star graphs in the
task that finds them. A clique takes time linear in its size. Each group of near-duplicates too far from
the core to join the clique needs a small matrix product with every candidate group in its cluster.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from chatmere.llm.batches import map_text_chunks, with_struct_fields
from chatmere.llm.cliques import build_clique_links, separate_cliques
from chatmere.llm.corpus import read_table
from chatmere.llm.selection import broadcast_if_small, filter_retained_rows, text_key
from chatmere.llm.set_groups import (
    GROUP_SETS,
    LINK_SCHEMA,
    PROBE_SCHEMA,
    SetGroup,
    assign_groups,
    aggregate_groups,
)
from chatmere.llm.shingles import count_shared_shingles, compute_shingle_sets
from chatmere.operators.components import connected_components
from chatmere.operators.joins import null_safe_join
from chatmere.scratch import Scratch, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80


def link_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of at least `percent`.

    For each row, returns `id`, `text_key`, `n_shingles`, `n_links` (the number of other rows linked to it),
    `component_id` (the smallest integer id in its connected component) and `kept` (whether it is that
    document). Rows with a null id, null text or no words have no links and form singleton components.
    Repeated rows count as ordinary duplicates. Texts are shingled in full, other columns are ignored,
    and empty input returns no rows. Shingles are compared by their 64-bit hashes.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    texts = texts.withColumn("text_key", text_key("text"))
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        rows, metrics = scratch.save_measuring(
            _compute_shingle_stats(texts, width), size=zeroifnull(F.sum("n_shingles"))
        )
        sets = scratch.save(_deduplicate_sets(rows))
        shared_counts = count_shared_shingles(
            texts.filter("id is not null").select("id", "text"), width, metrics["size"]
        )
        candidate_sets = scratch.save(
            sets.join(shared_counts, "id").filter(
                f"100 * shared >= {percent:d} * n_shingles"
            )
        )
        groups = scratch.save(_build_groups(texts, candidate_sets, width, group_sets))
        groups = separate_cliques(groups, percent, group_sets, scratch)
        links = scratch.save(
            _open_groups(
                groups, _find_candidate_pairs(groups, percent, scratch), percent
            )
        )
        set_results = scratch.save(_build_set_results(sets, links))
        return materialize(_build_row_results(rows, set_results), "similar-documents")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **similarity_options: int,
) -> DataFrame:
    """Return one unmodified row per connected component, as selected by `link_near_duplicates`."""
    return filter_retained_rows(
        docs,
        link_near_duplicates(docs, id_column, text_column, **similarity_options),
        id_column,
        text_column,
    )


def _compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Compute each row's shingle count and shingle set digest. The digest is null if the row cannot link."""

    def compute_stats(chunk: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(chunk, width)
        return pa.array(
            [
                {
                    "n_shingles": len(shingles),
                    "digest": xxhash.xxh3_128_digest(shingles),
                }
                for shingles in sets
            ]
        )

    stats = with_struct_fields(
        texts,
        map_text_chunks(compute_stats, "text", "n_shingles bigint, digest binary"),
    )
    digest = expr("if(n_shingles > 0 and id is not null, digest, null)")
    return stats.drop("text").withColumn("digest", digest)


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    representative = F.min(struct("id", "text_key")).alias("first")
    sets = (
        rows.filter("digest is not null")
        .groupBy("digest", "n_shingles")
        .agg(representative, F.count("*").alias("copies"))
    )
    return sets.select(
        "digest",
        "n_shingles",
        "first.*",
        "copies",
        monotonically_increasing_id().alias("set_no"),
    )


def _build_groups(
    texts: DataFrame, sets: DataFrame, width: int, group_sets: int
) -> DataFrame:
    """Build a `SetGroup` per group, shuffling texts because they are smaller than their shingles."""
    members = assign_groups(sets, group_sets).select(
        "id", "text_key", "set_no", "copies", "group", "anchor"
    )
    member_texts = texts.join(broadcast_if_small(members), ["id", "text_key"])
    return aggregate_groups(
        member_texts, "text", lambda chunk: compute_shingle_sets(chunk, width)
    )


def _find_candidate_pairs(
    groups: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return the (`group`, `other`) pairs that may contain a link according to the token-group matrix.

    Each probe is first joined to the cliques containing its token, excluding its own, and only then
    to their groups. This avoids generating pairs of groups within the same clique.
    """
    size_bounds = [
        array_min("content.sizes").alias("smallest"),
        array_max("content.sizes").alias("largest"),
    ]
    unions = groups.select("group", "clique", *size_bounds, "content.union")
    matrix = unions.withColumn("token", explode("union")).drop("union")
    clique_or_group = coalesce("clique", "group")
    token_stats = matrix.groupBy("token").agg(
        F.count("*").alias("n_groups"),
        (F.min(clique_or_group) < F.max(clique_or_group)).alias("is_shared"),
    )
    postings = scratch.save(
        null_safe_join(
            matrix, token_stats.filter("is_shared").drop("is_shared"), ["token"]
        )
    )
    tokens_by_frequency = sort_array(collect_list(struct("n_groups", "token"))).token
    query_groups = groups.select(
        "group", clique_or_group.alias("home"), "content"
    ).join(postings.groupBy("group").agg(tokens_by_frequency.alias("tokens")), "group")

    def build_probes(
        group: pa.Scalar,
        clique_or_group: pa.Scalar,
        content: pa.Scalar,
        tokens: pa.Scalar,
    ) -> dict:
        group_probes = SetGroup.restore(content).probes(
            tokens.values.to_numpy(), percent
        )
        count = len(group_probes["token"])
        return {
            "other": np.full(count, group.as_py()),
            "home": np.full(count, clique_or_group.as_py()),
        } | group_probes

    probes = _flat_map_rows(
        query_groups, build_probes, f"other bigint, home bigint, {PROBE_SCHEMA}"
    )
    clique_probes = probes.join(
        postings.select("token", "clique").distinct(), "token"
    ).filter("not clique <=> home")
    matches = null_safe_join(clique_probes, postings, ["token", "clique"])
    size_filter = (
        f"largest >= query_smallest and {percent:d} * smallest <= 100 * query_largest"
    )
    pair_columns = [
        least("group", "other").alias("group"),
        greatest("group", "other").alias("other"),
    ]
    return (
        matches.filter(f"group != other and {size_filter}")
        .select(*pair_columns)
        .distinct()
    )


def _open_groups(groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    def link_within_group(content: pa.Scalar) -> dict:
        return SetGroup.restore(content).links_within(percent)

    def link_across_groups(content: pa.Scalar, other_content: pa.Scalar) -> dict:
        return SetGroup.restore(content).links_with(
            SetGroup.restore(other_content), percent
        )

    multi_member_groups = groups.filter(
        "clique is null and size(content.numbers) > 1"
    ).select("content")
    contents = groups.select("group", "content")
    paired = pairs.join(contents, "group").join(
        contents.toDF("other", "other_content"), "other"
    )
    content_pairs = paired.select("content", "other_content")
    return (
        _flat_map_rows(multi_member_groups, link_within_group, LINK_SCHEMA)
        .union(_flat_map_rows(content_pairs, link_across_groups, LINK_SCHEMA))
        .union(build_clique_links(groups))
    )


def _flat_map_rows(
    rows: DataFrame, func: Callable[..., dict], columns: str
) -> DataFrame:
    """Flat-map rows with `func`, which takes a row's values and returns one array per output column."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if results := [func(*values) for values in zip(*batch.columns)]:
                yield pa.record_batch(
                    {
                        name: np.concatenate([result[name] for result in results])
                        for name in results[0]
                    }
                )

    return rows.mapInArrow(map_batches, columns)


def _build_set_results(sets: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(
        links.select("set_no", "lowest").toDF("src", "dst")
    )
    set_components = sets.join(
        components.toDF("set_no", "component"), "set_no", "left"
    ).withColumns({"component": coalesce("component", "set_no")})
    representatives = set_components.groupBy("component").agg(
        F.min(struct("id", "text_key")).alias("first")
    )
    degrees = links.groupBy("set_no").agg(F.sum("links").alias("links"))
    return null_safe_join(
        set_components.join(degrees, "set_no", "left"), representatives, ["component"]
    ).select(
        "digest", "first", (zeroifnull("links") + col("copies") - 1).alias("n_links")
    )


def _build_row_results(rows: DataFrame, set_results: DataFrame) -> DataFrame:
    row_key = struct("id", "text_key")
    representative = coalesce("first", row_key)
    return rows.join(set_results, "digest", "left").select(
        "id",
        "text_key",
        "n_shingles",
        zeroifnull("n_links").alias("n_links"),
        representative.id.alias("component_id"),
        (representative == row_key).alias("kept"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count."""
    linked = link_near_duplicates(read_table(spark, data_dir, "documents"))
    return linked.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )
