"""Detect and remove documents contaminated with benchmark text.

A word-level suffix array is built for each corpus shard (a few MiB of whole texts), and every suffix
of every benchmark item is looked up in it by binary search. Words are compared exactly, not by hash.
Each shard is searched in the task that reads it, so the corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_union,
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from chatmere.llm.arrays import expand_ranges
from chatmere.llm.batches import map_text_chunks, temp_column_name
from chatmere.llm.corpus import read_table
from chatmere.llm.suffix_array import SuffixArray
from chatmere.llm.words import ALPHANUMERIC_TABLE, split_words
from chatmere.operators.projection import with_column_evaluated_once
from chatmere.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
SHARD_BYTES = 2**22
BLOCK_BYTES = 2**23

MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "matches": pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
    }
)


class BenchmarkBlock:
    """A block of tokenized benchmark items to match against corpus shards."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window: int):
        self.item_ids = item_ids
        self.window = window
        self.words = split_words(texts, ALPHANUMERIC_TABLE)
        lengths = self.words.counts
        self.item_at = np.repeat(np.arange(len(lengths)), lengths + 1)
        suffix_lengths = -expand_ranges(-lengths, lengths + 1)
        min_match_lengths = np.minimum(lengths, window)[self.item_at]
        self.longest = int(lengths.max(initial=0))
        # Minimum match length per suffix. Suffixes too short to qualify get an unreachable value.
        self.needed = np.where(
            suffix_lengths >= min_match_lengths, min_match_lengths, self.longest + 1
        )

    def find_in(self, texts: pa.Array) -> pa.Array:
        """Return the word count, maximal matches and matched item IDs for each text in a shard."""
        words = split_words(texts, ALPHANUMERIC_TABLE)
        encoded_shard, text_starts = words.laid_out(
            np.arange(1, len(words.vocabulary) + 1, dtype=np.int32), gap=1
        )
        shard_codes = (
            pc.index_in(self.words.vocabulary, words.vocabulary)
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), words.counts + 1
        )
        match_lengths, items_by_text = self._search(
            SuffixArray(encoded_shard, self.longest), shard_codes, text_indices
        )
        results = [
            {
                "n_words": n_words,
                "matches": [],
                "item_ids": list(items_by_text.get(text_index, set()) - {None}),
            }
            for text_index, n_words in enumerate(words.counts.tolist())
        ]
        starts = np.flatnonzero(match_lengths)
        is_maximal = (
            np.diff(np.maximum.accumulate(starts + match_lengths[starts]), prepend=0)
            > 0
        )
        for start in starts[is_maximal]:
            match = {
                "start": start - text_starts[text_indices[start]],
                "length": match_lengths[start],
            }
            results[text_indices[start]]["matches"].append(match)
        return pa.array(results, MATCH_RESULT_TYPE)

    def _search(
        self, suffix_array: SuffixArray, codes: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        """Return the longest qualifying match length at each position and the matched item IDs per text."""
        match_lengths = np.zeros(len(text_indices), np.int64)
        items_by_text = defaultdict(set)
        patterns, _ = self.words.laid_out(codes, gap=1)
        for length, starts, low, high in suffix_array.search(
            patterns, all_up_to=self.window
        ):
            meets_min_length = self.needed[starts] <= length
            # Equal suffixes share a range, so deduplicate the ranges before expanding them.
            range_starts, unique_indices = np.unique(
                low[meets_min_length], return_index=True
            )
            match_lengths[
                suffix_array.order[
                    expand_ranges(
                        range_starts,
                        high[meets_min_length][unique_indices] - range_starts,
                    )
                ]
            ] = length
            items_by_range = defaultdict(set)
            for i in np.flatnonzero(self.needed[starts] == length):
                items_by_range[low[i], high[i]].add(
                    self.item_ids[self.item_at[starts[i]]]
                )
            for (range_start, range_end), items in items_by_range.items():
                for text_index in set(
                    text_indices[suffix_array.order[range_start:range_end]].tolist()
                ):
                    items_by_text[text_index] |= items
        return match_lengths, items_by_text


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    *,
    into: str = "contamination",
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a struct column named `into` describing each row's overlap with `benchmark` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A match is a verbatim
    run of at least `window` words of an item, or all of a shorter item. The struct has `n_words`,
    `matches` (start and length in words), `longest_match`, `n_hit` (the number of matched words), the sorted
    `item_ids` as strings, and `contaminated` (`n_hit` is positive and at least `percent`% of `n_words`).

    Null and empty texts in either input have no words, and long texts are not truncated. Duplicate
    documents are evaluated independently, an empty input gives an empty output, and only a column named
    `into` is overwritten. Item IDs are deduplicated, and items with a null ID produce matches but are not
    listed. The benchmark is sent to tasks in blocks of about `block_bytes`, with one pass over the
    documents per block. An empty benchmark produces no matches.
    """
    result_col = temp_column_name()
    prev_result_col = temp_column_name()
    for block_index, block in enumerate(
        _iter_benchmark_blocks(benchmark, window, block_bytes)
    ):
        if block_index:
            docs_df = materialize(docs_df, "contamination").withColumnRenamed(
                result_col, prev_result_col
            )
        docs_df = with_column_evaluated_once(
            docs_df,
            result_col,
            map_text_chunks(block.find_in, text_column, MATCH_RESULT_TYPE, SHARD_BYTES),
        )
        if block_index:
            docs_df = docs_df.withColumn(
                result_col, _merge_match_results(col(prev_result_col), col(result_col))
            ).drop(prev_result_col)
    return docs_df.withColumn(
        into, _summarize_contamination(col(result_col), percent)
    ).drop(result_col)


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, text_column: str = "text", **options: int
) -> DataFrame:
    """Drop rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    temp_col = temp_column_name()
    annotated_df = find_contamination(
        docs_df, benchmark, text_column, into=temp_col, **options
    )
    return annotated_df.filter(~col(temp_col).contaminated).drop(temp_col)


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[BenchmarkBlock]:
    items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items_df.agg(
        zeroifnull(F.sum(octet_length(concat_ws(" ", "item_id", "text"))))
    ).first()[0]
    n_blocks = total_bytes // block_bytes + 1
    for block_index in range(n_blocks):
        rows = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        ).collect()
        texts = pa.array([row.text for row in rows], pa.string())
        yield BenchmarkBlock([row.item_id for row in rows], texts, window)


def _merge_match_results(previous: Column, current: Column) -> Column:
    return struct(
        previous.n_words.alias("n_words"),
        array_union(previous.matches, current.matches).alias("matches"),
        array_union(previous.item_ids, current.item_ids).alias("item_ids"),
    )


def _summarize_contamination(result: Column, percent: int) -> Column:
    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.start + match.length)
        n_matched = acc.hit + end - greatest(acc.end, match.start)
        return struct(n_matched.alias("hit"), end.alias("end"))

    matches = sort_array(result.matches)
    zero = lit(0).cast("long")
    n_matched = aggregate(
        matches, struct(zero.alias("hit"), zero.alias("end")), accumulate_coverage
    ).hit
    return struct(
        result.n_words.alias("n_words"),
        matches.alias("matches"),
        zeroifnull(array_max(matches.length)).alias("longest_match"),
        n_matched.alias("n_hit"),
        sort_array(result.item_ids).alias("item_ids"),
        ((n_matched > 0) & (100 * n_matched >= percent * result.n_words)).alias(
            "contaminated"
        ),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmark overlap metrics and a contamination flag for each document."""
    docs_df, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return (
        find_contamination(docs_df, benchmark)
        .select("doc_id", "contamination.*")
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            size("item_ids").cast("long").alias("n_items"),
            sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
            "contaminated",
            "longest_match",
        )
    )
