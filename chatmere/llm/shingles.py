"""Compute word shingles, and count how many of each document's shingles occur in other documents.

A corpus has about as many shingles as words, so they are packed for the shuffle: one row holds all of
a text chunk's shingles for one bucket, at four bytes per shingle. If there are so many buckets that these
rows would be nearly empty, the shingles are first shuffled by bucket range.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from chatmere.llm.arrays import run_start_mask, sorted_set
from chatmere.llm.batches import iter_chunk_slices
from chatmere.llm.words import LOWERCASE_TABLE, split_words

SHINGLES_PER_BUCKET = 2**21
BUCKETS_PER_RANGE = 2**12
# Maximum number of tasks. With more buckets than this, a task processes several sequentially.
MOST_TASKS = 2**16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PACKED_COLUMNS = ("marks", "owners", "tallies")
PACKED_ROW_SCHEMA = "bucket int, marks binary, owners binary, tallies binary"


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words, as sorted 64-bit hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than `width` words has
    a single shingle, and a text that is null or has no words has none.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes, starts = words.laid_out(
        np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64), width
    )
    hashes = np.zeros(max(len(word_hashes) - width, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    ends = starts + np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return [
        sorted_set(hashes[start:end].view(np.int64)) for start, end in zip(starts, ends)
    ]


def count_shared_shingles(
    texts_df: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return the `shared` count and an `anchor` for each `id` whose `text` shares shingles with other rows.

    Shingles are compared by partial hash, so `shared` may overcount but never undercounts.
    The anchor is a MinHash of the shared shingles, which similar documents tend to have in common.
    """
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(n_partitions, total_shingles // SHINGLES_PER_BUCKET + 1)

    def count_shared_in_bucket(rows: pa.Table) -> pa.Table:
        fingerprints = _unpack_column(rows, "marks", np.uint32)
        owners = _unpack_column(rows, "owners", np.int64)
        order = np.argsort(fingerprints)
        is_run_start = run_start_mask(fingerprints[order])
        shared_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
        bucket_counts = _count_by_owner(
            owners[shared_indices],
            fingerprints[shared_indices],
            rows["bucket"][0].as_py(),
        )
        owner_counts = _merge_owner_counts(
            np.vstack(
                [
                    bucket_counts,
                    _unpack_column(rows, "tallies", np.int64).reshape(-1, 3),
                ]
            )
        )
        return pa.table(_bucket_by_owner(owner_counts, buckets))

    def merge_partial_counts(rows: pa.Table) -> pa.Table:
        owner_counts = _merge_owner_counts(
            _unpack_column(rows, "tallies", np.int64).reshape(-1, 3)
        )
        return pa.table(list(owner_counts.T), ["id", "shared", "anchor"])

    postings_df = _build_postings(texts_df, width, buckets).repartitionById(
        min(buckets, MOST_TASKS), "bucket"
    )
    partial_counts_df = postings_df.groupBy("bucket").applyInArrow(
        count_shared_in_bucket, PACKED_ROW_SCHEMA
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        merge_partial_counts, "id bigint, shared bigint, anchor bigint"
    )


def _build_postings(texts_df: DataFrame, width: int, buckets: int) -> DataFrame:
    """Build the packed postings of all texts with `_iter_posting_batches`.

    Shuffling by bucket range first keeps the packed rows full. It also concentrates each shingle in far
    fewer chunks, which limits bucket skew from very common shingles.
    """
    n_ranges = -(-buckets // BUCKETS_PER_RANGE)

    def iter_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                sets = compute_shingle_sets(batch["text"][chunk], width)
                owners = np.repeat(
                    batch["id"][chunk].to_numpy(), [len(shingles) for shingles in sets]
                )
                yield np.concatenate(sets).view(np.uint64), owners

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, owners in iter_shingles(batches):
            yield from _iter_posting_batches(hashes, owners, buckets)

    def pack_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, owners in iter_shingles(batches):
            yield _pack_buckets(
                _assign_buckets(hashes, buckets) % n_ranges, marks=hashes, owners=owners
            )

    def split_ranges_into_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _unpack_column(batch, "marks", np.uint64)
            owners = _unpack_column(batch, "owners", np.int64)
            yield from _iter_posting_batches(hashes, owners, buckets)

    if n_ranges == 1:
        return texts_df.mapInArrow(pack_by_bucket, PACKED_ROW_SCHEMA)
    # A range does not have to be in a single partition, so Spark is free to split it by size.
    ranges_df = texts_df.mapInArrow(pack_by_range, PACKED_ROW_SCHEMA).hint(
        "rebalance", "bucket"
    )
    return ranges_df.mapInArrow(split_ranges_into_buckets, PACKED_ROW_SCHEMA)


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return hashes.astype(np.uint32) % buckets


def _iter_posting_batches(
    hashes: np.ndarray, owners: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most two postings per shingle per chunk, then map-side counts for the remaining occurrences."""
    fingerprints = (hashes >> 32).astype(np.uint32)
    bucket_ids = _assign_buckets(hashes, buckets)
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    is_excess = np.zeros(len(hashes), bool)
    is_excess[order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]] = True
    yield _pack_buckets(
        bucket_ids[~is_excess],
        marks=fingerprints[~is_excess],
        owners=owners[~is_excess],
    )
    yield _bucket_by_owner(
        _count_by_owner(
            owners[is_excess], fingerprints[is_excess], bucket_ids[is_excess]
        ),
        buckets,
    )


def _count_by_owner(
    owners: np.ndarray, marks: np.ndarray, bucket_ids: np.ndarray | int
) -> np.ndarray:
    return _merge_owner_counts(
        np.column_stack(
            [owners, np.ones_like(owners), marks.astype(np.int64) << 31 | bucket_ids]
        )
    )


def _merge_owner_counts(tallies: np.ndarray) -> np.ndarray:
    """Merge partial counts into one (document id, shared shingle count, minimum anchor) row per document."""
    owners, counts, anchors = tallies[np.argsort(tallies[:, 0])].T
    run_starts = np.flatnonzero(run_start_mask(owners))
    return np.column_stack(
        [
            owners[run_starts],
            np.add.reduceat(counts, run_starts),
            np.minimum.reduceat(anchors, run_starts),
        ]
    )


def _bucket_by_owner(tallies: np.ndarray, buckets: int) -> pa.RecordBatch:
    return _pack_buckets(
        (tallies[:, 0].astype(np.uint64) * HASH_MULTIPLIER >> 32) % buckets,
        tallies=tallies,
    )


def _pack_buckets(buckets: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Return one row per non-empty bucket, with its entries from each array packed as bytes."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    run_starts = np.flatnonzero(run_start_mask(buckets[order]))
    columns = dict.fromkeys(PACKED_COLUMNS, pa.nulls(len(run_starts), pa.binary()))
    for name, values in arrays.items():
        columns[name] = pa.array(
            [entries.tobytes() for entries in np.split(values[order], run_starts)[1:]],
            pa.binary(),
        )
    return pa.record_batch(
        {"bucket": buckets[order[run_starts]].astype(np.int32), **columns}
    )


def _unpack_column(
    rows: pa.Table | pa.RecordBatch, name: str, kind: type
) -> np.ndarray:
    return np.frombuffer(
        b"".join(value.as_buffer() for value in rows[name] if value.is_valid), kind
    )
