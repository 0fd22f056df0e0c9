"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode_outer
from tokenizers import Tokenizer

from chatmere.llm.arrays import lengths_to_offsets, expand_ranges
from chatmere.llm.batches import map_text_chunks
from chatmere.llm.words import (
    CASE_SENSITIVE_TABLE,
    SPACE,
    TokenizedTexts,
    from_utf8_buffer,
    split_words,
    to_utf8_buffer,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 2**20
WORDS_PER_CALL = 256
# Per-word encoding is only valid if this text yields the same ids encoded whole and word by word.
PRETOKENIZATION_PROBE = " One  two's\tdeux,\n\nDrei\r\n4.5\x0b\x0cfive.,six... it'll."


class Encoder:
    """Wraps a `tokenizers` tokenizer, caching token ids per word if it has an end-of-word suffix."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._last_ids = [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
        probe = _pretokenize(pa.array([PRETOKENIZATION_PROBE]))
        per_word_ids = self._each(probe.vocabulary.take(probe.ids).to_pylist())[0]
        self._by_word = bool(suffix) and np.array_equal(
            self._each([PRETOKENIZATION_PROBE])[0], per_word_ids
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        if not self._by_word:
            return self._each(texts.to_pylist())
        words = _pretokenize(texts)
        cache_indices = self._remember(words.vocabulary)
        starts = self._bounds[cache_indices][words.ids]
        lengths = np.diff(self._bounds)[cache_indices][words.ids]
        return (
            self._ids[expand_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's cache index."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode in ((is_alpha, self._in_runs), (~is_alpha, self._each)):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            ids, offsets = encode(
                words.take(misses).to_numpy(zero_copy_only=False).tolist()
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._bounds = np.append(self._bounds, len(self._ids) + offsets[1:])
            self._ids = np.append(self._ids, ids)
        return cache_indices

    def _in_runs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in space-joined batches, at half the cost of `_each`.

        Requires exactly one end-of-word token per word, and falls back to `_each` if the counts differ.
        """
        starts = range(0, len(words), WORDS_PER_CALL)
        ids = self._each(
            [" ".join(words[start : start + WORDS_PER_CALL]) for start in starts]
        )[0]
        ends = np.flatnonzero(np.isin(ids, self._last_ids)) + 1
        return (
            (ids, np.append(0, ends)) if len(ends) == len(words) else self._each(words)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = np.zeros(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64)

    def _each(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(encoded), TOKEN_ID_DTYPE
        ), lengths_to_offsets([len(ids) for ids in encoded])


def _pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Split into words, also breaking at a period or comma after an ASCII letter to reduce cardinality."""
    data, offsets = to_utf8_buffer(texts)
    split_points = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    split_points = split_points[
        np.isin(data[split_points - 1], list(string.ascii_letters.encode()))
    ]
    spaced = from_utf8_buffer(
        np.insert(data, split_points, SPACE),
        offsets + np.searchsorted(split_points, offsets),
    )
    return split_words(spaced, CASE_SENSITIVE_TABLE)


def tokenize_and_chunk(
    docs: DataFrame,
    encoder: Encoder,
    max_length: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of `max_length` (the last may be shorter).

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (packed little-endian uint32).
    A null or empty text yields only `end_id`. Null or duplicate document ids get no special handling.
    Other columns are ignored, and empty input produces empty output.
    """

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids, doc_offsets = encoder.encode(texts)
        ids = np.insert(ids, doc_offsets[1:], end_id)
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        counts = -(-np.diff(doc_offsets) // max_length)
        starts = np.repeat(doc_offsets[:-1], counts) + max_length * expand_ranges(
            np.zeros_like(counts), counts
        )
        byte_offsets = np.append(starts, len(ids)) * TOKEN_ID_DTYPE.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), pieces.cast(pa.binary())
        )

    pieces = posexplode_outer(
        map_text_chunks(encode_and_split, text_column, "array<binary>")
    ).alias("piece", "ids")
    return docs.select(col(id_column).alias("doc_id"), pieces).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )
