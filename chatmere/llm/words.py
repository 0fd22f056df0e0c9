"""Vectorized word splitting for a chunk of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
ASCII = "".join(map(chr, range(128)))


def build_translation_table(separators: str, lower: bool = True) -> bytes:
    """Build a byte translation table that maps ASCII `separators` to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase if lower else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


CASE_SENSITIVE_TABLE = build_translation_table(string.whitespace, lower=False)
LOWERCASE_TABLE = build_translation_table(string.whitespace)
ALPHANUMERIC_TABLE = build_translation_table(
    "".join(char for char in ASCII if not char.isalnum())
)
ALPHABETIC_TABLE = build_translation_table(
    "".join(char for char in ASCII if not char.isalpha())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. The words of text `i` are `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def laid_out(self, codes: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all words mapped to `codes`, padded with `gap` zeros after each text, and each text's start offset."""
        padded = np.insert(codes[self.ids], np.repeat(self.bounds[1:], gap), 0)
        return padded, self.bounds[:-1] + gap * np.arange(len(self.bounds) - 1)


def split_words(texts: pa.Array, table: bytes) -> TokenizedTexts:
    """Normalize texts with a translation table and split on whitespace. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(normalize_texts(texts, table))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.values.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(np.int64),
    )


def normalize_texts(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply a table from `build_translation_table` to the bytes of each text."""
    data, offsets = to_utf8_buffer(texts)
    return from_utf8_buffer(data.tobytes().translate(table), offsets)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of `to_utf8_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
