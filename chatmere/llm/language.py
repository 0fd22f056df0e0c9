"""Language identification by kernel ridge regression on a string kernel.

The kernel of two texts is the number of shared n-grams of one to four bytes (a binary blended spectrum
kernel), divided by the geometric mean of their n-gram counts. Using the Nyström approximation,
each language's one-vs-rest function is a weighted sum of kernel values against a set of landmark texts.
Tasks accumulate the normal equations, so only the landmarks and a small matrix per task are collected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    xxhash64,
)

from chatmere.llm.arrays import find_sorted_indices, run_start_mask, sorted_set
from chatmere.llm.batches import (
    iter_chunk_slices,
    map_text_chunks,
    temp_column_name,
    with_struct_fields,
)
from chatmere.llm.corpus import read_table
from chatmere.llm.words import ALPHABETIC_TABLE, SPACE, normalize_texts, to_utf8_buffer
from chatmere.operators.ordered import top_n_per_group
from chatmere.operators.projection import with_column_evaluated_once
from chatmere.scratch import Scratch

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 4
MATMUL_BATCH_TEXTS = 64
SORT_BATCH_NGRAMS = 2**21
NUM_TRAINING_TASKS = 8
# Longer texts are used as landmarks only if there are too few shorter ones.
LANDMARK_BYTES = 2**14
PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class Landmarks:
    """A bit-packed presence matrix of sorted `grams` by landmark, with per-landmark normalization factors."""

    grams: np.ndarray
    presence: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Landmarks":
        """Build landmarks from the given texts."""
        text_indices, codes = extract_ngrams(texts)
        ngrams = sorted_set(codes)
        presence = np.zeros((len(ngrams), -(-len(texts) // 8)), np.uint8)
        bit_masks = (0x80 >> text_indices % 8).astype(np.uint8)
        np.bitwise_or.at(
            presence, (np.searchsorted(ngrams, codes), text_indices // 8), bit_masks
        )
        return cls(
            ngrams, presence, np.bincount(text_indices).astype(np.float32) ** -0.5
        )

    def features(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Return the given rows of the normalized n-gram-by-landmark matrix."""
        return (
            np.unpackbits(self.presence[ngram_indices], axis=1, count=len(self.scale))
            * self.scale
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return _multiply_presence_matrix(texts, self.grams, self.features)

    def weigh_grams(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights, which give the same scores in one matrix product."""
        blocks = np.array_split(np.arange(len(self.grams)), len(self.grams) // 4096 + 1)
        return np.concatenate(
            [self.features(block) @ coefficients for block in blocks]
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with a per-language weight for each of the sorted `grams`."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's top language and its score as a fraction of the sum of positive scores."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            raw_scores = _multiply_presence_matrix(
                texts.filter(has_letter), self.grams, lambda rows: self.weights[rows]
            )
            clipped_scores = np.maximum(raw_scores.astype(np.float64), 1e-12)
            labels[has_letter] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            scores[has_letter] = clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as parallel arrays of text indices and zero-padded byte codes.

    Texts are lowercased and padded with a space at each end. Non-letter ASCII characters become spaces.
    """
    data, offsets = to_utf8_buffer(
        normalize_texts(
            pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " "), ALPHABETIC_TABLE
        )
    )
    padding = [SPACE] + [0] * (MAX_NGRAM_LENGTH - 1)
    data = np.insert(
        data, np.repeat(offsets[1:], MAX_NGRAM_LENGTH), np.tile(padding, len(texts))
    )
    windows = np.ndarray(len(data) - MAX_NGRAM_LENGTH + 1, ">u4", data, strides=1)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(offsets) + MAX_NGRAM_LENGTH
    )
    chunks = starmap(
        slice, pairwise([*range(0, len(windows), SORT_BATCH_NGRAMS), len(windows)])
    )
    chunk_keys = (
        (text_indices[chunk].astype(np.int64) << 32 | windows[chunk])[data[chunk] != 0]
        for chunk in chunks
    )
    keys = sorted_set(np.concatenate(list(map(sorted_set, chunk_keys))))
    keys_by_length = []
    # Shorter n-grams are prefixes of the longest, so a single sort covers all lengths.
    for unused_bits in range(0, 8 * MAX_NGRAM_LENGTH, 8):
        keys = keys >> unused_bits << unused_bits
        keys = keys[run_start_mask(keys)]
        keys_by_length.append(keys[keys & (0xFF << unused_bits) != 0])
    keys = np.concatenate(keys_by_length)
    return keys >> 32, keys.astype(np.uint32)


def _multiply_presence_matrix(
    texts: pa.Array, ngrams: np.ndarray, get_rows: Callable
) -> np.ndarray:
    """Multiply the normalized text-by-n-gram presence matrix by a matrix with one row per entry in `ngrams`."""
    products = []
    for start in range(0, len(texts), MATMUL_BATCH_TEXTS):
        batch = texts[start : start + MATMUL_BATCH_TEXTS]
        text_indices, codes = extract_ngrams(batch)
        encoded = pa.array(codes).dictionary_encode()
        rows = find_sorted_indices(ngrams, encoded.dictionary.to_numpy())
        in_vocabulary = rows >= 0
        # Out-of-vocabulary n-grams all map to column 0, which is excluded from the product.
        columns = np.cumsum(in_vocabulary) * in_vocabulary
        presence = np.zeros((len(batch), in_vocabulary.sum() + 1), np.float32)
        presence[text_indices, columns[encoded.indices.to_numpy()]] = 1
        products.append(
            presence[:, 1:]
            @ get_rows(rows[in_vocabulary])
            / np.sqrt(np.bincount(text_indices))[:, None]
        )
    return np.concatenate(products)


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    *,
    texts_per_language: int = 1000,
    landmarks: int = 512,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train on at most `texts_per_language` distinct, untruncated texts per language, sampled by hash.

    `landmarks` of these texts are selected evenly across languages, and the number of languages must
    not exceed `landmarks`. Rows with a null label or no letters are skipped. If no rows remain, the
    model has no languages.
    """
    labelled = (
        docs.select(text_column, label_column)
        .toDF("text", "label")
        .filter("label is not null")
    )
    label_counts = dict(labelled.groupBy("label").count().take(landmarks + 1))
    if len(label_counts) > landmarks:
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    with Scratch(docs.sparkSession, "languages") as scratch:
        sample = scratch.save(
            _sample_by_language(labelled, label_counts, texts_per_language)
        )
        languages = sorted(
            row.label for row in sample.filter("place = 1").select("label").collect()
        )
        if not languages:
            return LanguageModel(
                (), np.zeros(0, np.uint32), np.zeros((0, 0), np.float32)
            )
        landmark_rows = sample.orderBy(
            octet_length("text") > LANDMARK_BYTES, "place", "label"
        ).take(landmarks)
        texts = pa.array([row.text for row in landmark_rows])
        basis = Landmarks.of(texts)
        gram_matrix, moments = np.hsplit(
            _normal_equations(sample, basis, languages), [len(texts)]
        )
    penalty = ridge * basis.kernel(texts) + 1e-6 * np.eye(len(texts))
    coefficients = np.linalg.solve(gram_matrix + penalty, moments)
    return LanguageModel(tuple(languages), basis.grams, basis.weigh_grams(coefficients))


def _sample_by_language(
    labelled: DataFrame, label_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample each language, prefiltering map-side to about twice `sample_size` to keep the shuffle small."""
    strides = [max(count // (2 * sample_size), 1) for count in label_counts.values()]
    stride_by_label = map_from_arrays(
        lit(list(label_counts)).cast("array<string>"), lit(strides).cast("array<long>")
    )
    sampled = labelled.withColumn("lot", xxhash64("text")).filter(
        pmod("lot", stride_by_label[col("label")]) == 0
    )
    deduplicated = sampled.filter(col("text").rlike(LETTER_PATTERN)).dropDuplicates(
        ["label", "lot"]
    )
    return top_n_per_group(deduplicated, sample_size, keys=["label"], order=["lot"])


def _normal_equations(
    sample: DataFrame, basis: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute [K'K | K'Y] for the sample-by-landmark kernel matrix K and the one-vs-rest targets Y."""
    shape = (len(basis.scale), len(basis.scale) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                kernel = basis.kernel(batch["text"][chunk])
                labels = pc.index_in(
                    batch["label"][chunk], pa.array(languages)
                ).to_numpy()
                sums += kernel.T @ np.hstack([kernel, np.eye(len(languages))[labels]])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.coalesce(NUM_TRAINING_TASKS)
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    return sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 to every row, replacing existing columns with those names.

    Predictions depend only on the full text. A text that is null or has no letters gets `und` and 0,
    as does every text if the model has no languages. Ties are broken alphabetically by language.
    Duplicate rows get the same result, and empty input returns no rows.
    """
    return with_struct_fields(
        docs, map_text_chunks(model.predict, text_column, PREDICTION_SCHEMA)
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Return the unmodified rows whose text has a letter and whose top language scores at least `min_score`.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col(text_column).rlike(LETTER_PATTERN))
    temp_column = temp_column_name()
    scored = with_column_evaluated_once(
        docs,
        temp_column,
        map_text_chunks(model.predict, text_column, PREDICTION_SCHEMA),
    )
    return scored.filter(
        (col(temp_column).lang_pred != UNDETERMINED)
        & (col(temp_column).score >= min_score)
    ).drop(temp_column)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
