"""License notice detection and classification by license family.

A logistic regression on word unigrams and bigrams classifies each paragraph as a known family, `unknown`
(a notice for some other license) or `none`. It is trained on augmented templates mixed with non-license
paragraphs from the corpus. Held-out examples and unseen licenses are used to calibrate its probabilities
and the minimum confidence for accepting a family. A family is accepted only if the paragraph also
contains most of one of its templates; otherwise the notice is `unknown`.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    get,
    length,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from chatmere.llm.arrays import lengths_to_offsets, find_sorted_indices, sorted_set
from chatmere.llm.batches import map_text_chunks
from chatmere.llm.corpus import read_table
from chatmere.llm.license_templates import (
    NOTICE_TEMPLATES,
    LICENSE_NAMES,
    HARD_NEGATIVES,
    OTHER_LICENSE_NAMES,
    LICENSE_TEXTS,
)
from chatmere.llm.softmax import compute_logits, fit_softmax, softmax_probabilities
from chatmere.llm.words import ALPHANUMERIC_TABLE, split_words
from chatmere.operators.projection import with_column_evaluated_once

NONE, UNKNOWN = "none", "unknown"
CLASSES = (NONE, UNKNOWN, *LICENSE_NAMES)
# A line break ends a paragraph if it follows the end of a sentence or precedes a blank line.
PARAGRAPH_BREAK_PATTERN = r"[.!?|][ \t\r]*\n\s*|\n[ \t\r]*\n\s*"
# Paragraphs with these keywords may be notices, so they are not sampled as negative examples.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|rechte|droits|derechos|permission|redistribut|domain|\bcc|gpl"
VARIATIONS_PER_CLASS = 300
# Target fraction of unseen licenses that pass the confidence threshold as a known family.
UNKNOWN_FALSE_ACCEPT_RATE = 0.05
TEMPLATE_MATCH_THRESHOLD = 0.75

NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "paragraph": pa.int64(),
            "family": pa.string(),
            "confidence": pa.float64(),
            "template_match": pa.float64(),
        }
    )
)


class NgramFeatures:
    """Maps word unigrams and bigrams to feature indices. Feature 0 is the bias, present in every paragraph."""

    def __init__(self, texts: list[str]):
        self._words = split_words(pa.array(texts), ALPHANUMERIC_TABLE).vocabulary
        self._codes = sorted_set(self._occurrences(pa.array(texts))[1])

    def __len__(self) -> int:
        return len(self._codes)

    def present_in(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (paragraph, feature) index pairs as parallel arrays, sorted by paragraph."""
        paragraph_indices, codes = self._occurrences(paragraphs)
        features = find_sorted_indices(self._codes, codes)
        return np.divmod(
            sorted_set((paragraph_indices * len(self) + features)[features >= 0]),
            len(self),
        )

    def of_each(self, paragraphs: list[str]) -> list[np.ndarray]:
        """Return one array of feature indices per paragraph."""
        paragraph_indices, features = self.present_in(pa.array(paragraphs))
        return np.split(
            features, np.searchsorted(paragraph_indices, np.arange(1, len(paragraphs)))
        )

    def _occurrences(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(paragraphs, ALPHANUMERIC_TABLE)
        vocabulary_ids = (
            pc.index_in(words.vocabulary, self._words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        word_ids, starts = words.laid_out(vocabulary_ids, gap=1)
        unigram_positions = np.flatnonzero(word_ids)
        bigram_positions = unigram_positions[word_ids[unigram_positions + 1] > 0]
        codes = [
            np.zeros_like(starts),
            word_ids[unigram_positions],
            word_ids[bigram_positions] * (len(self._words) + 1)
            + word_ids[bigram_positions + 1],
        ]
        paragraph_indices = (
            np.searchsorted(
                starts,
                np.concatenate([starts, unigram_positions, bigram_positions]),
                "right",
            )
            - 1
        )
        return paragraph_indices, np.concatenate(codes)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights per feature and class, and the features of each family's templates."""

    grams: NgramFeatures
    weights: np.ndarray
    threshold: float
    templates: dict[str, list[np.ndarray]]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license notices in each text as a `NOTICES_TYPE` array."""
        paragraph_lists = pc.split_pattern_regex(texts, PARAGRAPH_BREAK_PATTERN)
        paragraphs = paragraph_lists.flatten()
        offsets = lengths_to_offsets(paragraph_lists.value_lengths().to_numpy())
        paragraph_indices, features = self.grams.present_in(paragraphs)
        probabilities = softmax_probabilities(
            compute_logits(self.weights, paragraph_indices, features, len(paragraphs))
        )
        notices = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(probabilities[:, CLASSES.index(NONE)] < 0.5):
            text_index = np.searchsorted(offsets, i, "right") - 1
            feature_slice = slice(*np.searchsorted(paragraph_indices, [i, i + 1]))
            notices[text_index].append(
                {
                    "paragraph": i - offsets[text_index],
                    **self._judge(probabilities[i], features[feature_slice]),
                }
            )
        return pa.array(notices, NOTICES_TYPE)

    def _judge(self, probabilities: np.ndarray, features: np.ndarray) -> dict:
        family, confidence = CLASSES[probabilities.argmax()], probabilities.max()
        match_score = max(
            (
                np.isin(template, features).mean()
                for template in self.templates.get(family, ())
            ),
            default=0.0,
        )
        if confidence < self.threshold or match_score < TEMPLATE_MATCH_THRESHOLD:
            family, confidence = UNKNOWN, 1 - probabilities[CLASSES.index(NONE)]
        return {
            "family": family,
            "confidence": confidence,
            "template_match": match_score,
        }


def fit_license_model(
    docs: DataFrame, text_column: str = "text", *, max_negative_paragraphs: int = 3000
) -> LicenseModel:
    """Train on the templates and at most `max_negative_paragraphs` corpus paragraphs, sampled by hash.

    If the corpus is empty, only the built-in hard negatives represent non-license text.
    """
    negatives = _sample_negative_paragraphs(
        docs.select(col(text_column).alias("text")), max_negative_paragraphs
    )
    templates = {
        family: [*names, *LICENSE_TEXTS.get(family, ())]
        for family, names in LICENSE_NAMES.items()
    }
    train_names = OTHER_LICENSE_NAMES[::2]
    held_out_names = OTHER_LICENSE_NAMES[1::2]
    notice_texts = [
        text for texts in _build_notices(train_names).values() for text in texts
    ]
    vectorizer = NgramFeatures([*notice_texts, *HARD_NEGATIVES])
    rng = random.Random(0)

    texts, labels = zip(
        *_generate_training_examples(
            _build_notices(train_names), negatives[len(negatives) // 5 :], rng
        )
    )
    targets = np.eye(len(CLASSES))[list(labels)]
    weights = fit_softmax(
        vectorizer.of_each(list(texts)),
        targets,
        len(vectorizer),
        steps=600,
        penalty=1e-4,
    )

    texts, labels = zip(
        *_generate_training_examples(
            _build_notices(held_out_names), negatives[: len(negatives) // 5], rng
        )
    )
    logits = compute_logits(
        weights, *vectorizer.present_in(pa.array(texts)), len(texts)
    )
    temperature, threshold = _calibrate(logits, np.array(labels))
    template_features = {
        family: [features[1:] for features in vectorizer.of_each(texts)]
        for family, texts in templates.items()
    }
    return LicenseModel(vectorizer, weights / temperature, threshold, template_features)


def _sample_negative_paragraphs(texts: DataFrame, sample_size: int) -> list[str]:
    sampled_texts = texts.filter(
        pmod(xxhash64("text"), texts.count() // sample_size + 1) == 0
    )
    paragraphs = split("text", PARAGRAPH_BREAK_PATTERN)
    sampled_paragraphs = sampled_texts.select(
        get(paragraphs, pmod(F.hash("text"), size(paragraphs))).alias("text")
    )
    negatives = sampled_paragraphs.filter(
        length("text").between(1, 4000) & ~col("text").rlike(LICENSE_KEYWORD_PATTERN)
    )
    return [
        row.text
        for row in negatives.distinct().orderBy(xxhash64("text")).take(sample_size)
    ]


def _build_notices(other_names: tuple[str, ...]) -> dict[str, list[str]]:
    """Build example notices for every class except `none`.

    Each license name fills every template, and each license excerpt is repeated to appear equally often.
    """
    return {
        label: [
            template.format(name) for template in NOTICE_TEMPLATES for name in names
        ]
        + [*LICENSE_TEXTS.get(label, ())] * len(NOTICE_TEMPLATES)
        for label, names in {UNKNOWN: other_names, **LICENSE_NAMES}.items()
    }


def _generate_training_examples(
    notices: dict[str, list[str]], negatives: list[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield labelled paragraphs, applying word dropout to long notices and prefixing half with corpus text."""
    prefixes = negatives or [""]
    for label, texts in {NONE: HARD_NEGATIVES, **notices}.items():
        for _ in range(VARIATIONS_PER_CLASS):
            words = rng.choice(texts).split()
            augmented = " ".join(
                word for word in words if len(words) < 20 or rng.random() > 0.05
            )
            prefix = rng.choice(prefixes) if rng.random() < 0.5 else ""
            yield f"{prefix} {augmented}", CLASSES.index(label)
    yield from (
        (text, CLASSES.index(NONE))
        for text in [*negatives, *[""] * VARIATIONS_PER_CLASS]
    )


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the temperature that maximizes held-out likelihood and the confidence threshold for a family."""

    def log_likelihood(temperature: float) -> float:
        return np.log(
            softmax_probabilities(logits / temperature)[np.arange(len(labels)), labels]
            + 1e-12
        ).sum()

    temperature = max(np.geomspace(0.25, 4, 33), key=log_likelihood)
    unknown_probabilities = softmax_probabilities(
        logits[labels == CLASSES.index(UNKNOWN)] / temperature
    )
    max_family_probabilities = unknown_probabilities[:, -len(LICENSE_NAMES) :].max(
        axis=1
    )
    return temperature, float(
        np.clip(
            np.quantile(max_family_probabilities, 1 - UNKNOWN_FALSE_ACCEPT_RATE),
            0.5,
            0.9,
        )
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    text_column: str = "text",
    *,
    output_column: str = "notices",
) -> DataFrame:
    """Add `output_column`, an array of notices with `paragraph`, `family`, `confidence` and `template_match`.

    Every paragraph of the full text is classified and yields at most one notice. Ties go to the family
    listed first. Null or empty texts have no notices. Duplicate rows are each classified, empty input
    returns no rows, and only an existing column named `output_column` is replaced.
    """
    return with_column_evaluated_once(
        docs, output_column, map_text_chunks(model.scan, text_column, NOTICES_TYPE)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-confidence family (else `unknown` or `none`) and all detected families."""
    docs = read_table(spark, data_dir, "documents")
    sort_keys = transform(
        "notices",
        lambda notice: struct(
            notice.family != UNKNOWN, notice.confidence, notice.alias("notice")
        ),
    )
    best_notice = array_max(sort_keys).notice
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id",
        coalesce(best_notice.family, lit(NONE)).alias("license"),
        best_notice.confidence.alias("confidence"),
        best_notice.template_match.alias("template_match"),
        size("notices").cast("long").alias("n_notices"),
        array_join(sort_array(array_distinct("notices.family")), ",").alias("families"),
    )
