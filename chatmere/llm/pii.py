"""Finding personal data without hand-made labels.

Labelers vote on every candidate span of the corpus, and Spark counts each pattern of votes. From those
counts, expectation-maximisation (Dawid and Skene, 1979) estimates how reliable each labeler is for
each kind of data, and so how likely each pattern is to mean personal data. These soft labels train a
span classifier, which also sees a span's shape and neighbouring words, and which has the last word.
"""

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    inline_outer,
    sha2,
    size,
    transform,
    xxhash64,
)

from chatmere.llm.batches import map_text_chunks
from chatmere.llm.corpus import read_table
from chatmere.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    Span,
    find_candidate_spans,
    apply_labelers,
    extract_words,
)
from chatmere.llm.softmax import fit_softmax
from chatmere.operators.ordered import top_n_per_group
from chatmere.operators.projection import with_column_evaluated_once
from chatmere.scratch import Scratch

# How often each labeler is taken to be right before any vote is seen, with the weight of so many votes.
PRIOR_RELIABILITY = np.array([0.7, 0.9, 0.7, 0.85, 0.85])
PRIOR_VOTES = 20
EM_STEPS = 100

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_base": pa.bool_(),
            "score": pa.float64(),
        }
    )
)
VOTE_RECORDS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "votes": pa.list_(pa.int8()),
            "features": pa.list_(pa.string()),
        }
    )
)


@dataclass(frozen=True)
class PiiModel:
    """The classifier's log-odds per feature, and the estimated reliability of each kind's labelers."""

    weights: dict[str, float]
    reliability: dict[str, dict[str, float]]

    def find(self, text: str) -> list[dict]:
        """The base spans, and the accepted others that overlap no base span and no likelier neighbour."""
        scored = sorted(
            ((span, self._score(span)) for span in find_candidate_spans(text)),
            key=_text_order,
        )
        base = [(span, score) for span, score in scored if span.is_base]
        starts = [span.start for span, _ in base]
        reach = [0, *accumulate((span.end for span, _ in base), max)]
        added = []
        for span, score in scored:
            if score <= 0.5 or reach[bisect_left(starts, span.end)] > span.start:
                continue
            if not added or added[-1][0].end <= span.start:
                added.append((span, score))
            elif score > added[-1][1]:
                added[-1] = (span, score)
        return [
            span._asdict() | {"score": score}
            for span, score in sorted(base + added, key=_text_order)
        ]

    def _score(self, span: Span) -> float:
        odds = sum(
            self.weights.get(feature, 0.0) for feature in _ballot(span)["features"]
        )
        return float(np.tanh(odds / 2) + 1) / 2


def _text_order(scored: tuple[Span, float]) -> tuple[int, int]:
    return scored[0].start, KINDS.index(scored[0].kind)


def _ballot(span: Span) -> dict:
    """A span's votes, and all that the classifier sees of it."""
    votes = apply_labelers(span)
    shape = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]\w*", "a", span.value[:32]))
    traits = [
        "any",
        f"shape {shape}",
        *(f"{labeler.__name__} {vote}" for labeler, vote in zip(LABELERS, votes)),
        *(f"before {word}" for word in extract_words(span.before)[-3:]),
        *(f"after {word}" for word in extract_words(span.after)[:1]),
    ]
    features = sorted({f"{span.kind}: {trait}" for trait in traits})
    return {"kind": span.kind, "votes": votes, "features": features}


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each pattern's chance of being personal data, and the share of each labeler's votes that are right.

    Labelers are taken to err independently and to be no worse than chance, which keeps the two classes
    from trading places. A span that no labeler speaks for is not personal.
    """
    reliability = PRIOR_RELIABILITY
    for _ in range(EM_STEPS):
        chances = 1 / (1 + np.exp(-patterns @ np.log(reliability / (1 - reliability))))
        right = (counts * chances) @ (patterns > 0) + (counts * (1 - chances)) @ (
            patterns < 0
        )
        estimate = (right + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (patterns != 0) + PRIOR_VOTES
        )
        reliability = np.clip(estimate, 0.5, 0.999)
    return chances * (patterns > 0).any(axis=1), reliability


def fit_pii_model(
    docs: DataFrame, text_column: str = "text", *, spans_per_pattern: int = 100
) -> PiiModel:
    """Weigh the labelers by their votes on all texts, and train the classifier on a bounded sample.

    The sample has at most `spans_per_pattern` distinct spans for each kind and pattern of five votes.
    A corpus without candidates gives a model that finds the base spans only.
    """

    def cast_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(map(_ballot, find_candidate_spans(text)))
                for text in texts.to_pylist()
            ],
            VOTE_RECORDS_TYPE,
        )

    cast = inline_outer(map_text_chunks(cast_votes, text_column, VOTE_RECORDS_TYPE))
    ballots = docs.select(cast).filter("kind is not null")
    with Scratch(docs.sparkSession, "pii") as scratch:
        distinct = scratch.save(
            ballots.groupBy("kind", "votes", "features").agg(count("*").alias("n"))
        )
        tallies = sorted(
            distinct.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()
        )
        drawn = top_n_per_group(
            distinct,
            spans_per_pattern,
            keys=["kind", "votes"],
            order=[xxhash64("features")],
        )
        sample = sorted(drawn.collect())
    labels, reliability = {}, {}
    for kind in {row.kind for row in tallies}:
        patterns, counts = zip(
            *[(tuple(row.votes), row.n) for row in tallies if row.kind == kind]
        )
        chances, right = fit_label_model(np.array(patterns), np.array(counts))
        labels |= {
            (kind, pattern): chance for pattern, chance in zip(patterns, chances)
        }
        reliability[kind] = {
            labeler.__name__: float(share) for labeler, share in zip(LABELERS, right)
        }
    chances = np.array([labels[row.kind, tuple(row.votes)] for row in sample])
    return PiiModel(
        _fit_classifier([row.features for row in sample], chances), reliability
    )


def _fit_classifier(examples: list[list[str]], chances: np.ndarray) -> dict[str, float]:
    numbers: dict[str, int] = {}
    numbered = [
        np.array([numbers.setdefault(name, len(numbers)) for name in names])
        for names in examples
    ]
    weights = fit_softmax(
        numbered,
        np.column_stack([1 - chances, chances]),
        len(numbers),
        steps=500,
        penalty=1e-3,
    )
    return dict(zip(numbers, (weights[:, 1] - weights[:, 0]).tolist()))


def find_pii(
    docs: DataFrame, model: PiiModel, text_column: str = "text", *, into: str = "pii"
) -> DataFrame:
    """Add to every row the list `into` of spans: `kind`, `start`, `end`, `is_base` and `score`.

    Offsets count code points, ends excluded. Spans are ordered by start, then by kind; base spans of
    different kinds may overlap. A null or empty text has none, and a long one is searched whole.
    Repeated rows are each judged, an empty table stays empty, and only a column named `into` is replaced.
    """

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([model.find(text) for text in texts.to_pylist()], SPANS_TYPE)

    return with_column_evaluated_once(
        docs, into, map_text_chunks(find, text_column, SPANS_TYPE)
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _count_spans_of_kind(kind: str, spans: Column) -> Column:
    return (
        size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts and a digest of the base spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    base = F.filter("pii", lambda span: span.is_base)
    return find_pii(docs, fit_pii_model(docs)).select(
        "doc_id",
        *[_count_spans_of_kind(kind, base) for kind in BASE_KINDS],
        sha2(_format_spans(base), 256).alias("base_sha256"),
        _format_spans(col("pii")).alias("spans"),
    )
