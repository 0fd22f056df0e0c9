"""Naive pure-Python reference implementations of the operators."""

import re
import string
from collections import defaultdict
from itertools import combinations

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def similar_documents(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> list[tuple]:
    """Return (doc ID, shingle count, component ID, degree) per document using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }
    components, degrees = {doc_id: {doc_id} for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingle_sets
    ]


def quoted_words(
    texts: list[str | None], benchmark_items: list[tuple], window: int = 13
) -> list[tuple[int, int, list[str]]]:
    """Return (word count, count of words covered by benchmark n-grams, matched item IDs) for each text."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
            )
        )

    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for i in range(max(len(words) - window + 1, min(len(words), 1))):
            ngram_index[words[i : i + window]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for words in map(tokenize, texts):
        matches = [
            (i, n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        matched_positions = {
            position for i, n in matches for position in range(i, i + n)
        }
        matched_item_ids = {
            item_id for i, n in matches for item_id in ngram_index[words[i : i + n]]
        }
        results.append(
            (
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return results


def find_pattern_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Find email, IP address, card and phone number spans, sorted by start offset and then in that order."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        doubled = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(digit - 9 * (digit > 9) for digit in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)
