"""A suffix array over one shard's words, with vectorized multi-pattern search.

Words are positive integer ids. Every text and pattern ends with a zero sentinel, which never matches.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np

from chatmere.llm.arrays import run_start_mask


class SuffixArray:
    """`order` holds the start positions of the suffixes of `words`, sorted by at least their first `depth` words."""

    def __init__(self, words: np.ndarray, depth: int):
        """Sort by a short prefix packed into one integer, then break ties by prefix doubling."""
        size = len(words)
        bits_per_word = max(1, int(words.max()).bit_length())
        prefix_len = min(63 // bits_per_word, 4)
        padded = np.pad(words, (0, prefix_len))
        keys = np.zeros(size, np.int64)
        for offset in range(prefix_len):
            keys = keys << bits_per_word | padded[offset : offset + size]
        self.words, self.order = words, np.argsort(keys)
        keys = keys[self.order]
        slots = np.arange(size)
        ranks = np.zeros(size + 1, np.int64)
        while prefix_len < depth and len(slots):
            is_run_start = run_start_mask(keys)
            ranks[self.order[slots]] = np.maximum.accumulate(slots * is_run_start) + 1
            slots = slots[~(is_run_start & np.append(is_run_start[1:], True))]
            tied_suffixes = self.order[slots]
            keys = (
                ranks[tied_suffixes] * (size + 1)
                + ranks[np.minimum(tied_suffixes + prefix_len, size)]
            )
            key_order = np.argsort(keys)
            self.order[slots], keys, prefix_len = (
                tied_suffixes[key_order],
                keys[key_order],
                2 * prefix_len,
            )

    def search(self, patterns: np.ndarray, all_up_to: int) -> Iterator[tuple]:
        """Match every suffix of the patterns, extending one word at a time until it no longer matches.

        Yields the match length, the starts of the suffixes still matching, and each one's range in `order`.
        Beyond `all_up_to` words, a suffix is pruned if it only occurs within matches of the preceding
        suffix, so that a long verbatim match takes linear time.
        """
        starts = np.arange(len(patterns))
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.words))
        for match_len in count():
            has_next_word = patterns[starts + match_len] > 0
            starts = starts[has_next_word]
            low = low[has_next_word]
            high = high[has_next_word]
            next_words = patterns[starts + match_len]
            previous_counts = high - low
            low = self._first_at_least(next_words, match_len, low, high)
            high = self._first_at_least(next_words + 1, match_len, low, high)
            is_match = low < high
            if match_len >= all_up_to:
                is_match[1:] &= (np.diff(starts) > 1) | (
                    previous_counts[1:] > (high - low)[:-1]
                )
            if not is_match.any():
                return
            starts = starts[is_match]
            low = low[is_match]
            high = high[is_match]
            yield match_len + 1, starts, low, high

    def _first_at_least(
        self, targets: np.ndarray, prefix_len: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for its target's lower bound, by the word after `prefix_len` shared words."""
        low, high = low.copy(), high.copy()
        active_ranges = np.flatnonzero(low < high)
        while len(active_ranges):
            middle = (low[active_ranges] + high[active_ranges]) // 2
            is_below = (
                self.words[self.order[middle] + prefix_len] < targets[active_ranges]
            )
            low[active_ranges[is_below]] = middle[is_below] + 1
            high[active_ranges[~is_below]] = middle[~is_below]
            active_ranges = active_ranges[low[active_ranges] < high[active_ranges]]
        return low
