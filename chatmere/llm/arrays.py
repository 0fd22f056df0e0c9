"""NumPy helpers for ragged and sorted arrays."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_set(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `np.unique` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
