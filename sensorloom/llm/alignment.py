"""Banded global alignment of two sequences, allowing only insertions and deletions."""

from __future__ import annotations

import numpy as np


def has_alignment(left: np.ndarray, right: np.ndarray, min_matches: int) -> bool:
    """Return whether an alignment with at least ``min_matches`` matching elements exists.

    The result is exact. Elements missing from the other sequence never match, while a common prefix
    or suffix always does. Stripping both first avoids most of the quadratic work for
    near-duplicates.
    """
    left, right = left[_isin_sorted(left, right)], right[_isin_sorted(right, left)]
    if min(len(left), len(right)) < min_matches:
        return False
    for _ in ("front", "back"):
        prefix_len = _common_prefix_length(left, right)
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
        min_matches = min_matches - prefix_len
    return min_matches <= 0 or _has_banded_alignment(left, right, min_matches)


def _has_banded_alignment(
    left: np.ndarray, right: np.ndarray, min_matches: int
) -> bool:
    """Check for an alignment by filling a diagonal band of the longest common subsequence table.

    An alignment with enough matches skips few elements on either side, so it stays within the band.
    """
    max_left_skips = len(left) - min_matches
    max_right_skips = len(right) - min_matches
    row = np.zeros(len(right) + 1, np.int32)
    for i, element in enumerate(left, 1):
        low = max(i - 1 - max_left_skips, 0)
        high = min(i + max_right_skips, len(right))
        best = np.maximum(
            row[low + 1 : high + 1], row[low:high] + (right[low:high] == element)
        )
        np.maximum.accumulate(best, out=row[low + 1 : high + 1])
        if row[high] >= min_matches or i - row[high] > max_left_skips:
            break
    return bool(row[high] >= min_matches)


def _isin_sorted(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    if not len(lookup):
        return np.zeros(len(values), bool)
    lookup = np.sort(lookup)
    return lookup.take(np.searchsorted(lookup, values), mode="clip") == values


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())
