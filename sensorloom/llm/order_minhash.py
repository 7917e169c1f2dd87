"""Order MinHash sketches of word shingles (Marçais et al., Bioinformatics 2019)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensorloom.llm.words import (
    CASE_INSENSITIVE,
    GOLDEN_RATIO_64,
    LOW_32_MASK,
    TokenizedTexts,
    is_new,
    concat_ranges,
    prefix_sums,
    mix64,
    rolling_hashes,
)

_USED_SENTINEL = ~np.uint64(0)


@dataclass(frozen=True)
class Shingles:
    """Ordered shingle hashes for a batch. Text ``t`` has the slice ``bounds[t]:bounds[t + 1]``.

    Every text has at least one shingle. ``labelled`` also mixes in each shingle's occurrence index,
    making the hash unique within its text.
    """

    plain: np.ndarray
    labelled: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        return np.split(values, self.bounds[1:])[:-1]


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity criteria and candidate generation for near-duplicate detection.

    Texts are split on whitespace, ASCII-lowercased and converted to shingles of ``shingle_words``
    words. A shorter text, even an empty one, yields one shingle. The edit similarity of two texts
    is the fraction of the longer text's shingles matched by their optimal alignment.

    Each of the ``sketches`` sketches holds the ``sample`` smallest labelled shingles under its own
    permutation, in text order. Two texts match if any sketch collides and their similarity is at
    least ``similarity``. With the defaults, a pair right at the threshold collides with probability
    at least (2/3)^3 per sketch, for a false negative rate of about 1 in 70,000.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sample: int = 3
    sketches: int = 32
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.sample, self.sketches) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError("need positive counts and 0 < similarity <= 1")

    def needed_matches(self, shingle_counts: np.ndarray) -> np.ndarray:
        """Return the number of matching shingles each text needs to meet the threshold."""
        return np.ceil(np.round(shingle_counts * self.similarity, 9)).astype(np.int64)

    def shingles(self, texts: pa.Array) -> Shingles:
        words = TokenizedTexts(texts, CASE_INSENSITIVE)
        padded_lengths = np.maximum(words.counts, self.shingle_words)
        offsets = prefix_sums(padded_lengths)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        shingle_counts = padded_lengths - self.shingle_words + 1
        hashes = rolling_hashes(padded, self.shingle_words)[
            concat_ranges(offsets[:-1], shingle_counts)
        ]
        row_indices = np.repeat(
            np.arange(len(shingle_counts), dtype=np.uint64), shingle_counts
        )
        labelled_hashes = mix64(
            hashes
            + _count_prior_occurrences(hashes + row_indices)
            * np.uint64(GOLDEN_RATIO_64)
        )
        return Shingles(hashes, labelled_hashes, prefix_sums(shingle_counts))

    def sketch(self, shingles: Shingles) -> np.ndarray:
        """Return one row of sketch hashes per text, with a different salt for each sketch index."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            1 << 64, size=self.sketches, dtype=np.uint64
        ) | np.uint64(1)
        sampled_positions = np.empty(
            (self.sample, len(shingles.counts), self.sketches), np.int64
        )
        # Append a zero as padding for texts with fewer shingles than the sample size.
        hashes = np.append(shingles.labelled, np.uint64(0))
        # An odd multiplier permutes the high 32 bits. The low bits hold the position, for argmin.
        high_bits = hashes & ~LOW_32_MASK
        positions = np.arange(len(hashes), dtype=np.uint64)
        ranks = np.empty_like(hashes)
        for sketch_index, multiplier in enumerate(multipliers):
            np.multiply(high_bits, multiplier, out=ranks)
            ranks |= positions
            for selected in sampled_positions[:, :, sketch_index]:
                min_ranks = np.minimum.reduceat(ranks, shingles.bounds)[:-1]
                selected[:] = np.minimum(min_ranks & LOW_32_MASK, len(hashes) - 1)
                ranks[selected] = _USED_SENTINEL
        sketches = multipliers
        for selected in np.sort(sampled_positions, axis=0):
            sketches = mix64(sketches + hashes[selected])
        return sketches.view(np.int64)


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each element's value."""
    order = np.argsort(values)
    is_first = is_new(values[order])
    duplicate_indices = np.sort(order[~(is_first & np.roll(is_first, -1))])
    duplicate_indices = duplicate_indices[
        np.argsort(values[duplicate_indices], kind="stable")
    ]
    positions = np.arange(len(duplicate_indices))
    counts = np.zeros(len(values), np.uint64)
    counts[duplicate_indices] = positions - np.maximum.accumulate(
        positions * is_new(values[duplicate_indices])
    )
    return counts
