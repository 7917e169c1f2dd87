"""Vectorized tokenization, token hashing and span removal on the UTF-8 bytes of a text batch."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio constant, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LOW_32_MASK = np.uint64(0xFFFFFFFF)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WHITESPACE = string.whitespace.encode()


@dataclass(frozen=True)
class TokenizerConfig:
    """Tokenization rules: a token is a run of non-separator bytes, all or none in ``marks``."""

    separators: bytes
    marks: bytes = b""
    fold_case: bool = False

    def kinds(self) -> bytes:
        return bytes(
            0 if b in self.separators else 1 + (b in self.marks) for b in range(256)
        )


CASE_SENSITIVE = TokenizerConfig(_WHITESPACE)
CASE_INSENSITIVE = TokenizerConfig(_WHITESPACE, fold_case=True)
ALPHANUMERIC = TokenizerConfig(_ASCII_NON_ALPHANUMERIC, fold_case=True)
WORDS_AND_PUNCTUATION = TokenizerConfig(
    _WHITESPACE, marks=_ASCII_NON_ALPHANUMERIC, fold_case=True
)


class TokenizedTexts:
    """The tokens of a batch of texts, indexed across the batch. A null text has no tokens.

    Text ``t`` has the tokens ``bounds[t]:bounds[t + 1]``, and token ``w`` is the bytes
    ``data[starts[w]:ends[w]]``. Case folding applies to ASCII letters only.
    """

    def __init__(self, texts: pa.Array, config: TokenizerConfig):
        filled = pc.fill_null(texts, "").cast(pa.large_binary())
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        self._texts = texts
        self._offsets = offsets - offsets[0]
        self.data = bytes(data[offsets[0] : offsets[-1]]) if data else b""
        self._padded = (self.data.lower() if config.fold_case else self.data) + bytes(8)

        byte_classes = np.frombuffer(self.data.translate(config.kinds()), np.uint8)
        is_boundary = np.empty(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self._offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(byte_classes[boundaries[:-1]] > 0)
        self.starts = boundaries[token_runs]
        self.ends = boundaries[token_runs + 1]
        self.bounds = np.searchsorted(self.starts, self._offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def owner_of(self, token_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, token_indices, side="right") - 1

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each token as a little-endian integer."""
        return self._eight_bytes(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.heads() + lengths.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        )
        long_tokens = np.flatnonzero(lengths > 8)
        if len(long_tokens):
            chunks = (lengths[long_tokens] - 1) >> 3
            token = np.repeat(long_tokens, chunks)
            pos = concat_ranges(np.ones_like(chunks), chunks)
            tails = self._eight_bytes(self.starts[token] + 8 * pos, self.ends[token])
            tails = mix64(
                tails + pos.view(np.uint64) * np.uint64(GOLDEN_RATIO_64) + hashes[token]
            )
            hashes[long_tokens] = np.add.reduceat(tails, np.cumsum(chunks) - chunks)
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` tokens within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort non-empty token spans and merge adjacent or overlapping spans within each text."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_first = is_new(self.owner_of(starts))
        is_first[1:] |= starts[1:] > max_ends[:-1]
        return starts[is_first], max_ends[np.roll(is_first, -1)]

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        """Remove token spans along with their trailing separators.

        Returns, per text: the remaining text, the original and removed token counts, and the
        merged spans as end-exclusive ranges relative to the text's first token.
        """
        starts, ends = self.merged(starts, ends)
        text_ids = self.owner_of(starts)
        next_start = np.append(self.starts, len(self.data))[ends]
        gaps = np.stack(
            [self.starts[starts], np.minimum(next_start, self._offsets[text_ids + 1])],
            1,
        )
        retained_ranges = np.concatenate([[0], gaps.ravel(), [len(self.data)]]).reshape(
            -1, 2
        )
        data = b"".join(self.data[start:end] for start, end in retained_ranges.tolist())
        span_bounds = np.searchsorted(text_ids, np.arange(len(self.bounds)))
        offsets = self._offsets - prefix_sums(gaps[:, 1] - gaps[:, 0])[span_bounds]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        cleaned = pa.Array.from_buffers(
            pa.large_string(), len(self.counts), buffers
        ).cast(pa.string())
        base = self.bounds[text_ids]
        spans = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        return {
            "text": pc.if_else(self._texts.is_valid(), cleaned, None),
            "n_words": pa.array(self.counts),
            "n_removed": pa.array(np.diff(prefix_sums(ends - starts)[span_bounds])),
            "removed_spans": pa.ListArray.from_arrays(span_bounds, spans),
        }

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=1)
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


# The Spark schema of the output of `TokenizedTexts.cut`.
SPAN_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start long, end long>>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection that mixes every input bit into all."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(_MIX_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial hash of every window of ``size`` values, by recursive doubling."""
    if size == 1:
        return hashes
    half = size // 2
    halves = rolling_hashes(hashes, half)
    pairs = (
        halves[:-half] * np.uint64(pow(GOLDEN_RATIO_64, half, 1 << 64)) + halves[half:]
    )
    return (
        pairs[:-1] * np.uint64(GOLDEN_RATIO_64) + hashes[size - 1 :]
        if size % 2
        else pairs
    )


def pack_positions(hashes: np.ndarray) -> np.ndarray:
    """Replace each hash's low 32 bits with its index, so that a minimum also gives the argmin."""
    return (hashes & ~LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all pairs."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero."""
    return np.concatenate([[0], np.cumsum(values)])


def is_new(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
