import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.llm.words import (
    ALPHANUMERIC,
    CASE_SENSITIVE,
    WORDS_AND_PUNCTUATION,
    TokenizedTexts,
    rolling_hashes,
)

TEXTS = st.lists(st.none() | st.text("aAb \n\x0b.,é \x00", max_size=40), max_size=6)
PATTERNS = {
    CASE_SENSITIVE: r"[^ \t-\r]+",
    ALPHANUMERIC: r"[^\x00-\x2F]+",
    WORDS_AND_PUNCTUATION: r"[^\x00-\x2F]+|[.,\x00]+",
}


@pytest.mark.parametrize("alphabet", PATTERNS)
@given(TEXTS)
@settings(deadline=None)
def test_tokens_match_regex_and_hash_by_content(alphabet, texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts])[1:], alphabet)
    tokens = [
        tokenized.data[start:end]
        for start, end in zip(tokenized.starts, tokenized.ends, strict=True)
    ]
    assert [
        [token.decode() for token in tokens[start:end]]
        for start, end in pairwise(tokenized.bounds)
    ] == [re.findall(PATTERNS[alphabet], text or "") for text in texts]
    normalized_tokens = [
        token.lower() if alphabet.fold_case else token for token in tokens
    ]
    token_hash_pairs = set(zip(normalized_tokens, tokenized.hashes(), strict=True))
    assert (
        len(token_hash_pairs)
        == len(set(normalized_tokens))
        == len(set(tokenized.hashes()))
    )


def test_long_token_hashes_depend_on_every_byte_and_chunk_order():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    variants += ["12345678" + "a" * 8 + "b" * 8, "12345678" + "b" * 8 + "a" * 8]
    assert len(set(TokenizedTexts(pa.array(variants), CASE_SENSITIVE).hashes())) == len(
        variants
    )


@given(st.lists(st.integers(0, 1), max_size=30), st.integers(1, 12))
def test_rolling_hashes_match_iff_windows_are_equal(values, window_size):
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint64), window_size)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_span_removal_preserves_remaining_whitespace():
    tokenized = TokenizedTexts(
        pa.array(["a b\nc  d", None, "e f", " g\th "]), CASE_SENSITIVE
    )
    result = tokenized.cut(np.array([3, 2, 4, 4, 7]), np.array([4, 3, 6, 5, 8]))
    assert result["text"].to_pylist() == ["a b\n", None, "", " g\t"]
    assert result["n_removed"].to_pylist() == [2, 0, 2, 1]
    assert result["removed_spans"][0].as_py() == [{"start": 2, "end": 4}]
