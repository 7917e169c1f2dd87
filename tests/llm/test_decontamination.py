import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorloom.llm.automaton import SuffixAutomaton
from sensorloom.llm.decontamination import DecontaminationConfig, decontaminate
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    create_dataframe,
    sort_rows,
    generate_words,
)

SYMBOLS = st.lists(st.integers(0, 2), max_size=12)


def benchmark(spark, items):
    return create_dataframe(spark, {"item_id": pa.int64(), "text": pa.string()}, items)


def tokens(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def places(text, item, size):
    """Return the start positions in ``text`` of n-grams of length ``size`` found in ``item``."""
    ngrams = {tuple(item[pos : pos + size]) for pos in range(len(item) - size + 1)}
    return [pos for pos in range(len(text)) if tuple(text[pos : pos + size]) in ngrams]


@given(st.lists(st.tuples(SYMBOLS, st.integers(1, 5)), max_size=5), SYMBOLS)
def test_automaton_finds_all_ngrams_and_longest_match(items, text):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [size for _, size in items]
    )
    matches = list(automaton.scan(text))
    assert {
        (start, end, n) for start, end, _, item_indices in matches for n in item_indices
    } == {
        (pos, pos + size, n)
        for n, (item, size) in enumerate(items)
        for pos in places(text, item, size)
    }
    for _, end, longest, _ in matches:
        match_lengths = (
            n
            for item, _ in items
            for n in range(1, end + 1)
            if end - n in places(text, item, n)
        )
        assert longest == max(match_lengths)


@pytest.mark.parametrize(
    "limits",
    [
        DecontaminationConfig(),
        DecontaminationConfig(6, 0.5),
        DecontaminationConfig(automaton_bytes=200),
    ],
)
def test_decontaminate_matches_brute_force(spark, limits):
    rng = random.Random(8)
    items = [
        (n, " ".join(generate_words(rng, rng.randint(4, 25), 3))) for n in range(12)
    ]
    items += [
        (20, "ONE"),
        (21, "?!"),
        (22, None),
        (None, "Naïve 𝔴ords"),
        items[0],
        (0, "É x"),
    ]
    texts = [
        ", ".join(generate_words(rng, rng.randint(0, 200), 3)).title()
        for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "é x",
        "É-X",
        " ".join([*generate_words(rng, 20_000), items[1][1]]),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]

    def compute_expected(text):
        words = tokens(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, item in ((n, tokens(item)) for n, item in items if tokens(item)):
            size = min(limits.min_words, math.ceil(len(item) * limits.min_coverage))
            for pos in places(words, item, size):
                matched_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
        remaining = [
            word for pos, word in enumerate(words) if pos not in matched_positions
        ]
        return (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
            remaining,
        )

    result_df = decontaminate(documents(spark, rows), benchmark(spark, items), limits)
    actual = [
        (r.doc_id, r.n_words, r.n_removed, r.item_ids, tokens(r.text))
        for r in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *compute_expected(text)) for doc_id, text in rows
    )
    assert_extra_columns_preserved(result_df)


def test_removes_matched_span_from_original_text(spark):
    rows = [
        (1, "Intro:\nWhat is 2+2, really? Outro."),
        (2, "What is"),
        (3, "2 2 really"),
        (4, None),
    ]
    benchmark_df = benchmark(spark, [(7, "so what is 2 2 really")])
    result_df = decontaminate(
        documents(spark, rows), benchmark_df, DecontaminationConfig(min_words=4)
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "longest_match") == [
        (1, "Intro:\nOutro.", 5),
        *((*row, 0) for row in rows[1:]),
    ]


def test_handles_empty_inputs(spark):
    assert decontaminate(documents(spark, []), benchmark(spark, [(1, "a")])).isEmpty()
    result_df = decontaminate(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert collect_sorted_rows(result_df, "text", "n_removed") == [("a", 0)]
