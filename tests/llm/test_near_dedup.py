import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.llm.alignment import has_alignment
from sensorloom.llm.near_dedup import (
    TILE_BYTES,
    drop_near_duplicates,
    find_near_duplicates,
)
from sensorloom.llm.order_minhash import OrderMinHash
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_words,
    words_of,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for pos, right_item in enumerate(right):
            row.append(
                max(
                    row[-1],
                    prev_row[pos + 1],
                    prev_row[pos] + (left_item == right_item),
                )
            )
    return row[-1]


def cluster_by_brute_force(texts):
    shingles = [
        [tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))]
        for words in map(words_of, texts)
    ]
    cluster_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingles), 2):
        max_length = max(len(left), len(right))
        if set(left) & set(right) and 5 * lcs_length(left, right) >= 4 * max_length:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return cluster_ids


@given(SEQUENCES, SEQUENCES)
@settings(max_examples=500)
def test_banded_alignment_matches_full_lcs(left, right):
    max_matches = lcs_length(left, right)
    actual = [
        has_alignment(np.array(left), np.array(right), matches)
        for matches in range(1, 16)
    ]
    assert actual == [matches <= max_matches for matches in range(1, 16)]


def test_sketches_depend_on_word_order_and_repeats_but_not_batch_order():
    rng = random.Random(9)
    blocks = [generate_words(rng, 200) for _ in range(12)]
    texts = [
        sum(blocks, []),
        apply_random_edits(rng, sum(blocks, []), 12),
        sum(blocks[::-1], []),
    ]
    texts = [" ".join(text) for text in (*texts, texts[0] * 3, ["short"])]
    minhash = OrderMinHash(sketches=256)
    sketches = minhash.sketch(minhash.shingles(pa.array(texts)))
    _, lightly_edited, reordered, tripled, _ = (sketches == sketches[0]).mean(axis=1)
    assert lightly_edited > 0.8 and reordered < 0.3 and tripled < 0.1
    assert (
        minhash.sketch(minhash.shingles(pa.array(texts[::-1])))[::-1] == sketches
    ).all()


def test_pairs_at_similarity_threshold_are_candidates():
    rng = random.Random(10)
    originals = [generate_words(rng, 104) for _ in range(500)]
    texts = [
        " ".join(text[:84] + tail)
        for text in originals
        for tail in (text[84:], generate_words(rng, 20))
    ]
    minhash = OrderMinHash()
    sketches = minhash.sketch(minhash.shingles(pa.array(texts)))
    assert (sketches[::2] == sketches[1::2]).any(axis=1).all()


@pytest.mark.parametrize("tile_bytes", [TILE_BYTES, 6000])
def test_clusters_match_brute_force_alignment(spark, tile_bytes):
    rng = random.Random(11)
    base = generate_words(rng, 50)
    passage = generate_words(rng, 30)
    chain = generate_words(rng, 200)
    texts = [apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(50)]
    texts += [passage + generate_words(rng, rng.randint(2, 14)) for _ in range(30)]
    texts += [chain[pos : pos + 40] for pos in range(0, 150, 5) if pos != 70]
    texts += [generate_words(rng, 20) for _ in range(10)] + [
        ["ha"] * n for n in (30, 34, 60)
    ]
    texts += [base[25:] + base[:25], texts[0]]
    texts = [" ".join(text) for text in texts] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    expected = cluster_by_brute_force(texts)
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), tile_bytes=tile_bytes
    )
    assert collect_sorted_rows(clusters_df) == [
        (n, c, expected.count(c), n == c) for n, c in enumerate(expected)
    ]


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(12)
    long_doc_words = generate_words(rng, 100_000)
    rows = [
        (None, "no id"),
        (1, None),
        (3, "Repeated row"),
        (3, "same id"),
        (5, " ".join(long_doc_words)),
        (None, "NO  ID"),
        (2, " "),
        (3, "Repeated row"),
        (None, "repeated\nrow"),
        (6, " ".join(apply_random_edits(rng, long_doc_words, 500))),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    actual = collect_sorted_rows(deduplicated_df, "doc_id", "text")
    assert actual[0] in (rows[0], rows[5]) and actual[1:] == rows[1:5]
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
