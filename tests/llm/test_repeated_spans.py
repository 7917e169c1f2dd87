import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorloom.llm import repeated_spans
from sensorloom.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    create_dataframe,
    sort_rows,
    generate_words,
    words_of,
)


def remove_repeated_spans_reference(rows, size):
    """Count all n-grams and remove the words covered by any that occur more than once."""
    tokenized_docs = [words_of(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(
        rows, tokenized_docs, ngrams_by_doc, strict=True
    ):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(size)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_matches_reference(spark, rows, size):
    result_df = remove_repeated_spans(documents(spark, rows), size)
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(remove_repeated_spans_reference(rows, size))
    return result_df


def test_removes_repeated_spans_within_and_across_documents(spark):
    rng = random.Random(6)
    passage = generate_words(rng, 60)
    long_doc = generate_words(rng, 30_000)
    texts = [
        generate_words(rng, 50)
        + passage[: rng.randint(33, 60)]
        + generate_words(rng, n)
        for n in range(40)
    ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 12),
        ["ha"] * 3000,
        ["ho"] * 35,
        generate_words(rng, 7) * 9,
    ]
    rows = [
        *enumerate(
            [*(rng.choice(" \n\t").join(text) for text in texts), *EDGE_CASE_TEXTS]
        )
    ]
    duplicate_text = " ".join(generate_words(rng, 35))
    rows += [
        (99, duplicate_text),
        (99, duplicate_text),
        (0, " ".join(generate_words(rng, 90))),
        (None, "  ".join(passage)),
    ]
    result_df = assert_matches_reference(spark, rows, 35)
    unchanged_rows = {
        (row.doc_id, row.text) for row in result_df.filter("n_removed = 0").collect()
    }
    assert len(EDGE_CASE_TEXTS) < len(unchanged_rows) and unchanged_rows <= set(rows)
    assert_extra_columns_preserved(result_df)


@pytest.mark.parametrize(("size", "vocabulary"), [(1, 900), (6, 3)])
def test_highly_branched_graph_matches_reference(spark, size, vocabulary):
    rng = random.Random(size)
    rows = [
        (n, " ".join(generate_words(rng, rng.randint(0, 30), vocabulary)))
        for n in range(40)
    ]
    assert_matches_reference(spark, rows, size)


def test_edge_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    original_edges = repeated_spans._edges
    colliding_columns = {"edge": F.pmod("edge", F.lit(7)), "successor": F.lit(0)}
    monkeypatch.setattr(
        repeated_spans,
        "_edges",
        lambda *args: original_edges(*args).withColumns(colliding_columns),
    )
    rng = random.Random(7)
    assert_matches_reference(
        spark, [(n, " ".join(generate_words(rng, 20, 3))) for n in range(20)], 6
    )


def test_unitigs_end_at_branch_points(spark):
    texts = [b"a b c d e f g", b"a b c d e f g", b"a b c d x"]
    spans_df = create_dataframe(
        spark, {"stretch": pa.int64(), "text": pa.binary()}, enumerate(texts)
    )
    unitigs_df = repeated_spans._build_unitigs(repeated_spans._edges(spans_df, 3))
    assert sorted(row.length for row in unitigs_df.collect()) == [2, 3]


def test_handles_empty_table(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
