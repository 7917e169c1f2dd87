import random

import pyarrow as pa
import pytest

from sensorloom.llm.toxicity import (
    TrainingConfig,
    train_on_reviews,
    train_toxicity,
    with_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    create_dataframe,
    generate_words,
)

# Made-up word stems used as placeholders for toxic language.
STEMS = ["grawl", "snirk", "zlorb"]
REVIEW_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


def text(rng, is_toxic, length=60):
    words = generate_words(rng, length, 400)
    if is_toxic:
        words += [rng.choice(STEMS) + suffix for suffix in generate_words(rng, 3)]
    return " ".join(rng.sample(words, len(words)))


def scores(spark, model, texts):
    scored_df = with_toxicity(documents(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_held_out_accuracy_with_positive_unlabelled_training(spark):
    rng = random.Random(16)
    toxic_df = documents(spark, ((None, text(rng, True)) for _ in range(150)))
    unlabelled_texts = (
        [text(rng, n % 5 == 0) for n in range(2000)]
        + EDGE_CASE_TEXTS
        + ["one hot text"] * 900
    )
    config = TrainingConfig(max_examples=1000)
    model = train_toxicity(
        toxic_df, documents(spark, enumerate(unlabelled_texts)), 0.2, config
    )

    held_out_scores = scores(
        spark, model, [text(rng, n % 2, rng.randint(10, 200)) for n in range(400)]
    )
    assert (
        sum((score >= 0.3) == n % 2 for n, score in enumerate(held_out_scores)) >= 392
    )
    long_text = text(rng, False, 100_000)
    clean_score, toxic_suffix_score, *edge_case_scores = scores(
        spark,
        model,
        [long_text, f"{long_text} {' '.join(STEMS * 9)}", *EDGE_CASE_TEXTS],
    )
    assert max(clean_score, *edge_case_scores) < 0.3 < toxic_suffix_score
    assert_extra_columns_preserved(with_toxicity(toxic_df, model), "score")


@pytest.mark.parametrize(
    ("rows", "reviews"), [([], []), ([(1, "a")], [(1, None), (None, 1)])]
)
def test_scores_are_zero_without_valid_labels(spark, rows, reviews):
    model = train_on_reviews(
        documents(spark, rows), create_dataframe(spark, REVIEW_SCHEMA, reviews)
    )
    assert scores(spark, model, ["a", None]) == pytest.approx([0, 0], abs=1e-5)
    assert scores(spark, model, []) == []


def test_duplicate_text_counts_once_in_class_prior(spark):
    rows = [(0, STEMS[0]), *((n, "one hot text") for n in range(1, 100))]
    reviews_df = create_dataframe(
        spark, REVIEW_SCHEMA, [(n, int(n == 0)) for n in range(100)]
    )
    model = train_on_reviews(
        documents(spark, rows), reviews_df, TrainingConfig(steps=0)
    )
    assert scores(spark, model, ["anything"]) == pytest.approx([0.5])
