import math
import random

import numpy as np
import pytest

from sensorloom.llm.pseudo_likelihood import train_masked_model, with_pseudo_likelihood
from sensorloom.llm.window_network import WindowNetwork
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents


def generate_random_walk(rng, length):
    """Return a token sequence that increases by one or two at each step, modulo 30."""
    return (rng.randrange(30) + np.cumsum(rng.choices([1, 2], k=length))) % 30


def tokens_to_text(tokens):
    return " ".join(f"t{token}" for token in tokens)


@pytest.fixture(scope="module")
def network():
    model = WindowNetwork(np.ones(30), reach=2, width=16, seed=0)
    model.learn(
        generate_random_walk(random.Random(13), 400_000), np.array([400_000]), rate=0.15
    )
    return model


def predict_token_probabilities(network, left_context, right_context):
    sequences = np.array(
        [[*left_context, token, *right_context] for token in range(30)]
    )
    log_probs = network.log_probabilities(
        sequences.ravel(), np.full(30, sequences.shape[1])
    )
    return np.exp(log_probs.reshape(sequences.shape)[:, len(left_context)])


def test_masked_token_distribution_uses_bidirectional_context(network):
    low_probs = predict_token_probabilities(network, [4, 5], [7, 8])
    high_probs = predict_token_probabilities(network, [4, 5], [9, 10])
    assert low_probs.sum() == pytest.approx(
        1, abs=1e-5
    ) and high_probs.sum() == pytest.approx(1, abs=1e-5)
    assert (low_probs.argmax(), high_probs.argmax()) == (6, 7)


def test_context_window_stops_at_document_boundary(network):
    tokens = generate_random_walk(random.Random(14), 12)
    batch_log_probs = network.log_probabilities(tokens, np.array([5, 0, 7]))
    assert batch_log_probs[5:] == pytest.approx(
        network.log_probabilities(tokens[5:], np.array([7])), 1e-4
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_or_unseen_tokens(spark):
    rng = random.Random(15)
    corpus_df = documents(
        spark,
        ((n, tokens_to_text(generate_random_walk(rng, 500))) for n in range(1200)),
    )
    model = train_masked_model(corpus_df.repartition(3))
    held_out_tokens = generate_random_walk(rng, 300).tolist()
    texts = [
        tokens_to_text(held_out_tokens),
        tokens_to_text(rng.sample(held_out_tokens, 300)),
        tokens_to_text(range(100, 400)),
    ]
    texts += [
        tokens_to_text(generate_random_walk(rng, 200_000)),
        *EDGE_CASE_TEXTS,
        texts[0],
    ]
    scored_df = with_pseudo_likelihood(documents(spark, enumerate(texts)), model)
    held_out, shuffled, unseen, long_doc, *edge_cases, duplicate = scored_df.orderBy(
        "doc_id"
    ).collect()
    assert (
        held_out.pseudo_perplexity
        < 4
        < 30
        < shuffled.pseudo_perplexity
        < unseen.pseudo_perplexity
    )
    assert duplicate.log_likelihood == pytest.approx(held_out.log_likelihood)
    assert long_doc.n_tokens == 200_000 and long_doc.pseudo_perplexity < 4
    assert [
        (row.n_tokens, row.log_likelihood, row.pseudo_perplexity)
        for row in edge_cases[:3]
    ] == [(0, 0, None)] * 3
    assert all(math.isfinite(row.log_likelihood) for row in edge_cases)
    assert_extra_columns_preserved(scored_df)


def test_empty_table_produces_uniform_model(spark):
    model = train_masked_model(documents(spark, []))
    assert with_pseudo_likelihood(documents(spark, []), model).isEmpty()
    row = with_pseudo_likelihood(documents(spark, [(None, "a b")]), model).first()
    assert row.pseudo_perplexity == pytest.approx(2**20, rel=1e-4)
