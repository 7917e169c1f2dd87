"""Document scoring by masked pseudo-likelihood (Besag, 1975; Salazar et al., ACL 2020).

A bidirectional window network predicts each token from its left and right context, and a
document's score is the sum of those log-probabilities. The network is trained on every token in the
corpus: each task trains a replica on its partition, and the replicas are averaged after each round.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.batches import Columns, pieces, with_text_columns
from sensorloom.llm.frames import row_key
from sensorloom.llm.window_network import WindowNetwork
from sensorloom.llm.words import WORDS_AND_PUNCTUATION, TokenizedTexts

# Tokens are hashed to this many bits, which bounds the count table and model size on any corpus.
_SYMBOL_BITS = 20
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_PRIOR_COUNT = 0.01
_AVERAGING_FAN_IN = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    The context is ``reach`` tokens on each side, and the ``vocabulary`` most frequent tokens get
    distinct IDs. The corpus is split across ``rounds`` rounds, which together make one epoch.
    """

    vocabulary: int = 4096
    reach: int = 2
    width: int = 16
    rounds: int = 3
    rate: float = 0.15
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.reach, self.width, self.rounds) < 1
            or not 0 < self.vocabulary < _NUM_SYMBOLS
        ):
            raise ValueError(
                f"sizes must be positive, and the vocabulary below {_NUM_SYMBOLS}"
            )


class MaskedModel:
    """A network and its vocabulary. Tokens are lowercased words and runs of ASCII punctuation.

    Out-of-vocabulary (OOV) tokens map to a single ID, whose probability is split among them in
    proportion to their corpus counts.
    """

    def __init__(self, counts: np.ndarray, config: TrainingConfig):
        observed_symbols = np.flatnonzero(counts)
        vocab_symbols = observed_symbols[
            np.argsort(-counts[observed_symbols], kind="stable")[: config.vocabulary]
        ]
        oov_counts = counts + _PRIOR_COUNT
        oov_counts[vocab_symbols] = 0
        self._token_of = np.zeros(_NUM_SYMBOLS, np.min_scalar_type(len(vocab_symbols)))
        self._token_of[vocab_symbols] = np.arange(1, len(vocab_symbols) + 1)
        self._log_share = np.log(
            np.where(oov_counts > 0, oov_counts / oov_counts.sum(), 1)
        ).astype(np.float32)
        token_counts = np.append(oov_counts.sum(), counts[vocab_symbols])
        self.network = WindowNetwork(
            token_counts, config.reach, config.width, config.seed
        )

    def learn(self, texts: pa.Array, rate: float) -> int:
        """Train on a batch of texts and return the number of tokens processed."""
        tokens = TokenizedTexts(texts, WORDS_AND_PUNCTUATION)
        self.network.learn(
            self._token_of[_hash_to_symbols(tokens)], tokens.counts, rate
        )
        return len(tokens)

    def score(self, texts: pa.Array) -> Columns:
        tokens = TokenizedTexts(texts, WORDS_AND_PUNCTUATION)
        symbols = _hash_to_symbols(tokens)
        log_probs = self.network.log_probabilities(
            self._token_of[symbols], tokens.counts
        )
        log_likelihoods = np.bincount(
            tokens.owners(), log_probs + self._log_share[symbols], len(texts)
        )
        return {"n_tokens": tokens.counts, "log_likelihood": log_likelihoods}


def train_masked_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Build the vocabulary and train on all texts. A corpus with no tokens yields a uniform model.

    The weights vary slightly with input partitioning but are unaffected by task retries.
    """
    model = MaskedModel(_count_symbols(documents), config)
    for round_index in range(config.rounds):
        round_documents = documents.filter(
            F.pmod(row_key(), F.lit(config.rounds)) == round_index
        )
        model.network.state = _train_and_average_replicas(
            round_documents.select("text"), model, config.rate
        )
    return model


def with_pseudo_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Add n_tokens, log_likelihood (natural log) and pseudo_perplexity (low for predictable text).

    Null, empty and blank texts get zero tokens, a log-likelihood of 0 and a null perplexity. Rows
    are scored independently and without truncation. Empty input returns an empty result.
    """
    scored = with_text_columns(
        documents, model.score, "n_tokens long, log_likelihood double"
    )
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def _hash_to_symbols(tokens: TokenizedTexts) -> np.ndarray:
    return (tokens.hashes() >> (64 - _SYMBOL_BITS)).view(np.int64)


def _count_symbols(documents: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SYMBOLS, np.int64)
        for batch in pieces(batches):
            np.add.at(
                counts,
                _hash_to_symbols(TokenizedTexts(batch["text"], WORDS_AND_PUNCTUATION)),
                1,
            )
        observed_symbols = np.flatnonzero(counts)
        yield pa.record_batch(
            {"symbol": observed_symbols, "count": counts[observed_symbols]}
        )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "symbol long, count long"
    )
    totals = (
        partial_counts.groupBy("symbol").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["symbol"].to_numpy(), totals["count"].to_numpy(), _NUM_SYMBOLS
    )


def _train_and_average_replicas(
    texts: DataFrame, model: MaskedModel, rate: float
) -> np.ndarray:
    """Train one replica per partition and tree-aggregate their token-weighted average state."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = copy.deepcopy(model)
        if num_tokens := sum(
            replica.learn(batch["text"], rate) for batch in pieces(batches)
        ):
            weighted_state = np.append(
                replica.network.state, np.float32(1)
            ) * np.float32(num_tokens)
            yield pa.record_batch({"state": [weighted_state.tobytes()]})

    replica_states = texts.mapInArrow(train_partition, "state binary").rdd
    depth = math.ceil(
        math.log(replica_states.getNumPartitions() + 1, _AVERAGING_FAN_IN)
    )
    weighted_sum = replica_states.treeAggregate(
        np.zeros(1, np.float32),
        lambda acc, row: acc + np.frombuffer(row.state, np.float32),
        np.add,
        max(depth, 2),
    )
    return (
        weighted_sum[:-1] / weighted_sum[-1]
        if weighted_sum[-1]
        else model.network.state
    )
