"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., NeurIPS 2017).

Training uses no negative labels. The negative-class risk is estimated as the risk on unlabelled
text minus the class prior times the risk on confirmed toxic text. The estimate is clipped at zero,
since the model would otherwise overfit by driving it negative. The model is a logistic regression
over word and word-stem counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.batches import Columns, map_texts, with_text_columns
from sensorloom.llm.frames import apply_bloom_filter, stage
from sensorloom.llm.text import null_to_empty
from sensorloom.llm.words import ALPHANUMERIC, TokenizedTexts, is_new, mix64

_STEM_BYTES = (4, 5, 6)
_FEATURE_BITS = 40
_FILTER_MASK = (1 << 20) - 1
_PRIOR_MARGIN = 1e-6
_LENGTH_UNIT_WORDS = 300


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    Up to ``max_examples`` distinct texts are sampled by hash from each of the toxic and unlabelled
    sets. Up to ``max_features`` features are selected: those most overrepresented in toxic texts
    relative to unlabelled texts, with a likelihood ratio statistic of at least ``min_evidence``.
    """

    max_examples: int = 20_000
    max_features: int = 2_000
    min_evidence: float = 6.0
    penalty: float = 0.5
    steps: int = 400
    rate: float = 0.1


@dataclass(frozen=True)
class Examples:
    """A sparse feature matrix in coordinate (COO) format, plus each text's log-scaled length."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits. ``weights`` holds the feature weights, then the length weight and bias."""
        feature_logits = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.lengths)
        )
        return feature_logits + weights[-2] * self.lengths + weights[-1]

    def slope(self, logit_grad: np.ndarray, num_features: int) -> np.ndarray:
        feature_grad = np.bincount(
            self.columns, self.values * logit_grad[self.rows], num_features
        )
        return np.append(feature_grad, [logit_grad @ self.lengths, logit_grad.sum()])


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: sorted feature hashes and weights in the order `Examples.logits` expects."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> Columns:
        return {
            "score": _sigmoid(
                _vectorize_texts(texts, self.features).logits(self.weights)
            )
        }


def train_toxicity(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the ``text`` column of toxic and unlabelled rows.

    ``prior`` is the fraction of unlabelled rows that are toxic. Texts are deduplicated. If either
    input is empty, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    prior = min(max(prior, _PRIOR_MARGIN), 1 - _PRIOR_MARGIN)
    samples = [
        _sample_distinct_texts(df, config.max_examples)
        for df in (toxic_df, unlabelled_df)
    ]
    sample_sizes = [sample.count() for sample in samples]
    if not all(sample_sizes):
        return ToxicityModel(np.empty(0, np.int64), np.array([0, _logit(prior)]))
    features = _select_features(samples, sample_sizes, prior, config)
    positives, unlabelled = (_collect_examples(sample, features) for sample in samples)
    return ToxicityModel(
        features, fit_weights(positives, unlabelled, len(features), prior, config)
    )


def train_on_reviews(
    documents: DataFrame, reviews: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model from review labels, given as doc_id and ``toxic`` (0, 1 or null).

    All documents form the unlabelled set. Labels of 0 are used only to estimate the prior, so the
    reviewed documents should be a random sample. As in training, texts are deduplicated, and a text
    is toxic if any copy is labelled 1. With no labels, the prior is 0.
    """
    hashed_df = documents.select(
        "doc_id", "text", F.xxhash64(null_to_empty("text")).alias("hash")
    )
    labelled_df = hashed_df.join(reviews.select("doc_id", "toxic").dropna(), "doc_id")
    labels_by_hash = stage(
        labelled_df.groupBy("hash").agg(F.max("toxic").alias("toxic")), "verdicts"
    )
    prior = labels_by_hash.agg(F.avg("toxic")).first()[0] or 0.0
    toxic_hashes = labels_by_hash.filter("toxic = 1").select("hash")
    toxic_df = apply_bloom_filter(hashed_df, F.col("hash"), toxic_hashes).join(
        toxic_hashes, "hash", "left_semi"
    )
    return train_toxicity(
        stage(toxic_df.select("text"), "toxic-texts"), documents, prior, config
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the document is toxic, based only on its full text.

    Null and empty texts get the baseline score of a text with no features. Identical texts get
    identical scores. Empty input produces an empty result.
    """
    return with_text_columns(documents, model.score, "score double")


def fit_weights(
    positives: Examples,
    unlabelled: Examples,
    num_features: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk under logistic loss with Adam.

    The negative-class risk is clipped at zero separately for predicted positives and predicted
    negatives, so overfitting on the former can't mask errors on the latter. Feature weights are
    L1-regularised and constrained to be non-negative, so no word counts as evidence against
    toxicity.
    """
    weights = np.append(np.zeros(num_features + 1), _logit(prior))
    first_moment, second_moment = np.zeros((2, len(weights)))
    positive_scale = prior / len(positives.lengths)
    unlabelled_scale = 1 / len(unlabelled.lengths)
    for step in range(1, config.steps + 1):
        positive_logits = positives.logits(weights)
        unlabelled_logits = unlabelled.logits(weights)
        positive_preds = (positive_logits > 0).astype(int)
        unlabelled_preds = (unlabelled_logits > 0).astype(int)
        negative_risks = unlabelled_scale * np.bincount(
            unlabelled_preds, np.logaddexp(0, unlabelled_logits), 2
        )
        negative_risks -= positive_scale * np.bincount(
            positive_preds, np.logaddexp(0, positive_logits), 2
        )
        unclipped = negative_risks >= 0
        positive_grad = -positive_scale * (
            _sigmoid(-positive_logits)
            + _sigmoid(positive_logits) * unclipped[positive_preds]
        )
        unlabelled_grad = (
            unlabelled_scale * _sigmoid(unlabelled_logits) * unclipped[unlabelled_preds]
        )
        grad = positives.slope(positive_grad, num_features) + unlabelled.slope(
            unlabelled_grad, num_features
        )
        grad[:num_features] += config.penalty * positive_scale
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.001 * (grad**2 - second_moment)
        step_size = config.rate * min(1, 4 * (1 - step / (config.steps + 1)))
        weights -= (
            step_size
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        np.maximum(weights[:num_features], 0, out=weights[:num_features])
    return weights


def _sample_distinct_texts(df: DataFrame, limit: int) -> DataFrame:
    """Stage the distinct texts with the ``limit`` smallest hashes, shuffling only those texts."""
    texts = df.select(null_to_empty("text").alias("text"))
    hashes = texts.select(F.xxhash64("text").alias("hash")).distinct()
    max_hash = hashes.orderBy("hash").limit(limit).agg(F.max("hash")).first()[0]
    return stage(
        texts.filter(F.xxhash64("text") <= max_hash).distinct(), "toxicity-sample"
    )


def _select_features(
    samples: list[DataFrame],
    sample_sizes: list[int],
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    def compute_document_frequencies(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        pairs = np.sort(
            (words.owners() << _FEATURE_BITS | _hash_features(words)).ravel()
        )
        features = np.sort(pairs[is_new(pairs)] & ((1 << _FEATURE_BITS) - 1))
        run_starts = np.flatnonzero(is_new(features))
        return {
            "feature": features[run_starts],
            "texts": np.diff(run_starts, append=len(features)),
        }

    toxic_counts, unlabelled_counts = (
        map_texts(sample, compute_document_frequencies, "feature long, texts long")
        .groupBy("feature")
        .agg(F.sum("texts").alias(name))
        for sample, name in zip(samples, ("toxic", "mixed"), strict=True)
    )
    observed = F.col("toxic")
    expected = (
        (F.coalesce("mixed", F.lit(0)) + 1) * sample_sizes[0] / (sample_sizes[1] + 1)
    )
    deviance = 2 * (observed * F.log(observed / expected) - observed + expected)
    # On its own, a feature must raise P(toxic) at least a quarter of the way from the prior to 1.
    is_predictive = prior * observed / expected >= prior + (1 - prior) / 4
    top_features = (
        toxic_counts.join(unlabelled_counts, "feature", "left")
        .filter(is_predictive & (deviance >= config.min_evidence))
        .orderBy(deviance.desc(), "feature")
        .limit(config.max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _collect_examples(sample: DataFrame, features: np.ndarray) -> Examples:
    """Collect a sample's sparse matrix to the driver, at most one entry per text and feature."""

    def vectorize_batch(texts: pa.Array) -> Columns:
        examples = _vectorize_texts(texts, features)
        row_offsets = np.searchsorted(examples.rows, np.arange(len(texts) + 1))
        return {
            "columns": pa.ListArray.from_arrays(row_offsets, examples.columns),
            "values": pa.ListArray.from_arrays(row_offsets, examples.values),
            "length": examples.lengths,
        }

    schema = "columns array<long>, values array<double>, length double"
    hashed_df = sample.withColumn("hash", F.xxhash64("text"))
    table = (
        with_text_columns(hashed_df, vectorize_batch, schema)
        .drop("text")
        .toArrow()
        .sort_by("hash")
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    arrays = (
        columns.value_parent_indices(),
        columns.flatten(),
        values.flatten(),
        table["length"],
    )
    return Examples(*(array.to_numpy() for array in arrays))


def _hash_features(words: TokenizedTexts) -> np.ndarray:
    """Return feature hashes, with one row for whole words and one row per stem length."""
    prefixes = words.heads()
    stem_hashes = [mix64(prefixes << (64 - 8 * size) | size) for size in _STEM_BYTES]
    return (np.stack([words.hashes(), *stem_hashes]) >> (64 - _FEATURE_BITS)).view(
        np.int64
    )


def _vectorize_texts(texts: pa.Array, features: np.ndarray) -> Examples:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    hashes = _hash_features(words)
    prefilter = np.zeros(_FILTER_MASK + 1, bool)
    prefilter[features & _FILTER_MASK] = True
    hash_rows, word_indices = np.nonzero(prefilter[hashes & _FILTER_MASK])
    columns = np.searchsorted(features, hashes[hash_rows, word_indices])
    in_vocab = features.take(columns, mode="clip") == hashes[hash_rows, word_indices]
    stride = len(features) + 1
    flat_indices, counts = np.unique(
        (words.owner_of(word_indices) * stride + columns)[in_vocab], return_counts=True
    )
    log_lengths = np.log1p(words.counts / _LENGTH_UNIT_WORDS)
    return Examples(*np.divmod(flat_indices, stride), np.log2(1 + counts), log_lengths)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
