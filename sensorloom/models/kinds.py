"""Classify a component's kind from its readings alone.

The features are histograms of a component's values, on a fixed logarithmic scale, and of their
number of decimal places. Both are plain counts, so they are deterministic and cheap even for a
high-volume component. A multinomial naive Bayes model learns each kind's typical distribution.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.rows import union_all
from sensorloom.sources import platform
from sensorloom.workspace import Folder, materialize, generate_unique_path, store

__all__ = ["sensor_kind_classifier"]

MIN_READINGS = 10
NUM_FOLDS = 3

_UNLABELLED = -1

# Log-scale histogram: the number of bins on each side of zero, and per doubling of the value.
_BINS_PER_SIDE = 64
_BINS_PER_DOUBLING = 4
_MAX_DECIMALS = 4

_LOG = logging.getLogger(__name__)


def extract_reading_features(metrics: DataFrame) -> DataFrame:
    """Return ``numeric_readings`` and ``features`` per component with enough numeric readings."""
    bin_offset = (
        f"least({_BINS_PER_SIDE}, {_BINS_PER_DOUBLING} * log2(1 + abs(dvalue)))"
    )
    decimal_cases = " ".join(
        f"WHEN abs(dvalue * {10**n} - rint(dvalue * {10**n})) < 1e-6 THEN {n}"
        for n in range(_MAX_DECIMALS)
    )
    num_bins = 2 * _BINS_PER_SIDE + 1
    feature_indices = f"""explode(array({_BINS_PER_SIDE} + int(sign(dvalue) * {bin_offset}),
                              {num_bins} + CASE {decimal_cases} ELSE {_MAX_DECIMALS} END))"""
    frequencies = f"""transform(sequence(0, {num_bins + _MAX_DECIMALS}),
                           slot -> nvl(counts[slot], 0) / numeric_readings)"""
    return (
        platform.filter_numeric(platform.filter_not_null(metrics, "cid"))
        .select("cid", F.expr(feature_indices).alias("slot"))
        .groupBy("cid", "slot")
        .count()
        .groupBy("cid")
        .agg(
            F.expr("sum(count) DIV 2 AS numeric_readings"),
            F.expr("map_from_entries(collect_list(struct(slot, count))) AS counts"),
        )
        .filter(f"numeric_readings >= {MIN_READINGS}")
        .select(
            "cid",
            "numeric_readings",
            array_to_vector(F.expr(frequencies)).alias("features"),
        )
    )


def train_kind_classifier(labelled: DataFrame, kinds: list[str]) -> PipelineModel:
    """Fit a model from ``features`` to ``predicted_kind``. The data must contain all ``kinds``."""
    indexer = StringIndexerModel.from_labels(kinds, "kind", "label")
    classifier = NaiveBayes(smoothing=1e-3).fit(indexer.transform(labelled))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_kind", labels=kinds
    )
    return PipelineModel([classifier, label_converter])


def sensor_kind_classifier(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict the kind of every registered component that has enough numeric readings.

    Labelled components get out-of-fold predictions from k-fold cross-validation. A model trained
    on all folds predicts the unlabelled ones. That ``model`` (loadable with ``PipelineModel.load``),
    the ``predictions`` and the held-out ``accuracy.json`` are written to ``folder``.
    """
    folder = folder or generate_unique_path(spark, "sensor-kinds")
    registry = platform.read(spark, data_dir, "components").selectExpr(
        "cid",
        "kind",
        f"nvl2(kind, pmod(hash(cid), {NUM_FOLDS}), {_UNLABELLED}) AS fold",
    )
    features = extract_reading_features(platform.read(spark, data_dir, "metrics"))
    examples = materialize(features.join(registry, "cid"), "examples")
    labelled = platform.filter_not_null(examples, "kind")
    # The class labels are safe to collect: at most one row per fold and kind.
    fold_labels = labelled.select("fold", "kind").distinct().collect()

    fold_dfs = []
    for fold in (*range(NUM_FOLDS), _UNLABELLED):
        held_out = examples.filter(f"fold = {fold}")
        kinds = sorted({row.kind for row in fold_labels if row.fold != fold})
        if not kinds:
            fold_dfs.append(
                held_out.withColumn("predicted_kind", F.lit(None).cast("string"))
            )
            continue
        model = train_kind_classifier(labelled.filter(f"fold != {fold}"), kinds)
        fold_dfs.append(model.transform(held_out))
        if fold == _UNLABELLED:
            model.save(f"{folder}/model")
    columns = ["cid", "numeric_readings", "kind", "predicted_kind"]
    predictions = store(
        union_all(df.select(*columns) for df in fold_dfs), f"{folder}/predictions"
    )

    report = predictions.selectExpr(
        "count(kind) AS held_out",
        "avg(int(kind <=> predicted_kind)) FILTER (WHERE kind IS NOT NULL) AS accuracy",
    ).first()
    Folder(spark, folder).write_note("accuracy.json", report.asDict())
    _LOG.info("Kinds of %s held-out components were told with accuracy %s", *report)
    return predictions
