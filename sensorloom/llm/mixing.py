"""Weighted source mixing using capped water-filling, in native Spark.

A word budget is allocated to sources in proportion to their weights. Each source is capped at
``max_epochs`` epochs, and any excess is redistributed to the others by weight. Every document is
emitted once per full epoch of its source, and a seeded sample covers the fractional epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.frames import unique_column_name, row_key, stage, with_global_rank
from sensorloom.llm.text import word_count
from sensorloom.operators.rows import join_null_safe

# Takes one row per source, with ``source`` and ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

# Sampling hashes have 63 bits. The threshold search uses the top 12, then the top 24, then all 63.
_RADIX_SHIFTS = (51, 39, 0)


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        source = F.col("source")
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_rank(sources, [F.asc_nulls_last("source")], "rank")
        weight_index = (F.col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([*map(float, weights)])[weight_index]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixtureConfig:
    """Source mixing settings. ``budget`` is the output size as a multiple of corpus word count."""

    weighting: Weighting
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )


def plan_mix(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return doc_id, source, size, source_size, target, copies and taken for each input row.

    Sizes are word counts, which are 0 for null and empty texts. Each source's sampled word count is
    within half a document of its target, regardless of input order or partitioning. Null is treated
    as its own source. A source with no words or no positive weight gets a target of 0 and no
    copies. If the epoch caps leave part of the budget unused, the output is smaller. Duplicate rows
    are counted separately but sampled together. Empty input produces an empty result.
    """
    doc_sizes = _compute_document_sizes(documents, config)
    doc_plans = join_null_safe(
        doc_sizes, _build_source_plans(doc_sizes, config), ["source"], "inner"
    )
    copies = _copy_count(F.col("plan"), F.col("draw"))
    return doc_plans.select(
        "doc_id",
        "source",
        "size",
        "plan.source_size",
        "plan.target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_sources(
    documents: DataFrame, config: MixtureConfig, epoch: str | None = "epoch"
) -> DataFrame:
    """Replicate rows according to `plan_mix`, with a zero-based copy index in ``epoch`` if set."""
    source_col, plan_col, copy_col = (
        unique_column_name(documents, name) for name in ("source", "plan", "copy")
    )
    plans = _build_source_plans(
        _compute_document_sizes(documents, config), config
    ).toDF(source_col, plan_col)
    copies = _copy_count(F.col(plan_col), _sampling_hash(config)).cast("int")
    mixed = (
        documents.join(plans, F.col("source").eqNullSafe(F.col(source_col)))
        .withColumn(
            copy_col, F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)))
        )
        .drop(source_col, plan_col)
    )
    return (mixed.withColumn(epoch, F.col(copy_col)) if epoch else mixed).drop(copy_col)


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, computed from ``source_size`` and ``weight``.

    The fill level is the number of words per unit of weight. Each iteration caps the sources that
    would exceed their capacity and redistributes the remaining budget, until no more are capped.
    """
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    capacity = F.col("source_size") * float(max_epochs)
    level, num_capped = 0.0, -1
    while True:
        is_capped = capacity < weight * level
        totals = sources.agg(
            F.count_if(is_capped).alias("clamped"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "clamped_words"
            ),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.clamped <= num_capped or not totals.open_weight:
            return sources.withColumn("target", F.least(capacity, weight * level))
        num_capped = totals.clamped
        level = (
            budget * totals.words - max_epochs * totals.clamped_words
        ) / totals.open_weight


def _sampling_hash(config: MixtureConfig) -> Column:
    return F.shiftrightunsigned(F.xxhash64(row_key(), F.lit(config.seed)), 1)


def _copy_count(plan: Column, sample_hash: Column) -> Column:
    return plan["whole_epochs"] + (sample_hash <= plan["last_draw"]).cast("long")


def _compute_document_sizes(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    size = word_count("text").alias("size")
    sample_hash = _sampling_hash(config).alias("draw")
    return stage(
        documents.select("doc_id", "source", size, sample_hash), "document-sizes"
    )


def _build_source_plans(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source and its plan, staged so that Spark broadcasts the result only if small."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = stage(config.weighting(sources), "sources")
    whole_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = water_fill(weighted, config.budget, config.max_epochs).withColumns(
        {
            "whole_epochs": whole_epochs,
            "rest": F.col("target") - whole_epochs * F.col("source_size"),
        }
    )
    thresholds = _find_sampling_thresholds(
        doc_sizes, targets.filter("rest > 0").select("source", "rest")
    )
    threshold = F.coalesce("last_draw", F.lit(-1)).alias("last_draw")
    plan = F.struct("source_size", "target", "whole_epochs", threshold).alias("plan")
    return stage(
        join_null_safe(targets, thresholds, ["source"], "left").select("source", plan),
        "mix",
    )


def _find_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's hash threshold (``last_draw``) whose sample is closest to ``rest`` words.

    Uses radix selection. Each pass sums word counts by a longer hash prefix and narrows to the bin
    containing the threshold, so a window partition holds at most a few thousand rows per source.
    Each pass is staged to avoid shuffling the documents when there are few sources.
    """
    bin_window = Window.partitionBy("source").orderBy("bin")
    cutoff_bins = targets.withColumn("bin", F.lit(0).cast("long"))
    prev_shift = 63
    for shift in _RADIX_SHIFTS:
        binned = doc_sizes.withColumn("bin", F.shiftright("draw", prev_shift))
        cutoff_bins = stage(
            join_null_safe(
                binned,
                cutoff_bins.select("source", "bin", "rest"),
                ["source", "bin"],
                "inner",
            )
            .groupBy("source", "rest", F.shiftright("draw", shift).alias("bin"))
            .agg(F.sum("size").alias("words"))
            .withColumn(
                "rest",
                F.col("rest") - (F.sum("words").over(bin_window) - F.col("words")),
            )
            .filter("rest > 0 AND rest <= words"),
            "sample-ends",
        )
        prev_shift = shift
    overshoots = (F.col("rest") < F.col("words") / 2).cast("long")
    return cutoff_bins.select("source", (F.col("bin") - overshoots).alias("last_draw"))
