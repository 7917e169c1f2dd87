"""Per-component baselines and anomaly scoring of new readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators.robust import histogram, lower_median, sigma_clip
from sensorloom.sources import platform
from sensorloom.sources.platform import RECORD_ID
from sensorloom.streaming.job import ONE_OFF, Job, RunOptions
from sensorloom.workspace import materialize

__all__ = ["sigma_clipped_baseline", "baseline_anomaly_scoring"]

TRAINING_CUTOFF = "2024-10-28 00:00:00"
MIN_TRAINING_READINGS = 10


def sigma_clipped_baseline(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Estimate each component's mean and standard deviation by iterative sigma clipping."""
    readings = _numbers(platform.read(spark, data_dir, "metrics"))
    clipped = sigma_clip(histogram(readings, "cid", "dvalue"), sigmas, max_passes)
    return clipped.toDF(
        "cid", "rounds", "kept", "removed", "clipped_mean", "clipped_stddev"
    )


def train_baselines(metrics: DataFrame) -> DataFrame:
    """Return each component's median (``baseline``) and median absolute deviation (``spread``)."""
    bins = histogram(_numbers(metrics), "cid", "dvalue")
    medians = lower_median(bins).filter(f"total_weight >= {MIN_TRAINING_READINGS}")
    baselines = materialize(
        medians.selectExpr("key", "median AS baseline"), "baselines"
    )
    deviations = bins.join(baselines, "key").selectExpr(
        "*", "abs(value - baseline) AS distance"
    )
    spreads = lower_median(deviations, "distance")
    return spreads.selectExpr("key AS cid", "baseline", "median AS spread")


def score(metrics: DataFrame, models: DataFrame) -> DataFrame:
    """Score numeric readings as ``abs(dvalue - baseline) / spread`` where a model exists."""
    joined = _numbers(metrics).join(models, "cid")
    score_expr = "try_divide(abs(dvalue - baseline), spread) AS score"
    return joined.selectExpr(
        *RECORD_ID, "cid", "dvalue", "baseline", "spread", score_expr
    )


def baseline_anomaly_scoring(
    spark: SparkSession,
    data_dir: str,
    run: RunOptions = ONE_OFF,
    trained_until: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train baselines on readings logged before ``trained_until`` and score the rest as a stream.

    The models are persisted once, so a restarted job scores against the same table.
    """
    job = Job(spark, "anomaly-scoring", run)
    is_history = f"log_time < TIMESTAMP_NTZ '{trained_until}'"
    model_table = job.table("models", "cid STRING, baseline DOUBLE, spread DOUBLE")
    if not model_table.tokens():
        history = platform.read(spark, data_dir, "metrics").filter(is_history)
        model_table.commit(train_baselines(history), "trained")

    models = model_table.read()
    metrics_stream = platform.stream(spark, data_dir, "metrics").filter(
        f"NOT {is_history}"
    )
    readings = platform.filter_not_null(metrics_stream, "cid").select(
        *RECORD_ID, "cid", "raw_value"
    )
    # Joining per micro-batch lets adaptive query execution split a skewed component across tasks.
    return job.append(readings, "scores", lambda batch: score(batch, models)).read()


def _numbers(metrics: DataFrame) -> DataFrame:
    return platform.filter_numeric(platform.filter_not_null(metrics, "cid"))
