"""Tests for sketches and models, checked against error bounds rather than exact values."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from sensorloom.functions.times import HOUR_MS
from sensorloom.jobs import rollups
from sensorloom.models import kinds, shapes, trends
from sensorloom.models.trends_sql import HOURLY_MEANS
from sensorloom.reports.delays import approx_delay_quantiles
from sensorloom.reports.delays_sql import DELAYS
from sensorloom.reports.sequences import exponential_smoothing
from sensorloom.sources import platform
from sensorloom.sources.platform_sql import (
    EVENT_ORDER,
    HOUR,
    NUMERIC_READINGS,
    TIME_SERIES,
)
from tests.awkward_tables import at, write_tables
from tests.compare import (
    assert_equals_sql,
    assert_same_rows,
    connect,
    collect_sorted_rows,
)


def run_reference_query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def assert_estimates_within_tolerance(result_df, exact_pdf, column):
    """Assert that estimates are within 5% or 2 of the exact values and all other columns match."""
    merged_pdf = exact_pdf.merge(
        result_df.toPandas(), on=[name for name in exact_pdf.columns if name != column]
    )
    assert len(merged_pdf) == len(exact_pdf) == result_df.count()
    exact = merged_pdf[f"{column}_x"]
    estimate = merged_pdf[f"{column}_y"]
    assert ((estimate - exact).abs() <= np.maximum(2, 0.05 * exact)).all()


def test_approx_distinct_readings_per_date_and_overall(spark, sample_dir):
    exact_pdf = run_reference_query(
        sample_dir,
        """SELECT aid, coalesce(day, 'all') AS period, count(*) AS records,
                  count(DISTINCT (cid, on_ms)) AS distinct_readings
           FROM (SELECT *, log_time::DATE::VARCHAR AS day FROM metrics)
           WHERE aid IS NOT NULL AND cid IS NOT NULL AND on_ms IS NOT NULL
           GROUP BY aid, ROLLUP (day)""",
    )
    assert_estimates_within_tolerance(
        rollups.approx_distinct_rollup(spark, sample_dir),
        exact_pdf,
        "distinct_readings",
    )


def test_approx_active_components_per_hour(spark, sample_dir):
    exact_pdf = run_reference_query(
        sample_dir,
        f"""SELECT {HOUR} AS hour_ms, count(*) AS readings, count(DISTINCT cid) AS active_components
            FROM metrics WHERE cid IS NOT NULL AND on_ms IS NOT NULL GROUP BY ALL""",
    )
    estimates_df = rollups.stream_approx_active_components(spark, sample_dir)
    assert_estimates_within_tolerance(estimates_df, exact_pdf, "active_components")


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, sample_dir):
    delays_pdf = run_reference_query(
        sample_dir, f"SELECT log_time::DATE::VARCHAR AS day, delay_ms FROM {DELAYS}"
    )
    estimates = approx_delay_quantiles(spark, sample_dir).collect()
    assert len(estimates) == delays_pdf.day.nunique()
    for day, count, *quantiles in estimates:
        values = delays_pdf.delay_ms[delays_pdf.day == str(day)]
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_exponential_smoothing_matches_pandas_ewm(slicing, awkward_dir):
    expected_pdf = run_reference_query(
        awkward_dir, f"FROM {TIME_SERIES} ORDER BY {EVENT_ORDER}"
    )
    expected_pdf["plain"] = expected_pdf.groupby("cid").dvalue.transform(
        lambda x: x.ewm(alpha=0.2, adjust=False).mean()
    )
    merged_pdf = expected_pdf.merge(
        exponential_smoothing(slicing, awkward_dir).toPandas(), how="outer"
    )
    np.testing.assert_allclose(
        merged_pdf.smoothed, merged_pdf.plain, rtol=1e-9, atol=1e-9, equal_nan=False
    )


def test_forecast_outperforms_mean_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    forecast_df = trends.hourly_forecast(spark, sample_dir)
    means_pdf = run_reference_query(sample_dir, f"FROM {HOURLY_MEANS}")
    history_pdf = (
        means_pdf[means_pdf.hour_ms < trends.FORECAST_FROM_MS]
        .groupby("cid")
        .x.agg(["mean", "size"])
    )
    result_pdf = forecast_df.toPandas().join(history_pdf, on="cid")
    assert len(result_pdf) == 24 * (history_pdf["size"] >= 48).sum()
    assert (
        np.isfinite(result_pdf.forecast).all()
        and (result_pdf.history_hours == result_pdf["size"]).all()
    )
    eval_pdf = result_pdf.merge(means_pdf)
    assert (eval_pdf.forecast - eval_pdf.x).abs().median() < 0.4 * (
        eval_pdf["mean"] - eval_pdf.x
    ).abs().median()

    training_df = platform.read(spark, sample_dir, "metrics").where(
        f"on_ms < {trends.FORECAST_FROM_MS}"
    )
    training_df.write.parquet(f"{tmp_path}/metrics.parquet")
    assert_same_rows(trends.hourly_forecast(spark, str(tmp_path)), forecast_df)


def test_correlations_do_not_depend_on_tile_size(spark, sample_dir):
    tiled_df = trends.sensor_pair_correlation(spark, sample_dir, tile_size=1)
    assert_same_rows(tiled_df, trends.sensor_pair_correlation(spark, sample_dir))


def test_daily_shapes_are_assigned_to_nearest_centroid(spark, sample_dir, tmp_path):
    clusters_df = shapes.daily_shape_clusters(spark, sample_dir, str(tmp_path))
    clusters_pdf = clusters_df.toPandas().set_index("cid").sort_index()
    block_means_sql = f"""SELECT cid, hour(epoch_ms(on_ms)) // 6 AS block, avg(dvalue) AS x
                 FROM {TIME_SERIES} GROUP BY ALL"""
    means_pdf = (
        run_reference_query(sample_dir, block_means_sql)
        .pivot(index="cid", columns="block", values="x")
        .dropna()
        .T
    )
    expected_features = (
        1 + (means_pdf - means_pdf.min()) / (means_pdf.max() - means_pdf.min())
    ).T[means_pdf.max() - means_pdf.min() > 1e-6]
    features = clusters_pdf[list(shapes.DAY_PARTS)].to_numpy()
    np.testing.assert_allclose(features, expected_features)

    centroids = clusters_pdf.groupby("cluster").mean().to_numpy()
    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert len(centroids) == spark.read.parquet(f"{tmp_path}/centres").count() == 4
    assert (nearest_cluster == clusters_pdf.cluster).mean() >= 0.98
    assert_same_rows(shapes.daily_shape_clusters(spark, sample_dir), clusters_df)


def test_four_distinct_shapes_use_four_clusters(spark, tmp_path):
    daily_shapes = {f"c{n}": [0, 1, 1 + min(n, 3) / 1e4, 2] for n in range(9)}
    readings = [
        {
            "cid": cid,
            "on_ms": 6 * block * HOUR_MS,
            "raw_value": str(value),
            "log_time": at(0),
        }
        for cid, values in daily_shapes.items()
        for block, value in enumerate(values)
    ]
    clusters_df = shapes.daily_shape_clusters(
        spark, write_tables(tmp_path, {"metrics": readings})
    )
    assert [
        cluster for _, cluster in collect_sorted_rows(clusters_df, "cid", "cluster")
    ] == [0, 1, 2] + [3] * 6


def test_kinds_are_predicted_for_held_out_components(spark, sample_dir, tmp_path):
    predictions_df = kinds.sensor_kind_classifier(spark, sample_dir, str(tmp_path))
    counts_sql = f"""SELECT cid, count(*) AS numeric_readings, kind
                  FROM {NUMERIC_READINGS} JOIN components USING (cid) GROUP BY ALL HAVING count(*) >= 10"""
    assert_equals_sql(predictions_df.drop("predicted_kind"), counts_sql, sample_dir)
    predictions_pdf = predictions_df.toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="kind")
    accuracy = (labelled_pdf.kind == labelled_pdf.predicted_kind).mean()
    assert accuracy >= 0.85 and set(predictions_pdf.predicted_kind) <= set(
        labelled_pdf.kind
    )
    report = json.loads(Path(tmp_path, "accuracy.json").read_text())
    assert report == {
        "held_out": len(labelled_pdf),
        "accuracy": pytest.approx(accuracy),
    }
    assert_same_rows(kinds.sensor_kind_classifier(spark, sample_dir), predictions_df)

    features_df = kinds.extract_reading_features(
        platform.read(spark, sample_dir, "metrics")
    )
    rescored_df = PipelineModel.load(f"{tmp_path}/model").transform(features_df)
    rescored_kinds = labelled_pdf.cid.map(
        dict(collect_sorted_rows(rescored_df, "cid", "predicted_kind"))
    )
    assert (rescored_kinds == labelled_pdf.kind).mean() >= 0.85


def test_classifier_has_no_label_leakage(spark, tmp_path):
    components = [{"aid": "a", "cid": f"c{n}", "kind": f"only-{n}"} for n in range(2)]
    readings = [{"cid": f"c{n}", "raw_value": str(10**n)} for n in range(2)] * 10
    data_dir = write_tables(tmp_path, {"metrics": readings, "components": components})
    predictions = collect_sorted_rows(
        kinds.sensor_kind_classifier(spark, data_dir), "kind", "predicted_kind"
    )
    assert predictions == [("only-0", "only-1"), ("only-1", "only-0")]
