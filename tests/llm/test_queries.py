import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from sensorloom.llm import frames, queries, queries_sql
from sensorloom.llm.tables import read
from tests.compare import assert_same_rows

QUERIES_WITH_REFERENCE_SQL = [
    "exact_copies",
    "repeated_span_removal",
    "benchmark_overlap",
    "archive_round_trip",
]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, side_by_side, name):
    actual = side_by_side(
        lambda name: getattr(queries, name)(spark, sample_dir).toArrow()
    )
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(str(Path(sample_dir, f"{table}.parquet"))).create_view(
                table
            )
        assert_same_rows(
            actual, conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
        )


@pytest.mark.parametrize(
    "name", ["source_mix", "template_line_removal", "exact_copies"]
)
def test_native_query_plans_have_no_python_operators(
    spark, sample_dir, monkeypatch, name
):
    plans = []
    original_materialize = frames.materialize

    def capture_plan_and_materialize(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, label)

    monkeypatch.setattr(frames, "materialize", capture_plan_and_materialize)
    result_df = frames.stage(getattr(queries, name)(spark, sample_dir), "result")
    assert result_df.count() == read(spark, sample_dir, "documents").count()
    for operator in (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert not any(operator in plan for plan in plans)


def test_toxicity_accuracy_on_held_out_split(spark, sample_dir):
    labels_df = read(spark, sample_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.predicted == row.toxic for row in rows if row.held_out]
    assert sum(is_correct) >= 0.93 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    documents_df, labels_df = (
        read(spark, sample_dir, table) for table in ("documents", "labels")
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    baseline_model, flipped_model = (
        queries.train_on_training_split(documents_df, df)
        for df in (labels_df, labels_df.withColumn("toxic", flipped_label))
    )
    assert baseline_model.weights.tolist() == flipped_model.weights.tolist()
