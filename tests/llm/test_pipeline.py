import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorloom.llm.frames import stage
from sensorloom.llm.tables import read
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    apply_random_edits,
    create_dataframe,
    sort_rows,
    generate_words,
    add_conflicting_columns,
)

TEXT_SCHEMA = {"text": pa.string()}


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    documents_df = create_dataframe(
        spark, {"doc_id": pa.int64()} | TEXT_SCHEMA, rows
    ).withColumns(
        {
            "source": F.expr("string(doc_id % 2)"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    tables = {
        "documents": add_conflicting_columns(documents_df),
        "labels": create_dataframe(
            spark, {"doc_id": pa.int64(), "toxic": pa.int32()}, labels
        ),
        "benchmark": create_dataframe(
            spark, {"item_id": pa.int64()} | TEXT_SCHEMA, benchmark_items
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_each_stage_and_preserves_clean_rows(spark, tmp_path):
    rng = random.Random(17)
    clean_rows = [(n, " ".join(generate_words(rng, 60))) for n in range(200)] + [
        (200, None),
        (None, "no id"),
    ]
    # Use a made-up word as a placeholder for toxic language.
    toxic_rows = [
        (n, " ".join([*generate_words(rng, 60), "grawlix"])) for n in range(300, 340)
    ]
    duplicate_rows = [
        clean_rows[0],
        (400, clean_rows[1][1]),
        (401, " ".join(apply_random_edits(rng, clean_rows[2][1].split(), 1))),
    ]
    benchmark_text = " ".join(generate_words(rng, 20))
    clean_suffix = " ".join(generate_words(rng, 40))
    contaminated_rows = [
        (500, f"{benchmark_text} {clean_suffix}"),
        (501, f"{benchmark_text} only"),
    ]
    labels = [(n, 0) for n in range(150)] + [(n, 1) for n in range(300, 330)]
    rows = [*clean_rows, *toxic_rows, *duplicate_rows, (402, ""), *contaminated_rows]
    data_dir = write_tables(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    documents_df = read(spark, data_dir, "documents")
    results = []
    for name, transform in corpus_pipeline.STAGES:
        results.append(
            stage(
                transform(spark, results[-1] if results else documents_df, data_dir),
                name,
            )
        )
    non_toxic, deduplicated, decontaminated, mixed, sharded = (
        collect_sorted_rows(df, "doc_id", "text") for df in results
    )
    assert all(df.dtypes == documents_df.dtypes for df in results[:-1])
    assert non_toxic == sort_rows(row for row in rows if row not in toxic_rows)
    assert deduplicated == sort_rows(clean_rows + contaminated_rows)
    assert decontaminated == sort_rows([*clean_rows, (500, clean_suffix)])
    assert results[2].filter("n_chars != length(text)").isEmpty()
    even_count, odd_count = (
        results[3].filter(F.col("source") == source).count() for source in "01"
    )
    assert even_count / odd_count == pytest.approx(5 / 2, rel=0.05)
    assert sharded == mixed
    assert results[4].select("shard", "position").distinct().count() == len(mixed)
    assert_extra_columns_preserved(results[4], "size")


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
