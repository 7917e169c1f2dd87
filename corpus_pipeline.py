"""Process raw documents into balanced shards of training text.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns. See the underlying
operators for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.decontamination import decontaminate
from sensorloom.llm.frames import stage
from sensorloom.llm.mixing import mix_sources
from sensorloom.llm.near_dedup import drop_near_duplicates
from sensorloom.llm.queries import MIXTURE, SHARDS, TOXIC_SCORE, train_on_training_split
from sensorloom.llm.sharding import SlotMapStore, shard_documents, write_shards
from sensorloom.llm.tables import read
from sensorloom.llm.toxicity import with_toxicity
from sensorloom.session import build_session
from sensorloom.workspace import generate_unique_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and their labels, and drop those it flags."""
    scored = with_toxicity(
        _wrap_rows_in_struct(docs),
        train_on_training_split(docs, read(spark, sf_dir, "labels")),
    )
    return scored.filter(F.col("score") < TOXIC_SCORE).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each cluster."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, recompute ``n_chars`` and drop mostly contaminated documents."""
    cleaned = decontaminate(
        _wrap_rows_in_struct(docs), read(spark, sf_dir, "benchmark")
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row"))
    return (
        cleaned.filter("2 * n_removed <= n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target weight."""
    return mix_sources(docs, MIXTURE, epoch=None)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within that shard."""
    return shard_documents(
        docs, SlotMapStore(spark, generate_unique_path(spark, "slot-maps")), SHARDS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.data), args.output)


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Copy each row into a struct so an operator's output columns can't overwrite the originals."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
