"""Per-row reports that run each corpus operator on its full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.decontamination import decontaminate
from sensorloom.llm.exact_dedup import find_exact_duplicates
from sensorloom.llm.frames import stage
from sensorloom.llm.line_templates import drop_template_lines
from sensorloom.llm.mixing import MixtureConfig, round_robin_weights, plan_mix
from sensorloom.llm.near_dedup import find_near_duplicates
from sensorloom.llm.pseudo_likelihood import train_masked_model, with_pseudo_likelihood
from sensorloom.llm.repeated_spans import remove_repeated_spans
from sensorloom.llm.sharding import SlotMapStore, shard_documents
from sensorloom.llm.tables import read
from sensorloom.llm.text import null_to_empty, normalize_whitespace
from sensorloom.llm.toxicity import ToxicityModel, train_on_reviews, with_toxicity
from sensorloom.llm.warc import read_archives, resolve_revisits, write_archives
from sensorloom.workspace import generate_unique_path

MIXTURE = MixtureConfig(round_robin_weights([5, 2, 1]), budget=1.0, max_epochs=3.0)
SHARDS = 40
TOXIC_SCORE = 0.3


def is_held_out() -> Column:
    """Flag documents in the deterministic 25% holdout split used to evaluate classifiers."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_on_training_split(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the documents and labels outside the holdout split."""
    return train_on_reviews(
        documents.filter(~is_held_out()), labels.filter(~is_held_out())
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document when mixing sources with cyclic weights 5, 2, 1."""
    plan = plan_mix(read(spark, data_dir, "documents"), MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 byte-balanced shards, with its position as ``slot``."""
    checksum = F.crc32(null_to_empty("text").cast("binary"))
    documents = read(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    store = SlotMapStore(spark, generate_unique_path(spark, "slot-maps"))
    return shard_documents(documents, store, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by masked pseudo-likelihood, using a model trained on the full corpus."""
    documents = read(spark, data_dir, "documents")
    scored = with_pseudo_likelihood(documents, train_masked_model(documents))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose templates recur across the corpus from each document."""
    cleaned = drop_template_lines(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped_lines", "text")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and report removed word counts and cleaned text digests."""
    cleaned = remove_repeated_spans(read(spark, data_dir, "documents"), window=35)
    digest = F.sha2(F.trim(normalize_whitespace("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram or an entire shorter item."""
    documents = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontaminate(documents, benchmark).select(
        "doc_id",
        "n_words",
        F.col("n_removed").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_removed") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether it was held out from training."""
    documents = read(spark, data_dir, "documents")
    scored = with_toxicity(
        documents, train_on_training_split(documents, read(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and the document kept for that group."""
    return find_exact_duplicates(read(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to segmented WARC archives, read them back and report the record metadata."""
    path = generate_unique_path(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), path)
    captures = resolve_revisits(
        stage(read_archives(spark, path).drop("payload"), "captures")
    )
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
