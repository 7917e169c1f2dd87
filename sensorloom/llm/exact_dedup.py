"""Exact deduplication in native Spark.

Texts are duplicates if they are identical after collapsing each whitespace run to a single space;
null is treated as empty. Rows are grouped by a 128-bit hash and then compared byte for byte within
groups of two or more, so hash collisions never merge distinct texts. All aggregations combine
map-side, so even a text that makes up a third of the corpus is shuffled once per input partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.frames import document_sort_key, row_key, apply_bloom_filter, stage
from sensorloom.llm.text import normalize_whitespace
from sensorloom.operators.rows import prepare_for_skew_join

ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    documents: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    ``keep_id`` is the smallest id in the duplicate group, and is null only if all its ids are null.
    ``kept`` is true if the row has that id. Identical rows are counted separately and get identical
    results. Empty input produces an empty result.
    """
    content = F.col("content")
    hashed = stage(
        _normalize_contents(documents).select(
            "doc_id",
            "row_key",
            content_hash(content).alias("hash"),
            F.sha2(content, 256).alias("text_sha256"),
        ),
        "content-hashes",
    )
    groups = (
        _normalize_contents(
            apply_bloom_filter(documents, row_key(), _find_duplicate_candidates(hashed))
        )
        .groupBy(content_hash(content).alias("hash"), content)
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(
            "hash", F.sha2(content, 256).alias("text_sha256"), "keep_id", "group_size"
        )
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return hashed.join(groups, ["hash", "text_sha256"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Deduplicate by text, keeping exactly one unmodified row with the smallest id (nulls last)."""
    hashed = _normalize_contents(documents).select(
        "row_key", content_hash(F.col("content")).alias("hash")
    )
    candidates = stage(
        _find_duplicate_candidates(stage(hashed, "content-hashes")), "suspects"
    )
    content = normalize_whitespace("text")
    deduplicated = (
        apply_bloom_filter(documents, row_key(), candidates)
        .groupBy(content_hash(content), content)
        .agg(F.min_by(F.struct("*"), document_sort_key()).alias("row"))
        .select("row.*")
    )
    return apply_bloom_filter(documents, row_key(), candidates, passing=False).union(
        deduplicated
    )


def _normalize_contents(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id",
        row_key().alias("row_key"),
        normalize_whitespace("text").alias("content"),
    )


def _find_duplicate_candidates(hashed: DataFrame) -> DataFrame:
    duplicate_hashes = hashed.groupBy("hash").count().filter(F.col("count") > 1)
    return hashed.join(
        prepare_for_skew_join(duplicate_hashes), "hash", "left_semi"
    ).select("row_key")
