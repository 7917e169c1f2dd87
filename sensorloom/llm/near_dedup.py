"""Near-duplicate clustering using Order MinHash and banded alignment.

Clusters are exactly the connected components of the match graph defined by `OrderMinHash`. Bucket
sizes are not capped, and candidate pairs are never materialized:

1. Collapse texts with identical shingles into a single node.
2. Group nodes connected by matching sketches into blocks. No match can cross a block boundary.
3. Process each block that fits in one tile in a single task.
4. Split oversized blocks (e.g. all texts sharing a common passage) into candidate groups using a
   prefix filter on their rarest shingles (Chaudhuri et al., ICDE 2006). This loses no matches.
5. Hash-partition groups that are still too large across tiles, replicating the most representative
   text (the anchor) to each tile. Nodes connected to the anchor form one cluster. Only the
   remaining unmatched nodes are then compared against every tile.

The cost is therefore linear in group size for near-identical texts or a common passage. Only the
unmatched nodes of a large group cost more: their count times the group size, spread across tiles.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.batches import Columns, map_texts, with_text_columns
from sensorloom.llm.components import connected_components
from sensorloom.llm.frames import row_key, apply_bloom_filter, stage
from sensorloom.llm.order_minhash import OrderMinHash
from sensorloom.llm.text import null_to_empty
from sensorloom.llm.tiles import LISTED, MEMBER, PROBE, link_tiles
from sensorloom.llm.words import is_new
from sensorloom.operators.rows import prepare_for_skew_join, union_all

TILE_BYTES = 2 << 20
# Minimum size counted per text, which bounds the number of texts in a tile.
_MIN_TEXT_BYTES = 1024


class _DuplicateGraph(NamedTuple):
    """All sketched rows, one node per distinct text (its first row), and node-to-root links."""

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame


def find_near_duplicates(
    documents: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster near duplicates and return doc_id, class_id, class_size and kept per input row.

    ``class_id`` is the minimum doc_id in the cluster, and is null only if all its IDs are null.
    ``kept`` flags the row with that ID and its exact duplicates, with ties broken by text hash.
    Null, empty and blank texts form one cluster. Empty input returns an empty result.
    """
    rows, nodes, links = _build_duplicate_graph(documents, minhash, tile_bytes)
    clustered = stage(
        rows.drop("node")
        .join(nodes.select("fingerprint", "node"), "fingerprint")
        .join(links, "node", "left")
        .select("doc_id", "row_key", F.coalesce("root", "node").alias("root")),
        "classes",
    )
    cluster_stats = clustered.groupBy("root").agg(
        F.min(_order()).alias("first"), F.count("*").alias("size")
    )
    return clustered.join(prepare_for_skew_join(cluster_stats), "root").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        F.col("size").alias("class_size"),
        (_order() == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Keep exactly one unchanged row per cluster: the one `find_near_duplicates` flags as kept."""
    keep_flags = stage(
        _mark_rows_to_keep(_build_duplicate_graph(documents, minhash, tile_bytes)),
        "verdicts",
    )
    keys = keep_flags.select("row_key")
    candidates = apply_bloom_filter(documents, row_key(), keys).select(
        "doc_id", row_key().alias("row_key"), F.struct("*").alias("row")
    )
    deduplicated = (
        union_all([candidates, keep_flags])
        .groupBy("doc_id", "row_key")
        .agg(F.first("row", ignorenulls=True).alias("row"), F.min("kept").alias("kept"))
        .filter("kept IS NOT FALSE")
    )
    return apply_bloom_filter(documents, row_key(), keys, passing=False).union(
        deduplicated.select("row.*")
    )


def _order() -> Column:
    """Return the sort key for rows in a cluster. The row with the smallest key is kept."""
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "row_key")


def _build_duplicate_graph(
    documents: DataFrame, minhash: OrderMinHash, tile_bytes: int
) -> _DuplicateGraph:
    rows = stage(_sketch_documents(documents, minhash), "sketches")
    first_row = F.min_by(F.struct(*rows.drop("fingerprint").columns), _order()).alias(
        "first"
    )
    nodes = stage(
        rows.groupBy("fingerprint").agg(first_row).select("fingerprint", "first.*"),
        "nodes",
    )
    blocks = _group_by_shared_keys(
        nodes.select("node", F.explode("sketches").alias("key"))
    )
    members = stage(
        nodes.drop("fingerprint", "sketches").join(blocks, "node"), "members"
    )
    texts = stage(_attach_texts(members, documents), "texts")
    return _DuplicateGraph(rows, nodes, _links(texts, minhash, tile_bytes))


def _mark_rows_to_keep(graph: _DuplicateGraph) -> DataFrame:
    """Return doc_id, row_key and kept for rows to drop and for kept rows with exact duplicates.

    Rows are only aggregated, so large clusters and heavily duplicated texts cannot skew a join.
    """
    representatives = (
        graph.nodes.join(graph.links, "node", "left")
        .groupBy(F.coalesce("root", "node"))
        .agg(F.min(_order()).alias("first"))
        .select("first.doc_id", "first.row_key", F.lit(True).alias("kept"))
    )
    return (
        graph.rows.select("doc_id", "row_key", F.lit(False).alias("kept"))
        .union(representatives)
        .groupBy("doc_id", "row_key")
        .agg(F.max("kept").alias("kept"), F.count_if(~F.col("kept")).alias("repeats"))
        .filter("NOT kept OR repeats > 1")
        .drop("repeats")
    )


def _sketch_documents(documents: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Columns:
        shingles = minhash.shingles(texts)
        sketches = minhash.sketch(shingles)
        offsets = np.arange(len(texts) + 1) * minhash.sketches
        return {
            "fingerprint": [
                hashlib.sha256(hashes).digest()[:16]
                for hashes in shingles.per_text(shingles.plain)
            ],
            "sketches": pa.ListArray.from_arrays(offsets, sketches.ravel()),
        }

    size = F.greatest(F.octet_length(null_to_empty("text")), F.lit(_MIN_TEXT_BYTES))
    keyed = documents.select(
        "doc_id", row_key().alias("row_key"), size.alias("size"), "text"
    )
    sketched = with_text_columns(
        keyed, sketch_batch, "fingerprint binary, sketches array<long>"
    )
    return sketched.drop("text").withColumn("node", F.monotonically_increasing_id())


def _attach_texts(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Attach each member's text, using an aggregation to avoid join fan-out on duplicate rows."""
    candidates = apply_bloom_filter(documents, row_key(), members.select("row_key"))
    columns = ["node", "group", "size", "text"]
    return (
        union_all(
            [members, candidates.select("doc_id", row_key().alias("row_key"), "text")]
        )
        .groupBy("doc_id", "row_key")
        .agg(*(F.first(name, ignorenulls=True).alias(name) for name in columns))
        .filter("node IS NOT NULL")
        .select(*columns)
    )


def _group_by_shared_keys(keys: DataFrame) -> DataFrame:
    """Return ``node`` and ``group`` for nodes connected directly or transitively by shared keys."""
    key_stats = keys.groupBy("key").agg(
        F.min("node").alias("first"), F.count("*").alias("count")
    )
    shared_keys = stage(key_stats.filter("count > 1").drop("count"), "shared-keys")
    edges = apply_bloom_filter(keys, F.col("key"), shared_keys.select("key")).join(
        shared_keys, "key"
    )
    return connected_components(edges.select("node", "first")).toDF("node", "group")


def _links(texts: DataFrame, minhash: OrderMinHash, tile_bytes: int) -> DataFrame:
    """Map each node to its cluster's root. The root itself may have no row in the result."""
    block_sizes = texts.groupBy("group").agg(F.sum("size").alias("size"))
    oversized_blocks = stage(
        block_sizes.filter(F.col("size") > tile_bytes).select("group"), "crowded"
    )
    texts = texts.withColumn("root", F.col("node"))
    single_tile_texts = _assign_tiles(
        texts.join(oversized_blocks, "group", "left_anti"), MEMBER, F.lit(0)
    )
    if oversized_blocks.isEmpty():
        return stage(link_tiles(single_tile_texts, minhash), "links")

    oversized_block_texts = texts.join(oversized_blocks, "group", "left_semi").drop(
        "group"
    )
    candidate_groups = stage(
        _build_candidate_groups(oversized_block_texts, minhash, tile_bytes), "families"
    )
    candidates = oversized_block_texts.drop("size").join(candidate_groups, "node")
    tile_index = _hash_bucket(F.col("tiles"))
    is_anchor = F.col("node") == F.col("anchor")
    anchors = _assign_tiles(
        candidates.filter(is_anchor), LISTED, _explode_buckets(F.col("tiles"))
    )
    members = _assign_tiles(candidates.filter(~is_anchor), MEMBER, tile_index)
    links = stage(
        link_tiles(union_all([single_tile_texts, anchors, members]), minhash), "links"
    )

    multi_tile_nodes = candidate_groups.filter("tiles > 1").join(links, "node", "left")
    multi_tile_nodes = multi_tile_nodes.withColumn("root", F.coalesce("root", "node"))
    is_unmatched = F.col("root") != F.col("anchor")
    num_rounds = F.ceil(F.sum("size") / tile_bytes).alias("rounds")
    unresolved_groups = stage(
        multi_tile_nodes.filter(is_unmatched).groupBy("group").agg(num_rounds),
        "unsettled",
    )
    if unresolved_groups.isEmpty():
        return links
    candidates = oversized_block_texts.select("node", "text").join(
        multi_tile_nodes.join(unresolved_groups, "group"), "node"
    )
    targets = _assign_tiles(
        candidates, LISTED, tile_index, _explode_buckets(F.col("rounds"))
    )
    probes = _assign_tiles(
        candidates.filter(is_unmatched),
        PROBE,
        _explode_buckets(F.col("tiles")),
        _hash_bucket(F.col("rounds")),
    )
    return connected_components(links.union(link_tiles(targets.union(probes), minhash)))


def _build_candidate_groups(
    texts: DataFrame, minhash: OrderMinHash, tile_bytes: int
) -> DataFrame:
    """Return node, size, group, anchor and tiles for texts that pass the prefix filter.

    Two texts that share ``needed`` shingles still share at least one after each drops its
    ``needed - 1`` most frequent. A text that shares none of its remaining shingles has no match.
    """

    def build_postings(batch: pa.RecordBatch) -> Columns:
        """Build one posting list per shingle, so that frequent shingles shuffle few rows."""
        shingles = minhash.shingles(batch["text"])
        order = np.argsort(shingles.labelled)
        keys = shingles.labelled[order].view(np.int64)
        key_starts = np.flatnonzero(is_new(keys))
        columns = [batch["node"], minhash.needed_matches(shingles.counts)]
        row_indices = np.repeat(np.arange(len(batch)), shingles.counts)[order]
        entries = pa.StructArray.from_arrays(columns, ["node", "needed"]).take(
            row_indices
        )
        offsets = np.append(key_starts, len(keys))
        return {
            "shingle": keys[key_starts],
            "users": pa.ListArray.from_arrays(offsets, entries),
        }

    schema = "shingle long, users array<struct<node long, needed long>>"
    postings = map_texts(texts.select("node", "text"), build_postings, schema)
    shingle_counts = postings.groupBy("shingle").agg(
        F.sum(F.size("users")).alias("count")
    )
    shared_shingles = stage(shingle_counts.filter("count > 1"), "shared-shingles")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    prefix_shingles = stage(
        apply_bloom_filter(
            postings, F.col("shingle"), shared_shingles.select("shingle")
        )
        .join(shared_shingles, "shingle")
        .select("shingle", "count", F.inline("users"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter("rank >= needed")
        .select("node", F.col("shingle").alias("key"), "count"),
        "rarest-shingles",
    )
    anchor_scores = prefix_shingles.groupBy("node").agg(
        F.sum("count").alias("typicality")
    )
    nodes = _group_by_shared_keys(prefix_shingles).join(anchor_scores, "node")
    nodes = stage(nodes.join(texts.select("node", "size"), "node"), "family-members")
    group_stats = nodes.groupBy("group").agg(
        F.max_by("node", F.struct("typicality", "node")).alias("anchor"),
        F.ceil(F.sum("size") / tile_bytes).alias("tiles"),
    )
    return nodes.join(prepare_for_skew_join(group_stats), "group").drop("typicality")


def _assign_tiles(
    texts: DataFrame, role: int, tile_index: Column, round_index: Column | int = 0
) -> DataFrame:
    assigned = texts.withColumn("part", tile_index).withColumn(
        "turn", F.lit(round_index)
    )
    tile_key = F.struct("group", F.col("part").cast("long"), F.col("turn").cast("long"))
    return assigned.select(
        tile_key.alias("tile"), F.lit(role).alias("role"), "root", "text"
    )


def _hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))
