"""Remove repeated passages using a compacted de Bruijn graph.

Each window of consecutive words is an edge of the graph, and the next window is its successor. The
passages to remove are the occurrences of edges that appear more than once.

1. Minimizers, about a tenth of the windows, identify candidate passages ("stretches") in which an
   edge can repeat. Equal windows have equal minimizers, so there are no false negatives.
2. The edges of those passages are counted.
3. Joining each repeated edge to its successor compacts nonbranching paths into unitigs.
4. Each unitig occurrence is read back from its source coordinates and accepted only if exactly the
   same words occur elsewhere, so a hash collision never removes a word.

Counts are partially aggregated before each shuffle, and adaptive query execution can split skewed
joins, so a passage that appears in a third of all documents does not overload any task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.batches import Columns, remove_spans, flatten_spans, map_texts
from sensorloom.llm.frames import (
    join_document_results,
    unique_column_name,
    row_key,
    apply_bloom_filter,
    stage,
)
from sensorloom.llm.text import normalize_whitespace
from sensorloom.llm.words import (
    LOW_32_MASK,
    CASE_SENSITIVE,
    TokenizedTexts,
    is_new,
    concat_ranges,
    mix64,
    rolling_hashes,
    pack_positions,
)
from sensorloom.operators.rows import with_column_computed_once

# An edge's coordinate is packed into one long: passage ID in the high bits, offset in the low bits.
# Longer passages are split, and the last offset is reserved as a separator between passages.
_OFFSET_BITS = 10
_STRETCH_EDGES = (1 << _OFFSET_BITS) - 1


def remove_repeated_spans(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every word covered by a repeated sequence of ``window`` words.

    Words are whitespace-delimited and not normalized. All occurrences of a passage are removed,
    including the first, whether within a document, across documents or in duplicate rows. Adds
    n_words (before removal), n_removed and removed_spans (end-exclusive word positions). Null,
    empty and short texts are unchanged. An empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    stretches = stage(_extract_candidate_passages(documents, window), "stretches")
    edges = _edges(stretches, window)
    unitigs = stage(_build_unitigs(edges), "unitigs")
    spans = stage(
        _verify_repeated_spans(stretches, edges, unitigs, window), "repeated-spans"
    )
    result_col = unique_column_name(documents, "found")
    with_spans = join_document_results(documents, spans, result_col, "left")
    return remove_spans(with_spans, F.col(result_col)["spans"], CASE_SENSITIVE).drop(
        result_col
    )


def _compute_minimizers(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all half-window hashes and the position of the minimum hash in each window."""
    half_size = (window + 1) // 2
    half_hashes = mix64(rolling_hashes(words.hashes(), half_size))
    minima = pack_positions(half_hashes)
    width = 1
    target_width = window - half_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return half_hashes.view(np.int64), (minima & LOW_32_MASK).view(np.int64)


def _find_candidate_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return, per row_key, the runs of windows whose minimizer occurs more than once."""

    def extract_minimizer_runs(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], CASE_SENSITIVE)
        half_hashes, min_positions = _compute_minimizers(words, window)
        starts = words.window_starts(window)
        is_run_start = is_new(min_positions[starts])
        first_windows = starts[is_run_start]
        last_windows = starts[np.roll(is_run_start, -1)]
        doc_indices = words.owner_of(first_windows)
        return {
            "row_key": batch["row_key"].to_numpy()[doc_indices],
            "minimizer": half_hashes[min_positions[first_windows]],
            "start": first_windows - words.bounds[doc_indices],
            "windows": last_windows - first_windows + 1,
        }

    schema = "row_key long, minimizer long, start int, windows int"
    keyed_texts = documents.select(row_key().alias("row_key"), "text")
    minimizer_runs = stage(
        map_texts(keyed_texts, extract_minimizer_runs, schema), "minimizers"
    )
    minimizer_counts = minimizer_runs.groupBy("minimizer").count()
    repeated = stage(
        minimizer_counts.filter("count > 1").select("minimizer"), "repeated-minimizers"
    )
    run = F.struct("start", (F.col("start") + F.col("windows")).alias("end"))
    return (
        apply_bloom_filter(minimizer_runs, F.col("minimizer"), repeated)
        .join(repeated, "minimizer", "left_semi")
        .groupBy("row_key")
        .agg(F.collect_set(run).alias("runs"))
    )


def _extract_candidate_passages(documents: DataFrame, window: int) -> DataFrame:
    """Extract candidate passages as stretch (ID), doc_id, row_key, start (word offset) and text."""

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], CASE_SENSITIVE)
        row_indices, starts, ends = flatten_spans(batch["runs"])
        # Documents whose keys collide get each other's runs, which only adds extra candidates.
        ends = np.minimum(ends, words.counts[row_indices] - window + 1)
        is_valid = starts < ends
        doc_offsets = words.bounds[row_indices]
        starts, ends = words.merged(
            (doc_offsets + starts)[is_valid], (doc_offsets + ends)[is_valid]
        )
        n_chunks = -((starts - ends) // _STRETCH_EDGES)
        starts = np.repeat(starts, n_chunks) + _STRETCH_EDGES * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        ends = np.minimum(np.repeat(ends, n_chunks), starts + _STRETCH_EDGES)
        doc_indices = words.owner_of(starts)
        half_hashes, min_positions = _compute_minimizers(words, window)
        minimizers = half_hashes[min_positions]
        byte_spans = np.stack(
            [words.starts[starts], words.ends[ends + window - 2]], 1
        ).tolist()
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "row_key": batch["row_key"].take(doc_indices),
            "start": starts - words.bounds[doc_indices],
            "likeness": [
                minimizers[start:end].min() for start, end in zip(starts, ends)
            ],
            "text": [words.data[start:end] for start, end in byte_spans],
        }

    candidates = stage(_find_candidate_windows(documents, window), "suspect-windows")
    texts = apply_bloom_filter(documents, row_key(), candidates.select("row_key"))
    with_runs = texts.select("doc_id", row_key().alias("row_key"), "text").join(
        candidates, "row_key"
    )
    id_type = with_runs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, row_key long, start int, likeness long, text binary"
    # Co-locate similar passages so that their edges are partially aggregated before a shuffle.
    return (
        map_texts(with_runs, extract_passages, schema)
        .hint("rebalance", "likeness")
        .sortWithinPartitions("likeness")
        .withColumn("stretch", F.monotonically_increasing_id())
        .drop("likeness")
    )


def _edges(stretches: DataFrame, window: int) -> DataFrame:
    """Return each window's edge hash, coordinate and successor hash (0 at the end of a passage)."""

    def compute_edges(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], CASE_SENSITIVE)
        edges = mix64(rolling_hashes(words.hashes(), window))[
            words.window_starts(window)
        ]
        window_counts = words.counts - window + 1
        successors = np.roll(edges, -1).astype(np.int32) | 1
        successors[np.cumsum(window_counts) - 1] = 0
        return {
            "edge": edges.view(np.int64),
            "coordinate": concat_ranges(
                batch["stretch"].to_numpy() << _OFFSET_BITS, window_counts
            ),
            "successor": successors,
        }

    schema = "edge long, coordinate long, successor int"
    return map_texts(stretches.select("stretch", "text"), compute_edges, schema)


def _build_unitigs(edges: DataFrame) -> DataFrame:
    """Return the first ``edge`` and the ``length`` of each nonbranching path of repeated edges.

    An edge is merged with its successor if it has exactly one and both have the same count. They
    then always occur together, so their minimum coordinates are adjacent. The edges left unmatched
    by the join are the heads and tails of paths, which alternate in source order.
    """
    has_one_successor = (F.min("successor") == F.max("successor")) & (
        F.min("successor") != 0
    )
    edge_counts = edges.groupBy("edge").agg(
        F.count("*").alias("count"),
        F.min("coordinate").alias("at"),
        has_one_successor.alias("goes_on"),
    )
    repeated = stage(edge_counts.filter("count > 1"), "repeated-edges")
    # Join on the node between two edges. A branching edge gets count 0, so it never matches.
    join_keys = ["at", "count"]
    incoming = repeated.select(
        (F.col("at") + 1).alias("at"),
        F.when(F.col("goes_on"), F.col("count")).otherwise(0).alias("count"),
        F.lit(True).alias("arrives"),
    )
    unmatched = incoming.join(
        repeated.select(*join_keys, "edge"), join_keys, "full"
    ).filter("edge IS NULL OR arrives IS NULL")
    stretch_id = F.shiftright("at", _OFFSET_BITS)
    source_order = Window.partitionBy(stretch_id).orderBy("at", F.isnotnull("edge"))
    length = F.lead("at").over(source_order) - F.col("at")
    return unmatched.select("edge", length.cast("int").alias("length")).filter(
        "edge IS NOT NULL"
    )


def _verify_repeated_spans(
    stretches: DataFrame, edges: DataFrame, unitigs: DataFrame, window: int
) -> DataFrame:
    """Return doc_id, row_key and the word spans of unitig repeats confirmed by exact match."""
    offset = F.col("coordinate").bitwiseAND(_STRETCH_EDGES).cast("int")
    occurrence = F.struct(
        offset.alias("offset"), (F.col("length") + window - 1).alias("words")
    )
    occurrences = stage(
        apply_bloom_filter(edges, F.col("edge"), unitigs.select("edge"))
        .join(unitigs, "edge")
        .groupBy(F.shiftrightunsigned("coordinate", _OFFSET_BITS).alias("stretch"))
        .agg(F.collect_list(occurrence).alias("places")),
        "unitig-places",
    )
    words = F.split(normalize_whitespace(F.col("text").cast("string")), " ")
    span_text = F.array_join(
        F.slice("words", F.col("place.offset") + 1, F.col("place.words")), " "
    )
    false_positives = (
        with_column_computed_once(
            stretches.join(occurrences, "stretch"), "words", words
        )
        .withColumn("place", F.explode("places"))
        .groupBy(span_text)
        .agg(
            F.count("*").alias("count"),
            F.min("stretch").alias("stretch"),
            F.min("place.offset").alias("offset"),
        )
        .filter("count = 1")
    )
    start = F.col("start") + F.col("offset")
    span = F.struct(start.alias("start"), (start + F.col("words")).alias("end"))
    return (
        stretches.drop("text")
        .join(occurrences, "stretch")
        .select("stretch", "doc_id", "row_key", "start", F.inline("places"))
        .join(
            stage(false_positives.select("stretch", "offset"), "refuted"),
            ["stretch", "offset"],
            "anti",
        )
        .groupBy("doc_id", "row_key")
        .agg(F.collect_set(span).alias("spans"))
    )
