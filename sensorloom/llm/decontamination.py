"""Benchmark decontamination of training text using a generalised suffix automaton.

Each corpus partition is streamed through the automaton without a shuffle. A benchmark that is too
large for one automaton is sharded, at the cost of one corpus scan per shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.automaton import SuffixAutomaton
from sensorloom.llm.batches import Columns, remove_spans, with_text_columns
from sensorloom.llm.frames import (
    join_document_results,
    unique_column_name,
    row_key,
    stage,
)
from sensorloom.llm.words import (
    ALPHANUMERIC,
    SPAN_REMOVAL_SCHEMA,
    TokenizedTexts,
    rolling_hashes,
)
from sensorloom.operators.rows import union_all

_FILTER_BITS = 22


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and the benchmark size limit per automaton.

    A word sequence found in a benchmark item is removed if it has at least ``min_words`` words or
    covers at least the fraction ``min_coverage`` of that item. An automaton uses about 200 times
    the size of its items in memory, in every Python worker.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    automaton_bytes: int = 2 << 20

    def __post_init__(self):
        if (
            self.min_words < 1
            or not 0 < self.min_coverage <= 1
            or self.automaton_bytes < 1
        ):
            raise ValueError(
                "need min_words >= 1, 0 < min_coverage <= 1 and automaton_bytes >= 1"
            )


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Remove spans of ``text`` that match benchmark ``items`` (item_id, text).

    Words are runs of ASCII letters, ASCII digits and characters from other scripts. Only A-Z is
    lowercased. Adds n_words (before removal), n_removed, removed_spans (end-exclusive word
    offsets), longest_match (in words; 0 if nothing is removed) and item_ids (distinct, sorted
    strings).

    Null and empty texts are unchanged. Items without words never match. Matches of an item with a
    null id are removed but not listed in item_ids, and duplicate ids are listed once. Rows are
    processed independently, so duplicates get identical results. Either input may be empty.
    """
    schema = f"{SPAN_REMOVAL_SCHEMA}, longest_match long, item_ids array<string>"
    shards = _parts(items, config.automaton_bytes)
    if len(shards) == 1:
        return with_text_columns(
            documents, _BenchmarkMatcher(shards[0].toArrow(), config), schema
        )

    keyed = documents.select("doc_id", row_key().alias("row_key"), "text")
    scans = (
        with_text_columns(keyed, _BenchmarkMatcher(shard.toArrow(), config), schema)
        for shard in shards
    )
    matches = (
        union_all(
            stage(scan.filter("n_removed > 0").drop("text"), "hits") for scan in scans
        )
        .groupBy("doc_id", "row_key")
        .agg(
            F.flatten(F.collect_set("removed_spans")).alias("spans"),
            F.max("longest_match").alias("longest_match"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    match_col = unique_column_name(documents, "hits")
    match_struct = F.col(match_col)
    joined = join_document_results(
        documents, stage(matches, "all-hits"), match_col, "left"
    )
    return (
        remove_spans(joined, match_struct["spans"], ALPHANUMERIC)
        .withColumn(
            "longest_match", F.coalesce(match_struct["longest_match"], F.lit(0))
        )
        .withColumn("item_ids", F.coalesce(match_struct["item_ids"], F.array()))
        .drop(match_col)
    )


def _parts(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition items into shards whose measured size is at most ``max_bytes`` plus one item."""
    items = (
        items.filter("text != ''")
        .select(F.col("item_id").cast("string"), "text")
        .distinct()
    )
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    num_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        largest_shard_bytes = shard_sizes.agg(F.max("size")).first()[0] or 0
        if largest_shard_bytes <= max_bytes:
            return [items.filter(shard_id == i) for i in range(num_shards)]
        num_shards = num_shards * largest_shard_bytes // max_bytes + 1


class _BenchmarkMatcher:
    """Removes spans that match benchmark items from batches of texts."""

    def __init__(self, items: pa.Table, config: DecontaminationConfig):
        tokens = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC)
        hashes = tokens.hashes()
        coverage_lengths = np.ceil(
            np.round(tokens.counts * config.min_coverage, 9)
        ).astype(np.int64)
        min_lengths = coverage_lengths.clip(1, config.min_words)
        self._ids = items["item_id"].to_pylist()
        self._automaton = SuffixAutomaton(
            [hashes[start:end].tolist() for start, end in pairwise(tokens.bounds)],
            min_lengths.tolist(),
        )
        # Prefilter hash tables: the bigrams found in any item and, per word, the smallest minimum
        # match length of the items containing it (0 if none). Collisions only cause extra scanning.
        self._has_pair = np.zeros(1 << _FILTER_BITS, bool)
        self._has_pair[
            _get_filter_indices(rolling_hashes(hashes, 2)[tokens.window_starts(2)])
        ] = True
        self._least_limit = np.zeros(1 << _FILTER_BITS, np.uint8)
        self._least_limit[_get_filter_indices(hashes)] = 255
        token_min_lengths = min_lengths.clip(max=255).astype(np.uint8)[tokens.owners()]
        np.minimum.at(self._least_limit, _get_filter_indices(hashes), token_min_lengths)

    def __call__(self, texts: pa.Array) -> Columns:
        tokens = TokenizedTexts(texts, ALPHANUMERIC)
        hashes = tokens.hashes()
        spans: list[tuple[int, int]] = []
        longest_matches = [0] * len(texts)
        matched_items: list[set[int]] = [set() for _ in longest_matches]
        for row, run_start, run_end in self._runs_to_scan(tokens, hashes).tolist():
            for start, end, match_length, item_indices in self._automaton.scan(
                hashes[run_start:run_end].tolist()
            ):
                spans.append((run_start + start, run_start + end))
                longest_matches[row] = max(longest_matches[row], match_length)
                matched_items[row] |= item_indices
        item_ids = [
            sorted({self._ids[i] for i in indices} - {None})
            for indices in matched_items
        ]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        return tokens.cut(starts, ends) | {
            "longest_match": longest_matches,
            "item_ids": item_ids,
        }

    def _runs_to_scan(self, tokens: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Return the row index, start and end of each run of words long enough to contain a match.

        A match cannot span a bigram that appears in no item, so most text skips the Python loop.
        """
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[1:-1] = ~self._has_pair[
            _get_filter_indices(rolling_hashes(hashes, 2))
        ]
        is_boundary[tokens.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        min_lengths = self._least_limit[_get_filter_indices(hashes)]
        candidates = np.flatnonzero(min_lengths > 0)
        runs = np.cumsum(is_boundary)[candidates] - 1
        runs = np.unique(
            runs[candidates + min_lengths[candidates] <= boundaries[runs + 1]]
        )
        return np.stack(
            [tokens.owner_of(boundaries[runs]), boundaries[runs], boundaries[runs + 1]],
            1,
        )


def _get_filter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)
