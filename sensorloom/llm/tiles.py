"""Near-duplicate clustering within tiles, which are groups of texts that fit in a task's memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorloom.llm.alignment import has_alignment
from sensorloom.llm.batches import pieces
from sensorloom.llm.order_minhash import OrderMinHash
from sensorloom.llm.words import concat_ranges, prefix_sums

# Roles determine which pairs are compared. MEMBER and PROBE texts are compared with all LISTED and
# MEMBER texts. PROBE-PROBE and LISTED-LISTED pairs are skipped.
LISTED, MEMBER, PROBE = range(3)

_LINKS_PER_BATCH = 10_000


class _SketchedText(NamedTuple):
    tile: dict
    role: int
    root: int
    needed: int
    plain: np.ndarray
    labelled: np.ndarray
    sketches: np.ndarray


def link_tiles(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Merge the clusters of near-duplicate texts within each tile.

    Expects tile (a struct), role, root and text columns. ``root`` identifies a text's current
    cluster, and texts in the same cluster are never compared. Returns a (``node``, ``root``) edge
    for each cluster merged into another: ``node`` is its old root, and ``root`` is the root of the
    merged cluster's first text, ordered by role and root.
    """

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(_iter_sketched_texts(batches, minhash), attrgetter("tile"))
        links = (link for _, tile in tiles for link in _Tile(list(tile)).links())
        for link_batch in batched(links, _LINKS_PER_BATCH):
            yield pa.record_batch(list(np.array(link_batch).T), ["node", "root"])

    partitioned_df = texts.select("tile", "role", "root", "text").repartition("tile")
    return partitioned_df.sortWithinPartitions("tile", "role", "root").mapInArrow(
        link_partition, "node long, root long"
    )


def _iter_sketched_texts(
    batches: Iterable[pa.RecordBatch], minhash: OrderMinHash
) -> Iterator[_SketchedText]:
    for batch in pieces(batches):
        shingles = minhash.shingles(batch["text"])
        yield from map(
            _SketchedText,
            *(batch[name].to_pylist() for name in ("tile", "role", "root")),
            minhash.needed_matches(shingles.counts).tolist(),
            shingles.per_text(shingles.plain),
            shingles.per_text(shingles.labelled),
            minhash.sketch(shingles),
        )


class _Tile:
    def __init__(self, texts: list[_SketchedText]):
        self._texts = texts
        self._sketches = np.stack([text.sketches for text in texts])
        self._counts = np.array([len(text.plain) for text in texts])
        self._needed = np.array([text.needed for text in texts])
        self._bounds = prefix_sums(self._counts)
        self._numbers: np.ndarray | None = None

    def links(self) -> set[tuple[int, int]]:
        roots = np.array([text.root for text in self._texts])
        _, first_indices, inverse = np.unique(
            roots, return_index=True, return_inverse=True
        )
        clusters = first_indices[inverse]
        num_non_probes = sum(text.role != PROBE for text in self._texts)
        for index, text in enumerate(self._texts):
            if text.role != LISTED:
                self._link(index, min(index, num_non_probes), clusters)
        pairs = zip(roots.tolist(), roots[clusters].tolist(), strict=True)
        return {(node, root) for node, root in pairs if node != root}

    def _link(self, index: int, limit: int, clusters: np.ndarray) -> None:
        """Align a text with candidates in other clusters, most similar first, and merge matches."""
        text = self._texts[index]
        sketch_matches = np.count_nonzero(
            self._sketches[:limit] == text.sketches, axis=1
        )
        min_matches = np.maximum(self._needed[:limit], text.needed)
        is_long_enough = (
            np.minimum(self._counts[:limit], len(text.plain)) >= min_matches
        )
        candidates = np.flatnonzero(
            (sketch_matches > 0)
            & is_long_enough
            & (clusters[:limit] != clusters[index])
        )
        pruned = False
        while len(candidates):
            candidate = candidates[sketch_matches[candidates].argmax()]
            candidates = candidates[candidates != candidate]
            if has_alignment(
                text.plain, self._texts[candidate].plain, min_matches[candidate]
            ):
                target, source = sorted(clusters[[index, candidate]])
                clusters[clusters == source] = target
                candidates = candidates[clusters[candidates] != target]
            elif len(candidates) and not pruned:
                candidates = candidates[
                    self._overlaps(index, candidates) >= min_matches[candidates]
                ]
                pruned = True

    def _overlaps(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles shared with each candidate, an upper bound on alignment matches."""
        if self._numbers is None:
            labelled_shingles = np.concatenate([text.labelled for text in self._texts])
            self._numbers = np.unique(labelled_shingles, return_inverse=True)[1]
        in_text = np.zeros(len(self._numbers), np.uint8)
        in_text[self._numbers[self._bounds[index] : self._bounds[index + 1]]] = 1
        counts = self._counts[candidates]
        is_shared = in_text[
            self._numbers[concat_ranges(self._bounds[candidates], counts)]
        ]
        return np.add.reduceat(is_shared, prefix_sums(counts)[:-1], dtype=np.int64)
