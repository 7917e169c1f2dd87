"""Size-balanced sharding using fixed virtual slots.

Each record is hashed by ID to a virtual slot that never changes. A persisted, versioned slot map
assigns slots to shards so that shards are roughly equal in bytes. Rebalancing after data growth or
a change in shard count updates the map, and only records in reassigned slots move.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.llm.frames import unique_column_name, row_key
from sensorloom.llm.text import null_to_empty
from sensorloom.workspace import Folder

# Limits the data collected to the driver and broadcast, which is one row per slot.
MAX_SLOTS = 1 << 20
RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping: virtual slot ``i`` belongs to shard ``owners[i]``."""

    version: int
    shards: int
    owners: list[int]

    def moved_slots(self, previous_map: SlotMap) -> list[int]:
        return np.flatnonzero(np.not_equal(self.owners, previous_map.owners)).tolist()


class SlotMapStore:
    """Stores each version of a slot map as an immutable, atomically written JSON file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> SlotMap | None:
        names = self._folder.names("slot-map-")
        return SlotMap(**self._folder.read_note(names[-1])) if names else None

    def load(self, version: int) -> SlotMap:
        return SlotMap(**self._folder.read_note(self._name(version)))

    def save(self, slot_map: SlotMap) -> None:
        if self._folder.has(name := self._name(slot_map.version)):
            raise FileExistsError(
                f"{self._folder.path} has a version {slot_map.version} already"
            )
        self._folder.write_note(name, vars(slot_map))

    @staticmethod
    def _name(version: int) -> str:
        return f"slot-map-{version:08}.json"


def record_size() -> Column:
    return F.octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD_BYTES


def virtual_slot(num_slots: int) -> Column:
    """Hash doc_id to a slot so duplicate texts spread out. Fall back to text if doc_id is null."""
    row_hash = F.when(F.isnull("doc_id"), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    return F.pmod(row_hash, F.lit(num_slots)).cast("int")


def shard_documents(
    documents: DataFrame, store: SlotMapStore, num_shards: int, num_slots: int = 8192
) -> DataFrame:
    """Rebalance the slot map and add size, virtual_slot, shard and position columns.

    If the map changes, it is saved as a new version. ``num_slots`` applies only to the first
    version. Each slot is sorted by a single task, so use enough slots to keep each one within a
    few gigabytes.

    ``position`` is a contiguous, zero-based row index within the shard, in a deterministic
    pseudorandom order. Null text counts as zero bytes. Duplicate rows go to the same shard and get
    distinct positions. Empty input produces an empty result and an evenly distributed map.
    """
    previous_map = store.latest()
    num_slots = len(previous_map.owners) if previous_map else num_slots
    if not 0 < num_shards <= num_slots <= MAX_SLOTS:
        raise ValueError(f"need 0 < shards <= slots <= {MAX_SLOTS}")
    slot_sizes, row_counts = _compute_slot_loads(documents, num_slots)
    owners = (
        np.array(previous_map.owners)
        if previous_map
        else np.arange(num_slots) % num_shards
    )
    version = previous_map.version + 1 if previous_map else 1
    slot_map = SlotMap(
        version, num_shards, rebalance_slots(owners, slot_sizes, num_shards)
    )
    if not previous_map or (previous_map.shards, previous_map.owners) != (
        num_shards,
        slot_map.owners,
    ):
        store.save(slot_map)
    return _assign_shard_positions(documents, slot_map, row_counts)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with rows in position order across name-sorted files."""
    sort_cols = ["shard", "position"]
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def rebalance_slots(
    owners: np.ndarray,
    slot_sizes: np.ndarray,
    num_shards: int,
    tolerance: float = 0.002,
) -> list[int]:
    """Greedily balance shard sizes while moving few slots.

    Shard sizes end up differing by at most ``tolerance`` times their mean, if slot sizes allow.
    Slots from removed shards go to the least loaded shard, largest first. The least loaded shard
    then repeatedly takes the slot that best balances it against a larger shard, trying the most
    loaded shard first.
    """
    owners = owners.copy()
    loads = np.bincount(owners, slot_sizes, minlength=num_shards)[:num_shards]
    for slot in sorted(
        np.flatnonzero(owners >= num_shards), key=lambda slot: -slot_sizes[slot]
    ):
        owners[slot] = loads.argmin() if slot_sizes[slot] else slot % num_shards
        loads[owners[slot]] += slot_sizes[slot]
    slots_by_shard: list[list[int]] = [[] for _ in range(num_shards)]
    for slot in np.flatnonzero(slot_sizes):
        slots_by_shard[owners[slot]].append(slot)

    def find_slot_to_move(target: int) -> int | None:
        for source in np.argsort(-loads, kind="stable"):
            imbalance = loads[source] - loads[target]
            if imbalance <= tolerance * loads.mean():
                break
            slot = slots_by_shard[source][
                np.abs(slot_sizes[slots_by_shard[source]] - imbalance / 2).argmin()
            ]
            if slot_sizes[slot] < imbalance:
                return slot
        return None

    while (slot := find_slot_to_move(target := loads.argmin())) is not None:
        slots_by_shard[owners[slot]].remove(slot)
        slots_by_shard[target].append(slot)
        loads[owners[slot]] -= slot_sizes[slot]
        loads[target] += slot_sizes[slot]
        owners[slot] = target
    return owners.tolist()


def _compute_slot_loads(
    documents: DataFrame, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size in bytes and the row count of each slot."""
    loads = (
        documents.groupBy(virtual_slot(num_slots).alias("slot"))
        .agg(F.sum(record_size()).alias("size"), F.count("*").alias("rows"))
        .toArrow()
    )
    slot_sizes, row_counts = np.zeros((2, num_slots), np.int64)
    slot_ids = loads["slot"].to_numpy()
    slot_sizes[slot_ids], row_counts[slot_ids] = (
        loads["size"].to_numpy(),
        loads["rows"].to_numpy(),
    )
    return slot_sizes, row_counts


def _assign_shard_positions(
    documents: DataFrame, slot_map: SlotMap, row_counts: np.ndarray
) -> DataFrame:
    """Number rows within each slot, offset by the row count of the shard's preceding slots."""
    shard_offsets = [0] * slot_map.shards
    assignments = []
    for slot, (shard, count) in enumerate(
        zip(slot_map.owners, row_counts.tolist(), strict=True)
    ):
        assignments.append(
            {"slot": slot, "shard": shard, "start": shard_offsets[shard]}
        )
        shard_offsets[shard] += count
    temp_col = unique_column_name(documents, "place")
    assignment = F.col(temp_col)
    lookup_df = documents.sparkSession.createDataFrame(
        pa.table({temp_col: assignments})
    )
    slot_window = Window.partitionBy(assignment["slot"]).orderBy(row_key(), "doc_id")
    return (
        documents.join(
            F.broadcast(lookup_df), virtual_slot(len(assignments)) == assignment["slot"]
        )
        .withColumns(
            {
                "size": record_size(),
                "virtual_slot": assignment["slot"].cast("int"),
                "shard": assignment["shard"].cast("int"),
                "position": assignment["start"] + F.row_number().over(slot_window) - 1,
            }
        )
        .drop(temp_col)
    )
