import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorloom.llm.sharding import (
    SlotMapStore,
    rebalance_slots,
    shard_documents,
    write_shards,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents


def corpus(spark):
    rng = random.Random(3)
    rows = [
        (n, "é" * rng.randint(1, 300) if n % 3 else "one hot text") for n in range(3000)
    ]
    return documents(
        spark, [*rows, *rows[:5], *((None, text) for text in EDGE_CASE_TEXTS)]
    )


def test_shards_are_balanced_with_contiguous_positions(spark, tmp_path):
    sharded_df = shard_documents(
        corpus(spark), SlotMapStore(spark, str(tmp_path / "maps")), 7, 512
    )
    rows_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        assert row.size == len((row.text or "").encode()) + 16
        rows_by_shard[row.shard].append(row)
    shard_sizes = [sum(row.size for row in rows_by_shard[shard]) for shard in range(7)]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    assert sum(map(len, rows_by_shard.values())) == 3005 + len(EDGE_CASE_TEXTS)
    assert_extra_columns_preserved(sharded_df, "size")

    write_shards(sharded_df, str(tmp_path / "out"))
    for shard, rows in rows_by_shard.items():
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        positions = [
            n for file in files for n in pq.read_table(file)["position"].to_pylist()
        ]
        assert positions == list(range(len(rows)))


def test_rebalancing_saves_new_version_and_limits_data_movement(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    columns = ("doc_id", "text", "shard", "position")
    initial_rows = collect_sorted_rows(
        shard_documents(corpus(spark), store, 7, 512), *columns
    )
    assert (
        collect_sorted_rows(
            shard_documents(corpus(spark).repartition(4), store, 7), *columns
        )
        == initial_rows
    )
    assert store.latest().version == 1

    rebalanced_rows = collect_sorted_rows(
        shard_documents(corpus(spark), store, 8), *columns
    )
    assert store.latest().version == 2
    assert 0 < len(store.latest().moved_slots(store.load(1))) < 512 / 6
    assert (
        sum(
            old[2] != new[2]
            for old, new in zip(initial_rows, rebalanced_rows, strict=True)
        )
        < len(initial_rows) / 6
    )
    with pytest.raises(FileExistsError):
        store.save(store.load(1))


def test_oversized_slot_gets_dedicated_shard_when_scaling_down():
    slot_sizes = np.array([1000, *[10] * 99, *[0] * 20])
    slot_to_shard = rebalance_slots(np.arange(120) % 6, slot_sizes, 4)
    assert sorted(np.bincount(slot_to_shard, slot_sizes)) == [330, 330, 330, 1000]


def test_handles_empty_table(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    assert shard_documents(documents(spark, []), store, 4, 8).isEmpty()
    assert store.latest().owners == [0, 1, 2, 3] * 2
