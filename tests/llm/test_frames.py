import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorloom.llm import frames
from sensorloom.llm.components import connected_components
from sensorloom.session import create_isolated_session
from tests.compare import collect_sorted_rows
from tests.llm.corpora import create_dataframe


@pytest.fixture(scope="module")
def scattered(spark):
    """A session with AQE coalescing disabled, so even tiny shuffles use multiple partitions."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    return create_isolated_session(
        spark, settings | {"spark.sql.shuffle.partitions": "5"}
    )


@pytest.mark.parametrize("cells", [1, 1 << 20])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(frames, "_SIEVE_CELLS", cells)
    df = spark.range(3000)
    keys_df = spark.range(0, 3000, 10)
    matched, unmatched = (
        collect_sorted_rows(
            frames.apply_bloom_filter(df, F.col("id"), keys_df, keep_matches)
        )
        for keep_matches in (True, False)
    )
    assert set(collect_sorted_rows(keys_df)) <= set(matched)
    assert sorted(matched + unmatched) == collect_sorted_rows(df)
    assert len(matched) == (3000 if cells == 1 else 300)


def test_global_rank_is_consecutive_across_partitions(scattered):
    ranked_df = frames.with_global_rank(scattered.range(100), [F.desc("id")], "rank")
    assert collect_sorted_rows(ranked_df) == [
        (value, 99 - value) for value in range(100)
    ]


@pytest.mark.parametrize("at_once", [100, 10_000])
def test_connected_components_on_long_path_and_star_graphs(scattered, at_once):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 999)),
        (400, 400),
    ]
    edges_df = create_dataframe(
        scattered, {"a": pa.int64(), "b": pa.int64()}, sorted(edges) * 2
    )
    components_df = connected_components(edges_df, at_once)
    assert collect_sorted_rows(components_df) == [(n, 0) for n in range(300)] + [
        (n, 500) for n in range(500, 1000)
    ]
