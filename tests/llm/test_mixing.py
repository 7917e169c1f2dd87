import random
from collections import Counter

import pyarrow as pa
import pytest

from sensorloom.llm.mixing import (
    MixtureConfig,
    round_robin_weights,
    mix_sources,
    named_weights,
    plan_mix,
    water_fill,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_dataframe,
    add_conflicting_columns,
    words_of,
)

CYCLING_MIXTURE = MixtureConfig(round_robin_weights([5, 2, 1]))


def create_source_dataframe(spark, rows):
    schema = {"doc_id": pa.int64(), "source": pa.string(), "text": pa.string()}
    return add_conflicting_columns(create_dataframe(spark, schema, rows))


@pytest.mark.parametrize(
    ("sources", "budget", "targets"),
    [
        # Redistributing the first source's excess pushes the second source over its cap too.
        ([(10, 1.0), (120, 1.0), (870, 1.0)], 1.0, [30, 360, 610]),
        ([(10, 1.0), (90, 3.0)], 5.0, [30, 270]),
        (
            [(0, 9.0), (10, 0.0), (20, None), (30, -1.0), (40, 1.0)],
            1.0,
            [0, 0, 0, 0, 100],
        ),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(
    spark, sources, budget, targets
):
    sources_df = create_dataframe(
        spark, {"source_size": pa.int64(), "weight": pa.float64()}, sources
    )
    allocations = collect_sorted_rows(
        water_fill(sources_df, budget, 3), "source_size", "target"
    )
    assert [target for _, target in allocations] == pytest.approx(targets)


def test_each_source_meets_target_within_half_a_document(spark):
    rng = random.Random(2)
    doc_counts = {"Z": 3, "a": 400, "é": 40, None: 60}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, source, "w " * rng.randint(1, 40)) for n, source in enumerate(sources)]
    rows += [(None, "a", text) for text in EDGE_CASE_TEXTS]
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(words_of(text))
    words_per_weight = (sizes.total() - 3 * sizes["Z"] - 3 * sizes[None]) / 3
    targets = {
        "Z": 3 * sizes["Z"],
        "a": 2 * words_per_weight,
        "é": words_per_weight,
        None: 3 * sizes[None],
    }

    plan_df = plan_mix(create_source_dataframe(spark, rows), CYCLING_MIXTURE)
    for row in plan_df.collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )
    assert collect_sorted_rows(
        plan_mix(
            create_source_dataframe(spark, rows[::-1]).repartition(5), CYCLING_MIXTURE
        )
    ) == collect_sorted_rows(plan_df)


def test_upsamples_rows_and_assigns_epochs(spark):
    long_text = "w " * 100_000
    rows = [
        (1, "small", "a b"),
        (1, "small", "a b"),
        (2, "small", None),
        (3, None, long_text),
    ]
    rows += [(4, "unwanted", "c"), (5, "wordless", "")]
    config = MixtureConfig(
        named_weights({"small": 1, None: 1, "wordless": 1}), budget=9, max_epochs=2
    )
    mixed_df = mix_sources(create_source_dataframe(spark, rows), config)
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch") == sorted(
        (n, e) for n in (1, 1, 2, 3) for e in (0, 1)
    )
    assert_extra_columns_preserved(mixed_df)


def test_handles_empty_input(spark):
    assert plan_mix(create_source_dataframe(spark, []), CYCLING_MIXTURE).isEmpty()
