"""Tests comparing sliced and iterative operators with brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorloom.operators import series
from sensorloom.operators.changelog import diff_snapshots
from sensorloom.operators.frames import with_rolling_statistics
from sensorloom.operators.hierarchy import find_roots, roll_up
from sensorloom.operators.interval import range_join
from sensorloom.operators.keyed import last_per_key
from sensorloom.operators.multiset import repeat_rows
from sensorloom.operators.robust import histogram, lower_median, sigma_clip
from sensorloom.operators.runs import match_sequence
from sensorloom.operators.series import Series
from sensorloom.operators.smoothing import with_exponential_smoothing
from sensorloom.session import create_isolated_session
from tests.compare import assert_same_rows, collect_sorted_rows

POINT_SCHEMA = "key STRING, time BIGINT, id BIGINT, value DOUBLE"
ORDER = ["time", "id"]


@pytest.fixture(scope="module")
def points():
    """Return sorted (key, time, id, value) rows with tied times and hot, null and single-row keys."""
    rng = random.Random(3)
    keys = rng.choices(["busy", "busy", "busy", None, None, "quiet"], k=300) + ["lone"]
    rows = [
        (key, rng.randrange(-20, 20), n, rng.random()) for n, key in enumerate(keys)
    ]
    return sorted(rows, key=lambda row: row[1:])


@pytest.fixture(scope="module")
def frame(slicing, points):
    return slicing.createDataFrame(points, POINT_SCHEMA)


def group_by_key(points):
    groups = defaultdict(list)
    for row in points:
        groups[row[0]].append(row)
    return groups.values()


def test_sliced_windows_match_native_windows(slicing, points):
    session = create_isolated_session(slicing, {"spark.sql.shuffle.partitions": "20"})
    df = session.createDataFrame(points, POINT_SCHEMA)

    def build_lag_lead(window):
        return {
            "back": F.lag("id", 11).over(window),
            "ahead": F.lead("id", 11).over(window),
        }

    sparse_col = F.when(F.col("id") % 40 == 0, F.col("value"))
    sliced_series = (
        Series.of(df, ["key"], ORDER, build_lag_lead, reach=11)
        .running(
            sum=series.total(sparse_col),
            last=series.latest(sparse_col),
            first=series.earliest(sparse_col),
        )
        .remaining(peak=series.greatest(sparse_col))
        .overall(whole=series.total(sparse_col))
    )
    native_window = Window.partitionBy("key").orderBy(*ORDER)
    expected_df = df.withColumns(
        {
            **build_lag_lead(native_window),
            "sum": F.sum(sparse_col).over(native_window),
            "last": F.last(sparse_col, True).over(native_window),
            "first": F.first(sparse_col, True).over(native_window),
            "peak": F.max(sparse_col).over(
                native_window.rowsBetween(0, Window.unboundedFollowing)
            ),
            "whole": F.sum(sparse_col).over(Window.partitionBy("key")),
        }
    )
    assert {row.key for row in sliced_series.cuts.collect()} >= {"busy", None}
    assert_same_rows(sliced_series.rows, expected_df)


def test_hot_key_with_identical_timestamps_splits_into_bounded_number_of_slices(spark):
    session = create_isolated_session(spark, {series.SLICE_ROWS_SETTING: "1000"})
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 999) AS key", "0 AS time"
    )
    # Input already partitioned by key (e.g. after a join) must also be redistributed.
    sliced_series = Series.of(skewed_df.repartition("key"), ["key"], ORDER).running(
        n=series.total(F.lit(1))
    )
    slice_sizes_df = sliced_series.sliced.groupBy(*sliced_series.slice_key).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 50_000
    num_partitions = int(session.conf.get("spark.sql.shuffle.partitions"))
    assert (
        slice_sizes_df.where(series.IS_SLICED).count()
        <= series.SLICES_PER_PARTITION * num_partitions
    )
    result_pdf = sliced_series.rows.withColumn(
        "task", F.spark_partition_id()
    ).toPandas()
    assert result_pdf[result_pdf.key == 0].task.nunique() > 1


def test_rolling_statistics(frame, points):
    expected = []
    for rows in group_by_key(points):
        for _, time, row_id, _ in rows:
            window_values = [
                value
                for _, other_time, _, value in rows
                if time - 7 <= other_time <= time
            ]
            expected.append(
                (
                    row_id,
                    len(window_values),
                    pytest.approx(sum(window_values)),
                    max(window_values),
                )
            )
    result_df = with_rolling_statistics(frame, ["key"], "time", ["id"], "value", 7)
    assert collect_sorted_rows(
        result_df, "id", "span_count", "span_sum", "span_max"
    ) == sorted(expected)


@pytest.mark.parametrize("weight", [0.01, 1.0])
def test_smoothing_preserves_state_across_slices_and_batches(slicing, points, weight):
    expected = {}
    for rows in group_by_key(points):
        level = rows[0][3]
        for _, _, row_id, value in rows:
            level = expected[row_id] = weight * value + (1 - weight) * level
    session = create_isolated_session(
        slicing, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    )
    df = session.createDataFrame(points, POINT_SCHEMA)
    result_df = with_exponential_smoothing(df, ["key"], ORDER, "value", weight)
    assert dict(collect_sorted_rows(result_df, "id", "smoothed")) == pytest.approx(
        expected, rel=1e-12
    )


def test_match_sequence_applies_predicates_and_time_bound(frame, points):
    peak_pattern = [
        lambda row, _: row["value"] < 0.5,
        lambda row, previous: row["value"] > previous["value"],
        lambda row, previous: row["value"] < previous["value"],
    ]
    expected = [
        (a[2], c[2])
        for rows in group_by_key(points)
        for a, b, c in zip(rows, rows[1:], rows[2:], strict=False)
        if a[3] < 0.5 and a[3] < b[3] > c[3] and c[1] - a[1] <= 1
    ]
    matches_df = match_sequence(frame, ["key"], ORDER, peak_pattern, within=1)
    assert collect_sorted_rows(matches_df, "first_row.id", "last_row.id") == sorted(
        expected
    )


@pytest.mark.parametrize(
    "spans",
    [
        [],
        [("busy", time, time) for time in range(-20, 20, 3)],
        [
            ("busy", -100, 100),
            ("busy", -3, 2),
            ("busy", -3, 2),
            ("busy", 5, 4),
            ("busy", None, 4),
            ("quiet", -20, 0),
            (None, -20, 20),
            *(("busy", time, time + 1) for time in range(-20, 20)),
        ],
    ],
)
def test_range_join_matches_points_to_containing_intervals(frame, points, spans):
    intervals_df = frame.sparkSession.createDataFrame(
        spans, "key STRING, low BIGINT, high BIGINT"
    )
    expected = [
        (point_id, low, high)
        for key, time, point_id, _ in points
        for interval_key, low, high in spans
        if key == interval_key and None not in (key, low) and low <= time <= high
    ]
    joined_df = range_join(frame, intervals_df, ["key"], "time", "low", "high")
    assert collect_sorted_rows(joined_df, "id", "low", "high") == sorted(expected)


def test_hierarchies_with_long_chains_and_cycles(spark):
    rng = random.Random(5)
    parents = {n: n - 1 for n in range(200)} | {0: None, 70: 106, 150: 150, 151: 152}
    parents |= {n: rng.randrange(260) for n in range(200, 260)}

    def trace_ancestors(node):
        visited = []
        while node is not None and node not in visited:
            visited.append(node)
            node = parents[node]
        return visited, node is None

    paths = {node: trace_ancestors(node) for node in parents}
    edges_df = spark.createDataFrame(list(parents.items()), "node INT, parent INT")
    assert collect_sorted_rows(find_roots(edges_df)) == [
        (node, visited[-1], len(visited) - 1) if has_root else (node, None, None)
        for node, (visited, has_root) in paths.items()
    ]
    subtrees = {
        ancestor: [node for node in parents if ancestor in paths[node][0]]
        for ancestor in parents
    }
    totals_df = roll_up(
        edges_df.selectExpr("*", "1L AS size", "node AS top"), ["size"], ["top"]
    )
    assert collect_sorted_rows(totals_df) == [
        (ancestor, len(nodes), max(nodes)) for ancestor, nodes in subtrees.items()
    ]


@pytest.mark.parametrize("small", [5, 1000])
def test_sigma_clip_single_row_and_iterative_paths(spark, small):
    rng = random.Random(7)
    groups = {
        "endless": [float(n % 7) for n in range(60)] + [10.0**n for n in range(3, 9)],
        "spiky": [rng.gauss(20, 1) for _ in range(80)] + [900.0, -40.0],
        "stuck": [0.1] * 30 + [5.0],
        "pair": [1.0, 2.0],
    }
    expected = []
    for key, values in sorted(groups.items()):
        inliers, passes = values, 0
        for _ in range(3):
            mean, threshold = (
                statistics.mean(inliers),
                3 * statistics.stdev(inliers) + 1e-9,
            )
            next_inliers = [
                value for value in inliers if abs(value - mean) <= threshold
            ]
            inliers, passes = next_inliers, passes + (len(next_inliers) < len(inliers))
        moments = (
            pytest.approx(f(inliers), abs=0, rel=1e-9)
            for f in (statistics.mean, statistics.stdev)
        )
        expected.append(
            (key, passes, len(inliers), len(values) - len(inliers), *moments)
        )
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("lone", 1.0)
    ]
    histogram_df = histogram(
        spark.createDataFrame(rows, "k STRING, v DOUBLE"), "k", "v"
    )
    assert (
        collect_sorted_rows(sigma_clip(histogram_df, 3.0, max_passes=3, small=small))
        == expected
    )


def test_lower_median(frame, points):
    medians = dict(
        collect_sorted_rows(
            lower_median(histogram(frame, "key", "time")), "key", "median"
        )
    )
    assert medians == {
        rows[0][0]: statistics.median_low(row[1] for row in rows)
        for rows in group_by_key(points)
    }


def test_repeat_rows_across_chunks(spark):
    counts_df = spark.createDataFrame(
        [("a", 25), ("b", 10), ("c", 0), (None, 1), ("d", -2)], "k STRING, n LONG"
    )
    assert Counter(
        row.k for row in repeat_rows(counts_df, "n", chunk=10).collect()
    ) == {
        "a": 25,
        "b": 10,
        None: 1,
    }


def test_last_per_key_supports_map_columns(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 2, map('a', 2)), (1, 1, map('a', 1)) AS t(k, n, m)"
    )
    assert [tuple(row) for row in last_per_key(df, ["k"], ["n"]).collect()] == [
        (1, 2, {"a": 2})
    ]


def test_diff_snapshots_emits_only_changed_rows(spark):
    old_df = spark.createDataFrame(
        [("same", 1), ("edit", 1), ("gone", 1), (None, 1)], "k STRING, v INT"
    )
    new_df = spark.createDataFrame(
        [("same", 1), ("edit", None), ("new", 1), (None, 1)], old_df.schema
    )
    changes = collect_sorted_rows(diff_snapshots(old_df, new_df, ["k"]))
    assert changes == [("edit", None, False), ("gone", 1, True), ("new", 1, False)]
