"""Tests for streaming running aggregates, checked against a plain Python implementation."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from sensorloom.operators.aggregates import Aggregate, Aggregates
from sensorloom.streaming.event_time import TimeAttribute
from sensorloom.streaming.job import Job, RunOptions
from sensorloom.streaming.running import RunningAggregates

FRAMES = [
    Aggregate("so_far", "sum", "value"),
    Aggregate("recent", "count", "*", range_ms=5),
    Aggregate("last_three", "sum", "value", rows=3),
]


def readings(start_ms, hot_key_rows):
    randrange = random.Random(start_ms).randrange
    keys = ["busy"] * hot_key_rows + ["quiet", None]
    return [
        (key, start_ms + randrange(10), start_ms * 100 + n, randrange(50))
        for n, key in enumerate(keys)
    ]


def expected(rows):
    for row in rows:
        key, event_time = row[:2]
        history = sorted(
            other[1:] for other in rows if other[0] == key and other[1] <= event_time
        )
        recent_count = sum(ts >= event_time - 5 for ts, _, _ in history)
        recent_max = max(value for ts, _, value in history if ts >= event_time - 6)
        last_three = [other[2] for other in history if other <= row[1:]][-3:]
        yield *row, sum(other[2] for other in history), recent_count, sum(
            last_three
        ), recent_max


def run_with_new_rows(
    spark, base_dir, rows, aggregates, delay_ms=0, on_end=lambda job: None
):
    """Run or resume a job with new input rows, and return its output rows and executed plans."""
    (base_dir / "in").mkdir(exist_ok=True)
    table = pa.table(
        [*map(list, zip(*rows, strict=True))], names=["key", "at", "id", "value"]
    )
    pq.write_table(table, base_dir / "in" / f"{rows[0][2]}.parquet")
    schema = "key STRING, at BIGINT, id BIGINT, value BIGINT"
    stream_df = spark.readStream.schema(schema).parquet(str(base_dir / "in"))
    output_rows, plans = [], []

    def collect_batch(batch_df, _):
        plans.append(batch_df._jdf.queryExecution().executedPlan().toString())
        output_rows.extend(map(tuple, batch_df.collect()))

    job = Job(spark, "running", RunOptions(str(base_dir / "job")))
    time_attribute = TimeAttribute("at", delay_ms)
    RunningAggregates(
        stream_df, ["key"], Aggregates(aggregates), time_attribute, ["id"]
    ).start(job, collect_batch)
    job.wait()
    on_end(job)
    return output_rows, plans


def test_window_frames_share_one_shuffle_for_unskewed_keys(spark, tmp_path):
    rows = [*readings(0, 30), ("quiet", -(2**63), -1, 7)]
    output_rows, (plan,) = run_with_new_rows(spark, tmp_path, rows, FRAMES)
    assert sorted(output_rows, key=repr) == sorted(
        (row[:-1] for row in expected(rows)), key=repr
    )
    assert plan.count("Exchange") == 1


def test_window_state_survives_restart_for_skewed_and_unskewed_keys(slicing, tmp_path):
    aggregates = [*FRAMES, Aggregate("peak", "max", "value", range_ms=6)]
    first_batch = readings(0, 30)
    second_batch = readings(10, 30)
    first_output, _ = run_with_new_rows(slicing, tmp_path, first_batch, aggregates)
    second_output, _ = run_with_new_rows(slicing, tmp_path, second_batch, aggregates)
    assert sorted(first_output + second_output, key=repr) == sorted(
        expected(first_batch + second_batch), key=repr
    )


def test_window_frames_share_batch_scans(spark, tmp_path):
    scan_counts = []

    def record_scan_count(job):
        scan_counts.append(job.queries[0].recentProgress[0].numInputRows / 10)

    for start_ms in (0, 10):
        rows = [("key", ts, ts, 1) for ts in range(start_ms, start_ms + 10)]
        run_with_new_rows(spark, tmp_path, rows, FRAMES, on_end=record_scan_count)
    assert scan_counts == [5, 6]


def test_window_frames_handle_nulls_and_duplicates_with_buffered_rows(
    slicing, tmp_path
):
    # The null key is skewed. The watermark is 20 after the first batch and 21 after the second.
    first_batch = [(None, 16, n, 1) for n in range(12)]
    first_batch += [
        ("", 1, 20, 5),
        ("", 15, 21, 9),
        ("", 16, 22, None),
        ("", 16, 22, None),
    ]
    first_batch += [("", 21, 23, 2), ("waits", 23, 24, 1)]
    second_batch = [(None, 21, 30, None), ("", 20, 31, 100), ("waits", 24, 32, 1)]
    first_output, _ = run_with_new_rows(
        slicing, tmp_path, first_batch, FRAMES, delay_ms=3
    )
    second_output, _ = run_with_new_rows(
        slicing, tmp_path, second_batch, FRAMES, delay_ms=3
    )
    assert len(first_output) == 16
    assert sorted(second_output, key=repr) == [
        ("", 21, 23, 2, 16, 3, 2),
        (None, 21, 30, None, 12, 13, 2),
    ]
