"""Tests that windowed jobs scale their task count with backlog size without changing results."""

import pytest

from sensorloom.functions.times import HOUR_MS, MINUTE_MS
from sensorloom.jobs import windows
from sensorloom.session import create_isolated_session
from sensorloom.streaming.job import RunOptions
from sensorloom.workspace import Folder
from tests.awkward_tables import START_MS, at, write_tables
from tests.compare import collect_sorted_rows

MINUTES = (58, 62, 238, 242, 1000)


@pytest.fixture
def in_five_tasks(spark, tmp_path):
    """Run a job on a backlog sized for five tasks, in a session with fewer shuffle partitions."""
    defaults = {"log_partition": 0, "log_time": at(START_MS), "aid": "a", "cid": "c"}
    rows = [
        defaults | {"log_offset": m, "on_ms": m * MINUTE_MS, "raw_value": str(m)}
        for m in MINUTES
    ]
    data_dir = write_tables(tmp_path / "data", {"metrics": rows})
    task_bytes = Folder(spark, data_dir).size("metrics.parquet") // 5 + 1
    session = create_isolated_session(
        spark, {"spark.sensorloom.aggregate.taskBytes": str(task_bytes)}
    )

    def run_job(job):
        result = job(session, data_dir, RunOptions(str(tmp_path / "job")))
        assert len(list(tmp_path.glob("job/checkpoints/main/state/0/[0-9]*"))) == 5
        assert session.conf.get("spark.sql.shuffle.partitions") == "3"
        return result

    return run_job


def test_hopping_window_partitions_scale_with_backlog_size(in_five_tasks):
    result = in_five_tasks(windows.stream_hopping_window)
    window_starts = range(-HOUR_MS, 5 * HOUR_MS, 15 * MINUTE_MS)
    counts = {
        s: sum(s <= m * MINUTE_MS < s + HOUR_MS for m in MINUTES) for s in window_starts
    }
    expected = [(start, count, 1) for start, count in counts.items() if count]
    assert (
        sorted(collect_sorted_rows(result, "start_ms", "readings", "component_count"))
        == expected
    )


def test_session_windows_are_partitioned_and_merged_across_hour_boundaries(
    in_five_tasks,
):
    result = in_five_tasks(windows.stream_session_window)
    assert sorted(
        collect_sorted_rows(result, "start_ms", "end_ms", "readings", "value_max")
    ) == [
        (58 * MINUTE_MS, 67 * MINUTE_MS, 2, 62.0),
        (238 * MINUTE_MS, 247 * MINUTE_MS, 2, 242.0),
    ]


def test_silence_alert_fires_once_when_prior_readings_span_partitions(in_five_tasks):
    result = in_five_tasks(windows.stream_silence_alerts)
    assert collect_sorted_rows(result, "last_seen_ms", "deadline_ms") == [
        (242 * MINUTE_MS, 602 * MINUTE_MS)
    ]
