"""Tests that incremental input, restarts and crashes between runs do not change job results."""

import random
from pathlib import Path

import pytest

from sensorloom.catalog import discover_runnables
from sensorloom.functions.times import DAY_MS
from sensorloom.streaming.job import RunOptions
from tests.awkward_tables import START_MS, at, awkward_tables, write_tables
from tests.compare import assert_equals_sql, get_reference_sql

RUNNABLES = discover_runnables()

# One cutoff falls 1 ms after the timestamp repeated by the stuck clock in the test data.
CUTOFFS_MS = (START_MS + DAY_MS + 1, START_MS + 4 * DAY_MS + 3000)


def anyhow(position: int, row: dict) -> int:
    return position % 3


def by_event_time(position: int, row: dict) -> int:
    return sum(cutoff <= (row["on_ms"] or 0) for cutoff in CUTOFFS_MS)


def by_log_time(position: int, row: dict) -> int:
    return sum(
        at(cutoff) <= (row.get("log_time") or row["changed_at"])
        for cutoff in CUTOFFS_MS
    )


def by_offset(position: int, row: dict) -> int:
    return sum(2**32 + cutoff <= row.get("log_offset", 0) for cutoff in (60, 120))


# How to split each job's input into batches without producing late rows.
DELIVERY_ORDER_BY_JOB = {
    "metrics_copy_job": anyhow,
    "latest_reading_job": anyhow,
    "entity_state_job": anyhow,
    "statement_set_fanout": anyhow,
    "open_alerts_job": anyhow,
    "channel_feed_job": anyhow,
    "split_to_feed_job": anyhow,
    "metrics_aggregator_job": anyhow,
    "rule_alert_job": anyhow,
    "stream_upsert_aggregate": anyhow,
    "stream_upsert_join": anyhow,
    "stream_top_components": anyhow,
    "upsert_filter_sink": by_offset,
    "upsert_merge_job": by_log_time,
    "stream_first_arrival_dedup": by_log_time,
    "stream_idle_state_expiry": by_log_time,
    "stream_hopping_window": by_event_time,
    "stream_silence_alerts": by_event_time,
    "stream_alarm_interval_join": by_event_time,
    "stream_alarm_outer_join": by_event_time,
    "stream_running_window": by_event_time,
    "stream_stoppage_pattern": by_event_time,
    "stream_entity_asof": by_event_time,
    "stream_calibrated_readings": by_event_time,
    "stream_trailing_statistics": by_event_time,
    "stream_tumbling_window": by_event_time,
    "stream_session_window": by_event_time,
    "entity_link_check_job": anyhow,
    "feed_grant_revocation": by_log_time,
    "declared_state_retention": by_log_time,
    "declared_window_distinct": by_log_time,
    "declared_temporal_join": by_event_time,
    "declared_first_row_dedup": by_event_time,
    "declared_running_aggregates": by_event_time,
    "sensor_dropout_job": by_event_time,
}
ORDER_DEPENDENT_JOBS = [
    *(
        name
        for name, assign_batch in DELIVERY_ORDER_BY_JOB.items()
        if assign_batch is not anyhow
    ),
    *("stream_cumulating_window", "stream_window_leaders", "hourly_traffic_job"),
]


def simulate_crash_before_commit(job_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the batch was written."""
    for commits_dir in job_dir.glob("**/checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.mark.parametrize("name", DELIVERY_ORDER_BY_JOB)
def test_incremental_runs_with_crash_match_reference_sql(
    name, spark, tmp_path_factory, side_by_side
):
    base_dir = tmp_path_factory.getbasetemp()

    def run_incrementally(name):
        data_dir = base_dir / f"{name}-data"
        job_dir = base_dir / f"{name}-job"
        tables = awkward_tables()
        topics = {
            t: rows
            for t, rows in tables.items()
            if {"log_offset", "change_id"} & {*rows[0]}
        }
        write_tables(
            data_dir, {table: tables[table] for table in tables.keys() - topics.keys()}
        )
        for batch_index in range(3):
            batch = {
                table: [
                    row
                    for n, row in enumerate(rows)
                    if DELIVERY_ORDER_BY_JOB[name](n, {"on_ms": 0} | row) == batch_index
                ]
                for table, rows in topics.items()
            }
            write_tables(data_dir, batch, f"piece-{batch_index}")
            result_df = RUNNABLES[name](
                spark, str(data_dir), RunOptions(str(job_dir), final=batch_index == 2)
            )
            if batch_index == 1:
                simulate_crash_before_commit(job_dir)
        return result_df.toArrow(), data_dir

    result, data_dir = side_by_side(run_incrementally)
    assert_equals_sql(result, get_reference_sql(RUNNABLES[name]), data_dir)


@pytest.fixture(scope="module")
def shuffled_dir(spark, tmp_path_factory):
    """Write each edge-case table with its rows randomly distributed across four files."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    tables = {
        t: random.Random(4).sample(rows, len(rows))
        for t, rows in awkward_tables().items()
    }
    for part in range(4):
        write_tables(
            data_dir,
            {table: rows[part::4] for table, rows in tables.items()},
            f"{part}",
        )
    return str(data_dir)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_out_of_order_backlog_produces_no_late_rows(
    name, spark, shuffled_dir, side_by_side
):
    result = side_by_side(lambda name: RUNNABLES[name](spark, shuffled_dir).toArrow())
    assert_equals_sql(result, get_reference_sql(RUNNABLES[name]), shuffled_dir)
