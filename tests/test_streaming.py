"""Tests for behaviour not visible in final tables: late data, state expiry, timing and reloads."""

import json
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorloom.functions.times import MAX_EPOCH_MS
from sensorloom.jobs import alarms, declared, lifecycle, settings, tracking, windows
from sensorloom.jobs.rules import RuleEngine
from sensorloom.operators.interval import IntervalJoin
from sensorloom.session import create_isolated_session
from sensorloom.sources import platform
from sensorloom.sources.stored import AppendTable, KeyedTable
from sensorloom.streaming.expiry import (
    MIN_RETENTION_SETTING,
    Retention,
    count_with_expiry,
)
from sensorloom.streaming.job import Job, RunOptions
from sensorloom.streaming.joins import inner_join
from tests.awkward_tables import START_MS, at, write_tables
from tests.compare import assert_equals_sql, collect_sorted_rows


class Topic:
    """A metrics table that tests append readings to, with run options for the job consuming it."""

    def __init__(self, folder):
        self.data = str(folder / "data")
        self.run = RunOptions(str(folder / "job"))
        self._offset = 0

    def add(self, *readings):
        defaults = {
            "log_partition": 0,
            "log_time": at(START_MS),
            "aid": "a",
            "cid": "c",
            "raw_value": "1",
        }
        rows = [
            defaults | row | {"log_offset": n}
            for n, row in enumerate(readings, self._offset)
        ]
        self._offset += len(rows)
        write_tables(self.data, {"metrics": rows}, f"until-{self._offset}")


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(tmp_path)


def wait_until(condition):
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_late_readings_are_dropped_and_counted_per_row(spark, topic):
    def run_batch(*seconds):
        topic.add(*({"on_ms": second * 1000} for second in seconds))
        metrics_df = platform.stream(spark, topic.data, "metrics")
        closed_windows_df, dropped_count = windows.count_on_time_readings(
            Job(spark, "late", topic.run), metrics_df, 10_000
        )
        return (
            collect_sorted_rows(closed_windows_df, "start_ms", "readings"),
            dropped_count,
        )

    assert run_batch(-1, 1, 4, 15) == ([(-10_000, 1), (0, 2)], 0)
    assert run_batch(2, 2, 9, 10, 41) == ([(-10_000, 1), (0, 2), (10_000, 2)], 3)
    assert run_batch(MAX_EPOCH_MS // 1000) == (
        [(-10_000, 1), (0, 2), (10_000, 2), (40_000, 1)],
        0,
    )


def test_ordered_job_reorders_within_watermark_delay_and_quarantines_late_rows(
    spark, topic
):
    def run_batch(*event_times):
        topic.add(*({"on_ms": on_ms} for on_ms in event_times))
        numbered_df = tracking.stream_running_window(spark, topic.data, topic.run)
        return collect_sorted_rows(numbered_df, "reading_no", "log_offset")

    assert run_batch(1000, 10_000) == [(1, 0)]
    assert run_batch(7000, 5000, 20_000) == [(1, 0), (2, 2), (3, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{topic.run.folder}/late"), "on_ms"
    ) == [(5000,)]


@pytest.mark.parametrize("lost_before", ["summaries", "held"])
def test_ordered_job_recovers_from_crash_between_table_writes(
    spark, topic, monkeypatch, lost_before
):
    original_write = AppendTable._write

    def failing_write(table, *args):
        if table.path.endswith(lost_before):
            raise OSError("lost on purpose")
        return original_write(table, *args)

    topic.add({"on_ms": 0}, {"on_ms": 1}, {"on_ms": 10_000})
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost on purpose"
    ):
        patch.setattr(AppendTable, "_write", failing_write)
        tracking.stream_running_window(spark, topic.data, topic.run)
    final_options = RunOptions(topic.run.folder, final=True)
    numbered_df = tracking.stream_running_window(spark, topic.data, final_options)
    assert collect_sorted_rows(numbered_df, "reading_no", "log_offset") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_trailing_window_spans_multiple_batches(spark, topic):
    for second, value in [(0, 9), (4, 1), (10, 2), (11, 3), (30, 4), (31, 5)]:
        topic.add({"on_ms": second * 1000, "raw_value": str(value)})
        stats_df = tracking.stream_trailing_statistics(
            spark, topic.data, topic.run, 10_000, 1
        )
    assert collect_sorted_rows(
        stats_df, "on_ms", "span_count", "span_avg", "span_max"
    ) == [
        (0, 1, 9, 9),
        (4000, 2, 5, 9),
        (10_000, 3, 4, 9),
        (11_000, 3, 2, 3),
        (30_000, 1, 4, 4),
    ]


def test_interval_join_matches_across_batches(spark, topic):
    def run_batch(measurement_times, alarm_times):
        topic.add(
            *({"data_type": "Number", "on_ms": ms} for ms in measurement_times),
            *(
                {"data_type": "Boolean", "raw_value": "true", "on_ms": ms}
                for ms in alarm_times
            ),
        )
        joined_df = alarms.stream_alarm_interval_join(spark, topic.data, topic.run)
        return [lead_ms for (lead_ms,) in collect_sorted_rows(joined_df, "lead_ms")]

    assert run_batch([0, 876_000, 1_000_000], [1, 1_000_000]) == [0, 1]
    assert run_batch([1_005_000, 1_005_001], [996_000]) == [-5000, -4000, 0, 1, 120_000]


def test_interval_join_watermarks_both_inputs_and_evicts_state(spark, topic):
    state_metrics_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    session = create_isolated_session(spark, state_metrics_conf)
    topic.add(*({"on_ms": 0} for _ in range(40)), {"on_ms": 1_000_000})
    readings_df = platform.stream(session, topic.data, "metrics").select(
        "aid", "log_offset", "on_ms"
    )
    join_spec = IntervalJoin(["aid"], "on_ms", "other_ms", 0, 0, spread=8)
    job = Job(session, "pairs", topic.run)
    joined_df = inner_join(
        readings_df, readings_df.toDF("aid", "other", "other_ms"), join_spec
    )
    partition_ids_df = job.append(
        joined_df.select(F.spark_partition_id().alias("task")), "pairs"
    ).read()

    assert partition_ids_df.count() == 40 * 40 + 1
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                partition_ids_df.groupBy("task").count()
            )
        )
        < 40 * 30
    )
    plan = job.queries[0]._jsq.explainInternal(False)
    assert (
        plan.count("EventTimeWatermark") == 2 and "StreamingSymmetricHashJoin" in plan
    )
    state_row_counts = [
        batch.stateOperators[0].numRowsTotal for batch in job.queries[0].recentProgress
    ]
    assert state_row_counts == [41 * 9, 9]


def test_interval_join_omits_derivable_columns_from_state(spark, topic):
    topic.add({"on_ms": -1})
    readings_df = platform.stream(spark, topic.data, "metrics").select(
        "aid", "on_ms", "log_offset"
    )
    join_spec = IntervalJoin(["aid"], "on_ms", "other_ms", -5, 5, spread=8)
    job = Job(spark, "pairs", topic.run)
    joined_df = inner_join(
        readings_df, readings_df.toDF("aid", "other_ms", "other"), join_spec
    )
    output_df = job.append(joined_df, "pairs").read()

    def get_state_columns(side):
        state_reader = spark.read.format("statestore").option("joinSide", side)
        return state_reader.load(job.path("checkpoints/main")).select("value.*").columns

    assert collect_sorted_rows(output_df, "aid", "on_ms", "other_ms") == [("a", -1, -1)]
    assert get_state_columns("left") == ["aid", "log_offset", "_left_time"]
    assert "other_ms" not in get_state_columns("right")


def test_interval_join_matches_duplicates_and_skips_null_keys_and_invalid_times(
    spark, topic
):
    keys_and_times = [
        ("a", -1),
        ("a", -1),
        ("", MAX_EPOCH_MS),
        ("a", MAX_EPOCH_MS + 1),
        ("a", None),
        (None, -1),
    ]
    topic.add(
        *(
            {
                "aid": aid,
                "cid": None,
                "on_ms": ms,
                "data_type": data_type,
                "raw_value": value,
            }
            for aid, ms in keys_and_times
            for data_type, value in [
                ("Number", "2"),
                ("Number", None),
                ("Boolean", "true"),
            ]
        )
    )
    joined_df = alarms.stream_alarm_interval_join(spark, topic.data, topic.run)
    assert collect_sorted_rows(
        joined_df, "aid", "alarm_offset", "log_offset", "lead_ms"
    ) == [
        ("", 8, 6, 0),
        *(("a", alarm, measurement, 0) for alarm in (2, 5) for measurement in (0, 3)),
    ]


def add_setting(topic, offset, log_time_ms, **setting):
    record = {
        "log_partition": 0,
        "log_offset": offset,
        "log_time": at(log_time_ms),
        "record_key": '{"aid": "a", "cid": "c"}',
        "payload": json.dumps(setting) if setting else None,
    }
    write_tables(topic.data, {"setting_records": [record]}, f"at-{offset}")


def test_buffered_readings_are_written_once_while_other_input_is_idle(spark, topic):
    add_setting(topic, 0, 0, gain=2)
    for hour in (1, 2, 3):
        topic.add(*({"on_ms": hour * 3_600_000 + n} for n in range(10)))
        assert settings.stream_calibrated_readings(
            spark, topic.data, topic.run
        ).isEmpty()
    buffered_counts_df = (
        spark.read.parquet(f"{topic.run.folder}/held").groupBy("commit_id").count()
    )
    assert [row_count for _, row_count in collect_sorted_rows(buffered_counts_df)] == [
        11,
        10,
        10,
    ]
    add_setting(topic, 1, 7_300_000, gain=3)
    calibrated_df = settings.stream_calibrated_readings(spark, topic.data, topic.run)
    assert collect_sorted_rows(calibrated_df, "calibrated") == [(2,)] * 20


def test_idle_input_timeout_releases_buffered_readings(spark, topic):
    def run_batch(*event_times):
        topic.add(*({"on_ms": on_ms} for on_ms in event_times))
        calibrated_df = settings.stream_calibrated_readings(
            spark, topic.data, topic.run, 0, 60_000
        )
        return collect_sorted_rows(calibrated_df, "log_offset", "calibrated")

    add_setting(topic, 0, 0, gain=2)
    assert run_batch(100_000, 160_000) == [(0, 2)]
    add_setting(topic, 1, 50_000, gain=3)
    assert run_batch(300_000) == [(0, 2), (1, 3)]


def test_declared_temporal_join_applies_delete_across_restart(spark, topic):
    def run_batch(options, *readings):
        topic.add(
            *({"data_type": t, "on_ms": ms, "raw_value": v} for t, ms, v in readings)
        )
        joined_df = declared.declared_temporal_join(spark, topic.data, options)
        return collect_sorted_rows(joined_df, "raw_value", "machine_state", "profile")

    write_tables(topic.data, {"components": [{"cid": "c", "entity_id": "press"}]})
    add_setting(topic, 0, 1000, profile="eco")
    add_setting(topic, 1, 30_000)
    initial_readings = [
        ("Number", 999, "1"),
        ("Number", 1000, "2"),
        ("Number", 29_999, "3"),
    ]
    initial_rows = run_batch(
        topic.run,
        *initial_readings,
        ("String", 1000, "running"),
        ("String", 40_000, "idle"),
    )
    assert initial_rows == [("1", None, None), ("2", "running", "eco")]
    final_options = RunOptions(topic.run.folder, final=True)
    final_rows = run_batch(
        final_options, ("Number", 30_000, "4"), ("Number", 40_000, "5")
    )
    assert final_rows == [
        *initial_rows,
        ("3", "running", "eco"),
        ("4", "running", None),
        ("5", "idle", None),
    ]


def test_declared_first_row_dedup_emits_earliest_event_once(spark, topic):
    def run_batch(*updates):
        defaults = {"log_partition": 0, "log_time": at(0), "entity_id": "e"}
        rows = [
            defaults
            | {"log_offset": ms, "on_ms": ms, "doc": json.dumps({"firmware": firmware})}
            for firmware, ms in updates
        ]
        write_tables(topic.data, {"entity_updates": rows}, f"at-{updates[0][1]}")
        deduplicated_df = declared.declared_first_row_dedup(
            spark, topic.data, topic.run
        )
        return collect_sorted_rows(deduplicated_df, "firmware", "on_ms")

    assert run_batch(("v1", 2000), ("v1", 1000), ("v2", 10_000)) == [("v1", 1000)]
    assert run_batch(("v2", 9000), ("v1", 20_000), ("v3", 30_000)) == [
        ("v1", 1000),
        ("v2", 9000),
    ]


def test_hourly_traffic_handles_pre_epoch_timestamps(spark, topic):
    defaults = {"log_partition": 0, "log_time": at(0)}
    payloads = (json.dumps({"aid": "a", "on": ms}) for ms in (-3_600_001, START_MS))
    records = [
        defaults | {"log_offset": n, "payload": text} for n, text in enumerate(payloads)
    ]
    traffic_df = declared.hourly_traffic_job(
        spark, write_tables(topic.data, {"metric_records": records})
    )
    assert collect_sorted_rows(traffic_df, "hour_start", "readings") == [
        (datetime(1969, 12, 31, 23), 1)
    ]


@pytest.mark.parametrize("sink", ["reading_archive", "reading_counts"])
def test_job_recovers_from_crash_at_either_sink(spark, topic, sink):
    topic.add({}, {}, {"cid": "d"}, {"cid": None})
    recovered_df = lifecycle.lost_job_recovery(spark, topic.data, lost_at=sink)
    assert collect_sorted_rows(recovered_df) == [("c", 2, 2, 2), ("d", 1, 1, 1)]


def test_outer_join_emits_unmatched_alarm_only_after_watermark_passes(spark, topic):
    def run_batch(*flags):
        topic.add(
            *(
                {"data_type": "Boolean", "cid": c, "raw_value": v, "on_ms": t}
                for c, v, t in flags
            )
        )
        return collect_sorted_rows(
            alarms.stream_alarm_outer_join(spark, topic.data, topic.run),
            "cid",
            "wait_ms",
        )

    assert (
        run_batch(("lone", "true", 0), ("x", "true", 200_000), ("y", "false", 200_000))
        == []
    )
    output_rows = run_batch(("x", "false", 400_000), ("z", "true", 400_000))
    assert output_rows == [("lone", None), ("x", 200_000)]


def test_processing_time_is_within_job_run_and_persisted(spark, awkward_dir):
    start_time = datetime.now(UTC) - timedelta(milliseconds=1)
    processed_df = declared.stream_processing_time(spark, awkward_dir)
    end_time = datetime.now(UTC)
    assert all(
        start_time <= ts <= end_time
        for ts in processed_df.toArrow()["proc_time"].to_pylist()
    )
    reference_sql = "SELECT log_partition, log_offset, cid, on_ms FROM metrics"
    assert_equals_sql(processed_df.drop("proc_time"), reference_sql, awkward_dir)


def test_throughput_is_aggregated_by_processing_time_window(spark, topic):
    for readings in ([{}, {}, {"aid": None}], [{"raw_value": "é"}]):
        topic.add(*readings)
        throughput_df = windows.stream_processing_time_window(
            spark, topic.data, topic.run, 100
        )
    output_rows = collect_sorted_rows(
        throughput_df,
        "window_start",
        "aid",
        "readings",
        "value_bytes",
        "readings_per_second",
    )
    assert [row[1:] for row in output_rows] == [
        (None, 1, 1, 10.0),
        ("a", 2, 2, 20.0),
        ("a", 1, 2, 10.0),
    ]


def count(spark, topic, retention, time_column=None):
    job = Job(spark, "counts", topic.run)
    counts_table = count_with_expiry(
        job,
        platform.stream(spark, topic.data, "metrics"),
        "cid",
        retention,
        time_column,
    )
    state_df = KeyedTable(
        spark, job.path("state"), "cid STRING", ["cid"], bucket_by=["cid"]
    ).read()
    return collect_sorted_rows(
        counts_table.read(), "cid", "readings", "expired"
    ), collect_sorted_rows(state_df)


def test_state_never_expires_by_default(spark, topic):
    topic.add({"log_time": at(0)}, {}, {"cid": "old", "log_time": at(0)})
    counts, _ = count(spark, topic, Retention.from_settings(spark), "log_time")
    assert counts == [("c", 2, False), ("old", 1, False)]


def test_wall_clock_expiry_evicts_state_and_retains_sink_rows(spark, topic):
    topic.add({}, {"cid": "idle"})
    count(spark, topic, Retention(600_000, 900_000))
    topic.add({})
    counts, _ = count(spark, topic, Retention(600_000, 900_000))
    assert counts == [("c", 2, False), ("idle", 1, False)]
    topic.add({})
    counts, state = count(spark, topic, Retention(50, 100))
    assert (counts, state) == ([("c", 1, False), ("idle", 1, True)], [("c",)])


def test_wall_clock_expiry_reads_retention_from_session_config(spark, topic):
    def run_batch(session, *readings):
        topic.add(*readings)
        counts_df = tracking.stream_wall_clock_state_expiry(
            session, topic.data, topic.run
        )
        return collect_sorted_rows(counts_df, "cid", "readings", "expired")

    assert run_batch(spark, {}, {}, {"cid": "idle"}) == [
        ("c", 2, False),
        ("idle", 1, False),
    ]
    short_retention_session = create_isolated_session(
        spark, {MIN_RETENTION_SETTING: "1"}
    )
    assert run_batch(short_retention_session, {}) == [
        ("c", 1, False),
        ("idle", 1, True),
    ]


def test_declared_aggregate_evicts_idle_key_and_its_distinct_values(spark, topic):
    def run_batch(*readings):
        topic.add(
            *(
                {"aid": a, "cid": c, "on_ms": 1, "log_time": at(ms)}
                for a, c, ms in readings
            )
        )
        result_df = declared.declared_state_retention(spark, topic.data, topic.run)
        return collect_sorted_rows(
            result_df.select("aid", "readings", "component_count").distinct()
        )

    def read_state(table, *keys):
        path = f"{topic.run.folder}/run-1/{table}"
        schema = ", ".join(f"{k} STRING" for k in keys)
        return collect_sorted_rows(
            KeyedTable(spark, path, schema, keys, bucket_by=["aid"]).read().dropna()
        )

    assert run_batch(("a", "c", 0), ("a", "d", 1), ("b", "e", 0)) == [
        ("a", 2, 2),
        ("b", 1, 1),
    ]
    assert run_batch(("a", "d", 3_600_001)) == [("a", 3, 2), ("b", 1, 1)]
    assert read_state("newest_metrics__rows/state", "aid", "cid") == [("a", "d")]
    assert read_state("account_activity__rows/state", "aid") == [("a",)]
    assert run_batch(("a", "f", 7_200_002)) == [("a", 1, 1), ("b", 1, 1)]
    assert read_state(
        "account_activity__rows/values", "aid", "_value_component_count"
    ) == [("a", "f")]


def test_rejects_trigger_interval_too_long_for_max_retention(spark, topic):
    topic.add({})
    topic.run = RunOptions(topic.run.folder, interval=timedelta(seconds=2))
    with pytest.raises(ValueError, match="interval"):
        count(spark, topic, Retention(1000, 2000))


def test_rule_engine_reloads_rules_and_emits_heartbeats_while_idle(spark, topic):
    def create_rules_df(*rows):
        df = spark.createDataFrame(list(rows), "rule_id BIGINT, threshold DOUBLE")
        return df.selectExpr(
            "*", "'c' cid", "'>' comparison", "0L hold_seconds", "true enabled"
        )

    def count_processed_readings():
        return engine.heartbeats.read().agg(F.sum("readings")).first()[0]

    job = Job(
        spark,
        "rules",
        RunOptions(topic.run.folder, interval=timedelta(milliseconds=500)),
    )
    engine = RuleEngine(job)
    engine.publish(create_rules_df((1, 10.0), (2, 10.0)), "v1")
    topic.add({"raw_value": "20"})
    engine.start(platform.stream(spark, topic.data, "metrics"))
    try:
        wait_until(lambda: count_processed_readings() == 1)
        engine.publish(create_rules_df((2, 50.0), (3, 0.0)), "v2")
        topic.add({"raw_value": "20"})
        wait_until(lambda: count_processed_readings() == 2)
        heartbeat_count = len(engine.heartbeats.tokens())
        wait_until(lambda: len(engine.heartbeats.tokens()) > heartbeat_count + 1)
    finally:
        job.stop()
    alerts = collect_sorted_rows(
        engine.alerts.read(), "log_offset", "rule_id", "rules_version"
    )
    assert alerts == [(0, 1, "v1"), (0, 2, "v1"), (1, 3, "v2")]
    assert job.state == "FINISHED"


def test_alerts_retain_rules_version_after_compaction(spark, topic):
    job = Job(spark, "rules", topic.run)
    engine = RuleEngine(job)
    engine.rules = KeyedTable(
        spark, engine.rules.path, engine.rules.schema, ["rule_id"], (), 1
    )
    for rule_count in (1, 900):
        rule_exprs = (
            "'c' cid",
            "'>' comparison",
            "0D threshold",
            "0L hold_seconds",
            "true enabled",
        )
        engine.publish(
            spark.range(rule_count).selectExpr("id AS rule_id", *rule_exprs),
            f"v{rule_count}",
        )
    topic.add({})
    engine.start(platform.stream(spark, topic.data, "metrics"))
    job.wait()
    assert engine.rules.tokens()[-1] == "base-v900"
    assert (
        collect_sorted_rows(engine.alerts.read(), "rules_version") == [("v900",)] * 900
    )
