"""Exact distinct counts that are spread by the size of the table."""

import re

from sensorloom.functions.times import HOUR_MS
from sensorloom.reports.usage import daily_distinct_activity
from sensorloom.session import create_isolated_session
from sensorloom.workspace import Folder
from tests.awkward_tables import START_MS, at, write_tables
from tests.compare import collect_sorted_rows


def test_readings_are_repartitioned_before_partial_aggregation(spark, tmp_path):
    readings = [
        ("c", 0, "1"),
        ("c", HOUR_MS, "1"),
        ("d", 0, ""),
        (None, None, None),
    ] * 2
    defaults = {"log_partition": 0, "log_time": at(START_MS), "aid": "a"}
    rows = [
        defaults
        | {"log_offset": offset, "cid": cid, "on_ms": on_ms, "raw_value": value}
        for offset, (cid, on_ms, value) in enumerate(readings)
    ]
    data_dir = write_tables(tmp_path / "data", {"metrics": rows})
    task_bytes = Folder(spark, data_dir).size("metrics.parquet") // 5 + 1
    session = create_isolated_session(
        spark, {"spark.sensorloom.aggregate.taskBytes": str(task_bytes)}
    )

    result = daily_distinct_activity(session, data_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    scan_stage = plan.rpartition("Exchange")[2]
    assert (
        re.match(r" hashpartitioning\(.*, 10\)", scan_stage)
        and "Aggregate" not in scan_stage
    )
    counts = collect_sorted_rows(
        result, "records", "component_count", "distinct_values", "distinct_readings"
    )
    assert counts == [(8, 2, 2, 4)]
