"""Tests for temporal join input evaluation, partitioning and restarts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorloom.operators.series import SLICE_ROWS_SETTING, TASK_ROWS_SETTING, Series
from sensorloom.session import create_isolated_session
from sensorloom.streaming.event_time import TimeAttribute
from sensorloom.streaming.job import Job, RunOptions
from sensorloom.streaming.temporal import TemporalLookup, TemporalJoin
from sensorloom.streaming.views import ViewInput


def test_probe_side_is_evaluated_once_for_all_lookups(spark, tmp_path):
    def create_stream(name, **columns):
        (tmp_path / name).mkdir()
        pq.write_table(pa.table(columns), tmp_path / name / "rows.parquet")
        schema = ", ".join(f"{column} BIGINT" for column in columns)
        return spark.readStream.schema(schema).parquet(str(tmp_path / name))

    def create_lookup(name, **columns):
        versions = ViewInput(
            stream=create_stream(name, **columns), keys=["id"], order=["since"]
        )
        return TemporalLookup(
            versions, "since", ["key"], {name: "value"}, is_outer=True
        )

    call_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_calls(value):
        call_count.add(1)
        return value

    probe_df = create_stream("probes", key=[1, 1, 1], at=[5, 10, 25]).withColumn(
        "key", count_calls("key")
    )
    lookups = [
        create_lookup("machine", id=[1, 1], since=[10, 20], value=[7, 8]),
        create_lookup("speed", id=[1, 1], since=[6, 25], value=[70, 80]),
    ]
    job, output_rows = Job(spark, "lookups"), []
    join = TemporalJoin(probe_df, TimeAttribute("at"), lookups)
    join.start(
        job, lambda batch_df, _: output_rows.extend(map(tuple, batch_df.collect()))
    )
    job.wait()
    assert sorted(output_rows) == [(1, 5, None, None), (1, 10, 7, 70), (1, 25, 8, 80)]
    assert call_count.value == 3


@pytest.fixture
def deliver(slicing, tmp_path):
    """Provide a function that runs or resumes a join on new rows and returns its output batches."""

    def create_stream(name, rows):
        (tmp_path / name).mkdir(exist_ok=True)
        if rows:
            columns = [
                pa.array(column, pa.int64()) for column in zip(*rows, strict=True)
            ]
            table = pa.table(columns, names=["key", "at", "value"])
            pq.write_table(table, tmp_path / name / f"{rows[0][1]}.parquet")
        reader = slicing.readStream.schema("key BIGINT, at BIGINT, value BIGINT")
        return reader.parquet(str(tmp_path / name))

    def create_lookup(name, rows, join_key, is_outer):
        versions = ViewInput(
            stream=create_stream(name, rows), keys=["key"], order=["at"]
        )
        return TemporalLookup(versions, "at", [join_key], {name: "value"}, is_outer)

    def run_join(probes=(), machines=(), speeds=(), final=False):
        lookups = [
            create_lookup("machine", machines, join_key="key", is_outer=True),
            create_lookup("speed", speeds, join_key="value", is_outer=False),
        ]
        job = Job(slicing, "lookups", RunOptions(str(tmp_path / "job"), final=final))
        batches = []
        join = TemporalJoin(
            create_stream("probes", probes), TimeAttribute("at", 0), lookups
        )
        join.start(job, lambda batch_df, _: batches.append(batch_df))
        job.wait()
        return batches

    return run_join


def test_hot_key_lookups_are_chained_without_materialization_or_recomputation(deliver):
    probes = [(1, ts, 2) for ts in range(8)]
    (joined_df,) = deliver(probes, [(1, 3, 7)], [(2, 1, 70)], final=True)
    assert sorted(map(tuple, joined_df.collect())) == [
        (1, ts, 2, 7 if ts >= 3 else None, 70) for ts in range(1, 8)
    ]
    assert all("ordered-batch" in path for path in joined_df.inputFiles())
    plan = joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2


def test_chained_series_halves_rows_per_task(spark):
    session = create_isolated_session(
        spark, {SLICE_ROWS_SETTING: "4", TASK_ROWS_SETTING: "10"}
    )
    df = session.range(50).withColumn("key", F.col("id"))
    series = Series.of(df, ["key"], ["id"], is_chained=True)
    assert series.rows.rdd.getNumPartitions() == 10


def test_null_keys_duplicates_and_late_probes_across_restarts(spark, deliver, tmp_path):
    def collect_rows(batches):
        return sorted(
            (tuple(row) for batch_df in batches for row in batch_df.collect()), key=repr
        )

    probes = [
        (1, 5, 2),
        (1, 5, 2),
        (None, 5, 2),
        (1, 5, None),
        (1, None, 2),
        (3, 30, 4),
    ]
    machines = [(1, 0, 7), (None, 0, 8), (3, 10, 9)]
    first_run = deliver(probes, machines, [(2, 0, None), (4, 10, 90)])
    assert collect_rows(first_run) == [
        (1, 5, 2, 7, None),
        (1, 5, 2, 7, None),
        (None, 5, 2, None, None),
    ]
    assert collect_rows(deliver([(1, 10, 2)], final=True)) == [(3, 30, 4, 9, 90)]
    assert spark.read.parquet(str(tmp_path / "job" / "late")).count() == 1
