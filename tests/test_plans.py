"""Tests for the physical plans produced when no table is small enough to broadcast."""

import re

import pytest

from sensorloom.catalog import discover_runnables
from sensorloom.jobs.rules import evaluate_rules
from sensorloom.session import create_isolated_session
from sensorloom.sources import platform

RUNNABLES = discover_runnables()
REPORTS = [
    name for name, runnable in RUNNABLES.items() if ".reports." in runnable.__module__
]
PYTHON_UDF_RUNNABLES = {"exponential_smoothing", "user_aggregate_time_weighted_mean"}


@pytest.fixture(scope="module")
def crowded(spark):
    """Return a session that treats the sample tables as large and their hottest key as skewed."""
    return create_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        },
    )


@pytest.fixture(scope="module")
def split_dir(spark, sample_dir, tmp_path_factory):
    """Write the sample tables as several files each, as AQE splits partitions by map task."""
    data_dir = tmp_path_factory.mktemp("split")
    for table in (
        "metrics",
        "entity_updates",
        "components",
        "accounts",
        "alert_rules",
        "value_bands",
    ):
        platform.read(spark, sample_dir, table).repartition(6).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_equi_joins_and_no_unexpected_python_udfs(
    name, spark, awkward_dir, side_by_side
):
    plan = side_by_side(
        lambda name: get_executed_plan(RUNNABLES[name](spark, awkward_dir))
    )
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    assert bool(re.search("Python|InArrow", plan)) == (name in PYTHON_UDF_RUNNABLES)


@pytest.mark.parametrize(
    "name",
    [
        "account_local_time",
        "counter_consumption",
        "json_field_lookup",
        "reading_enrich",
        "sustained_rule_breaches",
        "value_band_join",
    ],
)
def test_uses_skew_join_when_registry_cannot_be_broadcast(name, crowded, split_dir):
    result_df = RUNNABLES[name](crowded, split_dir)
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_uses_skew_join_when_rules_cannot_be_broadcast(crowded, split_dir):
    readings_df = platform.filter_numeric(platform.read(crowded, split_dir, "metrics"))
    alerts_df = evaluate_rules(
        readings_df, platform.read(crowded, split_dir, "alert_rules")
    )
    alerts_df.collect()
    assert "skew=true" in get_executed_plan(alerts_df)


def test_reading_enrich_uses_shuffled_hash_join_without_sort(crowded, awkward_dir):
    plan = get_executed_plan(RUNNABLES["reading_enrich"](crowded, awkward_dir))
    assert re.search(r"ShuffledHashJoin \[aid#\d+, cid#\d+\].*BuildRight", plan)
    assert not re.search(r"Sort \[.*cid#", plan)


def test_json_payload_is_parsed_once(spark, sample_dir):
    assert (
        get_executed_plan(RUNNABLES["metrics_table_scan"](spark, sample_dir)).count(
            "from_json("
        )
        == 1
    )
    assert (
        get_executed_plan(RUNNABLES["json_field_lookup"](spark, sample_dir)).count(
            "parseJson("
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    RUNNABLES["registry_reconcile"](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(aid), IsNotNull(cid)]" in plan
    assert "ReadSchema: struct<log_time:timestamp_ntz,aid:string,cid:string>" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(RUNNABLES["top_readings_per_component"](spark, sample_dir)),
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        RUNNABLES["slowest_readings_page"](spark, sample_dir)
    )


def test_table_function_plan_has_no_join(spark, sample_dir):
    assert "Join" not in get_executed_plan(
        RUNNABLES["user_table_entity_properties"](spark, sample_dir)
    )
