"""Tests that each job and report matches its reference SQL query, where one exists."""

import pytest

from sensorloom.catalog import discover_runnables
from sensorloom.sources.platform import SCHEMAS
from tests.awkward_tables import write_tables
from tests.compare import assert_equals_sql, get_reference_sql

RUNNABLES = discover_runnables()
RUNNABLES_WITH_REFERENCE_SQL = [
    name for name, runnable in RUNNABLES.items() if get_reference_sql(runnable)
]

# These runnables inspect their input before building a plan, or train a model on it.
RUNNABLES_WITH_DATA_DEPENDENT_PLANS = [
    "baseline_anomaly_scoring",
    "daily_shape_clusters",
    "entity_roots",
    "entity_subtree_rollup",
    "exponential_smoothing",
    "sensor_kind_classifier",
    "sorted_archive",
    "split_to_feed_job",
    "startup_position_scan",
    "stream_entity_asof",
    "stream_late_data",
    "upsert_merge_job",
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.mark.parametrize("name", RUNNABLES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_sliced_keys(
    name, slicing, awkward_dir, side_by_side
):
    result = side_by_side(lambda name: RUNNABLES[name](slicing, awkward_dir).toArrow())
    assert result.num_rows
    assert_equals_sql(result, get_reference_sql(RUNNABLES[name]), awkward_dir)


@pytest.mark.parametrize("name", RUNNABLES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_tables(name, spark, sample_dir, side_by_side):
    result = side_by_side(lambda name: RUNNABLES[name](spark, sample_dir).toArrow())
    assert_equals_sql(result, get_reference_sql(RUNNABLES[name]), sample_dir)


@pytest.mark.parametrize("name", RUNNABLES_WITH_DATA_DEPENDENT_PLANS)
def test_empty_input_returns_empty_result(name, spark, empty_dir, side_by_side):
    assert side_by_side(lambda name: RUNNABLES[name](spark, empty_dir).collect()) == []
