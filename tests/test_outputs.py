"""Tests for the side outputs that jobs write in addition to their returned results."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sensorloom.declarations import DECLARATIONS
from sensorloom.jobs import declared, feed, ingest, rollups, rules, settings
from sensorloom.plans.deployment import deploy_files
from sensorloom.reports.registry import account_local_time
from sensorloom.sources import platform
from sensorloom.sources.topics import read_table
from sensorloom.streaming.job import Job, RunOptions
from tests.awkward_tables import awkward_tables
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def run(tmp_path):
    return RunOptions(str(tmp_path), final=True)


def test_metrics_copy_writes_all_json_fields_and_round_trips(spark, awkward_dir, run):
    copy_df = declared.metrics_copy_job(spark, awkward_dir, run)
    records_df = spark.read.parquet(f"{run.folder}/tables/metrics-copy")
    field_sets = {frozenset(json.loads(row.payload)) for row in records_df.collect()}
    assert field_sets == {
        frozenset(["aid", "cid", "dataType", "on", "systemon", "value"])
    }
    records_df.write.parquet(f"{run.folder}/again/metric_records.parquet")
    assert_same_rows(declared.metrics_copy_job(spark, f"{run.folder}/again"), copy_df)


def test_component_split_accounts_for_all_records_and_supports_channel_lookup(
    spark, awkward_dir, run
):
    routed_df = feed.component_split_job(spark, awkward_dir, run)
    channel_table = feed.get_channel_table(Job(spark, "reader", run))
    unrouted_df = channel_table.lookup(None)
    assert routed_df.count() + unrouted_df.count() == len(
        awkward_tables()["metric_records"]
    )
    channel = routed_df.first().channel
    channel_df = channel_table.lookup(channel)
    assert collect_sorted_rows(channel_df, "payload") == collect_sorted_rows(
        routed_df.filter(routed_df.channel == channel), "payload"
    )


def test_quarantine_contains_bad_records_with_payloads(spark, awkward_dir, run):
    invalid_df = ingest.bad_record_quarantine(spark, awkward_dir, run.folder).filter(
        "verdict != 'ok'"
    )
    expected_df = invalid_df.join(
        platform.read(spark, awkward_dir, "metric_records"), list(platform.RECORD_ID)
    )
    quarantine_df = spark.read.parquet(f"{run.folder}/checked/quarantined=true")
    assert collect_sorted_rows(
        quarantine_df, "verdict", "payload"
    ) == collect_sorted_rows(expected_df, "verdict", "payload")


def test_invalid_lines_are_quarantined(spark, awkward_dir, run):
    valid_df = ingest.delimited_ingest(spark, awkward_dir, run.folder)
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(f"{run.folder}/rejected"), "payload"
    )
    assert valid_df.count() + len(rejected_rows) == len(
        awkward_tables()["line_records"]
    )
    assert ('a,b,c,1,2,"open',) in rejected_rows


def test_export_writes_each_key_to_one_partition(spark, awkward_dir, run):
    ingest.keyed_json_export(spark, awkward_dir, run.folder)
    key_partitions = set(
        collect_sorted_rows(
            spark.read.parquet(f"{run.folder}/records"), "record_key", "topic_partition"
        )
    )
    assert len(key_partitions) == len({key for key, _ in key_partitions})


def test_archive_files_are_sorted_and_do_not_overlap(spark, awkward_dir, run):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "500")
    numbered_df = ingest.sorted_archive(session, awkward_dir, run.folder)
    files = sorted(Path(run.folder, "archive").glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        [(row[name] is None, row[name]) for name in ingest.ARCHIVE_ORDER]
        for row in rows
    ]
    assert len(files) > 3 and sort_keys == sorted(sort_keys)
    assert collect_sorted_rows(
        numbered_df, "row_no", "log_partition", "log_offset"
    ) == [(n, row["log_partition"], row["log_offset"]) for n, row in enumerate(rows, 1)]


def test_backfill_merge_is_idempotent(spark, awkward_dir, run):
    first_result = rollups.rollup_backfill_merge(
        spark, awkward_dir, run.folder
    ).toArrow()
    assert_same_rows(
        rollups.rollup_backfill_merge(spark, awkward_dir, run.folder), first_result
    )


def test_replaying_filtered_topic_restores_active_settings(spark, awkward_dir, run):
    changelog_df = settings.upsert_filter_sink(spark, awkward_dir, run)
    records_df = spark.read.parquet(f"{run.folder}/active_settings")
    assert (
        records_df.filter("payload IS NULL").count()
        == changelog_df.filter("deleted").count()
        > 0
    )
    records_df.write.parquet(f"{run.folder}/replay/setting_records.parquet")
    active_df = settings.upsert_table_snapshot(spark, awkward_dir).filter(
        "profile != 'off'"
    )
    assert_same_rows(
        settings.upsert_table_snapshot(spark, f"{run.folder}/replay"), active_df
    )


def test_invalid_rules_are_reported(spark, awkward_dir, run):
    rules.rule_alert_job(spark, awkward_dir, run)
    rules_df = platform.read(spark, awkward_dir, "alert_rules")
    expected_df = rules_df.filter("enabled").join(
        rules.filter_active_rules(rules_df), "rule_id", "left_anti"
    )
    reported_df = spark.read.parquet(f"{run.folder}/unusable_rules")
    assert (
        collect_sorted_rows(reported_df, "rule_id")
        == collect_sorted_rows(expected_df, "rule_id")
        != []
    )


def test_rule_engine_alerts_match_static_rule_job(spark, awkward_dir, run):
    alerts_df = rules.rule_engine_service(spark, awkward_dir, run).drop("rules_version")
    assert_same_rows(alerts_df, rules.rule_alert_job(spark, awkward_dir))
    assert spark.read.parquet(f"{run.folder}/heartbeats").count() == 1


def test_unknown_time_zones_are_reported(spark, awkward_dir, run):
    account_local_time(spark, awkward_dir, run.folder)
    reported_zones = collect_sorted_rows(
        spark.read.parquet(f"{run.folder}/unknown_zones"), "time_zone"
    )
    assert reported_zones == [("+02:00",), ("europe/berlin",)]


def test_declared_udf_works_in_streaming_computed_columns(spark, awkward_dir, run):
    def build_table_resource(name, path, fields):
        spec = {
            "connector": "kafka",
            "kafka": {"topic": name},
            "value": {"format": "parquet"},
        }
        return {
            "kind": "Table",
            "metadata": {"name": name},
            "spec": spec | {"path": path, "fields": fields},
        }

    insert_sql = """INSERT INTO parsed SELECT celsius, parsereading('1,5 %')
                FROM raw WHERE raw_value = '-40 F'"""
    job_spec = {
        "functions": ["parse-reading"],
        "tables": ["raw", "parsed"],
        "sqlstatements": [insert_sql],
    }
    raw_fields = {"raw_value": "STRING", "celsius": "AS PARSEREADING(raw_value)"}
    resources = [
        build_table_resource("raw", f"{awkward_dir}/metrics.parquet", raw_fields),
        build_table_resource(
            "parsed", f"{run.folder}/parsed", {"a": "DOUBLE", "b": "DOUBLE"}
        ),
        {"kind": "StatementSet", "metadata": {"name": "parse"}, "spec": job_spec},
    ]
    manifest_path = Path(run.folder, "job.json")
    manifest_path.write_text(json.dumps(resources))
    (deployment,) = deploy_files(
        spark, [manifest_path, DECLARATIONS / "user_functions.yaml"], run
    )
    deployment.wait()
    assert set(
        collect_sorted_rows(read_table(spark, deployment.statements.table("parsed")))
    ) == {(-40.0, 1.5)}
