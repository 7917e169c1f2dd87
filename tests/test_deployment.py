"""Tests for running, updating and resuming declarative jobs."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from sensorloom.plans.binding import BoundStatements, StatementError
from sensorloom.plans.deployment import IncompatibleUpdateError, deploy, find_job
from sensorloom.plans.script import parse_script, submit_script
from sensorloom.plans.statement_set import View
from sensorloom.sources import topics
from sensorloom.sources.table import DeclarationError
from sensorloom.streaming.job import RunOptions
from tests.compare import collect_sorted_rows

SAVEPOINT_STRATEGY_SQL = "SET 'pipeline.update-strategy' = 'savepoint';"
TOTALS_SQL = "INSERT INTO keyed SELECT id, sum(n) FROM events GROUP BY id"


class DeploymentHarness:
    """Test harness with a source topic, an append sink, an upsert sink and a job directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.job_folder = f"{folder}/job"
        self.published = 0
        self.ddl = f"""
            CREATE TABLE events (
                id STRING, n BIGINT, ms BIGINT, ts AS Epoch2Sql(ms, 'Europe/Berlin'),
                WATERMARK FOR ts AS ts - INTERVAL '5' SECOND
            ) WITH ('connector' = 'kafka', 'topic' = 'e', 'path' = '{folder}/e', 'format' = 'json');
            CREATE TABLE appended (id STRING, n BIGINT)
            WITH ('connector' = 'kafka', 'topic' = 'a', 'path' = '{folder}/a', 'format' = 'csv');
            CREATE TABLE keyed (id STRING, n BIGINT, PRIMARY KEY (id) NOT ENFORCED)
            WITH ('connector' = 'upsert-kafka', 'topic' = 'k', 'path' = '{folder}/k',
                  'key.format' = 'json', 'value.format' = 'json');
            CREATE VIEW newest AS SELECT id, n FROM (
                SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts DESC) AS rownum FROM events
            ) WHERE rownum = 1;"""
        self.table = parse_script(self.ddl + TOTALS_SQL).table

    def publish(self, *rows):
        events_table = self.table("events")
        self.published += 1
        df = self.spark.createDataFrame(
            list(rows), events_table.stored_schema
        ).coalesce(1)
        topics.write_rows(events_table, df, f"n{self.published}")

    def submit(self, sql, interval=None):
        options = RunOptions(self.job_folder, interval)
        return find_job(submit_script(self.spark, self.ddl + sql, options))

    def run(self, sql, sink="keyed"):
        self.submit(sql).wait()
        return self.read(sink)

    def read(self, sink):
        return collect_sorted_rows(topics.read_table(self.spark, self.table(sink)))


@pytest.fixture
def site(spark, tmp_path):
    harness = DeploymentHarness(spark, tmp_path)
    harness.publish(("a", 1, 1000), ("a", 4, 4000), ("b", 9, 2000))
    return harness


@pytest.mark.parametrize("script", [None, "", " -- nothing\n;"])
def test_rejects_missing_or_empty_script(spark, script):
    with pytest.raises(DeclarationError, match="no script"):
        submit_script(spark, script)


@pytest.mark.parametrize(
    ("statement", "flaw"),
    [
        ("INSERT INTO appended SELECT n, n FROM events", "id takes STRING, not BIGINT"),
        (
            "INSERT INTO appended SELECT id, id FROM events",
            "n takes BIGINT, not STRING",
        ),
        (
            "INSERT INTO appended SELECT id, n / 2 FROM events",
            "n takes BIGINT, not DOUBLE",
        ),
        ("INSERT INTO appended SELECT id FROM events", "1 columns are inserted into 2"),
        (
            "INSERT INTO appended BY NAME SELECT id, ms FROM events",
            "stores no column ms",
        ),
        ("INSERT INTO appended SELECT id, n FROM elsewhere", "elsewhere"),
        ("INSERT INTO appended SELECT id, n FROM", "PARSE_SYNTAX_ERROR|UNRESOLVED"),
        ("INSERT INTO appended SELECT id, n FROM newest", "(?i)append"),
    ],
)
def test_invalid_statement_raises_statement_error(site, statement, flaw):
    with pytest.raises(StatementError, match=flaw) as exc_info:
        site.submit(statement)
    assert exc_info.value.statement == statement


def test_inserts_share_sink_without_modifying_caller_session(spark, site):
    inserts = """SET 'spark.sql.shuffle.partitions' = '1';
        INSERT INTO appended BY NAME SELECT n, id FROM events WHERE n > 5;
        INSERT INTO appended (id) SELECT GETJSONFIELD('{"x": "y"}', 'x') FROM events WHERE n = 1"""
    assert site.run(inserts, "appended") == [("b", 9), ("y", None)]
    assert not spark.catalog.tableExists("events")
    assert spark.conf.get("spark.sql.shuffle.partitions") != "1"


def test_each_sink_is_written_once_per_batch_and_resumes(site):
    inserts = """INSERT INTO appended SELECT id, n FROM events WHERE n > 5;
                 INSERT INTO keyed SELECT id, n FROM newest"""
    site.run(inserts)
    site.publish(("a", 7, 0), ("b", 2, 9000))
    assert site.run(inserts) == [("a", 4), ("b", 2)]
    assert site.read("appended") == [("a", 7), ("b", 9)]
    assert len(list(Path(site.table("keyed").path).glob("commit_id=*"))) == 2
    assert not list(Path(site.job_folder).glob("**/*.parquet"))


def test_script_registers_functions_and_invalid_casts_return_null(site):
    script = """CREATE FUNCTION properties AS 'sensorloom.functions.documents:property_table';
        INSERT INTO appended SELECT member_name, CAST(member_value AS BIGINT)
        FROM events, LATERAL properties(to_json(struct(id, n))) WHERE id = 'b'"""
    assert site.run(script, "appended") == [("id", None), ("n", 9)]


def test_rejects_incompatible_update_without_losing_state(site):
    assert site.run(TOTALS_SQL) == [("a", 5), ("b", 9)]
    site.publish(("a", 30, 30_000))
    for incompatible_sql in (
        "INSERT INTO keyed SELECT id, sum(n) + count(*) FROM events GROUP BY id",
        "INSERT INTO keyed SELECT id, max(n) FROM events GROUP BY id",
        "INSERT INTO keyed SELECT string(ms), sum(n) FROM events GROUP BY 1",
        "INSERT INTO keyed SELECT id, bigint(sum(double(n))) FROM events GROUP BY id",
        "INSERT INTO appended SELECT id, n FROM events",
    ):
        with pytest.raises(IncompatibleUpdateError):
            site.run(SAVEPOINT_STRATEGY_SQL + incompatible_sql)
    assert site.read("keyed") == [("a", 5), ("b", 9)]
    doubled_sql = "INSERT INTO keyed SELECT id, sum(2 * n) FROM events GROUP BY id"
    assert site.run(SAVEPOINT_STRATEGY_SQL + doubled_sql) == [("a", 65), ("b", 9)]


def test_failed_deployment_preserves_previous_state(site):
    copy_sql = "INSERT INTO appended SELECT id, n FROM events"
    copied_rows = site.run(copy_sql, "appended")
    with pytest.raises(StatementError):
        site.submit("INSERT INTO appended SELECT id, n FROM newest")
    assert site.run(copy_sql, "appended") == copied_rows


def test_update_replaces_running_job(site):
    original_job = site.submit(TOTALS_SQL, interval=timedelta(0))
    original_job.queries[0].processAllAvailable()
    counts_sql = "INSERT INTO keyed SELECT id, count(*) FROM events GROUP BY id"
    with pytest.raises(IncompatibleUpdateError):
        site.submit(SAVEPOINT_STRATEGY_SQL + counts_sql)
    assert original_job.state == "RUNNING"
    assert site.run(counts_sql) == [("a", 2), ("b", 1)]
    assert original_job.state == "FINISHED"


def test_rejects_window_or_column_changes_without_stopping_job(site):
    def max_sql(value="n", window="'10 minutes'", condition="true"):
        return f"""{SAVEPOINT_STRATEGY_SQL} CREATE VIEW chosen AS SELECT ts, {value} AS v FROM events
                   WHERE {condition};
                   INSERT INTO keyed SELECT string(window.end), max(v) FROM chosen
                   GROUP BY window(ts, {window})"""

    running_job = site.submit(max_sql(), interval=timedelta(0))
    running_job.queries[0].processAllAvailable()
    for sql in (
        max_sql("ms"),
        max_sql(window="'1 hour'"),
        max_sql(window="'10 minutes', '5 minutes'"),
    ):
        with pytest.raises(IncompatibleUpdateError):
            site.submit(sql)
    assert running_job.state == "RUNNING"
    site.run(max_sql(condition="n < 20"))
    site.publish(("a", 50, 5000), ("a", 2, 5000))
    assert site.run(max_sql(condition="n < 20")) == [("1970-01-01 01:10:00", 9)]


@pytest.mark.parametrize(
    ("window", "other"),
    [
        (
            "window(ts, '10 minutes', '5 minutes')",
            "window(ts, '20 minutes', '10 minutes')",
        ),
        ("session_window(ts, '1 minute')", "session_window(ts, '2 minutes')"),
    ],
)
def test_state_signature_includes_window_slide_and_session_gap(
    spark, site, window, other
):
    def get_signature(grouping):
        counts_sql = f"SELECT id, count(*) FROM events GROUP BY id, {grouping}"
        script = f"{site.ddl} INSERT INTO appended {counts_sql}"
        return BoundStatements(spark, parse_script(script), {}).state_of(
            site.table("appended")
        )

    assert get_signature(window) == get_signature(window) != get_signature(other)


def test_state_signature_includes_stream_join_keys(spark, site):
    def get_signature(join_key):
        join_sql = f"SELECT a.id, b.n FROM events a JOIN events b ON a.{join_key} = b.{join_key}"
        script = f"{site.ddl} INSERT INTO appended {join_sql}"
        return BoundStatements(spark, parse_script(script), {}).state_of(
            site.table("appended")
        )

    assert get_signature("n") == get_signature("n") != get_signature("ms")


@pytest.mark.parametrize(
    "query",
    [
        "SELECT id, rank() OVER (PARTITION BY n % 2 ORDER BY n) FROM newest",
        "SELECT id, n FROM newest WHERE n > (SELECT avg(n) FROM newest)",
        "SELECT id, n FROM newest ORDER BY n LIMIT 1",
        "SELECT upper(id), sum(n) FROM newest GROUP BY 1",
        "SELECT a.id, count(*) FROM newest a JOIN newest b USING (n) GROUP BY 1",
    ],
)
def test_rejects_query_with_dependencies_outside_refresh_scope(site, query):
    with pytest.raises(StatementError, match="outside"):
        site.submit(
            f"SET 'pipeline.refresh-scope.keyed' = 'id'; INSERT INTO keyed {query}"
        )
    assert not Path(site.job_folder).exists()


def test_state_retention_is_applied_or_rejected(site):
    retention_sql = "SET 'execution.min-idle-state-retention' = '1';"
    with pytest.raises(StatementError, match="forget"):
        site.submit(retention_sql + TOTALS_SQL)
    latest_sql = f"{retention_sql} INSERT INTO keyed SELECT * FROM newest"
    assert site.run(latest_sql) == [("a", 4), ("b", 9)]
    site.publish(("a", 7, 0))
    assert site.run(latest_sql) == [("a", 7), ("b", 9)]


def test_keep_first_deduplication_uses_declared_watermark(site):
    site.publish(("c", 0, 6500))
    sql_prefix = """CREATE VIEW oldest AS SELECT id, n FROM (
                   SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts ASC) AS r FROM events
               ) WHERE r = 1; INSERT INTO appended """
    with pytest.raises(StatementError, match="filter and project"):
        site.submit(sql_prefix + "SELECT id, sum(n) FROM oldest GROUP BY id")
    assert site.run(sql_prefix + "SELECT * FROM oldest", "appended") == [("a", 1)]


def deploy_view(harness, kind, fields, query, settings=""):
    statements = parse_script(f"{harness.ddl} {settings} INSERT INTO appended {query}")
    view = View("result", "SELECT id, n, ts FROM events", (kind, fields))
    statements = replace(statements, views=(*statements.views, view))
    deploy(harness.spark, statements, RunOptions(harness.job_folder, final=True)).wait()
    return harness.read("appended")


def test_aggregate_view_supports_sliding_windows(site):
    site.publish(("a", 4, 4500), ("c", 0, 60_000))
    window = {"time": "ts", "lengthMs": 4000, "slideMs": 2000}
    fields = {
        "window": window,
        "columns": {"kinds": {"countDistinct": "n"}, "mean": {"avg": "n"}},
    }
    query = "SELECT second(window_end) || ' ' || mean, kinds FROM result"
    expected = [("2 1.0", 1), ("4 5.0", 2), (f"6 {17 / 3}", 2), ("8 4.0", 1)]
    assert deploy_view(site, "aggregate", fields, query) == expected


def build_pattern(*steps):
    return {"partitionBy": ["id"], "orderBy": ["ts"], "steps": list(steps)}


def test_pattern_view_resumes_partial_match(site):
    fields = build_pattern(
        {"name": "low"},
        {"name": "high", "run": "n > 3"},
        {"name": "back", "where": "back.n > 1"},
    )
    query = "SELECT id || low.n || high.first.n || high.last.n || back.n, high.rows FROM result"
    assert deploy_view(site, "pattern", fields, query) == []
    site.publish(
        ("a", 2, 7000), ("a", 6, 6000), ("a", 5, 5000), ("a", 9, 8000), ("a", 1, 9000)
    )
    assert deploy_view(site, "pattern", fields, query) == [("a1462", 3)]


@pytest.mark.parametrize(
    ("kind", "fields", "flaw"),
    [
        ("pattern", build_pattern({"name": "a", "run": "n > 3"}), "must end with"),
        (
            "pattern",
            build_pattern({"name": "a", "where": "b.n > 3"}),
            "cannot be resolved",
        ),
        ("aggregate", {"groupby": ["id"]}, "unknown field groupby"),
        (
            "aggregate",
            {"groupBy": ["id"], "columns": {"n": {"median": "n"}}},
            "unknown field",
        ),
        (
            "aggregate",
            {"groupBy": ["id"], "columns": {"n": {"sum": "n"}}},
            "needs an upsert sink",
        ),
        (
            "over",
            {"partitionBy": ["id"], "columns": {"s": {"sum": "n"}}},
            "orderBy is missing",
        ),
        (
            "temporalJoin",
            {
                "time": "ts",
                "joins": [{"table": "events", "using": ["id"], "columns": {"m": "n"}}],
            },
            "no versioned view",
        ),
    ],
)
def test_rejects_invalid_operator_view(site, kind, fields, flaw):
    with pytest.raises(StatementError, match=flaw):
        deploy_view(site, kind, fields, "SELECT id, n FROM result")


def test_views_without_state_eviction_reject_retention(site):
    retention_sql = "SET 'execution.min-idle-state-retention' = '1000';"
    totals_spec = {
        "partitionBy": ["id"],
        "orderBy": ["ts"],
        "columns": {"s": {"sum": "n"}},
    }
    for kind, fields in {
        "over": totals_spec,
        "pattern": build_pattern({"name": "a"}),
    }.items():
        with pytest.raises(StatementError, match="can forget idle keys"):
            deploy_view(site, kind, fields, "SELECT id, 1 FROM result", retention_sql)
    keep_first_sql = """CREATE VIEW oldest AS SELECT id, n FROM (
                   SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts) AS r FROM events
               ) WHERE r = 1; INSERT INTO appended SELECT * FROM oldest"""
    with pytest.raises(StatementError, match="can forget idle keys"):
        site.submit(retention_sql + keep_first_sql)


def test_sql_window_quarantines_pre_epoch_rows(spark, site):
    site.publish(("old", 0, -7_200_000))
    hourly_sql = "SELECT id, count(*) FROM events GROUP BY id, window(ts, '1 hour')"
    assert site.run(f"INSERT INTO appended {hourly_sql}", "appended") == []
    quarantine_df = spark.read.parquet(f"{site.job_folder}/run-1/events-before-1970")
    assert collect_sorted_rows(quarantine_df, "id") == [("old",)]


def test_declared_watermark_closes_windows_and_drops_late_rows(site):
    window_sql = """CREATE VIEW timed AS SELECT ts FROM events;
                 INSERT INTO appended SELECT string(window.start), count(*)
                 FROM timed GROUP BY window(ts, '10 seconds')"""
    site.publish(("a", 0, 30_000))
    closed_windows = [(str(datetime(1970, 1, 1, 1)), 3)]
    assert site.run(window_sql, "appended") == closed_windows
    site.publish(("a", 0, 2000), ("a", 0, 41_000))
    assert site.run(window_sql, "appended") == closed_windows


# Statements that can retract rows, with the expected sink contents before and after b=2 and c=4.
UPDATING_QUERY_CASES = {
    "filter on a versioned view": (
        """SET 'pipeline.refresh-scope.keyed' = 'id';
           INSERT INTO keyed SELECT id, n FROM newest WHERE n > 3""",
        [("a", 4), ("b", 9)],
        [("a", 4), ("c", 4)],
    ),
    "aggregate of a versioned view": (
        "INSERT INTO keyed SELECT string(n), count(*) FROM newest GROUP BY n",
        [("4", 1), ("9", 1)],
        [("2", 1), ("4", 2)],
    ),
    "condition on groups": (
        """INSERT INTO keyed WITH lows AS (SELECT id, min(n) AS n FROM events GROUP BY id)
           SELECT * FROM lows WHERE n > 3""",
        [("b", 9)],
        [("c", 4)],
    ),
    "distinct count": (
        "INSERT INTO keyed SELECT 'all', count(DISTINCT n) FROM events",
        [("all", 3)],
        [("all", 4)],
    ),
    "top rows": (
        "INSERT INTO keyed SELECT id, n FROM newest ORDER BY n DESC, id LIMIT 1",
        [("b", 9)],
        [("a", 4)],
    ),
    "difference of two streams": (
        "INSERT INTO keyed SELECT id, 0 FROM events EXCEPT SELECT id, 0 FROM events WHERE n < 3",
        [("b", 0)],
        [("c", 0)],
    ),
    "subquery": (
        "INSERT INTO keyed SELECT id, n FROM newest WHERE n > (SELECT avg(n) FROM newest)",
        [("b", 9)],
        [("a", 4), ("c", 4)],
    ),
    "rank": (
        "INSERT INTO keyed SELECT id, rank() OVER (ORDER BY n DESC) FROM newest",
        [("a", 2), ("b", 1)],
        [("a", 1), ("b", 3), ("c", 1)],
    ),
    "key that is an aggregate": (
        "INSERT INTO keyed SELECT id || min(n), min(n) FROM events GROUP BY id",
        [("a1", 1), ("b9", 9)],
        [("a1", 1), ("b2", 2), ("c4", 4)],
    ),
}


@pytest.mark.parametrize("name", UPDATING_QUERY_CASES)
def test_retracted_rows_are_deleted_from_sink(
    name, spark, tmp_path_factory, side_by_side
):
    base_dir = tmp_path_factory.getbasetemp()

    def run_case(name):
        harness = DeploymentHarness(spark, base_dir / name.replace(" ", "-"))
        harness.publish(("a", 1, 1000), ("a", 4, 4000), ("b", 9, 2000))
        initial_rows = harness.run(UPDATING_QUERY_CASES[name][0])
        harness.publish(("b", 2, 9000), ("c", 4, 9000))
        return initial_rows, harness.run(UPDATING_QUERY_CASES[name][0])

    assert side_by_side(run_case) == UPDATING_QUERY_CASES[name][1:]


def test_upsert_sink_keeps_last_record_per_key(site):
    site.publish(*(("b", n, 0) for n in range(50, 0, -1)))
    assert site.run("INSERT INTO keyed SELECT id, n FROM events") == [
        ("a", 4),
        ("b", 1),
    ]
