"""Tests for parsing declaration files and SQL scripts. No input data is required."""

import json

import pytest

from sensorloom.plans.binding import StatementError
from sensorloom.plans.declarations import Declarations
from sensorloom.plans.script import parse_script
from sensorloom.plans.statement_set import Insert, View
from sensorloom.sources.table import DeclarationError, Watermark

TABLE = {
    "connector": "kafka",
    "fields": {"on": "BIGINT", "twice": "AS 2 * `on`", "value": "STRING"},
    "kafka": {"topic": "${topic}", "properties": {"bootstrap.servers": "broker:9092"}},
    "value": {"format": "json"},
}
JOB = {
    "tables": ["my-table"],
    "sqlstatements": ["insert into `my-table` select 1, 'a';"],
}


def resource(kind, name, spec):
    return {
        "kind": f"PlantSql{kind}",
        "metadata": {"name": name, "namespace": "plant"},
        "spec": spec,
    }


def statement_set(job=None, table=None, view=None):
    resources = [
        resource("Table", "my-table", TABLE | (table or {})),
        resource("View", "my-view", view),
        resource("StatementSet", "job", JOB | (job or {})),
    ]
    return Declarations(resources, topic="t").statement_set("job", "plant")


def test_names_and_update_strategy_have_defaults():
    job = statement_set()
    assert (job.name, job.tables[0].name, job.update_strategy) == (
        "plant/job",
        "my-table",
        "none",
    )
    assert statement_set({"updateStrategy": None}).update_strategy == "none"


def test_preserves_settings_and_uses_pipeline_name_as_job_name():
    job = statement_set(
        {"sqlsettings": [{"pipeline.name": "mine", "a": True}, {"b": 2}]}
    )
    assert job.name == "mine"
    assert job.settings == {"pipeline.name": "mine", "a": "true", "b": "2"}


def test_accepts_fields_as_map_or_list():
    job_with_field_list = statement_set(
        table={"fields": [{k: v} for k, v in TABLE["fields"].items()]}
    )
    assert job_with_field_list.tables == statement_set().tables
    assert [field.name for field in job_with_field_list.tables[0].fields] == [
        "on",
        "twice",
        "value",
    ]


@pytest.mark.parametrize(
    ("changes", "flaw"),
    [
        ({"job": {"tables": ["other"]}}, "Table plant/other isn't declared"),
        ({"job": {"views": ["other"]}}, "View plant/other isn't declared"),
        (
            {"job": {"views": ["my-view"]}, "view": {"sqlstatement": "SELECT 1"}},
            "needs a name",
        ),
        ({"job": {"views": ["my-view"]}, "view": {"name": "v"}}, "needs a statement"),
        ({"job": {"sqlstatements": ["SELECT 1"]}}, "not an INSERT"),
        ({"job": {"sqlstatements": []}}, "no INSERT"),
        ({"job": {"updateStrategy": "hope"}}, "unknown update strategy"),
        ({"table": {"name": "renamed"}}, "table my-table isn't declared"),
        ({"table": {"path": "${nowhere}"}}, "nowhere has no value"),
        ({"table": {"fields": {True: "BIGINT"}}}, "in quotes"),
    ],
)
def test_rejects_invalid_statement_sets(changes, flaw):
    with pytest.raises(DeclarationError, match=flaw):
        statement_set(**changes)


def test_loads_resources_from_json(tmp_path):
    json_path = tmp_path / "tables.json"
    json_path.write_text(json.dumps([resource("Table", "my-table", TABLE)]))
    assert (
        Declarations.load([json_path], topic="t").table("my-table", "plant")
        == statement_set().tables[0]
    )


def test_inserts_bind_by_position_column_list_or_name():
    insert = Insert.parse("INSERT INTO t (`on`, b) SELECT 1, 2;")
    assert (insert.sink, insert.columns, insert.query.strip()) == (
        "t",
        ("on", "b"),
        "SELECT 1, 2",
    )
    assert Insert.parse("insert into t by name select 1 as a").by_name
    assert Insert.parse("INSERT INTO t (SELECT a FROM s)").columns == ()


def test_detects_only_first_or_latest_row_deduplication_views():
    query_template = """SELECT a FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY `a`, b ORDER BY {}) AS n
                 FROM t) WHERE n {};"""
    keep_latest = View("v", query_template.format("`ts` DESC", "= 1")).numbering()
    assert (keep_latest.keys, keep_latest.order, keep_latest.ascends) == (
        ("a", "b"),
        ("ts",),
        False,
    )
    keep_first = View("v", query_template.format("ts ASC, c", "= 1")).numbering()
    assert (keep_first.order, keep_first.ascends) == (("ts", "c"), True)
    assert View("v", query_template.format("ts DESC, c", "= 1")).numbering() is None
    assert View("v", query_template.format("ts DESC", "<= 10")).numbering() is None
    with pytest.raises(DeclarationError, match="key and time"):
        View("v", query_template.format("ts DESC", "= 1"), primary_key=("a",))


def test_splits_script_only_outside_quotes_comments_and_brackets():
    job = parse_script("""-- it's a comment; with a semicolon
        SET pipeline.name = 'a;''b''';
        CREATE TABLE `my-table` (
            `id` STRING, tags MAP<STRING, ARRAY<DECIMAL(9, 2)>>, /* x, y; */
            low AS if(size(tags) < 2, '--', ',)'), ts TIMESTAMP(3),
            watermark FOR ts AS ts - INTERVAL '5' SECOND, PRIMARY KEY (id) NOT ENFORCED
        ) WITH ('connector' = 'upsert-kafka', 'topic' = 't', 'value.format' = 'json',
                'key.format' = 'raw', 'properties.bootstrap.servers' = 'a:1,b:2');
        CREATE VIEW v AS SELECT ';' AS id;
        BEGIN STATEMENT SET; INSERT INTO `my-table` (id) SELECT id FROM v; END;""")
    (table,) = job.tables
    assert job.name == "a;'b'"
    assert [field.name for field in table.fields] == ["id", "tags", "low", "ts"]
    assert table.fields[2].expression == "if(size(tags) < 2, '--', ',)')"
    assert (table.primary_key, table.watermark) == (
        ("id",),
        Watermark("ts", "5 second"),
    )
    assert table.client_properties() == {"bootstrap.servers": "a:1,b:2"}
    assert [view.query for view in job.views] == ["SELECT ';' AS id"]


def test_parse_script_reports_unsupported_statement():
    with pytest.raises(StatementError) as exc_info:
        parse_script("SET a = 1; DROP TABLE t;")
    assert exc_info.value.statement == "DROP TABLE t"
