import json

import pytest

from sensorloom import cli
from sensorloom.declarations import DECLARATIONS, PLATFORM_TABLES


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_list_prints_all_entries_with_summaries(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 100 and all(line.endswith(".") for line in lines)


def test_run_passes_parameters_and_writes_result(spark, awkward_dir, tmp_path):
    command = ["run", "slowest_readings_page", "--data", awkward_dir, "--set", "size=7"]
    assert cli.main([*command, "--output", f"{tmp_path}/page"]) == 0
    assert spark.read.parquet(f"{tmp_path}/page").count() == 7


@pytest.mark.parametrize(
    ("command", "sink"),
    [
        (["submit", DECLARATIONS / "numeric_readings.sql"], "numeric-readings"),
        (
            ["deploy", PLATFORM_TABLES, DECLARATIONS / "metrics_copy.yaml"],
            "metrics-copy",
        ),
    ],
)
def test_submit_and_deploy_print_job_id(
    spark, awkward_dir, tmp_path, capsys, command, sink
):
    variable_args = ["--set", f"data={awkward_dir}", "--set", f"out={tmp_path}"]
    assert cli.main([*map(str, command), *variable_args]) == 0
    assert len(json.loads(capsys.readouterr().out)["jobid"]) == 32
    assert spark.read.parquet(f"{tmp_path}/{sink}").count()


def test_rejects_invalid_script(tmp_path, capsys):
    script = tmp_path / "job.sql"
    script.write_text("INSERT INTO nowhere SELECT 1;")
    assert cli.main(["submit", str(script)]) == 1
    assert "nowhere isn't declared" in capsys.readouterr().err


def test_rejects_invalid_parameter(awkward_dir, capsys):
    command = [
        "run",
        "stream_trailing_statistics",
        "--data",
        awkward_dir,
        "--set",
        "span_ms=0",
    ]
    assert cli.main(command) == 1
    assert "the span must be positive" in capsys.readouterr().err
