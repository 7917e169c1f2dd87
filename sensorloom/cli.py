"""CLI entry point: ``python -m sensorloom`` or ``spark-submit sensorloom/__main__.py``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

from sensorloom import catalog
from sensorloom.plans.deployment import IncompatibleUpdateError, deploy_files, find_job
from sensorloom.plans.script import submit_script
from sensorloom.session import build_session
from sensorloom.streaming.job import Job, RunOptions, wait_for_all


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("sensorloom").setLevel(logging.INFO)
    try:
        args.command(args)
    except (ValueError, IncompatibleUpdateError, FileNotFoundError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0


def _list_command(_: argparse.Namespace) -> None:
    for name, runnable in catalog.discover_runnables().items():
        print(f"{name:36}{catalog.get_summary(runnable)}")


def _run_command(args: argparse.Namespace) -> None:
    runnable = catalog.discover_runnables().get(args.name)
    if runnable is None:
        raise SystemExit(f"nothing is called {args.name}; see the command 'list'")
    parameters = {key: _value(text) for key, text in args.set}
    if catalog.takes(runnable, "run"):
        parameters["run"] = _build_run_options(args)
    elif args.every is not None:
        raise SystemExit(f"{args.name} runs once")
    elif args.folder:
        parameters["folder"] = args.folder
    if unknown_keys := [key for key in parameters if not catalog.takes(runnable, key)]:
        raise SystemExit(f"{args.name} takes no {unknown_keys[0]}")
    result = runnable(build_session(args.name), args.data, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _deploy_command(args: argparse.Namespace) -> None:
    _wait_for_jobs(
        deploy_files(
            build_session(), args.files, _build_run_options(args), **dict(args.set)
        )
    )


def _submit_command(args: argparse.Namespace) -> None:
    script = (
        sys.stdin.read() if args.script == "-" else Path(args.script).read_text("utf-8")
    )
    job_id = submit_script(
        build_session(), script, _build_run_options(args), **dict(args.set)
    )
    _wait_for_jobs([find_job(job_id)])


def _wait_for_jobs(jobs: Sequence[Job]) -> None:
    for job in jobs:
        print(
            json.dumps({"jobid": job.id, "name": job.name, "folder": job.folder}),
            flush=True,
        )
    wait_for_all(jobs)


def _build_run_options(args: argparse.Namespace) -> RunOptions:
    if args.every is not None:
        return RunOptions(args.folder, interval=timedelta(seconds=args.every))
    return RunOptions(args.folder, final=args.final or not args.folder)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return key, value


def _value(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--folder", help="where the job keeps tables and state, and resumes from"
    )
    common_parser.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of what is run, or a ${variable} of the files",
    )
    run_mode_group = common_parser.add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running"
    )
    run_mode_group.add_argument(
        "--final", action="store_true", help="no input will follow the backlog"
    )

    parser = argparse.ArgumentParser(prog="sensorloom")
    subparsers = parser.add_subparsers(required=True)
    list_parser = subparsers.add_parser(
        "list", help="name all jobs, reports and models"
    )
    list_parser.set_defaults(command=_list_command)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job, report or model"
    )
    run_parser.add_argument("name")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the platform's tables"
    )
    run_parser.add_argument(
        "--output", help="write the result here as Parquet, instead of showing it"
    )
    run_parser.set_defaults(command=_run_command)

    deploy_parser = subparsers.add_parser(
        "deploy", parents=[common_parser], help="start or update declared jobs"
    )
    deploy_parser.add_argument(
        "files", nargs="+", help="YAML or JSON files of declarations"
    )
    deploy_parser.set_defaults(command=_deploy_command)

    submit_parser = subparsers.add_parser(
        "submit", parents=[common_parser], help="run a SQL script as one job"
    )
    submit_parser.add_argument(
        "script", help="the script's file, or - for standard input"
    )
    submit_parser.set_defaults(command=_submit_command)
    return parser
