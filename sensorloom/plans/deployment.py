"""Start, update and recover declared jobs.

All three use the same call, which deploys a statement set to the job's folder. The deployment
history in that folder determines what happens to the checkpointed state and offsets:

* unchanged statements resume from them, e.g. after a stop or a crash;
* changed statements with the ``savepoint`` strategy also resume, or are rejected if incompatible;
* changed statements with the ``none`` strategy begin a new run from their tables' start offsets.

Existing sink data and the checkpoints of previous runs are always preserved.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from pathlib import Path

from pyspark.sql import SparkSession

from sensorloom.plans.binding import BoundStatements
from sensorloom.plans.declarations import Declarations
from sensorloom.plans.sinks import StatementJob, WriteListener
from sensorloom.plans.statement_set import SAVEPOINT, StatementSet
from sensorloom.streaming.job import ONE_OFF, RunOptions
from sensorloom.workspace import Folder, generate_unique_path

_STATE_MISMATCH = re.compile(
    r"SCHEMA_NOT_COMPATIBLE|STREAMING_STATEFUL_OPERATOR_|sources in the checkpoint offsets"
)
_JOBS_BY_FOLDER: dict[str, DeployedJob] = {}


class IncompatibleUpdateError(RuntimeError):
    """Raised when an updated job is incompatible with its saved state, which is left intact."""


@dataclass
class _Run:
    """Metadata for one set of checkpoints and the job versions deployed against it."""

    number: int
    fingerprints: list[str] = field(default_factory=list)
    states: dict[str, list[str]] = field(default_factory=dict)
    offsets: dict[str, list[tuple[int, int]]] = field(default_factory=dict)


class DeployedJob(StatementJob):
    """A job with saved state. State type mismatches only surface in its first non-empty batch."""

    @property
    def failure(self) -> Exception | None:
        failure = super().failure
        if not _STATE_MISMATCH.search(str(failure)):
            return failure
        return IncompatibleUpdateError(
            f"{self.name} doesn't fit its saved state. Deploy the earlier version again, "
            f"or this one with the update strategy 'none'. Spark says: {failure}"
        )


def deploy(
    spark: SparkSession,
    statements: StatementSet,
    options: RunOptions = ONE_OFF,
    on_write: WriteListener | None = None,
) -> DeployedJob:
    """Start a statement set in ``options.folder``, replacing any job previously deployed there.

    The statements and their state compatibility are validated before the previous job is stopped.
    Batch inserts complete before this returns; call ``wait`` on the job for streaming inserts.
    """
    folder = Folder(
        spark, options.folder or generate_unique_path(spark, statements.name)
    )
    history = folder.names("deployment-")
    last_run = _Run(**folder.read_note(history[-1])) if history else _Run(0)
    preserve_state = statements.update_strategy == SAVEPOINT and last_run.fingerprints
    should_resume = preserve_state or statements.fingerprint in last_run.fingerprints
    run = last_run if should_resume else _Run(len(history) + 1)

    saved_offsets = {table: dict(pairs) for table, pairs in run.offsets.items()}
    bound = BoundStatements(spark, statements, saved_offsets)
    state_signatures = {sink.name: bound.state_of(sink) for sink in statements.sinks}
    if statements.fingerprint not in run.fingerprints:
        _check_state_compatibility(statements.name, run.states, state_signatures)

    if folder.path in _JOBS_BY_FOLDER:
        _JOBS_BY_FOLDER[folder.path].stop()
    run = replace(
        run,
        fingerprints=sorted({*run.fingerprints, statements.fingerprint}),
        states=state_signatures,
        offsets={
            table: list(offsets.items()) for table, offsets in bound.offsets.items()
        },
    )
    folder.write_note(f"deployment-{len(history):08d}.json", asdict(run))

    run_options = replace(options, folder=f"{folder.path}/run-{run.number}")
    job = _JOBS_BY_FOLDER[folder.path] = DeployedJob(
        bound, statements, run_options, on_write
    )
    try:
        job.start_sinks()
    except Exception:
        job.stop()
        # Roll back the run metadata so the previous version can be redeployed with its state.
        folder.write_note(f"deployment-{len(history) + 1:08d}.json", asdict(last_run))
        raise
    return job


def deploy_files(
    spark: SparkSession,
    paths: Iterable[str | Path],
    options: RunOptions = ONE_OFF,
    **variables: str,
) -> list[DeployedJob]:
    """Deploy each statement set in the given files to ``<folder>/<namespace>/<name>``."""
    statement_sets = Declarations.load(paths, **variables).statement_sets()
    folder = options.folder or generate_unique_path(spark, "jobs")
    return [
        deploy(spark, statements, replace(options, folder=f"{folder}/{name}"))
        for name, statements in statement_sets.items()
    ]


def find_job(job_id: str) -> DeployedJob:
    """Look up a job by ID among those this process has deployed and not since replaced."""
    for job in _JOBS_BY_FOLDER.values():
        if job.id == job_id:
            return job
    raise KeyError(f"there is no job {job_id}")


def _check_state_compatibility(
    job_name: str, saved: dict[str, list[str]], required: dict[str, list[str]]
) -> None:
    for sink, signature in saved.items():
        if sink not in required:
            raise IncompatibleUpdateError(
                f"{job_name} would lose its saved state for {sink}"
            )
        if required[sink] != signature:
            raise IncompatibleUpdateError(
                f"{job_name} saved {signature} for {sink}, but needs {required[sink]}"
            )
