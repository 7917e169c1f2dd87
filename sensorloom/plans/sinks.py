"""Write each sink of a statement set using the cheapest strategy that gives exact results.

* Inserts that Spark can stream without retracting keys run as a dedicated streaming query.
* Row-wise inserts into an upsert sink are evaluated per micro-batch, in log order.
* Other inserts into an upsert sink are recomputed, and only the changes are written.
* Inserts that read an operator view are evaluated on each micro-batch of its output.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.keyed import last_per_key
from sensorloom.plans.binding import VALIDATION_ERRORS, BoundStatements
from sensorloom.plans.shape import drops_late_rows, can_retract_keys
from sensorloom.plans.statement_set import SCOPE_SETTING, StatementSet
from sensorloom.sources.table import Table
from sensorloom.sources.topics import CHANGE_ORDER, write_rows
from sensorloom.streaming.job import Job, RunOptions
from sensorloom.streaming.views import (
    InputBatchHandler,
    MaterializedView,
    start_multi_input_query,
)

# Called with the sink name after each write, before progress is checkpointed.
WriteListener = Callable[[str], None]

_LOG = logging.getLogger(__name__)


class StatementJob(Job):
    """A job that runs the queries of one statement set."""

    def __init__(
        self,
        bound: BoundStatements,
        statements: StatementSet,
        options: RunOptions,
        on_write: WriteListener | None = None,
    ):
        super().__init__(bound.session, statements.name, options)
        self.statements = statements
        self._bound = bound
        self._on_write = on_write
        self._windowed_tables: set[str] = set()

    def start_sinks(self) -> None:
        sinks_by_operator = defaultdict(list)
        for sink in self.statements.sinks:
            with self._bound.blaming_inserts(sink):
                if operator := self._bound.operator_of(sink):
                    sinks_by_operator[operator].append(sink)
                elif not self._start_directly(sink):
                    inputs = self._bound.inputs_of(sink)
                    start_multi_input_query(
                        self, sink.name, inputs, self._per_batch(sink)
                    )
        for name, sinks in sinks_by_operator.items():
            operator = self._bound.operators[name].operator
            operator.start(self.within(name), partial(self._write_output, name, sinks))
        for name in sorted(self._windowed_tables):
            self._set_aside_before_1970(self.statements.table(name))

    def _write_output(
        self, name: str, sinks: Sequence[Table], df: DataFrame, token: str
    ) -> bool:
        written = [
            self._write(s, self._bound.evaluate(s, {name: df}), token) for s in sinks
        ]
        return any(written)

    def _write(self, sink: Table, df: DataFrame, token: str) -> bool:
        written = write_rows(sink, df, token)
        if self._on_write:
            self._on_write(sink.name)
        return written

    def _start_directly(self, sink: Table) -> bool:
        """Write Spark's output directly to the sink. Return False if that isn't possible."""
        try:
            df = self._bound.stream_for(sink)
            if not df.isStreaming:
                self._write(sink, df, self._bounded_token())
            elif not sink.is_upsert:
                self.start(sink.name, df, partial(self._write, sink))
            elif self._bound.is_row_wise(sink) or can_retract_keys(
                df, sink.primary_key
            ):
                return False
            else:
                self.start(sink.name, df, partial(self._write, sink), mode="update")
        except VALIDATION_ERRORS as error:
            if not sink.is_upsert or not self._bound.inputs_of(sink):
                raise
            _LOG.debug("Spark can't stream the inserts into %s: %s", sink.name, error)
            return False
        watermarked = {
            table.name for table in self.statements.sources if table.watermark
        }
        if watermarked and df.isStreaming and drops_late_rows(df):
            append_only = (
                name
                for name, src in self._bound.inputs_of(sink).items()
                if not src.keys
            )
            self._windowed_tables |= watermarked.intersection(append_only)
        return True

    def _bounded_token(self) -> str:
        """Return the idempotency token for a bounded insert.

        A batch job inserts on every deployment; a resumed streaming job doesn't insert again.
        """
        if not self.statements.is_streaming:
            return self.id
        return uuid.uuid5(
            uuid.NAMESPACE_URL, f"{self.folder}/{self.statements.fingerprint}"
        ).hex

    def _set_aside_before_1970(self, table: Table) -> None:
        """Quarantine rows with an event time before 1970.

        Spark's watermark starts at the Unix epoch, so SQL windows and joins drop these rows.
        """
        df = self._bound.before_1970(table)
        query_name = f"{table.name}-before-1970"
        quarantine = self.table(query_name, df.schema)

        def quarantine_batch(batch: DataFrame, token: str) -> None:
            if quarantine.commit(batch, token) and (
                count := quarantine.read_commit(token).count()
            ):
                _LOG.warning(
                    "%d rows are too old for a watermark; see %s",
                    count,
                    quarantine.path,
                )

        self.start(query_name, df, quarantine_batch)

    def _per_batch(self, sink: Table) -> InputBatchHandler:
        return (
            self._row_wise(sink)
            if self._bound.is_row_wise(sink)
            else self._recomputing(sink)
        )

    def _row_wise(self, sink: Table) -> InputBatchHandler:
        inputs = self._bound.inputs_of(sink)

        def append(batches: Mapping[str, DataFrame], token: str) -> None:
            df = self._bound.evaluate(sink, {name: batches[name] for name in inputs})
            self._write(sink, df, token)

        def upsert_latest(batches: Mapping[str, DataFrame], token: str) -> None:
            sorted_batches = {
                name: batches[name].orderBy(*CHANGE_ORDER) for name in inputs
            }
            df = self._bound.evaluate(sink, sorted_batches)
            numbered = df.withColumn("_n", F.monotonically_increasing_id())
            self._write(sink, last_per_key(numbered, sink.primary_key, ["_n"]), token)

        return upsert_latest if sink.is_upsert else append

    def _recomputing(self, sink: Table) -> InputBatchHandler:
        scope = self.statements.refresh_scope(sink)
        if not scope:
            _LOG.warning(
                "Every batch recomputes all of %s; see %s*", sink.name, SCOPE_SETTING
            )
        view = MaterializedView(
            self,
            sink.name,
            self._bound.inputs_of(sink),
            lambda **input_dfs: self._bound.evaluate(sink, input_dfs),
            sink.primary_key,
            scope,
            self.statements.refresh_link(sink),
        )

        def refresh(batches: Mapping[str, DataFrame], token: str) -> None:
            view.refresh(batches, token)
            self._write(sink, view.result.read_commit(token), token)

        return refresh
