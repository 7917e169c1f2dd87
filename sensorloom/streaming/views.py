"""Incrementally maintained materialized views over updating tables.

Spark's streaming operators don't support retractions, so they can't aggregate, rank or join tables
with updates and deletes. Instead, every input is persisted as a table. Each micro-batch reruns the
query in batch mode for only the affected scopes, and applies the diff to the stored result as
upserts and deletes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.changelog import diff_snapshots
from sensorloom.operators.keyed import last_per_key
from sensorloom.operators.rows import join_null_safe, union_all
from sensorloom.sources.stored import AppendTable, KeyedTable
from sensorloom.streaming.job import Job, multiplex_streams, demultiplex_batch
from sensorloom.streaming.scope import validate_scope


@dataclass(frozen=True)
class ViewInput:
    """A table's changelog stream, where the last row per key by ``order`` is the current one.

    A row flagged ``_deleted`` deletes its key. Without ``keys``, the input is append-only.
    """

    stream: DataFrame
    keys: Sequence[str] = ()
    order: Sequence[str] = ()


# Processes one micro-batch, given the new rows for each input and the batch's token.
InputBatchHandler = Callable[[Mapping[str, DataFrame], str], None]


def start_multi_input_query(
    job: Job,
    query_name: str,
    inputs: Mapping[str, ViewInput],
    handler: InputBatchHandler,
) -> None:
    """Start a single streaming query in ``job`` that reads all the inputs."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        handler({label: demultiplex_batch(batch_df, label) for label in inputs}, token)

    job.start(
        query_name,
        multiplex_streams({label: source.stream for label, source in inputs.items()}),
        process_batch,
    )


class MaterializedView:
    """A keyed table that always equals ``query`` over the current rows of the inputs.

    ``scope`` lists key columns shared by the result and all inputs, such that result rows depend
    only on input rows with the same scope values. They may also depend on the scopes those rows
    reference through the ``link`` columns. A scope is rejected if this can't be verified. All
    tables are bucketed by the scope. Without a scope, every batch triggers a full recompute.
    """

    def __init__(
        self,
        job: Job,
        name: str,
        inputs: Mapping[str, ViewInput],
        query: Callable[..., DataFrame],
        keys: Sequence[str],
        scope: Sequence[str] = (),
        link: Sequence[str] = (),
    ):
        validate_scope_keys(scope, keys, inputs)
        self._job = job
        self._inputs = inputs
        self._tables = {
            label: _create_append_table(job, f"{name}-inputs/{label}", source, scope)
            for label, source in inputs.items()
        }
        self._steps = [
            _MaterializedStep(job, name, self._tables, query, keys, scope, link)
        ]

    @property
    def result(self) -> KeyedTable:
        return self._steps[-1].result

    def then(
        self,
        name: str,
        query: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        scope: Sequence[str],
    ) -> MaterializedView:
        """Chain an incrementally maintained query onto the current result, with a coarser scope.

        This lets a hot scope be pre-aggregated in buckets, so only the affected buckets are read.
        """
        upstream_tables = {"parts": self._steps[-1].read_by(scope)}
        self._steps.append(
            _MaterializedStep(
                self._job,
                name,
                upstream_tables,
                lambda parts: query(parts),
                keys,
                scope,
            )
        )
        return self

    def run(self) -> KeyedTable:
        """Run the job with this view as its only query."""
        start_multi_input_query(self._job, "main", self._inputs, self.refresh)
        self._job.wait()
        return self.result

    def refresh(self, input_batches: Mapping[str, DataFrame], token: str) -> None:
        """Apply one batch to the input tables, then refresh the result."""
        for label, source in self._inputs.items():
            df = input_batches[label]
            updates_df = (
                last_per_key(df, source.keys, source.order) if source.keys else df
            )
            self._tables[label].commit(updates_df, token)
        for step in self._steps:
            step.refresh(token)


def validate_scope_keys(
    scope: Sequence[str], keys: Sequence[str], inputs: Mapping[str, ViewInput]
) -> None:
    """Raise unless the scope is part of every key, so that no row can move between scopes."""
    for key_columns in (keys, *(source.keys or scope for source in inputs.values())):
        if not set(scope) <= set(key_columns):
            raise ValueError(
                f"the scope {list(scope)} isn't part of the key {list(key_columns)}"
            )


def bucket_by_key(key: str, num_buckets: int = 256) -> Column:
    """Hash ``key`` into a fixed number of buckets, as a ``part`` column for a finer scope."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).alias("part")


class _MaterializedStep:
    """A single query over stored tables, and its materialized result."""

    def __init__(
        self,
        job: Job,
        name: str,
        tables: Mapping[str, AppendTable],
        query: Callable[..., DataFrame],
        keys: Sequence[str],
        scope: Sequence[str],
        link: Sequence[str] = (),
    ):
        empty_inputs = {label: table.read_none() for label, table in tables.items()}
        validate_scope(query, empty_inputs, scope, link)
        self._tables = tables
        self._query = query
        self._scope = list(scope)
        self._link = list(link)
        self._result_by = partial(
            KeyedTable, job.spark, job.path(name), query(**empty_inputs).schema, keys
        )
        self.result = self._result_by(bucket_by=scope)
        if link:
            self._named = [f"_named_{column}" for column in scope]
            schema = self._references(empty_inputs.values()).schema
            self._referrers = AppendTable(
                job.spark, job.path(f"{name}-links"), schema, self._named
            )

    def read_by(self, scope: Sequence[str]) -> KeyedTable:
        """Bucket the result by a subset of this step's scope columns, for a downstream step."""
        if not set(scope) <= set(self._scope):
            raise ValueError(
                f"the scope {list(scope)} isn't part of the scope {self._scope}"
            )
        self.result = self._result_by(bucket_by=scope)
        return self.result

    def refresh(self, token: str) -> None:
        is_incremental = self._scope and self.result.tokens()
        changes = [
            t.read_commit(token)
            for t in self._tables.values()
            if is_incremental or self._link
        ]
        if self._link:
            self._referrers.commit(self._references(changes), token)
        affected_scopes = required_scopes = (
            self._scopes(changes, self._scope) if is_incremental else None
        )
        if is_incremental and self._link:
            referrers = self._referrers.read(among=affected_scopes.toDF(*self._named))
            affected_scopes = self._scopes([affected_scopes, referrers], self._scope)
            affected_inputs = (
                table.read(among=affected_scopes) for table in self._tables.values()
            )
            required_scopes = affected_scopes.union(
                self._scopes(affected_inputs, self._link)
            )
        new_df = self._query(
            **{
                label: table.read(among=required_scopes)
                for label, table in self._tables.items()
            }
        )
        if required_scopes is not affected_scopes:
            new_df = join_null_safe(new_df, affected_scopes, self._scope, "left_semi")
        old_df = self.result.read(among=affected_scopes)
        self.result.commit(diff_snapshots(old_df, new_df, self.result.keys), token)

    def _scopes(self, tables: Iterable[DataFrame], columns: Sequence[str]) -> DataFrame:
        return union_all(
            df.select(*columns).toDF(*self._scope) for df in tables
        ).distinct()

    def _references(self, tables: Iterable[DataFrame]) -> DataFrame:
        """Return the distinct pairs of referenced and referencing scopes.

        A stale reference is harmless: it only causes an extra refresh.
        """
        columns = [*self._named, *self._scope]
        pairs = union_all(
            df.select(*self._link, *self._scope).toDF(*columns) for df in tables
        )
        return pairs.dropna(subset=self._named).distinct()


def _create_append_table(
    job: Job, name: str, source: ViewInput, scope: Sequence[str]
) -> AppendTable:
    table_args = job.spark, job.path(name), source.stream.schema
    if source.keys:
        return KeyedTable(*table_args, source.keys, source.order, bucket_by=scope)
    return AppendTable(*table_args, bucket_by=scope)
