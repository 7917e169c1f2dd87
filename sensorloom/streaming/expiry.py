"""Running aggregates with a state TTL for idle keys."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.numbers import floor_to
from sensorloom.functions.sql_function import quoted
from sensorloom.operators.aggregates import Aggregate, Aggregates
from sensorloom.operators.changelog import DELETED, diff_snapshots
from sensorloom.operators.keyed import last_per_key
from sensorloom.operators.rows import (
    join_null_safe,
    empty_dataframe,
    prepare_for_skew_join,
    union_all,
)
from sensorloom.sources.stored import BatchJournal, KeyedTable
from sensorloom.streaming.event_time import TimeAttribute
from sensorloom.streaming.job import BatchHandler, Job

MIN_RETENTION_SETTING = "spark.sensorloom.state.minIdleRetentionMs"
MAX_RETENTION_SETTING = "spark.sensorloom.state.maxIdleRetentionMs"

# Epoch-microsecond columns: a row's time, and its key's first and last time since the last reset.
_AT, _SINCE, _LAST = "_at", "_since", "_last"
_ARRIVED = "_arrived"
_MIN_TIME = -(2**63)


@dataclass(frozen=True)
class Retention:
    """Idle state is retained for at least ``min_ms`` and at most ``max_ms``. 0 means no limit."""

    min_ms: int = 0
    max_ms: int = 0

    def __post_init__(self) -> None:
        if self.min_ms < 0 or (self.max_ms and not 0 < self.min_ms <= self.max_ms):
            raise ValueError(
                "retention needs a positive minimum that isn't above its maximum"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Retention:
        settings = (MIN_RETENTION_SETTING, MAX_RETENTION_SETTING)
        return cls(*(int(spark.conf.get(setting, "0")) for setting in settings))


class ExpiringAggregate:
    """Aggregates each key's rows since its last state reset and emits the changed keys.

    ``clock`` names a time column, and rows must arrive in its order; without it, processing time is
    used. The job's ``state`` and ``values`` tables hold only unexpired keys. Each batch reads the
    state of its own keys and of keys due to expire, found by filtering on the stored timestamps.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        aggregates: Aggregates,
        retention: Retention,
        clock: str | None = None,
    ):
        self._keys = list(keys)
        self._aggregates = aggregates
        self._retention = retention
        self._by_wall_clock = clock is None
        time_us = (
            F.expr(TimeAttribute(clock).micros(stream))
            if clock
            else F.lit(0).cast("long")
        )
        self._stream = stream.withColumn(_AT, time_us).filter(F.col(_AT).isNotNull())
        self._empty = empty_dataframe(stream.sparkSession, self._stream.schema)
        zero_counts = {name: F.lit(0).cast("long") for name in aggregates.values}
        self._no_state = self._periods(self._empty).withColumns(zero_counts)
        self.schema = self._output(self._no_state).schema

    def start(self, job: Job, emit: BatchHandler) -> None:
        self.start_state(
            job, lambda state, token: emit(self._output(state.filter(_ARRIVED)), token)
        )

    def start_state(self, job: Job, emit: BatchHandler) -> None:
        """Start a query that emits changed state rows, flagging expired ones as deleted."""
        interval = job.options.interval
        retention = self._retention
        keys = self._keys
        if self._by_wall_clock and retention.max_ms and interval:
            # State past the minimum is only evicted when a batch runs, so trigger often enough.
            if interval > timedelta(milliseconds=retention.max_ms - retention.min_ms):
                raise ValueError(
                    "the job's interval must fit between minimum and maximum retention"
                )
        state_table = KeyedTable(
            job.spark, job.path("state"), self._no_state.schema, keys, bucket_by=keys
        )
        schema = self._last_seen(self._empty).schema
        value_keys = [*keys, *self._aggregates.values]
        values_table = KeyedTable(
            job.spark, job.path("values"), schema, value_keys, bucket_by=keys
        )
        clock_journal = BatchJournal(job.spark, job.path("clocks"), {"now": None})

        def process_batch(batch: DataFrame, token: str) -> None:
            old_clock, new_clock = clock_journal.decide(
                token, partial(self._advanced, batch)
            )
            if (now := new_clock["now"]) is None:
                return
            if self._by_wall_clock:
                batch = batch.withColumn(_AT, F.lit(now))
            affected_keys = batch.select(*keys)
            is_expired = F.col(_LAST) < new_clock["kept_from"]
            if old_clock["now"] is not None:
                is_newly_expired = is_expired & (F.col(_LAST) >= old_clock["kept_from"])
                expiry_candidates = state_table.read_changes(before=token).filter(
                    is_newly_expired
                )
                affected_keys = affected_keys.union(expiry_candidates.select(*keys))
            if affected_keys.isEmpty():
                return
            affected_keys = affected_keys.distinct()
            state = self._last_lives(
                batch, state_table.read(before=token, among=affected_keys)
            )
            state = state.withColumn(DELETED, is_expired)
            if self._aggregates.values:
                state = self._with_value_counts(
                    state, batch, values_table, affected_keys, token
                )
            state_table.commit(
                state.filter(f"{_ARRIVED} OR {DELETED}").to(state_table.schema), token
            )
            emit(state_table.read_commit(token), token)

        job.start(
            "main",
            job.ticking(self._stream) if self._by_wall_clock else self._stream,
            process_batch,
        )

    def _output(self, state: DataFrame) -> DataFrame:
        return state.select(*self._keys, *self._aggregates.results())

    def _advanced(self, batch: DataFrame, old_clock: dict) -> dict:
        """Advance the clock and the state retention cutoff."""
        now = (
            time.time_ns() // 1000
            if self._by_wall_clock
            else batch.agg(F.max(_AT)).first()[0]
        )
        if now is None:
            return old_clock
        now = now if old_clock["now"] is None else max(now, old_clock["now"])
        ttl_us = self._retention.min_ms * 1000
        return {"now": now, "kept_from": now - ttl_us if ttl_us else _MIN_TIME}

    def _is_idle(self, since: Column, until: Column) -> Column:
        ttl_us = self._retention.min_ms * 1000
        return since < until - ttl_us if ttl_us else F.lit(False)

    def _periods(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate into TTL-length periods, within which state cannot expire."""
        ttl_us = self._retention.min_ms * 1000
        period = floor_to(_AT, f"{ttl_us}L") if ttl_us else F.lit(0)
        time_bounds = F.min(_AT).alias(_SINCE), F.max(_AT).alias(_LAST)
        return (
            self._aggregates.with_parts(batch)
            .groupBy(*self._keys, period.alias("_period"))
            .agg(*self._aggregates.merges(), *time_bounds, F.lit(True).alias(_ARRIVED))
            .drop("_period")
        )

    def _last_lives(self, batch: DataFrame, old_state: DataFrame) -> DataFrame:
        """Merge periods into sessions split by idle gaps and return each key's latest session."""
        key_window = Window.partitionBy(*self._keys).orderBy(_SINCE, _LAST)
        previous_end = F.max(_LAST).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        time_bounds = F.min(_SINCE).alias(_SINCE), F.max(_LAST).alias(_LAST)
        sessions = (
            union_all(
                [self._periods(batch), old_state.withColumn(_ARRIVED, F.lit(False))]
            )
            .withColumn("_after_gap", self._is_idle(previous_end, F.col(_SINCE)))
            .withColumn("_life", F.count_if("_after_gap").over(key_window))
            .groupBy(*self._keys, "_life")
            .agg(
                *self._aggregates.merges(),
                *time_bounds,
                F.max(_ARRIVED).alias(_ARRIVED),
            )
        )
        return last_per_key(sessions, self._keys, ["_life"])

    def _last_seen(self, batch: DataFrame) -> DataFrame:
        values_df = self._aggregates.with_values(batch, [*self._keys, _AT])
        return values_df.groupBy(*self._keys, *self._aggregates.values).agg(
            F.max(_AT).alias(_AT)
        )

    def _with_value_counts(
        self,
        state: DataFrame,
        batch: DataFrame,
        table: KeyedTable,
        affected_keys: DataFrame,
        token: str,
    ) -> DataFrame:
        """Count the distinct values in each key's current session and evict all other values."""
        old_df = table.read(before=token, among=affected_keys)
        sessions = prepare_for_skew_join(state.select(*self._keys, _SINCE, DELETED))
        current_df = (
            join_null_safe(
                self._last_seen(batch).unionByName(old_df),
                sessions,
                self._keys,
                "inner",
            )
            .filter(F.col(_AT) >= F.col(_SINCE))
            .groupBy(*table.keys, DELETED)
            .agg(F.min(_AT).alias(_AT))
        )
        table.commit(
            diff_snapshots(
                old_df, current_df.filter(~F.col(DELETED)).drop(DELETED), table.keys
            ),
            token,
        )
        counts = current_df.groupBy(*self._keys).agg(*self._aggregates.value_counts())
        return join_null_safe(state, counts, self._keys, "inner")


class ExpiringLatestRows(ExpiringAggregate):
    """Keeps each key's latest row by ``order`` since its last state reset."""

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        retention: Retention,
        clock: str | None = None,
    ):
        fields = (
            quoted(name)
            for name in dict.fromkeys([*order, *stream.columns])
            if name not in keys
        )
        latest_row = Aggregate("row", "max", f"struct({', '.join(fields)})")
        super().__init__(stream, keys, Aggregates([latest_row]), retention, clock)

    def _output(self, state: DataFrame) -> DataFrame:
        return super()._output(state).select(*self._keys, "row.*")


def count_with_expiry(
    job: Job,
    stream: DataFrame,
    key: str,
    retention: Retention,
    clock: str | None = None,
) -> KeyedTable:
    """Run a job that counts each key's rows since its last state reset.

    Writes ``readings``, ``since_time``, ``last_time`` and ``expired`` to the ``counts`` table, which
    keeps a row for every key, even after expiry. See `ExpiringAggregate` for ``clock``.
    """
    df = stream.select(key, clock) if clock else stream.select(key)
    aggregates = Aggregates([Aggregate("readings", "count", "*")])
    schema = f"""{key} {stream.schema[key].dataType.simpleString()}, readings BIGINT,
        since_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ, expired BOOLEAN"""
    counts_table = KeyedTable(job.spark, job.path("counts"), schema, [key])
    time_columns = (
        F.expr(
            f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')"
        ).alias(name)
        for name, micros in (("since_time", _SINCE), ("last_time", _LAST))
    )
    columns = [
        key,
        *aggregates.results(),
        *time_columns,
        F.col(DELETED).alias("expired"),
    ]
    ExpiringAggregate(df, [key], aggregates, retention, clock).start_state(
        job, lambda state, token: counts_table.commit(state.select(*columns), token)
    )
    job.wait()
    return counts_table
