"""Order-sensitive stream processing: running totals, row patterns and as-of joins.

Spark's arbitrary stateful operators pass all of a key's rows to one Python call, which does not
scale to hot keys. Instead, each micro-batch goes through the sliced window operators, and each
key's state is stored as one summary row in a keyed table. Every table is read as of the start of
the batch and committed under the batch's token, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorloom.operators.rows import empty_dataframe
from sensorloom.sources.stored import AppendTable, BatchJournal, KeyedTable
from sensorloom.streaming.job import BatchHandler, Job
from sensorloom.workspace import materialize

CARRIED_STATE = "_carried"

# Takes new rows unioned with the state rows for their keys, which are flagged as ``_carried``.
# Returns the output and the updated state: one summary row per key, with the input's columns.
StatefulStep = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def make_stateful_handler(
    job: Job,
    schema: StructType,
    keys: Sequence[str],
    step: StatefulStep,
    sink: AppendTable,
) -> BatchHandler:
    """Return a handler that applies ``step`` to each batch and appends the output to ``sink``."""
    state_table = KeyedTable(
        job.spark, job.path("summaries"), schema, keys, bucket_by=keys
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        state = state_table.read(before=token, among=batch_df.select(*keys).distinct())
        new_df = batch_df.withColumn(CARRIED_STATE, F.lit(False))
        output, new_state = step(
            new_df.unionByName(state.withColumn(CARRIED_STATE, F.lit(True)))
        )
        sink.commit(output, token)
        state_table.commit(new_state, token)

    return process_batch


class EventTimeBuffer:
    """Buffers rows until the watermark passes them, so batches are emitted in event-time order.

    The watermark is the maximum ``time`` minus ``delay_ms``. For a union of streams,
    ``input_filters`` has one SQL predicate per input, and the slowest input sets the watermark.
    ``idle_ms`` limits how far an idle input can delay the watermark. Rows that arrive at or behind
    the watermark are written to the job's ``late`` table, unless they match ``late_exempt_filter``.

    A buffered row is written once, and read again only when the watermark reaches its commit.
    Each batch is read several times. Set ``is_costly`` to materialize it and avoid recomputation.
    """

    def __init__(
        self,
        job: Job,
        stream: DataFrame,
        time: str,
        delay_ms: int,
        input_filters: Sequence[str] = ("true",),
        idle_ms: int | None = None,
        late_exempt_filter: str = "false",
        is_costly: bool = False,
    ):
        self._job = job
        self._stream = stream
        self._time = time
        self._delay_ms = delay_ms
        self._inputs = input_filters
        self._idle_ms = idle_ms
        self._never_late = late_exempt_filter
        self._is_costly = is_costly
        self._held = job.table("held", stream.schema)
        initial_state = {
            "newest": [None] * len(input_filters),
            "watermark": None,
            "late_rows": 0,
            "waiting": {},
        }
        self._clocks = BatchJournal(job.spark, job.path("watermarks"), initial_state)
        self.late = job.table("late", stream.schema)

    @property
    def watermarks(self) -> tuple[int | None, int]:
        """The watermarks before (None if unset) and after the current batch, for handlers."""
        previous, current = self._clocks.last_step
        return previous["watermark"], current["watermark"]

    def start(self, handler: BatchHandler) -> None:
        """Start the query. If the job's input is final, flush the buffer when the job finishes."""
        is_final = self._job.options.final
        is_only_batch = is_final and self._job.is_new("main")
        self._job.start(
            "main", self._stream, partial(self._release, handler, is_only_batch)
        )
        if is_final:
            self._job.on_finish(partial(self._release_rest, handler))

    def run(self, handler: BatchHandler) -> None:
        self.start(handler)
        self._job.wait()

    def _release_rest(self, handler: BatchHandler) -> None:
        token, state = self._clocks.last
        if token and (state["waiting"] or token.endswith("-end")):
            empty_df = empty_dataframe(self._job.spark, self._held.schema)
            self._release(handler, True, empty_df, f"{token.removesuffix('-end')}-end")

    def _release(
        self, handler: BatchHandler, flush_all: bool, batch_df: DataFrame, token: str
    ) -> None:
        batch_df, get_stats = self._measured(batch_df)
        previous, current = self._clocks.decide(
            token, partial(self._advanced, flush_all, get_stats, token)
        )
        was_ready = self._passed_by(previous["watermark"])
        is_ready = self._passed_by(current["watermark"])
        is_late = self._is_late(previous)
        if current["late_rows"]:
            self.late.commit(batch_df.filter(is_late), token)
        if current["watermark"] is not None:
            ready_tokens = (
                t
                for t, (min_time, _) in previous["waiting"].items()
                if min_time <= current["watermark"]
            )
            buffered_df = self._held.read_commit(*ready_tokens).filter(
                f"NOT {was_ready}"
            )
            handler(
                batch_df.filter(f"NOT {is_late}")
                .unionByName(buffered_df)
                .filter(is_ready),
                token,
            )
        if token in current["waiting"]:
            self._held.commit(
                batch_df.filter(f"NOT {is_ready}").sortWithinPartitions(self._time),
                token,
            )

    def _measured(
        self, batch_df: DataFrame
    ) -> tuple[DataFrame, Callable[[], Sequence]]:
        """Return the batch to read and a callable that fetches its statistics.

        The statistics are the late row count, the minimum time and each input's maximum time.
        With ``is_costly``, they are observed while the batch is materialized, which saves a scan.
        """
        _, state = self._clocks.last
        stats = F.struct(
            F.expr(f"count_if({self._is_late(state)})"),
            F.expr(f"min({self._time})"),
            *(
                F.expr(f"max(if({predicate}, {self._time}, NULL))")
                for predicate in self._inputs
            ),
        ).alias("times")
        if not self._is_costly:
            return batch_df, lambda: batch_df.select(stats).first()["times"]
        observation = Observation()
        return (
            materialize(batch_df.observe(observation, stats), "ordered-batch"),
            lambda: observation.get["times"],
        )

    def _advanced(
        self,
        flush_all: bool,
        get_stats: Callable[[], Sequence],
        token: str,
        previous: dict,
    ) -> dict:
        """Return the next watermark state.

        ``waiting`` maps each commit that still has buffered rows to its event-time range.
        """
        late_count, min_time, *batch_max_times = get_stats()
        max_times = [
            _max_or_none(pair)
            for pair in zip(previous["newest"], batch_max_times, strict=True)
        ]
        fastest = _max_or_none(max_times)
        slowest = None if None in max_times else min(max_times)
        if self._idle_ms is not None and fastest is not None:
            slowest = _max_or_none([slowest, fastest - self._idle_ms])
        candidate = None if slowest is None else slowest - self._delay_ms
        watermark = _max_or_none(
            [previous["watermark"], fastest if flush_all else candidate]
        )
        batch_span = (
            {}
            if min_time is None
            else {token: [min_time, _max_or_none(batch_max_times)]}
        )
        spans = previous["waiting"] | batch_span
        pending = {
            t: span
            for t, span in spans.items()
            if watermark is None or span[1] > watermark
        }
        return {
            "newest": max_times,
            "watermark": watermark,
            "late_rows": late_count,
            "waiting": pending,
        }

    def _is_late(self, state: dict) -> str:
        return f"({self._passed_by(state['watermark'])} AND NOT ({self._never_late}))"

    def _passed_by(self, watermark: int | None) -> str:
        return "false" if watermark is None else f"({self._time} <= {watermark})"


def _max_or_none(values: Sequence[int | None]) -> int | None:
    return max((value for value in values if value is not None), default=None)
