"""Running aggregates per key in event-time order: the streaming equivalent of SQL ``OVER``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorloom.operators.aggregates import Aggregates
from sensorloom.operators.frames import with_rolling_aggregates
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.rows import (
    join_null_safe,
    empty_dataframe,
    prepare_for_skew_join,
    union_all,
)
from sensorloom.operators.series import IS_SLICED, Series
from sensorloom.sources.stored import KeyedTable, TimeIndex
from sensorloom.streaming.event_time import TIME, TimeAttribute
from sensorloom.streaming.job import BatchHandler, Job
from sensorloom.streaming.ordered import CARRIED_STATE, EventTimeBuffer
from sensorloom.workspace import materialize

# The length of a range frame in milliseconds, or None for an unbounded frame.
_Span = int | None

_IS_ROW = "_is_row"


@dataclass(frozen=True)
class _Batch:
    """A micro-batch's rows, with their partial aggregate columns, and its distinct keys.

    ``until`` is the inclusive upper bound on event time for this batch, and ``past_until`` is the
    bound for all earlier batches.
    """

    rows: DataFrame
    keys: DataFrame
    token: str
    past_until: int
    until: int


@dataclass(frozen=True)
class _FrameState:
    """Callbacks that persist a range frame's state between batches.

    ``recall`` loads the state that earlier batches stored for a batch's keys. ``store`` takes that
    state and the batch's summary, and saves what later batches need.
    """

    recall: Callable[[_Batch], DataFrame]
    store: Callable[[_Batch, DataFrame, DataFrame], None]


class RunningAggregates:
    """Emits each row with a non-null event time once, with the running aggregates for its key.

    Rows with the same timestamp share their range frames. Row frames are ordered by time and then
    ``tiebreak``. Both frame types retain only the state that later rows may need.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        aggregates: Aggregates,
        clock: TimeAttribute,
        tiebreak: Sequence[str],
    ):
        if aggregates.values:
            raise ValueError("running aggregates can't count distinct values")
        self._keys = list(keys)
        self._order = [TIME, clock.column, *tiebreak]
        self._aggregates = aggregates
        self._by_rows = Aggregates(agg for agg in aggregates if agg.rows)
        self._reach = max((agg.rows for agg in self._by_rows), default=0)
        self._by_span = {
            span: Aggregates(
                agg for agg in aggregates if not agg.rows and agg.range_ms == span
            )
            for span in (agg.range_ms for agg in aggregates if not agg.rows)
        }
        self._delay_ms = clock.delay_ms
        self._columns = stream.columns
        self._stream = aggregates.with_parts(clock.timed(stream))
        self._empty = empty_dataframe(stream.sparkSession, self._stream.schema)
        merged_df = self._empty.agg(
            *aggregates.merges(), F.first(F.struct(*self._columns)).alias("row")
        )
        self.schema = merged_df.select("row.*", *aggregates.results()).schema

    def start(self, job: Job, emit: BatchHandler) -> None:
        buffer = EventTimeBuffer(job, self._stream, TIME, self._delay_ms)
        tail_updaters = [self._tails(job)] if self._by_rows.parts else []
        state_stores = {
            span: self._recent(job, span) if span else self._totals(job)
            for span in self._by_span
        }

        def process_batch(batch_df: DataFrame, token: str) -> None:
            batch = self._batch(batch_df, token, *buffer.watermarks)
            states = {
                span: state_store.recall(batch)
                for span, state_store in state_stores.items()
            }
            cumulative_states = {
                span: state for span, state in states.items() if self._only_grows(span)
            }
            series = self._series(
                batch_df, [update(batch) for update in tail_updaters], cumulative_states
            )
            summary = (
                self._summary(batch, series.cuts if cumulative_states else None)
                if state_stores
                else None
            )
            for span, state_store in state_stores.items():
                state_store.store(batch, states[span], summary)
            result = (
                self._in_one_pass(series, summary, cumulative_states)
                if series
                else batch_df
            )
            for span, state in states.items():
                if span not in cumulative_states:
                    result = self._joined(
                        result, self._instants(batch_df, span), state, span
                    )
            emit(result.select(*self._columns, *self._aggregates.results()), token)

        buffer.start(process_batch)

    def _batch(
        self, df: DataFrame, token: str, previous_watermark: int | None, watermark: int
    ) -> _Batch:
        """Build a batch. Keys filter every state read, so materialize them if state may exist."""
        keys_df = df.select(*self._keys).distinct()
        if previous_watermark is None:
            return _Batch(df, keys_df, token, watermark, watermark)
        return _Batch(
            df, materialize(keys_df, "batch-keys"), token, previous_watermark, watermark
        )

    def _summary(self, batch: _Batch, slice_bounds: DataFrame | None) -> DataFrame:
        """Pre-aggregate a batch for all range frames in one scan.

        Hot keys keep one row per timestamp, flagged as ``IS_SLICED``. Other keys keep the
        timestamps that can fall in later batches' frames, plus one row for all earlier timestamps.
        """
        if slice_bounds is None:
            flagged_df = batch.rows.withColumn(IS_SLICED, F.lit(False))
        else:
            hot_keys = F.broadcast(
                slice_bounds.select(*self._keys, F.lit(True).alias(IS_SLICED))
            )
            flagged_df = join_null_safe(batch.rows, hot_keys, self._keys, "left")
        max_span = max(span or 0 for span in self._by_span)
        group_time = F.expr(
            f"if({IS_SLICED} OR {TIME} > {batch.until - max_span}, {TIME}, NULL)"
        )
        merge_exprs = (
            expr
            for aggregates in self._by_span.values()
            for expr in aggregates.merges()
        )
        grouped = flagged_df.groupBy(
            *self._keys, IS_SLICED, group_time.alias("_instant")
        )
        summary = grouped.agg(F.max(TIME).alias(TIME), *merge_exprs).drop("_instant")
        return materialize(summary, "batch-summary")

    def _only_grows(self, span: _Span) -> bool:
        """Return whether the span can be computed with cumulative frames, which run in linear time.

        Bounded spans qualify if they only have counts, since cumulative counts subtract exactly.
        """
        return not span or all(agg.function == "count" for agg in self._by_span[span])

    def _series(
        self,
        df: DataFrame,
        tails: Sequence[DataFrame],
        states: Mapping[_Span, DataFrame],
    ) -> Series | None:
        """Build an ordered series from the new rows and the prior state their frames need."""
        if not tails and not states:
            return None
        events_df = union_all(
            [df, *(tail.withColumn(CARRIED_STATE, F.lit(True)) for tail in tails)]
        )
        summaries = (
            state.withColumn(CARRIED_STATE, F.lit(True)) for state in states.values()
        )
        # Summaries sort before all event rows so they don't displace any from a row frame.
        combined_df = union_all(
            [events_df.withColumn(_IS_ROW, F.lit(True)), *summaries]
        )
        row_frame_fn = self._over_rows if tails else None
        return Series.of(
            combined_df, self._keys, [_IS_ROW, *self._order], row_frame_fn, self._reach
        )

    def _in_one_pass(
        self,
        series: Series,
        summary: DataFrame | None,
        states: Mapping[_Span, DataFrame],
    ) -> DataFrame:
        """Compute the row frames and the range frames in ``states`` with one shuffle of the rows.

        A hot key's range frames cross slice boundaries, so they are computed separately and joined.
        """
        is_new = F.col(CARRIED_STATE).isNull()
        unsliced_df = series.sliced.filter(~F.col(IS_SLICED))
        unsliced_df = unsliced_df.withColumns(
            self._over_time(series.window(), states)
        ).filter(is_new)
        if series.cuts is None:
            return unsliced_df

        def filter_to_hot_keys(df: DataFrame) -> DataFrame:
            hot_keys = F.broadcast(series.cuts.select(*self._keys))
            return join_null_safe(df, hot_keys, self._keys, "left_semi")

        sliced_df = series.sliced.filter(F.col(IS_SLICED) & is_new)
        for span, state in states.items():
            partial_aggs = summary.filter(IS_SLICED).select(*state.columns)
            sliced_df = self._joined(
                sliced_df, partial_aggs, filter_to_hot_keys(state), span
            )
        return unsliced_df.unionByName(sliced_df)

    def _over_rows(self, window: WindowSpec) -> dict[str, Column]:
        return {
            name: fold.over_frame(fold.value).over(window.rowsBetween(1 - agg.rows, 0))
            for agg in self._by_rows
            for name, fold in Aggregates([agg]).folds().items()
        }

    def _over_time(
        self, window: WindowSpec, spans: Iterable[_Span]
    ) -> dict[str, Column]:
        # Cast to decimal so that subtracting a span from the minimum time can't overflow.
        range_window = window.orderBy(F.col(TIME).cast("decimal(20)"))
        agg_columns = {}
        for span in spans:
            for name, fold in self._by_span[span].folds().items():
                value = fold.over_frame(fold.value)
                agg_columns[name] = value.over(
                    range_window.rangeBetween(Window.unboundedPreceding, 0)
                )
                if span:
                    expired = value.over(
                        range_window.rangeBetween(Window.unboundedPreceding, -span - 1)
                    )
                    agg_columns[name] -= F.coalesce(expired, F.lit(0))
        return agg_columns

    def _joined(
        self, df: DataFrame, partial_aggs: DataFrame, state: DataFrame, span: _Span
    ) -> DataFrame:
        """Aggregate one range frame per key and timestamp, and join the results back to ``df``."""
        partial_columns = self._by_span[span].parts
        folds = self._by_span[span].folds()
        combined_df = partial_aggs.unionByName(state)
        if span:
            merged_df = with_rolling_aggregates(
                combined_df, self._keys, TIME, [], partial_columns, span, folds
            )
        else:
            merged_df = Series.of(combined_df, self._keys, [TIME]).running(**folds).rows
        return join_null_safe(
            df.drop(*partial_columns), merged_df, [*self._keys, TIME], "inner"
        )

    def _instants(self, df: DataFrame, span: _Span) -> DataFrame:
        return df.groupBy(*self._keys, TIME).agg(*self._by_span[span].merges())

    def _per_key(self, job: Job, name: str, template_df: DataFrame) -> KeyedTable:
        return KeyedTable(
            job.spark,
            job.path(name),
            template_df.schema,
            self._keys,
            bucket_by=self._keys,
        )

    def _totals(self, job: Job) -> _FrameState:
        totals_table = self._per_key(job, "totals", self._instants(self._empty, None))

        def load_state(batch: _Batch) -> DataFrame:
            return totals_table.read(before=batch.token, among=batch.keys)

        def save_state(batch: _Batch, state: DataFrame, summary: DataFrame) -> None:
            combined_df = summary.select(*state.columns).unionByName(state)
            totals_df = combined_df.groupBy(*self._keys).agg(
                F.max(TIME).alias(TIME), *self._by_span[None].merges()
            )
            totals_table.commit(totals_df.to(state.schema), batch.token)

        return _FrameState(load_state, save_state)

    def _recent(self, job: Job, span: int) -> _FrameState:
        schema = self._instants(self._empty, span).schema
        time_index = TimeIndex(job.table(f"last-{span}-ms", schema), TIME)

        def load_state(batch: _Batch) -> DataFrame:
            state = time_index.read_between(
                batch.past_until - span, batch.past_until, batch.token
            )
            return join_null_safe(
                state, prepare_for_skew_join(batch.keys), self._keys, "left_semi"
            )

        def save_state(batch: _Batch, _: DataFrame, summary: DataFrame) -> None:
            retained_df = summary.filter(f"{TIME} > {batch.until - span}")
            time_index.commit(retained_df, batch.token, newest=batch.until)

        return _FrameState(load_state, save_state)

    def _tails(self, job: Job) -> Callable[[_Batch], DataFrame]:
        """Build a function that saves each key's latest rows and returns those saved previously."""

        def collect_tails(df: DataFrame) -> DataFrame:
            latest_df = top_n_per_key(
                df, self._keys, [*map(F.desc, self._order)], self._reach
            )
            tail = F.collect_list(F.struct(*self._order, *self._by_rows.parts))
            return latest_df.groupBy(*self._keys).agg(tail.alias("_tail"))

        tails_table = self._per_key(job, "tails", collect_tails(self._empty))

        def update_tails(batch: _Batch) -> DataFrame:
            state = tails_table.read(before=batch.token, among=batch.keys)
            prior_df = state.select(*self._keys, F.inline("_tail"))
            tails_table.commit(
                collect_tails(union_all([batch.rows, prior_df])), batch.token
            )
            return prior_df

        return update_tails
