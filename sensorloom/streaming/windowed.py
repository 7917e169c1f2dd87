"""Event-time windows with exact distinct counts, which Spark's streaming aggregates refuse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import millis_to_timestamp_ntz
from sensorloom.operators.aggregates import Aggregates
from sensorloom.operators.rows import empty_dataframe
from sensorloom.streaming.event_time import (
    EVENT_TIME,
    TimeAttribute,
    event_ms,
    time_window,
    with_watermark,
)
from sensorloom.streaming.job import BatchHandler, Job


class WindowedAggregate:
    """Emits keys, window_start, window_end and the aggregates once, when a window closes.

    Spark's state store holds one partial aggregate per window, key and distinct value. All of a
    window's rows are emitted in the same micro-batch, which merges them into the final result.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        aggregates: Aggregates,
        clock: TimeAttribute,
        length_ms: int,
        slide_ms: int | None = None,
    ):
        self._keys = keys
        self._aggregates = aggregates
        watermarked_df = with_watermark(stream, clock.ms(stream), clock.delay_ms)
        self._by_value = (
            aggregates.with_values(watermarked_df, [EVENT_TIME, *keys])
            .groupBy(time_window(length_ms, slide_ms), *keys, *aggregates.values)
            .agg(F.count("*"), *aggregates.merges())
        )
        self.schema = self._totals(
            empty_dataframe(stream.sparkSession, self._by_value.schema)
        ).schema

    def start(self, job: Job, emit: BatchHandler) -> None:
        job.start(
            "main",
            self._by_value,
            lambda batch_df, token: emit(self._totals(batch_df), token),
        )

    def _totals(self, partial_aggs: DataFrame) -> DataFrame:
        window_bounds = (
            millis_to_timestamp_ntz(event_ms(f"window.{bound}")).alias(
                f"window_{bound}"
            )
            for bound in ("start", "end")
        )
        return (
            partial_aggs.groupBy("window", *self._keys)
            .agg(*self._aggregates.merges(), *self._aggregates.value_counts())
            .select(*self._keys, *window_bounds, *self._aggregates.results())
        )
