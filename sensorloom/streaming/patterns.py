"""Row pattern matching on a stream, in event-time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.patterns import RowPattern, PatternStep
from sensorloom.operators.rows import empty_dataframe
from sensorloom.sources.stored import KeyedTable
from sensorloom.streaming.event_time import TIME, TimeAttribute
from sensorloom.streaming.job import BatchHandler, Job
from sensorloom.streaming.ordered import EventTimeBuffer


class PatternMatches:
    """Emits each match of a `RowPattern` once, when the watermark has passed its last row.

    For a pattern of n steps, state is limited to n - 1 segments per key, regardless of run length.
    Rows with a null event time are dropped.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        steps: Sequence[PatternStep],
        clock: TimeAttribute,
        tiebreak: Sequence[str],
        within_ms: int | None = None,
    ):
        self._pattern = RowPattern(
            keys, [TIME, clock.column, *tiebreak], steps, within_ms
        )
        self._columns = stream.columns
        self._stream = clock.timed(stream)
        self._delay_ms = clock.delay_ms
        empty_df = empty_dataframe(stream.sparkSession, self._stream.schema)
        self._no_pieces = self._pattern.pieces(empty_df, self._columns)
        self.schema = self._pattern.no_matches(self._no_pieces).schema

    def start(self, job: Job, emit: BatchHandler) -> None:
        pattern, keys = self._pattern, self._pattern.keys
        schema = self._tails(self._no_pieces).schema
        state_table = KeyedTable(
            job.spark, job.path("tails"), schema, keys, bucket_by=keys
        )

        def process_batch(batch_df: DataFrame, token: str) -> None:
            state = state_table.read(
                before=token, among=batch_df.select(*keys).distinct()
            )
            prior_segments = state.select(*keys, F.inline("_tail"))
            segments = pattern.collapsed(
                pattern.pieces(batch_df, self._columns).unionByName(prior_segments)
            )
            matches, remaining_segments = pattern.matches_and_rest(segments)
            emit(matches, token)
            state_table.commit(self._tails(remaining_segments), token)

        EventTimeBuffer(job, self._stream, TIME, self._delay_ms).start(process_batch)

    def _tails(self, segments: DataFrame) -> DataFrame:
        keys = self._pattern.keys
        tail = F.collect_list(F.struct(*segments.drop(*keys).columns))
        return (
            self._pattern.unfinished(segments).groupBy(*keys).agg(tail.alias("_tail"))
        )
