"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.keyed import first_per_key
from sensorloom.operators.rows import join_null_safe, union_all
from sensorloom.sources.stored import KeyedTable
from sensorloom.streaming.event_time import TIME, TimeAttribute
from sensorloom.streaming.job import BatchHandler, Job
from sensorloom.streaming.ordered import EventTimeBuffer


def run_deduplication(
    job: Job,
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    emit: BatchHandler,
) -> None:
    """Emit one row per key: the first by ``order`` in the first batch that contains the key.

    ``dropDuplicates`` would keep an arbitrary row from that batch and shuffle every duplicate to
    the key's task. Here the state holds only the key and the timestamps of its first and last
    batch, which Spark preserves on replay. A key is new while the two are equal. The rows
    themselves bypass the state store and are matched with the new-key flag within their batch.
    """
    other_columns = [
        name for name in stream.columns if name not in keys and name not in order
    ]
    new_keys = (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
    )

    def emit_first_rows(batch: DataFrame, token: str) -> bool | None:
        flagged_df = batch.groupBy(*keys).agg(
            F.min("_row").alias("_row"), F.max("_is_new").alias("_new")
        )
        columns = (name if name in keys else f"_row.{name}" for name in stream.columns)
        return emit(flagged_df.filter("_new").select(*columns), token)

    packed_df = stream.select(*keys, F.struct(*order, *other_columns).alias("_row"))
    job.run(union_all([new_keys, packed_df]), emit_first_rows, mode="update")


class EventTimeDeduplicator:
    """Emits each key's first row by ``order`` once, after the watermark passes its event time.

    ``order`` must start with the event-time column. Only the emitted keys are kept in state.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        clock: TimeAttribute,
        order: Sequence[str],
    ):
        self.schema = stream.schema
        self._stream = clock.timed(stream)
        self._keys = list(keys)
        self._delay_ms = clock.delay_ms
        self._order = order

    def start(self, job: Job, emit: BatchHandler) -> None:
        keys = self._keys
        key_schema = self._stream.select(*keys).schema
        seen_table = KeyedTable(
            job.spark, job.path("seen"), key_schema, keys, bucket_by=keys
        )

        def process_batch(batch: DataFrame, token: str) -> None:
            seen_keys = seen_table.read(
                before=token, among=batch.select(*keys).distinct()
            )
            deduplicated_df = join_null_safe(
                first_per_key(batch, keys, self._order), seen_keys, keys, "left_anti"
            )
            emit(deduplicated_df.drop(TIME), token)
            seen_table.commit(deduplicated_df, token)

        EventTimeBuffer(job, self._stream, TIME, self._delay_ms).start(process_batch)
