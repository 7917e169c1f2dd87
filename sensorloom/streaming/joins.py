"""Stream-stream interval joins.

Each stream's watermark is its maximum event time minus ``delay_ms``, and the join uses the minimum
of the two. A row is evicted from state once that watermark passes its latest possible match.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql_function import quoted
from sensorloom.functions.times import MAX_EPOCH_MS
from sensorloom.operators.interval import IntervalJoin
from sensorloom.operators.rows import union_all
from sensorloom.streaming.event_time import (
    EVENT_TIME,
    WATERMARK_DELAY_MS,
    event_ms,
    with_event_time,
    with_watermark,
)
from sensorloom.streaming.job import Job

_FINAL_WATERMARK_MS = 2 * MAX_EPOCH_MS
_LEFT_TIME = "_left_time"
_RIGHT_TIME = "_right_time"


def inner_join(
    left: DataFrame,
    right: DataFrame,
    interval: IntervalJoin,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Inner join two streams, emitting each match as soon as both rows have arrived.

    Every row is shuffled and kept in state, matched or not. To keep rows small, event time is
    stored only in the watermarked column, and the millisecond columns are restored after the join.
    """
    left_ms = f"({event_ms(_LEFT_TIME)})"
    right_ms = f"({event_ms(_RIGHT_TIME)})"
    column_types = dict(left.dtypes + right.dtypes)
    restored_columns = {
        name: F.expr(ms_expr)
        for name, ms_expr in (
            (interval.left_time, left_ms),
            (interval.right_time, right_ms),
        )
        if column_types.get(name) == "bigint" and name not in interval.keys
    }
    joined_df = _joined(
        with_watermark(left, interval.left_time, delay_ms).drop(*restored_columns),
        with_watermark(right, interval.right_time, delay_ms).drop(*restored_columns),
        replace(interval, left_time=left_ms, right_time=right_ms),
        "inner",
        narrow=True,
    )
    return joined_df.withColumns(restored_columns).select(*map(quoted, column_types))


def left_outer_join(
    job: Job,
    left: DataFrame,
    right: DataFrame,
    interval: IntervalJoin,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Left outer join two streams, emitting unmatched left rows when they are evicted from state.

    If the job's input is final, a far-future sentinel advances the watermark to flush all rows.
    """
    sentinel_table = job.table("end_of_input", f"{EVENT_TIME} TIMESTAMP_LTZ")
    if job.options.final:
        end_df = job.spark.sql(
            f"SELECT timestamp_millis({_FINAL_WATERMARK_MS}) AS {EVENT_TIME}"
        )
        sentinel_table.commit(end_df, "end")
    end_of_input = sentinel_table.stream()

    def add_watermark(df: DataFrame, time_col: str) -> DataFrame:
        row = F.array(F.struct(*df.columns)).alias("row")
        # The sentinel advances the watermark, then inline() drops it because its array is null.
        return (
            union_all(
                [with_event_time(df, time_col).select(EVENT_TIME, row), end_of_input]
            )
            .withWatermark(EVENT_TIME, f"{delay_ms} milliseconds")
            .selectExpr(EVENT_TIME, "inline(slice(row, 1, 1))")
        )

    left = add_watermark(left, interval.left_time)
    right = add_watermark(right, interval.right_time)
    return _joined(left, right, interval, "left").drop(_LEFT_TIME, _RIGHT_TIME)


def _joined(
    left: DataFrame,
    right: DataFrame,
    interval: IntervalJoin,
    how: str,
    narrow: bool = False,
) -> DataFrame:
    # Spark uses this range condition on the watermarked columns to decide when to evict state.
    bound = f"""{_RIGHT_TIME} >= {_LEFT_TIME} + INTERVAL {interval.lower_ms} MILLISECONDS
            AND {_RIGHT_TIME} <= {_LEFT_TIME} + INTERVAL {interval.upper_ms} MILLISECONDS"""
    left = left.withColumnRenamed(EVENT_TIME, _LEFT_TIME)
    right = right.withColumnRenamed(EVENT_TIME, _RIGHT_TIME)
    return interval.join(left, right, how, bound, narrow)
