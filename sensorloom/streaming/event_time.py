"""Watermarks and windows on epoch milliseconds.

Spark's initial watermark is 1970-01-01, so readings at or before the epoch are dropped even in a
job's first batch. Devices with an unset clock send exactly those timestamps. Event time is therefore
shifted forward 2,000 years, which preserves months, days and weekdays, and shifted back on output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType, TimestampType

from sensorloom.functions.numbers import floor_to
from sensorloom.functions.sql_function import quoted
from sensorloom.functions.times import DAY_MS, valid_epoch_ms, epoch_micros

EVENT_TIME = "event_time"
TIME = "_time_ms"

# Allowed lateness of the platform's readings, relative to the maximum event time seen.
WATERMARK_DELAY_MS = 5000

_SHIFT_MS = 730_485 * DAY_MS


@dataclass(frozen=True)
class TimeAttribute:
    """An event-time column (timestamp or epoch milliseconds) and its watermark delay."""

    column: str
    delay_ms: int = WATERMARK_DELAY_MS

    def ms(self, df: DataFrame) -> str:
        """Return a SQL expression for the event time, floored to epoch milliseconds."""
        if self._is_in_ms(df):
            return f"bigint({quoted(self.column)})"
        return f"{floor_to.sql(self.micros(df), '1000')} DIV 1000"

    def odd_micros(self, df: DataFrame) -> str:
        """Return a SQL expression for the sub-millisecond remainder, in microseconds."""
        return "0L" if self._is_in_ms(df) else f"pmod({self.micros(df)}, 1000)"

    def micros(self, df: DataFrame) -> str:
        column = quoted(self.column)
        if self._is_in_ms(df):
            return f"try_multiply({column}, 1000L)"
        has_time_zone = isinstance(df.select(column).schema[0].dataType, TimestampType)
        return f"unix_micros({column})" if has_time_zone else epoch_micros.sql(column)

    def timed(self, df: DataFrame) -> DataFrame:
        """Add the ``TIME`` column and drop rows where it is null."""
        return df.withColumn(TIME, F.expr(self.ms(df))).filter(F.col(TIME).isNotNull())

    def _is_in_ms(self, df: DataFrame) -> bool:
        return isinstance(
            df.select(quoted(self.column)).schema[0].dataType, IntegralType
        )


def with_event_time(stream: DataFrame, ms: str) -> DataFrame:
    """Add ``event_time`` from an epoch-millisecond expression and drop rows where it is null."""
    event_time = F.expr(f"timestamp_millis({valid_epoch_ms.sql(ms)} + {_SHIFT_MS})")
    return stream.withColumn(EVENT_TIME, event_time).filter(f"{EVENT_TIME} IS NOT NULL")


def with_watermark(
    stream: DataFrame, ms: str, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Add ``event_time`` with a watermark that trails its maximum value by ``delay_ms``."""
    return with_event_time(stream, ms).withWatermark(
        EVENT_TIME, _format_duration(delay_ms)
    )


def repartition_by_period(
    df: DataFrame, keys: Sequence[str], period_ms: int
) -> DataFrame:
    """Repartition by key and ``event_time`` period.

    Spark runs partial aggregation in the scan task, which then holds every group in its files.
    Repartitioning first limits each task to its own share of the groups. Rows close in time stay
    together, while hot keys are spread across partitions.
    """
    return df.repartition(*keys, F.expr(f"unix_millis({EVENT_TIME}) DIV {period_ms}"))


def time_window(length_ms: int, slide_ms: int | None = None) -> Column:
    """Return a window column aligned to multiples of ``slide_ms``. Defaults to tumbling windows."""
    slide_ms = slide_ms or length_ms
    return F.window(
        EVENT_TIME, *map(_format_duration, (length_ms, slide_ms, _SHIFT_MS % slide_ms))
    )


def session(gap_ms: int) -> Column:
    """Return a ``session_window`` grouping column with an inactivity gap of ``gap_ms``."""
    return F.session_window(EVENT_TIME, _format_duration(gap_ms))


def event_ms(timestamp: str) -> str:
    """Return SQL converting a shifted event time, such as ``window.start``, back to epoch ms."""
    return f"unix_millis({timestamp}) - {_SHIFT_MS}"


def watermark_ms(query: StreamingQuery) -> int | None:
    """Return the watermark used by the query's last batch, or None if it had none."""
    iso_watermark = query.lastProgress and query.lastProgress.eventTime.get("watermark")
    if not iso_watermark:
        return None
    # Shifted timestamps can exceed year 9999, which numpy can parse but datetime cannot.
    shifted_ms = int(
        np.datetime64(iso_watermark.removesuffix("Z"), "ms").astype("int64")
    )
    return shifted_ms - _SHIFT_MS if shifted_ms else None


def _format_duration(ms: int) -> str:
    return f"{ms} milliseconds"
