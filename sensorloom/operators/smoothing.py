"""Exponential smoothing over the full history of each key.

Each output depends on the previous one, which no window function can express. Spark slices and
sorts the rows, then a vectorised prefix scan processes each partition one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.operators.rows import join_null_safe
from sensorloom.operators.series import IS_SLICED, SLICE, Series


def with_exponential_smoothing(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    alpha: float,
) -> DataFrame:
    """Add ``smoothed``, the exponentially weighted moving average of ``value_col`` per key.

    It starts at the key's first value and is updated as ``alpha * value + (1 - alpha) * smoothed``.
    """
    if not 0 < alpha <= 1:
        raise ValueError("the smoothing weight must lie in (0, 1]")
    series = Series.of(df, keys, order)
    decay = 1 - alpha
    is_first_row = F.col("_opens_slice") & (F.col(SLICE) == 0)
    flagged = series.sliced.withColumn(
        "_opens_slice", F.row_number().over(series.window()) == 1
    )
    terms = flagged.withColumns(
        {
            "_factor": F.when(F.col("_opens_slice"), 0.0).otherwise(float(decay)),
            "smoothed": F.when(is_first_row, F.col(value_col)).otherwise(
                alpha * F.col(value_col)
            ),
        }
    )
    if series.cuts is not None:
        initial_levels = F.broadcast(
            _compute_initial_levels(terms.filter(IS_SLICED), series, decay)
        )
        carry_over = F.when(F.col("_opens_slice"), decay * F.col("_level"))
        terms = join_null_safe(
            terms, initial_levels, [*keys, SLICE], "left"
        ).withColumn("smoothed", F.col("smoothed") + F.coalesce(carry_over, F.lit(0.0)))
    return _solve_recurrence(terms, [*series.slice_key, *order]).select(
        *df.columns, "smoothed"
    )


def _compute_initial_levels(
    terms: DataFrame, series: Series, decay: float
) -> DataFrame:
    """Return the initial smoothed level of each slice.

    A slice of n rows is equivalent to one row with factor ``decay ** n`` and the slice's own final
    level as its term, so the same recurrence can be solved over the slices of a key.
    """
    keys = series.keys
    rows_after = (
        F.row_number().over(series.window().orderBy(*map(F.desc, series.order))) - 1
    )
    slice_summaries = (
        terms.withColumn(
            "_left_over", F.col("smoothed") * F.pow(F.lit(decay), rows_after)
        )
        .groupBy(*keys, SLICE)
        .agg(
            F.pow(F.lit(decay), F.count("*")).alias("_factor"),
            F.sum("_left_over").alias("smoothed"),
        )
    )
    has_previous = F.row_number().over(Window.partitionBy(*keys).orderBy(SLICE)) > 1
    slice_terms = slice_summaries.withColumn(
        "_factor", F.when(has_previous, F.col("_factor")).otherwise(0.0)
    )
    return _solve_recurrence(slice_terms, [*keys, SLICE]).selectExpr(
        *keys, f"{SLICE} + 1 AS {SLICE}", "smoothed AS _level"
    )


def _solve_recurrence(terms: DataFrame, order: Sequence[str]) -> DataFrame:
    """Solve the linear recurrence ``smoothed[i] += _factor[i] * smoothed[i - 1]``.

    Each series must be contained in one partition and start with a factor of 0.
    """

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = 0.0
        for batch in filter(len, batches):
            factor, term = (
                np.array(batch[name], copy=True) for name in ("_factor", "smoothed")
            )
            term[0] += factor[0] * level
            offset = 1
            while offset < len(term):
                term[offset:] += factor[offset:] * term[:-offset]
                factor[offset:] = factor[offset:] * factor[:-offset]
                offset *= 2
            level = term[-1]
            col_index = batch.schema.get_field_index("smoothed")
            yield batch.set_column(
                col_index, batch.schema.field(col_index), pa.array(term)
            )

    return terms.sortWithinPartitions(*order).mapInArrow(solve_partition, terms.schema)
