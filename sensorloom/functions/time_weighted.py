"""A time-weighted mean aggregate UDF for use in SQL statements."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def time_weighted_mean() -> Callable[..., Column]:
    """Return an aggregate UDF with the signature ``(time, value[, tiebreaker, ...])``.

    Each value is weighted by the time until the next one, so the last value has zero weight. The
    mean is null if the total duration is zero. Spark loads an entire group into memory for a Python
    aggregate, so apply ``operators.condense.downsample`` first if groups can be large.
    """

    def aggregate(*columns: pa.Array) -> np.float64:
        times, values, *tiebreakers = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        sort_indices = np.lexsort([*reversed(tiebreakers), times])
        weights = np.diff(times[sort_indices])
        return (
            values[sort_indices][:-1] @ weights / weights.sum()
            if weights.any()
            else None
        )

    return F.arrow_udf(aggregate, "double")
