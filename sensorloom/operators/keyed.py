"""Per-key deduplication and top-N selection."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions.sql_function import quoted


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order``.

    Partial aggregation shuffles only one row per key and task, even for hot keys. This also works
    on streams in update mode.
    """
    return _deduplicate_by_key(rows, keys, order, F.max, F.max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order``. See ``last_per_key``."""
    return _deduplicate_by_key(rows, keys, order, F.min, F.min_by)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
    agg_by_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in order
    ]
    row_struct = F.struct(*map(quoted, [*order, *value_cols]))
    # Comparing whole rows breaks ties and keeps state small, but maps and variants aren't orderable.
    if re.search(r"\b(map<|variant\b)", rows.schema.simpleString()):
        agg_expr = agg_by_fn(row_struct, F.struct(*map(quoted, order)))
    else:
        agg_expr = agg_fn(row_struct)
    deduplicated = rows.groupBy(*map(quoted, keys)).agg(agg_expr.alias("_row"))
    return deduplicated.select(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in rows.columns
        )
    )
