"""Rolling time-window statistics whose cost doesn't depend on the number of rows per window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.series import MergeableAggregate, Series, greatest, total

_HEAD, _PROBE, _TAIL = 0, 1, 2


def with_rolling_statistics(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: Sequence[str],
    value: str,
    span: int,
) -> DataFrame:
    """Add span_count, span_sum and span_max of ``value`` over ``[time - span, time]``."""
    column = F.col(value)
    aggs = {
        "span_count": total(column.isNotNull().cast("long")),
        "span_sum": total(column),
        "span_max": greatest(column),
    }
    return with_rolling_aggregates(df, keys, time, tiebreak, [value], span, aggs)


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: Sequence[str],
    values: Sequence[str],
    span: int,
    aggs: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add rolling sums, minima or maxima of the ``values`` columns over ``[time - span, time]``.

    Spark recomputes every range frame from scratch, which is quadratic for a dense key. Instead,
    time is bucketed into blocks of length ``span``. A frame is then a prefix (head) of the row's
    block plus a suffix (tail) of the previous block, and both are running aggregates. Each row is
    exploded into three copies: one for its own block's prefix, a probe that reads the aggregates,
    and one for the suffix used by the next block. Rows with equal timestamps therefore get the
    same frame, even across slices.
    """
    other_cols = [
        name for name in df.columns if name not in (*keys, time, *tiebreak, *values)
    ]
    exploded = df.withColumn(
        "_role", F.explode(F.lit([_HEAD, _PROBE, _TAIL]))
    ).withColumns(
        {
            "_block": F.expr(
                f"{time} DIV {span} - int({time} % {span} < 0) + int(_role = {_TAIL})"
            ),
            "_phase": F.pmod(time, F.lit(span)),
            **{
                name: F.when(F.col("_role") == _PROBE, F.col(name))
                for name in other_cols
            },
        }
    )

    def build_role_aggs(label: str, role: int) -> dict[str, MergeableAggregate]:
        return {
            f"_{label}_{name}": replace(
                agg, value=F.when(F.col("_role") == role, agg.value)
            )
            for name, agg in aggs.items()
        }

    return (
        Series.of(exploded, [*keys, "_block"], ["_phase", "_role", *tiebreak])
        .running(**build_role_aggs("head", _HEAD))
        .remaining(**build_role_aggs("tail", _TAIL))
        .rows.filter(F.col("_role") == _PROBE)
        .select(
            *(name for name in df.columns if name not in aggs),
            *(
                a.merge(F.col(f"_head_{n}"), F.col(f"_tail_{n}")).alias(n)
                for n, a in aggs.items()
            ),
        )
    )
