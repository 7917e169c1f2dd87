"""Run detection (gaps and islands) and sequence matching over consecutive rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from sensorloom.operators.series import Series, total

RowCondition = Callable[[Column, Column | None], Column]


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state_col: str,
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``run_no``, which starts at 1 for each key and increments whenever ``state_col`` changes.

    For each column in ``following``, the next row's value is added as ``next_<column>``.
    """
    series = Series.of(
        df,
        keys,
        order,
        lambda window: {
            "_opens_run": ~F.lag(F.struct(state_col))
            .over(window)
            .eqNullSafe(F.struct(state_col)),
            **{f"next_{name}": F.lead(name).over(window) for name in following},
        },
    )
    return series.running(run_no=total(F.col("_opens_run").cast("long"))).rows.drop(
        "_opens_run"
    )


def with_lead_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Add the current row and the rows that follow it as structs, one per name in ``output_cols``.

    Structs beyond the key's last row are null.
    """
    row = F.struct(*(name for name in df.columns if name not in keys))

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead(row, i).over(window) if i else row
            for i, name in enumerate(output_cols)
        }

    return Series.of(
        df, keys, order, build_lead_columns, reach=len(output_cols) - 1
    ).rows


def match_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    conditions: Sequence[RowCondition],
    within: int,
) -> DataFrame:
    """Find consecutive rows of a key that satisfy ``conditions`` in order. Matches may overlap.

    Each condition receives the current and previous rows of the match as structs; for the first
    condition, the previous row is ``None``. The first column of ``order`` is the timestamp, and
    ``within`` is the maximum duration of a match. Returns the keys and the ``first_row`` and
    ``last_row`` structs.
    """
    if not conditions:
        raise ValueError("a sequence needs at least one condition")
    step_names = [f"_row_{i}" for i in range(len(conditions))]
    matches = with_lead_rows(df, keys, order, step_names)
    steps = [*map(F.col, step_names)]
    for condition, row, previous in zip(
        conditions, steps, [None, *steps[:-1]], strict=True
    ):
        matches = matches.filter(condition(row, previous))
    first, last = steps[0], steps[-1]
    is_within_limit = F.try_subtract(last[order[0]], first[order[0]]) <= within
    return matches.filter(is_within_limit).select(
        *keys, first.alias("first_row"), last.alias("last_row")
    )
