"""Row pattern matching: find consecutive rows of a key that match a sequence of named steps.

A step matches one row or a run of any length. Runs are first collapsed by an aggregation, so every
pattern spans a fixed number of *segments* and can be matched with sliced windows, even for hot
keys. A single row is represented as a run of length one, so a stream can merge new rows into a run
that is still open.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql_function import quoted
from sensorloom.operators.keyed import top_n_per_key
from sensorloom.operators.runs import number_runs, with_lead_rows
from sensorloom.workspace import materialize

_KIND = "_run_kind"
_FIRST = "_first_row"
_LAST = "_last_row"
_ROWS = "_run_rows"
_FITS, _OPEN = "_fits", "_open_piece"


@dataclass(frozen=True)
class PatternStep:
    """Matches one row or, if ``run`` is set, a maximal non-empty run meeting that SQL condition.

    Each match has one struct column per step, named after the step. It holds the row, or the run's
    ``first`` and ``last`` rows and its length in ``rows``. ``where`` is a SQL condition that can
    reference any of those structs.
    """

    name: str
    where: str = "true"
    run: str | None = None


class RowPattern:
    """Finds all matches of ``steps`` among the rows of each key. Matches may overlap.

    ``order`` must be unique within a key. Its first column is an integer timestamp, and ``within``
    is the maximum duration of a match. A row is assigned to the first run condition it satisfies,
    and then never matches a single-row step. Null is treated as a regular key value.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order: Sequence[str],
        steps: Sequence[PatternStep],
        within: int | None = None,
    ):
        if not steps or steps[-1].run:
            raise ValueError(
                "a pattern must end with a step of one row, as a run may still grow"
            )
        names = [name.lower() for name in (*keys, *(step.name for step in steps))]
        if len(set(names)) < len(names):
            raise ValueError("each step needs a name that no key or other step has")
        if within is not None and within < 0:
            raise ValueError("the time that a match may take must not be negative")
        self.keys = list(keys)
        self._steps = list(steps)
        self._within = within
        self._order = {
            f"_order_{i}": F.col(quoted(name)) for i, name in enumerate(order)
        }
        self._places = [f"_piece_{i}" for i in range(len(steps))]
        self._runs = list(dict.fromkeys(step.run for step in steps if step.run))

    def find(self, df: DataFrame) -> DataFrame:
        """Return the keys and a struct per step for every match in a batch."""
        return self.matches(self.collapsed(self.pieces(df, df.columns)))

    def pieces(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Convert each row to a single-row segment that exposes ``columns`` to the steps."""
        row_struct = F.struct(*map(quoted, columns))
        run_kinds = (F.when(F.expr(run), kind) for kind, run in enumerate(self._runs))
        return df.select(
            *self.keys,
            *(value.alias(name) for name, value in self._order.items()),
            F.coalesce(*run_kinds, F.lit(None).cast("int")).alias(_KIND),
            row_struct.alias(_FIRST),
            F.when(F.lit(False), row_struct).alias(_LAST),
            F.lit(1).cast("long").alias(_ROWS),
        )

    def collapsed(self, segments: DataFrame) -> DataFrame:
        """Merge the adjacent segments of each run. Single-row segments have a null last row."""
        if not self._runs:
            return segments
        numbered = number_runs(segments, self.keys, list(self._order), _KIND)
        numbered = materialize(numbered, "pattern-pieces")
        sort_key = F.struct(*self._order)
        row_count = F.sum(_ROWS)
        runs = (
            numbered.filter(F.col(_KIND).isNotNull())
            .groupBy(*self.keys, "run_no", _KIND)
            .agg(
                F.min(sort_key).alias("_position"),
                F.min_by(_FIRST, sort_key).alias(_FIRST),
                F.when(
                    row_count > 1, F.max_by(F.coalesce(_LAST, _FIRST), sort_key)
                ).alias(_LAST),
                row_count.alias(_ROWS),
            )
            .select(*self.keys, "_position.*", _KIND, _FIRST, _LAST, _ROWS)
        )
        return numbered.filter(F.col(_KIND).isNull()).drop("run_no").unionByName(runs)

    def matches(self, collapsed: DataFrame) -> DataFrame:
        return self._matching(
            with_lead_rows(collapsed, self.keys, list(self._order), self._places)
        )

    def matches_and_rest(self, collapsed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return `matches` and the pending segments, using a single sort.

        A segment is pending if too few segments follow it to complete a match.
        """
        candidates = with_lead_rows(
            collapsed, self.keys, list(self._order), self._places
        )
        pending_segment = F.when(
            F.col(self._places[-1]).isNull(), F.col(self._places[0])
        )
        evaluated = self._judged(candidates, pending_segment.alias(_OPEN))
        is_pending = F.isnotnull(_OPEN)
        results = materialize(
            evaluated.filter(F.col(_FITS) | is_pending), "pattern-matches"
        )
        pending = results.filter(is_pending).select(*self.keys, f"{_OPEN}.*")
        return results.filter(_FITS).drop(_FITS, _OPEN), pending

    def no_matches(self, segments: DataFrame) -> DataFrame:
        """Return an empty DataFrame with the schema of `matches`, without running a job.

        Invalid step conditions raise an error during analysis.
        """
        placeholders = segments.withColumns(
            {name: F.struct(*segments.columns) for name in self._places}
        )
        return self._matching(placeholders).limit(0)

    def unfinished(self, collapsed: DataFrame) -> DataFrame:
        """Return the last ``len(steps) - 1`` segments of each key.

        These are all that a future match can use, and too few to form a match on their own.
        """
        newest_first = [*map(F.desc, self._order)]
        return top_n_per_key(
            collapsed, self.keys, newest_first, len(self._steps) - 1
        ).drop("place")

    def _matching(self, candidates: DataFrame) -> DataFrame:
        return self._judged(candidates).filter(_FITS).drop(_FITS)

    def _judged(self, candidates: DataFrame, *extra_cols: Column) -> DataFrame:
        """Project each candidate's segments to step structs, and flag the candidates that match."""
        segments = [*map(F.col, self._places)]
        step_cols, is_eligible = [], F.lit(True)
        for step, segment in zip(self._steps, segments, strict=True):
            kind = self._runs.index(step.run) if step.run else None
            is_eligible &= segment.isNotNull() & segment[_KIND].eqNullSafe(kind)
            step_cols.append(
                (_to_run_struct(segment) if step.run else segment[_FIRST]).alias(
                    step.name
                )
            )
        if self._within is not None:
            time_col = next(iter(self._order))
            is_eligible &= (
                F.try_subtract(segments[-1][time_col], segments[0][time_col])
                <= self._within
            )
        is_match = F.col(_FITS)
        for step in self._steps:
            is_match &= F.expr(step.where)
        projected = candidates.select(
            *self.keys, *step_cols, *extra_cols, is_eligible.alias(_FITS)
        )
        return projected.withColumn(_FITS, is_match)


def _to_run_struct(segment: Column) -> Column:
    first = segment[_FIRST]
    last = F.coalesce(segment[_LAST], segment[_FIRST])
    return F.struct(
        first.alias("first"), last.alias("last"), segment[_ROWS].alias("rows")
    )
