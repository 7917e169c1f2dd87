"""Aggregates computed from mergeable partial results, so that state can persist across batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.series import MergeableAggregate, greatest, least, total

COUNT_DISTINCT = "countDistinct"
FUNCTIONS = ("count", COUNT_DISTINCT, "sum", "avg", "min", "max")

_PARTIAL_AGGREGATES = {"avg": ("sum", "count"), COUNT_DISTINCT: ()}
_MERGE_FUNCTIONS = {"count": total, "sum": total, "min": least, "max": greatest}


@dataclass(frozen=True)
class Aggregate:
    """One of ``FUNCTIONS`` applied to a SQL expression, or to ``*`` for a row count.

    As a running aggregate, its window frame is the last ``rows`` rows, the last ``range_ms``
    (both bounds inclusive), or otherwise all rows up to the current row's time.
    """

    name: str
    function: str
    argument: str
    rows: int | None = None
    range_ms: int | None = None


class Aggregates:
    """A collection of aggregates, with their partial, merge and final aggregation steps."""

    def __init__(self, aggregates: Iterable[Aggregate]):
        self._all = list(aggregates)
        self._parts = {
            f"_{func}_{agg.name}": (func, agg.argument)
            for agg in self._all
            for func in _PARTIAL_AGGREGATES.get(agg.function, [agg.function])
        }
        self._values = {
            f"_value_{agg.name}": agg.argument
            for agg in self._all
            if agg.function == COUNT_DISTINCT
        }

    def __iter__(self) -> Iterator[Aggregate]:
        return iter(self._all)

    @property
    def parts(self) -> list[str]:
        return list(self._parts)

    @property
    def values(self) -> list[str]:
        """The columns in which `with_values` lays out the arguments of distinct counts."""
        return list(self._values)

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add the partial aggregate columns, initialized from each individual row."""

        def init_partial(func: str, argument: str) -> Column:
            value = F.lit(1) if argument == "*" else F.expr(argument)
            return value.isNotNull().cast("long") if func == "count" else value

        return df.withColumns(
            {name: init_partial(*spec) for name, spec in self._parts.items()}
        )

    def with_values(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Expand each row into one copy for its partials and one per count-distinct argument.

        Grouping by all the value columns then distributes a skewed group across many tasks.
        """
        copy_id = F.col("_copy")
        copy_ids = F.explode(F.lit(list(range(len(self._values) + 1))))
        values = enumerate(self._values.items(), 1)
        return (
            self.with_parts(df)
            .withColumn("_copy", copy_ids)
            .select(
                *passthrough_cols,
                *(
                    F.when(copy_id == 0, F.col(name)).alias(name)
                    for name in self._parts
                ),
                *(
                    F.when(copy_id == n, F.expr(argument)).alias(name)
                    for n, (name, argument) in values
                ),
            )
        )

    def folds(self) -> dict[str, MergeableAggregate]:
        return {
            name: _MERGE_FUNCTIONS[func](F.col(name))
            for name, (func, _) in self._parts.items()
        }

    def merges(self) -> list[Column]:
        """Return expressions that merge the partial aggregates, preserving column names."""
        return [
            agg.over_frame(agg.value).alias(name) for name, agg in self.folds().items()
        ]

    def value_counts(self) -> list[Column]:
        """Return expressions that count already deduplicated values, preserving column names."""
        return [F.count(name).alias(name) for name in self._values]

    def results(self) -> list[Column]:
        """Return the final aggregate expressions over merged partials and distinct counts."""
        overrides = {
            "avg": "try_divide(_sum_{0}, _count_{0})",
            COUNT_DISTINCT: "_value_{0}",
        }
        templates = {
            agg.name: overrides.get(agg.function, f"_{agg.function}_{{0}}")
            for agg in self
        }
        return [
            F.expr(template.format(name)).alias(name)
            for name, template in templates.items()
        ]
