"""Validation that a query can be recomputed independently for each scope."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark rewrites subqueries as joins only after predicate pushdown, so one pass isn't enough.
_OPTIMIZER_PASSES = 3


def validate_scope(
    query: Callable[..., DataFrame],
    inputs: Mapping[str, DataFrame],
    scope: Sequence[str],
    link: Sequence[str] = (),
) -> None:
    """Raise unless a scope's results depend only on its input rows and those ``link`` references.

    The check uses Catalyst's predicate pushdown. Each input is replaced by a union of in-scope and
    out-of-scope placeholders, and the result is filtered to that scope. The out-of-scope branch is
    pruned from the optimized plan only if the filter is pushed through every aggregate, window,
    join and limit. The query is never executed.
    """
    if not scope:
        return
    result = query(
        **{
            name: _build_placeholder_input(df, scope, link)
            for name, df in inputs.items()
        }
    )
    for name, value in _values(result, scope, 1).items():
        result = result.filter(F.col(name) == value)
    plan = result._jdf.queryExecution().analyzed()
    optimizer = result.sparkSession._jsparkSession.sessionState().optimizer()
    for _ in range(_OPTIMIZER_PASSES):
        plan = optimizer.execute(plan)
        if "LogicalRDD" not in plan.treeString():
            return
    raise ValueError(f"rows of the scope {list(scope)} depend on rows outside it")


def _build_placeholder_input(
    df: DataFrame, scope: Sequence[str], link: Sequence[str]
) -> DataFrame:
    if missing := {*scope, *link} - set(df.columns):
        raise ValueError(
            f"an input has no column {min(missing)} for the scope {list(scope)}"
        )
    spark = df.sparkSession
    schema = df.schema.toNullable()
    opaque_df = spark.range(1).select(
        F.from_json(F.col("id").cast("string"), schema).alias("row")
    )
    scope_values = _values(df, scope, 1)
    linked_values = _values(df, scope, 0)
    in_scope_df = opaque_df.select("row.*").withColumns(
        scope_values | dict(zip(link, linked_values.values(), strict=False))
    )
    out_of_scope_df = spark.createDataFrame([], schema).filter(
        ~_matches_values(scope_values)
    )
    if link:
        in_scope_df = in_scope_df.union(
            opaque_df.select("row.*").withColumns(linked_values)
        )
        out_of_scope_df = out_of_scope_df.filter(~_matches_values(linked_values))
    return in_scope_df.union(out_of_scope_df)


def _values(df: DataFrame, scope: Sequence[str], digit: int) -> dict[str, Column]:
    """Return a placeholder literal for each scope column.

    A year is tried first because it casts to string, numeric, date and timestamp types.
    """
    literals = (F.lit(f"200{digit}"), F.lit(str(digit)))
    types = {field.name: field.dataType for field in df.select(*scope).schema}
    return {
        name: F.coalesce(*(literal.try_cast(dtype) for literal in literals))
        for name, dtype in types.items()
    }


def _matches_values(values: Mapping[str, Column]) -> Column:
    return reduce(
        and_, (F.col(name).eqNullSafe(value) for name, value in values.items())
    )
