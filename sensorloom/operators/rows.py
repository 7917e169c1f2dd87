"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorloom.functions.sql_function import quoted


def with_column_computed_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed payload, without re-evaluating it downstream.

    Catalyst inlines a projected expression into every filter that it pushes down. Wrapping it in a
    generator prevents that, while filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def with_non_null_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and drop the rows where it is null."""
    return with_column_computed_once(rows, name, expr).filter(F.col(name).isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to skewed data on its grouping keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate on the join keys doesn't, because it is already partitioned by them.
    """
    return aggregated.hint("rebalance")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_other_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
