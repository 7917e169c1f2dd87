"""Count-based set and multiset operations that avoid skew from heavily duplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 100_000


def count_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with its count on each side, as ``in_left`` and ``in_right``."""
    tagged_left = left.withColumn("_left", F.lit(True))
    combined = tagged_left.unionByName(right.withColumn("_left", F.lit(False)))
    return combined.groupBy(*left.columns).agg(
        F.count_if("_left").alias("in_left"),
        F.count_if(~F.col("_left")).alias("in_right"),
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Large counts are split into chunks, which are repartitioned across tasks before being exploded.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.filter(f"{count_col} > 0")
        .withColumn(
            "_done", F.expr(f"explode(sequence(0L, {count_col} - 1L, {chunk}L))")
        )
        .repartition(num_partitions, *df.columns, "_done")
        .withColumn(
            "_copy",
            F.expr(f"explode(sequence(1L, least({count_col} - _done, {chunk}L)))"),
        )
        .drop(count_col, "_done", "_copy")
    )
