"""Native Spark DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.workspace import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum number of Bloom filter blocks (rows of two longs), regardless of input size.
_SIEVE_CELLS = 1 << 20


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to shared storage and let Spark clean up its shuffle files."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP, None) is not None:
        return materialize(rows, label)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.unset(_SHUFFLE_CLEANUP)


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Hash a document's id and text. Used alongside the id to distinguish rows that share one."""
    return F.xxhash64("doc_id", "text")


def apply_bloom_filter(
    rows: DataFrame, key: Column, filter_keys: DataFrame, passing: bool = True
) -> DataFrame:
    """Keep rows whose key may be in the single-column ``filter_keys``, without shuffling ``rows``.

    There are no false negatives, but the filter size is bounded, so the false positive rate rises
    beyond roughly ten million keys. ``passing=False`` returns the rejected rows instead. Both key
    columns must have the same type.
    """

    def get_block_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(_SIEVE_CELLS))

    def get_bitmask(value: Column) -> Column:
        one = F.lit(1).cast("long")
        positions = (
            F.shiftright(F.xxhash64(value), shift).bitwiseAND(63)
            for shift in (40, 46, 52)
        )
        first, second, third = (
            F.call_function("shiftleft", one, pos.cast("int")) for pos in positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    block_col = unique_column_name(rows, "cell")
    bits_col = unique_column_name(rows, "bits")
    blocks = (
        filter_keys.toDF("key")
        .groupBy(get_block_index(F.col("key")).alias(block_col))
        .agg(F.bit_or(get_bitmask(F.col("key"))).alias(bits_col))
    )
    might_contain = (F.col(block_col) == get_block_index(key)) & (
        get_bitmask(key).bitwiseAND(F.bitwise_not(bits_col)) == 0
    )
    return rows.join(
        F.broadcast(blocks), might_contain, "left_semi" if passing else "left_anti"
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, name: str, how: str = "inner"
) -> DataFrame:
    """Join staged results, one per ``doc_id`` and ``row_key``, to documents as a struct ``name``.

    ``how`` is ``inner`` or ``left``. Only documents that pass a Bloom filter on the result keys are
    shuffled.
    """
    keys = results.select("row_key")
    nested_results = results.select(F.struct("*").alias(name))
    result = F.col(name)
    join_condition = (result["row_key"] == row_key()) & result["doc_id"].eqNullSafe(
        F.col("doc_id")
    )
    joined = apply_bloom_filter(documents, row_key(), keys).join(
        nested_results, join_condition, how
    )
    if how == "inner":
        return joined
    unmatched = apply_bloom_filter(documents, row_key(), keys, passing=False)
    return joined.union(unmatched.withColumn(name, F.lit(None)))


def with_global_rank(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add a zero-based global row number in the given order, without using a single partition."""
    partition_col = unique_column_name(rows, "part")
    id_col = unique_column_name(rows, "place")
    indexed = stage(
        rows.orderBy(*order).withColumns(
            {
                partition_col: F.spark_partition_id(),
                id_col: F.monotonically_increasing_id(),
            }
        ),
        "ranked",
    )
    # One row per partition, so both the unpartitioned window and the broadcast are bounded in size.
    partition_stats = indexed.groupBy(partition_col).agg(
        F.count("*").alias("rows"), F.min(id_col).alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy(partition_col)) - F.col("rows")
    offset_col = unique_column_name(rows, "shift")
    offsets = partition_stats.select(
        partition_col, (preceding_rows - F.col("first")).alias(offset_col)
    )
    ranked = indexed.join(F.broadcast(offsets), partition_col).withColumn(
        name, F.col(id_col) + F.col(offset_col)
    )
    return ranked.drop(partition_col, id_col, offset_col)


def document_sort_key() -> Column:
    """Return a sort key that orders documents by id (nulls last), breaking ties by `row_key`."""
    return F.struct(F.isnull("doc_id"), F.col("doc_id"), row_key())
