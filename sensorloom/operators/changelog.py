"""Operators on the changelog of an upsert table.

A changelog DataFrame has the table's columns plus a ``_deleted`` flag. Changes apply in a given
order, and each one upserts or deletes the row for its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql_function import quoted
from sensorloom.operators.keyed import last_per_key
from sensorloom.operators.series import Series

DELETED = "_deleted"


def snapshot(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the table state after applying all changes."""
    return last_per_key(changes, keys, order).filter(~F.col(DELETED)).drop(DELETED)


def with_retractions(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Convert upserts to a retract changelog, for consumers that must undo a key's previous row.

    The ``change`` column is 'insert', 'update_before', 'update_after' or 'delete'. 'update_before'
    and 'delete' rows carry the old ``values``. Deleting a nonexistent key emits no row.
    """
    images = changes.select(
        *keys, *order, F.when(~F.col(DELETED), F.struct(*values)).alias("new")
    )
    lagged = Series.of(
        images, keys, order, lambda window: {"old": F.lag("new").over(window)}
    ).rows
    return (
        lagged.selectExpr(
            *keys,
            *order,
            """stack(2, if(new IS NULL, 'delete', 'update_before'), old,
                        if(old IS NULL, 'insert', 'update_after'), new) AS (change, image)""",
        )
        .filter("image IS NOT NULL")
        .select(*keys, *order, "change", "image.*")
    )


def filter_changelog(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str], condition: Column
) -> DataFrame:
    """Return the changelog of the table filtered by ``condition``.

    A row that stops matching becomes a delete. Changes where neither the old nor the new row
    matches are dropped.
    """
    flagged = changes.withColumn(
        "_inside", ~F.col(DELETED) & condition.eqNullSafe(True)
    )
    lagged = Series.of(
        flagged, keys, order, lambda w: {"_was_inside": F.lag("_inside").over(w)}
    )
    return (
        lagged.rows.filter("_inside OR _was_inside")
        .withColumn(DELETED, ~F.col("_inside"))
        .drop("_inside", "_was_inside")
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minimal changelog that turns one snapshot of a keyed table into another."""
    row = F.struct(*map(quoted, new_df.columns))
    unioned = old_df.select(*map(quoted, keys), row.alias("_old")).unionByName(
        new_df.select(*map(quoted, keys), row.alias("_new")), allowMissingColumns=True
    )
    return (
        unioned.groupBy(*map(quoted, keys))
        .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
        .filter("_old IS DISTINCT FROM _new")
        .selectExpr("coalesce(_new, _old) AS _row", f"_new IS NULL AS {DELETED}")
        .select("_row.*", DELETED)
    )
