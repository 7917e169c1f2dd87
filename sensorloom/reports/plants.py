"""Reports on the entity hierarchy, from machines up to whole plants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.hierarchy import find_roots, roll_up
from sensorloom.operators.keyed import last_per_key
from sensorloom.sources import platform
from sensorloom.sources.platform import EVENT_ORDER
from sensorloom.workspace import materialize

__all__ = ["entity_roots", "entity_subtree_rollup"]


def get_latest_parent_links(updates: DataFrame) -> DataFrame:
    """Return each entity as ``node`` with its latest ``parent`` (null if not a known entity)."""
    versions = platform.filter_not_null(updates, "entity_id", "on_ms")
    latest = last_per_key(
        versions.selectExpr("entity_id AS node", "parent_id", *EVENT_ORDER),
        ["node"],
        EVENT_ORDER,
    )
    entities = materialize(latest.select("node", "parent_id"), "entities")
    parents = entities.selectExpr("node AS parent")
    return entities.join(parents, F.expr("parent_id = parent"), "left").select(
        "node", "parent"
    )


def entity_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity to its root, or flag it if its ancestor chain contains a cycle."""
    roots = find_roots(
        get_latest_parent_links(platform.read(spark, data_dir, "entity_updates"))
    )
    return roots.selectExpr(
        "node AS entity_id", "root AS root_id", "depth", "root IS NULL AS cyclic"
    )


def entity_subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities, components and readings in each entity's subtree, including itself."""
    reading_stats = (
        platform.read(spark, data_dir, "metrics")
        .groupBy("cid")
        .agg(F.count("*").alias("readings"), F.max("on_ms").alias("newest_on_ms"))
    )
    entity_stats = (
        platform.read(spark, data_dir, "components")
        .join(reading_stats, "cid", "left")
        .groupBy(F.col("entity_id").alias("node"))
        .agg(
            F.count("*").alias("component_count"),
            F.sum("readings").alias("readings"),
            F.max("newest_on_ms").alias("newest_on_ms"),
        )
    )
    sum_cols = ["entity_count", "component_count", "readings"]
    links = get_latest_parent_links(platform.read(spark, data_dir, "entity_updates"))
    nodes = links.join(entity_stats, "node", "left").withColumn(
        "entity_count", F.lit(1).cast("long")
    )
    totals = roll_up(nodes.fillna(0, sum_cols), sum_cols, ["newest_on_ms"])
    return totals.withColumnRenamed("node", "entity_id")
