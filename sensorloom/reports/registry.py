"""Reports that join readings with the component and account registry.

The registry grows with the fleet, so no broadcast hints are used. Spark broadcasts it while it is
below the session's auto-broadcast threshold, and otherwise splits partitions skewed by high-volume
components. Only ``reading_enrich`` forces a shuffle hash join, to avoid sorting its wide rows.
"""

from __future__ import annotations

import logging
import string
import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.documents import variant_to_text, json_to_variant_map
from sensorloom.functions.sql_function import literal
from sensorloom.functions.times import HOUR_MS, local_time, period_start
from sensorloom.operators.rows import with_column_computed_once, prepare_for_skew_join
from sensorloom.sources import platform
from sensorloom.sources.platform import COMPONENT_KEY, RECORD_ID
from sensorloom.workspace import generate_unique_path, store

__all__ = [
    "reading_enrich",
    "registry_reconcile",
    "unwatched_components",
    "value_band_join",
    "entity_hourly_pivot",
    "account_local_time",
    "json_field_lookup",
    "entity_collections",
    "component_name_cleanup",
]

PIVOT_KINDS = ("temperature", "humidity", "pressure", "power", "vibration")

_LOG = logging.getLogger(__name__)


def reading_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings with component and account data, dropping unregistered (aid, cid) pairs."""
    metrics = platform.read(spark, data_dir, "metrics")
    components = platform.read(spark, data_dir, "components")
    # Join the two small tables first so the readings are shuffled at most once.
    registry = components.join(platform.read(spark, data_dir, "accounts"), "aid")
    # Each task hashes its registry partition and streams the readings; sort-merge would sort them.
    return metrics.join(registry.hint("shuffle_hash"), list(COMPONENT_KEY)).select(
        *RECORD_ID,
        *COMPONENT_KEY,
        "on_ms",
        "raw_value",
        "kind",
        "entity_id",
        "account_name",
        "tier",
    )


def registry_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each (aid, cid) as 'active', 'silent' or 'unregistered'."""
    registered = platform.read(spark, data_dir, "components").withColumn(
        "known", F.lit(True)
    )
    reading_stats = (
        platform.filter_not_null(
            platform.read(spark, data_dir, "metrics"), *COMPONENT_KEY
        )
        .groupBy(*COMPONENT_KEY)
        .agg(F.count("*").alias("readings"), F.max("log_time").alias("last_time"))
    )
    return registered.join(reading_stats, list(COMPONENT_KEY), "full").selectExpr(
        *COMPONENT_KEY,
        """CASE WHEN known IS NULL THEN 'unregistered'
                WHEN readings IS NULL THEN 'silent'
                ELSE 'active' END AS presence""",
        "kind",
        "coalesce(readings, 0) AS readings",
        "last_time",
    )


def unwatched_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the components that have numeric readings but no enabled alert rule."""
    numeric_cids = (
        platform.filter_numeric(platform.read(spark, data_dir, "metrics"))
        .select("cid")
        .distinct()
    )
    rules = platform.read(spark, data_dir, "alert_rules")
    monitored_cids = rules.filter("enabled").select("cid").distinct()
    return (
        platform.read(spark, data_dir, "components")
        .join(monitored_cids, "cid", "left_anti")
        .join(numeric_cids, "cid", "left_semi")
        .select("cid", "aid", "kind")
    )


def value_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-join numeric readings to all matching value bands for their component's kind.

    Unmatched readings are kept with a null band.
    """
    readings = platform.filter_numeric(platform.read(spark, data_dir, "metrics"))
    kinds = platform.read(spark, data_dir, "components").select("cid", "kind")
    bands = (
        platform.read(spark, data_dir, "value_bands")
        .filter("NOT isnan(low_bound) AND NOT isnan(high_bound)")
        .withColumnRenamed("kind", "band_kind")
    )
    join_condition = F.expr("""kind = band_kind
           AND (low_bound IS NULL OR low_bound <= dvalue)
           AND (high_bound IS NULL OR dvalue < high_bound)""")
    with_bands = readings.join(kinds, "cid").join(bands, join_condition, "left")
    return with_bands.select(*RECORD_ID, "band_id", "band_name", "kind", "dvalue")


def entity_hourly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per machine and hour, with a mean value column per sensor kind."""
    sensors = platform.filter_not_null(
        platform.read(spark, data_dir, "components"), "entity_id"
    )
    hourly = (
        platform.to_time_series(platform.read(spark, data_dir, "metrics"))
        .groupBy("cid", period_start("on_ms", HOUR_MS).alias("hour_ms"))
        .agg(F.count("*").alias("n"), F.sum("dvalue").alias("total"))
    )
    mean_exprs = (
        F.expr(
            f"sum(total) FILTER (WHERE kind = '{k}') / sum(n) FILTER (WHERE kind = '{k}') AS {k}"
        )
        for k in PIVOT_KINDS
    )
    return (
        hourly.join(sensors.filter(F.col("kind").isin(*PIVOT_KINDS)), "cid")
        .groupBy("entity_id", "hour_ms")
        .agg(F.sum("n").alias("readings"), *mean_exprs)
    )


def with_zone_known_flag(accounts: DataFrame) -> DataFrame:
    """Add ``zone_known``: whether ``time_zone`` exactly matches an IANA name Spark supports."""
    zones = ", ".join(map(literal, sorted(zoneinfo.available_timezones())))
    is_supported = "try_make_timestamp(2000, 1, 1, 0, 0, 0, time_zone) IS NOT NULL"
    return accounts.withColumn(
        "zone_known", F.expr(f"{is_supported} AND time_zone IN ({zones})")
    )


def account_local_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each reading's event time to its account's local time zone.

    Time zones are validated first because an unknown one would fail the conversion. Affected
    accounts are written to ``<output_dir>/unknown_zones``, and their readings get a null local time.
    """
    accounts = with_zone_known_flag(platform.read(spark, data_dir, "accounts"))
    report_path = (
        f"{output_dir or generate_unique_path(spark, 'local-times')}/unknown_zones"
    )
    store(accounts.filter("time_zone IS NOT NULL AND NOT zone_known"), report_path)
    _LOG.info("Accounts with an unknown time zone are listed in %s", report_path)

    zones = accounts.selectExpr(
        "aid", "time_zone", "if(zone_known, time_zone, NULL) AS zone"
    )
    with_zones = platform.read(spark, data_dir, "metrics").join(zones, "aid", "left")
    local_ts = local_time("on_ms", "zone").alias("local_ts")
    return with_zones.select(*RECORD_ID, "on_ms", "time_zone", local_ts)


def json_field_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract id, status and a field for each of the entity's component kinds from each update."""
    components = platform.read(spark, data_dir, "components")
    kinds = components.groupBy("entity_id").agg(F.collect_set("kind").alias("kinds"))
    field_names = F.expr(
        "explode(array_union(array('id', 'status'), coalesce(kinds, array())))"
    )
    updates = platform.read(spark, data_dir, "entity_updates")
    with_kinds = updates.join(prepare_for_skew_join(kinds), "entity_id", "left")
    field_value = variant_to_text("try_element_at(members, field_name)")
    return (
        with_column_computed_once(with_kinds, "members", json_to_variant_map("doc"))
        .withColumn("field_name", field_names)
        .select(*RECORD_ID, "field_name", field_value.alias("field_value"))
    )


def entity_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each machine's sorted components, tags and kinds, and its first component's site."""
    per_kind = (
        platform.filter_not_null(
            platform.read(spark, data_dir, "components"), "entity_id"
        )
        .groupBy("entity_id", "kind")
        .agg(
            F.count("*").alias("n"),
            F.collect_list("cid").alias("cids"),
            F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags"),
            F.min(F.struct("cid", "site")).alias("first"),
        )
    )
    machines = per_kind.groupBy("entity_id").agg(
        F.expr("sort_array(flatten(collect_list(cids))) AS cids"),
        F.expr(
            "sort_array(array_compact(array_distinct(flatten(collect_list(tags))))) AS all_tags"
        ),
        F.expr(
            "sort_array(collect_list(nvl2(kind, struct(kind, n), NULL))) AS kind_counts"
        ),
        F.expr("min(first).site AS site"),
    )
    return machines.selectExpr(
        "entity_id",
        "cids",
        "all_tags",
        "get(all_tags, 0) AS first_tag",
        "kind_counts",
        "site.lat AS first_lat",
        "site.lon AS first_lon",
    )


def component_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise whitespace in manually entered names, and derive search keys from them."""
    clean_name = (
        r"nullif(trim(regexp_replace(component_name, r'[ \t\r\n\xA0]+', ' ')), '')"
    )
    serial = r"nullif(regexp_extract(clean_name, r'(?<![0-9])([0-9]++)\z'), '')"
    slug = "btrim(regexp_replace(clean_name, '[^A-Za-z0-9]+', '-'), '-')"
    cleaned = with_column_computed_once(
        platform.read(spark, data_dir, "components"), "clean_name", F.expr(clean_name)
    )
    return cleaned.withColumn("serial", F.expr(serial)).selectExpr(
        "cid",
        "clean_name",
        "length(clean_name) AS name_length",
        "substring_index(clean_name, ' ', 1) AS first_word",
        f"translate({slug}, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS slug",
        "lpad(serial, greatest(6, length(serial)), '0') AS serial_no",
        "md5(clean_name) AS name_md5",
    )
