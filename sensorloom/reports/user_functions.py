"""Reports that call a team's own functions, which ``user_functions.yaml`` declares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.declarations import DECLARATIONS
from sensorloom.functions.registry import register_function
from sensorloom.functions.times import utc_date
from sensorloom.operators.condense import downsample
from sensorloom.operators.rows import with_non_null_column
from sensorloom.plans.declarations import Declarations
from sensorloom.sources import platform
from sensorloom.sources.platform import EVENT_ORDER

__all__ = [
    "user_scalar_unit_parser",
    "user_aggregate_time_weighted_mean",
    "user_table_entity_properties",
]


def register_packaged_function(spark: SparkSession, resource_name: str) -> None:
    """Register a packaged UDF under its declared name."""
    declarations = Declarations.load([DECLARATIONS / "user_functions.yaml"])
    for name, definition in declarations.functions([resource_name]).items():
        register_function(spark, name, definition)


def user_scalar_unit_parser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading with a scalar UDF that supports units and decimal commas."""
    register_packaged_function(spark, "parse-reading")
    return spark.sql(
        """SELECT log_partition, log_offset, raw_value, parseReading(raw_value) AS parsed_value
           FROM {metrics}""",
        metrics=platform.read(spark, data_dir, "metrics"),
    )


def user_aggregate_time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mean of readings per component and UTC date with a UDAF."""
    register_packaged_function(spark, "time-weighted-mean")
    readings = platform.to_time_series(platform.read(spark, data_dir, "metrics"))
    readings_with_date = with_non_null_column(readings, "utc_date", utc_date("on_ms"))
    # Spark can't mix Python UDAFs and built-in aggregates in one aggregation, so readings and
    # span_ms are computed over a window and used as grouping keys.
    return spark.sql(
        """SELECT cid, utc_date, readings, span_ms,
                  timeWeightedMean(on_ms, dvalue, point_no) AS weighted_mean
           FROM (SELECT * EXCEPT (readings),
                        sum(readings) OVER same_day AS readings,
                        max(on_ms) OVER same_day - min(on_ms) OVER same_day AS span_ms
                 FROM {points}
                 WINDOW same_day AS (PARTITION BY cid, utc_date))
           GROUP BY cid, utc_date, readings, span_ms""",
        points=downsample(
            readings_with_date, ["cid", "utc_date"], EVENT_ORDER, "dvalue"
        ),
    )


def user_table_entity_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each entity document into one row per property with a UDTF."""
    register_packaged_function(spark, "entity-properties")
    return spark.sql(
        """SELECT log_partition, log_offset, member_name, entity_id, member_type, member_value
           FROM {updates}, LATERAL entityProperties(doc)""",
        updates=platform.read(spark, data_dir, "entity_updates"),
    )
