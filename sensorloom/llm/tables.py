"""Reader for the corpus tables: documents, labels, benchmark items and raw web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``<table>.parquet`` file or directory from any Spark-supported file system."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
