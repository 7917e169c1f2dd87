"""Function registration for SQL statements and computed columns."""

from __future__ import annotations

import pkgutil
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.udtf import UserDefinedTableFunction

from sensorloom.functions.documents import json_field
from sensorloom.functions.numbers import finite_double
from sensorloom.functions.sql_function import SqlFunction
from sensorloom.functions.times import local_time

# Functions available to every declarative job and SQL script.
BUILT_IN_FUNCTIONS = {
    "epoch2sql": local_time,
    "getJsonField": json_field,
    "finite_double": finite_double,
    "proctime": SqlFunction({}, "TIMESTAMP_LTZ", "current_timestamp()"),
}


def register_built_ins(spark: SparkSession, sql: str | None = None) -> None:
    """Register all built-in functions, or only those whose names appear in ``sql``.

    Existing session functions with the same name are not replaced.
    """
    for name, function in BUILT_IN_FUNCTIONS.items():
        is_required = sql is None or name.lower() in sql.lower()
        if is_required and not spark.catalog.functionExists(name):
            function.register(spark, name)


def register_function(
    spark: SparkSession, name: str, definition: Mapping[str, Any]
) -> None:
    """Register a user-defined scalar, aggregate or table function under ``name``.

    The definition provides either ``parameters``, ``returns`` and a SQL ``body``, or a Python
    ``factory`` as ``module:callable``. The factory must return a ``SqlFunction`` or a PySpark UDF
    or UDTF. SQL bodies may call the built-in functions.
    """
    if "factory" in definition:
        function = pkgutil.resolve_name(definition["factory"])()
    else:
        parameters = definition.get("parameters") or {}
        function = SqlFunction(parameters, definition["returns"], definition["body"])
    if isinstance(function, SqlFunction):
        register_built_ins(spark, function.body)
        function.register(spark, name)
    elif isinstance(function, UserDefinedTableFunction):
        spark.udtf.register(name, function)
    else:
        spark.udf.register(name, function)
