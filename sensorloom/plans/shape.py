"""Inspect a streaming query's physical plan to determine how its output should be written."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorloom.functions.sql_function import quoted

_STATEFUL_OPERATOR_PATTERN = "StateStoreSave|SymmetricHashJoin|StreamingDeduplicate"
_ROW_WISE_OPERATORS = {
    "AdaptiveSparkPlan",
    "ArrowEvalPython",
    "BatchEvalPython",
    "EventTimeWatermark",
    "Filter",
    "Generate",
    "Project",
    "StreamingRelation",
    "Union",
}


def is_row_wise(df: DataFrame) -> bool:
    """Return whether each output row depends on a single input row."""
    operators = re.findall(r"^[-+:*()\d ]*([A-Z]\w+)", _plan(df), re.MULTILINE)
    return _ROW_WISE_OPERATORS.issuperset(operators)


def is_updating(df: DataFrame) -> bool:
    """Return whether the result depends on an aggregate value, so new rows update earlier ones."""
    return bool(re.search(r"functions=\[\w", _plan(df)))


def can_retract_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a key can be retracted, which update mode doesn't propagate to the sink.

    This happens when the set of keys depends on an aggregate value, as with a HAVING clause.
    """
    return is_updating(df.select(*map(quoted, keys)))


def is_stateful(df: DataFrame) -> bool:
    return bool(re.search(_STATEFUL_OPERATOR_PATTERN, _plan(df)))


def joins_streams(df: DataFrame) -> bool:
    return "SymmetricHashJoin" in _plan(df)


def drops_late_rows(df: DataFrame) -> bool:
    """Return whether state is keyed by a watermarked column (``-T<delay>ms`` in the plan)."""
    return bool(re.search(rf"({_STATEFUL_OPERATOR_PATTERN}).*-T\d+ms", _plan(df)))


def _plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``df.explain()``."""
    # A DataFrame returned directly by ``spark.sql`` isn't recognised as streaming yet.
    query_execution = df.select("*")._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(query_execution, "simple")
