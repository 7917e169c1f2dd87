"""Functions defined as SQL expressions so that they run inside the JVM."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_PARAMETER_PATTERN = re.compile(r":(\w+)")


def quoted(name: str) -> str:
    """Backtick-quote an identifier so that keywords, dots and hyphens are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class SqlFunction:
    """A SQL expression with typed parameters, referenced in the body as ``:name``.

    Calling it with SQL fragments, such as column names, returns a ``Column``. Once registered in a
    session, it is inlined into the statements that call it. To define a table function, set
    ``returns="TABLE(...)"`` and use a query as the body.
    """

    parameters: Mapping[str, str]
    returns: str
    body: str

    def sql(self, *arguments: str) -> str:
        """Return the SQL body with the arguments substituted for its placeholders."""
        bindings = {
            name: f"({argument})"
            for name, argument in zip(self.parameters, arguments, strict=True)
        }
        return (
            "("
            + _PARAMETER_PATTERN.sub(
                lambda match: bindings.get(match[1], match[0]), self.body
            )
            + ")"
        )

    def __call__(self, *arguments: str) -> Column:
        return F.expr(self.sql(*arguments))

    def register(self, spark: SparkSession, name: str) -> None:
        """Register this as a temporary SQL function. The name is case-insensitive."""
        signature = ", ".join(
            f"{quoted(param)} {data_type}"
            for param, data_type in self.parameters.items()
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}({signature}) "
            f"RETURNS {self.returns} RETURN {self.sql(*map(quoted, self.parameters))}"
        )
