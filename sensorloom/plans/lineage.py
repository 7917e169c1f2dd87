"""Build state signatures for a streaming query by tracing lineage to the declared columns.

Spark's state compatibility check only compares types, so it misses a change from min to max, a
different input column or a different window duration. These signatures are derived from the
analyzed plan, so aliases and filters don't affect them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame

# A plan or expression tree in Spark's JSON format: a list of nodes in pre-order.
Nodes = list[dict[str, Any]]


class Lineage:
    """Column-level lineage of a query. ``tables`` holds the declared column definitions."""

    def __init__(self, rows: DataFrame, tables: Mapping[str, Mapping[str, str]]):
        self._plan: Nodes = json.loads(
            rows.select("*")._jdf.queryExecution().analyzed().toJSON()
        )
        self._definitions: dict[int, Nodes] = {}
        self._declared: dict[int, str] = {}
        for index, node in enumerate(self._plan):
            self._definitions |= dict(_iter_column_definitions(node))
            name = (
                node["desc"]["identifier"]["table"]
                if _node_type(node) == "View"
                else None
            )
            if fields := tables.get(name):
                projected_cols = (column[0] for column in self._next_projection(index))
                self._declared |= {
                    _id(column): fields[column["name"]] for column in projected_cols
                }

    def state(self) -> list[str]:
        """Return signatures of grouping keys (exact) and aggregates (by function and columns)."""
        signatures = []
        for index, node in enumerate(self._plan):
            if _node_type(node) == "Distinct":
                signatures += map(self._described, self._next_projection(index))
            if _node_type(node) == "Aggregate":
                signatures += map(self._described, node["groupingExpressions"])
                calls = (
                    call
                    for expr in node["aggregateExpressions"]
                    for call in _iter_aggregate_calls(expr)
                )
                signatures += (
                    f"{_node_type(call[0]).lower()}({self._columns(call)})"
                    for call in calls
                )
        return signatures

    def joins(self) -> list[str]:
        """Return a signature for each join condition, listing the columns it references."""
        conditions = (
            node.get("condition") for node in self._plan if _node_type(node) == "Join"
        )
        return [
            f"join({self._columns(condition)})" for condition in conditions if condition
        ]

    def output(self) -> list[str]:
        """Return the exact signature of each output column."""
        return [self._described(column) for column in self._next_projection(0)]

    def _next_projection(self, start: int) -> list[Nodes]:
        projections = (
            node.get("projectList") or node.get("aggregateExpressions")
            for node in self._plan[start:]
        )
        return next(filter(None, projections))

    def _described(self, expression: Nodes) -> str:
        terms = [term for term, _ in self._traced(expression)]
        digest = hashlib.sha256(repr(terms).encode()).hexdigest()[:12]
        return (
            terms[0] if len(terms) == 1 else f"{digest} of {self._columns(expression)}"
        )

    def _columns(self, expression: Nodes) -> str:
        columns = (term for term, is_column in self._traced(expression) if is_column)
        return ", ".join(dict.fromkeys(columns))

    def _traced(self, expression: Nodes) -> Iterator[tuple[str, bool]]:
        """Resolve an expression to its declared columns, yielding ``(term, is_column)`` pairs."""
        for node, next_node in zip(expression, [*expression[1:], {}], strict=True):
            node_type = _node_type(node)
            is_noop_cast = node_type == "Cast" and node["dataType"] == next_node.get(
                "dataType"
            )
            if node_type == "AttributeReference":
                if _id(node) in self._declared or _id(node) not in self._definitions:
                    yield self._declared.get(_id(node), node["name"]), True
                else:
                    yield from self._traced(self._definitions[_id(node)])
            elif node_type != "Alias" and not is_noop_cast:
                yield f"{node_type} {node.get('value', '')} {node.get('dataType', '')}", False


def _iter_column_definitions(
    plan_node: Mapping[str, Any],
) -> Iterator[tuple[int, Nodes]]:
    for expr in (
        *plan_node.get("projectList", ()),
        *plan_node.get("aggregateExpressions", ()),
    ):
        if _node_type(expr[0]) == "Alias" and not _references_column(expr[1:], expr[0]):
            yield _id(expr[0]), expr[1:]
    for (column,) in plan_node.get("generatorOutput", ()):
        yield _id(column), plan_node["generator"]
    if _node_type(plan_node) == "Expand":
        for (column,), *variants in zip(
            plan_node["output"], *(plan_node["projections"] or ()), strict=True
        ):
            nodes = [node for variant in variants for node in variant]
            if nodes and not _references_column(nodes, column):
                yield _id(column), nodes


def _iter_aggregate_calls(expression: Nodes) -> Iterator[Nodes]:
    """Yield each aggregate function in an expression, with its arguments."""
    for index, node in enumerate(expression):
        if _node_type(node) == "AggregateExpression":
            end, pending_nodes = index + 1, 1
            while pending_nodes:
                pending_nodes += expression[end]["num-children"] - 1
                end += 1
            yield expression[index + 1 : end]


def _references_column(expression: Nodes, column: Mapping[str, Any]) -> bool:
    return any(node.get("exprId") == column["exprId"] for node in expression)


def _node_type(node: Mapping[str, Any]) -> str:
    return node["class"].rpartition(".")[2]


def _id(node: Mapping[str, Any]) -> int:
    return node["exprId"]["id"]
