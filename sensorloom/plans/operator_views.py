"""Views that apply one of the library's stream operators to the result of their query.

These views express operations that Spark SQL doesn't support on streams. A view's ``aggregate``,
``over``, ``pattern`` or ``temporalJoin`` field selects the operator. No field is needed for
keep-first deduplication, or for keep-latest deduplication with idle-state retention.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sensorloom.operators.aggregates import FUNCTIONS, Aggregate, Aggregates
from sensorloom.operators.patterns import PatternStep
from sensorloom.plans.statement_set import CLOCK_SETTING, StatementSet, View
from sensorloom.streaming.dedup import EventTimeDeduplicator
from sensorloom.streaming.event_time import WATERMARK_DELAY_MS, TimeAttribute
from sensorloom.streaming.expiry import ExpiringAggregate, ExpiringLatestRows
from sensorloom.streaming.job import BatchHandler, Job
from sensorloom.streaming.patterns import PatternMatches
from sensorloom.streaming.running import RunningAggregates
from sensorloom.streaming.temporal import TemporalLookup, TemporalJoin
from sensorloom.streaming.views import ViewInput
from sensorloom.streaming.windowed import WindowedAggregate

Spec = Mapping[str, Any]

RETENTION_UNSUPPORTED_MESSAGE = (
    "only newest-row and aggregate views can forget idle keys"
)


class StreamOperator(Protocol):
    schema: StructType

    def start(self, job: Job, emit: BatchHandler) -> None:
        """Start a streaming query that passes each output batch to ``emit``."""


@dataclass(frozen=True)
class OperatorView:
    """A stream operator and its upsert keys, which are empty for append-only output."""

    operator: StreamOperator
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class ViewContext:
    """The inputs needed to build a view's operator.

    ``delays_ms`` maps columns of ``rows`` to their declared watermark delays. ``versions_of``
    returns the version stream and time attribute of an upsert table or versioned view.
    """

    statements: StatementSet
    rows: DataFrame
    delays_ms: Mapping[str, int]
    versions_of: Callable[[str], tuple[ViewInput, str]]

    def clock(self, column: str, spec: Spec) -> TimeAttribute:
        return TimeAttribute(
            column, spec.get("delayMs", self.delays_ms.get(column, WATERMARK_DELAY_MS))
        )

    def refuse_retention(self) -> None:
        """Raise if retention is set, so operators that never expire keys don't ignore it."""
        if self.statements.retention.min_ms:
            raise ValueError(RETENTION_UNSUPPORTED_MESSAGE)


def build_operator_view(view: View, context: ViewContext) -> OperatorView:
    """Build a view's operator, raising ValueError if its spec is invalid."""
    if view.operator:
        kind, spec = view.operator
        builders = {
            "aggregate": _build_aggregate_view,
            "over": _build_over_view,
            "pattern": _build_pattern_view,
            "temporalJoin": _joined,
        }
        return builders[kind](spec, context)
    numbering = view.numbering()
    statements = context.statements
    keys, order_by = numbering.keys, numbering.order
    if numbering.ascends:
        context.refuse_retention()
        return OperatorView(
            EventTimeDeduplicator(
                context.rows, keys, context.clock(order_by[0], {}), order_by
            )
        )
    clock = statements.settings.get(CLOCK_SETTING)
    return OperatorView(
        ExpiringLatestRows(context.rows, keys, order_by, statements.retention, clock),
        keys,
    )


def _build_aggregate_view(spec: Spec, context: ViewContext) -> OperatorView:
    _check_fields(spec, ["columns"], ["groupBy", "window"])
    keys = spec.get("groupBy", ())
    aggregates = _aggregates(spec)
    statements = context.statements
    if window := spec.get("window"):
        _check_fields(window, ["time", "lengthMs"], ["slideMs", "delayMs"])
        time_attr = context.clock(window["time"], window)
        durations_ms = window["lengthMs"], window.get("slideMs")
        return OperatorView(
            WindowedAggregate(context.rows, keys, aggregates, time_attr, *durations_ms)
        )
    if not keys:
        raise ValueError("an aggregate needs groupBy or a window")
    expiry_args = statements.retention, statements.settings.get(CLOCK_SETTING)
    return OperatorView(
        ExpiringAggregate(context.rows, keys, aggregates, *expiry_args), keys
    )


def _build_over_view(spec: Spec, context: ViewContext) -> OperatorView:
    _check_fields(spec, ["partitionBy", "orderBy", "columns"], ["delayMs"])
    context.refuse_retention()
    time_col, *tiebreakers = spec["orderBy"]
    aggregates = _aggregates(spec, ["rows", "rangeMs"])
    time_attr = context.clock(time_col, spec)
    return OperatorView(
        RunningAggregates(
            context.rows, spec["partitionBy"], aggregates, time_attr, tiebreakers
        )
    )


def _build_pattern_view(spec: Spec, context: ViewContext) -> OperatorView:
    _check_fields(spec, ["partitionBy", "orderBy", "steps"], ["withinMs", "delayMs"])
    context.refuse_retention()
    for step in spec["steps"]:
        _check_fields(step, ["name"], ["where", "run"])
    steps = [
        PatternStep(**{name: str(value) for name, value in step.items()})
        for step in spec["steps"]
    ]
    time_col, *tiebreakers = spec["orderBy"]
    keys = spec["partitionBy"]
    time_attr = context.clock(time_col, spec)
    return OperatorView(
        PatternMatches(
            context.rows, keys, steps, time_attr, tiebreakers, spec.get("withinMs")
        )
    )


def _joined(spec: Spec, context: ViewContext) -> OperatorView:
    _check_fields(spec, ["time", "joins"], ["delayMs", "idleMs"])
    lookups = []
    for join in spec["joins"]:
        _check_fields(join, ["table", "using", "columns"], ["outer"])
        versions, time_col = context.versions_of(join["table"])
        if len(join["using"]) != len(versions.keys):
            raise ValueError(
                f"{join['table']} must be joined on its key {list(versions.keys)}"
            )
        lookups.append(
            TemporalLookup(
                versions,
                time_col,
                join["using"],
                join["columns"],
                bool(join.get("outer")),
            )
        )
    time_attr = context.clock(spec["time"], spec)
    return OperatorView(
        TemporalJoin(context.rows, time_attr, lookups, spec.get("idleMs"))
    )


def _aggregates(spec: Spec, frame_fields: Sequence[str] = ()) -> Aggregates:
    def parse_aggregate(name: str, fields: Spec) -> Aggregate:
        _check_fields(fields, [], [*FUNCTIONS, *frame_fields])
        functions = fields.keys() & FUNCTIONS
        frame_sizes = [fields[f] for f in frame_fields if f in fields]
        if (
            len(functions) != 1
            or len(frame_sizes) > 1
            or any(size < 1 for size in frame_sizes)
        ):
            raise ValueError(
                f"{name} needs one of {FUNCTIONS}, and at most one positive frame"
            )
        function = functions.pop()
        frame = fields.get("rows"), fields.get("rangeMs")
        return Aggregate(name, function, str(fields[function]), *frame)

    return Aggregates(parse_aggregate(*column) for column in spec["columns"].items())


def _check_fields(spec: Spec, required: Sequence[str], optional: Sequence[str]) -> None:
    if not isinstance(spec, Mapping):
        raise ValueError(
            f"expected fields such as {[*required, *optional][0]}, not: {spec}"
        )
    if unknown := spec.keys() - {*required, *optional}:
        raise ValueError(f"unknown field {min(map(str, unknown))}")
    if missing := [name for name in required if not spec.get(name)]:
        raise ValueError(f"the field {missing[0]} is missing")
