"""A statement set: settings, tables, views and the inserts that run together as one job.

The queries inside views and inserts are Spark SQL and are passed to Spark unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from sensorloom.sources.table import DeclarationError, Table
from sensorloom.streaming.expiry import Retention

NO_STATE = "none"
SAVEPOINT = "savepoint"

NAME_SETTING = "pipeline.name"
MODE_SETTING = "execution.runtime-mode"
SCOPE_SETTING = "pipeline.refresh-scope."
LINK_SETTING = "pipeline.refresh-link."
RETENTION_SETTINGS = (
    "execution.min-idle-state-retention",
    "execution.max-idle-state-retention",
)
CLOCK_SETTING = "pipeline.retention-clock"

# View fields that apply a stream operator to the result of the view's statement.
OPERATORS = ("aggregate", "over", "pattern", "temporalJoin")

IDENTIFIER = r"(?:`[^`]+`|\w+)"
REGEX_FLAGS = re.IGNORECASE | re.DOTALL | re.VERBOSE

_INSERT = re.compile(
    rf"""INSERT \s+ INTO \s+ (?:TABLE\s+)? (?P<sink>{IDENTIFIER}) \s*
         (?: \( \s* (?P<columns>{IDENTIFIER} (?:\s*,\s*{IDENTIFIER})*) \s* \) | (?P<by_name>BY \s+ NAME\b) )?
         (?P<query>.+)""",
    REGEX_FLAGS,
)
_DEDUP_QUERY = re.compile(
    rf"""SELECT \s (?P<columns>.+?) \s FROM \s* \(
             \s* SELECT \s (?P<inner_columns>.+?) , \s* ROW_NUMBER \s* \(\s*\) \s* OVER \s* \(
                 \s* PARTITION \s+ BY \s+ (?P<keys>{IDENTIFIER} (?:\s*,\s*{IDENTIFIER})*)
                 \s+ ORDER \s+ BY \s+ (?:
                     (?P<down>{IDENTIFIER} \s+ DESC (?:\s*,\s*{IDENTIFIER} \s+ DESC)*)
                     | (?P<up>{IDENTIFIER} (?:\s+ ASC)? (?:\s*,\s*{IDENTIFIER} (?:\s+ ASC)?)*)) \s*
             \) \s* (?:AS\s+)? `?(?P<number>\w+)`? \s+ FROM \s (?P<source>.+)
         \) \s* (?P<alias>(?:AS\s+)?{IDENTIFIER}\s+)? WHERE \s+ `?(?P=number)`? \s* <?= \s* 1""",
    REGEX_FLAGS,
)


def parse_identifiers(text: str) -> tuple[str, ...]:
    """Return the first identifier of each item in a comma-separated list, without backticks."""
    return tuple(
        name.strip("`") for name in re.findall(rf"(?:^|,)\s*({IDENTIFIER})", text)
    )


def _strip_semicolon(statement: str) -> str:
    return statement.strip().removesuffix(";").strip()


@dataclass(frozen=True)
class Insert:
    """``INSERT INTO sink [(columns) | BY NAME] query``. By default columns bind by position."""

    text: str
    sink: str
    query: str
    columns: tuple[str, ...]
    by_name: bool

    @classmethod
    def parse(cls, statement: str) -> Insert:
        match = _INSERT.fullmatch(_strip_semicolon(statement))
        if not match:
            raise DeclarationError(f"not an INSERT INTO statement: {statement}")
        columns = parse_identifiers(match["columns"] or "")
        return cls(
            match[0],
            match["sink"].strip("`"),
            match["query"],
            columns,
            bool(match["by_name"]),
        )


@dataclass(frozen=True)
class DeduplicationSpec:
    """A parsed deduplication query, which keeps the first or latest row per key."""

    all_rows: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    ascends: bool
    columns: str
    alias: str


@dataclass(frozen=True)
class View:
    """A named statement, optionally followed by one of ``OPERATORS`` with its configuration.

    A versioned view may declare a primary key and time attribute, which must match its statement.
    """

    name: str
    statement: str
    operator: tuple[str, Mapping[str, Any]] | None = None
    primary_key: tuple[str, ...] = ()
    time_attribute: str | None = None

    def __post_init__(self) -> None:
        if not self.name:
            raise DeclarationError("a view needs a name")
        if not self.statement or not _strip_semicolon(self.statement):
            raise DeclarationError(f"view {self.name} needs a statement")
        spec = self.numbering()
        keys, time_col = (spec.keys, spec.order[0]) if spec else ((), None)
        if self.primary_key not in ((), keys) or self.time_attribute not in (
            None,
            time_col,
        ):
            raise DeclarationError(
                f"view {self.name} doesn't number its rows by that key and time"
            )

    @property
    def query(self) -> str:
        return _strip_semicolon(self.statement)

    def numbering(self) -> DeduplicationSpec | None:
        """Parse a ``ROW_NUMBER() OVER (PARTITION BY key ORDER BY time [ASC|DESC]) = 1`` query.

        This is the standard pattern for a versioned table or deduplication. Spark doesn't support
        ``ROW_NUMBER`` on streams, but keeping one row per key is still possible.
        """
        match = _DEDUP_QUERY.fullmatch(self.query)
        if not match:
            return None
        return DeduplicationSpec(
            f"SELECT {match['inner_columns']}, 1 AS {match['number']} FROM {match['source']}",
            parse_identifiers(match["keys"]),
            parse_identifiers(match["down"] or match["up"]),
            bool(match["up"]),
            match["columns"],
            match["alias"] or "",
        )


@dataclass(frozen=True)
class StatementSet:
    """A job definition. ``update_strategy`` controls whether updates preserve saved state."""

    default_name: str
    tables: tuple[Table, ...]
    inserts: tuple[Insert, ...]
    views: tuple[View, ...] = ()
    settings: Mapping[str, str] = field(default_factory=dict)
    functions: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    update_strategy: str = NO_STATE

    def __post_init__(self) -> None:
        names = [item.name.lower() for item in (*self.tables, *self.views)]
        if len(set(names)) < len(names):
            raise DeclarationError(
                f"{self.name}: two tables or views have the same name"
            )
        if not self.inserts:
            raise DeclarationError(f"{self.name}: there is no INSERT statement")
        if self.update_strategy not in (NO_STATE, SAVEPOINT):
            raise DeclarationError(
                f"{self.name}: unknown update strategy '{self.update_strategy}'"
            )
        if self._mode not in ("streaming", "batch"):
            raise DeclarationError(
                f"{self.name}: unknown {MODE_SETTING} '{self._mode}'"
            )
        for insert in self.inserts:
            self.table(insert.sink)

    @property
    def name(self) -> str:
        return self.settings.get(NAME_SETTING, self.default_name)

    @property
    def is_streaming(self) -> bool:
        return self._mode == "streaming"

    @property
    def sinks(self) -> list[Table]:
        return [table for table in self.tables if self.inserts_into(table)]

    @property
    def sources(self) -> list[Table]:
        """Potential source tables: those whose name appears in any query."""
        return [
            table
            for table in self.tables
            if table.name.lower() in self.query_text.lower()
        ]

    @property
    def query_text(self) -> str:
        return " ".join(item.query for item in (*self.views, *self.inserts))

    @property
    def fingerprint(self) -> str:
        """A hash of all the definitions that affect what the job computes."""
        content = (self.tables, self.views, self.inserts, self.settings, self.functions)
        return hashlib.sha256(repr(content).encode()).hexdigest()

    @property
    def retention(self) -> Retention:
        try:
            return Retention(
                *(int(self.settings.get(key, 0)) for key in RETENTION_SETTINGS)
            )
        except ValueError as error:
            raise DeclarationError(f"{self.name}: {error}") from None

    def sinks_reading(self, view: View) -> list[Table]:
        """Return the sinks whose inserts reference a view, directly or through other views."""
        names = [view.name]

        def depends_on_view(item: View | Insert) -> bool:
            return any(
                re.search(rf"\b{re.escape(n)}\b", item.query, re.IGNORECASE)
                for n in names
            )

        for later_view in self.views[self.views.index(view) + 1 :]:
            if depends_on_view(later_view):
                names.append(later_view.name)
        return [
            sink
            for sink in self.sinks
            if any(map(depends_on_view, self.inserts_into(sink)))
        ]

    def refresh_scope(self, sink: Table) -> tuple[str, ...]:
        """Return the key columns by which a sink can be refreshed incrementally."""
        return parse_identifiers(self.settings.get(SCOPE_SETTING + sink.name, ""))

    def refresh_link(self, sink: Table) -> tuple[str, ...]:
        """Return the input columns that reference another scope the sink's rows depend on."""
        return parse_identifiers(self.settings.get(LINK_SETTING + sink.name, ""))

    def inserts_into(self, table: Table) -> list[Insert]:
        return [
            insert
            for insert in self.inserts
            if insert.sink.lower() == table.name.lower()
        ]

    def table(self, name: str) -> Table:
        for table in self.tables:
            if table.name.lower() == name.lower():
                return table
        raise DeclarationError(f"{self.name}: table {name} isn't declared")

    @property
    def _mode(self) -> str:
        return self.settings.get(MODE_SETTING, "streaming").lower()
