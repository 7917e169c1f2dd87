"""Table declarations: fields, primary key, storage location and format."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import StructType

from sensorloom.functions.sql_function import quoted
from sensorloom.sources.formats import Format, create_format
from sensorloom.sources.startup import StartPosition

APPEND_CONNECTOR = "kafka"
UPSERT_CONNECTOR = "upsert-kafka"
STATIC_CONNECTOR = "filesystem"

# Rows in this format are stored as typed columns and need no decoding.
PARQUET_FORMAT = "parquet"

# Maps each METADATA key to the record column it exposes.
METADATA_COLUMNS = {
    "topic": "topic",
    "partition": "log_partition",
    "offset": "log_offset",
    "timestamp": "log_time",
}

# Maps standard SQL type names to their Spark equivalents. Not applied to nested field names.
_TYPE_ALIASES = {
    r"TIMESTAMP(\(\d\))? WITH LOCAL TIME ZONE|TIMESTAMP_LTZ(\(\d\))?": "TIMESTAMP_LTZ",
    r"TIMESTAMP(\(\d\))?( WITHOUT TIME ZONE)?": "TIMESTAMP_NTZ",
    r"(VAR)?CHAR(\(\d+\))?": "STRING",
    r"BYTES|VARBINARY(\(\d+\))?": "BINARY",
    r"ROW": "STRUCT",
}

_FLAGS = re.IGNORECASE | re.DOTALL
_COMPUTED = re.compile(r"AS\b\s*(.+)", _FLAGS)
_METADATA = re.compile(r"(.+?)\s+METADATA(?:\s+FROM\s+'(.*)')?(?:\s+VIRTUAL)?", _FLAGS)
_WATERMARK = re.compile(
    r"FOR\s+`?([^`\s]+)`?\s+AS\s+`?\1`?(?:\s*-\s*INTERVAL\s+'([0-9.]+)'\s+([a-z]+))?",
    _FLAGS,
)


class DeclarationError(ValueError):
    """Raised for an invalid table, view or statement set declaration, before any data is read."""


@dataclass(frozen=True)
class Field:
    """A stored column, a computed column (``expression``), or a metadata column (``source``)."""

    name: str
    type: str | None = None
    expression: str | None = None
    source: str | None = None

    @classmethod
    def parse(cls, name: str, definition: str) -> Field:
        """Parse ``TYPE``, ``AS expression`` or ``TYPE METADATA [FROM 'key'] [VIRTUAL]``."""
        if computed := _COMPUTED.fullmatch(definition):
            return cls(name, expression=computed[1])
        if metadata := _METADATA.fullmatch(definition):
            key = metadata[2] or name
            if key not in METADATA_COLUMNS:
                raise DeclarationError(f"field {name}: unknown metadata '{key}'")
            return cls(name, _to_spark_type(metadata[1]), source=METADATA_COLUMNS[key])
        return cls(name, _to_spark_type(definition))

    @property
    def is_stored(self) -> bool:
        return self.expression is None and self.source is None


@dataclass(frozen=True)
class Watermark:
    """An event-time column and the delay by which the watermark trails its maximum value."""

    column: str
    delay: str

    @classmethod
    def parse(cls, definition: str) -> Watermark:
        match = _WATERMARK.fullmatch(definition)
        if not match:
            raise DeclarationError(
                f"a watermark reads FOR ts AS ts - INTERVAL '5' SECOND, not: {definition}"
            )
        return cls(match[1], f"{match[2] or 0} {match[3] or 'second'}".lower())


@dataclass(frozen=True)
class Table:
    """A table declaration, validated on construction.

    ``options`` holds ``connector``, ``topic``, either ``properties.bootstrap.servers`` or the
    ``path`` of a file-backed topic, ``value.format`` and ``key.format`` with their format-specific
    options, ``scan.startup.*``, and the ``time-attribute`` that gives the effective time of each
    row version in an upsert table.
    """

    name: str
    fields: tuple[Field, ...]
    options: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    watermark: Watermark | None = None

    @classmethod
    def declare(
        cls,
        name: str,
        definitions: Iterable[tuple[str, str]],
        options: Mapping[str, object],
        primary_key: Sequence[str] = (),
    ) -> Table:
        """Build a table from (field name, definition) pairs. ``watermark`` is a reserved name."""
        fields, watermark = [], None
        for field_name, definition in definitions:
            if field_name == "watermark":
                watermark = Watermark.parse(str(definition).strip())
            else:
                fields.append(Field.parse(field_name, str(definition).strip()))
        return cls(
            name,
            tuple(fields),
            _normalise_options(options),
            tuple(primary_key),
            watermark,
        )

    def with_options(self, options: Mapping[str, object]) -> Table:
        return replace(self, options={**self.options, **_normalise_options(options)})

    def without_watermark(self) -> Table:
        return replace(self, watermark=None)

    @property
    def connector(self) -> str | None:
        return self.options.get("connector")

    @property
    def is_upsert(self) -> bool:
        return self.connector == UPSERT_CONNECTOR

    @property
    def path(self) -> str | None:
        return self.options.get("path")

    @property
    def time_attribute(self) -> str | None:
        return self.options.get(
            "time-attribute", self.watermark and self.watermark.column
        )

    @cached_property
    def stored_schema(self) -> StructType:
        """The schema of the columns that are written and decoded, in declaration order."""
        ddl = ", ".join(
            f"{quoted(f.name)} {f.type}" for f in self.fields if f.is_stored
        )
        return StructType.fromDDL(ddl).toNullable()

    @property
    def key_schema(self) -> StructType:
        return StructType([self.stored_schema[name] for name in self.primary_key])

    def value_format(self) -> Format | None:
        """Return the payload format, or None if rows are stored as typed columns."""
        name = self.options["value.format"]
        return (
            None
            if name == PARQUET_FORMAT
            else create_format(name, self._options_under("value."))
        )

    def key_format(self) -> Format | None:
        """Return the record key format, or None if keys aren't encoded separately."""
        name = self.options.get("key.format")
        if not name or not self.primary_key or not self.value_format():
            return None
        return create_format(name, self._options_under("key."), for_keys=True)

    def startup(self) -> StartPosition:
        """Return the start position. Upsert tables need their full changelog to be complete."""
        return (
            StartPosition()
            if self.is_upsert
            else StartPosition.from_options(self.options)
        )

    def client_properties(self) -> dict[str, str]:
        return self._options_under("properties.")

    def __post_init__(self) -> None:
        try:
            self._check_storage()
            self._check_fields()
        except ValueError as error:
            raise DeclarationError(f"table {self.name}: {error}") from None

    def _check_storage(self) -> None:
        if self.connector not in (APPEND_CONNECTOR, UPSERT_CONNECTOR, STATIC_CONNECTOR):
            raise ValueError(f"unknown connector '{self.connector}'")
        if not self.options.get("value.format"):
            raise ValueError("the value format is missing")
        if self.connector != STATIC_CONNECTOR and not self.options.get("topic"):
            raise ValueError("the topic is missing")
        if (
            not self.value_format() or self.connector == STATIC_CONNECTOR
        ) and not self.path:
            raise ValueError("the path is missing")
        if not self.path and "bootstrap.servers" not in self.client_properties():
            raise ValueError("it needs bootstrap servers or a path")
        if self.is_upsert and not self.primary_key:
            raise ValueError("an upsert table needs a primary key")
        if self.is_upsert and not self.options.get("key.format"):
            raise ValueError("an upsert table needs a key format")
        self.key_format()
        self.startup()

    def _check_fields(self) -> None:
        names = [field.name for field in self.fields]
        stored_names = [field.name for field in self.fields if field.is_stored]
        if not stored_names:
            raise ValueError("it has no stored fields")
        if len({name.lower() for name in names}) < len(names):
            raise ValueError("a field is declared twice")
        if unknown_keys := [
            name for name in self.primary_key if name not in stored_names
        ]:
            raise ValueError(f"the key column {unknown_keys[0]} is no stored field")
        if self.watermark and self.watermark.column not in names:
            raise ValueError(
                f"the watermark column {self.watermark.column} is no field"
            )
        if self.time_attribute and self.time_attribute not in names:
            raise ValueError(f"the time attribute {self.time_attribute} is no field")
        for part, columns in (("value", stored_names), ("key", self.primary_key)):
            if self.options.get(f"{part}.format") == "raw" and len(columns) != 1:
                raise ValueError(f"a raw {part} holds exactly one field")

    def _options_under(self, prefix: str) -> dict[str, str]:
        return {
            k.removeprefix(prefix): v
            for k, v in self.options.items()
            if k.startswith(prefix)
        }


def format_option_value(value: object) -> str:
    """Convert an option value to a string, lowercasing booleans."""
    return str(value).lower() if isinstance(value, bool) else str(value)


def _normalise_options(options: Mapping[str, object]) -> dict[str, str]:
    """Convert values to strings and add the ``value.`` prefix to unprefixed format options."""
    return {
        (
            f"value.{key}" if re.match(r"format$|(json|csv|raw)\.", key) else key
        ): format_option_value(value)
        for key, value in options.items()
        if value is not None
    }


def _to_spark_type(sql_type: str) -> str:
    sql_type = re.sub(r"\s+NOT\s+NULL\b", "", sql_type, flags=_FLAGS)
    for pattern, spark_type in _TYPE_ALIASES.items():
        sql_type = re.sub(
            rf"\b(?:{pattern})(?=\s*(?:[,<>]|$))", spark_type, sql_type, flags=_FLAGS
        )
    return sql_type
