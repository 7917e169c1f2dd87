"""Load table, view, function and statement set declarations from YAML or JSON files.

A file contains Kubernetes-style resources, each with a ``kind``, ``metadata`` and ``spec``. Kinds
are matched by suffix: ``Table``, ``View``, ``Function`` or ``StatementSet``. A statement set
references other resources in its namespace by resource name. ``${name}`` placeholders in string
values are replaced with the variables supplied at load time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

from sensorloom.plans.statement_set import (
    NO_STATE,
    OPERATORS,
    Insert,
    StatementSet,
    View,
)
from sensorloom.sources.table import DeclarationError, Table, format_option_value

try:
    import yaml
except ImportError:
    yaml = None

DEFAULT_NAMESPACE = "default"

_RESOURCE_KINDS = ("Table", "View", "Function", "StatementSet")
_VARIABLE = re.compile(r"\$\{(\w+)\}")


class Declarations:
    """A collection of declared resources. Each spec is validated on access."""

    def __init__(self, resources: Iterable[Mapping[str, Any]], **variables: str):
        self._variables = variables
        self._specs: dict[tuple[str, str, str], Mapping[str, Any]] = {}
        for resource in resources:
            key = _resource_key(resource)
            if key in self._specs:
                raise DeclarationError("{} {}/{} is declared twice".format(*key))
            self._specs[key] = resource.get("spec") or {}

    @classmethod
    def load(cls, paths: Iterable[str | Path], **variables: str) -> Declarations:
        files = (Path(path) if isinstance(path, str) else path for path in paths)
        return cls(
            (resource for file in files for resource in _load_resources(file)),
            **variables,
        )

    def table(self, name: str, namespace: str = DEFAULT_NAMESPACE) -> Table:
        """Return a table. Its SQL name is ``spec.name``, defaulting to the resource name."""
        spec = self._spec("Table", namespace, name)
        kafka_options = dict(spec.get("kafka") or {})
        properties = kafka_options.pop("properties", None) or {}
        options = {
            "connector": spec.get("connector"),
            "path": spec.get("path"),
            "time-attribute": spec.get("timeAttribute"),
            **kafka_options,
            **{f"properties.{key}": value for key, value in properties.items()},
            **{
                f"value.{key}": value
                for key, value in (spec.get("value") or {}).items()
            },
        }
        fields = _flatten_entries(spec.get("fields"))
        return Table.declare(
            spec.get("name") or name, fields, options, spec.get("primaryKey") or ()
        )

    def view(self, name: str, namespace: str = DEFAULT_NAMESPACE) -> View:
        spec = self._spec("View", namespace, name)
        operators = [(kind, spec[kind]) for kind in OPERATORS if kind in spec]
        if len(operators) > 1:
            raise DeclarationError(
                f"view {name} may have only one of {', '.join(OPERATORS)}"
            )
        return View(
            spec.get("name"),
            spec.get("sqlstatement"),
            next(iter(operators), None),
            tuple(spec.get("primaryKey") or ()),
            spec.get("timeAttribute"),
        )

    def functions(
        self, names: Iterable[str], namespace: str = DEFAULT_NAMESPACE
    ) -> dict[str, Mapping[str, Any]]:
        """Return function definitions, keyed by SQL function name."""
        specs = {name: self._spec("Function", namespace, name) for name in names}
        for name, spec in specs.items():
            if "factory" not in spec and not {"returns", "body"} <= spec.keys():
                raise DeclarationError(
                    f"function {name} needs a factory, or returns and a body"
                )
        return {spec.get("name") or name: spec for name, spec in specs.items()}

    def statement_set(
        self, name: str, namespace: str = DEFAULT_NAMESPACE
    ) -> StatementSet:
        spec = self._spec("StatementSet", namespace, name)
        return StatementSet(
            default_name=f"{namespace}/{spec.get('name') or name}",
            settings={
                key: format_option_value(value)
                for key, value in _flatten_entries(spec.get("sqlsettings"))
            },
            functions=self.functions(spec.get("functions") or (), namespace),
            tables=tuple(
                self.table(table, namespace) for table in spec.get("tables") or ()
            ),
            views=tuple(self.view(view, namespace) for view in spec.get("views") or ()),
            inserts=tuple(map(Insert.parse, spec.get("sqlstatements") or ())),
            update_strategy=spec.get("updateStrategy") or NO_STATE,
        )

    def statement_sets(self) -> dict[str, StatementSet]:
        """Return all statement sets, keyed by ``<namespace>/<resource name>``."""
        return {
            f"{namespace}/{name}": self.statement_set(name, namespace)
            for kind, namespace, name in self._specs
            if kind == "StatementSet"
        }

    def _spec(self, kind: str, namespace: str, name: str) -> Mapping[str, Any]:
        if (kind, namespace, name) not in self._specs:
            raise DeclarationError(f"{kind} {namespace}/{name} isn't declared")
        return self._filled(self._specs[kind, namespace, name])

    def _filled(self, value: Any) -> Any:
        if isinstance(value, Mapping):
            return {key: self._filled(item) for key, item in value.items()}
        if isinstance(value, list):
            return [self._filled(item) for item in value]
        return (
            substitute_variables(value, self._variables)
            if isinstance(value, str)
            else value
        )


def substitute_variables(text: str, variables: Mapping[str, str]) -> str:
    """Replace each ``${name}`` placeholder with the variable's value."""
    if undefined := set(_VARIABLE.findall(text)) - variables.keys():
        raise DeclarationError(f"the variable {min(undefined)} has no value")
    return _VARIABLE.sub(lambda match: str(variables[match[1]]), text)


def _load_resources(file: Path) -> Iterator[Mapping[str, Any]]:
    text = file.read_text(encoding="utf-8")
    if file.name.endswith(".json"):
        documents = [json.loads(text)]
    elif yaml is None:
        raise DeclarationError(f"reading {file} needs PyYAML; JSON files don't")
    else:
        documents = yaml.load_all(text, getattr(yaml, "CSafeLoader", yaml.SafeLoader))
    for document in filter(None, documents):
        yield from document if isinstance(document, list) else [document]


def _resource_key(resource: Mapping[str, Any]) -> tuple[str, str, str]:
    metadata = resource.get("metadata") or {}
    kinds = [
        kind for kind in _RESOURCE_KINDS if str(resource.get("kind")).endswith(kind)
    ]
    if not kinds:
        raise DeclarationError(f"unknown kind of resource: {resource.get('kind')}")
    if not metadata.get("name"):
        raise DeclarationError(f"a {kinds[0]} resource has no metadata.name")
    return kinds[0], metadata.get("namespace") or DEFAULT_NAMESPACE, metadata["name"]


def _flatten_entries(
    entries: Mapping[str, Any] | list[Mapping[str, Any]] | None,
) -> list[tuple[str, Any]]:
    """Flatten a mapping or a list of mappings into key-value pairs, preserving order."""
    mappings = [entries] if isinstance(entries, Mapping) else entries or []
    pairs = [pair for mapping in mappings for pair in mapping.items()]
    if non_string_keys := [key for key, _ in pairs if not isinstance(key, str)]:
        raise DeclarationError(
            f"YAML read a name as {non_string_keys[0]}; put names such as 'on' in quotes"
        )
    return pairs
