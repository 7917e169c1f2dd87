"""Submit a SQL script as a single job.

A script contains ``SET``, ``CREATE TABLE``, ``CREATE VIEW``,
``CREATE FUNCTION f AS 'module:factory'`` and ``INSERT INTO`` statements. It is parsed into the same
objects as declaration files; expressions and queries are passed to Spark as text. All inserts run
together, whether or not they are wrapped in ``BEGIN STATEMENT SET`` and ``END``.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from sensorloom.plans.binding import StatementError
from sensorloom.plans.declarations import substitute_variables
from sensorloom.plans.deployment import deploy
from sensorloom.plans.statement_set import (
    REGEX_FLAGS,
    IDENTIFIER,
    NO_STATE,
    Insert,
    StatementSet,
    View,
    parse_identifiers,
)
from sensorloom.sources.table import DeclarationError, Table
from sensorloom.streaming.job import ONE_OFF, RunOptions

STRATEGY_SETTING = "pipeline.update-strategy"

_QUOTED = r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_COMMENT = re.compile(rf"({_QUOTED})|--[^\n]*|/\*(?!\+).*?\*/", re.DOTALL)
_PUNCTUATION = re.compile(
    rf"{_QUOTED}|\b(?:ARRAY|MAP|ROW|STRUCT)\s*<|[()\[\]>,;]", REGEX_FLAGS
)
_CLOSING_BRACKETS = {"(": ")", "[": "]", "<": ">"}

_CREATE = (
    r"CREATE \s+ (?:TEMPORARY\s+)? {} \s+ (?:IF\s+NOT\s+EXISTS\s+)? (?P<name>"
    + IDENTIFIER
    + ")"
)
_TABLE = re.compile(
    _CREATE.format("TABLE")
    + r"\s* \( (?P<body>.+) \) \s* WITH \s* \( (?P<options>.*) \)",
    REGEX_FLAGS,
)
_VIEW = re.compile(_CREATE.format("VIEW") + r"\s+ AS \b (?P<query>.+)", REGEX_FLAGS)
_FUNCTION = re.compile(
    _CREATE.format("FUNCTION") + r"\s+ AS \s+ '(?P<factory>.+)'", REGEX_FLAGS
)
_SET = re.compile(r"SET \s+ (.+)", REGEX_FLAGS)
_STATEMENT_SET_DELIMITER = re.compile(r"BEGIN \s+ STATEMENT \s+ SET | END", REGEX_FLAGS)
_PRIMARY_KEY = re.compile(
    rf"(?:CONSTRAINT\s+{IDENTIFIER}\s+)? PRIMARY \s+ KEY \s* \( (.+) \) (?:\s* NOT \s+ ENFORCED)?",
    REGEX_FLAGS,
)
_WATERMARK = re.compile(r"WATERMARK \s+ (FOR \b .+)", REGEX_FLAGS)
_COLUMN = re.compile(rf"({IDENTIFIER}) \s+ (.+)", REGEX_FLAGS)


def submit_script(
    spark: SparkSession,
    script: str | None,
    options: RunOptions = ONE_OFF,
    **variables: str,
) -> str:
    """Deploy a script as a job and return the job ID. See ``deployment.find_job``."""
    return deploy(
        spark, parse_script(substitute_variables(script or "", variables)), options
    ).id


def parse_script(script: str) -> StatementSet:
    """Parse a script into a statement set without reading any data."""
    statements = _split_top_level(
        _COMMENT.sub(lambda match: match[1] or " ", script), ";"
    )
    if not statements:
        raise DeclarationError("there is no script")
    settings = {}
    functions = {}
    tables = []
    views = []
    inserts = []
    for statement in statements:
        try:
            if match := _SET.fullmatch(statement):
                settings.update([_parse_assignment(match[1])])
            elif match := _FUNCTION.fullmatch(statement):
                functions[match["name"].strip("`")] = {"factory": match["factory"]}
            elif match := _TABLE.fullmatch(statement):
                tables.append(
                    _table(match["name"].strip("`"), match["body"], match["options"])
                )
            elif match := _VIEW.fullmatch(statement):
                views.append(View(match["name"].strip("`"), match["query"]))
            elif not _STATEMENT_SET_DELIMITER.fullmatch(statement):
                inserts.append(Insert.parse(statement))
        except DeclarationError as error:
            raise StatementError(statement, error) from error
    strategy = settings.pop(STRATEGY_SETTING, NO_STATE)
    return StatementSet(
        "script",
        tuple(tables),
        tuple(inserts),
        tuple(views),
        settings,
        functions,
        strategy,
    )


def _table(name: str, body: str, options: str) -> Table:
    definitions, primary_key = [], ()
    for clause in _split_top_level(body, ","):
        if match := _PRIMARY_KEY.fullmatch(clause):
            primary_key = parse_identifiers(match[1])
        elif match := _WATERMARK.fullmatch(clause):
            definitions.append(("watermark", match[1]))
        elif match := _COLUMN.fullmatch(clause):
            definitions.append((match[1].strip("`"), match[2]))
        else:
            raise DeclarationError(f"not a column: {clause}")
    return Table.declare(
        name,
        definitions,
        dict(map(_parse_assignment, _split_top_level(options, ","))),
        primary_key,
    )


def _parse_assignment(text: str) -> tuple[str, str]:
    """Parse ``key = value``, where either side may be single-quoted."""
    key, equals, value = (part.strip() for part in text.partition("="))
    if not equals:
        raise DeclarationError(f"expected key = value, not: {text}")
    key, value = (
        p[1:-1].replace("''", "'") if p.startswith("'") else p for p in (key, value)
    )
    return key, value


def _split_top_level(text: str, separator: str) -> list[str]:
    """Split on separators outside quotes and brackets. Semicolons also split inside brackets."""
    parts, start, bracket_stack = [], 0, []
    for match in _PUNCTUATION.finditer(text):
        char = match[0][-1]
        if char == separator and (separator == ";" or not bracket_stack):
            parts.append(text[start : match.start()])
            start = match.end()
        elif char in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[char])
        elif bracket_stack and char == bracket_stack[-1]:
            bracket_stack.pop()
    return [part.strip() for part in (*parts, text[start:]) if part.strip()]
