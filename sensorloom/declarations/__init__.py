"""Declarations for the platform's built-in tables, jobs and functions."""

from __future__ import annotations

from importlib.resources import files

from sensorloom.plans.declarations import Declarations
from sensorloom.sources.table import Table

DECLARATIONS = files(__name__)
PLATFORM_TABLES = DECLARATIONS / "platform.yaml"

# Maps a reading's JSON field names to column names, where the two differ.
COLUMN_NAMES = {
    "dataType": "data_type",
    "on": "on_ms",
    "systemon": "systemon_ms",
    "value": "raw_value",
}


def get_platform_table(data_dir: str, name: str) -> Table:
    """Return the declaration of the named platform table."""
    return Declarations.load([PLATFORM_TABLES], data=data_dir).table(name)
