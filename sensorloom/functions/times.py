"""Conversions between epoch milliseconds and wall-clock time.

All conversions are independent of the session time zone. A ``TIMESTAMP_NTZ`` value represents UTC
unless it came from ``local_time``.
"""

from pyspark.sql import Column

from sensorloom.functions.numbers import floor_to
from sensorloom.functions.sql_function import SqlFunction

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive bounds of the supported timestamp range (years 1 to 9999).
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

# Return epoch milliseconds unchanged, or null if they are outside the supported range.
valid_epoch_ms = SqlFunction(
    {"ms": "BIGINT"},
    "BIGINT",
    f"CASE WHEN :ms BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS} THEN :ms END",
)

# Shift epoch milliseconds by the time zone's UTC offset at that instant.
local_ms = SqlFunction(
    {"ms": "BIGINT", "zone": "STRING"},
    "BIGINT",
    f"unix_millis(from_utc_timestamp(timestamp_millis({valid_epoch_ms.sql(':ms')}), :zone))",
)

# Convert milliseconds since 1970-01-01 to a timestamp without time zone.
millis_to_timestamp_ntz = SqlFunction(
    {"ms": "BIGINT"}, "TIMESTAMP_NTZ", f"timestampadd(MILLISECOND, :ms, {_EPOCH})"
)

# Convert epoch milliseconds to wall-clock time in a time zone. An unknown zone raises an error.
local_time = SqlFunction(
    {"ms": "BIGINT", "zone": "STRING"},
    "TIMESTAMP_NTZ",
    millis_to_timestamp_ntz.sql(local_ms.sql(":ms", ":zone")),
)

utc_date = SqlFunction(
    {"ms": "BIGINT"},
    "DATE",
    f"date_from_unix_date(int({floor_to.sql(valid_epoch_ms.sql(':ms'), str(DAY_MS))} DIV {DAY_MS}))",
)

epoch_micros = SqlFunction(
    {"time": "TIMESTAMP_NTZ"},
    "BIGINT",
    f"(:time - {_EPOCH}) DIV INTERVAL '0.000001' SECOND",
)

# Convert a timestamp to epoch milliseconds, rounding down.
epoch_ms = SqlFunction(
    {"time": "TIMESTAMP_NTZ"},
    "BIGINT",
    f"{floor_to.sql(epoch_micros.sql(':time'), '1000')} DIV 1000",
)


def period_start(ms_expr: str, length_ms: int) -> Column:
    """Return the start of the epoch-aligned period of ``length_ms`` that contains ``ms_expr``."""
    return floor_to(ms_expr, f"{length_ms}L")
