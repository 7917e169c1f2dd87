"""Functions for parsing numbers and Booleans. Invalid input returns null instead of raising.

Spark's built-in casts accept ``NaN``, ``Infinity``, ``71F`` and ``3d``. None of these is a valid
numeric sensor reading, so the input is validated against a regex first.
"""

from sensorloom.functions.sql_function import SqlFunction

_DECIMAL_PATTERN = (
    r"r'\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z'"
)
_INTEGER_PATTERN = r"r'\A[+-]?[0-9]++\z'"

# Replace NaN and infinite values with null. Modulo infinity maps exactly those values to NaN and
# evaluates the argument only once.
finite_or_null = SqlFunction(
    {"number": "DOUBLE"}, "DOUBLE", "nanvl(:number % double('inf'), NULL)"
)

# Parse a decimal string as a finite double, allowing a sign, an exponent and surrounding spaces.
finite_double = SqlFunction(
    {"text": "STRING"},
    "DOUBLE",
    f"CASE WHEN :text RLIKE {_DECIMAL_PATTERN} THEN {finite_or_null.sql('try_cast(:text AS DOUBLE)')} END",
)

# Parse digits with an optional sign as a 64-bit integer.
parse_integer = SqlFunction(
    {"text": "STRING"},
    "BIGINT",
    f"CASE WHEN :text RLIKE {_INTEGER_PATTERN} THEN try_cast(:text AS BIGINT) END",
)

# Parse the text to two decimal places, rounding half away from zero. Extreme magnitudes are handled
# using the double value, because an exponent like 1e-999999999 would stall decimal arithmetic.
parse_decimal = SqlFunction(
    {"text": "STRING", "number": "DOUBLE"},
    "DECIMAL(18, 2)",
    """CASE WHEN abs(:number) < 1e-3 THEN CAST(0 AS DECIMAL(18, 2))
            WHEN abs(:number) < 1e17 THEN try_cast(:text AS DECIMAL(18, 2)) END""",
)

# Parse 'true'/'1' and 'false'/'0', ignoring ASCII case and surrounding spaces.
parse_boolean = SqlFunction(
    {"text": "STRING"},
    "BOOLEAN",
    r"""CASE WHEN :text RLIKE r'(?i)\A *+(?:true|1) *+\z' THEN true
             WHEN :text RLIKE r'(?i)\A *+(?:false|0) *+\z' THEN false END""",
)

# Round an integer down (toward negative infinity) to a multiple of the step.
floor_to = SqlFunction(
    {"number": "BIGINT", "step": "BIGINT"},
    "BIGINT",
    "try_subtract(:number, pmod(:number, :step))",
)
