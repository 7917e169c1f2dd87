"""Text column expressions. Whitespace means ASCII space and tab through carriage return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, the common case that needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each whitespace run to one space, without trimming. Null becomes an empty string."""
    return F.regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")
