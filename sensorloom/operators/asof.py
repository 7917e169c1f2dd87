"""As-of joins: match each row to the version of a keyed table that was valid at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.rows import union_all
from sensorloom.operators.series import Series, greatest, sample_for_boundaries

VERSION = "version"

# SQL predicates that select the probe rows and the version rows of a timeline.
IS_VERSION = f"{VERSION} IS NOT NULL"
SIDE_FILTERS = (f"{VERSION} IS NULL", IS_VERSION)


def build_timeline(
    probes: DataFrame,
    versions: DataFrame,
    shared_cols: Sequence[str],
    precedence_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Union both sides of an as-of join into one batch or streaming DataFrame.

    Version rows keep ``shared_cols``: the join keys, time and tiebreakers. The columns that rank
    versions (``precedence_cols``) and the ``value_cols`` are packed into the ``version`` struct,
    which is null in probe rows.
    """
    packed = versions.select(
        *shared_cols, F.struct(*precedence_cols, *value_cols).alias(VERSION)
    )
    return union_all([probes, packed])


def resolve_versions(
    timeline: DataFrame,
    keys: Sequence[str],
    time: str | Sequence[str],
    tiebreak: Sequence[str],
    sample: DataFrame | None = None,
    is_chained: bool = False,
) -> DataFrame:
    """Attach to each probe row the highest-precedence version at or before its time, or null.

    This takes a single sorted pass, so the cost doesn't depend on the number of versions per key.
    ``time`` may list several columns, from coarse to fine. The probes are scanned only once if
    ``sample`` is given for hot key detection: the same timeline, built with the output of
    `sample_probes`. Set ``is_chained`` if the result feeds directly into another as-of join.
    """
    is_probe = {"_is_probe": F.col(VERSION).isNull()}
    flagged = timeline.withColumns(is_probe)
    sample = None if sample is None else sample.withColumns(is_probe)
    series = Series.of(
        flagged, keys, _order(time, tiebreak), like=sample, is_chained=is_chained
    )
    resolved = series.running(**{VERSION: greatest(F.col(VERSION))}).rows
    return resolved.filter("_is_probe").drop("_is_probe")


def sample_probes(
    probes: DataFrame, time: str | Sequence[str], tiebreak: Sequence[str]
) -> DataFrame:
    """Return the probe rows that `resolve_versions` samples, regardless of the join keys."""
    flagged = probes.withColumn("_is_probe", F.lit(True))
    return sample_for_boundaries(flagged, _order(time, tiebreak)).drop("_is_probe")


def _order(time: str | Sequence[str], tiebreak: Sequence[str]) -> list[str]:
    time_cols = [time] if isinstance(time, str) else time
    return [*time_cols, "_is_probe", *tiebreak]
