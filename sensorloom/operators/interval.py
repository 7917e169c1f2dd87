"""Interval and range joins: match rows on equal keys and a time range condition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import period_start
from sensorloom.operators.rows import prepare_for_skew_join

# Keys with at most this many ranges are not binned by time.
_MAX_UNBINNED_RANGES = 8


@dataclass(frozen=True)
class IntervalJoin:
    """Joins rows where ``right_time - left_time`` is between ``lower_ms`` and ``upper_ms``.

    A stuck clock puts a key's rows in the same time bin, which skews the join. Adaptive query
    execution (AQE) splits such a bin in batch queries, but not in streaming ones. For streams, set
    ``spread`` to salt the join: left rows are distributed over that many salt buckets, and right
    rows, which should be the smaller side, are replicated to each.
    """

    keys: Sequence[str]
    left_time: str
    right_time: str
    lower_ms: int
    upper_ms: int
    spread: int = 1

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        time_condition: str | None = None,
        inline_left_keys: bool = False,
    ) -> DataFrame:
        """Join two batch or streaming DataFrames that have only the key columns in common.

        A plain join would compare all row pairs of a key in one task, so a time bin as wide as the
        interval is added to the join key. Each left row has one bin, which keeps left outer joins
        correct, and each right row is assigned to the one or two bins that can contain a match.
        ``time_condition`` expresses the same interval on other columns, such as watermarked ones.

        With ``inline_left_keys``, the left bin and salt are recomputed in the join condition
        instead of being shuffled as columns. This suits streaming joins, which don't sort by them.
        """
        bin_width = self.upper_ms - self.lower_ms + 1
        first_bin, last_bin = (
            period_start(f"try_subtract({self.right_time}, {ms})", bin_width)
            for ms in (self.upper_ms, self.lower_ms)
        )
        aliases = {name: f"_right_{name}" for name in (*self.keys, "_block", "_salt")}
        salt = F.pmod(F.hash(*left.columns), F.lit(self.spread))
        extra_keys = {"_block": period_start(self.left_time, bin_width), "_salt": salt}
        left_df = left if inline_left_keys else left.withColumns(extra_keys)
        left_keys = {name: F.col(name) for name in aliases} | (
            extra_keys if inline_left_keys else {}
        )
        right_df = right.withColumn(
            "_block", F.explode(F.sequence(first_bin, last_bin, F.lit(bin_width)))
        )
        right_df = right_df.withColumn(
            "_salt", F.explode(F.lit(list(range(self.spread))))
        )
        time_diff = f"{self.right_time} - {self.left_time}"
        time_condition = (
            time_condition or f"{time_diff} BETWEEN {self.lower_ms} AND {self.upper_ms}"
        )
        condition = [
            *(left_keys[a] == F.col(b) for a, b in aliases.items()),
            F.expr(time_condition),
        ]
        joined = left_df.join(right_df.withColumnsRenamed(aliases), condition, how)
        return joined.drop("_block", *aliases.values())


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to the ranges that have the same keys and contain it, bounds included.

    Times must be integers. For keys with many ranges, a time bin is added to the join key so that
    a point is compared only with nearby ranges. The bin width is the key's mean range length, so a
    range overlaps at most three bins on average. All other keys use a single bin. ``ranges`` is
    read three times, so it should be materialized.
    """
    ranges = ranges.filter(f"{start_col} <= {end_col}")
    # A decimal mean is exact, so both sides get the same bin widths even if a task is retried.
    mean_length = F.avg((F.col(end_col) - F.col(start_col)).cast("decimal(20)"))
    bin_widths = prepare_for_skew_join(
        ranges.groupBy(*keys)
        .agg(
            F.count("*").alias("_spans"), (mean_length.cast("long") + 1).alias("_width")
        )
        .filter(F.col("_spans") > _MAX_UNBINNED_RANGES)
        .drop("_spans")
    )

    def assign_bins(df: DataFrame, start: str, end: str) -> DataFrame:
        bins_sql = (
            f"explode(sequence(nvl({start} DIV _width, 0), nvl({end} DIV _width, 0)))"
        )
        with_widths = df.join(bin_widths, list(keys), "left")
        return with_widths.withColumn("_block", F.expr(bins_sql)).drop("_width")

    candidates = assign_bins(points, time_col, time_col).join(
        assign_bins(ranges, start_col, end_col), [*keys, "_block"]
    )
    return candidates.filter(f"{time_col} BETWEEN {start_col} AND {end_col}").drop(
        "_block"
    )
