"""Per-key window functions that stay parallel under data skew.

``Window.partitionBy(key)`` sorts all rows of a key in one task. A ``Series`` splits hot keys into
slices of consecutive rows, evaluates windows per slice, and keeps results exact across boundaries:

* for lags, leads and bounded frames, rows near a boundary are replicated to the adjacent slice;
* for running totals, each slice is aggregated, and the totals of preceding slices are merged in.

Boundaries are computed once from a hash-based sample, so slice assignment is deterministic and a
retried task gives the same result. Without hot keys, the plan is a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sensorloom.operators.rows import (
    cached,
    with_column_computed_once,
    join_null_safe,
    union_all,
)

# Keys with fewer rows than this setting are never sliced.
SLICE_ROWS_SETTING = "spark.sensorloom.series.minSliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Target rows per sort task. Task count grows with the input, regardless of shuffle partitions.
TASK_ROWS_SETTING = "spark.sensorloom.series.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Limits on the slice count across all keys. They bound the data a series collects or broadcasts.
SLICES_PER_PARTITION = 12
MAX_SLICES = 65_536

SLICE = "_slice"
IS_SLICED = "_is_cut"

_SAMPLES_PER_SLICE = 32
_HOME_SLICE = "_home_slice"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged. Nulls are ignored."""

    value: Column
    over_frame: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda v, _: F.sum(v), lambda a, b: F.coalesce(a + b, a, b)
    )


def greatest(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def least(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, lambda v, _: F.min(v), F.least)


def earliest(value: Column) -> MergeableAggregate:
    return MergeableAggregate(
        value,
        lambda v: F.first(v, ignorenulls=True),
        lambda v, sort_key: F.min_by(v, F.when(v.isNotNull(), sort_key)),
        F.coalesce,
    )


def latest(value: Column) -> MergeableAggregate:
    return MergeableAggregate(
        value,
        lambda v: F.last(v, ignorenulls=True),
        lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        lambda previous, current: F.coalesce(current, previous),
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``. Create one with ``Series.of``.

    Chained calls share a single shuffle. ``rows`` returns the result, ``sliced`` holds the same
    rows with their slice columns, and ``unshuffled`` is the cheapest plan for aggregating them.
    """

    sliced: DataFrame
    unshuffled: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        window_fn: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
        reach: int = 1,
        like: DataFrame | None = None,
        is_chained: bool = False,
    ) -> Series:
        """Sample ``df`` and split its hot keys into slices.

        ``order`` is ascending and must be unique within a key. Null is treated as a regular key
        value. ``window_fn`` receives the ordered window and returns columns to add, such as lags,
        leads and row-frame aggregates, which may look at most ``reach`` rows back or ahead.

        If ``df`` is expensive to compute, pass ``like`` to be sampled instead. It should have a
        similar distribution of key and order values, which affects only slice balance, never the
        result. Set ``is_chained`` if tasks also buffer rows for a downstream series; this halves
        the rows per task.
        """
        margin = reach if window_fn else 0
        boundaries, max_boundaries, num_tasks = _find_slice_boundaries(
            df if like is None else like, keys, order, margin
        )
        if is_chained:
            num_tasks *= 2
        if boundaries is not None:
            assigned = _assign_slices(
                df, keys, order, boundaries, max_boundaries, overlap=margin > 0
            )
        else:
            unsliced = df.withColumns({IS_SLICED: F.lit(False), _HOME_SLICE: F.lit(0)})
            assigned = with_column_computed_once(unsliced, SLICE, F.lit(0))
        # Repartition explicitly. After a join on the keys, Spark would skip the shuffle, and then
        # neither split that join's skewed partitions nor distribute a key's slices across tasks.
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism:
            # By default Spark sizes tasks by compressed bytes, a poor estimate of sort cost.
            sliced = assigned.repartition(num_tasks, *keys, SLICE)
        else:
            sliced = assigned.repartition(*keys, SLICE)
        series = cls(sliced, assigned, tuple(keys), tuple(order), boundaries)
        if not window_fn:
            return series
        windowed = sliced.withColumns(dict(window_fn(series.window())))
        return series._continued(windowed.filter(f"{SLICE} = {_HOME_SLICE}"))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE, IS_SLICED, _HOME_SLICE)

    @property
    def slice_key(self) -> tuple[str, ...]:
        """The columns of ``sliced`` that identify a slice. Grouping by them adds no shuffle."""
        return (*self.keys, IS_SLICED, SLICE)

    def window(self) -> WindowSpec:
        """Return the ordered window over one slice."""
        return Window.partitionBy(*self.slice_key).orderBy(*self.order)

    def running(self, **aggs: MergeableAggregate) -> Series:
        """Add cumulative aggregates from the key's first row through the current row."""
        frame = self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return self._fold(aggs, frame, self._slices(Window.unboundedPreceding, -1))

    def remaining(self, **aggs: MergeableAggregate) -> Series:
        """Add ``total``, ``greatest`` or ``least`` from the current row through the key's last row.

        Rows are sorted in descending order because Spark takes quadratic time on shrinking frames.
        """
        frame = self.window().orderBy(*map(F.desc, self.order))
        frame = frame.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        following_slices = self._slices(Window.unboundedPreceding, -1).orderBy(
            F.desc(SLICE)
        )
        return self._fold(aggs, frame, following_slices)

    def overall(self, **aggs: MergeableAggregate) -> Series:
        """Add aggregates over all rows of the key."""
        bounds = (Window.unboundedPreceding, Window.unboundedFollowing)
        overall_aggs = {
            name: replace(agg, merge=F.coalesce) for name, agg in aggs.items()
        }
        return self._fold(
            overall_aggs, self.window().rowsBetween(*bounds), self._slices(*bounds)
        )

    def _continued(self, df: DataFrame) -> Series:
        return replace(self, sliced=df, unshuffled=df)

    def _slices(self, start: int, end: int) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE).rowsBetween(start, end)

    def _fold(
        self,
        aggs: Mapping[str, MergeableAggregate],
        frame: WindowSpec,
        slice_frame: WindowSpec,
    ) -> Series:
        """Aggregate over ``frame`` per slice, then merge partial results over ``slice_frame``."""
        result = self.sliced.withColumns(
            {name: agg.over_frame(agg.value).over(frame) for name, agg in aggs.items()}
        )
        if self.cuts is None:
            return self._continued(result)

        carry_aggs = {f"_carry_{name}": agg for name, agg in aggs.items()}
        values = self.unshuffled.filter(IS_SLICED).select(
            *self.keys,
            SLICE,
            F.struct(*self.order).alias("_at"),
            *(agg.value.alias(name) for name, agg in carry_aggs.items()),
        )
        # Slices with no values still need the aggregates carried over from other slices.
        all_slices = self.cuts.selectExpr(
            *self.keys, f"explode(sequence(0, size(_cuts))) AS {SLICE}"
        )
        carry_df = (
            union_all(
                [
                    values.filter(" OR ".join(f"{n} IS NOT NULL" for n in carry_aggs)),
                    all_slices,
                ]
            )
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    agg.over_slice(F.col(n), F.col("_at")).alias(n)
                    for n, agg in carry_aggs.items()
                )
            )
            .withColumns(
                {
                    n: agg.over_frame(F.col(n)).over(slice_frame)
                    for n, agg in carry_aggs.items()
                }
            )
        )
        merged_cols = {
            name: agg.merge(F.col(f"_carry_{name}"), F.col(name))
            for name, agg in aggs.items()
        }
        result = join_null_safe(
            result, F.broadcast(carry_df), [*self.keys, SLICE], "left"
        )
        return self._continued(result.withColumns(merged_cols).drop(*carry_aggs))


def sample_for_boundaries(
    df: DataFrame, order: Sequence[str], margin: int = 0
) -> DataFrame:
    """Return the hash-based sample used to choose slice boundaries. Sampling is idempotent."""
    return df.filter(
        F.pmod(F.xxhash64(*order), F.lit(_sample_stride(df.sparkSession, margin))) == 0
    )


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _sample_stride(spark: SparkSession, margin: int) -> int:
    return max(1, _min_slice_rows(spark) // (_SAMPLES_PER_SLICE * max(1, margin)))


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], margin: int
) -> tuple[DataFrame | None, int, int]:
    """Return each hot key's sorted boundaries, the maximum boundaries per key, and the task count.

    Each boundary in ``_cuts`` holds the sort key where a slice starts (``at``) and the sort keys
    ``margin`` samples before and after it. Samples are actual rows, so at least ``margin`` rows lie
    on either side.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stride = _sample_stride(spark, margin)
    samples_per_slice = _min_slice_rows(spark) // stride
    sampled_rows = sample_for_boundaries(df, order, margin)
    with cached(sampled_rows.select(*keys, F.struct(*order).alias("at"))) as sample:
        sample_size = sample.count()
        num_tasks = math.ceil(sample_size * stride / rows_per_task)
        if sample_size <= samples_per_slice:
            return None, 0, num_tasks
        # Downsample to a bounded size, so larger inputs get larger slices, up to half a task each.
        num_slices = min(
            MAX_SLICES, max(SLICES_PER_PARTITION * num_partitions, 2 * num_tasks)
        )
        downsample_factor = math.ceil(sample_size / (samples_per_slice * num_slices))
        window = Window.partitionBy(*keys).orderBy("at")
        boundaries_df = (
            sample.filter(f"pmod(hash(at), {downsample_factor}) = 0")
            .withColumns(
                {
                    "_before": F.row_number().over(window) - 1,
                    "early": F.lag("at", margin).over(window),
                    "late": F.lead("at", margin).over(window),
                }
            )
            .filter(f"_before > 0 AND _before % {samples_per_slice} = 0")
            .filter("early IS NOT NULL AND late IS NOT NULL")
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_list(F.struct("at", "early", "late"))).alias(
                    "_cuts"
                )
            )
        )
        boundaries = boundaries_df.toArrow()
    if boundaries.num_rows == 0:
        return None, 0, num_tasks
    max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    return (
        spark.createDataFrame(boundaries, boundaries_df.schema),
        max_boundaries,
        num_tasks,
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: DataFrame,
    max_boundaries: int,
    overlap: bool,
) -> DataFrame:
    """Assign each row to its home slice and, with ``overlap``, to any slice whose margin covers it.

    The slice index is the number of boundaries at or before the row. It is computed bit by bit
    with a binary search unrolled into projections, so it stays within whole-stage codegen.
    """
    search_fields = (
        {_HOME_SLICE: "at", "_first": "late", "_last": "early"}
        if overlap
        else {_HOME_SLICE: "at"}
    )
    assigned = join_null_safe(df, F.broadcast(boundaries), keys, "left").withColumns(
        {
            IS_SLICED: F.col("_cuts").isNotNull(),
            "_at": F.when(F.col("_cuts").isNotNull(), F.struct(*order)),
            **{name: F.lit(0) for name in search_fields},
        }
    )
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        assigned = assigned.withColumns(
            {
                n: F.expr(
                    f"{n} | if(get(_cuts, {n} | {step - 1}).{field} <= _at, {step}, 0)"
                )
                for n, field in search_fields.items()
            }
        )
    slice_ids = F.sequence("_first", "_last") if overlap else F.array(_HOME_SLICE)
    return assigned.withColumn(SLICE, F.explode(slice_ids)).drop(
        "_cuts", "_at", "_first", "_last"
    )
