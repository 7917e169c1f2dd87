"""Temporal joins of a stream to versioned tables, as of each row's event time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorloom.operators.asof import VERSION, resolve_versions, sample_probes
from sensorloom.operators.changelog import DELETED
from sensorloom.operators.keyed import last_per_key
from sensorloom.operators.rows import cached, union_all
from sensorloom.sources.stored import KeyedTable
from sensorloom.streaming.event_time import TIME, TimeAttribute
from sensorloom.streaming.job import (
    BatchHandler,
    Job,
    multiplex_streams,
    demultiplex_batch,
)
from sensorloom.streaming.ordered import EventTimeBuffer
from sensorloom.streaming.views import ViewInput
from sensorloom.workspace import materialize

_PROBES = "probes"
_MICROS = "_micros"
_TIEBREAK = "_tiebreak"


@dataclass(frozen=True)
class TemporalLookup:
    """A versioned lookup table in a temporal join.

    ``using`` lists the probe-side join keys that match the table's key. A version is effective from
    its ``time`` onward. The join picks the last effective version in the table's sort order, even
    if it is a delete. ``columns`` maps each added column to a SQL expression over that version.
    """

    versions: ViewInput
    time: str
    using: Sequence[str]
    columns: Mapping[str, str]
    is_outer: bool = False

    def packed(self) -> DataFrame:
        """Return the versions with probe-side key names and the payload packed into a struct."""
        df = self.versions.stream
        keys = self.versions.keys
        payload = F.struct(
            *(F.expr(sql).alias(name) for name, sql in self.columns.items())
        )
        row = F.when(~F.col(DELETED), payload) if DELETED in df.columns else payload
        return _with_time_order(
            df.dropna(subset=list(keys)), TimeAttribute(self.time)
        ).select(
            *(
                F.col(key).alias(name)
                for key, name in zip(keys, self.using, strict=True)
            ),
            *(TIME, _MICROS, _TIEBREAK),
            F.struct(*self.versions.order, row.alias("_row")).alias(VERSION),
        )


class TemporalJoin:
    """Emits each probe row with a non-null event time once, when all input watermarks pass it.

    Only the latest version per key is kept in state between batches. ``idle_ms`` limits how long
    probe rows wait for an idle table. A late version applies only to subsequent probe rows.
    """

    def __init__(
        self,
        probes: DataFrame,
        clock: TimeAttribute,
        lookups: Sequence[TemporalLookup],
        idle_ms: int | None = None,
    ):
        self._lookups = {
            f"versions-{index}": lookup for index, lookup in enumerate(lookups)
        }
        self._streams = {
            label: lookup.packed() for label, lookup in self._lookups.items()
        }
        self._delay_ms = clock.delay_ms
        self._idle_ms = idle_ms
        fields = list(probes.schema)
        for lookup, versions in zip(lookups, self._streams.values(), strict=True):
            if (
                probes.select(*lookup.using).dtypes
                != versions.select(*lookup.using).dtypes
            ):
                raise ValueError(
                    f"{list(lookup.using)} must have the types of the table's key"
                )
            fields += versions.select(f"{VERSION}._row.*").schema
        self._streams[_PROBES] = _with_time_order(probes, clock)
        self.schema = StructType(fields).toNullable()

    def start(self, job: Job, emit: BatchHandler) -> None:
        state_tables = {}
        for label, lookup in self._lookups.items():
            table_args, keys = (
                job.spark,
                job.path(label),
                self._streams[label].schema,
            ), lookup.using
            state_tables[label] = KeyedTable(
                *table_args, keys, [VERSION], bucket_by=keys
            )

        all_keys = dict.fromkeys(
            key for lookup in self._lookups.values() for key in lookup.using
        )
        order = [TIME, _MICROS], [_TIEBREAK]
        *chained_labels, _ = self._lookups

        def load_and_update_versions(
            label: str, batch_df: DataFrame, token: str
        ) -> DataFrame:
            """Upsert the batch's latest version per key into the state table.

            Return all of the batch's versions plus the previously stored ones for its probe keys.
            """
            keys = self._lookups[label].using
            versions = demultiplex_batch(batch_df, label)
            probe_keys = demultiplex_batch(batch_df, _PROBES).select(*keys).distinct()
            if state_tables[label].tokens(before=token):
                # Materialize the keys to avoid rescanning the probes on every pass over the state.
                probe_keys = materialize(probe_keys, "probed-keys")
            prior_versions = state_tables[label].read(before=token, among=probe_keys)
            state_tables[label].commit(last_per_key(versions, keys, [VERSION]), token)
            return union_all([versions, prior_versions])

        def process_batch(batch_df: DataFrame, token: str) -> None:
            joined_df = demultiplex_batch(batch_df, _PROBES)
            sort_keys_df = joined_df.select(*all_keys, TIME, _MICROS, _TIEBREAK)
            with cached(sample_probes(sort_keys_df, *order)) as sample:
                for label, lookup in self._lookups.items():
                    versions = load_and_update_versions(label, batch_df, token)
                    timeline, timeline_sample = union_all(
                        [joined_df, versions]
                    ), union_all([sample, versions])
                    joined_df = resolve_versions(
                        timeline,
                        lookup.using,
                        *order,
                        timeline_sample,
                        is_chained=label in chained_labels,
                    )
                    if not lookup.is_outer:
                        joined_df = joined_df.filter(f"{VERSION}._row IS NOT NULL")
                    joined_df = joined_df.select("*", f"{VERSION}._row.*").drop(VERSION)
            emit(joined_df.drop(TIME, _MICROS, _TIEBREAK), token)

        time_columns = (F.col(f"`{label}:{TIME}`") for label in self._streams)
        stream = multiplex_streams(self._streams).withColumn(
            TIME, F.coalesce(*time_columns)
        )
        input_filters = [f"stream = '{label}'" for label in self._streams]
        is_version = f"stream != '{_PROBES}'"
        EventTimeBuffer(
            job,
            stream,
            TIME,
            self._delay_ms,
            input_filters,
            self._idle_ms,
            is_version,
            is_costly=True,
        ).start(process_batch)


def _with_time_order(df: DataFrame, clock: TimeAttribute) -> DataFrame:
    """Add event-time sort columns. The hash tiebreaker lets a hot timestamp's rows be sliced."""
    sort_columns = {
        _MICROS: F.expr(clock.odd_micros(df)),
        _TIEBREAK: F.xxhash64(*_hashable_columns(df)),
    }
    return clock.timed(df.withColumns(sort_columns))


def _hashable_columns(df: DataFrame) -> list[str]:
    return [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
