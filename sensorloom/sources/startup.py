"""Startup modes and starting offsets for reading a topic."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import millis_to_timestamp_ntz

EARLIEST = "earliest-offset"
LATEST = "latest-offset"
TIMESTAMP = "timestamp"
OFFSETS = "specific-offsets"

# Offsets are stored in the job's checkpoint, so a consumer group without a checkpoint starts at the
# earliest offset.
_GROUP_OFFSETS = "group-offsets"
_PARTITION_OFFSET = re.compile(r"\s*partition:(\d+)\s*,\s*offset:(-?\d+)\s*")


@dataclass(frozen=True)
class StartPosition:
    """The position at which to start reading a topic.

    ``timestamp_ms`` is the starting timestamp. With ``latest-offset`` it is optional and gives the
    reader's start time. Partitions missing from ``offsets`` are read from the earliest offset.
    """

    mode: str = EARLIEST
    timestamp_ms: int | None = None
    offsets: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def from_options(cls, options: Mapping[str, str]) -> StartPosition:
        """Read the ``scan.startup.*`` options of a table."""
        mode = options.get("scan.startup.mode", EARLIEST)
        timestamp_ms = options.get("scan.startup.timestamp-millis")
        if mode in (EARLIEST, _GROUP_OFFSETS):
            return cls()
        if mode == OFFSETS:
            entries = options.get("scan.startup.specific-offsets", "").split(";")
            matches = [_PARTITION_OFFSET.fullmatch(entry) for entry in entries]
            if not all(matches):
                raise ValueError(
                    "scan.startup.specific-offsets must read 'partition:0,offset:42;…'"
                )
            return cls(
                mode, offsets={int(match[1]): int(match[2]) for match in matches}
            )
        if mode == TIMESTAMP and timestamp_ms is None:
            raise ValueError("scan.startup.timestamp-millis is missing")
        if mode not in (LATEST, TIMESTAMP):
            raise ValueError(f"unknown scan.startup.mode '{mode}'")
        return cls(mode, None if timestamp_ms is None else int(timestamp_ms))

    def kafka_options(self, topic: str) -> dict[str, str]:
        """Return the Spark Kafka source options for this start position."""
        if self.timestamp_ms is not None:
            return {
                "startingTimestamp": str(self.timestamp_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        if self.mode == OFFSETS:
            return {"startingOffsets": json.dumps({topic: dict(self.offsets)})}
        return {"startingOffsets": "latest" if self.mode == LATEST else "earliest"}

    def resolve(self, df: DataFrame) -> dict[int, int]:
        """Return the starting offset for each partition, based on the records logged so far."""
        if self.mode in (EARLIEST, OFFSETS):
            return dict(self.offsets)
        is_before_start = "true"
        if self.timestamp_ms is not None:
            is_before_start = (
                f"log_time < {millis_to_timestamp_ntz.sql(f'{self.timestamp_ms}L')}"
            )
        if self.mode == LATEST:
            offset_sql = f"max(log_offset) FILTER (WHERE {is_before_start}) + 1"
        else:
            offset_sql = f"coalesce(min(log_offset) FILTER (WHERE NOT {is_before_start}), max(log_offset) + 1)"
        # Only one row per topic partition is collected to the driver.
        offsets_df = df.groupBy("log_partition").agg(F.expr(offset_sql).alias("first"))
        return dict(offsets_df.dropna().collect())


def filter_from_offsets(df: DataFrame, offsets: Mapping[int, int]) -> DataFrame:
    """Filter a batch or stream to the records at or after each partition's starting offset."""
    if not offsets:
        return df
    partition_ids = ", ".join(map(str, offsets))
    map_entries = ", ".join(
        f"{partition}L, {offset}L" for partition, offset in offsets.items()
    )
    exact_filter = (
        f"(log_offset < try_element_at(map({map_entries}), log_partition)) IS NOT TRUE"
    )
    # This predicate is pushed down so the scan skips files entirely before the starting offsets.
    pushdown_filter = f"log_offset >= {min(offsets.values())} OR log_partition NOT IN ({partition_ids})"
    return df.filter(pushdown_filter).filter(exact_filter)
