"""Parquet tables with exactly-once writes.

A table is a directory with one subdirectory per commit. Each commit is written to a staging
directory and then renamed, so readers never see a partial commit. Its name includes an idempotency
token, such as the query and batch that wrote it, and committing the same token again is a no-op.
This makes replays after a failure safe without deleting or overwriting files. The file system must
support atomic directory renames, which Spark checkpoints also require.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType

from sensorloom.functions.sql_function import quoted
from sensorloom.operators.changelog import DELETED
from sensorloom.operators.keyed import last_per_key
from sensorloom.operators.rows import join_null_safe, empty_dataframe
from sensorloom.workspace import Folder

COMMIT = "commit_id"

_BASE = "base"
_BUCKET = "key_bucket"
# Limits the number of directories per commit and the number of bucket IDs collected on read.
_MAX_BUCKETS = 1024
_BUCKET_METADATA_FILE = "_buckets.json"


def _token_of(folder_name: str) -> str:
    return folder_name.split("-", 1)[1]


def _is_base_commit(folder_name: str) -> bool:
    return _token_of(folder_name).startswith(f"{_BASE}-")


def _next_commit_number(commits: Sequence[str]) -> int:
    return (
        int(commits[-1].removeprefix(f"{COMMIT}=").split("-")[0]) + 1 if commits else 0
    )


class AppendTable:
    """An append-only table stored as a sequence of commits.

    ``bucket_by`` allows reading selected keys without a full scan. Partitioning by key would create
    millions of small files, so keys are hashed into bucket directories and sorted within each file.
    The bucket count is derived from the cluster's parallelism on the first write and is fixed from
    then on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = declared_schema.toNullable()
        self._bucket_by = {
            quoted(name): self.schema[name].dataType for name in bucket_by
        }
        self._folder = Folder(spark, path)

    def create(self) -> None:
        """Create the table directory so that readers can start before the first commit."""
        self._folder.create()

    def tokens(self, before: str | None = None) -> list[str]:
        """List commit tokens, oldest first, optionally stopping before the given token."""
        return [_token_of(name) for name in self._commits(before)]

    def next_number(self) -> int:
        """Return the sequence number of the next commit."""
        return _next_commit_number(self._commits())

    def commit(self, df: DataFrame, token: str) -> bool:
        """Append the rows unless the token is already committed. Return True if written."""
        return self._write(df, token, self._commits()) is not None

    def read(
        self, before: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot before the given token was committed.

        ``among`` is a DataFrame of key columns to semi-join against. Only the buckets for those
        keys are scanned.
        """
        return self._content(self._commits(before), among)

    def read_version(self, token: str) -> DataFrame:
        """Return the snapshot immediately after the given token was committed."""
        return self._content(self._commits()[: self.tokens().index(token) + 1])

    def read_commit(self, *tokens: str) -> DataFrame:
        """Return only the rows committed with the given tokens."""
        token_set = set(tokens)
        return self._scan(
            [c for c in self._commits() if _token_of(c) in token_set]
        ).drop(COMMIT)

    def read_none(self) -> DataFrame:
        """Return an empty DataFrame with the same schema as `read`."""
        return self._content([])

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future commits."""
        self.create()
        stream_df = self.spark.readStream.schema(self._layout()).parquet(self.path)
        return stream_df.select(*map(quoted, self.schema.names))

    def _commits(self, before: str | None = None) -> list[str]:
        names = self._folder.names(f"{COMMIT}=")
        return list(itertools.takewhile(lambda name: _token_of(name) != before, names))

    def _write(self, df: DataFrame, token: str, commits: Sequence[str]) -> str | None:
        """Write the next commit and return its directory name, or None for a duplicate token."""
        if token in map(_token_of, commits):
            return None
        df = df.select(*map(quoted, self.schema.names))
        writer = df.write
        if self._bucket_by:
            # Rebalancing coalesces small buckets and splits skewed ones across tasks.
            bucketed_df = df.withColumn(_BUCKET, self._bucket())
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET).sortWithinPartitions(
                _BUCKET, *self._bucket_by
            )
            writer = bucketed_df.write.partitionBy(_BUCKET)
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        commit_dir = f"{COMMIT}={_next_commit_number(commits):010d}-{token}"
        writer.parquet(f"{self.path}/{staging_dir}")
        self._folder.rename(staging_dir, commit_dir)
        return commit_dir

    @cached_property
    def _buckets(self) -> int:
        if not self._folder.has(_BUCKET_METADATA_FILE):
            parallelism = self.spark.sparkContext.defaultParallelism
            self._folder.write_note(
                _BUCKET_METADATA_FILE, min(max(parallelism, 8), _MAX_BUCKETS)
            )
        return self._folder.read_note(_BUCKET_METADATA_FILE)

    def _bucket(self) -> Column:
        """Return the bucket ID. Hashes depend on type, so keys are cast to their stored types."""
        key_cols = (
            F.col(name).try_cast(data_type)
            for name, data_type in self._bucket_by.items()
        )
        return F.pmod(F.hash(*key_cols), F.lit(self._buckets))

    def _layout(self) -> StructType:
        """Return the read schema: the data columns followed by the partition columns."""
        read_schema = StructType(list(self.schema)).add(COMMIT, StringType())
        return (
            read_schema.add(_BUCKET, IntegerType()) if self._bucket_by else read_schema
        )

    def _content(
        self, commits: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        return self._scan(commits, among).drop(COMMIT)

    def _scan(
        self, commits: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        if among is None or not commits:
            return self._open(commits)
        buckets = None
        if self._bucket_by:
            buckets_df = among.select(self._bucket()).distinct()
            buckets = [bucket for (bucket,) in buckets_df.collect()]
        return join_null_safe(
            self._open(commits, buckets), among, among.columns, "left_semi"
        )

    def _open(
        self, commits: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in commits]
        if buckets is not None and len(buckets) < self._buckets:
            bucket_dirs = {f"{_BUCKET}={bucket}" for bucket in buckets}
            listings = (
                (path, Folder(self.spark, path).names(_BUCKET)) for path in paths
            )
            paths = [
                f"{path}/{name}"
                for path, names in listings
                for name in names
                if name in bucket_dirs
            ]
        if not paths:
            return empty_dataframe(self.spark, self._layout()).drop(_BUCKET)
        reader = self.spark.read.schema(self._layout()).option("basePath", self.path)
        return reader.parquet(*paths).select(*map(quoted, self.schema.names), COMMIT)


class BucketedTable(AppendTable):
    """An append-only table that supports null-safe point lookups on a key column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        super().__init__(spark, path, schema, bucket_by=[key])
        self._key = key

    def lookup(self, value: str | int | None) -> DataFrame:
        """Return the rows for a key value, pruning by bucket and by Parquet statistics."""
        lookup_key = F.lit(value).cast(self.schema[self._key].dataType)
        (bucket,) = (
            self.spark.range(1)
            .withColumn(self._key, lookup_key)
            .select(self._bucket())
            .first()
        )
        bucket_df = self._open(self._commits(), [bucket])
        return bucket_df.filter(F.col(self._key).eqNullSafe(lookup_key)).drop(COMMIT)


class KeyedTable(AppendTable):
    """A merge-on-read upsert table with one row per key.

    A commit contains at most one change per key, with an optional ``_deleted`` flag, and writes only
    those changes. The latest change for a key is determined by ``order``, then by commit order.
    Every ``compact_after`` commits, if the changes are at least as large as the base, the latest
    records are compacted into a new base commit, from which subsequent reads start.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        compact_after: int = 32,
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, bucket_by)
        if DELETED not in self.schema.names:
            self.schema.add(DELETED, BooleanType())
        self.keys = list(keys)
        self.order = list(order)
        self._compact_after = compact_after

    def commit(self, df: DataFrame, token: str) -> bool:
        changes_df = (
            df if DELETED in df.columns else df.withColumn(DELETED, F.lit(False))
        )
        previous_commits = self._commits()
        if not (new_commit := self._write(changes_df, token, previous_commits)):
            return False
        commits = self._since_base([*previous_commits, new_commit])
        if self._has_outgrown_base(commits):
            latest_df = self._winners(commits)
            # With a custom order, retain tombstones so late-arriving writes can't restore a key.
            base_df = latest_df if self.order else latest_df.filter(~F.col(DELETED))
            self._write(base_df, f"{_BASE}-{token}", commits)
        return True

    def versions(self) -> list[str]:
        """List the commit tokens, excluding compactions."""
        return [
            _token_of(name) for name in self._commits() if not _is_base_commit(name)
        ]

    def read_changes(self, before: str | None = None) -> DataFrame:
        """Return the stored rows, including superseded ones. Supports predicate pushdown."""
        return self._scan(self._since_base(self._commits(before))).drop(COMMIT)

    def history(self) -> DataFrame:
        """Return the snapshot after each commit, with the commit token in the ``version`` column.

        Runs in a single pass: a key's latest record as of a commit is valid until its next change.
        """
        commits = [name for name in self._commits() if not _is_base_commit(name)]
        commit_ids = F.lit([name.removeprefix(f"{COMMIT}=") for name in commits]).cast(
            "array<string>"
        )
        key_window = Window.partitionBy(*map(quoted, self.keys)).orderBy(COMMIT)
        sort_key = F.struct(*map(quoted, self.order), COMMIT)
        valid_from = F.array_position(commit_ids, F.col(COMMIT))
        valid_to = F.lead(valid_from, default=len(commits) + 1).over(key_window)
        return (
            self._scan(commits)
            .select(
                F.max_by(F.struct("*"), sort_key).over(key_window).alias("winner"),
                F.slice(commit_ids, valid_from, valid_to - valid_from).alias("held_by"),
            )
            .select(F.explode("held_by").alias("_id"), "winner.*")
            .filter(~F.col(DELETED))
            .withColumn("version", F.expr("substring(_id, instr(_id, '-') + 1)"))
            .drop("_id", DELETED, COMMIT)
        )

    def _content(
        self, commits: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        return (
            self._winners(self._since_base(commits), among)
            .filter(~F.col(DELETED))
            .drop(DELETED)
        )

    def _winners(
        self, commits: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        changes_df = self._scan(commits, among)
        if len(commits) > 1:
            changes_df = last_per_key(changes_df, self.keys, [*self.order, COMMIT])
        return changes_df.drop(COMMIT)

    def _has_outgrown_base(self, commits: Sequence[str]) -> bool:
        base_commit, *delta_commits = commits
        if not delta_commits or len(delta_commits) % self._compact_after:
            return False
        return sum(map(self._folder.size, delta_commits)) >= self._folder.size(
            base_commit
        )

    @staticmethod
    def _since_base(commits: Sequence[str]) -> Sequence[str]:
        base_indices = [i for i, name in enumerate(commits) if _is_base_commit(name)]
        return commits[max(base_indices, default=0) :]


class TimeIndex:
    """An index for reading a time range from an append-only table without scanning older commits.

    ``time`` is a SQL expression for a row's integer timestamp. All commits must go through the
    index, which records the high-water mark at each commit. These are monotonic even if rows arrive
    out of order, so a backward search can stop at the first high-water mark before the range.
    """

    def __init__(self, table: AppendTable, time: str):
        self._table = table
        self._time = time
        self._notes = Folder(table.spark, f"{table.path}/_reached")

    def commit(self, df: DataFrame, token: str, newest: int) -> bool:
        """Record the high-water mark and commit the rows. No row may be later than ``newest``."""
        if not self._notes.has(f"{token}.json"):
            previous_max_times = map(
                self._reached, self._table.tokens(before=token)[-1:]
            )
            self._notes.write_note(f"{token}.json", max([newest, *previous_max_times]))
        return self._table.commit(df, token)

    def read_between(
        self, start: int, end: int, before: str | None = None
    ) -> DataFrame:
        """Return the rows from ``start`` to ``end`` inclusive, committed before the given token."""
        tokens_desc = reversed(self._table.tokens(before))
        recent_tokens = itertools.takewhile(
            lambda token: self._reached(token) >= start, tokens_desc
        )
        return self._table.read_commit(*recent_tokens).filter(
            f"{self._time} BETWEEN {start} AND {end}"
        )

    def _reached(self, token: str) -> int:
        return self._notes.read_note(f"{token}.json")


class BatchJournal:
    """A log of per-batch job state, such as the watermark, that makes replays deterministic."""

    def __init__(self, spark: SparkSession, path: str, initial_state: Any):
        self._folder = Folder(spark, path)
        names = self._folder.names("batch-")
        self._count = len(names)
        self._last = (
            self._folder.read_note(names[-1])
            if names
            else {"token": None, "after": initial_state}
        )

    @property
    def last(self) -> tuple[str | None, Any]:
        """The latest token and the state recorded for it."""
        return self._last["token"], self._last["after"]

    @property
    def last_step(self) -> tuple[Any, Any]:
        """The state before and after the latest batch. Requires at least one recorded batch."""
        return self._last["before"], self._last["after"]

    def decide(self, token: str, update_fn: Callable[[Any], Any]) -> tuple[Any, Any]:
        """Return the JSON state before and after a batch. ``update_fn`` runs once per token."""
        if self._last["token"] != token:
            previous_state = self._last["after"]
            entry = {
                "token": token,
                "before": previous_state,
                "after": update_fn(previous_state),
            }
            self._folder.write_note(f"batch-{self._count:010d}.json", entry)
            self._last, self._count = entry, self._count + 1
        return self._last["before"], self._last["after"]
