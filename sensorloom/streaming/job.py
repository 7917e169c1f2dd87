"""Run streaming queries as named jobs that resume from their checkpoints."""

from __future__ import annotations

import copy
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensorloom.functions.sql_function import quoted
from sensorloom.operators.rows import empty_dataframe, union_all
from sensorloom.session import defaults_applied, partitions_raised
from sensorloom.sources.stored import AppendTable, KeyedTable
from sensorloom.workspace import Folder, is_local, generate_unique_path

# Processes one micro-batch with an idempotency token that is stable across replays. Returns False
# if the batch was already processed and the handler didn't read it.
BatchHandler = Callable[[DataFrame, str], bool | None]

# Applied unless overridden in the session config.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Each state store has an off-heap write buffer, so use smaller buffers when there are many stores.
_MANY_STORES_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16"
}


@dataclass(frozen=True)
class RunOptions:
    """Options for running a job.

    ``folder`` holds the job's tables and checkpoints; reusing it resumes the job. It defaults to a
    new folder under ``spark.checkpoint.dir``. With a trigger ``interval`` the job runs until
    stopped; otherwise it terminates once the backlog is processed. ``final`` marks the backlog as
    the end of the input, so buffered rows waiting for later data are flushed.
    """

    folder: str | None = None
    interval: timedelta | None = None
    final: bool = False

    def __post_init__(self) -> None:
        if self.final and self.interval is not None:
            raise ValueError("a job that keeps running has no final input")


ONE_OFF = RunOptions(final=True)


def multiplex_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams so they share micro-batches, prefixing each one's columns with its label."""
    return union_all(
        df.toDF(*(f"{label}:{name}" for name in df.columns)).withColumn(
            "stream", F.lit(label)
        )
        for label, df in streams.items()
    )


def demultiplex_batch(batch: DataFrame, label: str) -> DataFrame:
    stream_columns = [name for name in batch.columns if name.startswith(f"{label}:")]
    df = batch.filter(F.col("stream") == label).select(*map(quoted, stream_columns))
    return df.toDF(*(name.removeprefix(f"{label}:") for name in stream_columns))


class _BatchDispatcher:
    """Dispatches a query's micro-batches to its handler until closed."""

    def __init__(self, handler: BatchHandler):
        self.refused = False
        self._handle = handler
        self._open = True
        self._busy = threading.Lock()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self._busy:
            if not self._open:
                self.refused = True
                raise InterruptedError(
                    "the job is stopping; this batch runs when it is resumed"
                )
            # The query ID is stored in the checkpoint, so it changes exactly when state is dropped.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if self._handle(batch, f"{uuid.UUID(query_id).hex}-{batch_id}") is False:
                # Stateful operators only commit a batch's state when its output is consumed.
                batch.write.format("noop").mode("append").save()

    def close(self) -> None:
        with self._busy:
            self._open = False


class Job:
    """A group of streaming queries that start and stop together and write to a folder of tables.

    A new query gets at least ``min_partitions`` shuffle partitions, with one state store each.
    A resumed query keeps its existing partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        options: RunOptions = ONE_OFF,
        min_partitions: int = 1,
    ):
        self.spark = spark
        self.name = name
        self.options = options
        self.id = uuid.uuid4().hex
        self.folder = options.folder or generate_unique_path(spark, name)
        self.queries: list[StreamingQuery] = []
        self._least_partitions = min_partitions
        self._batches: list[_BatchDispatcher] = []
        self._last_steps: list[Callable[[], None]] = []

    def within(self, name: str) -> Job:
        """Return a sub-job with its own subfolder. Its queries belong to this job."""
        sub_job = copy.copy(self)
        sub_job.name, sub_job.folder = f"{self.name}: {name}", self.path(name)
        return sub_job

    def on_finish(self, callback: Callable[[], None]) -> None:
        """Register a callback for ``wait`` to run once all queries have processed their backlog."""
        self._last_steps.append(callback)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType | str) -> AppendTable:
        """Return an append table in the job's folder."""
        return AppendTable(self.spark, self.path(name), schema)

    def is_new(self, query_name: str) -> bool:
        """Return True if the query has never started a batch and so has none to replay."""
        return not Folder(
            self.spark, self.path(f"checkpoints/{query_name}/offsets")
        ).names("[0-9]")

    def start(
        self,
        query_name: str,
        stream: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start one of the job's queries, with its own checkpoint under ``query_name``."""
        dispatcher = _BatchDispatcher(handler)
        writer = (
            stream.writeStream.queryName(f"{self.name}: {query_name} ({self.id[:8]})")
            .outputMode(mode)
            .option("checkpointLocation", self.path(f"checkpoints/{query_name}"))
            .foreachBatch(dispatcher)
        )
        if self.options.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.options.interval.total_seconds()} seconds"
            )
        session = stream.sparkSession
        with (
            defaults_applied(session, self._stream_defaults(mode)),
            partitions_raised(session, self._least_partitions) as partitions_increased,
            defaults_applied(
                session, _MANY_STORES_DEFAULTS if partitions_increased else {}
            ),
        ):
            self.queries.append(writer.start())
        self._batches.append(dispatcher)
        return self.queries[-1]

    @property
    def failure(self) -> Exception | None:
        """The first failed query's exception, ignoring failures caused by stopping the job."""
        queries = zip(self.queries, self._batches, strict=True)
        errors = (
            query.exception() for query, dispatcher in queries if not dispatcher.refused
        )
        return next(filter(None, errors), None)

    @property
    def state(self) -> str:
        if any(query.isActive for query in self.queries):
            return "RUNNING"
        return "FAILED" if self.failure else "FINISHED"

    def wait(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        wait_for_all([self])

    def has_ended(self) -> bool:
        """Wait briefly and return whether all queries have terminated. Raise if one failed."""
        for query in self.queries:
            with suppress(StreamingQueryException):
                query.awaitTermination(1)
        all_terminated = not any(query.isActive for query in self.queries)
        if failure := self.failure:
            raise failure
        while all_terminated and self._last_steps:
            self._last_steps.pop(0)()
        return all_terminated

    def stop(self) -> None:
        """Stop all queries gracefully, letting each finish its in-flight batch."""
        self._last_steps.clear()
        for query, dispatcher in zip(self.queries, self._batches, strict=True):
            dispatcher.close()
            if query.isActive:
                query.stop()

    def run(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Run the job's only query until it terminates."""
        self.start("main", stream, handler, mode)
        self.wait()

    def append(
        self,
        stream: DataFrame,
        name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> AppendTable:
        """Run the job, applying ``transform`` to each batch and appending it exactly once."""
        table = self.table(
            name, transform(empty_dataframe(self.spark, stream.schema)).schema
        )
        self.run(stream, lambda batch, token: table.commit(transform(batch), token))
        return table

    def upsert(
        self, aggregated_df: DataFrame, name: str, keys: Sequence[str]
    ) -> KeyedTable:
        """Run the job, upserting the changed rows of a streaming aggregate into a table."""
        table = KeyedTable(self.spark, self.path(name), aggregated_df.schema, keys)
        self.run(aggregated_df, table.commit, mode="update")
        return table

    def ticking(self, stream: DataFrame) -> DataFrame:
        """Force a long-running job to process a batch every trigger interval, even without data."""
        if not self.options.interval:
            return stream
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return stream.unionByName(
            ticks.filter("value < 0").select(), allowMissingColumns=True
        )

    def _stream_defaults(self, mode: str) -> dict[str, str]:
        defaults = dict(STREAM_DEFAULTS)
        if mode == "update":
            # No-data batches update no rows here and would only add empty commits.
            defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        if is_local(self.spark):
            # Streams can't coalesce small partitions, so use one state store per core locally.
            cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(cores)
        return defaults


def wait_for_all(jobs: Sequence[Job]) -> None:
    """Wait for all jobs to terminate. If one fails, stop them all and raise its error."""
    try:
        running = jobs
        while running:
            running = [job for job in running if not job.has_ended()]
    finally:
        for job in jobs:
            job.stop()
