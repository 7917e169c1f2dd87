"""Bind a statement set's SQL to DataFrames in an isolated Spark session."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
)

from sensorloom.functions.registry import register_built_ins, register_function
from sensorloom.functions.sql_function import quoted
from sensorloom.operators.changelog import DELETED, snapshot
from sensorloom.operators.keyed import last_per_key
from sensorloom.operators.rows import empty_dataframe, union_all
from sensorloom.plans import shape
from sensorloom.plans.lineage import Lineage
from sensorloom.plans.operator_views import (
    RETENTION_UNSUPPORTED_MESSAGE,
    OperatorView,
    ViewContext,
    build_operator_view,
)
from sensorloom.plans.statement_set import (
    MODE_SETTING,
    RETENTION_SETTINGS,
    Insert,
    StatementSet,
    View,
)
from sensorloom.session import create_isolated_session
from sensorloom.sources import topics
from sensorloom.sources.table import STATIC_CONNECTOR, DeclarationError, Table
from sensorloom.streaming.scope import validate_scope
from sensorloom.streaming.views import ViewInput, validate_scope_keys
from sensorloom.workspace import Folder

# UTC preserves wall-clock timestamps. ANSI mode is off so one invalid cast doesn't fail the job.
_JOB_DEFAULTS = {"spark.sql.session.timeZone": "UTC", "spark.sql.ansi.enabled": "false"}

# Settings that map to a different Spark config key. All others are passed through unchanged.
_SPARK_CONFIG_KEYS = {"parallelism.default": "spark.sql.shuffle.partitions"}

_WATERMARK_DELAY_KEY = "spark.watermarkDelayMs"
_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]
_LOG = logging.getLogger(__name__)
_SQL_ERROR_LOG = PySparkLogger.getLogger("SQLQueryContextLogger")


class StatementError(DeclarationError):
    """Raised when one of a job's statements is invalid or unsupported."""

    def __init__(self, statement: str, cause: object):
        super().__init__(f"{cause}\nin the statement: {statement}")
        self.statement = statement


# Exceptions raised when Spark rejects an unsupported streaming query.
VALIDATION_ERRORS = (StatementError, AnalysisException, IllegalArgumentException)


@contextmanager
def blaming(statement: str) -> Iterator[None]:
    """Re-raise analysis and value errors as a StatementError for the given statement.

    Also suppresses PySpark's SQL error log for the current thread, because a rejected streaming
    query often just falls back to another execution strategy.
    """
    thread_id = threading.get_ident()

    def is_from_other_thread(record: logging.LogRecord) -> bool:
        return record.thread != thread_id

    _SQL_ERROR_LOG.addFilter(is_from_other_thread)
    try:
        yield
    except StatementError:
        raise
    except (AnalysisException, ValueError) as error:
        raise StatementError(statement, error) from error
    finally:
        _SQL_ERROR_LOG.removeFilter(is_from_other_thread)


class BoundStatements:
    """A statement set with its settings, functions, tables and views applied, in that order.

    The constructor validates every statement. For validation, streaming tables are registered as
    empty placeholders, which are replaced with the stream or a batch only while a sink's inserts
    are evaluated.

    ``offsets`` holds the start offsets of file topics resolved by a previous deployment. Offsets
    for the remaining tables are resolved and added.
    """

    def __init__(
        self,
        spark: SparkSession,
        statements: StatementSet,
        offsets: Mapping[str, Mapping[int, int]],
    ):
        settings = {
            _SPARK_CONFIG_KEYS.get(key, key): value
            for key, value in statements.settings.items()
        }
        for key in settings:
            if not key.startswith(
                ("spark.", "pipeline.", MODE_SETTING, *RETENTION_SETTINGS)
            ):
                _LOG.warning("The setting %s has no effect on %s", key, statements.name)
        self.session = create_isolated_session(spark, _JOB_DEFAULTS | settings)
        self.offsets = dict(offsets)
        self.operators: dict[str, OperatorView] = {}
        self._statements = statements
        self._inputs: dict[str, ViewInput] = {}
        self._live: dict[str, DataFrame] = {}
        self._empty: dict[str, DataFrame] = {}
        self._unwatermarked: dict[str, DataFrame] = {}
        self._outlines: dict[str, list[str]] = {}
        self._streams: dict[str, DataFrame] = {}
        self._reads: dict[str, list[str]] = {}
        self._row_wise: dict[str, bool] = {}
        self._lock = threading.RLock()

        for name, definition in statements.functions.items():
            with blaming(f"CREATE FUNCTION {name}"):
                register_function(self.session, name, definition)
        register_built_ins(self.session, statements.query_text)
        for sink in statements.sinks:
            if sink.path:
                Folder(spark, sink.path).create()
        for table in statements.sources:
            with blaming(f"CREATE TABLE {table.name}"):
                self._add_table(table)
        for view in statements.views:
            with blaming(view.statement):
                self._add_view(view)
        for sink in statements.sinks:
            self.evaluate(sink, {})
            with self.blaming_inserts(sink):
                self._check(sink)

    def blaming_inserts(self, sink: Table) -> AbstractContextManager[None]:
        return blaming(
            "; ".join(insert.text for insert in self._statements.inserts_into(sink))
        )

    def evaluate(self, sink: Table, input_dfs: Mapping[str, DataFrame]) -> DataFrame:
        """Return the union of a sink's inserts, evaluated against the given input DataFrames."""
        with self._showing(input_dfs):
            return union_all(
                self._fitted(i, sink) for i in self._statements.inserts_into(sink)
            )

    def stream_for(self, sink: Table) -> DataFrame:
        """Return a sink's inserts as a single streaming DataFrame."""
        if sink.name not in self._streams:
            self._streams[sink.name] = self.evaluate(sink, self._live)
        return self._streams[sink.name]

    def is_row_wise(self, sink: Table) -> bool:
        """Return whether a sink is streaming and each output row depends on one input record."""
        if sink.name not in self._row_wise:
            self._row_wise[sink.name] = False
            with suppress(*VALIDATION_ERRORS):
                df = self.stream_for(sink)
                self._row_wise[sink.name] = df.isStreaming and shape.is_row_wise(df)
        return self._row_wise[sink.name]

    def operator_of(self, sink: Table) -> str | None:
        """Return the name of the operator that a sink's inserts read from, if any."""
        inputs = self.inputs_of(sink) if self.operators else ()
        return next((name for name in inputs if name in self.operators), None)

    def state_of(self, sink: Table) -> list[str]:
        """Return a sink's state signature, which an update must preserve in order to resume."""
        if operator := self.operator_of(sink):
            return self._outlines[operator]
        signature = [
            *self._statements.refresh_scope(sink),
            *self._statements.refresh_link(sink),
        ]
        with suppress(*VALIDATION_ERRORS):
            lineage = self._lineage(df := self.stream_for(sink))
            has_join_state = lineage.joins() and shape.joins_streams(df)
            return (
                signature
                + lineage.state()
                + (lineage.joins() if has_join_state else [])
            )
        for name, source in self.inputs_of(sink).items():
            signature += [name, *source.keys, *source.order, *source.stream.columns]
        return signature

    def before_1970(self, table: Table) -> DataFrame:
        """Stream a watermarked table's rows at or before Spark's initial watermark (the epoch)."""
        df = self._unwatermarked[table.name]
        return df.filter(
            f"{quoted(table.watermark.column)} <= TIMESTAMP_NTZ '1970-01-01'"
        )

    def inputs_of(self, sink: Table) -> dict[str, ViewInput]:
        """Return the streaming tables and versioned views that a sink's inserts read."""

        def is_referenced(name: str) -> bool:
            try:
                return self.evaluate(sink, {name: self._live[name]}).isStreaming
            except StatementError:
                # The input is referenced where Spark doesn't allow a stream, e.g. in a subquery.
                return True

        if sink.name not in self._reads:
            self._reads[sink.name] = list(filter(is_referenced, self._inputs))
        return {name: self._inputs[name] for name in self._reads[sink.name]}

    def _add_table(self, table: Table) -> None:
        if not self._statements.is_streaming or table.connector == STATIC_CONNECTOR:
            self._show(table.name, topics.read_table(self.session, table))
        elif table.is_upsert:
            changes_df = topics.read_changes(self.session, table, streaming=True)
            self._add_stream(
                table.name,
                ViewInput(changes_df, table.primary_key, topics.CHANGE_ORDER),
            )
        else:
            if table.name not in self.offsets:
                self.offsets[table.name] = topics.resolve_start_offsets(
                    self.session, table
                )
            unwatermarked = table.without_watermark()
            df = topics.stream_table(
                self.session, unwatermarked, self.offsets[table.name], ordered=True
            )
            self._unwatermarked[table.name] = df
            self._add_stream(table.name, ViewInput(topics.apply_watermark(table, df)))

    def _add_view(self, view: View) -> None:
        query = view.query
        numbering = view.numbering()
        name = f"{view.name}__rows"
        if view.operator:
            self._add_operator(name, view, view.query)
            query = f"SELECT * FROM {quoted(name)}"
        elif numbering and (df := self._append_stream(numbering.all_rows)) is not None:
            if numbering.ascends:
                if not all(
                    sink.is_upsert for sink in self._statements.sinks_reading(view)
                ):
                    self._add_operator(name, view, numbering.all_rows)
            elif self._statements.retention.min_ms:
                self._add_operator(name, view, numbering.all_rows)
            else:
                self._add_stream(name, ViewInput(df, numbering.keys, numbering.order))
            if name in self._inputs:
                query = (
                    f"SELECT {numbering.columns} FROM {quoted(name)} {numbering.alias}"
                )
        self.session.sql(f"CREATE TEMPORARY VIEW {quoted(view.name)} AS {query}")

    def _add_operator(self, name: str, view: View, query: str) -> None:
        input_df = self._operator_input(query)
        schema = self.session.sql(query).schema
        delays_ms = {
            f.name: f.metadata[_WATERMARK_DELAY_KEY]
            for f in schema
            if _WATERMARK_DELAY_KEY in f.metadata
        }
        operator_view = build_operator_view(
            view, ViewContext(self._statements, input_df, delays_ms, self._versions_of)
        )
        numbering = view.numbering()
        definition = view.operator or (
            numbering.keys,
            numbering.order,
            numbering.ascends,
        )
        self._outlines[name] = [
            repr(definition),
            *input_df.columns,
            *self._lineage(input_df).output(),
        ]
        # Placeholder stream so Spark can plan the inserts that read the operator. Never started.
        placeholder_df = self.session.readStream.format("rate").load()
        output_col = F.from_json(
            F.col("value").cast("string"), operator_view.operator.schema
        ).alias("row")
        self._add_stream(
            name,
            ViewInput(
                placeholder_df.select(output_col).select("row.*"), operator_view.keys
            ),
        )
        self.operators[name] = operator_view

    def _operator_input(self, query: str) -> DataFrame:
        """Return a query as a stream without Spark watermarks, since operators track their own."""
        with self._showing(self._live | self._unwatermarked):
            df = self.session.sql(query)
        if self._append_stream(query) is None:
            raise ValueError(
                "an operator needs appended rows that no other operator makes"
            )
        return df

    def _versions_of(self, name: str) -> tuple[ViewInput, str]:
        """Return the version stream and time attribute of a versioned view or upsert table."""
        for view in self._statements.views:
            if (
                view.name == name
                and (numbering := view.numbering())
                and not numbering.ascends
            ):
                df = self._operator_input(numbering.all_rows)
                return (
                    ViewInput(df, numbering.keys, numbering.order),
                    numbering.order[0],
                )
        table = self._statements.table(name)
        if not table.is_upsert or not table.time_attribute:
            raise ValueError(
                f"{name} is no versioned view or upsert table with a time attribute"
            )
        changes_df = topics.read_changes(self.session, table, streaming=True)
        return (
            ViewInput(changes_df, table.primary_key, topics.CHANGE_ORDER),
            table.time_attribute,
        )

    def _append_stream(self, query: str) -> DataFrame | None:
        """Return a query as a stream if it is append-only and reads no operator, else None."""
        with suppress(*VALIDATION_ERRORS):
            with self._showing({name: self._live[name] for name in self.operators}):
                if self.operators and self.session.sql(query).isStreaming:
                    return None
            with self._showing(self._live):
                df = self.session.sql(query)
                if df.isStreaming and not shape.is_updating(df):
                    return df
        return None

    def _check(self, sink: Table) -> None:
        """Reject inserts that would silently write wrong rows or keep state that should expire."""
        statements = self._statements
        if name := self.operator_of(sink):
            source = self._inputs[name]
            df = self.evaluate(sink, {name: source.stream})
            if len(self.inputs_of(sink)) > 1 or not shape.is_row_wise(df):
                raise ValueError(
                    "inserts may only filter and project the rows of an operator view"
                )
            if sink.is_upsert != bool(source.keys):
                raise ValueError(
                    f"this view needs an {'upsert' if source.keys else 'append'} sink"
                )
            if source.keys and shape.can_retract_keys(
                self.stream_for(sink), sink.primary_key
            ):
                raise ValueError(
                    "a condition on this view's values would have to delete rows"
                )
        elif statements.retention.min_ms and self._keeps_state_for_ever(sink):
            raise ValueError(RETENTION_UNSUPPORTED_MESSAGE)
        elif (scope := statements.refresh_scope(sink)) and (
            inputs := self.inputs_of(sink)
        ):
            validate_scope_keys(scope, sink.primary_key, inputs)
            empty_dfs = {name: self._empty[name] for name in inputs}
            link = statements.refresh_link(sink)
            validate_scope(
                lambda **dfs: self.evaluate(sink, dfs), empty_dfs, scope, link
            )

    def _keeps_state_for_ever(self, sink: Table) -> bool:
        with suppress(*VALIDATION_ERRORS):
            df = self.stream_for(sink)
            return (
                df.isStreaming
                and shape.is_stateful(df)
                and not shape.drops_late_rows(df)
            )
        return True

    def _lineage(self, df: DataFrame) -> Lineage:
        tables = {
            table.name: {
                f.name: f"{table.name}.{f.expression or f.name}" for f in table.fields
            }
            for table in self._statements.tables
        }
        return Lineage(df, tables)

    def _add_stream(self, name: str, source: ViewInput) -> None:
        """Register a streaming input. Keyed inputs expose their current rows, not raw changes."""
        stream_df = source.stream
        if source.keys:
            deduplicate = snapshot if DELETED in stream_df.columns else last_per_key
            stream_df = deduplicate(stream_df, source.keys, source.order)
        self._inputs[name] = source
        self._live[name] = stream_df
        self._empty[name] = empty_dataframe(self.session, stream_df.schema)
        self._show(name, self._empty[name])

    @contextmanager
    def _showing(self, input_dfs: Mapping[str, DataFrame]) -> Iterator[None]:
        with self._lock:
            try:
                for name, df in input_dfs.items():
                    # A micro-batch belongs to its query's session; the union rebinds it to ours.
                    same_session = df.sparkSession is self.session
                    self._show(
                        name, df if same_session else union_all([self._empty[name], df])
                    )
                yield
            finally:
                for name in input_dfs:
                    self._show(name, self._empty[name])

    def _show(self, name: str, df: DataFrame) -> None:
        df.drop(*topics.CHANGE_ORDER).createOrReplaceTempView(quoted(name))

    def _fitted(self, insert: Insert, sink: Table) -> DataFrame:
        """Conform an insert's result to the sink schema, filling omitted columns with null."""
        sink_types = {
            field.name.lower(): field.dataType for field in sink.stored_schema
        }
        with blaming(insert.text):
            df = self.session.sql(insert.query)
            target_cols = (
                df.columns
                if insert.by_name
                else insert.columns or sink.stored_schema.names
            )
            if len(target_cols) != len(df.columns):
                message = (
                    f"{len(df.columns)} columns are inserted into {len(target_cols)}"
                )
                raise StatementError(insert.text, message)
            for name, source_field in zip(target_cols, df.schema, strict=True):
                target_type = sink_types.get(name.lower())
                if target_type is None:
                    raise StatementError(
                        insert.text, f"{sink.name} stores no column {name}"
                    )
                if not _is_assignable(source_field.dataType, target_type):
                    types = (
                        t.simpleString().upper()
                        for t in (target_type, source_field.dataType)
                    )
                    raise StatementError(
                        insert.text, "{} takes {}, not {}".format(name, *types)
                    )
            return df.toDF(*target_cols).to(sink.stored_schema)


def _is_assignable(source_type: DataType, target_type: DataType) -> bool:
    """Reject implicit casts that Spark allows: any type to string, and narrowing to an integer."""
    if isinstance(source_type, NullType):
        return True
    if target_type in _INTEGER_TYPES:
        return source_type in _INTEGER_TYPES[: _INTEGER_TYPES.index(target_type) + 1]
    return isinstance(source_type, StringType) == isinstance(target_type, StringType)
