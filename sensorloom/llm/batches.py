"""Helpers for running NumPy code on Arrow text batches, chunked to bound memory usage.

The JVM and Python hold several off-heap copies of each batch, so a batch size limit is set if the
session has none. The setting is not restored, because Spark only reads it at execution time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorloom.llm.frames import unique_column_name
from sensorloom.llm.words import (
    SPAN_REMOVAL_SCHEMA,
    TokenizerConfig,
    TokenizedTexts,
    is_new,
)
from sensorloom.operators.rows import with_column_computed_once

Columns = Mapping[str, Any]

# Intermediate arrays take about 20 times the text size. A text longer than a chunk is never split.
_CHUNK_BYTES = 1 << 19
BATCH_BYTES = 8 * _CHUNK_BYTES
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about 512 KiB of ``text`` each."""
    for batch in batches:
        for row_slice in _parts(batch["text"]):
            yield batch[row_slice]


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each chunk of rows with a ``text`` column to any number of rows of the given schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_batch(func(chunk), arrow_schema) for chunk in pieces(batches))

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def with_text_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *args: Column
) -> DataFrame:
    """Add or replace the columns returned by ``func(texts, *args)``, one value per input row.

    Other columns stay in the JVM, and filtering on the result does not re-evaluate the UDF.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in _parts(columns[0])
        )
        batches = [_batch(result, arrow_schema) for result in results]
        return pa.concat_batches(batches).to_struct_array()

    _limit_arrow_batch_size(df.sparkSession)
    temp_col = unique_column_name(df, "computed")
    result_df = with_column_computed_once(
        df, temp_col, F.arrow_udf(process_batch, spark_schema)("text", *args)
    )
    return result_df.withColumns(
        {field: F.col(temp_col)[field] for field in spark_schema.names}
    ).drop(temp_col)


def remove_spans(
    df: DataFrame, spans: Column, tokenizer_config: TokenizerConfig
) -> DataFrame:
    """Remove word spans from ``text`` and add the other columns from `TokenizedTexts.cut`."""

    def remove_from_chunk(texts: pa.Array, span_lists: pa.Array) -> Columns:
        tokens = TokenizedTexts(texts, tokenizer_config)
        row_indices, starts, ends = flatten_spans(span_lists)
        return tokens.cut(
            tokens.bounds[row_indices] + starts, tokens.bounds[row_indices] + ends
        )

    return with_text_columns(df, remove_from_chunk, SPAN_REMOVAL_SCHEMA, spans)


def flatten_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a nullable list column."""
    row_indices = np.repeat(
        np.arange(len(span_lists)), pc.fill_null(pc.list_value_length(span_lists), 0)
    )
    starts, ends = (
        field.to_numpy().astype(np.int64) for field in span_lists.flatten().flatten()
    )
    return row_indices, starts, ends


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _parts(texts: pa.Array) -> list[slice]:
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    chunk_starts = np.flatnonzero(
        is_new(np.cumsum(sizes, dtype=np.int64) // _CHUNK_BYTES)
    )
    return [
        slice(*bounds)
        for bounds in pairwise([0, *chunk_starts[1:].tolist(), len(texts)])
    ]


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )
