"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "\x00", "no break   naïve 𝔴ords\x0b\x0c\r"]

# Names that the operators use for temporary and output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    _bits _cell _computed _copy _dropped _found _hits _lines _place _plan _source content count draw
    group hash key node plan root row row_key score size words a.b
""".split()


def create_dataframe(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(schema)))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return add_conflicting_columns(
        create_dataframe(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    row = result_df.first().asDict()
    assert all(
        row[name] == "extra"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced_columns
    )
    assert len(row) == len(result_df.columns)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    """Return alphabetic words sampled uniformly from a vocabulary of ``vocab_size`` words."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmt")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(length)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2), 3)
    return words


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `tests.compare.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
