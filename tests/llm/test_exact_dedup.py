import pytest
from pyspark.sql import functions as F

from sensorloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import assert_extra_columns_preserved, documents

LONG_TEXT = "word " * 200_000
ROWS = [
    (5, "a  b"),
    (3, "a\t\nb"),
    (None, "a b"),
    (4, " a b"),
    (6, "a b"),
    (7, None),
    (8, ""),
    (9, "twice"),
    (9, "twice"),
    (9, "same id"),
    (None, "no id"),
    (10, LONG_TEXT),
    (11, LONG_TEXT + " "),
    (12, LONG_TEXT + "."),
]


def always_colliding(content):
    return F.length(content) >= 0


@pytest.mark.parametrize("content_hash", [md5_bytes, always_colliding])
def test_groups_by_content_despite_hash_collisions(spark, content_hash):
    groups_df = find_exact_duplicates(documents(spark, ROWS), content_hash)
    assert collect_sorted_rows(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 3, 3, False),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (9, 9, 1, True),
        (9, 9, 2, True),
        (9, 9, 2, True),
        (10, 10, 2, True),
        (11, 10, 2, False),
        (12, 12, 1, True),
    ]


@pytest.mark.parametrize("content_hash", [md5_bytes, always_colliding])
def test_keeps_one_unmodified_row_per_text(spark, content_hash):
    deduplicated_df = drop_exact_duplicates(documents(spark, ROWS), content_hash)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        ROWS[n] for n in (10, 1, 3, 4, 5, 9, 7, 11, 13)
    ]
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
