import pytest

from sensorloom import workspace
from sensorloom.sources.stored import (
    AppendTable,
    BucketedTable,
    BatchJournal,
    KeyedTable,
    TimeIndex,
)
from tests.compare import collect_sorted_rows

CHANGE_SCHEMA = "k STRING, n INT, _deleted BOOLEAN"


def get_input_buckets(df):
    return {file.split("/")[-2] for file in df.inputFiles()}


def test_commit_is_idempotent_per_token(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    assert collect_sorted_rows(table.read()) == []
    assert table.commit(spark.range(2), "first")
    assert not table.commit(spark.range(9), "first")
    assert table.commit(spark.range(1), "second")
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]
    assert collect_sorted_rows(table.read(before="second")) == [(0,), (1,)]


def test_partial_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id = 8, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.commit(failing_df, "load")
    assert table.tokens() == []
    table.commit(spark.range(9), "load")
    assert table.read().count() == spark.read.parquet(table.path).count() == 9


def test_upserts_and_deletes_preserve_version_history(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), CHANGE_SCHEMA, ["k"], compact_after=2)
    changes_by_token = {
        "one": [("a", 1, False), (None, 1, False)],
        "two": [("a", 2, False), ("b", 2, False)],
        "three": [("a", None, True), ("absent", None, True)],
        "four": [(None, 4, False)],
    }
    for token, changes in changes_by_token.items():
        table.commit(spark.createDataFrame(changes, CHANGE_SCHEMA), token)

    assert collect_sorted_rows(table.read()) == [(None, 4), ("b", 2)]
    assert all("base" in file or "four" in file for file in table.read().inputFiles())
    assert collect_sorted_rows(table.read_version("two")) == [
        (None, 1),
        ("a", 2),
        ("b", 2),
    ]
    for token in changes_by_token:
        snapshot_df = table.history().filter(f"version = '{token}'")
        assert collect_sorted_rows(snapshot_df, "k", "n") == collect_sorted_rows(
            table.read_version(token)
        )


def test_tombstone_survives_compaction_and_stale_writes(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), CHANGE_SCHEMA, ["k"], order=["n"], compact_after=2
    )
    for n, deleted in [(1, False), (9, True), (2, False), (5, False)]:
        table.commit(spark.createDataFrame([("a", n, deleted)], CHANGE_SCHEMA), f"n{n}")
    assert "base-n2" in table.tokens()
    assert table.versions() == ["n1", "n9", "n2", "n5"]
    assert collect_sorted_rows(table.read()) == []


def test_key_lookup_scans_one_bucket(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "k BIGINT, id BIGINT", "k")
    table.commit(spark.range(40).selectExpr("id % 20 AS k", "id"), "load")
    assert collect_sorted_rows(table.lookup(7)) == [(7, 7), (7, 27)]
    assert (
        len(get_input_buckets(table.lookup(7)))
        == 1
        < len(get_input_buckets(table.read()))
    )


def test_keyed_table_single_key_read_scans_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k BIGINT, n INT", ["k"], bucket_by=["k"])
    for n in (1, 2):
        table.commit(
            spark.range(100 // n).selectExpr("id AS k", f"{n} AS n"), f"load-{n}"
        )
    for key, n in [(7, 2), (70, 1)]:
        result_df = table.read(among=spark.range(key, key + 1).toDF("k"))
        assert collect_sorted_rows(result_df) == [(key, n)]
        assert len(get_input_buckets(result_df)) == 1


def test_journal_returns_original_entry_for_replayed_batch(spark, tmp_path):
    assert BatchJournal(spark, str(tmp_path), 0).decide("a", lambda n: n + 1) == (0, 1)
    reopened_journal = BatchJournal(spark, str(tmp_path), 0)
    assert reopened_journal.decide("a", lambda n: n + 50) == (0, 1)
    assert reopened_journal.decide("b", lambda n: n + 2) == (1, 3)


def test_time_range_read_prunes_commits(spark, tmp_path):
    index = TimeIndex(AppendTable(spark, str(tmp_path), "id BIGINT"), "id")
    ranges_by_token = {
        "oldest": (0, 9),
        "ahead": (10, 29),
        "behind": (12, 14),
        "newest": (25, 30),
    }
    for token, (min_time, max_time) in ranges_by_token.items():
        assert index.commit(spark.range(min_time, max_time + 1), token, newest=max_time)
    assert not index.commit(spark.range(25, 31), "newest", newest=30)

    recent_df = index.read_between(28, 30)
    assert collect_sorted_rows(recent_df) == [(28,), (28,), (29,), (29,), (30,)]
    assert not any("-oldest/" in file for file in recent_df.inputFiles())
    assert collect_sorted_rows(index.read_between(28, 30, before="newest")) == [
        (28,),
        (29,),
    ]
    assert collect_sorted_rows(index.read_between(9, 10)) == [(9,), (10,)]
    assert index.read_between(31, 40).inputFiles() == []


def test_intermediate_tables_are_materialized_under_shared_root(spark):
    files = workspace.materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        workspace.get_shared_root(spark).split(":")[-1] in file for file in files
    )
