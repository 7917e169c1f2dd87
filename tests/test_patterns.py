"""Tests for row pattern matching, checked against regexes over one letter per row."""

import random
import re

import pyarrow as pa
import pytest

from sensorloom.operators.patterns import RowPattern, PatternStep
from sensorloom.session import create_isolated_session
from tests.compare import collect_sorted_rows

DOWN, FAULT = "letter = 'd'", "letter = 'f'"


@pytest.fixture(scope="module")
def letters():
    hot_key_letters = "".join(random.Random(5).choices("uuddfx", k=400))
    return {
        "busy": hot_key_letters,
        None: f"u{'d' * 60}fu",
        "open": "uddf",
        "short": "u",
    }


@pytest.fixture(scope="module")
def rows(slicing, letters):
    records = [
        {"cid": cid, "at": position, "letter": None if letter == "x" else letter}
        for cid, text in letters.items()
        for position, letter in enumerate(text)
    ]
    random.Random(6).shuffle(records)
    return slicing.createDataFrame(pa.Table.from_pylist(records))


def test_matches_variable_length_runs_across_slices(rows, letters):
    steps = [
        PatternStep("up", "up.letter = 'u'"),
        PatternStep("down", run=DOWN),
        PatternStep("fault", "fault.rows <= down.rows", FAULT),
        PatternStep("next"),
    ]
    matches_df = RowPattern(["cid"], ["at"], steps).find(rows)
    expected = {
        (cid, match.start(), match.end(1) - 1, match.start(2), len(match[2]))
        for cid, text in letters.items()
        for match in re.finditer("(?=u(d+)(f+)[ux])", text)
        if len(match[2]) <= len(match[1])
    }
    actual = collect_sorted_rows(
        matches_df, "cid", "up.at", "down.last.at", "fault.first.at", "fault.rows"
    )
    assert (None, 0, 60, 61, 1) in expected and len(expected) > 2
    assert set(actual) == expected and len(actual) == len(expected)


@pytest.mark.parametrize("within", [1, 2])
def test_finds_overlapping_matches_within_time_limit(rows, letters, within):
    steps = [
        PatternStep("a"),
        PatternStep("b", "b.letter = a.letter"),
        PatternStep("c", "c.letter = a.letter"),
    ]
    matches_df = (
        RowPattern(["cid"], ["at"], steps, within).find(rows).filter("cid = 'busy'")
    )
    starts = [
        (match.start(),) for match in re.finditer(r"(?=([^x])\1\1)", letters["busy"])
    ]
    assert collect_sorted_rows(matches_df, "a.at") == (starts if within == 2 else [])


def test_sort_partition_count_scales_with_row_count(spark):
    settings = {
        "spark.sensorloom.series.minSliceRows": "50",
        "spark.sensorloom.series.taskRows": "200",
    }
    pattern = RowPattern(["cid"], ["id"], [PatternStep("a"), PatternStep("b")])
    for row_count in (1000, 3000):
        df = (
            create_isolated_session(spark, settings)
            .range(row_count)
            .selectExpr("id DIV 10 AS cid", "id")
        )
        partition_ids = pattern.find(df).selectExpr("spark_partition_id()").collect()
        assert (
            len(partition_ids) == row_count * 9 // 10
            and len(set(partition_ids)) == row_count // 200
        )


def test_matches_and_rest_equals_separate_calls(rows):
    pattern = RowPattern(
        ["cid"],
        ["at"],
        [PatternStep("up"), PatternStep("down", run=DOWN), PatternStep("next")],
    )
    segments_df = pattern.collapsed(pattern.pieces(rows, rows.columns))
    expected_dfs = pattern.matches(segments_df), pattern.unfinished(segments_df)
    for actual, expected in zip(
        pattern.matches_and_rest(segments_df), expected_dfs, strict=True
    ):
        assert (
            sorted(actual.collect(), key=repr)
            == sorted(expected.collect(), key=repr)
            != []
        )


@pytest.mark.parametrize(
    ("steps", "flaw"),
    [
        ([], "must end with"),
        ([PatternStep("down", run=DOWN)], "must end with"),
        ([PatternStep("a"), PatternStep("A")], "needs a name"),
        ([PatternStep("cid")], "needs a name"),
    ],
)
def test_rejects_invalid_pattern(steps, flaw):
    with pytest.raises(ValueError, match=flaw):
        RowPattern(["cid"], ["at"], steps)
