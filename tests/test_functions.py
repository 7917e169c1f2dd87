"""Tests for scalar functions and UDFs. All documents and malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql import functions as F

from sensorloom.functions import numbers, times
from sensorloom.functions.documents import json_field
from sensorloom.functions.registry import register_built_ins, register_function
from sensorloom.functions.sql_function import literal
from sensorloom.reports.user_functions import register_packaged_function


def assert_cases(spark, function, cases):
    """Check each (*args, expected) case via both the Column API and the registered SQL function."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in function.parameters.items()
    )
    input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
    function.register(spark, "under_test")
    sql_call = F.call_function("UNDER_TEST", *function.parameters)
    results = input_df.select(function(*function.parameters), sql_call).collect()
    assert [tuple(row) for row in results] == [(case[-1], case[-1]) for case in cases]


def test_json_field(spark):
    cases = [
        (None, "id", None),
        ("", "", None),
        ("{}", None, None),
        ("{}", "id", None),
        ('{"id":"urn:9"}', "id", "urn:9"),
        ('{"id":"urn:9"}', "ID", None),
        ('{"level": {"type": "Property", "value": "2.0"}}', "level", "2.0"),
        ('{"pm2.5":1}', "pm2.5", "1"),
        ('{"a":true}', "a", "true"),
        ('{"a":null}', "a", None),
        ('{"a":[7]}', "a", "7"),
        ('{"a":[7,null]}', "a", None),
        ('{"a":{"x":1}}', "a", None),
        ('{"a":{"value":{"value":1}}}', "a", None),
        ('{"a":{"value":["x"]}}', "a", "x"),
        (r'{"a":"{\"value\":3}"}', "a", '{"value":3}'),
        ("{'a':1}", "a", None),
        ('[{"a":1}]', "a", None),
    ]
    assert_cases(spark, json_field, cases)


def test_local_time_across_dst_transitions(spark):
    cases = [
        (0, "Europe/Berlin", datetime(1970, 1, 1, 1)),
        (-1, "Europe/Berlin", datetime(1970, 1, 1, 0, 59, 59, 999_000)),
        (1616893199999, "Europe/Berlin", datetime(2021, 3, 28, 1, 59, 59, 999_000)),
        (1616893200000, "Europe/Berlin", datetime(2021, 3, 28, 3)),
        (1635640200000, "Europe/Berlin", datetime(2021, 10, 31, 2, 30)),
        (1635643800000, "Europe/Berlin", datetime(2021, 10, 31, 2, 30)),
        (times.MAX_EPOCH_MS, "UTC", datetime(9999, 12, 31, 23, 59, 59, 999_000)),
        (times.MAX_EPOCH_MS + 1, "UTC", None),
        (-(2**63), "UTC", None),
        (None, "UTC", None),
        (0, None, None),
    ]
    assert_cases(spark, times.local_time, cases)


def test_local_time_raises_on_unknown_time_zone(spark):
    zones_df = spark.createDataFrame([("Europe/Nowhere",)], "zone STRING")
    with pytest.raises(DateTimeException, match="Europe/Nowhere"):
        zones_df.select(times.local_time("0L", "zone")).collect()


def test_times_round_down_before_1970(spark):
    assert_cases(
        spark, times.utc_date, [(-1, date(1969, 12, 31)), (0, date(1970, 1, 1))]
    )
    assert_cases(
        spark, times.epoch_ms, [(datetime(1969, 12, 31, 23, 59, 59, 999_999), -1)]
    )


def test_finite_double(spark):
    valid_cases = [
        (" -1.5e3 ", -1500.0),
        ("+.5", 0.5),
        ("5.", 5.0),
        ("1e-999", 0.0),
        ("1e308", 1e308),
    ]
    invalid_inputs = [
        None,
        "",
        ".",
        "e5",
        "NaN",
        "Infinity",
        "1e309",
        "71F",
        "0x1p3",
        "1\n",
        "9" * 60_000,
    ]
    assert_cases(
        spark,
        numbers.finite_double,
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_integer(spark):
    cases = [
        ("+7", 7),
        (str(-(2**63)), -(2**63)),
        (str(2**63), None),
        ("1.0", None),
        (" 1", None),
    ]
    assert_cases(spark, numbers.parse_integer, cases)


def test_parse_decimal_rounds_source_text_to_two_places(spark):
    expected = {
        "1.005": "1.01",
        "-0.005": "-0.01",
        " 1e2 ": "100",
        "1e-999999999": "0",
        "1e16": None,
    }
    cases = [
        (text, float(text), value and Decimal(value))
        for text, value in expected.items()
    ]
    assert_cases(spark, numbers.parse_decimal, cases)


def test_literals_preserve_quotes_and_backslashes(spark):
    text = "it's a \\ and a \\'"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_built_in_function_names_are_case_insensitive(spark):
    session = spark.newSession()
    register_built_ins(session)
    result = session.sql(
        """SELECT EPOCH2SQL(0, 'UTC'), getjsonfield('{"a": 1}', 'a')"""
    ).first()
    assert tuple(result) == (datetime(1970, 1, 1), "1")


def test_time_weighted_mean_sorts_within_group(spark):
    register_packaged_function(spark, "time-weighted-mean")
    means_df = spark.sql("""SELECT k, TIMEWEIGHTEDMEAN(t, v, n)
           FROM VALUES (1, 40, 99D, 4), (1, 10, 2D, 3), (1, 0, 6D, 1), (1, 10, 50D, 2),
                       (2, 5, 1D, 1) AS points(k, t, v, n)
           GROUP BY k""")
    assert dict(means_df.collect()) == {1: (6 * 10 + 2 * 30) / 40, 2: None}


def letters():
    @F.udtf(returnType="letter STRING")
    class Letters:
        def eval(self, word):
            yield from ((letter,) for letter in word)

    return Letters


def test_registers_python_udtf_from_factory(spark):
    register_function(spark, "letters", {"factory": f"{__name__}:letters"})
    assert [
        row.letter for row in spark.sql("SELECT * FROM LETTERS('ab')").collect()
    ] == ["a", "b"]
