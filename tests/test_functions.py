"""Tests for parsing dates, numbers and flags, and for flattening nested columns."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, explode, from_json, lit, split, to_date

from casemill.functions import dates, values
from casemill.functions.nested import assign_leaf_names
from casemill.operators.shaping import take_first_elements, flatten


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def readings(spark, configure, request):
    """Return a function that maps input strings to an expression's results, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def evaluate(expression, inputs, column="text"):
        df = spark.range(1).select(explode(lit(list(inputs))).alias(column))
        return dict(df.select(column, expression).collect())

    return evaluate


def test_parse_date_requires_valid_date_or_year_month(readings):
    invalid = [
        "2020",
        "",
        "junk",
        "20201399",
        "20190230",
        "2020011",
        "202013",
        "2020-01",
        " 20200131",
        "00000101",
    ]
    expected = {
        "20200131": date(2020, 1, 31),
        "202001": date(2020, 1, 1),
        **dict.fromkeys([*invalid, None]),
    }
    assert readings(dates.parse_date("text"), expected) == expected


def test_parse_date_accepts_custom_formats(readings):
    expected = {"2020": date(2020, 1, 1), "20200131": None}
    assert readings(dates.parse_date("text", ["yyyy"]), expected) == expected


def test_nullify_unknown_matches_only_uppercase_marker(readings):
    expected = {
        "USED FOR UNKNOWN": None,
        "JUNK": None,
        "unk": "unk",
        "PAIN": "PAIN",
        "": "",
        None: None,
    }
    assert readings(values.nullify_unknown(col("text")), expected) == expected


def test_parse_decimal_accepts_only_plain_unsigned_decimals(readings):
    expected = {
        "7": 7.0,
        "007.50": 7.5,
        **dict.fromkeys(["-1", "72,5", "1e2", ".5", "5.", "5\n", "NaN", "٣", ""]),
    }
    assert readings(values.parse_decimal(col("text")), expected) == expected


def test_report_version_parses_integer_or_defaults_to_zero(readings):
    expected = {
        "10": 10,
        "01": 1,
        "999999999": 999999999,
        "9999999999": 0,
        "v2": 0,
        "-1": 0,
        "": 0,
        None: 0,
    }
    assert (
        readings(values.report_version(), expected, "safetyreportversion") == expected
    )


def test_age_units_convert_exactly_to_whole_years(readings):
    ten_years = ["1 800", "10 801", "120 802", "520 803", "3650 804", "87600 805"]
    expected = {
        **dict.fromkeys(ten_years, 10.0),
        "120 801": 120.0,
        "13 800": None,
        "10 806": None,
        "ADULT 801": None,
    }
    parts = split("text", " ")
    assert readings(values.age_years(parts[0], parts[1]), expected) == expected


def test_quarter_numbers_are_consecutive(readings):
    next_quarter = dates.quarter_from_number(dates.quarter_number(to_date("text")) + 1)
    expected = {"2020-12-31": date(2021, 1, 1), "2021-01-01": date(2021, 4, 1)}
    assert readings(next_quarter, expected) == expected


def test_ntz_timestamps_are_interpreted_as_utc(spark):
    dst_gap_time = datetime(2021, 3, 14, 2, 30, 0, 7)
    timestamp_col = dates.ntz_to_timestamp(
        lit(dst_gap_time.isoformat()).cast("timestamp_ntz")
    )
    timestamp, round_tripped = (
        spark.range(1)
        .select(timestamp_col, dates.timestamp_to_utc_ntz(timestamp_col))
        .first()
    )
    assert timestamp.astimezone(UTC) == dst_gap_time.replace(tzinfo=UTC)
    assert round_tripped == dst_gap_time


def test_take_first_elements_handles_edge_cases(spark):
    arrays_df = spark.sql(
        "SELECT array('a', 'b') a, array_remove(array('a'), 'a') b, array(NULL, 'b') `c.d`, 'x' e"
    )
    assert take_first_elements(arrays_df).first().asDict() == {
        "a": "a",
        "b": None,
        "c.d": None,
        "e": "x",
    }
    assert take_first_elements(arrays_df, ["b", "absent"]).first().a == ["a", "b"]


def test_flatten_names_columns_after_leaf_fields(spark):
    nested_df = spark.sql(
        """SELECT named_struct('b', 1, 'c', named_struct('ref.no', 2, 'odd`name', 3)) a,
            array(named_struct('f', 4), named_struct('f', 5)) e, map('k', 6) m, array(array(named_struct('x', 7))) g"""
    )
    flat_row = flatten(nested_df).first().asDict(recursive=True)
    assert flat_row == {
        "b": 1,
        "ref.no": 2,
        "odd`name": 3,
        "f": [4, 5],
        "m": {"k": 6},
        "g": [[{"x": 7}]],
    }
    assert flatten(nested_df, without=[("a", "c"), ("g",), ("absent",)]).columns == [
        "b",
        "f",
        "m",
    ]


def test_flatten_concatenates_nested_arrays(spark):
    text = '[{"inner": [{"x": 1}, {"x": 2}]}, {}, null, {"inner": [{"x": 3}]}]'
    outer = from_json(lit(text), "array<struct<inner: array<struct<x: int>>>>")
    nested_df = spark.range(1).select(outer.alias("outer"))
    assert flatten(nested_df).first().asDict() == {"x": [1, 2, 3]}


def test_colliding_leaf_names_are_prefixed_with_parent_name():
    paths = [
        ("sender", "code"),
        ("source", "code"),
        ("other", "CODE"),
        ("sender_code",),
    ]
    names = assign_leaf_names(paths, favoured=[("source", "code")])
    assert [names[path] for path in paths] == [
        "sender_code_",
        "code",
        "other_CODE",
        "sender_code",
    ]
