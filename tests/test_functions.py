"""Test column expressions on hand-picked inputs."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from chartlake.functions import dates, json_text, variants
from chartlake.functions.codes import decode
from chartlake.functions.projection import JsonNode


@pytest.fixture
def check(spark):
    def assert_expression_results(
        expression, expected: dict, data_type: str = "string"
    ):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"x {data_type}"
        )
        results = [
            result for (result,) in input_df.select(expression(col("x"))).collect()
        ]
        assert dict(zip(expected, results)) == expected

    return assert_expression_results


def test_as_text_formats_json_values(check):
    check(
        lambda text: variants.as_text(json_text.parse_strict(text)),
        {
            '" a "': " a ",
            '"1.50"': "1.50",
            "true": "true",
            "null": None,
            "9.50": "9.5",
            "100.0": "100",
            "1e3": "1000",
            "-1.5E-7": "-0.00000015",
            "0.00000010": "0.0000001",
            '{"b": [1.0, null], "a": "é"}': '{"a":"é","b":[1,null]}',
        },
    )


def test_json_kind_returns_value_type(check):
    check(
        lambda text: variants.json_kind(json_text.parse_strict(text)),
        {
            "{}": "object",
            "[]": "array",
            '"[]"': "string",
            "1e3": "number",
            "0.5": "number",
        }
        | {"false": "boolean", "null": "null", "{bad": None},
    )


def test_to_number_accepts_only_decimal_strings(check):
    check(
        variants.to_number,
        {
            "-1.5": -1.5,
            " 2 ": 2.0,
            "1E-2": 0.01,
            "NaN": None,
            "1d": None,
            "true": None,
            "": None,
        },
    )


def test_parse_strict_requires_exactly_one_valid_value(check):
    check(
        lambda text: json_text.parse_strict(text).isNotNull(),
        {" {} ": True, "0": True, "": False, "1 2": False, "1,2": False, "{}]": False}
        | {"{}] x": False, '{"a":1,"a":1}': False, '"open': False, None: False},
    )


def test_strip_null_fields_handles_very_long_strings(spark):
    document = {"a": None, "long": '\\":null,' * 200_000, "b": None}
    input_df = spark.createDataFrame([(json.dumps(document),)], "x string")
    stripped = json_text.strip_null_fields(col("x"))
    text, field_count = input_df.select(
        stripped, json_text.count_fields(stripped)
    ).first()
    assert (json.loads(text), field_count) == ({"long": document["long"]}, 1)


def test_leading_date_parses_prefix_without_time_zone_conversion(check):
    check(
        dates.leading_date,
        {
            "2017-02-08T23:53:22-05:00": date(2017, 2, 8),
            "2020-02-291": date(2020, 2, 29),
        }
        | dict.fromkeys(
            ["2019", "2019-02-30", "0000-01-01", " 2019-01-01", "２０19-01-01", None]
        ),
    )


def test_date_problem_classifies_invalid_dates(check):
    check(
        dates.date_problem,
        {
            "2019": "PARTIAL",
            "2019-99": "PARTIAL",
            "2019-13-01T": "IMPOSSIBLE",
            "2019-01-01": None,
        }
        | {
            "2019\n": "NOT_A_DATE",
            "2019-4": "NOT_A_DATE",
            "": "NOT_A_DATE",
            None: None,
        },
    )


def test_utc_day_ignores_session_time_zone(check):
    year_end_timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2023)
    ]
    check(dates.utc_day, {ts: ts.date() for ts in year_end_timestamps}, "timestamp")


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(check):
    check(
        lambda as_of_date: dates.completed_years(lit(date(2000, 2, 29)), as_of_date),
        {date(2010, 2, 28): 9, date(2010, 3, 1): 10, date(2020, 2, 29): 20},
        "date",
    )


def test_decode(check):
    check(
        lambda code: decode(code, {"M": "MALE"}), {"M": "MALE", "m": None, None: None}
    )
    check(lambda code: decode(code, {"M": "MALE"}, "?"), {"m": "?", None: "?"})
    check(lambda code: decode(code, {None: "NONE"}, code), {"m": "m", None: "NONE"})


def test_projection_schema_includes_only_accessed_fields(spark):
    root = JsonNode(col("x"))
    root["name"][0]["family"].text()
    root["address"].length()
    assert root.data_type() == (
        "struct<`name`:array<struct<`family`:variant>>,`address`:array<struct<>>>"
    )
    root["name"].text()
    with pytest.raises(ValueError, match="conflicting shapes"):
        root.data_type()
