from functools import reduce

import pytest
from pyspark.errors import PySparkException

from clicktide.functions.hashing import bitmap_offset
from clicktide.functions.parsing import (
    extract_json_integer,
    parse_integer,
    parse_log_time,
    strip_blanks,
)
from clicktide.functions.times import format_instant, period_end, utc_day


def evaluate(spark, cases: dict, sql_type: str, column_fn) -> dict:
    df = spark.createDataFrame([(value,) for value in cases], f"value {sql_type}")
    return dict(df.select("value", column_fn("value")).collect())


def test_parse_integer_accepts_only_sign_and_ascii_digits_in_bigint_range(spark):
    cases = {"+007": 7, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1}
    cases |= dict.fromkeys(
        ["", "-", " 1", "1\n", "1.0", "1e3", "１", "1L", "9223372036854775808", None]
    )
    assert evaluate(spark, cases, "string", parse_integer) == cases


def test_strip_blanks_trims_only_spaces_and_c0_control_characters(spark):
    cases = {"\0\t a b \x1f": "a b", "\xa0a\x7f": "\xa0a\x7f", " \t": ""}
    assert evaluate(spark, cases, "string", strip_blanks) == cases


def test_parse_log_time_requires_valid_timestamp_in_exact_format(spark):
    cases = {
        "29/02/2024:16:46:49": 1709225209,
        "31/12/1969:23:59:59": -1,
        "10/03/2024:02:30:00": 1710037800,
    }
    cases |= dict.fromkeys(
        [
            "29/02/2023:00:00:00",
            "01/01/2024:24:00:00",
            "01/01/2024:23:59:60",
            "1/01/2024:00:00:00",
            "",
            None,
        ]
    )
    assert evaluate(spark, cases, "string", parse_log_time) == cases


def test_extract_json_integer_requires_integer_literal_in_well_formed_object(spark):
    cases = {'{"k": -3}': -3, '{"a": {"k": 1}, "k": 2}': 2}
    cases |= dict.fromkeys(
        ['{"k": "1"}', '{"k": 1.0}', '{"k": 1} x', '{"k": 1},{"k": 1}', "[]", None]
    )
    cases |= dict.fromkeys(['{"k":1},null]', '{"k":1},{"k":2}] junk'])
    assert (
        evaluate(spark, cases, "string", lambda value: extract_json_integer(value, "k"))
        == cases
    )


def test_calendar_functions_use_utc_and_round_down(spark):
    timestamps = {-1: "1969-12-31 23:59:59.0", 1710037800: "2024-03-10 02:30:00.0"}
    assert evaluate(spark, timestamps, "bigint", format_instant) == timestamps
    days = {-1: "1969-12-31", 86399: "1970-01-01", 86400: "1970-01-02"}
    assert (
        evaluate(spark, days, "bigint", lambda value: utc_day(value).cast("string"))
        == days
    )
    period_ends = {-1: 0, 3599: 3600, 3600: 7200}
    assert (
        evaluate(spark, period_ends, "bigint", lambda value: period_end(3600, value))
        == period_ends
    )


def test_format_instant_supports_full_bigint_range(spark):
    cases = {
        -62167219200: "0000-01-01 00:00:00.0",
        -62167219201: "-0001-12-31 23:59:59.0",
        -12219292801: "1582-10-14 23:59:59.0",
        253402300800: "10000-01-01 00:00:00.0",
        2**63 - 1: "292277026596-12-04 15:30:07.0",
        -(2**63): "-292277022657-01-27 08:29:52.0",
    }
    assert evaluate(spark, cases, "bigint", format_instant) == cases


def test_utc_day_error_includes_out_of_range_timestamp(spark):
    with pytest.raises(PySparkException, match="the time 1700000000000000 has no date"):
        evaluate(spark, {17 * 10**14: None}, "bigint", utc_day)


@pytest.mark.parametrize("bits", [1 << 29, 1000, 1 << 52])
def test_bitmap_offset_matches_reference_polynomial_hash(spark, bits):
    cases = {
        value: reduce(lambda acc, char: (acc * 61 + ord(char)) % bits, str(value), 0)
        for value in (0, 9, 10, -1, 5988218901220, 2**63 - 1, -(2**63))
    }
    assert (
        evaluate(spark, cases, "bigint", lambda value: bitmap_offset(value, bits))
        == cases
    )
