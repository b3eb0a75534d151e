"""Column expressions, case by case. The payloads are made up for the tests, some broken on purpose."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import frame
from vigilist.functions import dates, flags, text


def assert_expression_results(spark, expression, cases: dict, ddl: str = "x string"):
    inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
    results = [row[0] for row in frame(spark, ddl, inputs).select(expression).collect()]
    assert dict(zip(cases, results)) == cases


def test_normalization_only_lowercases_and_trims_trailing_spaces(spark):
    cases = {
        "ACMÉ  ": "acmé",
        " a": " a",
        "a\t": "a\t",
        "a ": "a ",
        "ИВАН": "иван",
        "  ": "",
    }
    assert_expression_results(spark, text.normalize_text("x"), {**cases, None: None})
    assert {raw: text.normalize_literal(raw) for raw in cases} == cases


def test_keyword_matching_is_literal_and_case_insensitive(spark):
    cases = {
        "x/PACS.008": True,
        "pacsX008": False,
        "100%": True,
        "1000": False,
        None: None,
    }
    assert_expression_results(spark, text.contains_any("x", ["pacs.008", "0%"]), cases)


def test_counts_substring_occurrences(spark):
    assert_expression_results(
        spark,
        text.occurrences("x", lit("ab")),
        {"abab ab": 3, "ba": 0, "": 0, None: None},
    )


def test_parse_integer_returns_null_for_malformed_or_overflowing_input(spark):
    cases = {
        "007": 7,
        " +7 ": 7,
        "-0": 0,
        "7.0": None,
        "7\n": None,
        "\t7": None,
        "٧": None,
        "9" * 19: None,
        "": None,
    }
    assert_expression_results(spark, text.parse_integer("x"), cases)


def test_string_lengths_are_measured_in_code_points(spark):
    assert_expression_results(
        spark, text.null_if_too_long("x", 2), {"𠀁𠀅": "𠀁𠀅", "ab ": None}
    )
    assert_expression_results(
        spark, text.truncate_to_width("x", 2), {"𠀁𠀅𠀇": "𠀁𠀅", "a": "a"}
    )
    assert_expression_results(spark, text.trimmed_length("x"), {" 𠀁  ": 2})
    assert_expression_results(
        spark, text.drop_leading("x", 1), {";a;b": "a;b", ";": "", "": None}
    )


def test_maps_values_to_codes(spark):
    assert_expression_results(
        spark,
        text.code_if_not_blank("x", "04"),
        {"Passport": "04", "\t": "04", " ": None, None: None},
    )
    gender_code = text.map_values("x", {"Male": "M", "Female": "F"})
    assert_expression_results(
        spark, gender_code, {"Male": "M", "female ": "F", "": None, "Unknown": None}
    )


def test_tokenizes_words_and_detects_non_latin_letters(spark):
    assert_expression_results(
        spark, text.words("x"), {"Müñoz,  JOSÉ & Co.": ["munoz", "jose", "co"], "-": []}
    )
    assert_expression_results(
        spark,
        text.has_non_latin_letter("x"),
        {"José 7": False, "Иван": True, "a𠀁": True},
    )


def test_bitmask_matches_any_shared_bit(spark):
    assert_expression_results(
        spark,
        flags.has_any_bit("x", 6),
        {2: True, 12: True, 9: False, -1: True, None: None},
        "x int",
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_formats_partial_dates(spark, configured, ansi):
    configured({"spark.sql.ansi.enabled": ansi})
    cases = {
        ("1970", "Jan", "5"): "19700105",
        (" 2000", "FEBRUARY ", "29"): "20000229",
        ("1970", "may", "31"): "19700531",
        ("1970", "Dec", "01"): "19701201",
        ("1582", "10", "10"): "15821010",
        ("1970", "Jan", None): "1970",
        ("c. 1970", None, "5"): "c. 1970",
        ("1970-1973", None, None): None,
        ("1900", "2", "29"): None,
        ("1970", "Sept", "1"): None,
        ("1970", "13", "1"): None,
        ("1970", "Jan", ""): None,
        ("70", "1", "5"): None,
        (None, "Jan", "5"): None,
    }
    assert_expression_results(
        spark,
        dates.format_partial_date(),
        cases,
        "year_part string, month_part string, day_part string",
    )


def test_timestamp_arithmetic_ignores_session_timezone(spark):
    in_daylight_saving_gap = datetime(2026, 3, 8, 2, 30, 0, 1)
    assert_expression_results(
        spark,
        dates.truncate_to_hour("x"),
        {in_daylight_saving_gap: datetime(2026, 3, 8, 2)},
        "x timestamp_ntz",
    )
    micros_until_noon = dates.micros_between(
        "x", dates.timestamp_ntz_literal(datetime(2026, 3, 8, 12))
    )
    assert_expression_results(
        spark,
        micros_until_noon,
        {datetime(2026, 3, 8, 0, 0, 0, 1): 12 * 3600 * 10**6 - 1},
        "x timestamp_ntz",
    )
    bucket_cases = {
        datetime(1969, 12, 31, 23, 59): -1,
        datetime(1970, 1, 1): 0,
        datetime(1970, 1, 1, 1): 1,
    }
    assert_expression_results(
        spark,
        dates.time_bucket("x", timedelta(hours=1)),
        bucket_cases,
        "x timestamp_ntz",
    )


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        dates.timestamp_ntz_literal(datetime(2026, 1, 1, tzinfo=UTC))
