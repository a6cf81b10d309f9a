from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortflow.functions import text, times
from tests.support import make_df


def assert_maps_to(spark, function, data_type, expected):
    """Assert that the function maps each key of ``expected`` to its value."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(df.select("value", function(F.col("value"))).collect()) == expected


def test_printed_name_capitalises_only_first_character(spark):
    expected = {
        "aNA-lu vAN": "Ana-lu van",
        " kIT": " kit",
        "éLO": "Élo",
        "": "",
        None: "---",
    }
    assert_maps_to(
        spark, text.printed_name, "string", expected | {"ΩΣ": "Ως", "İNCI": "İnci"}
    )


def test_display_name_falls_back_only_for_missing_preferred_name(spark):
    expected = {"jo": "Jo", "": "", "---": "First", None: "First"}
    assert_maps_to(
        spark, lambda name: text.display_name(name, F.lit("first")), "string", expected
    )


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {
        "\N{NO-BREAK SPACE}\t a  b\N{EM SPACE}\n": "a  b",
        " \r": "",
        None: None,
    }
    assert_maps_to(spark, text.strip_white_space, "string", expected)


def test_email_key_requires_at_sign(spark):
    assert_maps_to(
        spark, text.email_key, "string", {" A@b ": "a@b", "\ta@b": "\ta@b", "---": None}
    )


def test_map_lookup_returns_null_for_unknown_key(spark):
    assert_maps_to(spark, lambda key: text.map_lookup(key, {}), "string", {"a": None})
    assert_maps_to(
        spark,
        lambda key: text.map_lookup(key, {"it's": 1}),
        "string",
        {"it's": 1, None: None},
    )


def test_format_natural_list(spark):
    names = F.lit(["A", "B, jr", "C", ""])
    expected = {
        0: None,
        1: "A",
        2: "A and B, jr",
        3: "A, B, jr, and C",
        4: "A, B, jr, C, and ",
    }
    assert_maps_to(
        spark,
        lambda count: text.format_natural_list(F.slice(names, 1, count)),
        "int",
        expected,
    )


def test_fill_template_substitutes_once_and_renders_null_as_empty(spark):
    expected = {"{x}": "5% {x}/{x}", None: "5% /"}
    assert_maps_to(
        spark, lambda x: text.fill_template("5% {x}/{x}", x=x), "string", expected
    )
    with pytest.raises(ValueError, match="'y'"):
        text.fill_template("{y}", x=F.lit(1))


def test_pick_phrase_is_deterministic_and_varies_by_key(spark):
    phrase = text.pick_phrase([F.lit(letter) for letter in "abcdef"], "id")
    first, second = (
        dict(spark.range(0, 99, 1, n).select("id", phrase).collect()) for n in (1, 3)
    )
    assert first == second
    assert set(first.values()) == set("abcdef")


def test_parse_sheet_date_accepts_three_formats(scattered):
    valid = {
        "2024-01-16": datetime(2024, 1, 16),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "1/6/2024": datetime(2024, 1, 6),
        "02/29/2024": datetime(2024, 2, 29),
    }
    invalid = [
        "2023-02-30",
        "2024-1-16",
        "2024-01-16\n",
        "2024-01-16 24:00:00",
        "2024-01-16 23:59:60",
        "0000-01-01",
        "16/1/2024",
        "1/6/24",
        "today",
    ]
    assert_maps_to(
        scattered, times.parse_sheet_date, "string", valid | dict.fromkeys(invalid)
    )


def test_minute_of_day_parses_three_or_four_leading_digits(spark):
    valid = {"930": 570, "0930": 570, "1830 (moved)": 1110, "2359x": 1439, "000": 0}
    invalid = dict.fromkeys(["2400", "1860", "18300", "30", " 930", "", None])
    assert_maps_to(spark, times.minute_of_day, "string", valid | invalid)


def test_epoch_seconds_preserve_microseconds_in_any_timezone(scattered):
    seconds = {
        datetime(2023, 3, 12, 2, 30, 0, 200): "1678588200.000200",
        datetime(1969, 12, 31, 23, 59, 59, 999999): "-0.000001",
    }
    as_decimals = {timestamp: Decimal(value) for timestamp, value in seconds.items()}
    assert_maps_to(scattered, times.epoch_seconds, "timestamp_ntz", as_decimals)
    assert_maps_to(
        scattered,
        times.from_epoch_seconds,
        "string",
        {v: k for k, v in seconds.items()},
    )


def test_day_label_has_no_padding(spark):
    assert_maps_to(spark, times.day_label, "date", {date(2024, 1, 5): "5-1-2024"})
