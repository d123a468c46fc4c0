"""Tests for scalar column expressions."""

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from postlens.functions.arrays import adjacent_pairs
from postlens.functions.dates import parse_utc, week_of
from postlens.functions.files import EXPORT_NAMING
from postlens.functions.numbers import exact_product, fraction_sort_key
from postlens.functions.text import combine_text, split_terms
from postlens.session import temporary_settings
from postlens.sources.tables import literal_table
from tests.support import at

DATES = {
    "2024-03-01T01:30:00+03:00": "2024-02-29 22:30:00",
    "2024-03-01T01:30:00-03:30": "2024-03-01 05:00:00",
    "2024-03-01T01:30:00-00:30": "2024-03-01 02:00:00",
    "2024-03-01 01:30:00.1234567Z": "2024-03-01 01:30:00.123456",
    "  2024-03-01 ": "2024-03-01 00:00:00",
    # Falls in the daylight saving time gap of the session time zone.
    "2024-03-10T02:30:00": "2024-03-10 02:30:00",
    "29.02.2024 23:59": "2024-02-29 23:59:00",
    "30.02.2024 10:00": None,
    "2023-02-29": None,
    "2024-08-15T25:61:00": None,
    "2024-08-15T10:00:00+24:00": None,
    "0000-01-01": None,
    "2024": None,
    "today": None,
    "": None,
    None: None,
}


def evaluate(spark, expression, values, data_type="string") -> list:
    df = literal_table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_utc_returns_utc_timestamp_or_null(spark, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_utc, DATES) == [
            utc and at(utc) for utc in DATES.values()
        ]


def test_extra_date_formats_with_and_without_offset(spark):
    formats = ["yyyy/MM/dd HH:mm", "yyyy/MM/dd HH:mmXX"]
    values = ["2024/03/10 02:30", "2024/03/10 02:30+0100", "2024-01-02", "junk"]

    assert evaluate(spark, lambda value: parse_utc(value, formats), values) == [
        at("2024-03-10 02:30"),
        at("2024-03-10 01:30"),
        at("2024-01-02"),
        None,
    ]


def test_weeks_start_on_monday(spark):
    timestamps = [at("2024-03-10 23:59:59"), at("2024-03-11")]

    assert evaluate(spark, week_of, timestamps, "timestamp_ntz") == [
        dt.date(2024, 3, 4),
        dt.date(2024, 3, 11),
    ]


def test_brand_is_extracted_after_last_file_name_prefix(spark):
    brand_by_file = {
        "site_posts_a b.csv": "a b",
        "site_posts_site_posts_x.csv.csv": "x",
        "other.csv": "other",
    }

    assert evaluate(spark, EXPORT_NAMING.brand, brand_by_file) == list(
        brand_by_file.values()
    )


def test_combine_text_always_inserts_separator(spark):
    assert evaluate(spark, lambda value: combine_text(value, value), [None, "a "]) == [
        " ",
        "a  a ",
    ]


def test_split_terms_and_adjacent_pairs(spark):
    values = [None, "", "a", " a  b a\tc "]

    assert evaluate(spark, split_terms, values) == [[], [], ["a"], ["a", "b", "a\tc"]]
    pairs = evaluate(spark, lambda text: adjacent_pairs(split_terms(text)), values)
    assert pairs == [[], [], [], [("a", "b"), ("b", "a\tc")]]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    big = 10**13
    fractions = [
        (big - 1, big),
        (big - 2, big - 1),
        (1, 3),
        (2, 6),
        (-1, 3),
        (-5, 3),
        (-3, 3),
        (0, 7),
        (big, 1),
    ]
    df = literal_table(spark, "a bigint, b bigint", fractions)

    keys = [
        tuple(row[0])
        for row in df.select(fraction_sort_key(col("a"), col("b"))).collect()
    ]

    exact = [Fraction(*fraction) for fraction in fractions]
    assert [sorted(keys).index(key) for key in keys] == [
        sorted(exact).index(value) for value in exact
    ]
    assert df.select(exact_product(col("a"), col("b"))).first()[0] == (big - 1) * big
