"""Tests for column expressions."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from deckwright.functions import dates, keys, numbers
from deckwright.functions.bodies import parse_json_object
from deckwright.sources.schemas import STRING, struct

# Synthetic examples of null, blank, truncated and non-JSON bodies.
MALFORMED_BODIES = [
    None,
    "",
    " ",
    '{"a": "x"',
    '{"b": {"c": 1}',
    '{"a": "x", "b": [1',
    "<p>{}</p>",
]


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return evaluate_expression


def test_malformed_bodies_parse_to_null_but_empty_objects_do_not(evaluate):
    bodies = ['{"a": "x", "other": 1}', "{}", *MALFORMED_BODIES]
    parsed = evaluate(lambda body: parse_json_object(body, struct(a=STRING)), bodies)
    assert parsed == [("x",), (None,), *[None] * len(MALFORMED_BODIES)]


def test_inclusion_rate_rounds_scaled_double_half_away_from_zero(evaluate):
    pairs = [
        (included, total)
        for total in (3, 160, 800)
        for included in range(-total, total + 9)
    ]
    expected = [
        math.copysign(math.floor(abs(n / d) * 1e4 + 0.5), n) / 1e4 for n, d in pairs
    ]
    invalid_pairs = [(1, 0), (1, -2), (1, None), (None, 5)]
    rates = evaluate(
        lambda pair: numbers.inclusion_rate(pair[0], pair[1]),
        pairs + invalid_pairs,
        "array<long>",
    )
    assert rates == expected + [None] * len(invalid_pairs)
    assert rates[pairs.index((57, 800))] == 0.0712


def test_fraction_sort_keys_exceed_double_precision(evaluate):
    large = 10**11
    pairs = [
        (large - 2, large - 1),
        (large - 1, large),
        (1, 3),
        (7 * 10**9, 21 * 10**9),
    ]
    assert float(Fraction(*pairs[0])) == float(Fraction(*pairs[1]))
    lower, higher, one_third, unreduced_third = evaluate(
        lambda pair: F.struct(*numbers.fraction_sort_keys(pair[0], pair[1])),
        pairs,
        "array<long>",
    )
    assert one_third == unreduced_third < lower < higher


def test_dates_and_week_starts_use_utc(evaluate):
    timestamps = [
        datetime(2024, 1, 7, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    assert evaluate(dates.to_utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    week_starts = evaluate(
        lambda value: dates.week_start(dates.to_utc_date(value)),
        timestamps,
        "timestamp",
    )
    assert week_starts == [date(2024, 1, 1), date(1969, 12, 29)]


def test_surrogate_keys_distinguish_column_boundaries_and_nulls(spark):
    parts = [
        ("a", "bc"),
        ("ab", "c"),
        ("a,b", ""),
        ("a", None),
        (None, "a"),
        ("a", "null"),
    ]
    df = spark.createDataFrame(parts * 2, "left string, right string")
    assert df.select(
        keys.surrogate_key("table", "left", "right")
    ).distinct().count() == len(parts)
