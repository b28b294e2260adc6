"""Tests for encoding names as hash codes."""

import pytest

from deckwright.operators.codes import CODE_BITS, Codes
from tests.support.results import collect_sorted_tuples


@pytest.mark.parametrize("bits", [CODE_BITS, 2])
def test_codes_are_unique_despite_hash_collisions(spark, bits):
    names = [None, "", *(f"card {i % 40}" for i in range(60))]
    df = spark.createDataFrame(enumerate(names), "line long, name string")
    codes = Codes.of(df, "name", bits)
    encoded = [code for _, code in collect_sorted_tuples(codes.encode(df))]
    assert encoded[0] is None and len(set(encoded)) == len(set(names))
    assert collect_sorted_tuples(codes.decode(codes.encode(df))) == list(
        enumerate(names)
    )
