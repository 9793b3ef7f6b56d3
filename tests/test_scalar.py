"""Scalar expressions: surrogate keys, rounding, strict integer casts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtrail.functions.scalar import clean_text, percent, surrogate_key, to_int_strict


def test_surrogate_key_matches_known_values(spark):
    df = spark.createDataFrame([("e1", "p1"), ("e1", None)], "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("a"), F.col("b"))).collect()]
    assert keys == ["fa8d42d9e3dd478a025c26f4c84d6a18", "55f1f0a598199252f5292b960b823c7f"]


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 7), (5, 0), (2, 1)], "m long, t long")
    got = [r[0] for r in df.select(percent(F.col("m"), F.col("t"))).collect()]
    assert got == [Decimal("14.38"), Decimal("14.29"), None, Decimal("200.00")]


def test_clean_text_trims_spaces_only(spark):
    df = spark.createDataFrame([("  a b  ",), ("\ta\n",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_text(F.col("s"), "")).collect()]
    assert got == ["a b", "\ta\n", ""]


def test_strict_int_accepts_integral_text_and_rejects_fractions(spark):
    ok = spark.createDataFrame([("2",), (" 3 ",), ("4.0",), (None,)], "s string")
    assert [r[0] for r in ok.select(to_int_strict(F.col("s"))).collect()] == [2, 3, 4, None]
    bad = spark.createDataFrame([("1.5",)], "s string")
    with pytest.raises(Exception):
        bad.select(to_int_strict(F.col("s"))).collect()
