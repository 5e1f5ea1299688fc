"""Exact half-away-from-zero percentages, checked against rational arithmetic."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regulars.functions.money import pct


def exact_pct(part: int, whole: int, places: int) -> float:
    value = Fraction(100 * part, whole) * 10 ** places
    return float(int(value + Fraction(1, 2))) / 10 ** places


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 9), st.integers(1, 10 ** 9), st.sampled_from([0, 1, 2])),
                min_size=1, max_size=40))
def test_pct_matches_rational_rounding(spark, cases):
    rows = [(min(p, w), w, k) for p, w, k in cases]
    df = spark.createDataFrame(rows, "part long, whole long, places int")
    got = [df.filter(F.col("places") == k).select(pct("part", "whole", k)).collect() for k in (0, 1, 2)]
    for k in (0, 1, 2):
        expected = [exact_pct(p, w, k) for p, w, kk in rows if kk == k]
        assert [r[0] for r in got[k]] == expected
