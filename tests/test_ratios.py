"""Exact half-away-from-zero rounding of ratios, checked against Python decimals."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.functions.ratios import rounded_ratio


def expected(n, d, scale, factor=1):
    if n is None or d is None or d == 0:
        return None
    value = Decimal(n) * factor / Decimal(d)
    return value.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_known_ties_and_edges(spark):
    rows = [(23, 160), (201, 200), (-7, 2), (7, -2), (5, 0), (None, 3), (3, None), (0, 9),
            (2999, 200), (1, 3), (2, 3), (10**6, 7)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(rounded_ratio("n", "d", 2, factor=100).alias("pct"),
                    rounded_ratio("n", "d", 4).alias("frac"),
                    rounded_ratio("n", "d", 0, precision=20).alias("whole")).collect()
    for (n, d), row in zip(rows, got):
        assert row["pct"] == expected(n, d, 2, 100)
        assert row["frac"] == expected(n, d, 4)
        assert row["whole"] == expected(n, d, 0)


def test_decimal_operands(spark):
    df = spark.createDataFrame([(Decimal("29.99"), 2), (Decimal("0.05"), 2), (Decimal("-0.05"), 2)],
                               "amount decimal(12,2), n long")
    got = [r[0] for r in df.select(rounded_ratio("amount", "n", 2, num_scale=2,
                                                 precision=22)).collect()]
    assert got == [Decimal("15.00"), Decimal("0.03"), Decimal("-0.03")]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)),
                min_size=1, max_size=30),
       st.sampled_from([0, 2, 4, 6]))
def test_matches_decimal_arithmetic(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    precision = 38 if scale else 20
    got = [r[0] for r in df.select(rounded_ratio("n", "d", scale, factor=100,
                                                 precision=precision)).collect()]
    assert got == [expected(n, d, scale, 100) for n, d in pairs]
