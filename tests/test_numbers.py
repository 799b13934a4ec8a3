"""Exact rounding of decimal ratios, against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from walletflow.functions.numbers import is_number, is_zero_number, r2, with_ratios


def exact_r2(n: Decimal, d: Decimal, factor: int):
    if d == 0:
        return None
    return (Decimal(factor) * n / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


micros = st.integers(min_value=-10**15, max_value=10**15).map(lambda v: Decimal(v).scaleb(-6))
positive = st.integers(min_value=0, max_value=10**13).map(lambda v: Decimal(v).scaleb(-6))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(micros, positive), min_size=1, max_size=40))
def test_ratio_matches_exact_decimal(spark, pairs):
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(22,6), d decimal(22,6)")
    out = with_ratios(df, {"pct": (F.col("n"), F.col("d"), 100), "plain": (F.col("n"), F.col("d"), 1)})
    for row in out.collect():
        assert row["pct"] == exact_r2(row["n"], row["d"], 100)
        assert row["plain"] == exact_r2(row["n"], row["d"], 1)


def test_ratio_near_ties(spark):
    # 1/8 = 0.125 and 1/3 * 100 = 33.333..; 2/3 rounds up; ties round away from zero.
    rows = [(Decimal("1"), Decimal("8")), (Decimal("-1"), Decimal("8")), (Decimal("2"), Decimal("3")),
            (Decimal("0.000001"), Decimal("0.000002")), (Decimal("5"), Decimal("0"))]
    df = spark.createDataFrame(rows, "n decimal(22,6), d decimal(22,6)")
    got = [r["q"] for r in with_ratios(df, {"q": (F.col("n"), F.col("d"), 1)}).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), Decimal("0.50"), None]


def test_r2_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("-0.005"),), (Decimal("0.005"),), (Decimal("2.344999"),)],
                               "x decimal(22,6)")
    assert [r[0] for r in df.select(r2(F.col("x"))).collect()] == [Decimal("-0.01"), Decimal("0.01"),
                                                                     Decimal("2.34")]


def test_number_syntax_and_zero(spark):
    texts = ["0", "0.0", "00.000", "0.0000004", "１２", "٠", ".5", "1.", "+1.25", "-0.5", "1.2.3", ",", "", "+-1",
             "+", "."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["num"], r["zero"]) for r in
           df.select("t", is_number(F.col("t")).alias("num"), is_zero_number(F.col("t")).alias("zero")).collect()}
    assert got["0"] == (True, True) and got["00.000"] == (True, True) and got["٠"] == (True, True)
    assert got["0.0000004"] == (True, False) and got["１２"] == (True, False)
    assert got[".5"] == (True, False) and got["1."] == (True, False) and got["+1.25"] == (True, False)
    for bad in ("1.2.3", ",", "", "+-1", "+", "."):
        assert got[bad] == (False, False), bad
