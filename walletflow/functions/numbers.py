"""Number syntax and exact decimal rounding as Spark column expressions.

Reports round half away from zero to two places. Spark rounds a decimal
quotient to its result scale before any later `round`, which can move a
near-tie the wrong way, so ratios are computed with whole numbers instead:
with n and d > 0 in millionths, n / d in hundredths is
``(200 * |n| + d) div (2 * d)``, negated when n < 0.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletflow.functions.grammar import NUMBER_SYNTAX
from walletflow.schemas import MONEY

_WHOLE = "decimal(38,0)"


def is_number(text: Column) -> Column:
    """True when the text is a decimal number (Unicode digits allowed)."""
    return text.rlike(NUMBER_SYNTAX)


@lru_cache(maxsize=1)
def _zero_digit_class() -> str:
    """A regex class of every Unicode decimal digit whose value is zero.

    Built by rule: decimal digits come in contiguous runs from zero to nine,
    and the class holds the first of each run.
    """
    zeros = [chr(c) for c in range(0x110000)
             if unicodedata.category(chr(c)) == "Nd" and unicodedata.digit(chr(c)) == 0]
    return "[" + "".join(zeros) + "]"


def is_zero_number(text: Column) -> Column:
    """True when the text is a number whose every digit is zero (any script).

    Decided digit by digit, so a value such as 0.0000004 is never zero
    however many places it has.
    """
    digits = F.regexp_replace(text, r"(?U)\D", "")
    exact = is_number(text) & (F.regexp_replace(digits, _zero_digit_class(), "") == "")
    # A value that reads as a non-zero decimal is not zero; only the rest needs the digit test.
    return F.when(F.coalesce(text.try_cast("decimal(38,18)") != 0, F.lit(False)), F.lit(False)).otherwise(exact)


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Exact decimal of a number text, rounded half away from zero; NULL on overflow."""
    return text.try_cast(f"decimal({precision},{scale})")


def r2(value: Column) -> Column:
    """Round a decimal half away from zero to two places, as decimal(24,2)."""
    return F.round(value, 2).cast(MONEY)


def _micros(value: Column) -> Column:
    """A decimal with at most six places as a whole number of millionths."""
    return (value.cast("decimal(32,6)") * F.lit(1_000_000)).cast(_WHOLE)


def with_ratios(df: DataFrame, ratios: dict[str, tuple[Column, Column, int]]) -> DataFrame:
    """Add columns ``name = r2(factor * numerator / denominator)``, exact.

    The result is NULL when the denominator is 0 or NULL. Inputs are decimals
    with at most six places, or integers. Intermediate whole numbers are
    computed in their own projections, so each is evaluated once per row.
    """
    names = list(ratios)
    staged = df.select("*", *[c for i, n in enumerate(names) for c in (
        _micros(ratios[n][0]).alias(f"_rn{i}"), _micros(ratios[n][1]).alias(f"_rd{i}"))])
    zero = F.lit(0).cast(_WHOLE)
    staged = staged.select("*", *[c for i, n in enumerate(names) for c in (
        ((F.abs(F.col(f"_rn{i}")) * F.lit(200 * ratios[n][2])).cast(_WHOLE)
         + F.nullif(F.abs(F.col(f"_rd{i}")), zero)).alias(f"_ra{i}"),
        (F.nullif(F.abs(F.col(f"_rd{i}")), zero) * F.lit(2)).cast(_WHOLE).alias(f"_rb{i}"),
        ((F.col(f"_rn{i}") < 0) != (F.col(f"_rd{i}") < 0)).alias(f"_rs{i}"))])
    staged = staged.select("*", *[
        ((F.col(f"_ra{i}") - F.col(f"_ra{i}") % F.col(f"_rb{i}")) / F.col(f"_rb{i}")).cast(_WHOLE).alias(f"_rh{i}")
        for i in range(len(names))])
    out = staged.select("*", *[
        (F.when(F.col(f"_rs{i}"), -F.col(f"_rh{i}")).otherwise(F.col(f"_rh{i}")) / F.lit(100))
        .cast(MONEY).alias(n) for i, n in enumerate(names)])
    temps = [f"_r{k}{i}" for i in range(len(names)) for k in ("n", "d", "a", "b", "s", "h")]
    return out.drop(*temps)


def ratio_r2(numerator: Column, denominator: Column, factor: int = 1) -> Column:
    """r2(factor * numerator / denominator) as one column expression; see `with_ratios`."""
    n = _micros(numerator)
    d = _micros(denominator)
    d_abs = F.nullif(F.abs(d), F.lit(0).cast(_WHOLE))
    a = (F.abs(n) * F.lit(200 * factor)).cast(_WHOLE) + d_abs
    b = (d_abs * F.lit(2)).cast(_WHOLE)
    hundredths = ((a - a % b) / b).cast(_WHOLE)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -hundredths).otherwise(hundredths)
    return (signed / F.lit(100)).cast(MONEY)
