"""Market-cap text and its value under the three suffix policies, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from walletflow.functions import grammar as G
from walletflow.functions.numbers import to_decimal


def market_cap_match(description: Column) -> Column:
    """The market-cap number with any K/M/B suffix, e.g. ``12.34K``; NULL without a match."""
    return F.nullif(F.regexp_extract(description, G.MARKET_CAP_SUFFIX_PATTERN, 1), F.lit(""))


def market_cap_columns(match: Column) -> dict[str, Column]:
    """Market-cap text and its value under each suffix policy, from `market_cap_match`.

    * ``live``: the number when there is no suffix or suffix B, NULL for K or M.
    * ``backfill``: the number, whatever the suffix.
    * ``scaled``: the number times 1,000 (K), 1,000,000 (M) or 1,000,000,000 (B).

    Values are read from the text as exact decimals and rounded once, half
    away from zero, to decimal(20,2); a value that does not fit is NULL. The
    parts are cut from the short matched text, so the description is
    searched only once.
    """
    last = F.substring(match, -1, 1)
    suffix = F.when(last.isin(*G.SUFFIX_MULTIPLIERS), last).otherwise(F.lit(""))
    number_text = F.when(suffix != "", F.substring(match, F.lit(1), F.length(match) - 1)).otherwise(match)
    whole = F.substring_index(number_text, ".", 1)
    fraction = F.substring_index(number_text, ".", -1)
    number = to_decimal(number_text, 20, 2)
    scaled = F.when(suffix == "", number_text)
    for s, mult in G.SUFFIX_MULTIPLIERS.items():
        places = len(str(mult)) - 1
        scaled = scaled.when(suffix == s, _shift_text(whole, fraction, places))
    return {
        "market_cap_text": match,
        "parsed_text": F.when(suffix == "B", number_text).otherwise(match),
        "mc_live": F.when(suffix.isin("", "B"), number),
        "mc_backfill": number,
        "mc_scaled": to_decimal(scaled, 20, 2),
    }


def _shift_text(whole: Column, fraction: Column, places: int) -> Column:
    """Decimal text ``whole.fraction`` with the point moved ``places`` digits right, exactly."""
    head = F.substring(F.rpad(fraction, places, "0"), 1, places)
    tail = F.substring(fraction, places + 1, 1 << 30)
    return F.concat(whole, head, F.lit("."), F.when(tail == "", F.lit("0")).otherwise(tail))
