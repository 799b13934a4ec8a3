"""Validation and typing of parsed alerts: the rules a ledger row must satisfy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletflow.functions import grammar as G
from walletflow.functions.market_cap import market_cap_columns, market_cap_match
from walletflow.functions.numbers import is_number, is_zero_number, to_decimal
from walletflow.operators.messages import is_bad_number

# Decimal type of each typed ledger field.
DECIMAL_FIELDS = {
    "amount_sol": (12, 6),
    "amount_usd": (20, 2),
    "market_cap": (20, 2),
    "sold_percent": (5, 2),
    "pnl": (12, 6),
}

MARKET_CAP_POLICIES = ("live", "backfill", "scaled")


def missing_fields(row_cols: dict[str, Column] | None = None) -> Column:
    """Names of required fields that are NULL, empty or (for ids and amounts) zero.

    ``amount_sol`` is checked on its text before any rounding, so 0.0000004
    is present while 0 is missing; text that is not a number is not missing.
    """
    c = row_cols or {}

    def col(name: str) -> Column:
        return c.get(name, F.col(name))

    checks = []
    for name in G.REQUIRED_FIELDS:
        value = col(name)
        if name == "message_id":
            missing = value.isNull() | (value == 0)
        elif name == "timestamp":
            missing = value.isNull()
        elif name == "amount_sol":
            missing = value.isNull() | (value == "") | is_zero_number(value)
        else:
            missing = value.isNull() | (value == "")
        checks.append(F.when(missing, F.array(F.lit(name))).otherwise(F.array().cast("array<string>")))
    return F.concat(*checks)


def require_fields(parsed: DataFrame) -> DataFrame:
    """Flag parsed alerts lacking a required field, listing which ones."""
    return (parsed.select("message_id", "ingest_seq", "embed_index", missing_fields().alias("missing_fields"))
            .withColumn("passes", F.size("missing_fields") == 0))


def normalize_market_cap(embeds: DataFrame) -> DataFrame:
    """Market-cap text to a number under each of the three suffix policies.

    Embeds without a market-cap match give no row.
    """
    mc = market_cap_columns(market_cap_match(F.col("description")))
    return (embeds.select("message_id", "ingest_seq", "embed_index",
                          *[mc[k].alias(k) for k in ("market_cap_text", "mc_live", "mc_backfill", "mc_scaled")])
            .filter(F.col("market_cap_text").isNotNull()))


def typed_columns(policy: str = "scaled", mc_match: Column | None = None) -> dict[str, Column]:
    """Typed ledger values of parsed text columns.

    The market cap is read from ``mc_match`` (see `market_cap_match`); by
    default it is searched in the ``description`` column.
    """
    if policy not in MARKET_CAP_POLICIES:
        raise ValueError(f"unknown market-cap policy {policy!r}")
    typed = {name: to_decimal(F.col(name), p, s) for name, (p, s) in DECIMAL_FIELDS.items()
             if name != "market_cap"}
    match = mc_match if mc_match is not None else market_cap_match(F.col("description"))
    typed["market_cap"] = market_cap_columns(match)[f"mc_{policy}"]
    typed["ticker"] = F.substring(F.col("ticker"), 1, G.TICKER_MAX_LENGTH)
    return typed


def conform_types(parsed: DataFrame, policy: str = "scaled") -> DataFrame:
    """Cast parsed alert fields to the ledger's column types.

    ``parsed`` must carry ``description`` (see `parse_alerts(keep=...)`).
    """
    staged = parsed.withColumn("_mc", market_cap_match(F.col("description")))
    typed = typed_columns(policy, F.col("_mc"))
    return staged.select("message_id", "ingest_seq", "embed_index", typed["ticker"].alias("ticker"),
                         *[typed[n].alias(n) for n in DECIMAL_FIELDS])


def overflow(policy: str = "scaled", mc_match: Column | None = None) -> Column:
    """True when a field present as text has no typed value (too large or not a number)."""
    typed = typed_columns(policy, mc_match)
    text_of = {name: F.col(name) for name in DECIMAL_FIELDS}
    text_of["market_cap"] = F.col("market_cap")
    checks = [text_of[n].isNotNull() & typed[n].isNull() for n in DECIMAL_FIELDS]
    return reduce(lambda a, b: a | b, checks)


def validity_flags(policy: str = "scaled", mc_match: Column | None = None) -> dict[str, Column]:
    """The validation outcome of a parsed row, field by field."""
    missing = missing_fields()
    return {
        "bad_number": is_bad_number(F.col("amount_sol"), F.col("pnl")),
        "missing_fields": missing,
        "overflow": overflow(policy, mc_match) | ~F.coalesce(F.col("action").isin("BUY", "SELL"), F.lit(False)),
    }


def enforce_constraints(parsed: DataFrame, policy: str = "scaled") -> DataFrame:
    """Keep only alerts that satisfy every ledger constraint, with typed fields.

    A row survives when no required field is missing, the action is BUY or
    SELL, the SOL and PnL texts are numbers wherever present and every field
    present as text has a typed value. ``parsed`` must carry ``description``.

    The typed row and its verdict are emitted together through
    ``inline(array(struct(...)))``, so the filter stays above them instead of
    being pushed down with a second copy of every expression.
    """
    staged = parsed.withColumn("_mc", market_cap_match(F.col("description")))
    flags = validity_flags(policy, F.col("_mc"))
    typed = typed_columns(policy, F.col("_mc"))
    ok = (~flags["bad_number"]) & (F.size(flags["missing_fields"]) == 0) & ~flags["overflow"]
    row = F.struct(*[F.col(c) for c in ("message_id", "ingest_seq", "embed_index", "timestamp", "wallet_address",
                                        "wallet_alias", "contract_address", "action")],
                   typed["ticker"].alias("ticker"), *[typed[n].alias(n) for n in DECIMAL_FIELDS],
                   ok.alias("_ok"))
    checked = staged.select(F.inline(F.array(row)))
    return checked.filter(F.col("_ok")).drop("_ok")


def assign_row_id(rows: DataFrame) -> DataFrame:
    """Give each row a fresh random version-4 UUID in column ``id``."""
    return rows.withColumn("id", F.expr("uuid()"))


__all__ = ["require_fields", "normalize_market_cap", "conform_types", "enforce_constraints", "assign_row_id",
           "missing_fields", "typed_columns", "validity_flags", "is_number"]
