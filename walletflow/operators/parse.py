"""Alert extraction: one `select` of native regex expressions over embed texts.

Each field is searched independently and its first match wins; no match
gives NULL. Values stay text here; typing happens in `quality`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletflow.functions import grammar as G
from walletflow.functions.market_cap import market_cap_columns, market_cap_match
from walletflow.functions.times import utc_wall_clock

PARSED_COLUMNS = ["message_id", "ingest_seq", "embed_index", "timestamp", "action", "wallet_address",
                  "wallet_alias", "contract_address", "ticker", "amount_sol", "amount_usd", "market_cap",
                  "sold_percent", "pnl"]


def first_match(text: Column, pattern: str) -> Column:
    """Group 1 of the first match, NULL without a match (for non-empty groups)."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def amount_sol_text(text: Column) -> Column:
    """SOL amount text with thousands commas removed."""
    return F.regexp_replace(first_match(text, G.AMOUNT_SOL_PATTERN), ",", "")


def pnl_text(text: Column) -> Column:
    """Signed PnL text after the rising-chart emoji."""
    return first_match(text, G.PNL_PATTERN)


def alert_fields(text: Column, created_at: Column, mc_match: Column | None = None) -> dict[str, Column]:
    """Column expressions for every alert field of one embed text.

    ``mc_match`` is the market-cap match with its suffix (`market_cap_match`),
    when the caller already has it.
    """
    contract = first_match(text, G.CONTRACT_PATTERN)
    market_cap = market_cap_columns(mc_match if mc_match is not None else market_cap_match(text))["parsed_text"]
    return {
        # Message creation time as a UTC wall clock.
        "timestamp": utc_wall_clock(created_at),
        "action": (F.when(text.contains(G.BUY_KEYWORD), F.lit("BUY"))
                   .when(text.contains(G.SELL_KEYWORD), F.lit("SELL"))),
        "wallet_address": first_match(text, G.WALLET_PATTERN),
        # The alias group may match empty (`****`), which is a match, not NULL.
        "wallet_alias": F.when(text.rlike(G.ALIAS_PATTERN), F.regexp_extract(text, G.ALIAS_PATTERN, 1)),
        "contract_address": contract,
        "ticker": F.coalesce(first_match(text, G.TICKER_PATTERN), contract),
        "amount_sol": amount_sol_text(text),
        "amount_usd": F.regexp_replace(first_match(text, G.AMOUNT_USD_PATTERN), ",", ""),
        # Same first match as MARKET_CAP_PATTERN, read from the suffix-aware search.
        "market_cap": market_cap,
        "sold_percent": first_match(text, G.SOLD_PERCENT_PATTERN),
        "pnl": pnl_text(text),
    }


def parse_alerts(embeds: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Extract the trade fields of every embed text into text columns.

    ``keep`` names extra input columns to carry along (for example
    ``description`` for later validation steps).
    """
    staged = embeds.withColumn("_mc", market_cap_match(F.col("description")))
    fields = alert_fields(F.col("description"), F.col("created_at"), F.col("_mc"))
    extra = [c for c in (keep or []) if c not in PARSED_COLUMNS]
    return staged.select("message_id", "ingest_seq", "embed_index",
                         *[fields[name].alias(name) for name in PARSED_COLUMNS[3:]], *extra)
