"""Builders for small test inputs, and result comparison."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from walletflow.schemas import LEDGER_SCHEMA, MESSAGE_SCHEMA

CHANNEL = 1
OTHER_CHANNEL = 2
BOT = 7
SELF = 9

# A made-up alert, laid out like the bot's posts; not a captured message.
BASE_ALERT = (
    "SELL MOON\n"
    "**alice**\n"
    "`Wa11et0000000000000000000000001`\n"
    "swapped **1,234.5** **[SOL](https://example.invalid/sol)** ($185,175.00)\n"
    "\U0001F517 **#MOON** **MC**: $950.25\n"
    "➖Sold: 50%\n"
    "\U0001F4C8PnL: **+1.25** SOL\n"
    "`Token00000000000000000000000001`\n"
    "\n"
    "[TX](https://example.invalid/tx)"
)


def variant(old: str, new: str) -> str:
    assert old in BASE_ALERT, old
    return BASE_ALERT.replace(old, new, 1)


def message(message_id, embeds, channel=CHANNEL, author=BOT, seq=None, created=None):
    """One message row; ``embeds`` is a list of descriptions (None for a NULL element)."""
    created = created or datetime(2024, 1, 1, 12, 0, tzinfo=timezone.utc)
    if embeds is not None:
        embeds = [None if d is ... else {"description": d} for d in embeds]
    return (message_id, channel, author, created, embeds, seq if seq is not None else message_id)


def messages_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def ledger_df(spark, rows):
    """Ledger rows from (message_id, timestamp, wallet, alias, contract, action, amount, pnl)."""
    out = []
    for i, (mid, ts, wallet, alias, contract, action, amount, pnl) in enumerate(rows):
        out.append((f"id-{i}", datetime.fromisoformat(ts), wallet, alias, contract, contract[:20], action,
                    Decimal(str(amount)), None, None, None, None if pnl in (None, "") else Decimal(str(pnl)), mid))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


def as_text(rows):
    """Rows as tuples of strings (NULL as ''), for exact comparison with expected text."""
    return [tuple("" if v is None else str(v) for v in r) for r in rows]


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))
