"""Open positions against a direct reading of their definition."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from math import prod

import pytest

from walletflow.operators.positions import open_positions

SCHEMA = ("wallet_address string, contract_address string, timestamp timestamp_ntz, action string, "
          "amount_sol decimal(12,6), sold_percent decimal(5,2)")


def left(percents):
    if 100 in percents:
        return 0.0
    if any(p is None or not 0 <= p <= 100 for p in percents):
        return None
    return prod(1 - p / 100 for p in percents)


def expected(trades):
    buys = [t for t in trades if t[3] == "BUY"]
    sells = [t for t in trades if t[3] == "SELL"]
    parts = [left([s[5] for s in sells if s[2] > b[2]]) for b in buys]
    bought = float(sum(b[4] for b in buys))
    held = None if None in parts else sum(float(b[4]) * p for b, p in zip(buys, parts))
    if not buys:
        return bought, held, left([s[5] for s in sells])
    return bought, held, held / bought if bought and held is not None else None


def test_positions_follow_later_sells(spark):
    rng, trades = random.Random(3), {}
    for wallet in (f"w{n}" for n in range(300)):
        percents = rng.choice([[0, 10, 50, 90], [25, 50, 100], [50, 100, None, 120, -1]])
        trades[wallet] = [
            (wallet, "X", datetime(2024, 1, 1) + timedelta(hours=8 * rng.randrange(9)), rng.choice(["BUY", "SELL"]),
             Decimal(rng.choice([0, 1, 2, 5])), rng.choice(percents)) for _ in range(rng.randrange(1, 9))]
    ledger = [(*t[:5], None if t[5] is None else Decimal(t[5])) for some in trades.values() for t in some]
    rows = open_positions(spark.createDataFrame(ledger, SCHEMA)).collect()
    assert len(rows) == len(trades)
    for row in rows:
        got = (float(row["sol_bought"]), row["sol_held"], row["held_share"])
        assert got == pytest.approx(expected(trades[row["wallet_address"]]), abs=1e-9), trades[row["wallet_address"]]
