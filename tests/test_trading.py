"""Peaks after entry, followers and realized gains against plain readings of their definitions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import pytest

from walletflow.operators.entries import peak_after_entry
from walletflow.operators.followers import WALLET_FOLLOWERS_SQL, wallet_followers
from walletflow.operators.positions import realized_gain
from walletflow.plans.catalog import ledger_of
from walletflow.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA

START = datetime(2024, 7, 1)


def trades(seed, count, minutes, tokens="stuv", wallets="abcdefg"):
    draw = random.Random(seed)
    return [dict(id=f"r{i}", message_id=i, timestamp=START + timedelta(minutes=draw.randrange(minutes)), wallet_address=draw.choice(wallets),
                 wallet_alias="x", contract_address=draw.choice(tokens), ticker="T", action=draw.choice(["BUY", "BUY", "SELL"]),
                 amount_sol=Decimal(draw.randrange(1, 9)), market_cap=draw.choice([None, Decimal(0), *map(Decimal, range(1, 40))]),
                 sold_percent=draw.choice([None, Decimal(50), Decimal(100)])) for i in range(count)]


def frame(spark, rows):
    return spark.createDataFrame([[r.get(c) for c in LEDGER_COLUMNS] for r in rows], LEDGER_SCHEMA).repartition(5)


def test_peak_after_entry(spark):
    rows = trades(1, 400, 60 * 24 * 5)
    shown = [r for r in rows if r["market_cap"]]
    expected = set()
    for key in {(r["wallet_address"], r["contract_address"]) for r in shown if r["action"] == "BUY"}:
        entry = min((r for r in shown if r["action"] == "BUY" and (r["wallet_address"], r["contract_address"]) == key),
                    key=lambda r: (r["timestamp"], r["message_id"]))
        since = [r for r in shown if r["contract_address"] == key[1] and r["timestamp"] >= entry["timestamp"]]
        peak = max(r["market_cap"] for r in since)
        expected.add((*key, entry["timestamp"], entry["market_cap"], peak, min(r["timestamp"] for r in since if r["market_cap"] == peak),
                      float(peak) / float(entry["market_cap"])))
    found = peak_after_entry(frame(spark, rows)).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


@pytest.mark.parametrize("block_rows", [4096, 5])
def test_followers(spark, block_rows):
    rows = trades(3, 500, 200)
    buys = [r for r in rows if r["action"] == "BUY"]
    lags = defaultdict(list)
    for r in buys:
        latest = {}
        for other in buys:
            gap = (r["timestamp"] - other["timestamp"]).total_seconds()
            if other["contract_address"] == r["contract_address"] and 0 < gap <= 300 and other["wallet_address"] != r["wallet_address"]:
                latest[other["wallet_address"]] = min(gap, latest.get(other["wallet_address"], 999))
        for leader, gap in latest.items():
            lags[leader, r["wallet_address"]].append((gap, r["contract_address"]))
    expected = {pair: (len(seen), len({t for _, t in seen}), sum(g for g, _ in seen) / len(seen),
                       sum(b["wallet_address"] == pair[1] for b in buys)) for pair, seen in lags.items()}
    found = wallet_followers(frame(spark, rows), block_rows=block_rows).collect()
    assert {(r.leader, r.follower): pytest.approx(tuple(r)[2:]) for r in found} == expected and len(found) == len(expected)


def test_followers_of_sample_ledger(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW wallet_transactions AS SELECT * FROM '{sf001}/wallet_transactions.parquet'")
    expected = sorted(con.execute(WALLET_FOLLOWERS_SQL).fetchall())
    assert sorted(map(tuple, wallet_followers(ledger_of(spark, sf001)).collect())) == expected and expected


def test_realized_gain(spark):
    def row(i, wallet, token, action, sol, percent=None):
        return dict(id=str(i), message_id=i, timestamp=START + timedelta(hours=i), wallet_address=wallet, wallet_alias=f"{wallet}{i}",
                    contract_address=token, ticker="T", action=action, amount_sol=Decimal(sol), sold_percent=percent and Decimal(percent))

    rows = [row(0, "a", "s", "SELL", 90, 100), row(1, "a", "s", "BUY", 10), row(2, "a", "s", "SELL", 9, 50), row(3, "a", "t", "BUY", 4),
            row(4, "a", "t", "SELL", 7), row(5, "b", "s", "SELL", 1, 100), row(6, "c", "s", "BUY", 3)]
    found = {r.wallet_address: tuple(r)[1:] for r in realized_gain(frame(spark, rows)).collect()}
    assert found == {"a": ("a4", 1, 1, pytest.approx(5), 9, pytest.approx(5), pytest.approx(4)), "c": ("c6", 1, 0, 0, 0, 3, 0)}
    more = {r.wallet_address: r for r in realized_gain(frame(spark, [*rows, row(9, "a", "s", "BUY", 50)])).collect()}
    assert more["a"].realized_gain == pytest.approx(4) and more["a"].held_sol == pytest.approx(55)
