"""Copied trades, buying waves and the ranking's follow-through against plain readings of their definitions."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import duckdb
import pytest

from test_trading import frame, trades
from walletflow.operators.copies import copy_trade_results
from walletflow.operators.follow_through import RANKING_FOLLOW_THROUGH_SQL, ranking_follow_through
from walletflow.operators.waves import buying_waves
from walletflow.plans.catalog import channel_of, ledger_of, open_folder
from walletflow.plans.reports import RANKING_DATES
from walletflow.sources.ledger import read_ledger
from walletflow.sources.messages import scan_message_archive
from walletflow.streaming.live import run_until_drained, start_live_ingest
from walletflow.streaming.wave_board import WaveBoard


def price_at(rows, token, moment=None):
    shown = [r for r in rows if r["contract_address"] == token and r["market_cap"] and (moment is None or r["timestamp"] <= moment)]
    return float(max(shown, key=lambda r: (r["timestamp"], r["message_id"]))["market_cap"]) if shown else None


@pytest.mark.parametrize("count, days", [(400, 5), (60, 9), (400, 0.1)])
def test_copied_trades(spark, count, days):
    rows, minute = trades(5, count, int(60 * 24 * days)), timedelta(minutes=1)
    expected = defaultdict(lambda: [0, 0, 0, 0, []])
    for r in rows:
        if r["action"] != "BUY":
            continue
        result, token = expected[r["wallet_address"]], r["contract_address"]
        result[0] += 1
        price = price_at(rows, token, r["timestamp"] + minute)
        if price is None:
            result[1] += 1
            continue
        sells = [s["timestamp"] for s in rows if s["action"] == "SELL" and s["timestamp"] > r["timestamp"]
                 and (s["wallet_address"], s["contract_address"]) == (r["wallet_address"], token)]
        end = price_at(rows, token, min(sells) + minute) if sells else price_at(rows, token)
        result[2] += not sells
        result[3] += end > price
        result[4].append(end / price)
    found = {r.wallet_address: tuple(r)[1:] for r in copy_trade_results(frame(spark, rows)).collect()}
    assert found == {w: (*r[:4], pytest.approx(sum(r[4]) / len(r[4])) if r[4] else None) for w, r in expected.items()}


def test_copies_of_tokens_without_a_price(spark):
    rows = [dict(r, market_cap=None) for r in trades(5, 20, 100, wallets="a")]
    buys = sum(r["action"] == "BUY" for r in rows)
    assert [tuple(r) for r in copy_trade_results(frame(spark, rows)).collect()] == [("a", buys, buys, 0, 0, None)]
    assert copy_trade_results(frame(spark, rows).where("false")).count() == 0


def plain_waves(rows):
    """Waves of (token, time, wallet, SOL) rows, by reading them in order of time."""
    waves = []
    for token, at, wallet, sol in sorted(rows):
        if not waves or waves[-1][0] != token or at - waves[-1][2] > timedelta(minutes=30):
            waves.append([token, at, at, 0, set(), 0])
        wave = waves[-1]
        wave[2], wave[3], wave[5] = at, wave[3] + 1, wave[5] + sol
        wave[4].add(wallet)
    return {(t, a, b, n, len(w), sol) for t, a, b, n, w, sol in waves if len(w) > 1}


@pytest.mark.parametrize("minutes", [3000, 12000])
def test_waves(spark, minutes):
    rows = trades(8, 500, minutes)  # whole minutes, so gaps of exactly half an hour occur
    expected = plain_waves((r["contract_address"], r["timestamp"], r["wallet_address"], r["amount_sol"]) for r in rows if r["action"] == "BUY")
    found = [tuple(r) for r in buying_waves(frame(spark, rows)).collect()]
    assert set(found) == expected and len(found) == len(expected) > 3


def test_waves_are_published_while_they_run_and_joined_by_late_trades(spark, workdir):
    rows = trades(9, 300, 4000)
    board = WaveBoard(workdir)
    assert board.waves(spark).count() == 0
    parts = [rows[0::3], rows[1::3], rows[2::3], rows[2::3]]  # every part covers all times; the last is a retry
    for n, part in enumerate(parts):
        board.update(spark, f"live-{min(n, 2)}", frame(spark, part))
        stored = [r for p in parts[:n + 1][:3] for r in p if r["action"] == "BUY"]
        expected = plain_waves((r["contract_address"], r["timestamp"], r["wallet_address"], r["amount_sol"]) for r in stored)
        found = [tuple(r) for r in board.waves(spark).collect()]
        assert set(found) == expected and len(found) == len(expected) > 0


def test_waves_do_not_depend_on_batches(spark, sf001, workdir):
    channel_id, self_id = channel_of(spark, sf001)
    found = []
    for files in (1, 3):
        run = f"{workdir}/{files}"
        deliveries = scan_message_archive(spark, open_folder(spark, sf001).live_messages)
        for n, (low, high) in enumerate(zip([0, 400, 900], [400, 900, 1 << 60]) if files == 3 else [(0, 1 << 60)]):
            deliveries.where(f"ingest_seq >= {low} AND ingest_seq < {high}").coalesce(1).write.parquet(f"{run}/landing/{n}")
            board = WaveBoard(f"{run}/waves")
            run_until_drained(start_live_ingest(spark, f"{run}/landing/*", f"{run}/ledger", f"{run}/rejects", f"{run}/checkpoint",
                                                f"{run}/staging", channel_id, self_id, trigger={"availableNow": True}, refresh=board.update))
        found.append({tuple(r) for r in board.waves(spark).collect()})
        stored = read_ledger(spark, f"{run}/ledger").where("action = 'BUY'")
        assert found[-1] == plain_waves(map(tuple, stored.select("contract_address", "timestamp", "wallet_address", "amount_sol").collect()))
    assert found[0] == found[1] and found[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranking_follow_through(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW wallet_transactions AS SELECT * FROM '{data_root}/{folder}/wallet_transactions.parquet'")
    expected = sorted(con.execute(RANKING_FOLLOW_THROUGH_SQL).fetchall())
    found = ranking_follow_through(ledger_of(spark, f"{data_root}/{folder}"), RANKING_DATES)
    assert sorted(map(tuple, found.collect())) == expected and expected
