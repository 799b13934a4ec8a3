"""Ledger repair and missed periods against plain readings of their definitions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby

from walletflow.operators.repair import missed_periods
from walletflow.plans.catalog import channel_of, messages_of
from walletflow.plans.ingest import ingest_backfill
from walletflow.plans.repair_jobs import repair_folder, repair_ledger
from walletflow.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from walletflow.sources.ledger import write_ledger_rows

START = datetime(2024, 7, 1)


def trade(row):
    return row["timestamp"], row["wallet_address"], row["contract_address"], row["action"]


def mended(ledger, alerts):
    """Every kept row by id, read off the rules one by one."""
    stored = {r["message_id"] for r in ledger} - {None}
    kept = {r["id"]: dict(r) for r in ledger if r["message_id"] is not None}
    singles = {}
    for r in sorted((r for r in ledger if r["message_id"] is None), key=lambda r: r["id"]):
        singles.setdefault(tuple(v for c, v in r.items() if c != "id"), r)
    of_trade = defaultdict(list)
    for a in sorted(alerts, key=lambda a: (a["amount_sol"], a["message_id"])):
        of_trade[trade(a)].append(a["message_id"])
    rows = defaultdict(list)
    for r in sorted(singles.values(), key=lambda r: (r["amount_sol"], r["id"])):
        rows[trade(r)].append(r)
    for key, same in rows.items():
        free = [m for m in of_trade[key] if m not in stored]
        for place, r in enumerate(same):
            if place < len(free) or not of_trade[key]:
                kept[r["id"]] = {**r, "message_id": free[place] if place < len(free) else None}
    caps = {a["message_id"]: a["market_cap"] for a in alerts}
    return {i: {**r, "market_cap": caps.get(r["message_id"], r["market_cap"])} for i, r in kept.items()}


def made_up(seed):
    """Alerts and a ledger that stored some of them once, twice, without an id or not at all."""
    draw, alerts, ledger = random.Random(seed), [], []
    for message in range(1, 400):
        alert = dict(message_id=message, timestamp=START + timedelta(minutes=draw.randrange(40)), wallet_address=draw.choice("ab"),
                     wallet_alias="x", contract_address=draw.choice("st"), ticker="T", action=draw.choice(["BUY", "SELL"]),
                     amount_sol=Decimal(draw.randrange(3)), amount_usd=None, market_cap=draw.choice([None, Decimal("12.34")]),
                     sold_percent=None, pnl=None)
        if draw.random() < 0.8:
            alerts.append(alert)
        numbered = draw.random() < 0.5
        for copy in range(draw.choice([0, 1, 1, 2]) if not numbered else draw.choice([0, 1])):
            ledger.append({**alert, "id": f"{draw.random():.12f}", "message_id": message if numbered else None,
                           "market_cap": None, "wallet_alias": draw.choice("xy")})
    return alerts, ledger


def test_repair_equals_rules_and_repeats(spark, workdir):
    alerts, ledger = made_up(7)
    alert_rows = spark.createDataFrame([[a.get(c) for c in LEDGER_COLUMNS] for a in alerts], LEDGER_SCHEMA)
    ledger_rows = spark.createDataFrame([[r[c] for c in LEDGER_COLUMNS] for r in ledger], LEDGER_SCHEMA)
    result = repair_ledger(spark, ledger_rows, alert_rows, f"{workdir}/once")
    found = {r.id: r.asDict() for r in result.ledger.collect()}
    assert found == mended(ledger, alerts)
    dropped = {r.id for r in result.dropped.collect()}
    assert dropped and dropped == {r["id"] for r in ledger} - set(found)
    again = repair_ledger(spark, result.ledger, alert_rows, f"{workdir}/twice")
    assert {r.id: r.asDict() for r in again.ledger.collect()} == found and again.dropped.count() == 0


def test_missed_runs_do_not_depend_on_partitions(spark):
    draw = random.Random(2)
    ids = sorted(draw.sample(range(1 << 12), 900))
    stored, down = set(), True
    for i in ids:
        down = down if draw.random() < 0.8 else not down
        if not down:
            stored.add(i)
    alerts = spark.createDataFrame([(i, START + timedelta(seconds=i)) for i in ids], "message_id long, timestamp timestamp_ntz")
    ledger = spark.createDataFrame([(i,) for i in [*stored, 5000, None, *list(stored)[:9]]], "message_id long")
    runs = [list(run) for missed, run in groupby(ids, key=lambda i: i not in stored) if missed]
    expected = {(r[0], r[-1], START + timedelta(seconds=r[0]), START + timedelta(seconds=r[-1]), len(r)) for r in runs}
    for partitions, bits in ((1, 48), (50, 3), (7, 6)):
        found = missed_periods(alerts.repartition(partitions), ledger, span_bits=bits).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert missed_periods(alerts.limit(0), ledger).count() == 0


def test_missed_alerts_are_what_a_history_load_adds(spark, sf001, workdir):
    result = repair_folder(spark, sf001)
    runs = missed_periods(result.alerts, result.ledger).collect()
    write_ledger_rows(result.ledger, f"{workdir}/ledger")
    channel_id, _ = channel_of(spark, sf001)
    load = ingest_backfill(spark, messages_of(spark, sf001), f"{workdir}/ledger", f"{workdir}/rejects", f"{workdir}/s", channel_id)
    assert sum(r.alerts for r in runs) == load.appended.count() > 0
    assert missed_periods(result.alerts, spark.read.parquet(f"{workdir}/ledger")).count() == 0
