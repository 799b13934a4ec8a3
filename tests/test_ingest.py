"""Alert parsing, validation and history loads."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import BASE_ALERT, CHANNEL, OTHER_CHANNEL, SELF, ledger_df, message, messages_df, variant
from walletflow.operators import messages as M
from walletflow.operators.quality import normalize_market_cap
from walletflow.plans import archive_jobs as A
from walletflow.plans.catalog import channel_of, ledger_of, messages_of
from walletflow.plans.ingest import (classify_load, ingest_backfill, ingest_backfill_resumable, read_rejects,
                                     rejected_rows, write_rejects)
from walletflow.sources.ledger import append_transactions, read_ledger, seed_ledger, with_trade_date, write_ledger_rows


def outcome_of(spark, rows, mode="backfill", ledger=None):
    out = classify_load(messages_df(spark, rows), ledger, CHANNEL, mode, self_id=SELF)
    return out.collect()


def stored(outcome):
    return sorted((r["message_id"], r["embed_index"]) for r in outcome if r["reject_reason"] is None)


def test_base_alert_fields(spark):
    row = outcome_of(spark, [message(1, [BASE_ALERT])])[0]
    assert row["reject_reason"] is None
    assert (row["action"], row["wallet_alias"], row["ticker"]) == ("SELL", "alice", "MOON")
    assert row["wallet_address"] == "Wa11et0000000000000000000000001"
    assert row["contract_address"] == "Token00000000000000000000000001"
    assert row["amount_sol"] == Decimal("1234.500000")
    assert row["amount_usd"] == Decimal("185175.00")
    assert row["market_cap"] == Decimal("950.25")
    assert row["sold_percent"] == Decimal("50.00")
    assert row["pnl"] == Decimal("1.250000")


# One change to the base alert per case: (old, new, expected reason or None, checks on the row).
CASES = [
    ("SELL MOON", "BUY MOON", None, {"action": "BUY", "sold_percent": Decimal("50.00")}),
    ("SELL MOON", "sell MOON", "missing_required", {"missing_fields": ["action"]}),
    ("SELL MOON", "Transfer", "noise", {}),
    ("SELL MOON", "close token account", "noise", {}),
    ("SELL MOON", "BUY USDC", "noise", {}),
    ("SELL MOON", "SELL USDC", None, {}),
    ("alice", "DIPBUYER", None, {"action": "BUY"}),
    ("alice", "transferman", "noise", {}),
    ("**alice**", "****", "missing_required", {"missing_fields": ["wallet_alias"]}),
    ("**alice**", "alice", None, {"wallet_alias": "1,234.5"}),
    ("Wa11et0000000000000000000000001", "short", None,
     {"wallet_address": "Token00000000000000000000000001"}),
    ("\n\n[TX]", "\n[TX]", "missing_required", {"missing_fields": ["contract_address"]}),
    ("#MOON", "#MO-ON", None, {"ticker": "Token000000000000000"}),
    ("1,234.5", "0", "missing_required", {"missing_fields": ["amount_sol"]}),
    ("1,234.5", "0.0000004", None, {"amount_sol": Decimal("0E-6")}),
    ("1,234.5", "1,000,000", "overflow", {}),
    ("1,234.5", ",", "bad_number", {}),
    ("$185,175.00", "$150", None, {"amount_usd": None}),
    ("50%", "33.3%", None, {"sold_percent": None}),
    ("50%", "1000%", "overflow", {}),
    ("+1.25", "-0.5", None, {"pnl": Decimal("-0.500000")}),
    ("+1.25", "+1,000.5", None, {"pnl": None}),
    ("+1.25", "1.2.3", "bad_number", {}),
    ("\U0001F4C8", "\U0001F4C9", None, {"pnl": None}),
    # Full-width digits read by value.
    ("1,234.5", "１２.５", None, {"amount_sol": Decimal("12.500000")}),
]


@pytest.mark.parametrize("old,new,reason,checks", CASES)
def test_alert_variant(spark, old, new, reason, checks):
    row = outcome_of(spark, [message(1, [variant(old, new)])])[0]
    assert row["reject_reason"] == reason
    for key, value in checks.items():
        assert row[key] == value, key


def test_market_cap_policies(spark):
    texts = {"$950.25": ("950.25", "950.25", "950.25"), "$12.34K": (None, "12.34", "12340.00"),
             "$1.5M": (None, "1.50", "1500000.00"), "$1.2B": ("1.20", "1.20", "1200000000.00")}
    rows = [message(i + 1, [variant("$950.25", t)]) for i, t in enumerate(list(texts) + ["$850K"])]
    embeds = M.explode_embeds(messages_df(spark, rows))
    got = {r["message_id"]: r for r in normalize_market_cap(embeds).collect()}
    assert 5 not in got
    for i, (text, expected) in enumerate(texts.items()):
        r = got[i + 1]
        values = tuple(None if v is None else str(v) for v in (r["mc_live"], r["mc_backfill"], r["mc_scaled"]))
        assert values == expected, text
        assert r["market_cap_text"] == text[1:]


OK = BASE_ALERT
OK2 = variant("SELL MOON", "BUY MOON")
NOISE = variant("SELL MOON", "Transfer")
INVALID = variant("1,234.5", "0")
BAD = variant("+1.25", "1.2.3")


@pytest.mark.parametrize("mode", ["backfill", "live"])
def test_message_cases(spark, mode):
    rows = [
        message(1, [OK], channel=OTHER_CHANNEL),
        message(2, [OK], author=SELF),
        message(3, []),
        message(4, None),
        message(5, [..., None, "", OK]),
        message(6, [OK, OK2]),
        message(7, [INVALID, OK]),
        message(8, [OK, NOISE]),
        message(9, [NOISE, OK]),
        message(10, [BAD, OK]),
        message(11, [OK], seq=100),
        message(11, [OK2], seq=101),
        message(0, [OK]),
    ]
    out = outcome_of(spark, rows, mode)
    expected = {(5, 3), (6, 0), (7, 1), (8, 0), (11, 0)}
    if mode == "backfill":
        expected |= {(2, 0), (9, 1), (10, 1)}
    assert set(stored(out)) == expected
    winner = [r for r in out if r["message_id"] == 11 and r["reject_reason"] is None][0]
    assert winner["ingest_seq"] == 100 and winner["action"] == "SELL"
    reasons = {(r["message_id"], r["embed_index"]): r["reject_reason"] for r in out}
    assert reasons[(3, None)] == reasons[(4, None)] == "no_embeds"
    assert reasons[(0, 0)] == "missing_required"
    if mode == "live":
        assert reasons[(9, 0)] == "noise" and reasons[(9, 1)] == "after_stop"
        assert reasons[(10, 0)] == "bad_number" and reasons[(10, 1)] == "after_stop"
        assert (2, 0) not in reasons


def test_stop_at_first_skip_operator(spark):
    embeds = M.explode_embeds(messages_df(spark, [message(1, [OK, OK2]), message(2, [OK, NOISE, OK]),
                                                  message(3, [BAD, OK])]))
    kept = sorted((r["message_id"], r["embed_index"]) for r in M.stop_at_first_skip(embeds).collect())
    assert kept == [(1, 0), (1, 1), (2, 0)]


def test_many_messages_with_id_zero_are_all_rejected(spark):
    rows = [message(0, [OK], seq=i) for i in range(500)] + [message(1, [OK], seq=500)]
    out = outcome_of(spark, rows)
    assert stored(out) == [(1, 0)]
    assert [r["missing_fields"] for r in out if r["message_id"] == 0] == [["message_id"]] * 500


def test_two_loads_keep_both_sets_of_rejects(spark, workdir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        for load, number in (("a", 1), ("b", 2)):
            outcome = classify_load(messages_df(spark, [message(number, [NOISE])]), None, CHANNEL)
            write_rejects(rejected_rows(outcome), f"{workdir}/rejects", load)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    assert sorted(r["message_id"] for r in read_rejects(spark, f"{workdir}/rejects").collect()) == [1, 2]


def test_append_stores_one_row_per_message(spark, workdir):
    trade = (7, "2024-07-01 10:00:00", "w", "a", "c", "BUY", 1, None)
    later = (7, "2024-07-01 11:00:00", "w", "a", "c", "BUY", 2, None)
    write_ledger_rows(with_trade_date(ledger_df(spark, [(1, *trade[1:])])), f"{workdir}/ledger")
    added = append_transactions(spark, ledger_df(spark, [later, trade]), f"{workdir}/ledger", f"{workdir}/staging")
    assert [(r["message_id"], r["amount_sol"]) for r in added.collect()] == [(7, Decimal("1.000000"))]
    assert read_ledger(spark, f"{workdir}/ledger").count() == 2


def test_backfill_is_idempotent_and_works_without_ledger(spark, sf001, workdir):
    channel_id, _ = channel_of(spark, sf001)
    messages = messages_of(spark, sf001)
    first = ingest_backfill(spark, messages, f"{workdir}/ledger", f"{workdir}/rejects", f"{workdir}/s1", channel_id)
    n = first.appended.count()
    assert n > 0
    assert first.appended.select("message_id").distinct().count() == n
    second = ingest_backfill(spark, messages, f"{workdir}/ledger", f"{workdir}/rejects", f"{workdir}/s2", channel_id)
    assert second.appended.count() == 0
    assert read_ledger(spark, f"{workdir}/ledger").count() == n
    reasons = {r[0] for r in second.rejects.select("reject_reason").distinct().collect()}
    assert "duplicate" in reasons
    ids = read_ledger(spark, f"{workdir}/ledger").select("id").collect()
    assert all(len(r[0]) == 36 and r[0][14] == "4" and r[0][19] in "89ab" for r in ids)


def test_resume_equals_uninterrupted(spark, sf001, workdir):
    channel_id, _ = channel_of(spark, sf001)
    messages = messages_of(spark, sf001)
    seed_ledger(spark, f"{sf001}/wallet_transactions.parquet", f"{workdir}/ledger")
    cursor = f"{workdir}/cursor"
    a = ingest_backfill_resumable(spark, messages, f"{workdir}/ledger", f"{workdir}/rejects", f"{workdir}/s1",
                                  cursor, channel_id, min_id=A.RESUME_SPLIT_ID)
    b = ingest_backfill_resumable(spark, messages, f"{workdir}/ledger", f"{workdir}/rejects", f"{workdir}/s2",
                                  cursor, channel_id)
    resumed = a.appended.unionByName(b.appended).drop("id")
    whole = A.run_ingest_backfill(spark, sf001).drop("id")
    assert a.appended.count() > 0 and b.appended.count() > 0
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))


def test_reject_counts_and_daily_quality_agree(spark, sf001):
    rejects = A.run_ingest_rejects(spark, sf001)
    counts = {r[0]: r[1] for r in A.reject_counts(rejects).collect()}
    quality = A.run_daily_ingest_quality(spark, sf001).collect()
    assert sum(r["rejected"] for r in quality) == sum(counts.values())
    stored_rows = A.run_ingest_backfill(spark, sf001).count()
    assert sum(r["stored"] for r in quality) == stored_rows
    assert all(r["reasons"] == sorted(r["reasons"]) for r in quality)


def test_ledger_drift_finds_only_differences(spark, sf001):
    drift = A.run_ledger_drift(spark, sf001).collect()
    assert all(len(r["differing"]) > 0 for r in drift)
    assert len({r["message_id"] for r in drift}) == len(drift)


def test_channel_filter_reaches_the_scan(spark, sf001):
    plan = A.run_filter_channel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(channel_id), EqualTo(channel_id," in plan


def test_archive_cursor_is_pushed_down(spark, sf001):
    df = A.run_scan_message_archive(spark, sf001, before_id=A.RESUME_SPLIT_ID)
    assert df.filter(F.col("message_id") >= A.RESUME_SPLIT_ID).count() == 0
    assert "LessThan(message_id," in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_operator_chain_equals_classification(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    by_window = A.run_first_per_message_by_window(spark, root)
    by_plan = A.run_first_per_message(spark, root)
    assert sorted(map(tuple, by_window.collect())) == sorted(map(tuple, by_plan.collect()))


def test_json_archive_round_trip(spark, sf001, workdir):
    parquet = messages_of(spark, sf001)
    parquet.write.mode("overwrite").json(f"{workdir}/messages_json")
    from walletflow.sources.messages import scan_message_archive
    back = scan_message_archive(spark, f"{workdir}/messages_json", format="json")
    assert back.schema == parquet.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, parquet.collect()), key=repr)


def test_classification_independent_of_partitioning(spark, sf001):
    channel_id, self_id = channel_of(spark, sf001)
    ledger = ledger_of(spark, sf001)
    key = lambda df: sorted(((r["message_id"], r["ingest_seq"], r["embed_index"], r["reject_reason"])
                             for r in df.collect()), key=repr)
    base = key(classify_load(messages_of(spark, sf001), ledger, channel_id, "live", self_id))
    scattered = messages_of(spark, sf001).repartition(37)
    assert key(classify_load(scattered, ledger.repartition(5), channel_id, "live", self_id)) == base
    single = messages_of(spark, sf001).coalesce(1)
    assert key(classify_load(single, ledger, channel_id, "live", self_id)) == base


def test_timestamps_do_not_depend_on_session_zone(spark):
    from datetime import datetime, timezone
    created = datetime(2024, 12, 31, 23, 30, 0, 123456, tzinfo=timezone.utc)
    rows = [message(1, [OK], created=created)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = classify_load(messages_df(spark, rows), None, CHANNEL).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["timestamp"] == datetime(2024, 12, 31, 23, 30, 0, 123456)


def test_invalid_rows_sharing_an_id_are_spread(spark):
    """Alerts without a usable message id are all rejected, each in a group of its own."""
    rows = [message(0, [BASE_ALERT], seq=n) for n in range(2000)] + [message(5, [BASE_ALERT], seq=3000)]
    outcome = classify_load(messages_df(spark, rows), None, CHANNEL)
    assert Counter((r["message_id"], r["reject_reason"]) for r in outcome.collect()) == {
        (0, "missing_required"): 2000, (5, None): 1}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = outcome.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in per_task) < 1000
