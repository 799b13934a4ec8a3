"""Wallet reports: a hand-checked ledger, and DuckDB reference SQL over the sample tables."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import as_text, ledger_df, sorted_rows
from walletflow.operators import holds as H
from walletflow.operators import tokens as T
from walletflow.operators import wallets as W
from walletflow.plans import reports as R

AS_OF = "2024-01-31 12:00:00"

# Rows 1, 2 and 4 sit exactly on the 30/7/1-day cutoffs, row 8 is one second
# outside, row 9 is in the future; rows 4 and 5 share a timestamp. A changes
# alias and never sells Z; B only buys; C only sells; D is idle with rounding ties.
GOLDEN = [
    (1, "2024-01-01 12:00:00", "A", "ann", "X", "BUY", 10, None),
    (2, "2024-01-24 12:00:00", "A", "ann", "X", "BUY", 5, None),
    (3, "2024-01-25 12:00:00.600000", "A", "ann", "X", "SELL", 12, 4),
    (4, "2024-01-30 12:00:00", "A", "ann", "Y", "BUY", 2, None),
    (5, "2024-01-30 12:00:00", "A", "ann", "Y", "SELL", 1, 0),
    (6, "2024-01-31 00:00:00", "A", "anna", "X", "SELL", 9, None),
    (7, "2024-01-10 00:00:00", "A", "ann", "Z", "BUY", 1, None),
    (8, "2024-01-30 11:59:59", "B", "bo", "X", "BUY", 3, None),
    (9, "2024-02-01 00:00:00", "B", "bo", "Z", "BUY", 1, None),
    (10, "2024-01-31 06:00:00", "C", "cy", "Y", "SELL", 4, -1),
    (11, "2023-12-01 00:00:00", "D", "di", "X", "BUY", 8, None),
    (12, "2023-12-01 00:00:02.500000", "D", "di", "X", "SELL", 7.995, -0.005),
]


@pytest.fixture(scope="module")
def golden(spark):
    return ledger_df(spark, GOLDEN)


def test_wallet_summary_golden(golden):
    got = as_text(R.wallet_summary(golden).collect())
    assert got == [
        ("C", "cy", "0", "1", "0.00", "0.00", "0.00", "4.00", "4.00", "1", ""),
        ("A", "anna", "1", "3", "33.33", "4.50", "18.00", "22.00", "4.00", "2", "22.22"),
        ("D", "di", "0", "1", "0.00", "8.00", "8.00", "8.00", "-0.01", "1", "-0.06"),
    ]


def test_wallet_pnl_golden(golden):
    got = as_text(R.wallet_pnl(golden, AS_OF).collect())
    assert got == [
        ("A", "anna", "8.00", "15.00", "4.00"),
        ("C", "cy", "4.00", "4.00", "4.00"),
        ("D", "di", "0.00", "0.00", "0.00"),
        ("B", "bo", "-1.00", "-4.00", "-4.00"),
    ]


def test_wallet_roi_golden(golden):
    got = as_text(R.wallet_roi(golden, AS_OF).collect())
    assert got == [
        ("C", "cy", "", "", ""),
        ("D", "di", "", "", ""),
        ("A", "anna", "400.00", "214.29", "22.22"),
        ("B", "bo", "-100.00", "-100.00", "-100.00"),
    ]


def test_hold_times_golden(golden):
    got = sorted(as_text(H.hold_times(golden).collect()))
    assert got == sorted([("A", "X", "86401"), ("A", "X", "561600"), ("A", "X", "2073601"),
                          ("A", "X", "2548800"), ("D", "X", "3")])


def test_busy_key_is_spread_and_every_pair_is_kept_once(spark):
    """One wallet trades one token 300 times a side; blocks of 50 rows cut it into 36 cells."""
    trades = [(n, f"2024-01-0{day} 00:{n // 60:02d}:{n % 60:02d}", "A", "ann", "X", action, 1, None)
              for day, action in ((1, "BUY"), (2, "SELL")) for n in range(300)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = H.hold_times(ledger_df(spark, trades), block_rows=50)
        per_task = pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()
        stats = H.hold_time_stats(ledger_df(spark, trades)).collect()
        seconds = Counter(r["hold_time_seconds"] for r in pairs.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert seconds == Counter(86400 + sold - bought for bought in range(300) for sold in range(300))
    assert len(per_task) > 3 and max(r["count"] for r in per_task) < 60_000
    assert as_text(stats) == [("A", "X", "90000", "86101", "86699", "86400.0")]


def test_hold_time_stats_of_a_key_with_very_many_pairs(spark):
    """200,000 buys a second apart, then 200,000 sells 0.7 seconds later each: 40 billion pairs, all rounded up."""
    count = 200_000
    trades = spark.range(2 * count).selectExpr(
        "'w' AS wallet_address", "'t' AS contract_address", f"IF(id < {count}, 'BUY', 'SELL') AS action",
        f"timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id + IF(id < {count}, 0, 0.7)) AS timestamp")
    assert [tuple(r) for r in H.hold_time_stats(trades).collect()] == [("w", "t", count ** 2, 2, 2 * count, count + 1.0)]


def test_hold_time_stats_equal_those_of_the_pairs(spark):
    draw = random.Random(9)
    start = datetime(2024, 1, 1)
    trades = [(n, str(start + timedelta(days=draw.randrange(3), microseconds=draw.choice([0, 1, 499999, 500000, 500001, draw.randrange(10 ** 7)]))),
               draw.choice("AB"), "x", draw.choice("XY"), draw.choice(["BUY", "SELL"]), 1, None) for n in range(300)]
    seconds = {}
    for r in H.hold_times(ledger_df(spark, trades)).collect():
        seconds.setdefault((r.wallet_address, r.contract_address), []).append(r.hold_time_seconds)
    for few_trades in (H.FEW_TRADES, 0):  # from joined trades, and counted
        found = {tuple(r)[:2]: tuple(r)[2:] for r in H.hold_time_stats(ledger_df(spark, trades), few_trades).collect()}
        assert found == {key: (len(s), min(s), max(s), sum(s) / len(s)) for key, s in seconds.items()}


def test_only_busy_keys_trades_are_dealt_out_for_counting(spark, monkeypatch):
    trades = [(n, f"2024-01-0{1 + n % 2} 00:00:{n:02d}", "A", "ann", "X" if n < 40 else "Y", ("BUY", "SELL")[n % 2], 1, None)
              for n in range(44)]
    counted, count = [], H._counted_stats
    monkeypatch.setattr(H, "_counted_stats", lambda tx: counted.append(tx) or count(tx))
    stats = H.hold_time_stats(ledger_df(spark, trades), few_trades=10).collect()
    assert sorted((r.contract_address, r.pairs) for r in stats) == [("X", 400), ("Y", 4)]
    assert [r.contract_address for r in counted[0].collect()] == ["X"] * 40


def test_hold_times_ignore_summer_time(spark):
    trades = ledger_df(spark, [(1, "2024-03-31 00:30:00", "A", "ann", "X", "BUY", 1, None),
                               (2, "2024-03-31 02:30:00", "A", "ann", "X", "SELL", 1, None)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [r["hold_time_seconds"] for r in H.hold_times(trades).collect()] == [7200]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_latest_alias_of_simultaneous_trades(spark):
    """At the same time the greater message wins; a row without one loses, however great its alias."""
    moment = "2024-01-01 00:00:00"
    rows = [(5, moment, "A", "low", "X", "BUY", 1, None), (9, moment, "A", "high", "X", "BUY", 1, None),
            (None, moment, "A", "zz", "X", "BUY", 1, None), (None, moment, "B", "b1", "X", "BUY", 1, None),
            (None, moment, "B", "b2", "X", "BUY", 1, None), (2 ** 62, "2023-12-31 23:59:59.999999", "A", "old", "X",
                                                             "BUY", 1, None)]
    assert sorted(map(tuple, W.latest_alias(ledger_df(spark, rows)).collect())) == [("A", "high"), ("B", "b2")]


def test_rank_positions_are_gapless(golden):
    ranked = W.rank_wallets(R.wallet_summary(golden)).orderBy("position").collect()
    assert [r["position"] for r in ranked] == [1, 2, 3]
    assert [r["wallet_address"] for r in ranked] == ["C", "A", "D"]


def test_rank_across_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).selectExpr(
        "concat('w', id) AS wallet_address", "CAST(IF(id % 7 = 0, NULL, (id * 37) % 101) AS DECIMAL(24,2)) AS m")
    ranked = W.rank_wallets(df, "m").collect()
    expected = sorted(((r["m"], r["wallet_address"]) for r in df.collect()),
                      key=lambda t: (t[0] is not None, -(t[0] or 0), t[1]))
    by_pos = sorted(ranked, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, 5001))
    assert [(r["metric_value"], r["wallet_address"]) for r in by_pos] == expected


def test_latest_alias_ties(spark):
    rows = [
        (5, "2024-01-01 00:00:00", "A", "old", "X", "BUY", 1, None),
        (7, "2024-01-02 00:00:00", "A", "low", "X", "BUY", 1, None),
        (9, "2024-01-02 00:00:00", "A", "high", "X", "BUY", 1, None),
        (None, "2024-01-02 00:00:00", "A", "zzz", "X", "BUY", 1, None),
        (None, "2024-01-03 00:00:00", "B", "b1", "X", "BUY", 1, None),
        (None, "2024-01-03 00:00:00", "B", "b2", "X", "BUY", 1, None),
    ]
    got = dict((r[0], r[1]) for r in W.latest_alias(ledger_df(spark, rows)).collect())
    assert got == {"A": "high", "B": "b2"}


REPORT_SQL = {
    "wallet_summary": (R.run_wallet_summary, R.WALLET_SUMMARY_SQL),
    "wallet_pnl": (R.run_wallet_pnl, R.WALLET_PNL_SQL),
    "wallet_roi": (R.run_wallet_roi, R.WALLET_ROI_SQL),
    "latest_alias": (R.run_latest_alias, W.LATEST_ALIAS_SQL),
    "attach_latest_alias": (R.run_attach_latest_alias, W.ATTACH_LATEST_ALIAS_SQL),
    "seller_totals": (R.run_seller_totals, W.SELLER_TOTALS_SQL),
    "total_sells": (R.run_total_sells, W.TOTAL_SELLS_SQL),
    "successful_sells": (R.run_successful_sells, W.SUCCESSFUL_SELLS_SQL),
    "win_rate": (R.run_win_rate, W.WIN_RATE_SQL),
    "avg_buy_amount_sol": (R.run_avg_buy_amount_sol, W.AVG_BUY_AMOUNT_SOL_SQL),
    "total_sol_bought": (R.run_total_sol_bought, W.TOTAL_SOL_BOUGHT_SQL),
    "total_sol_sold": (R.run_total_sol_sold, W.TOTAL_SOL_SOLD_SQL),
    "total_sol_gain": (R.run_total_sol_gain, W.TOTAL_SOL_GAIN_SQL),
    "total_contracts_traded": (R.run_total_contracts_traded, W.TOTAL_CONTRACTS_TRADED_SQL),
    "roi_percentage": (R.run_roi_percentage, W.ROI_PERCENTAGE_SQL),
    "trailing_flows": (R.run_trailing_flows, W.TRAILING_FLOWS_SQL),
    "trailing_pnl": (R.run_trailing_pnl, W.TRAILING_PNL_SQL),
    "trailing_roi": (R.run_trailing_roi, W.TRAILING_ROI_SQL),
    "rank_wallets": (R.run_rank_wallets, W.RANK_WALLETS_SQL),
    "alias_history": (R.run_alias_history, W.ALIAS_HISTORY_SQL),
    "daily_pnl_history": (R.run_daily_pnl_history, W.DAILY_PNL_HISTORY_SQL),
    "hold_times": (R.run_hold_times, H.HOLD_TIMES_SQL),
    "hold_time_stats": (R.run_hold_time_stats, H.HOLD_TIME_STATS_SQL),
    "filter_action": (R.run_filter_action, W.FILTER_ACTION_SELL_SQL),
    "scan_transactions": (R.run_scan_transactions, W.SCAN_TRANSACTIONS_SQL),
    "token_activity": (R.run_token_activity, T.TOKEN_ACTIVITY_SQL),
    "wallet_token_summary": (R.run_wallet_token_summary, T.WALLET_TOKEN_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_duckdb(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    run, sql = REPORT_SQL[name]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW wallet_transactions AS SELECT * FROM '{root}/wallet_transactions.parquet'")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in run(spark, root).collect()]
    assert len(got) == len(expected)
    assert sorted_rows(got) == sorted_rows(expected)
    if "ORDER BY" in sql.splitlines()[-1]:
        assert got == [tuple(r) for r in expected]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM '{root}/wallet_transactions.parquet'")
    exact_c = dict(con.execute("SELECT wallet_address, count(DISTINCT contract_address) FROM t GROUP BY 1").fetchall())
    exact_w = dict(con.execute("SELECT CAST(timestamp AS DATE), count(DISTINCT wallet_address) FROM t GROUP BY 1")
                   .fetchall())

    def close(est, exact):
        return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact

    for r in R.run_approx_distinct_contracts(spark, root).collect():
        assert close(r["contracts"], exact_c[r["wallet_address"]])
    for r in R.run_approx_active_wallets_by_day(spark, root).collect():
        assert close(r["wallets"], exact_w[r["day"]])


def test_distinct_tokens_are_counted_in_sketches_that_start_small(spark):
    trades = [(n, "2024-01-01 00:00:00", "A", "ann", token, "BUY", 1, None) for n, token in enumerate(["", "X", "x", "X"])]
    found = W.approx_distinct_contracts(ledger_df(spark, trades))
    assert [tuple(r) for r in found.collect()] == [("A", 4, 3)]
    # One long per ten registers and wallet: the fixed buffer of approx_count_distinct.
    assert "approx_count_distinct" not in found._jdf.queryExecution().toString()


def test_hold_time_quantiles_within_rank_bounds(spark, sf001):
    pairs = R.run_hold_times(spark, sf001)
    values: dict[str, list[int]] = {}
    for r in pairs.collect():
        values.setdefault(r[0], []).append(r[2])
    for r in R.run_approx_hold_time_quantiles(spark, sf001).collect():
        vals = values[r["wallet_address"]]
        assert r["pairs"] == len(vals)
        for q, v in ((0.5, r["p50_hold_seconds"]), (0.9, r["p90_hold_seconds"])):
            at_most = sum(1 for x in vals if x <= v) / len(vals)
            below = sum(1 for x in vals if x < v) / len(vals)
            assert at_most >= q - 0.01 and below <= q + 0.01
