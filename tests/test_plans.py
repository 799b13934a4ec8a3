"""Physical plans: native expressions only, no nested-loop joins, pushed-down scans."""

from __future__ import annotations

import pytest

from walletflow.operators import messages as M
from walletflow.operators.parse import parse_alerts
from walletflow.operators.quality import conform_types
from walletflow.plans import archive_jobs as A
from walletflow.plans import reports as R
from walletflow.plans.catalog import channel_of, ledger_of, messages_of
from walletflow.plans.ingest import classify_load

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def query_plans(spark, root):
    channel_id, self_id = channel_of(spark, root)
    return {
        "wallet_summary": R.run_wallet_summary(spark, root),
        "wallet_pnl": R.run_wallet_pnl(spark, root),
        "wallet_roi": R.run_wallet_roi(spark, root),
        "hold_times": R.run_hold_times(spark, root),
        "daily_pnl_history": R.run_daily_pnl_history(spark, root),
        "parse_alerts": parse_alerts(M.explode_embeds(messages_of(spark, root))),
        "classify_backfill": classify_load(messages_of(spark, root), ledger_of(spark, root), channel_id),
        "classify_live": classify_load(messages_of(spark, root), ledger_of(spark, root), channel_id, "live",
                                       self_id),
        "ledger_drift": A.run_ledger_drift(spark, root),
    }


@pytest.mark.parametrize("name", ["wallet_summary", "wallet_pnl", "wallet_roi", "hold_times",
                                  "daily_pnl_history", "parse_alerts", "classify_backfill", "classify_live",
                                  "ledger_drift"])
def test_plan_is_native(spark, sf001, name):
    text = plan_text(query_plans(spark, sf001)[name])
    for node in PYTHON_NODES:
        assert node not in text
    assert "NestedLoopJoin" not in text
    assert "CartesianProduct" not in text


def test_reports_read_only_needed_columns(spark, sf001):
    text = plan_text(R.run_wallet_pnl(spark, sf001))
    assert "ReadSchema: struct<timestamp:timestamp_ntz,wallet_address:string,wallet_alias:string," in text
    assert "amount_usd" not in text and "market_cap" not in text


def test_hold_times_is_an_equi_join(spark, sf001):
    text = plan_text(R.run_hold_times(spark, sf001))
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text or "BroadcastHashJoin" in text


@pytest.mark.parametrize("report", [R.run_wallet_summary, R.run_wallet_pnl, R.run_wallet_roi, R.run_latest_alias])
def test_ledger_rows_are_hashed_not_sorted(spark, sf001, report):
    """Above a scan the first aggregation must be a hash aggregation."""
    lines = plan_text(report(spark, sf001)).splitlines()
    for scan in (i for i, line in enumerate(lines) if "FileScan" in line):
        first = next(line for line in reversed(lines[:scan]) if "Aggregate" in line)
        assert "HashAggregate" in first and "SortAggregate" not in first


def test_market_cap_is_searched_once(spark, sf001):
    embeds = M.explode_embeds(messages_of(spark, sf001))
    for rows in (parse_alerts(embeds), conform_types(parse_alerts(embeds, keep=["description"]))):
        assert plan_text(rows).count("[KMB]") <= 2  # the search, and its test for an empty match
