"""The wallet reports: all-time scorecard, trailing PnL and trailing ROI.

Each report sums the ledger per wallet, joins each wallet's latest alias to the
result and sorts it by range for the ordered output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.operators import wallets as W
from walletflow.operators.follow_through import ranking_follow_through
from walletflow.operators.followers import wallet_followers
from walletflow.operators.holds import approx_hold_time_quantiles, hold_time_stats, hold_times
from walletflow.operators.positions import open_positions, realized_gain
from walletflow.operators.tokens import token_activity, wallet_token_summary
from walletflow.plans.catalog import ledger_of

REPORT_AS_OF = W.REPORT_AS_OF


def wallet_summary(tx: DataFrame) -> DataFrame:
    """All-time scorecard of each wallet that has sold, best ROI first (NULLs first)."""
    return (W.seller_scorecard(tx)
            .orderBy(F.col("roi_percentage").desc_nulls_first(), F.col("wallet_address").asc()))


def _trailing_report(tx: DataFrame, as_of: str | None, kind: str) -> DataFrame:
    flows = W.attach_latest_alias(W.trailing_flows(tx, as_of), tx)
    if kind == "pnl":
        return flows.select("wallet_address", "wallet_alias", *W.trailing_pnl_columns())
    return W.with_trailing_roi(flows).select("wallet_address", "wallet_alias",
                                             *[f"roi_{n}d" for n in W.DEFAULT_HORIZONS])


def wallet_pnl(tx: DataFrame, as_of: str | None = None) -> DataFrame:
    """Trailing 1/7/30-day net SOL flow of every wallet, highest 30-day first.

    ``as_of`` defaults to now; horizons include their lower bound and have no
    upper bound, so rows after ``as_of`` count. Idle wallets stay, with 0.
    """
    return (_trailing_report(tx, as_of, "pnl")
            .orderBy(F.col("pnl_30d").desc(), F.col("wallet_address").asc()))


def wallet_roi(tx: DataFrame, as_of: str | None = None) -> DataFrame:
    """Trailing 1/7/30-day ROI of every wallet, highest 30-day first, NULLs first."""
    return (_trailing_report(tx, as_of, "roi")
            .orderBy(F.col("roi_30d").desc_nulls_first(), F.col("wallet_address").asc()))


WALLET_SUMMARY_SQL = W.SCORECARD_SQL + "\nORDER BY roi_percentage DESC NULLS FIRST, wallet_address"

WALLET_PNL_SQL = f"""WITH {W.trailing_flows_cte(REPORT_AS_OF)}, {W.LATEST_ALIAS_CTE}
SELECT f.wallet_address, a.wallet_alias,
  {", ".join(f"{W._sql_r2(f'total_sell_{n}d - total_buy_{n}d')} AS pnl_{n}d" for n in W.DEFAULT_HORIZONS)}
FROM flows f LEFT JOIN latest_alias a USING (wallet_address)
ORDER BY pnl_30d DESC, wallet_address"""

WALLET_ROI_SQL = f"""WITH {W.trailing_flows_cte(REPORT_AS_OF)}, {W.LATEST_ALIAS_CTE}
SELECT f.wallet_address, a.wallet_alias,
  {", ".join(f"{W._sql_ratio(f'total_sell_{n}d - total_buy_{n}d', f'total_buy_{n}d', 100)} AS roi_{n}d"
             for n in W.DEFAULT_HORIZONS)}
FROM flows f LEFT JOIN latest_alias a USING (wallet_address)
ORDER BY roi_30d DESC NULLS FIRST, wallet_address"""


# --------------------------------------------------------------------------- runnable over a data folder
# Each takes (spark, data folder) and reads the folder's ledger export.


def run_wallet_summary(spark: SparkSession, root: str) -> DataFrame:
    return wallet_summary(ledger_of(spark, root))


def run_wallet_pnl(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return wallet_pnl(ledger_of(spark, root), as_of)


def run_wallet_roi(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return wallet_roi(ledger_of(spark, root), as_of)


def run_scan_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ledger_of(spark, root)


def run_filter_action(spark: SparkSession, root: str, action: str = "SELL") -> DataFrame:
    return W.filter_action(ledger_of(spark, root), action)


def run_latest_alias(spark: SparkSession, root: str) -> DataFrame:
    return W.latest_alias(ledger_of(spark, root))


def run_attach_latest_alias(spark: SparkSession, root: str) -> DataFrame:
    tx = ledger_of(spark, root)
    sellers = W.filter_action(tx, "SELL").select("wallet_address").distinct()
    return W.attach_latest_alias(sellers, tx)


def run_seller_totals(spark: SparkSession, root: str) -> DataFrame:
    return W.seller_totals(ledger_of(spark, root))


def run_total_sells(spark: SparkSession, root: str) -> DataFrame:
    return W.seller_metric(ledger_of(spark, root), "total_sells")


def run_successful_sells(spark: SparkSession, root: str) -> DataFrame:
    return W.seller_metric(ledger_of(spark, root), "successful_sells")


def run_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return W.seller_metric(ledger_of(spark, root), "win_rate")


def run_avg_buy_amount_sol(spark: SparkSession, root: str) -> DataFrame:
    return W.seller_metric(ledger_of(spark, root), "avg_buy_amount_sol")


def run_total_sol_bought(spark: SparkSession, root: str) -> DataFrame:
    return W.seller_metric(ledger_of(spark, root), "total_sol_bought")


def run_total_sol_sold(spark: SparkSession, root: str) -> DataFrame:
    return W.seller_metric(ledger_of(spark, root), "total_sol_sold")


def run_total_sol_gain(spark: SparkSession, root: str) -> DataFrame:
    return W.seller_metric(ledger_of(spark, root), "total_sol_gain")


def run_total_contracts_traded(spark: SparkSession, root: str) -> DataFrame:
    return W.seller_metric(ledger_of(spark, root), "total_contracts_traded")


def run_roi_percentage(spark: SparkSession, root: str) -> DataFrame:
    return W.seller_metric(ledger_of(spark, root), "roi_percentage")


def run_trailing_flows(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return W.trailing_flows(ledger_of(spark, root), as_of)


def run_trailing_pnl(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return W.trailing_pnl(W.trailing_flows(ledger_of(spark, root), as_of))


def run_trailing_roi(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return W.trailing_roi(W.trailing_flows(ledger_of(spark, root), as_of))


def run_rank_wallets(spark: SparkSession, root: str, metric: str = "roi_percentage") -> DataFrame:
    return W.rank_wallets(W.seller_scorecard(ledger_of(spark, root), with_alias=False), metric)


def run_alias_history(spark: SparkSession, root: str) -> DataFrame:
    return W.alias_history(ledger_of(spark, root))


# First and last day of the reported history, whatever days the ledger covers.
HISTORY_DAYS = ("2024-07-01", "2024-12-31")


def run_daily_pnl_history(spark: SparkSession, root: str) -> DataFrame:
    return W.daily_pnl_history(ledger_of(spark, root), *HISTORY_DAYS)


def run_approx_distinct_contracts(spark: SparkSession, root: str) -> DataFrame:
    return W.approx_distinct_contracts(ledger_of(spark, root))


def run_approx_active_wallets_by_day(spark: SparkSession, root: str) -> DataFrame:
    return W.approx_active_wallets_by_day(ledger_of(spark, root))


def run_hold_times(spark: SparkSession, root: str) -> DataFrame:
    return hold_times(ledger_of(spark, root))


def run_hold_time_stats(spark: SparkSession, root: str) -> DataFrame:
    return hold_time_stats(ledger_of(spark, root))


def run_approx_hold_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_hold_time_quantiles(hold_times(ledger_of(spark, root)))


def run_token_activity(spark: SparkSession, root: str) -> DataFrame:
    return token_activity(ledger_of(spark, root))


def run_wallet_token_summary(spark: SparkSession, root: str) -> DataFrame:
    return wallet_token_summary(ledger_of(spark, root))


def run_open_positions(spark: SparkSession, root: str) -> DataFrame:
    return open_positions(ledger_of(spark, root))


def run_realized_gain(spark: SparkSession, root: str) -> DataFrame:
    return realized_gain(ledger_of(spark, root))


def run_wallet_followers(spark: SparkSession, root: str) -> DataFrame:
    return wallet_followers(ledger_of(spark, root))


# The first of each month for which the reported ledger holds both a ranking and what came after.
RANKING_DATES = [f"2024-{month:02d}-01 00:00:00" for month in range(8, 13)]


def run_ranking_follow_through(spark: SparkSession, root: str) -> DataFrame:
    return ranking_follow_through(ledger_of(spark, root), RANKING_DATES)
