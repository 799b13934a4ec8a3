"""Per-token reports over the ledger: daily token activity and per wallet-token summaries.

A hot token traded by many wallets would put all of its rows in one group;
the rows are therefore first summed per (token, day, wallet) - a
map-side-combined aggregation - and only those per-wallet totals meet in the
(token, day) group, which then holds one row per active wallet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletflow.functions.numbers import r2
from walletflow.operators.wallets import is_buy, is_sell, zero_sol
from walletflow.schemas import SUM_SOL


def token_activity(tx: DataFrame) -> DataFrame:
    """Per token and UTC day: rows, distinct buyers and sellers, SOL in and out, busiest wallet's share.

    ``top_wallet_share`` is the largest one wallet's SOL volume (bought plus
    sold) divided by the token's volume that day, rounded to four places;
    NULL when the day's volume is zero.
    """
    per_wallet = (tx.groupBy("contract_address", F.to_date("timestamp").alias("day"), "wallet_address")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.max(is_buy().cast("int")).alias("bought"),
                       F.max(is_sell().cast("int")).alias("sold"),
                       F.sum(F.when(is_buy(), F.col("amount_sol")).otherwise(zero_sol())).alias("sol_in"),
                       F.sum(F.when(is_sell(), F.col("amount_sol")).otherwise(zero_sol())).alias("sol_out")))
    per_token = (per_wallet.groupBy("contract_address", "day")
                 .agg(F.sum("rows").cast("long").alias("rows"),
                      F.sum("bought").cast("long").alias("buyers"),
                      F.sum("sold").cast("long").alias("sellers"),
                      F.sum("sol_in").cast(SUM_SOL).alias("sol_in"),
                      F.sum("sol_out").cast(SUM_SOL).alias("sol_out"),
                      F.max(F.col("sol_in") + F.col("sol_out")).alias("_top")))
    volume = F.col("sol_in") + F.col("sol_out")
    share = F.when(volume != 0, F.round(F.col("_top") / volume, 4)).cast("decimal(9,4)")
    return per_token.select("contract_address", "day", "rows", "buyers", "sellers", "sol_in", "sol_out",
                            share.alias("top_wallet_share"))


TOKEN_ACTIVITY_SQL = """WITH per_wallet AS (
  SELECT contract_address, CAST(timestamp AS DATE) AS day, wallet_address, count(*) AS rows,
    max(CASE WHEN action = 'BUY' THEN 1 ELSE 0 END) AS bought,
    max(CASE WHEN action = 'SELL' THEN 1 ELSE 0 END) AS sold,
    COALESCE(SUM(CASE WHEN action = 'BUY' THEN amount_sol END), 0) AS sol_in,
    COALESCE(SUM(CASE WHEN action = 'SELL' THEN amount_sol END), 0) AS sol_out
  FROM wallet_transactions GROUP BY 1, 2, 3)
SELECT contract_address, day, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(bought) AS BIGINT) AS buyers,
  CAST(sum(sold) AS BIGINT) AS sellers, CAST(sum(sol_in) AS DECIMAL(22,6)) AS sol_in,
  CAST(sum(sol_out) AS DECIMAL(22,6)) AS sol_out,
  CAST(CASE WHEN sum(sol_in) + sum(sol_out) = 0 THEN NULL
       ELSE ROUND(CAST(max(sol_in + sol_out) AS DECIMAL(38,10)) / (sum(sol_in) + sum(sol_out)), 4) END
       AS DECIMAL(9,4)) AS top_wallet_share
FROM per_wallet GROUP BY contract_address, day"""


def wallet_token_summary(tx: DataFrame) -> DataFrame:
    """Per wallet and token: trade counts, SOL bought and sold, net flow, reported PnL, first and last trade.

    ``net_sol`` is r2(sold - bought) and ``reported_pnl`` the unrounded sum of
    the alerts' own PnL figures over the sells (NULL when none reported one).
    A hot wallet-token pair is summed map-side before its one final group.
    """
    out = (tx.groupBy("wallet_address", "contract_address")
           .agg(F.count(F.when(is_buy(), F.lit(1))).alias("buys"),
                F.count(F.when(is_sell(), F.lit(1))).alias("sells"),
                F.sum(F.when(is_buy(), F.col("amount_sol")).otherwise(zero_sol())).cast(SUM_SOL).alias("sol_bought"),
                F.sum(F.when(is_sell(), F.col("amount_sol")).otherwise(zero_sol())).cast(SUM_SOL).alias("sol_sold"),
                F.sum(F.when(is_sell(), F.col("pnl"))).cast(SUM_SOL).alias("reported_pnl"),
                F.min("timestamp").alias("first_trade"),
                F.max("timestamp").alias("last_trade")))
    return out.select("wallet_address", "contract_address", "buys", "sells", "sol_bought", "sol_sold",
                      r2(F.col("sol_sold") - F.col("sol_bought")).alias("net_sol"), "reported_pnl",
                      "first_trade", "last_trade")


WALLET_TOKEN_SUMMARY_SQL = """SELECT wallet_address, contract_address,
  CAST(count(*) FILTER (WHERE action = 'BUY') AS BIGINT) AS buys,
  CAST(count(*) FILTER (WHERE action = 'SELL') AS BIGINT) AS sells,
  CAST(COALESCE(SUM(CASE WHEN action = 'BUY' THEN amount_sol END), 0) AS DECIMAL(22,6)) AS sol_bought,
  CAST(COALESCE(SUM(CASE WHEN action = 'SELL' THEN amount_sol END), 0) AS DECIMAL(22,6)) AS sol_sold,
  CAST(ROUND(COALESCE(SUM(CASE WHEN action = 'SELL' THEN amount_sol END), 0)
           - COALESCE(SUM(CASE WHEN action = 'BUY' THEN amount_sol END), 0), 2) AS DECIMAL(24,2)) AS net_sol,
  CAST(SUM(CASE WHEN action = 'SELL' THEN pnl END) AS DECIMAL(22,6)) AS reported_pnl,
  min(timestamp) AS first_trade, max(timestamp) AS last_trade
FROM wallet_transactions GROUP BY wallet_address, contract_address"""
