"""Which wallets buy a token shortly after another wallet did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletflow.functions.times import epoch_micros

BLOCK_ROWS = 4096


def wallet_followers(tx: DataFrame, within_seconds: int = 300, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per pair of wallets: how often and how fast ``follower`` bought a token after ``leader``.

    A BUY follows another wallet that bought the token up to ``within_seconds`` before, not at the same time. Returns
    ``followed_buys, tokens, mean_lag_seconds`` (since the leader's latest BUY before) and ``follower_buys``, all BUYs of the follower.

    A leader's BUY holds until its next one, so a follower's BUY meets each leader at most once. Both
    sides meet per token and span of ``within_seconds``; where more than ``block_rows`` BUYs fall into one
    span, the leaders are dealt over several tasks.
    """
    span = within_seconds * 1_000_000
    buys = tx.where("action = 'BUY'").select("wallet_address", "contract_address", epoch_micros(F.col("timestamp")).cast("long").alias("at"))
    next_one = F.lead("at").over(Window.partitionBy("wallet_address", "contract_address").orderBy("at"))
    leads = buys.withColumn("until", F.least(F.col("at") + span, F.coalesce(next_one, F.col("at") + span))).where("until > at")
    busy = (buys.groupBy("contract_address", F.expr(f"at div {span}").alias("span")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > block_rows).select("contract_address", "span", F.expr(f"rows div {block_rows}").alias("last_block")))
    leads = leads.select(F.col("wallet_address").alias("leader"), "contract_address", F.col("at").alias("led_at"), "until",
                         F.explode(F.sequence(F.expr(f"at div {span}"), F.expr(f"until div {span}"))).alias("span"))
    leads = leads.join(busy, ["contract_address", "span"], "left").select(
        "leader", "contract_address", "led_at", "until", "span",
        F.pmod(F.xxhash64("leader"), F.coalesce("last_block", F.lit(0)) + 1).alias("block"))
    follows = buys.withColumn("span", F.expr(f"at div {span}")).join(busy, ["contract_address", "span"], "left").select(
        F.col("wallet_address").alias("follower"), "contract_address", "at", "span",
        F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("last_block", F.lit(0)))).alias("block"))
    met = follows.join(leads, ["contract_address", "span", "block"]).where("at > led_at AND at <= until AND follower <> leader")
    by_token = met.groupBy("leader", "follower", "contract_address").agg(
        F.count(F.lit(1)).alias("buys"), F.sum(F.col("at") - F.col("led_at")).alias("lag"))
    pairs = by_token.groupBy("leader", "follower").agg(
        F.sum("buys").alias("followed_buys"), F.count(F.lit(1)).alias("tokens"), F.sum("lag").alias("lag"))
    totals = buys.groupBy(F.col("wallet_address").alias("follower")).agg(F.count(F.lit(1)).alias("follower_buys"))
    return pairs.join(totals, "follower").select(
        "leader", "follower", "followed_buys", "tokens", (F.col("lag") / (F.col("followed_buys") * 1e6)).alias("mean_lag_seconds"),
        "follower_buys")


WALLET_FOLLOWERS_SQL = """WITH buys AS (
  SELECT id, wallet_address, contract_address, epoch_us(timestamp) AS at FROM wallet_transactions WHERE action = 'BUY'),
followed AS (
  SELECT l.wallet_address AS leader, f.wallet_address AS follower, f.contract_address, f.id,
    any_value(f.at) - max(l.at) AS lag
  FROM buys f JOIN buys l ON l.contract_address = f.contract_address AND l.wallet_address <> f.wallet_address
    AND l.at < f.at AND l.at >= f.at - 300000000
  GROUP BY leader, follower, f.contract_address, f.id)
SELECT leader, follower, count(*) AS followed_buys, count(DISTINCT contract_address) AS tokens,
  CAST(sum(lag) AS DOUBLE) / (count(*) * 1e6) AS mean_lag_seconds,
  (SELECT count(*) FROM buys b WHERE b.wallet_address = follower) AS follower_buys
FROM followed GROUP BY leader, follower"""
