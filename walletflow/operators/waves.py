"""Buying waves: several wallets buying one token at about the same time.

BUYs of one token within the same clock slot, as long as the gap that a wave may have, always belong
together. So trades are first added up per token, slot and wallet, and only slots are strung into waves:
a token has at most 48 of them a day, however often it is traded. Such sums can be added to each other, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletflow.functions.times import epoch_micros
from walletflow.schemas import SUM_SOL

GAP_MINUTES = 30


def slot_buys(tx: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """BUYs per token, clock slot and wallet: first and last time, number and SOL spent."""
    slot = F.floor(epoch_micros(F.col("timestamp")) / (gap_minutes * 60_000_000)).cast("long")
    return tx.where("action = 'BUY'").groupBy("contract_address", slot.alias("slot"), "wallet_address").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("buys"),
        F.sum("amount_sol").cast(SUM_SOL).alias("amount_sol"))


def waves_of_slots(slots: DataFrame, gap_minutes: int = GAP_MINUTES, min_wallets: int = 2) -> DataFrame:
    """The waves that `slot_buys` form, also when those come from several loads.

    A wave is as long as possible a run of BUYs of one token, each at most ``gap_minutes`` after the one before. Only waves of
    ``min_wallets`` different wallets or more are returned.
    """
    in_order = Window.partitionBy("contract_address").orderBy("slot")
    begins = F.lag("ended_at").over(in_order).isNull() | (
        F.col("started_at") > F.lag("ended_at").over(in_order) + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
    runs = (slots.groupBy("contract_address", "slot").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
            .withColumn("begin", F.when(begins, F.col("slot")))
            .select("contract_address", "slot", F.max("begin").over(in_order).alias("wave")))
    per_wallet = slots.join(runs, ["contract_address", "slot"]).groupBy("contract_address", "wave", "wallet_address").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("buys").alias("buys"),
        F.sum("amount_sol").alias("amount_sol"))
    return per_wallet.groupBy("contract_address", "wave").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("buys").alias("buys"),
        F.count(F.lit(1)).alias("wallets"), F.sum("amount_sol").cast(SUM_SOL).alias("amount_sol")
    ).where(F.col("wallets") >= min_wallets).drop("wave")


def buying_waves(tx: DataFrame, gap_minutes: int = GAP_MINUTES, min_wallets: int = 2) -> DataFrame:
    """The buying waves of a stored ledger, see `waves_of_slots`."""
    return waves_of_slots(slot_buys(tx, gap_minutes), gap_minutes, min_wallets)
