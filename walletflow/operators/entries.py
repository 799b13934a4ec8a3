"""How a token did after each wallet bought it first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletflow.functions.times import epoch_micros

KEY = ["wallet_address", "contract_address"]


def peak_after_entry(tx: DataFrame) -> DataFrame:
    """Per wallet and token bought: the first BUY, and the highest market cap of the token since.

    Returns ``entered_at, entry_market_cap, peak_market_cap, peak_at, multiple``. Of first BUYs at one time the smallest
    ``message_id`` counts, of equal peaks the earliest. Rows of any wallet show a token's market cap; those without one, or
    with 0, count nowhere. Each day of a token is searched on its own, and the peaks of its
    later days are added to it, so a token that many trade is shared by as many tasks as it has days.
    """
    rows = tx.where("market_cap > 0").select(
        *KEY, "action", "timestamp", "message_id", "market_cap", F.to_date("timestamp").alias("day"),
        # Compared from left to right: the higher cap wins, then the earlier time.
        F.struct("market_cap", (-epoch_micros(F.col("timestamp")).cast("long")).alias("early"), "timestamp").alias("seen"))
    since = Window.partitionBy("contract_address", "day").orderBy(F.desc("timestamp"))  # equal times included
    later = Window.partitionBy("contract_address").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("contract_address", "day").agg(F.max("seen").alias("top")).select(
        "contract_address", "day", F.max("top").over(later).alias("after"))
    entries = (rows.withColumn("peak", F.max("seen").over(since)).where("action = 'BUY'").join(days, ["contract_address", "day"])
               .groupBy(*KEY).agg(F.min(F.struct("timestamp", "message_id", "market_cap", F.greatest("peak", "after").alias("peak")))
                                  .alias("entry")))
    cap, peak = F.col("entry.market_cap"), F.col("entry.peak.market_cap")
    return entries.select(*KEY, F.col("entry.timestamp").alias("entered_at"), cap.alias("entry_market_cap"),
                          peak.alias("peak_market_cap"), F.col("entry.peak.timestamp").alias("peak_at"),
                          (peak.cast("double") / cap.cast("double")).alias("multiple"))
