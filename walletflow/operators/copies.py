"""What repeating each wallet's trades a little later would have brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletflow.functions.times import epoch_micros

KEY = ["wallet_address", "contract_address"]
DAY = 86_400_000_000  # microseconds


def _priced_later(tx: DataFrame, delay: int) -> DataFrame:
    """Each trade with its token's price ``delay`` microseconds later (``price``) and at the end (``last_price``).

    A price is the token's latest market cap above 0. Prices and trades meet per token and day, and the last price of each
    day is carried to the following ones, so a token that many trade is shared by as many tasks as it has days.
    """
    at = epoch_micros(F.col("timestamp")).cast("long")
    seen = F.when(F.col("market_cap") > 0, F.struct(at.alias("at"), "message_id", "market_cap"))
    shown = F.struct(at.alias("moment"), seen.alias("seen"), F.lit(None).cast("struct<wallet_address:string,action:string,at:bigint>").alias("trade"))
    asked = F.struct((at + delay).alias("moment"), F.lit(None).cast("struct<at:bigint,message_id:bigint,market_cap:decimal(20,2)>").alias("seen"),
                     F.struct("wallet_address", "action", at.alias("at")).alias("trade"))
    events = tx.select("contract_address", F.explode(F.array(shown, asked)).alias("event")).where(
        "event.seen IS NOT NULL OR event.trade IS NOT NULL").select("contract_address", "event.*", F.expr(f"event.moment div {DAY}").alias("day"))
    token = Window.partitionBy("contract_address")
    days = events.groupBy("contract_address", "day").agg(F.max("seen").alias("last")).select(
        "contract_address", "day", F.max("last").over(token).alias("final"),
        F.max("last").over(token.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    so_far = Window.partitionBy("contract_address", "day").orderBy("moment")  # equal times included
    return (events.withColumn("latest", F.max("seen").over(so_far)).where("trade IS NOT NULL").join(days, ["contract_address", "day"])
            .select("contract_address", "trade.*", F.coalesce("latest", "before")["market_cap"].cast("double").alias("price"),
                    F.col("final.market_cap").cast("double").alias("last_price")))


def copy_trade_results(tx: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Per wallet with a BUY: what copying its trades ``delay_seconds`` after each alert would have made.

    Each BUY is copied at the token's price of that moment and sold in full after the wallet's first strictly later SELL of the
    token, again with the delay. Copies never sold end at the token's last price. BUYs without a price to copy at are ``unpriced`` and
    count nowhere else. ``mean_multiple`` is the mean of end price over buying price.

    ``tx`` is read twice, so it should be stored.
    """
    trades = _priced_later(tx, delay_seconds * 1_000_000).withColumn("day", F.expr(f"at div {DAY}")).withColumn(
        "sale", F.when(F.col("action") == "SELL", F.struct("at", "price")))
    # From the latest trade back to the first: the smallest sale so far is the next one.
    later = Window.partitionBy(*KEY, "day").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy(*KEY).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = trades.groupBy(*KEY, "day").agg(F.min("sale").alias("first")).select(*KEY, "day", F.min("first").over(later_days).alias("after"))
    copies = trades.withColumn("next", F.min("sale").over(later)).where("action = 'BUY'").join(days, [*KEY, "day"]).select(
        "wallet_address", "price", "last_price", F.coalesce("next", "after").alias("sale"))
    priced, sold = F.col("price").isNotNull(), F.col("sale").isNotNull()
    end = F.when(sold, F.col("sale.price")).otherwise(F.col("last_price"))
    return copies.groupBy("wallet_address").agg(
        F.count(F.lit(1)).alias("buys"), F.count(F.when(~priced, 1)).alias("unpriced"), F.count(F.when(priced & ~sold, 1)).alias("open"),
        F.count(F.when(end > F.col("price"), 1)).alias("wins"), F.avg(end / F.col("price")).alias("mean_multiple"))
