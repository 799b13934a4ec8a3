"""Open positions: what each wallet still holds of a token, from the sold percentages of its sells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletflow.operators.wallets import attach_latest_alias, is_buy, is_sell, zero_sol
from walletflow.schemas import SUM_SOL

KEY = ["wallet_address", "contract_address"]
# Sells that sold everything, sells without a usable percentage, and the logarithm of what the others left.
SELLS = ["emptied", "unclear", "left_log"]


def _part_left(prefix: str = "") -> Column:
    """The part that sells leave of a position; NULL if that is not known."""
    return (F.when(F.col(f"{prefix}emptied") > 0, 0.0).when(F.col(f"{prefix}unclear") == 0,
                                                          F.exp(f"{prefix}left_log")))


def _with_later_sells(rows: DataFrame, keys: list[str], moment: str, prefix: str) -> DataFrame:
    """Add totals of the sells in strictly later rows of the same keys."""
    later = Window.partitionBy(*keys).orderBy(F.desc(moment)).rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("*", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(prefix + c) for c in SELLS])


def open_positions(tx: DataFrame) -> DataFrame:
    """Per wallet and token: SOL bought, SOL still held, and its share.

    Each sell gives up ``sold_percent`` of everything held at that time, so a buy keeps the product
    of what all later sells left. A sell of 100% leaves nothing, whatever else is unknown; otherwise a
    sell without a percentage from 0 to 100 makes the result NULL. Sells without any buy give the share
    that they leave. Rows are added up by moment and by day before a pair's days come together, so a
    busy pair is shared by as many tasks as it has days.
    """
    percent = F.col("sold_percent")
    clear = F.coalesce(percent.between(0, 100), F.lit(False))
    partial = is_sell() & clear & (percent < 100)
    moments = tx.groupBy(*KEY, "timestamp").agg(
        F.count(F.when(is_buy(), 1)).alias("buys"),
        F.sum(F.when(is_buy(), F.col("amount_sol")).otherwise(zero_sol())).cast(SUM_SOL).alias("bought"),
        F.count(F.when(is_sell() & (percent == 100), 1)).alias("emptied"),
        F.count(F.when(is_sell() & ~clear, 1)).alias("unclear"),
        F.sum(F.when(partial, F.log(1 - percent.cast("double") / 100)).otherwise(0.0)).alias("left_log"))
    within = _with_later_sells(moments.withColumn("day", F.to_date("timestamp")), [*KEY, "day"], "timestamp", "later_")
    part = _part_left("later_")
    days = within.groupBy(*KEY, "day").agg(
        *[F.sum(c).alias(c) for c in ("buys", "bought", *SELLS)],
        F.sum(F.when(part.isNull(), F.col("buys")).otherwise(0)).alias("unclear_buys"),
        F.sum(F.when(part > 0, F.col("buys")).otherwise(0)).alias("kept_buys"),
        F.coalesce(F.sum(F.col("bought").cast("double") * part), F.lit(0.0)).alias("held"))
    after = _part_left("after_")
    held = (F.when((F.col("after_emptied") > 0) | (F.col("unclear_buys") + F.col("kept_buys") == 0), 0.0)
            .when(F.col("unclear_buys") == 0, F.col("held") * after))
    pairs = _with_later_sells(days, KEY, "day", "after_").withColumn("held", held).groupBy(*KEY).agg(
        F.sum("buys").alias("buys"), F.sum("bought").cast(SUM_SOL).alias("sol_bought"),
        F.when(F.count("held") == F.count(F.lit(1)), F.sum("held")).alias("sol_held"),
        *[F.sum(c).alias(c) for c in SELLS])
    share = F.when(F.col("buys") == 0, _part_left()).when(
        F.col("sol_bought") > 0, F.col("sol_held") / F.col("sol_bought").cast("double"))
    return pairs.select(*KEY, "sol_bought", "sol_held", share.alias("held_share"))


def realized_gain(tx: DataFrame) -> DataFrame:
    """What each buying wallet earned: SOL received for sold tokens less what those had cost.

    ``cost_sol`` is what was spent on the sold part of each position, ``received_sol`` what its sells
    after the first BUY brought, ``held_sol`` what is still in it. ``tokens`` counts the tokens for which
    `open_positions` knows what is left; the others are counted as ``unknown_tokens`` and add nothing else.
    Tokens never bought have no known cost and stay out.
    """
    first = tx.where(is_buy()).groupBy(*KEY).agg(F.min("timestamp").alias("first_buy"))
    # Sells are added up by moment, so few rows of a busy pair meet its first BUY.
    sold = tx.where(is_sell()).groupBy(*KEY, "timestamp").agg(F.sum("amount_sol").alias("sol"))
    received = sold.join(first, KEY).where("timestamp > first_buy").groupBy(*KEY).agg(F.sum("sol").cast("double").alias("received"))
    bought = open_positions(tx).join(first, KEY).join(received, KEY, "left")
    known = F.col("sol_held").isNotNull()
    cost = F.col("sol_bought").cast("double") - F.col("sol_held")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(known, value)), F.lit(0.0))

    wallets = bought.groupBy("wallet_address").agg(
        F.count(F.when(known, 1)).alias("tokens"), F.count(F.when(~known, 1)).alias("unknown_tokens"), total(cost).alias("cost_sol"),
        total(F.coalesce("received", F.lit(0.0))).alias("received_sol"), total(F.col("sol_held")).alias("held_sol"))
    return attach_latest_alias(wallets, tx).select(
        "wallet_address", "wallet_alias", "tokens", "unknown_tokens", "cost_sol", "received_sol", "held_sol",
        (F.col("received_sol") - F.col("cost_sol")).alias("realized_gain"))
