"""Hold times: every buy paired with every strictly later sell of the same token.

The output is by definition one row per pair, so a wallet that trades one token very often
gives buys x sells rows. Such a key is cut into a grid: its buys and its sells fall into blocks,
and each cell of the grid joins one block of buys with one block of sells, in a task of its own.

Statistics of a busy key's pairs need none of them: they follow from running counts over its sorted trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletflow.functions.times import elapsed_seconds, epoch_micros

KEY = ["wallet_address", "contract_address"]
BLOCK_ROWS = 4096


def _blocks(rows: str, block_rows: int) -> Column:
    return F.greatest(F.ceil(F.col(rows) / block_rows), F.lit(1)).cast("int")


def hold_times(tx: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(wallet_address, contract_address, hold_time_seconds) for every buy/later-sell pair.

    Seconds are rounded half up from the exact microsecond difference. Equal timestamps never
    pair; rows stored twice pair twice. Keys with more than ``block_rows`` buys or sells are
    spread over several tasks.
    """
    is_buy = F.col("action") == "BUY"
    busy = (tx.groupBy(*KEY).agg(F.count(F.when(is_buy, 1)).alias("_buys"), F.count(F.when(~is_buy, 1)).alias("_sells"))
            .where(F.greatest("_buys", "_sells") > block_rows)
            .select(*KEY, _blocks("_buys", block_rows).alias("_buy_blocks"),
                    _blocks("_sells", block_rows).alias("_sell_blocks")))

    def side(action: str, moment: str, own: str, other: str) -> DataFrame:
        """One action's rows: each in a block of its own side, once per block of the other side."""
        rows = tx.where(F.col("action") == action).select(*KEY, F.col("timestamp").alias(moment), "id")
        last = F.coalesce(F.col(f"_{other}_blocks"), F.lit(1)) - 1
        block = F.pmod(F.xxhash64("id", moment), F.coalesce(F.col(f"_{own}_blocks"), F.lit(1)))
        return rows.join(busy, KEY, "left").select(
            *KEY, moment, block.alias(f"_{own}_block"),
            F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias(f"_{other}_block"))

    pairs = side("BUY", "_bought_at", "buy", "sell").join(
        side("SELL", "_sold_at", "sell", "buy"), [*KEY, "_buy_block", "_sell_block"])
    seconds = F.round(elapsed_seconds(F.col("_bought_at"), F.col("_sold_at"))).cast("long")
    return pairs.where("_sold_at > _bought_at").select(*KEY, seconds.alias("hold_time_seconds"))


HOLD_TIMES_SQL = """SELECT b.wallet_address, b.contract_address,
  CAST((epoch_us(s.timestamp) - epoch_us(b.timestamp) + 500000) // 1000000 AS BIGINT) AS hold_time_seconds
FROM wallet_transactions b JOIN wallet_transactions s
  ON b.wallet_address = s.wallet_address AND b.contract_address = s.contract_address
 AND b.action = 'BUY' AND s.action = 'SELL' AND s.timestamp > b.timestamp"""


FRACTION_BITS = 20  # a fraction of a second has less than 2^20 microseconds
FEW_TRADES = 1000
_STATS = [*KEY, "pairs", "min_hold_seconds", "max_hold_seconds", "avg_hold_seconds"]


def _rounded(micros: Column) -> Column:
    return F.floor((micros + 500_000) / 1_000_000).cast("long")


def hold_time_stats(tx: DataFrame, few_trades: int = FEW_TRADES) -> DataFrame:
    """Pair count, min, max and mean of `hold_times` per (wallet, token).

    Nearly all keys have few trades. Their buys and sells meet in one join, which moves each trade once. Keys with
    more than ``few_trades`` buys or sells would give too many pairs; theirs are counted instead.
    """
    is_buy = F.col("action") == "BUY"
    busy = (tx.groupBy(*KEY).agg(F.count(F.when(is_buy, 1)).alias("_buys"), F.count(F.when(~is_buy, 1)).alias("_sells"))
            .where(F.greatest("_buys", "_sells") > few_trades).select(*KEY))
    few = tx.select(*KEY, "action", epoch_micros(F.col("timestamp")).cast("long").alias("_at")).join(busy, KEY, "left_anti")
    seconds = _rounded(F.col("_sold_at") - F.col("_bought_at"))
    paired = (few.where("action = 'BUY'").select(*KEY, F.col("_at").alias("_bought_at"))
              .join(few.where("action = 'SELL'").select(*KEY, F.col("_at").alias("_sold_at")), KEY)
              .where("_sold_at > _bought_at").groupBy(*KEY).agg(
                  F.count(F.lit(1)).alias("pairs"), F.min(seconds).alias("min_hold_seconds"),
                  F.max(seconds).alias("max_hold_seconds"), F.avg(seconds).alias("avg_hold_seconds")))
    return paired.select(_STATS).union(_counted_stats(tx.join(busy, KEY, "left_semi")).select(_STATS))


def _counted_stats(tx: DataFrame) -> DataFrame:
    """The statistics of `hold_time_stats` without building a pair.

    A sell pairs with all buys before it, so running counts and sums of buys give the number of pairs and
    their total time. Each pair's time is rounded to seconds. With half a second added to the sell, that is the
    difference of both whole seconds, less one if the sell's fraction is smaller than the buy's. Such
    pairs are counted bit by bit: two fractions differ first at some bit, and among trades that agree in the
    bits above it, those with a buy of 1 before a sell of 0 count.

    Trades are counted per day, then days are put together, so a busy key is shared by several tasks.
    """
    is_buy, at = F.col("action") == "BUY", epoch_micros(F.col("timestamp")).cast("long")
    trades = tx.where("action IN ('BUY', 'SELL')").select(
        *KEY, is_buy.cast("long").alias("buys"), (~is_buy).cast("long").alias("sells"), at.alias("at"),
        F.to_date("timestamp").alias("day"), F.when(is_buy, at).otherwise(at + 500_000).alias("moment"))
    # Level FRACTION_BITS holds all trades; below it, level b those whose bit b can make a difference.
    levels = F.expr(f"""concat(array(struct({FRACTION_BITS} AS level, 0L AS above)), transform(
        filter(sequence(0, {FRACTION_BITS - 1}), b -> shiftright(moment % 1000000, b) % 2 = buys),
        b -> struct(b AS level, shiftright(moment % 1000000, b + 1) AS above)))""")
    group = [*KEY, "level", "above"]
    second = F.expr("moment div 1000000")
    rows = trades.select(*KEY, "day", "at", "buys", "sells", second.alias("second"), F.explode(levels).alias("l")).select(
        *KEY, "l.level", "l.above", "day", "at", "buys", "sells", "second")
    # Sells come first among equal times, so only earlier buys are before them.
    earlier = Window.partitionBy(*group, "day").orderBy("at", "buys").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.select("*", F.coalesce(F.sum("buys").over(earlier), F.lit(0)).alias("n"),
                         F.coalesce(F.sum(F.col("buys") * F.col("second")).over(earlier), F.lit(0)).alias("total"),
                         F.max(F.when(F.col("buys") == 1, F.col("at"))).over(earlier).alias("last_buy"))
    days = within.groupBy(*group, "day").agg(
        F.sum(F.col("sells") * F.col("n")).alias("pairs"),
        F.sum((F.col("sells") * (F.col("second") * F.col("n") - F.col("total"))).cast("decimal(38,0)")).alias("seconds"),
        F.sum("buys").alias("buys"), F.sum("sells").alias("sells"),
        *[F.sum(F.when(F.col(side) == 1, F.col("second")).cast("decimal(28,0)")).alias(f"{side}_second") for side in ("buys", "sells")],
        F.min(F.when(F.col("sells") == 1, F.col("at") - F.col("last_buy"))).alias("shortest"),
        *[find(F.when(F.col(side) == 1, F.col("at"))).alias(f"{name}_{side}")
          for side in ("buys", "sells") for name, find in (("first", F.min), ("last", F.max))])
    before = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,0)")
    joined = days.select("*", F.coalesce(F.sum("buys").over(before), F.lit(0)).alias("n"),
                         F.coalesce(F.sum("buys_second").over(before), zero).alias("total"), F.max("last_buys").over(before).alias("last_buy"))
    everything = F.col("level") == FRACTION_BITS
    pairs = F.col("pairs") + F.col("sells") * F.col("n")
    seconds = F.col("seconds") + F.coalesce("sells_second", zero) * F.col("n") - F.col("sells") * F.col("total")

    return (joined.groupBy(*KEY).agg(
        F.sum(F.when(everything, pairs)).alias("pairs"),
        F.sum(F.when(everything, seconds).otherwise(-pairs)).alias("seconds"),
        F.min(F.when(everything, F.least("shortest", F.col("first_sells") - F.col("last_buy")))).alias("shortest"),
        (F.max(F.when(everything, F.col("last_sells"))) - F.min(F.when(everything, F.col("first_buys")))).alias("longest"))
        .where("pairs > 0").select(*KEY, "pairs", _rounded(F.col("shortest")).alias("min_hold_seconds"),
                                   _rounded(F.col("longest")).alias("max_hold_seconds"),
                                   (F.col("seconds").cast("double") / F.col("pairs")).alias("avg_hold_seconds")))


HOLD_TIME_STATS_SQL = f"""WITH pairs AS ({HOLD_TIMES_SQL})
SELECT wallet_address, contract_address, CAST(count(*) AS BIGINT) AS pairs,
  min(hold_time_seconds) AS min_hold_seconds, max(hold_time_seconds) AS max_hold_seconds,
  CAST(avg(hold_time_seconds) AS DOUBLE) AS avg_hold_seconds
FROM pairs GROUP BY wallet_address, contract_address"""


def approx_hold_time_quantiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Pair count and approximate median and 90th percentile of hold time per wallet.

    ``percentile_approx`` keeps a mergeable sketch per wallet in every map
    task, so a hot wallet is summarised before the shuffle; its rank error is
    at most 1 / accuracy.
    """
    q = F.percentile_approx("hold_time_seconds", [0.5, 0.9], accuracy)
    return (pairs.groupBy("wallet_address")
            .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
            .select("wallet_address", "pairs", F.col("_q")[0].cast("long").alias("p50_hold_seconds"),
                    F.col("_q")[1].cast("long").alias("p90_hold_seconds")))
