"""Whether wallets that rank high by trailing return go on to earn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletflow.functions.numbers import with_ratios
from walletflow.operators.wallets import _sql_ratio, is_buy, is_sell, with_position, zero_sol
from walletflow.schemas import SUM_SOL


def ranking_follow_through(tx: DataFrame, dates: list[str], days: int = 30) -> DataFrame:
    """How each tenth of the ROI ranking did in the ``days`` after each of ``dates``.

    For each date, wallets are ranked by their rounded return on SOL spent over the ``days`` before, highest first, ties
    by address; wallets that bought nothing then take no part. Returns per date and tenth (1 is the best) the number of wallets,
    how many sold for more than they bought afterwards, what they bought and sold, and the return of the tenth as a whole.

    Every trade counts for the few dates around it, so one aggregation gives all flows, and
    all rankings are numbered in one sort by range.
    """
    as_of, span = F.col("as_of"), F.expr(f"INTERVAL {int(days)} DAYS")
    all_dates = F.array(*[F.lit(d).cast("timestamp_ntz") for d in dates])
    near = F.filter(all_dates, lambda d: (F.col("timestamp") >= d - span) & (F.col("timestamp") < d + span))
    trades = tx.select("wallet_address", "action", "amount_sol", "timestamp", F.explode(near).alias("as_of"))
    before = F.col("timestamp") < as_of
    flows = trades.groupBy("as_of", "wallet_address").agg(*[
        F.sum(F.when(side & when, F.col("amount_sol")).otherwise(zero_sol())).cast(SUM_SOL).alias(name)
        for name, side, when in (("bought", is_buy(), before), ("sold", is_sell(), before),
                                 ("next_bought", is_buy(), ~before), ("next_sold", is_sell(), ~before))])
    scored = with_ratios(flows, {"roi": (F.col("sold") - F.col("bought"), F.col("bought"), 100)}).where("roi IS NOT NULL")
    ranked = with_position(scored.select("as_of", "wallet_address", "roi", "next_bought", "next_sold"),
                           [as_of.asc(), F.col("roi").desc(), F.col("wallet_address").asc()])
    sizes = ranked.groupBy("as_of").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("ranked"))
    tenths = ranked.join(F.broadcast(sizes), "as_of").groupBy(  # one row per date
        "as_of", F.expr("CAST(10 * (position - first) div ranked + 1 AS INT)").alias("tenth")).agg(
        F.count(F.lit(1)).alias("wallets"), F.count(F.when(F.col("next_sold") > F.col("next_bought"), 1)).alias("gained"),
        F.sum("next_bought").cast(SUM_SOL).alias("next_bought"), F.sum("next_sold").cast(SUM_SOL).alias("next_sold"))
    return with_ratios(tenths, {"next_roi": (F.col("next_sold") - F.col("next_bought"), F.col("next_bought"), 100)}).select(
        "as_of", "tenth", "wallets", "gained", "next_bought", "next_sold", "next_roi")


RANKING_FOLLOW_THROUGH_SQL = f"""WITH dates AS (
  SELECT unnest([TIMESTAMP '2024-08-01', '2024-09-01', '2024-10-01', '2024-11-01', '2024-12-01']) AS as_of),
flows AS (
  SELECT as_of, wallet_address,
    COALESCE(SUM(amount_sol) FILTER (action = 'BUY' AND timestamp < as_of), 0) AS bought,
    COALESCE(SUM(amount_sol) FILTER (action = 'SELL' AND timestamp < as_of), 0) AS sold,
    COALESCE(SUM(amount_sol) FILTER (action = 'BUY' AND timestamp >= as_of), 0) AS next_bought,
    COALESCE(SUM(amount_sol) FILTER (action = 'SELL' AND timestamp >= as_of), 0) AS next_sold
  FROM dates JOIN wallet_transactions ON timestamp >= as_of - INTERVAL 30 DAY AND timestamp < as_of + INTERVAL 30 DAY
  GROUP BY as_of, wallet_address),
scored AS (SELECT *, {_sql_ratio('sold - bought', 'bought', 100)} AS roi FROM flows),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY roi DESC, wallet_address) AS p, count(*) OVER (PARTITION BY as_of) AS n
  FROM scored WHERE roi IS NOT NULL),
tenths AS (
  SELECT as_of, CAST(10 * (p - 1) // n + 1 AS INTEGER) AS tenth, count(*) AS wallets,
    count(*) FILTER (next_sold > next_bought) AS gained,
    CAST(sum(next_bought) AS DECIMAL(22,6)) AS next_bought, CAST(sum(next_sold) AS DECIMAL(22,6)) AS next_sold
  FROM ranked GROUP BY ALL)
SELECT *, {_sql_ratio('next_sold - next_bought', 'next_bought', 100)} AS next_roi FROM tenths"""
