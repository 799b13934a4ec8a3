"""Per-wallet aggregations over the ledger: alias, totals, trailing flows, ranks.

Every report groups by ``wallet_address``. Spark plans each as a partial
(map-side) aggregation followed by one hash exchange on the wallet, so a hot
wallet holding a large share of the rows is pre-aggregated in every map task
and never lands as raw rows in one reducer.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view
named ``wallet_transactions``; the tests compare both engines.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletflow.functions.numbers import r2, with_ratios
from walletflow.functions.times import epoch_micros
from walletflow.schemas import MONEY, SUM_SOL
from walletflow.session import new_workspace
from walletflow.sources.ledger import materialize

DEFAULT_HORIZONS = (1, 7, 30)



def is_buy() -> Column:
    return F.col("action") == "BUY"


def is_sell() -> Column:
    return F.col("action") == "SELL"


def zero_sol() -> Column:
    return F.lit(0).cast("decimal(12,6)")


def _sql_ratio(num: str, den: str, factor: int = 1) -> str:
    """DuckDB text of r2(factor * num / den) with whole numbers; NULL when den is 0."""
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    return (f"CAST(CAST(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
            f"((200 * {factor} * abs({n}) + abs({d})) // (2 * abs({d}))) END AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(24,2))")


def _sql_r2(x: str) -> str:
    return f"CAST(ROUND({x}, 2) AS DECIMAL(24,2))"


# --------------------------------------------------------------------------- filters

def filter_action(tx: DataFrame, action: str) -> DataFrame:
    """Select one side, BUY or SELL, of the ledger."""
    if action not in ("BUY", "SELL"):
        raise ValueError(f"action must be BUY or SELL, not {action!r}")
    return tx.filter(F.col("action") == F.lit(action))


FILTER_ACTION_SELL_SQL = "SELECT * FROM wallet_transactions WHERE action = 'SELL'"
SCAN_TRANSACTIONS_SQL = "SELECT * FROM wallet_transactions"

# --------------------------------------------------------------------------- latest alias


def _recency() -> Column:
    """Time and message id of a row as one number: later rows are greater, a NULL id is lowest.

    The time's microseconds stand before the twenty digits of the id, which is shifted above 0.
    """
    shifted_id = F.col("message_id").cast("decimal(20,0)") + F.lit(Decimal(2 ** 63 + 1))
    time_part = epoch_micros(F.col("timestamp")) * F.lit(Decimal(10 ** 20))
    return (time_part + F.coalesce(shifted_id, F.lit(0).cast("decimal(20,0)"))).cast("decimal(38,0)")


def latest_alias(tx: DataFrame) -> DataFrame:
    """Each wallet's most recently seen alias, over both actions and all dates.

    Ties go to the greater message_id (NULL lowest), then to the greater alias. Ledger rows are
    first reduced to one per alias: their greatest recency is a number, so that step hashes and
    needs no sort. Only those few rows are compared by alias.
    """
    seen = tx.groupBy("wallet_address", "wallet_alias").agg(F.max(_recency()).alias("_seen"))
    latest = F.max(F.when(F.col("wallet_alias").isNotNull(), F.struct("_seen", "wallet_alias")))
    return seen.groupBy("wallet_address").agg(latest.getField("wallet_alias").alias("wallet_alias"))


LATEST_ALIAS_CTE = """latest_alias AS (
  SELECT wallet_address, wallet_alias FROM (
    SELECT wallet_address, wallet_alias,
      row_number() OVER (PARTITION BY wallet_address
        ORDER BY (wallet_alias IS NULL), timestamp DESC, message_id DESC NULLS LAST, wallet_alias DESC) AS rn
    FROM wallet_transactions) WHERE rn = 1)"""

LATEST_ALIAS_SQL = f"WITH {LATEST_ALIAS_CTE} SELECT wallet_address, wallet_alias FROM latest_alias"


def attach_latest_alias(report: DataFrame, tx: DataFrame) -> DataFrame:
    """Left-join each wallet's latest alias onto a per-wallet result."""
    return report.join(latest_alias(tx), "wallet_address", "left")


ATTACH_LATEST_ALIAS_SQL = f"""WITH {LATEST_ALIAS_CTE}
SELECT s.wallet_address, a.wallet_alias
FROM (SELECT DISTINCT wallet_address FROM wallet_transactions WHERE action = 'SELL') s
LEFT JOIN latest_alias a USING (wallet_address)"""

# --------------------------------------------------------------------------- all-time scorecard


def seller_aggregates() -> list[Column]:
    """The all-time sums and counts of a wallet; ``_sells`` is 1 if it has sold."""
    return [
        F.max(is_sell().cast("int")).alias("_sells"),
        # FILTER clauses on one distinct column share one Expand projection.
        F.expr("count(DISTINCT message_id) FILTER (WHERE action = 'SELL' AND pnl > 0)").alias("successful_sells"),
        F.expr("count(DISTINCT message_id) FILTER (WHERE action = 'SELL')").alias("total_sells"),
        F.count(F.when(is_buy(), F.lit(1))).alias("buy_rows"),
        F.sum(F.when(is_buy(), F.col("amount_sol")).otherwise(zero_sol())).cast(SUM_SOL).alias("sol_bought"),
        F.sum(F.when(is_sell(), F.col("amount_sol")).otherwise(zero_sol())).cast(SUM_SOL).alias("sol_sold"),
        F.expr("count(DISTINCT contract_address) FILTER (WHERE action = 'SELL')").alias("total_contracts_traded"),
    ]


def seller_totals(tx: DataFrame) -> DataFrame:
    """All-time buy count and unrounded SOL bought and sold of each wallet that has sold."""
    return (tx.groupBy("wallet_address").agg(*seller_aggregates()).filter(F.col("_sells") == 1)
            .select("wallet_address", "buy_rows", "sol_bought", "sol_sold"))


SELLER_TOTALS_CTE = """seller_totals AS (
  SELECT wallet_address,
    CAST(COUNT(DISTINCT CASE WHEN action = 'SELL' AND pnl > 0 THEN message_id END) AS BIGINT) AS successful_sells,
    CAST(COUNT(DISTINCT CASE WHEN action = 'SELL' THEN message_id END) AS BIGINT) AS total_sells,
    CAST(COUNT(CASE WHEN action = 'BUY' THEN 1 END) AS BIGINT) AS buy_rows,
    CAST(COALESCE(SUM(CASE WHEN action = 'BUY' THEN amount_sol END), 0) AS DECIMAL(22,6)) AS sol_bought,
    CAST(COALESCE(SUM(CASE WHEN action = 'SELL' THEN amount_sol END), 0) AS DECIMAL(22,6)) AS sol_sold,
    CAST(COUNT(DISTINCT CASE WHEN action = 'SELL' THEN contract_address END) AS BIGINT) AS total_contracts_traded
  FROM wallet_transactions GROUP BY wallet_address HAVING bool_or(action = 'SELL'))"""

SELLER_TOTALS_SQL = (f"WITH {SELLER_TOTALS_CTE} "
                     "SELECT wallet_address, buy_rows, sol_bought, sol_sold FROM seller_totals")


def with_scorecard_metrics(agg: DataFrame) -> DataFrame:
    """The scorecard columns, computed from the seller aggregates."""
    bought, sold = F.col("sol_bought"), F.col("sol_sold")
    out = with_ratios(agg, {
        "win_rate": (F.col("successful_sells"), F.col("total_sells"), 100),
        "_avg_buy": (bought, F.col("buy_rows"), 1),
        "roi_percentage": (sold - bought, bought, 100),
    })
    return (out.withColumn("avg_buy_amount_sol", F.coalesce(F.col("_avg_buy"), F.lit(0).cast(MONEY)))
            .withColumn("total_sol_bought", r2(bought))
            .withColumn("total_sol_sold", r2(sold))
            .withColumn("total_sol_gain", r2(sold - bought)))


SCORECARD_COLUMNS = ["successful_sells", "total_sells", "win_rate", "avg_buy_amount_sol", "total_sol_bought",
                     "total_sol_sold", "total_sol_gain", "total_contracts_traded", "roi_percentage"]

SCORECARD_SQL_ITEMS = {
    "successful_sells": "successful_sells",
    "total_sells": "total_sells",
    "win_rate": _sql_ratio("successful_sells", "total_sells", 100),
    "avg_buy_amount_sol": f"COALESCE({_sql_ratio('sol_bought', 'buy_rows')}, CAST(0 AS DECIMAL(24,2)))",
    "total_sol_bought": _sql_r2("sol_bought"),
    "total_sol_sold": _sql_r2("sol_sold"),
    "total_sol_gain": _sql_r2("sol_sold - sol_bought"),
    "total_contracts_traded": "total_contracts_traded",
    "roi_percentage": _sql_ratio("sol_sold - sol_bought", "sol_bought", 100),
}


def seller_scorecard(tx: DataFrame, with_alias: bool = True) -> DataFrame:
    """All-time scorecard of each wallet with at least one SELL row (unordered).

    The latest alias is joined to the finished per-wallet rows, which keeps the large
    aggregation free of text columns.
    """
    agg = tx.groupBy("wallet_address").agg(*seller_aggregates()).filter(F.col("_sells") == 1)
    scored = with_scorecard_metrics(agg).select("wallet_address", *SCORECARD_COLUMNS)
    if not with_alias:
        return scored
    return attach_latest_alias(scored, tx).select("wallet_address", "wallet_alias", *SCORECARD_COLUMNS)


def seller_metric(tx: DataFrame, metric: str) -> DataFrame:
    """One scorecard metric per selling wallet; Catalyst prunes the unused aggregates."""
    return seller_scorecard(tx, with_alias=False).select("wallet_address", metric)


def seller_metric_sql(metric: str) -> str:
    """DuckDB text of one scorecard metric per selling wallet."""
    return (f"WITH {SELLER_TOTALS_CTE} SELECT wallet_address, {SCORECARD_SQL_ITEMS[metric]} AS {metric} "
            "FROM seller_totals")


TOTAL_SELLS_SQL = seller_metric_sql("total_sells")
SUCCESSFUL_SELLS_SQL = seller_metric_sql("successful_sells")
WIN_RATE_SQL = seller_metric_sql("win_rate")
AVG_BUY_AMOUNT_SOL_SQL = seller_metric_sql("avg_buy_amount_sol")
TOTAL_SOL_BOUGHT_SQL = seller_metric_sql("total_sol_bought")
TOTAL_SOL_SOLD_SQL = seller_metric_sql("total_sol_sold")
TOTAL_SOL_GAIN_SQL = seller_metric_sql("total_sol_gain")
TOTAL_CONTRACTS_TRADED_SQL = seller_metric_sql("total_contracts_traded")
ROI_PERCENTAGE_SQL = seller_metric_sql("roi_percentage")

SCORECARD_SQL = f"""WITH {SELLER_TOTALS_CTE}, {LATEST_ALIAS_CTE}
SELECT s.wallet_address, a.wallet_alias, {", ".join(f"{v} AS {k}" for k, v in SCORECARD_SQL_ITEMS.items())}
FROM seller_totals s LEFT JOIN latest_alias a USING (wallet_address)"""

# --------------------------------------------------------------------------- trailing flows


def now_utc() -> str:
    """The current UTC wall-clock time, the default report date."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")


def _cutoff(as_of: str, days: int) -> Column:
    moment = datetime.fromisoformat(as_of) - timedelta(days=days)
    return F.lit(moment.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def trailing_sums(as_of: str, horizons=DEFAULT_HORIZONS) -> list[Column]:
    """SOL bought and sold since ``as_of - N days``, for each horizon N."""
    return [F.sum(F.when(side & (F.col("timestamp") >= _cutoff(as_of, n)), F.col("amount_sol")).otherwise(zero_sol()))
            .cast(SUM_SOL).alias(f"total_{name}_{n}d")
            for name, side in (("buy", is_buy()), ("sell", is_sell())) for n in horizons]


def trailing_flows(tx: DataFrame, as_of: str | None = None, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """Unrounded SOL bought and sold per wallet with ``timestamp >= as_of - N days``.

    Every wallet is kept (idle ones with zeros); rows after ``as_of`` count.
    All sums come from one pass and one shuffle.
    """
    return tx.groupBy("wallet_address").agg(*trailing_sums(as_of or now_utc(), horizons))


def trailing_pnl_columns(horizons=DEFAULT_HORIZONS) -> list[Column]:
    return [r2(F.col(f"total_sell_{n}d") - F.col(f"total_buy_{n}d")).alias(f"pnl_{n}d") for n in horizons]


def with_trailing_roi(flows: DataFrame, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """Add ``roi_Nd = r2(100 * (sell - buy) / buy)`` for each horizon; NULL when nothing was bought."""
    return with_ratios(flows, {
        f"roi_{n}d": (F.col(f"total_sell_{n}d") - F.col(f"total_buy_{n}d"), F.col(f"total_buy_{n}d"), 100)
        for n in horizons})


def trailing_pnl(flows: DataFrame, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """Rounded trailing net flow ``r2(sell - buy)`` per wallet; never NULL."""
    return flows.select("wallet_address", *trailing_pnl_columns(horizons))


def trailing_roi(flows: DataFrame, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """Rounded trailing ROI ``r2(100 * (sell - buy) / buy)``; NULL when nothing was bought."""
    return with_trailing_roi(flows, horizons).select("wallet_address", *[f"roi_{n}d" for n in horizons])


def trailing_flows_cte(as_of: str) -> str:
    """DuckDB text of the trailing-flow sums as a CTE named ``flows``."""
    items = []
    for side, act in (("buy", "BUY"), ("sell", "SELL")):
        for n in DEFAULT_HORIZONS:
            items.append(f"CAST(COALESCE(SUM(CASE WHEN action = '{act}' AND timestamp >= "
                         f"TIMESTAMP '{as_of}' - INTERVAL {n} DAY THEN amount_sol END), 0) AS DECIMAL(22,6)) "
                         f"AS total_{side}_{n}d")
    return f"flows AS (SELECT wallet_address, {', '.join(items)} FROM wallet_transactions GROUP BY wallet_address)"


REPORT_AS_OF = "2024-12-31 12:00:00"

TRAILING_FLOWS_SQL = (f"WITH {trailing_flows_cte(REPORT_AS_OF)} SELECT wallet_address, "
                      + ", ".join(f"total_{s}_{n}d" for s in ("buy", "sell") for n in DEFAULT_HORIZONS)
                      + " FROM flows")
TRAILING_PNL_SQL = (f"WITH {trailing_flows_cte(REPORT_AS_OF)} SELECT wallet_address, "
                    + ", ".join(f"{_sql_r2(f'total_sell_{n}d - total_buy_{n}d')} AS pnl_{n}d"
                                for n in DEFAULT_HORIZONS) + " FROM flows")
TRAILING_ROI_SQL = (f"WITH {trailing_flows_cte(REPORT_AS_OF)} SELECT wallet_address, "
                    + ", ".join(f"{_sql_ratio(f'total_sell_{n}d - total_buy_{n}d', f'total_buy_{n}d', 100)} AS roi_{n}d"
                                for n in DEFAULT_HORIZONS) + " FROM flows")

# --------------------------------------------------------------------------- ranking


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based gapless position in the given order, without a one-task sort.

    The frame is range-partitioned and sorted by ``order``; each partition
    numbers its rows locally, and a per-partition row count (one small row
    per partition) gives the offsets. The sorted rows are stored once, since a
    second sort may cut them into other partitions.
    """
    spark = df.sparkSession
    sorted_df = materialize(df.sort(*order).withColumn("_part", F.spark_partition_id()), new_workspace(spark, "ranked"))
    local = sorted_df.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def rank_wallets(report: DataFrame, metric: str = "roi_percentage") -> DataFrame:
    """Rank a per-wallet report by a rounded metric: highest first, NULLs first, ties by wallet."""
    order = [F.col(metric).desc_nulls_first(), F.col("wallet_address").asc()]
    ranked = with_position(report.select("wallet_address", F.col(metric).cast(MONEY).alias(metric)), order)
    return ranked.select("position", "wallet_address", F.col(metric).alias("metric_value"))


RANK_WALLETS_SQL = f"""WITH {SELLER_TOTALS_CTE}, scored AS (
  SELECT wallet_address, {SCORECARD_SQL_ITEMS['roi_percentage']} AS metric_value FROM seller_totals)
SELECT CAST(row_number() OVER (ORDER BY metric_value DESC NULLS FIRST, wallet_address) AS BIGINT) AS position,
  wallet_address, metric_value FROM scored"""

# --------------------------------------------------------------------------- alias history, daily flows


def alias_history(tx: DataFrame) -> DataFrame:
    """Every exact alias each wallet has used, first and last seen, and its row count."""
    return (tx.groupBy("wallet_address", "wallet_alias")
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("rows")))


ALIAS_HISTORY_SQL = """SELECT wallet_address, wallet_alias, min(timestamp) AS first_seen,
  max(timestamp) AS last_seen, CAST(count(*) AS BIGINT) AS rows
FROM wallet_transactions GROUP BY wallet_address, wallet_alias"""


def ledger_date_span(tx: DataFrame) -> tuple[date, date]:
    """First and last trade date of a ledger (one aggregate row)."""
    row = tx.agg(F.min(F.to_date("timestamp")).alias("lo"), F.max(F.to_date("timestamp")).alias("hi")).first()
    return row["lo"], row["hi"]


def daily_pnl_history(tx: DataFrame, start: date | str | None = None, end: date | str | None = None,
                      window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` net flow of each wallet as of the end of every day.

    For day D the window is [D - (window_days - 1) days 00:00, D + 1 day 00:00).
    Rows are first summed per (wallet, date) - a map-side-combined
    aggregation - and only those daily totals fan out to the days whose
    window they fall in, so the fan-out is bounded by window_days per active
    wallet-day rather than per ledger row. Days default to the ledger's span.
    """
    if start is None or end is None:
        lo, hi = ledger_date_span(tx)
        start = start or lo
        end = end or hi
    daily = (tx.groupBy("wallet_address", F.to_date("timestamp").alias("trade_day"))
             .agg(F.sum(F.when(is_buy(), F.col("amount_sol")).otherwise(zero_sol())).alias("buy"),
                  F.sum(F.when(is_sell(), F.col("amount_sol")).otherwise(zero_sol())).alias("sell")))
    fanned = daily.withColumn("day", F.explode(F.sequence(
        F.col("trade_day"), F.date_add(F.col("trade_day"), window_days - 1))))
    fanned = fanned.filter((F.col("day") >= F.lit(str(start)).cast("date"))
                           & (F.col("day") <= F.lit(str(end)).cast("date")))
    out = (fanned.groupBy("wallet_address", "day")
           .agg(F.sum("buy").cast(SUM_SOL).alias("buy_7d"), F.sum("sell").cast(SUM_SOL).alias("sell_7d")))
    return out.select("wallet_address", "day", "buy_7d", "sell_7d",
                      r2(F.col("sell_7d") - F.col("buy_7d")).alias("pnl_7d"))


DAILY_PNL_HISTORY_SQL = """WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-07-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))
SELECT t.wallet_address, days.day,
  CAST(COALESCE(SUM(CASE WHEN action = 'BUY' THEN amount_sol END), 0) AS DECIMAL(22,6)) AS buy_7d,
  CAST(COALESCE(SUM(CASE WHEN action = 'SELL' THEN amount_sol END), 0) AS DECIMAL(22,6)) AS sell_7d,
  CAST(ROUND(COALESCE(SUM(CASE WHEN action = 'SELL' THEN amount_sol END), 0)
           - COALESCE(SUM(CASE WHEN action = 'BUY' THEN amount_sol END), 0), 2) AS DECIMAL(24,2)) AS pnl_7d
FROM days JOIN wallet_transactions t
  ON t.timestamp >= CAST(days.day AS TIMESTAMP) - INTERVAL 6 DAY
 AND t.timestamp < CAST(days.day AS TIMESTAMP) + INTERVAL 1 DAY
GROUP BY t.wallet_address, days.day"""

# --------------------------------------------------------------------------- approximate counts


def approx_distinct_contracts(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog estimate of distinct tokens per wallet.

    Most wallets trade few tokens, so each gets a sketch that grows with them; those of ``approx_count_distinct``
    take their full size, 13 kB, from the first token on. The sketch skips empty strings, hence the added sign.
    """
    log2_registers = math.ceil(2 * math.log2(1.04 / rsd))
    sketch = F.hll_sketch_agg(F.concat("contract_address", F.lit(".")), log2_registers)
    return (tx.groupBy("wallet_address")
            .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(sketch).cast("long").alias("contracts")))


def approx_active_wallets_by_day(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct active wallets per UTC day."""
    return (tx.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("wallet_address", rsd).cast("long").alias("wallets")))
