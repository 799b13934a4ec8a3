"""Trailing wallet reports for every midnight, kept right while the live ingest runs.

A report as of midnight looks back over whole days, so all it needs are each wallet's flows per
day. Every load adds its own; a report is then the sum of up to thirty days, from which older ones
have dropped out. A load changes the reports of the thirty days after its trades, and those are published
again. Late deliveries thus correct reports published before.

Below the series' folder, ``flows/load=...`` holds each load's flows and ``reports/report_at=...`` each report.
Writing a load again replaces it, so retries change nothing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.operators import wallets as W
from walletflow.schemas import SUM_SOL
from walletflow.session import path_exists

FLOWS = "wallet_address string, day date, bought decimal(22,6), sold decimal(22,6)"
REPORT = "wallet_address string, " + ", ".join(f"{kind}_{n}d decimal(24,2)" for kind in ("pnl", "roi") for n in W.DEFAULT_HORIZONS)


def daily_flows(rows: DataFrame) -> DataFrame:
    """SOL bought and sold per wallet and day."""
    return rows.groupBy("wallet_address", F.to_date("timestamp").alias("day")).agg(
        *[F.sum(F.when(side, F.col("amount_sol")).otherwise(W.zero_sol())).cast(SUM_SOL).alias(name)
          for name, side in (("bought", W.is_buy()), ("sold", W.is_sell()))])


def midnight_reports(flows: DataFrame, first: date, last: date) -> DataFrame:
    """Trailing flow and ROI of each wallet for the midnights from ``first`` to ``last``.

    Only trades before a midnight count. Every wallet that traded before it is there, idle ones with 0 and NULL.
    """
    longest = max(W.DEFAULT_HORIZONS)
    start, end = F.lit(first), F.lit(last)
    days = flows.where((F.col("day") >= first - timedelta(days=longest)) & (F.col("day") < end)).groupBy("wallet_address", "day").agg(
        F.sum("bought").alias("bought"), F.sum("sold").alias("sold"))
    active = days.select("wallet_address", "day", "bought", "sold", F.explode(F.sequence(
        F.greatest(F.date_add("day", 1), start), F.least(F.date_add("day", longest), end))).alias("report_at"))
    since = flows.groupBy("wallet_address").agg(F.min("day").alias("day")).where(F.col("day") < end)
    everyone = since.select("wallet_address", F.lit(None).cast("date").alias("day"), W.zero_sol().alias("bought"), W.zero_sol().alias("sold"),
                            F.explode(F.sequence(F.greatest(F.date_add("day", 1), start), end)).alias("report_at"))
    totals = active.unionByName(everyone).groupBy("report_at", "wallet_address").agg(
        *[F.sum(F.when(F.date_diff("report_at", "day") <= n, F.col(side)).otherwise(W.zero_sol())).cast(SUM_SOL).alias(f"total_{name}_{n}d")
          for side, name in (("bought", "buy"), ("sold", "sell")) for n in W.DEFAULT_HORIZONS])
    return W.with_trailing_roi(totals).select("report_at", "wallet_address", *W.trailing_pnl_columns(),
                                              *[f"roi_{n}d" for n in W.DEFAULT_HORIZONS])


class ReportSeries:
    """The reports of the midnights from ``first`` to ``last`` under ``root``.

    A midnight is due once a trade on or after it is stored; `finish` publishes those still missing.
    """

    def __init__(self, root: str, first: date, last: date):
        self.root, self.first, self.last = root.rstrip("/"), first, last

    def _flows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{FLOWS}, load string").parquet(f"{self.root}/flows")

    def _publish(self, spark: SparkSession, first: date, last: date) -> None:
        first, last = max(first, self.first), min(last, self.last)
        if first <= last:
            midnight_reports(self._flows(spark), first, last).repartition("report_at").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("report_at").parquet(f"{self.root}/reports")

    def update(self, spark: SparkSession, load_id: str, rows: DataFrame) -> None:
        """Add a load's rows and publish every due report that they change, also those that have just become due."""
        flows = self._flows(spark).where(F.col("load") != load_id) if path_exists(spark, f"{self.root}/flows") else None
        due = flows.agg(F.max("day")).first()[0] if flows is not None else None
        daily_flows(rows).withColumn("load", F.lit(load_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("load").parquet(f"{self.root}/flows")
        low, high = self._flows(spark).where(F.col("load") == load_id).agg(F.min("day"), F.max("day")).first()
        if low is not None:
            # A wallet is on all reports after its first trade, and a new day makes reports due that no load has touched.
            self._publish(spark, min(low, due or low) + timedelta(days=1), max(high, due or high))

    def finish(self, spark: SparkSession) -> None:
        """Publish the midnights after the last stored trade."""
        due = self._flows(spark).agg(F.max("day")).first()[0]
        if due is not None:
            self._publish(spark, due + timedelta(days=1), self.last)

    def reports(self, spark: SparkSession) -> DataFrame:
        """All reports published so far."""
        found = spark.read.schema(f"{REPORT}, report_at date").parquet(f"{self.root}/reports")
        return found.select(F.col("report_at").cast("timestamp_ntz"), *[c for c in found.columns if c != "report_at"])
