"""Wallet reports kept current by the live ingest, maintained incrementally.

Every scorecard and trailing-flow column is additive over ledger rows once
two facts are used: rows the ingest appends carry message ids that were not
stored before (so distinct message counts simply add), and a token counts
towards ``total_contracts_traded`` only the first time a wallet sells it (so
the set of sold (wallet, token) pairs is kept beside the totals). The state
is therefore one row per wallet plus one row per sold pair - it grows with
wallets and tokens, not with the ledger - and each micro-batch folds in only
the rows it appended:

* ``partials/N-load``: per-wallet totals after N loads, the last of them named; version 0 holds
  the totals of the ledger the state started from;
* ``sold_pairs/version=N``: the pairs first sold in that load.

Every load counts once: one that is folded in already changes nothing. The last few versions are kept.
Reports are projections of the latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.operators import wallets as W
from walletflow.schemas import SUM_SOL
from walletflow.session import path_exists, write_marker

SUM_COLUMNS = ["successful_sells", "total_sells", "buy_rows", "sol_bought", "sol_sold", "total_contracts_traded"]


def _alias_key() -> Column:
    key = F.struct(F.col("timestamp"), F.col("message_id").isNotNull(), F.col("message_id"),
                   F.col("wallet_alias"))
    return F.max(F.when(F.col("wallet_alias").isNotNull(), key)).alias("alias_key")


TRAILING_COLUMNS = [f"total_{s}_{n}d" for s in ("buy", "sell") for n in W.DEFAULT_HORIZONS]
ADDITIVE = SUM_COLUMNS + TRAILING_COLUMNS


def initial_partials(ledger: DataFrame, as_of: str) -> DataFrame:
    """Per-wallet totals of a whole ledger (exact distinct counts)."""
    return ledger.groupBy("wallet_address").agg(*W.seller_aggregates(), _alias_key(), *W.trailing_sums(as_of))


def sold_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (wallet, token) pairs among SELL rows."""
    return rows.filter(W.is_sell()).select("wallet_address", "contract_address").distinct()


def delta_partials(appended: DataFrame, first_sold: DataFrame, as_of: str) -> DataFrame:
    """Per-wallet totals of newly appended rows; ``first_sold`` are pairs sold for the first time."""
    new_contracts = first_sold.groupBy("wallet_address").agg(F.count(F.lit(1)).alias("total_contracts_traded"))
    has_id = F.col("message_id").isNotNull()
    rows = appended.groupBy("wallet_address").agg(
        F.max(W.is_sell().cast("int")).alias("_sells"),
        F.count(F.when(W.is_sell() & (F.col("pnl") > 0) & has_id, F.lit(1))).alias("successful_sells"),
        F.count(F.when(W.is_sell() & has_id, F.lit(1))).alias("total_sells"),
        F.count(F.when(W.is_buy(), F.lit(1))).alias("buy_rows"),
        F.sum(F.when(W.is_buy(), F.col("amount_sol")).otherwise(W.zero_sol())).cast(SUM_SOL).alias("sol_bought"),
        F.sum(F.when(W.is_sell(), F.col("amount_sol")).otherwise(W.zero_sol())).cast(SUM_SOL).alias("sol_sold"),
        _alias_key(), *W.trailing_sums(as_of))
    return (rows.join(new_contracts, "wallet_address", "left")
            .withColumn("total_contracts_traded", F.coalesce("total_contracts_traded", F.lit(0)).cast("long")))


def merge_partials(before: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold a batch's totals into the running totals (full outer join on wallet)."""
    b, d = before.alias("b"), delta.alias("d")
    cols = [F.coalesce(F.col("b.wallet_address"), F.col("d.wallet_address")).alias("wallet_address"),
            F.greatest(F.col("b._sells"), F.col("d._sells")).alias("_sells"),
            F.greatest(F.col("b.alias_key"), F.col("d.alias_key")).alias("alias_key")]
    for c in ADDITIVE:
        typ = before.schema[c].dataType
        cols.append((F.coalesce(F.col(f"b.{c}"), F.lit(0).cast(typ))
                     + F.coalesce(F.col(f"d.{c}"), F.lit(0).cast(typ))).cast(typ).alias(c))
    return b.join(d, F.col("b.wallet_address") == F.col("d.wallet_address"), "full_outer").select(*cols)


class LiveReportState:
    """Versioned per-wallet totals under ``root``, refreshed after each load.

    Loads that share a ledger call `update` in turn, never at the same time.
    """

    def __init__(self, root: str, as_of: str, keep_versions: int = 4):
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.keep_versions = keep_versions
        self._known: list[str] | None = None  # complete versions, oldest first
        self._written: set[str] = set()  # those that this object wrote

    def _folder(self, spark: SparkSession, path: str):
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def versions(self, spark: SparkSession) -> list[str]:
        """Names of the complete versions, oldest first; storage is listed once only."""
        if self._known is None:
            fs, base = self._folder(spark, f"{self.root}/partials")
            names = [s.getPath().getName() for s in fs.listStatus(base)] if fs.exists(base) else []
            self._known = sorted((n for n in names if path_exists(spark, f"{self.root}/partials/{n}/_SUCCESS")),
                                 key=lambda n: int(n.split("-", 1)[0]))
        return self._known

    def _add(self, spark: SparkSession, number: int, load_id: str, partials: DataFrame) -> None:
        name = f"{number}-{load_id}"
        partials.write.mode("overwrite").parquet(f"{self.root}/partials/{name}")
        write_marker(spark, f"{self.root}/loads/{load_id}")
        self.versions(spark).append(name)
        self._written.add(name)
        for old in self._known[:-self.keep_versions]:
            if old in self._written:
                fs, path = self._folder(spark, f"{self.root}/partials/{old}")
                fs.delete(path, True)
                self._known.remove(old)

    def initialize(self, spark: SparkSession, ledger: DataFrame) -> None:
        """Totals and sold pairs of the ledger that later loads are added to (version 0)."""
        if self.versions(spark):
            return
        sold_pairs(ledger).withColumn("version", F.lit(0)).write.mode("overwrite") \
            .partitionBy("version").parquet(f"{self.root}/sold_pairs")
        self._add(spark, 0, "start", initial_partials(ledger, self.as_of))

    def _sold_pairs(self, spark: SparkSession) -> DataFrame:
        """Sold (wallet, token) pairs by version; the schema is given, since a new ledger has sold none."""
        return spark.read.schema("wallet_address string, contract_address string, version int").parquet(
            f"{self.root}/sold_pairs")

    def update(self, spark: SparkSession, load_id: str, appended: DataFrame) -> None:
        """Fold the rows that a load appended into a new version of the totals, unless it is in already."""
        latest = self.versions(spark)[-1]
        number, last_load = latest.split("-", 1)
        if last_load == load_id or path_exists(spark, f"{self.root}/loads/{load_id}"):
            return
        version = int(number) + 1
        known = self._sold_pairs(spark).filter(F.col("version") < version).select("wallet_address", "contract_address")
        first_sold = sold_pairs(appended).join(known, ["wallet_address", "contract_address"], "left_anti")
        first_sold.withColumn("version", F.lit(version)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(f"{self.root}/sold_pairs")
        first_sold = self._sold_pairs(spark).filter(F.col("version") == version)
        before = spark.read.parquet(f"{self.root}/partials/{latest}")
        self._add(spark, version, load_id, merge_partials(before, delta_partials(appended, first_sold, self.as_of)))

    def partials(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/partials/{self.versions(spark)[-1]}")

    def wallet_summary(self, spark: SparkSession) -> DataFrame:
        p = self.partials(spark).filter(F.col("_sells") == 1)
        out = W.with_scorecard_metrics(p).withColumn("wallet_alias", F.col("alias_key.wallet_alias"))
        return (out.select("wallet_address", "wallet_alias", *W.SCORECARD_COLUMNS)
                .orderBy(F.col("roi_percentage").desc_nulls_first(), F.col("wallet_address").asc()))

    def wallet_pnl(self, spark: SparkSession) -> DataFrame:
        p = self.partials(spark).withColumn("wallet_alias", F.col("alias_key.wallet_alias"))
        return (p.select("wallet_address", "wallet_alias", *W.trailing_pnl_columns())
                .orderBy(F.col("pnl_30d").desc(), F.col("wallet_address").asc()))

    def wallet_roi(self, spark: SparkSession) -> DataFrame:
        p = self.partials(spark).withColumn("wallet_alias", F.col("alias_key.wallet_alias"))
        return (W.with_trailing_roi(p).select("wallet_address", "wallet_alias",
                                              *[f"roi_{n}d" for n in W.DEFAULT_HORIZONS])
                .orderBy(F.col("roi_30d").desc_nulls_first(), F.col("wallet_address").asc()))


__all__ = ["LiveReportState", "initial_partials", "delta_partials", "merge_partials"]
