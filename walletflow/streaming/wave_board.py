"""Buying waves kept current while the live ingest runs.

Every load adds its BUYs, summed per token, clock slot and wallet. Then the waves of the buckets of tokens that it
touched are published again, running ones included. A late delivery can so lengthen or join waves published
before.

Below the board's folder, ``slots/bucket=.../load=...`` holds each load's sums and ``waves/bucket=...`` the waves. Writing a
load again replaces it, so retries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.operators.waves import GAP_MINUTES, slot_buys, waves_of_slots
from walletflow.session import path_exists

WAVES = "contract_address string, started_at timestamp_ntz, ended_at timestamp_ntz, buys bigint, wallets bigint, amount_sol decimal(22,6)"
SLOTS = ("contract_address string, slot bigint, wallet_address string, started_at timestamp_ntz, ended_at timestamp_ntz, buys bigint, "
         "amount_sol decimal(22,6), bucket int, load string")


class WaveBoard:
    """The waves under ``root``. More ``buckets`` mean less to read for a batch with few tokens, but more files."""

    def __init__(self, root: str, buckets: int = 16, gap_minutes: int = GAP_MINUTES):
        self.root, self.buckets, self.gap_minutes = root.rstrip("/"), buckets, gap_minutes

    def _write(self, rows: DataFrame, name: str, *partitions: str) -> None:
        rows.repartition(*partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *partitions).parquet(f"{self.root}/{name}")

    def update(self, spark: SparkSession, load_id: str, rows: DataFrame) -> None:
        """Add a load's rows and publish the waves of its tokens, and of those that share a bucket with them."""
        bucket = F.pmod(F.xxhash64("contract_address"), F.lit(self.buckets)).cast("int")
        self._write(slot_buys(rows, self.gap_minutes).withColumn("bucket", bucket).withColumn("load", F.lit(load_id)),
                    "slots", "bucket", "load")
        slots = spark.read.schema(SLOTS).parquet(f"{self.root}/slots")
        touched = [r.bucket for r in slots.where(F.col("load") == load_id).select("bucket").distinct().collect()]
        if touched:
            waves = waves_of_slots(slots.where(F.col("bucket").isin(touched)), self.gap_minutes)
            self._write(waves.withColumn("bucket", bucket), "waves", "bucket")

    def waves(self, spark: SparkSession) -> DataFrame:
        """All waves as they are now."""
        if not path_exists(spark, f"{self.root}/waves"):
            return spark.createDataFrame([], WAVES)
        return spark.read.schema(f"{WAVES}, bucket int").parquet(f"{self.root}/waves").drop("bucket")
