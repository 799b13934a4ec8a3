"""The ledger table: a Parquet table of stored trades, partitioned by trade date.

A stored ``message_id`` is never inserted again or updated: appends go
through an anti-join on ``message_id`` (`new_transactions`). Parquet has no
unique index, so writers that share a ledger take turns to commit (`plans.ingest.commit_load`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletflow.operators.dedup import new_transactions
from walletflow.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, LEDGER_TABLE_COLUMNS, LEDGER_TABLE_SCHEMA
from walletflow.session import path_exists


def scan_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger export (or table) with the declared ledger schema."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger table with its ``trade_date`` partition column.

    A ledger that does not exist yet reads as empty, so a first run needs no
    special case.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_TABLE_SCHEMA)
    return spark.read.schema(LEDGER_TABLE_SCHEMA).parquet(path)


def ledger_near(spark: SparkSession, path: str, messages: DataFrame, most_ranges: int = 32) -> DataFrame | None:
    """The ledger's rows around the ids of ``messages``; None if there is no ledger yet.

    Ids grow with time, but late deliveries make a batch span weeks. So the ids are covered by
    several narrow ranges, and file statistics on ``message_id`` skip what lies between them.
    A stored message is found whatever creation time a redelivery carries.
    """
    if not path_exists(spark, path):
        return None
    # Ids are grouped by their high bits, about two thirds of a day each.
    spans = sorted(tuple(r) for r in messages.where("message_id IS NOT NULL").groupBy(F.shiftright("message_id", 48).alias("span"))
                   .agg(F.min("message_id").alias("low"), F.max("message_id").alias("high")).select("low", "high").collect())
    gaps = sorted(((b[0] - a[1], i + 1) for i, (a, b) in enumerate(zip(spans, spans[1:]))), reverse=True)
    cuts = [0, *sorted(i for _, i in gaps[:most_ranges - 1]), len(spans)]
    near = F.lit(False)
    for first, after in zip(cuts, cuts[1:]):
        if first < after:
            near = near | F.col("message_id").between(spans[first][0], spans[after - 1][1])
    return read_ledger(spark, path).where(near)


def with_trade_date(rows: DataFrame) -> DataFrame:
    """Add the partition column: the date of the UTC wall-clock timestamp."""
    return rows.withColumn("trade_date", F.to_date(F.col("timestamp")))


def write_ledger_rows(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write ledger rows into the table, partitioned by ``trade_date``.

    Rows are range-partitioned on (trade_date, message_id) first, so a busy
    day is split over several tasks and files instead of landing in one.
    """
    out = rows if "trade_date" in rows.columns else with_trade_date(rows)
    (out.select(*LEDGER_TABLE_COLUMNS)
        .repartitionByRange("trade_date", "message_id")
        .write.mode(mode).partitionBy("trade_date").parquet(path))


def seed_ledger(spark: SparkSession, export_path: str, ledger_path: str) -> DataFrame:
    """Import a ledger export (no partition column) into a new ledger table."""
    write_ledger_rows(scan_transactions(spark, export_path), ledger_path, mode="overwrite")
    return read_ledger(spark, ledger_path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a frame to a staging folder and read it back.

    Cuts the lineage: random ids are fixed once, and a later plan that reads
    the ledger cannot see its own output.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_per_message(rows: DataFrame) -> DataFrame:
    """The earliest of the rows that share a ``message_id``; rows without one all stay."""
    numbered = rows.where("message_id IS NOT NULL")
    order = [c for c in ("ingest_seq", "embed_index", "timestamp", *LEDGER_COLUMNS) if c in rows.columns]
    rank = F.row_number().over(Window.partitionBy("message_id").orderBy(*dict.fromkeys(order)))
    first = numbered.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
    return first.unionByName(rows.where("message_id IS NULL"))


def append_transactions(spark: SparkSession, rows: DataFrame, ledger_path: str,
                        staging_path: str) -> DataFrame:
    """Append typed alert rows whose ``message_id`` is not stored yet.

    ``rows`` carry the ledger columns (``id`` optional: a fresh version-4 UUID
    is assigned when absent). Stored rows are never touched; an input row
    whose message is already stored is not added, and neither is a second
    input row for the same message. The batch is materialized in
    ``staging_path`` before the append. Returns the appended rows.
    """
    if "id" not in rows.columns:
        rows = rows.withColumn("id", F.expr("uuid()"))
    fresh = one_per_message(new_transactions(rows, read_ledger(spark, ledger_path)))
    staged = materialize(with_trade_date(fresh.select(*LEDGER_COLUMNS)), staging_path)
    write_ledger_rows(staged, ledger_path)
    return staged
