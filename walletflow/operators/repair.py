"""Mending a stored ledger from the message archive, and finding what it never received.

Both compare the ledger with the archive's alerts: one typed row per message, as
`plans.ingest.first_valid_per_message` returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletflow.operators.dedup import new_transactions
from walletflow.schemas import LEDGER_COLUMNS

TRADE = ["timestamp", "wallet_address", "contract_address", "action"]


def settle_unnumbered(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """The ledger's rows without ``message_id``, with the id found for them and ``is_copy``.

    Rows that agree in every column but ``id`` are copies of the one with the smallest ``id``. The others
    are matched to alerts of the same trade (time, wallet, token, action): in order of
    amount, each takes one message that is not stored yet. What is left over is a copy if its trade has any alert,
    stored or not; without one it stays as it is.
    """
    rows = ledger.where("message_id IS NULL")
    alike = Window.partitionBy(*[c for c in LEDGER_COLUMNS if c != "id"]).orderBy("id")
    rows = rows.withColumn("is_copy", F.row_number().over(alike) > 1)
    in_trade = Window.partitionBy(*TRADE)
    # Copies are numbered apart, so they take no message from the others.
    rows = rows.withColumn("place", F.when(~F.col("is_copy"), F.row_number().over(
        Window.partitionBy(*TRADE, "is_copy").orderBy("amount_sol", "id"))))
    wanted = alerts.join(rows.select(*TRADE).distinct(), TRADE, "left_semi").select("message_id", "amount_sol", *TRADE)
    free = new_transactions(wanted, ledger).withColumn(
        "place", F.row_number().over(in_trade.orderBy("amount_sol", "message_id"))).select(
        F.col("message_id").alias("found_id"), "place", *TRADE)
    known = wanted.select(*TRADE).distinct().withColumn("known", F.lit(True))
    return (rows.join(free, [*TRADE, "place"], "left").join(known, TRADE, "left")
            .withColumn("message_id", F.col("found_id"))
            .withColumn("is_copy", F.col("is_copy") | (F.col("found_id").isNull() & F.col("known").isNotNull()))
            .select(*LEDGER_COLUMNS, "is_copy"))


def with_archived_market_cap(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """``ledger`` with the market cap that the archive shows for each message, even if that is NULL."""
    caps = alerts.select("message_id", F.col("market_cap").alias("_archived"), F.lit(True).alias("_in_archive"))
    return ledger.join(caps, "message_id", "left").withColumn(
        "market_cap", F.when(F.col("_in_archive"), F.col("_archived")).otherwise(F.col("market_cap"))).select(*LEDGER_COLUMNS)


def missed_periods(alerts: DataFrame, ledger: DataFrame, span_bits: int = 48) -> DataFrame:
    """Unbroken runs of alerts, in order of ``message_id``, that the ledger lacks.

    Returns ``first_message_id, last_message_id, first_at, last_at, alerts`` per run. A run is known by
    the last stored alert before it. That alert is looked for within the span of ids that agree in their high bits,
    then in earlier spans, of which only the last stored id matters; so spans are searched side by side.
    """
    stored = ledger.where("message_id IS NOT NULL").select("message_id", F.lit(True).alias("stored")).distinct()
    marked = alerts.select("message_id", "timestamp").join(stored, "message_id", "left").select(
        "message_id", "timestamp", F.shiftright("message_id", span_bits).alias("span"),
        F.when(F.col("stored"), F.col("message_id")).alias("stored_id"))
    within = marked.withColumn("before", F.max("stored_id").over(Window.partitionBy("span").orderBy("message_id")))
    # One row per span: less than a day of messages under the default.
    spans = marked.groupBy("span").agg(F.max("stored_id").alias("last")).select(
        "span", F.max("last").over(Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    end = F.struct("message_id", "timestamp")
    runs = within.where("stored_id IS NULL").join(spans, "span").groupBy(F.coalesce("before", "earlier").alias("after")).agg(
        F.min(end).alias("first"), F.max(end).alias("last"), F.count(F.lit(1)).alias("alerts"))
    return runs.select(F.col("first.message_id").alias("first_message_id"), F.col("last.message_id").alias("last_message_id"),
                       F.col("first.timestamp").alias("first_at"), F.col("last.timestamp").alias("last_at"), "alerts")
