"""Deduplication: one alert per message, and never a message stored twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_message(valid: DataFrame) -> DataFrame:
    """Keep, per ``message_id``, the row with the smallest (ingest_seq, embed_index).

    Exactly repeated rows tie and are identical, so either copy is kept.
    ``row_number() == 1`` lets Catalyst insert a map-side group limit before
    the shuffle, so repeated deliveries are thinned out early.
    """
    order = Window.partitionBy("message_id").orderBy("ingest_seq", "embed_index")
    return (valid.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") == 1).drop("_rank"))


def stored_message_ids(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL ``message_id`` values of a ledger; NULL ids block nothing."""
    return ledger.select("message_id").where(F.col("message_id").isNotNull()).distinct()


def new_transactions(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidate rows whose ``message_id`` equals no stored ``message_id``.

    A shuffle anti-join on ``message_id`` (uniformly spread snowflakes), so
    neither side is broadcast however large the ledger grows.
    """
    return candidates.join(stored_message_ids(ledger), "message_id", "left_anti")
