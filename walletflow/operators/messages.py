"""Message-level filters and the embed explode that feed the parser."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletflow.functions.grammar import NOISE_PHRASES
from walletflow.functions.numbers import is_number
from walletflow.operators.parse import amount_sol_text, pnl_text


def filter_channel(messages: DataFrame, channel_id: int) -> DataFrame:
    """Keep only messages posted in one channel (pushed down to the scan)."""
    return messages.filter(F.col("channel_id") == F.lit(channel_id))


def filter_own_messages(messages: DataFrame, self_id: int) -> DataFrame:
    """Drop messages posted by the listener's own account."""
    return messages.filter(~F.col("author_id").eqNullSafe(F.lit(self_id)))


def explode_embeds(messages: DataFrame) -> DataFrame:
    """One row per embed with a non-empty description, keeping its array position.

    ``embed_index`` counts null and empty elements too; messages with NULL
    or empty ``embeds`` give no rows. A narrow transformation: no shuffle.
    """
    exploded = messages.select(
        "message_id", "ingest_seq", "channel_id", "author_id", "created_at",
        F.posexplode("embeds").alias("embed_index", "embed"))
    description = F.col("embed.description")
    return (exploded
            .filter(description.isNotNull() & (F.length(description) > 0))
            .select("message_id", "ingest_seq", F.col("embed_index").cast("int").alias("embed_index"),
                    "channel_id", "author_id", "created_at", description.alias("description")))


def is_noise(description: Column) -> Column:
    """True when the upper-cased text contains any noise phrase."""
    upper = F.upper(description)
    return reduce(lambda a, b: a | b, [upper.contains(p) for p in NOISE_PHRASES])


def filter_noise(embeds: DataFrame) -> DataFrame:
    """Drop embeds announcing a transfer, a token-account closing or a USDC buy."""
    return embeds.filter(~is_noise(F.col("description")))


def is_bad_number(amount_sol_text: Column, pnl_text: Column) -> Column:
    """True when the SOL amount or PnL text is present but not a number."""
    return ((amount_sol_text.isNotNull() & ~is_number(amount_sol_text))
            | (pnl_text.isNotNull() & ~is_number(pnl_text)))


def stop_at_first_skip(rows: DataFrame) -> DataFrame:
    """Live rule: a noise or unparsable embed discards itself and later embeds.

    A delivery is one (message_id, ingest_seq). Rows keep their columns; when
    they already carry the parsed ``amount_sol`` and ``pnl`` texts those are
    reused, otherwise the two fields are parsed here. The window's shuffle is
    keyed by message, so a later per-message step reuses it.
    """
    desc = F.col("description")
    sol = F.col("amount_sol") if "amount_sol" in rows.columns else amount_sol_text(desc)
    pnl = F.col("pnl") if "pnl" in rows.columns else pnl_text(desc)
    stops = is_noise(desc) | is_bad_number(sol, pnl)
    delivery = Window.partitionBy("message_id", "ingest_seq")
    first_stop = F.min(F.when(stops, F.col("embed_index"))).over(delivery)
    return (rows.withColumn("_first_stop", first_stop)
            .filter(F.col("_first_stop").isNull() | (F.col("embed_index") < F.col("_first_stop")))
            .drop("_first_stop"))
