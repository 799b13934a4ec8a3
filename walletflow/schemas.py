"""Declared schemas of every table walletflow reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# A chat message as exported from channel history or delivered live.
# `ingest_seq` orders deliveries: export row number or delivery number.
EMBED_TYPE = T.StructType([T.StructField("description", T.StringType())])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("embeds", T.ArrayType(EMBED_TYPE)),
    T.StructField("ingest_seq", T.LongType()),
])

# The trade ledger: one row per stored alert.
LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("wallet_address", T.StringType()),
    T.StructField("wallet_alias", T.StringType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("amount_sol", T.DecimalType(12, 6)),
    T.StructField("amount_usd", T.DecimalType(20, 2)),
    T.StructField("market_cap", T.DecimalType(20, 2)),
    T.StructField("sold_percent", T.DecimalType(5, 2)),
    T.StructField("pnl", T.DecimalType(12, 6)),
    T.StructField("message_id", T.LongType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# On disk the ledger is partitioned by the UTC date of `timestamp`.
LEDGER_TABLE_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("trade_date", T.DateType())])
LEDGER_TABLE_COLUMNS = LEDGER_COLUMNS + ["trade_date"]

# Typed alert fields as they reach the ledger (before the row id is added).
TYPED_ALERT_COLUMNS = [
    "message_id", "ingest_seq", "embed_index", "timestamp", "wallet_address", "wallet_alias",
    "contract_address", "action", "ticker", "amount_sol", "amount_usd", "market_cap",
    "sold_percent", "pnl",
]

# Inputs an ingest did not store, with the first reason that applies.
REJECT_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("embed_index", T.IntegerType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("missing_fields", T.ArrayType(T.StringType())),
])
REJECT_COLUMNS = [f.name for f in REJECT_SCHEMA.fields]
# On disk rejects carry the load that produced them.
REJECT_TABLE_SCHEMA = T.StructType(REJECT_SCHEMA.fields + [T.StructField("load_id", T.StringType())])

# Channel configuration: which channel the ingest jobs read and who the listener is.
WATCHED_CHANNELS_SCHEMA = T.StructType([
    T.StructField("channel_id", T.LongType()),
    T.StructField("guild_id", T.LongType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("is_tracked", T.BooleanType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("added_at", T.TimestampType()),
])

# Report column types: money and percentages, and unrounded sums.
MONEY = T.DecimalType(24, 2)
SUM_SOL = T.DecimalType(22, 6)
