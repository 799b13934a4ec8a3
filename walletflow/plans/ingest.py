"""History ingest: from exported messages to ledger rows and rejects.

One plan classifies every input of a load. Each non-empty embed of the
tracked channel either becomes the message's ledger row or gets the first
reject reason that applies:

``after_stop`` (live only) > ``noise`` > ``bad_number`` > ``missing_required``
> ``overflow`` > ``duplicate``.

A message with NULL or empty ``embeds`` is reported once as ``no_embeds``.
The plan shuffles its rows once, valid ones by ``message_id``: choosing a message's row and
looking up stored ids share that partitioning.

Loads are idempotent: the outcome of a load is materialized in a staging
folder before anything is appended, and a message already stored is never
appended again, so a rerun appends nothing.

Several loads may fill one ledger at the same time. Each classifies its inputs without
waiting for the others and only takes turns to commit: then it looks once more for
messages that another load has stored meanwhile.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletflow.operators.dedup import stored_message_ids
from walletflow.functions.market_cap import market_cap_match
from walletflow.operators.messages import filter_channel, filter_own_messages, is_bad_number, is_noise
from walletflow.operators.parse import alert_fields, amount_sol_text, pnl_text
from walletflow.operators.quality import DECIMAL_FIELDS, typed_columns, validity_flags
from walletflow.schemas import LEDGER_COLUMNS, REJECT_COLUMNS, REJECT_TABLE_SCHEMA, TYPED_ALERT_COLUMNS
from walletflow.session import path_exists, read_marker, write_marker
from walletflow.sources.ledger import ledger_near, materialize, read_ledger, with_trade_date, write_ledger_rows

MODES = ("backfill", "live")
# Called after a load's rows are stored, with the load's id and the rows.
RefreshFn = Callable[[SparkSession, str, DataFrame], None]


def _typed_embeds(embeds: DataFrame, policy: str) -> DataFrame:
    """Parse and type every embed in one projection, keeping the validation flags.

    Rows whose ``description`` is NULL pass through with NULL fields (they
    stand for messages without embeds).
    """
    desc = F.col("description")
    fields = alert_fields(desc, F.col("created_at"))
    parsed = embeds.select("message_id", "ingest_seq", "embed_index", "created_at", "description", "_after_stop",
                           market_cap_match(desc).alias("_mc"), *[c.alias(n) for n, c in fields.items()])
    flags = validity_flags(policy, F.col("_mc"))
    typed = typed_columns(policy, F.col("_mc"))
    return parsed.select(
        "message_id", "ingest_seq", "embed_index", "created_at", "timestamp", "wallet_address",
        "wallet_alias", "contract_address", "action",
        typed["ticker"].alias("ticker"),
        *[typed[n].alias(n) for n in DECIMAL_FIELDS],
        is_noise(desc).alias("_noise"),
        flags["bad_number"].alias("_bad_number"),
        flags["missing_fields"].alias("missing_fields"),
        flags["overflow"].alias("_overflow"),
        desc.isNull().alias("_no_embeds"), "_after_stop")


def _first_stop() -> Column:
    """Index of the first embed of a message that is noise or unparsable; NULL if none is."""
    def stops(embed: Column) -> Column:
        text = embed["description"]
        return F.coalesce(is_noise(text) | is_bad_number(amount_sol_text(text), pnl_text(text)), F.lit(False))
    return F.nullif(F.array_position(F.transform("embeds", stops), True), F.lit(0)) - 1


def classify_load(messages: DataFrame, ledger: DataFrame | None, channel_id: int, mode: str = "backfill",
                  self_id: int | None = None, policy: str = "scaled") -> DataFrame:
    """Outcome of loading ``messages`` into ``ledger``: one row per input.

    Rows with ``reject_reason`` NULL are the rows to append (with a fresh
    ``id``); the others are rejects. ``ledger`` may be None for an empty one.
    In ``live`` mode the listener's own messages are dropped and a noise or
    unparsable embed discards the later embeds of its delivery.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    msgs = filter_channel(messages, channel_id)
    if mode == "live" and self_id is not None:
        msgs = filter_own_messages(msgs, self_id)

    # One scan: posexplode_outer keeps a NULL row for a message without embeds.
    first_stop = _first_stop() if mode == "live" else F.lit(None).cast("int")
    exploded = msgs.select("message_id", "ingest_seq", "created_at", first_stop.alias("_first_stop"),
                           F.posexplode_outer("embeds").alias("embed_index", "embed"))
    description = F.col("embed.description")
    has_text = description.isNotNull() & (F.length(description) > 0)
    inputs = (exploded.filter(F.col("embed_index").isNull() | has_text)
              .select("message_id", "ingest_seq",
                      F.col("embed_index").cast("int").alias("embed_index"), "created_at",
                      description.alias("description"),
                      (F.col("embed_index") > F.col("_first_stop")).alias("_after_stop")))
    rows = _typed_embeds(inputs, policy)
    reason = (F.when(F.col("_no_embeds"), F.lit("no_embeds"))
              .when(F.col("_after_stop"), F.lit("after_stop"))
              .when(F.col("_noise"), F.lit("noise"))
              .when(F.col("_bad_number"), F.lit("bad_number"))
              .when(F.size("missing_fields") > 0, F.lit("missing_required"))
              .when(F.col("_overflow"), F.lit("overflow")))
    rows = rows.withColumn("_reason", reason)
    valid = F.col("_reason").isNull()
    # Only valid rows compete for their message. The others are spread evenly, since many may share an id.
    rows = rows.withColumn("_group", F.when(valid, F.col("message_id")).otherwise(
        F.xxhash64("message_id", "ingest_seq", "embed_index"))).repartition("_group")
    rank = F.row_number().over(Window.partitionBy("_group").orderBy(
        F.when(valid, 0).otherwise(1), "ingest_seq", "embed_index"))
    rows = rows.withColumn("_first", valid & (rank == 1))

    if ledger is not None:
        stored = stored_message_ids(ledger).select(F.col("message_id").alias("_group"), F.lit(True).alias("_stored"))
        rows = rows.join(stored, "_group", "left")
    else:
        rows = rows.withColumn("_stored", F.lit(None).cast("boolean"))
    is_new = F.col("_first") & F.col("_stored").isNull()
    final_reason = F.coalesce(F.col("_reason"), F.when(~is_new, F.lit("duplicate")))
    return rows.select(
        *TYPED_ALERT_COLUMNS, "created_at",
        F.when(is_new, F.expr("uuid()")).alias("id"),
        final_reason.alias("reject_reason"),
        F.when(final_reason == "missing_required", F.col("missing_fields"))
         .otherwise(F.array().cast("array<string>")).alias("missing_fields"))


def appended_rows(outcome: DataFrame) -> DataFrame:
    """The ledger rows of a classified load, with ``trade_date``."""
    return with_trade_date(outcome.filter(F.col("reject_reason").isNull()).select(*LEDGER_COLUMNS))


def rejected_rows(outcome: DataFrame) -> DataFrame:
    """The rejects of a classified load."""
    return outcome.filter(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


@dataclass
class LoadResult:
    """What one load did: the rows it appended and the inputs it rejected."""

    load_id: str
    appended: DataFrame
    rejects: DataFrame
    outcome: DataFrame


def write_rejects(rejects: DataFrame, rejects_path: str, load_id: str) -> None:
    """Write one load's rejects as its own partition of the rejects table (replaces a retry's)."""
    (rejects.withColumn("load_id", F.lit(load_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id").parquet(rejects_path))


def read_rejects(spark: SparkSession, rejects_path: str, load_id: str | None = None) -> DataFrame:
    """Read the rejects table, optionally one load's partition."""
    df = spark.read.schema(REJECT_TABLE_SCHEMA).parquet(rejects_path)
    if load_id is not None:
        df = df.filter(F.col("load_id") == load_id)
    return df.select(*REJECT_COLUMNS)


def commit_load(spark: SparkSession, outcome: DataFrame, ledger_path: str, rejects_path: str, staging_path: str,
                load_id: str, turn: AbstractContextManager, refresh: RefreshFn | None = None) -> LoadResult:
    """Store a classified load in a ledger that others write to as well.

    ``outcome`` is materialized, so its random ids are fixed. ``turn`` is held while rows are looked up and
    appended; loads of one ledger share it. A message that another load stored since ``outcome``
    was classified becomes a ``duplicate`` reject. Rows that an earlier, failed attempt of this
    commit has appended are recognised by their id and not appended again, so committing twice equals once.
    """
    rows = appended_rows(outcome)
    with turn:
        ledger = ledger_near(spark, ledger_path, rows)
        if ledger is None:
            fresh = stored = rows
            lost = rows.select("message_id").limit(0)
        else:
            found = materialize(rows.select("message_id", "id").join(
                ledger.select("message_id", F.col("id").alias("stored_id")), "message_id"), f"{staging_path}/found")
            lost = found.where("stored_id <> id").select("message_id")
            fresh = rows.join(found.select("message_id"), "message_id", "left_anti")
            stored = rows.join(lost, "message_id", "left_anti")
        write_ledger_rows(fresh, ledger_path)
        if refresh is not None:
            refresh(spark, load_id, stored)
    late = outcome.where("reject_reason IS NULL").join(lost, "message_id", "left_semi").withColumn(
        "reject_reason", F.lit("duplicate"))
    write_rejects(rejected_rows(outcome).unionByName(rejected_rows(late)), rejects_path, load_id)
    return LoadResult(load_id, stored, read_rejects(spark, rejects_path, load_id), outcome)


def ingest_backfill(spark: SparkSession, messages: DataFrame, ledger_path: str, rejects_path: str,
                    staging_path: str, channel_id: int, policy: str = "scaled", load_id: str | None = None,
                    turn: AbstractContextManager | None = None, refresh: RefreshFn | None = None) -> LoadResult:
    """Load exported history into the ledger, skipping messages already stored.

    Works on a first run (no ledger yet). The outcome is materialized in
    ``staging_path`` first; then the new rows are appended (partitioned by
    ``trade_date``) and the rejects written beside the ledger. A second run on
    the same input appends nothing. If others write to the ledger meanwhile, all of them need the
    same ``turn`` (a lock).
    """
    load_id = load_id or f"backfill-{uuid.uuid4().hex[:12]}"
    ledger = read_ledger(spark, ledger_path) if path_exists(spark, ledger_path) else None
    outcome = materialize(classify_load(messages, ledger, channel_id, "backfill", policy=policy),
                          f"{staging_path}/outcome")
    if turn is not None:
        return commit_load(spark, outcome, ledger_path, rejects_path, staging_path, load_id, turn, refresh)
    appended = appended_rows(outcome)
    write_ledger_rows(appended, ledger_path)
    if refresh is not None:
        refresh(spark, load_id, appended)
    write_rejects(rejected_rows(outcome), rejects_path, load_id)
    return LoadResult(load_id, appended, read_rejects(spark, rejects_path, load_id), outcome)


def ingest_backfill_resumable(spark: SparkSession, messages: DataFrame, ledger_path: str, rejects_path: str,
                              staging_path: str, cursor_path: str, channel_id: int, min_id: int | None = None,
                              policy: str = "scaled") -> LoadResult:
    """One slice of a history load that newest-first paging can resume.

    The cursor file records that every message with ``message_id >= cursor``
    is loaded. A run reads the cursor (when present) as ``before_id``, loads
    the messages in ``[min_id, before_id)`` and then moves the cursor down to
    ``min_id`` (0 once the whole history is in). Slices never overlap, and a
    message stored by an earlier slice is skipped anyway by the ledger check.
    """
    text = read_marker(spark, cursor_path)
    before_id = int(text) if text else None
    sliced = messages
    if before_id is not None:
        sliced = sliced.filter(F.col("message_id") < F.lit(before_id))
    if min_id is not None:
        sliced = sliced.filter(F.col("message_id") >= F.lit(min_id))
    result = ingest_backfill(spark, sliced, ledger_path, rejects_path, staging_path, channel_id, policy)
    write_marker(spark, cursor_path, str(min_id if min_id is not None else 0))
    return result


def first_valid_per_message(messages: DataFrame, channel_id: int, policy: str = "scaled") -> DataFrame:
    """The first valid embed of each message of a channel, typed (no ledger check)."""
    outcome = classify_load(messages, None, channel_id, "backfill", policy=policy)
    return outcome.filter(F.col("reject_reason").isNull()).select(*TYPED_ALERT_COLUMNS)
