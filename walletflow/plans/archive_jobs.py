"""Jobs over a data folder's message archive: each step of the ingest, runnable alone.

Every ``run_*`` function takes (spark, data folder). Jobs that write (the
ledger, rejects, cursors) work in a fresh folder under the session's shared
``spark.checkpoint.dir`` and seed their ledger from the folder's ledger
export, so the data folder itself is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.functions.times import utc_date
from walletflow.operators import messages as M
from walletflow.operators.copies import copy_trade_results
from walletflow.operators.dedup import first_per_message, new_transactions
from walletflow.operators.entries import peak_after_entry
from walletflow.operators.parse import parse_alerts
from walletflow.operators.quality import (assign_row_id, conform_types, enforce_constraints, normalize_market_cap,
                                          require_fields)
from walletflow.plans.catalog import channel_of, ledger_of, messages_of, open_folder
from walletflow.plans.ingest import (LoadResult, appended_rows, classify_load, first_valid_per_message,
                                     ingest_backfill, ingest_backfill_resumable, rejected_rows)
from walletflow.plans.reports import wallet_summary
from walletflow.schemas import LEDGER_TABLE_COLUMNS, TYPED_ALERT_COLUMNS
from walletflow.session import new_workspace
from walletflow.sources.ledger import append_transactions, materialize, read_ledger, seed_ledger
from walletflow.sources.messages import scan_message_archive

# Cursor at which the example interrupted history load stops its first run.
RESUME_SPLIT_ID = 1300000000000000000


def _non_noise_parsed(spark: SparkSession, root: str) -> DataFrame:
    embeds = M.filter_noise(M.explode_embeds(messages_of(spark, root)))
    return parse_alerts(embeds, keep=["description"])


def run_scan_message_archive(spark: SparkSession, root: str, before_id: int | None = None) -> DataFrame:
    return scan_message_archive(spark, open_folder(spark, root).messages, before_id=before_id)


def run_filter_channel(spark: SparkSession, root: str) -> DataFrame:
    channel_id, _ = channel_of(spark, root)
    return M.filter_channel(messages_of(spark, root), channel_id)


def run_filter_own_messages(spark: SparkSession, root: str) -> DataFrame:
    _, self_id = channel_of(spark, root)
    return M.filter_own_messages(messages_of(spark, root), self_id)


def run_explode_embeds(spark: SparkSession, root: str) -> DataFrame:
    return M.explode_embeds(messages_of(spark, root))


def run_filter_noise(spark: SparkSession, root: str) -> DataFrame:
    return M.filter_noise(M.explode_embeds(messages_of(spark, root)))


def run_stop_at_first_skip(spark: SparkSession, root: str) -> DataFrame:
    return M.stop_at_first_skip(M.explode_embeds(messages_of(spark, root)))


def run_parse_alerts(spark: SparkSession, root: str) -> DataFrame:
    return parse_alerts(M.explode_embeds(messages_of(spark, root)))


def run_require_fields(spark: SparkSession, root: str) -> DataFrame:
    return require_fields(_non_noise_parsed(spark, root))


def run_normalize_market_cap(spark: SparkSession, root: str) -> DataFrame:
    return normalize_market_cap(M.filter_noise(M.explode_embeds(messages_of(spark, root))))


def run_conform_types(spark: SparkSession, root: str) -> DataFrame:
    return conform_types(_non_noise_parsed(spark, root))


def run_enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    return enforce_constraints(_non_noise_parsed(spark, root))


def run_assign_row_id(spark: SparkSession, root: str) -> DataFrame:
    return assign_row_id(enforce_constraints(_non_noise_parsed(spark, root))).select(
        "message_id", "ingest_seq", "embed_index", "id")


def run_first_per_message(spark: SparkSession, root: str) -> DataFrame:
    channel_id, _ = channel_of(spark, root)
    return first_valid_per_message(messages_of(spark, root), channel_id)


def run_first_per_message_by_window(spark: SparkSession, root: str) -> DataFrame:
    """The same rows as `run_first_per_message`, composed from the standalone operators."""
    channel_id, _ = channel_of(spark, root)
    embeds = M.filter_noise(M.explode_embeds(M.filter_channel(messages_of(spark, root), channel_id)))
    return first_per_message(enforce_constraints(parse_alerts(embeds, keep=["description"])))


def run_new_transactions(spark: SparkSession, root: str) -> DataFrame:
    return new_transactions(run_first_per_message(spark, root), ledger_of(spark, root))


def _seeded(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    ws = new_workspace(spark, name)
    seed_ledger(spark, open_folder(spark, root).wallet_transactions, f"{ws}/ledger")
    return ws, f"{ws}/ledger"


def run_append_transactions(spark: SparkSession, root: str) -> DataFrame:
    ws, ledger_path = _seeded(spark, root, "append")
    rows = new_transactions(run_first_per_message(spark, root), read_ledger(spark, ledger_path))
    append_transactions(spark, rows.select(*TYPED_ALERT_COLUMNS), ledger_path, f"{ws}/staging")
    return read_ledger(spark, ledger_path).select(*LEDGER_TABLE_COLUMNS)


def backfill_folder(spark: SparkSession, root: str, seed: bool = True, name: str = "backfill") -> LoadResult:
    """Load the folder's exported history into a ledger (seeded from its export, or empty)."""
    channel_id, _ = channel_of(spark, root)
    if seed:
        ws, ledger_path = _seeded(spark, root, name)
    else:
        ws = new_workspace(spark, name)
        ledger_path = f"{ws}/ledger"
    return ingest_backfill(spark, messages_of(spark, root), ledger_path, f"{ws}/rejects", f"{ws}/staging",
                           channel_id)


def run_ingest_backfill(spark: SparkSession, root: str) -> DataFrame:
    return backfill_folder(spark, root).appended.select(*LEDGER_TABLE_COLUMNS)


def run_ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return backfill_folder(spark, root).rejects


def run_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counted while classifying: nothing is loaded."""
    channel_id, _ = channel_of(spark, root)
    outcome = classify_load(messages_of(spark, root), ledger_of(spark, root), channel_id, "backfill")
    return reject_counts(outcome.where("reject_reason IS NOT NULL"))


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Number of rejected inputs per reason."""
    return rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))


def run_rebuild_ledger(spark: SparkSession, root: str) -> DataFrame:
    result = backfill_folder(spark, root, seed=False, name="rebuild")
    return result.appended.select(*LEDGER_TABLE_COLUMNS)


def run_summary_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Raw exported messages to the wallet scorecard: rebuild a ledger, then report on it."""
    channel_id, _ = channel_of(spark, root)
    ws = new_workspace(spark, "summary-from-archive")
    ingest_backfill(spark, messages_of(spark, root), f"{ws}/ledger", f"{ws}/rejects", f"{ws}/staging", channel_id)
    return wallet_summary(read_ledger(spark, f"{ws}/ledger"))


def run_resume_backfill(spark: SparkSession, root: str, split_id: int = RESUME_SPLIT_ID) -> DataFrame:
    """An interrupted history load and its resumption, returning all rows both runs appended."""
    channel_id, _ = channel_of(spark, root)
    ws, ledger_path = _seeded(spark, root, "resume")
    messages = messages_of(spark, root)
    cursor = f"{ws}/cursor"
    first = ingest_backfill_resumable(spark, messages, ledger_path, f"{ws}/rejects", f"{ws}/staging-1",
                                      cursor, channel_id, min_id=split_id)
    second = ingest_backfill_resumable(spark, messages, ledger_path, f"{ws}/rejects", f"{ws}/staging-2",
                                       cursor, channel_id)
    return first.appended.unionByName(second.appended).select(*LEDGER_TABLE_COLUMNS)


def daily_ingest_quality(messages: DataFrame, outcome: DataFrame, channel_id: int) -> DataFrame:
    """Per UTC day of the history: messages seen, rows stored, inputs rejected and why."""
    seen = (M.filter_channel(messages, channel_id)
            .groupBy(utc_date(F.col("created_at")).alias("day"))
            .agg(F.count_distinct("message_id").alias("messages")))
    per_day = (outcome.groupBy(utc_date(F.col("created_at")).alias("day"))
               .agg(F.count(F.when(F.col("reject_reason").isNull(), F.lit(1))).alias("stored"),
                    F.count(F.col("reject_reason")).alias("rejected"),
                    F.sort_array(F.collect_set("reject_reason")).alias("reasons")))
    return (seen.join(per_day, "day", "left")
            .select("day", "messages", F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
                    F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
                    F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons")))


def _priced_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Who traded which token when and at what market cap, from the valid alerts of the whole history.

    Parsed once and stored, since the jobs below read it more than once.
    """
    channel_id, _ = channel_of(spark, root)
    alerts = first_valid_per_message(messages_of(spark, root), channel_id)
    return materialize(alerts.select("wallet_address", "contract_address", "action", "timestamp", "message_id", "market_cap"),
                       new_workspace(spark, "alerts"))


def run_peak_after_entry(spark: SparkSession, root: str) -> DataFrame:
    """How far tokens rose after each wallet's entry."""
    return peak_after_entry(_priced_alerts(spark, root))


def run_copy_trade_results(spark: SparkSession, root: str) -> DataFrame:
    """What copying each wallet's trades a minute after the alert would have made."""
    return copy_trade_results(_priced_alerts(spark, root))


def run_daily_ingest_quality(spark: SparkSession, root: str) -> DataFrame:
    channel_id, _ = channel_of(spark, root)
    messages = messages_of(spark, root)
    outcome = classify_load(messages, ledger_of(spark, root), channel_id, "backfill")
    return daily_ingest_quality(messages, outcome, channel_id)


DRIFT_FIELDS = ("wallet_address", "wallet_alias", "contract_address", "ticker", "action", "amount_sol",
                "amount_usd", "sold_percent", "pnl")


def ledger_drift(ledger: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows whose values differ from a fresh parse of the same message.

    ``fresh`` holds one typed row per message (`first_valid_per_message`).
    ``differing`` lists the fields that differ, NULL equal to NULL; market cap
    is left out because stored values may follow another suffix policy.
    """
    stored = ledger.filter(F.col("message_id").isNotNull()).select(
        "message_id", *[F.col(c).alias(f"s_{c}") for c in DRIFT_FIELDS])
    parsed = fresh.select("message_id", *[F.col(c).alias(f"p_{c}") for c in DRIFT_FIELDS])
    joined = stored.join(parsed, "message_id", "inner")
    differing = F.concat(*[
        F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"p_{c}")), F.array(F.lit(c))).otherwise(F.array().cast("array<string>"))
        for c in DRIFT_FIELDS])
    return (joined.select("message_id", differing.alias("differing"))
            .filter(F.size("differing") > 0))


def run_ledger_drift(spark: SparkSession, root: str) -> DataFrame:
    channel_id, _ = channel_of(spark, root)
    return ledger_drift(ledger_of(spark, root), first_valid_per_message(messages_of(spark, root), channel_id))


__all__ = ["appended_rows", "rejected_rows", "reject_counts", "daily_ingest_quality", "ledger_drift"]
