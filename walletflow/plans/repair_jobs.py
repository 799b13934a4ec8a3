"""Jobs that mend a stored ledger and list what it still lacks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from walletflow.operators import repair as P
from walletflow.plans.catalog import channel_of, ledger_of, messages_of
from walletflow.plans.ingest import first_valid_per_message
from walletflow.schemas import LEDGER_COLUMNS
from walletflow.session import new_workspace
from walletflow.sources.ledger import materialize, read_ledger, write_ledger_rows


@dataclass
class Repair:
    """A mended ledger, the copies left out of it, and the archive's alerts that both were compared with."""

    ledger: DataFrame
    dropped: DataFrame
    alerts: DataFrame


def repair_ledger(spark: SparkSession, ledger: DataFrame, alerts: DataFrame, path: str) -> Repair:
    """Write ``ledger`` mended to a new table below ``path``, and the dropped copies beside it.

    Missing message ids are filled in, trades stored twice lose their copies, and market caps are those of the archive.
    Rows that have a message id are never dropped, and all their other values stay. Mending the
    result again changes nothing.
    """
    alerts = materialize(alerts, f"{path}/alerts")
    settled = materialize(P.settle_unnumbered(ledger, alerts), f"{path}/settled")
    kept = ledger.where("message_id IS NOT NULL").unionByName(settled.where("NOT is_copy").drop("is_copy"))
    write_ledger_rows(P.with_archived_market_cap(kept, alerts), f"{path}/ledger")
    dropped = materialize(settled.where("is_copy").drop("is_copy"), f"{path}/dropped")
    return Repair(read_ledger(spark, f"{path}/ledger").select(*LEDGER_COLUMNS), dropped, alerts)


def repair_folder(spark: SparkSession, root: str) -> Repair:
    """Mend the folder's ledger export from its message archive; the export itself stays as it is."""
    channel_id, _ = channel_of(spark, root)
    return repair_ledger(spark, ledger_of(spark, root), first_valid_per_message(messages_of(spark, root), channel_id),
                         new_workspace(spark, "repair"))


def run_repair_ledger(spark: SparkSession, root: str) -> DataFrame:
    return repair_folder(spark, root).ledger


def run_missed_periods(spark: SparkSession, root: str) -> DataFrame:
    """When the listener was down: runs of archived alerts missing from the mended ledger."""
    mended = repair_folder(spark, root)
    return P.missed_periods(mended.alerts, mended.ledger)
