"""Live jobs over a data folder: the stream of deliveries into a ledger, and what it keeps current.

Every ``run_*`` function takes (spark, data folder), works in a fresh folder
under the session's shared ``spark.checkpoint.dir``, seeds a ledger from the
folder's ledger export and drains ``live_messages`` with an ``availableNow``
trigger.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.plans.catalog import channel_of, messages_of, open_folder
from walletflow.plans.ingest import ingest_backfill, read_rejects
from walletflow.plans.reports import REPORT_AS_OF
from walletflow.schemas import LEDGER_TABLE_COLUMNS, MESSAGE_SCHEMA
from walletflow.session import new_workspace
from walletflow.sources.ledger import read_ledger, seed_ledger
from walletflow.sources.messages import stream_messages
from walletflow.streaming.live import run_until_drained, start_live_ingest
from walletflow.streaming.live_reports import LiveReportState
from walletflow.streaming.report_series import ReportSeries
from walletflow.streaming.wave_board import WaveBoard

AVAILABLE_NOW = {"availableNow": True}


@dataclass
class LiveRun:
    """Folders of one live ingest run."""

    workspace: str
    ledger_path: str
    rejects_path: str
    checkpoint_path: str
    staging_root: str


def prepare_live_run(spark: SparkSession, root: str, name: str, seed: bool = True) -> LiveRun:
    """A fresh workspace with a ledger seeded from the folder's ledger export."""
    ws = new_workspace(spark, name)
    ledger_path = f"{ws}/ledger"
    if seed:
        seed_ledger(spark, open_folder(spark, root).wallet_transactions, ledger_path)
    return LiveRun(ws, ledger_path, f"{ws}/rejects", f"{ws}/checkpoint", f"{ws}/staging")


def drain_live(spark: SparkSession, run: LiveRun, source_path: str, channel_id: int, self_id: int,
               refresh=None, turn: threading.Lock | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every delivery file under ``source_path`` that the checkpoint has not seen."""
    query = start_live_ingest(spark, source_path, run.ledger_path, run.rejects_path, run.checkpoint_path,
                              run.staging_root, channel_id, self_id, trigger=AVAILABLE_NOW, refresh=refresh,
                              turn=turn, max_files_per_trigger=max_files_per_trigger)
    run_until_drained(query)


def appended_since_seed(spark: SparkSession, run: LiveRun, seed_ids: DataFrame) -> DataFrame:
    """Ledger rows whose id was not in the seeded ledger: everything the run appended."""
    return (read_ledger(spark, run.ledger_path).join(seed_ids, "id", "left_anti")
            .select(*LEDGER_TABLE_COLUMNS))


def _live(spark: SparkSession, root: str, name: str, refresh=None) -> tuple[LiveRun, DataFrame]:
    channel_id, self_id = channel_of(spark, root)
    run = prepare_live_run(spark, root, name)
    seed_ids = snapshot_ids(spark, run, "seed")
    drain_live(spark, run, open_folder(spark, root).live_messages, channel_id, self_id, refresh=refresh)
    return run, seed_ids


def snapshot_ids(spark: SparkSession, run: LiveRun, label: str) -> DataFrame:
    """Row ids of the ledger as it is now, written aside so later appends do not change them."""
    path = f"{run.workspace}/ids_{label}"
    read_ledger(spark, run.ledger_path).select("id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_stream_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery once, read as a stream into an exactly-once Parquet sink."""
    ws = new_workspace(spark, "stream-messages")
    stream = stream_messages(spark, open_folder(spark, root).live_messages)
    query = (stream.writeStream.format("parquet").option("path", f"{ws}/deliveries")
             .option("checkpointLocation", f"{ws}/checkpoint").trigger(**AVAILABLE_NOW).start())
    run_until_drained(query)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{ws}/deliveries")


def run_ingest_live(spark: SparkSession, root: str) -> DataFrame:
    run, seed_ids = _live(spark, root, "ingest-live")
    return appended_since_seed(spark, run, seed_ids)


def run_live_rejects(spark: SparkSession, root: str) -> DataFrame:
    run, _ = _live(spark, root, "live-rejects")
    return read_rejects(spark, run.rejects_path)


def run_dedup_across_batches(spark: SparkSession, root: str) -> DataFrame:
    """Which delivery and embed of each message the live ingest stored."""
    run, seed_ids = _live(spark, root, "dedup")
    appended = appended_since_seed(spark, run, seed_ids).select("id")
    staged = spark.read.parquet(f"{run.staging_root}/batch=*/outcome").filter(F.col("reject_reason").isNull())
    return staged.join(appended, "id", "left_semi").select("message_id", "ingest_seq", "embed_index")


def _live_report(spark: SparkSession, root: str, name: str, as_of: str) -> DataFrame:
    """Drain the live stream while keeping per-wallet report totals current, then project a report."""
    channel_id, self_id = channel_of(spark, root)
    run = prepare_live_run(spark, root, f"live-{name}")
    state = LiveReportState(f"{run.workspace}/report_state", as_of)
    state.initialize(spark, read_ledger(spark, run.ledger_path))
    drain_live(spark, run, open_folder(spark, root).live_messages, channel_id, self_id, refresh=state.update)
    return getattr(state, name)(spark)


def run_live_wallet_summary(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return _live_report(spark, root, "wallet_summary", as_of)


def run_live_wallet_pnl(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return _live_report(spark, root, "wallet_pnl", as_of)


def run_live_wallet_roi(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return _live_report(spark, root, "wallet_roi", as_of)


def run_live_report_series(spark: SparkSession, root: str, first: date = date(2024, 12, 2),
                           last: date = date(2024, 12, 31)) -> DataFrame:
    """Trailing reports for each midnight, published and corrected while the folder's deliveries are stored."""
    channel_id, self_id = channel_of(spark, root)
    run = prepare_live_run(spark, root, "report-series")
    series = ReportSeries(f"{run.workspace}/series", first, last)
    series.update(spark, "start", read_ledger(spark, run.ledger_path))
    drain_live(spark, run, open_folder(spark, root).live_messages, channel_id, self_id, refresh=series.update)
    series.finish(spark)
    return series.reports(spark)


def run_buying_waves(spark: SparkSession, root: str) -> DataFrame:
    """Waves of wallets buying the same token, published while the folder's deliveries fill a new ledger."""
    channel_id, self_id = channel_of(spark, root)
    run = prepare_live_run(spark, root, "buying-waves", seed=False)
    board = WaveBoard(f"{run.workspace}/waves")
    drain_live(spark, run, open_folder(spark, root).live_messages, channel_id, self_id, refresh=board.update)
    return board.waves(spark)


def run_merge_backfill_and_live(spark: SparkSession, root: str) -> DataFrame:
    """History load, then live ingest against the ledger the load left, into one ledger."""
    channel_id, self_id = channel_of(spark, root)
    run = prepare_live_run(spark, root, "merge")
    before = snapshot_ids(spark, run, "seed")
    backfill = ingest_backfill(spark, messages_of(spark, root), run.ledger_path, run.rejects_path,
                               f"{run.workspace}/backfill-staging", channel_id)
    after_backfill = snapshot_ids(spark, run, "after_backfill")
    drain_live(spark, run, open_folder(spark, root).live_messages, channel_id, self_id)
    live_rows = appended_since_seed(spark, run, after_backfill)
    backfill_rows = backfill.appended.join(before, "id", "left_anti")
    return (backfill_rows.select(*LEDGER_TABLE_COLUMNS).withColumn("source", F.lit("backfill"))
            .unionByName(live_rows.withColumn("source", F.lit("live"))))


def _at_the_same_time(history: Callable[[], None], live: Callable[[], None]) -> None:
    """Run a history load in a thread of its own while the live ingest runs in this one."""
    errors: list[BaseException] = []

    def load() -> None:
        try:
            history()
        except BaseException as error:
            errors.append(error)

    worker = threading.Thread(target=load, name="history-load")
    worker.start()
    try:
        live()
    finally:
        worker.join()
    if errors:
        raise errors[0]


def bootstrap_ledger(spark: SparkSession, messages: DataFrame, source_path: str, run: LiveRun, channel_id: int,
                     self_id: int, as_of: str = REPORT_AS_OF, max_files_per_trigger: int | None = None) -> LiveReportState:
    """Fill a new ledger from the history and from live deliveries at the same time.

    The history load may take hours. Meanwhile every micro-batch of deliveries is stored as it
    arrives; both only take turns to commit, and a message that both know is stored by whichever comes first. The
    wallet reports of the returned state follow every commit of either. Rejects of both are written
    to the run's rejects table. Running it again on the same folders adds nothing.
    """
    turn = threading.Lock()
    reports = LiveReportState(f"{run.workspace}/report_state", as_of)
    reports.initialize(spark, read_ledger(spark, run.ledger_path))
    _at_the_same_time(
        lambda: ingest_backfill(spark, messages, run.ledger_path, run.rejects_path, f"{run.workspace}/backfill-staging",
                                channel_id, turn=turn, refresh=reports.update),
        lambda: drain_live(spark, run, source_path, channel_id, self_id, refresh=reports.update, turn=turn,
                           max_files_per_trigger=max_files_per_trigger))
    return reports


def run_bootstrap_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of a new installation, filled from the folder's history and deliveries."""
    channel_id, self_id = channel_of(spark, root)
    run = prepare_live_run(spark, root, "bootstrap", seed=False)
    bootstrap_ledger(spark, messages_of(spark, root), open_folder(spark, root).live_messages, run, channel_id, self_id)
    return read_ledger(spark, run.ledger_path).select(*LEDGER_TABLE_COLUMNS)


def run_concurrent_ingest(spark: SparkSession, root: str) -> DataFrame:
    """History load and live ingest running at the same time into one existing ledger.

    Returns every appended row with the job that stored it.
    """
    channel_id, self_id = channel_of(spark, root)
    run = prepare_live_run(spark, root, "concurrent")
    before, turn = snapshot_ids(spark, run, "seed"), threading.Lock()
    staging = f"{run.workspace}/backfill-staging"
    _at_the_same_time(
        lambda: ingest_backfill(spark, messages_of(spark, root), run.ledger_path, run.rejects_path, staging, channel_id,
                                turn=turn),
        lambda: drain_live(spark, run, open_folder(spark, root).live_messages, channel_id, self_id, turn=turn))
    # Every appended row keeps the id that its load gave it.
    loaded = spark.read.parquet(f"{staging}/outcome").where("reject_reason IS NULL").select("id", F.lit(True).alias("_loaded"))
    return appended_since_seed(spark, run, before).join(loaded, "id", "left").withColumn(
        "source", F.when(F.col("_loaded"), "backfill").otherwise("live")).select(*LEDGER_TABLE_COLUMNS, "source")
