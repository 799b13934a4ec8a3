"""Live ingest: delivered messages to the ledger with Structured Streaming.

The stream reads delivery files with the message schema (no watermark:
deliveries of any lateness count). Each micro-batch runs the batch ingest
plan in live mode inside ``foreachBatch``:

1. classify the batch against the ledger - the ledger's stored message ids
   are the only state, shared with history loads and kept forever;
2. materialize the outcome under ``staging_root/batch=N`` (a retried batch
   reuses it, so its rejects do not turn into duplicates);
3. wait for its turn and commit: append the rows that nobody has stored
   meanwhile, refresh reports from them, and write the batch's rejects;
4. record the batch as committed.

Of the ledger, only narrow ranges around the batch's message ids are read.

Results do not depend on batch boundaries because deliveries arrive in
``ingest_seq`` order and the first valid embed of the first delivery that
has one wins, in a batch or against the ledger.
"""

from __future__ import annotations

import threading
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from walletflow.plans.ingest import RefreshFn, classify_load, commit_load
from walletflow.session import path_exists, write_marker
from walletflow.sources.ledger import ledger_near, materialize
from walletflow.sources.messages import stream_messages


class LiveIngestSink:
    """The ``foreachBatch`` function of the live ingest."""

    def __init__(self, ledger_path: str, rejects_path: str, staging_root: str, channel_id: int,
                 self_id: int | None, policy: str = "scaled", turn: AbstractContextManager | None = None,
                 refresh: RefreshFn | None = None, load_prefix: str = "live"):
        self.ledger_path = ledger_path
        self.rejects_path = rejects_path
        self.staging_root = staging_root
        self.channel_id = channel_id
        self.self_id = self_id
        self.policy = policy
        self.turn = turn or threading.Lock()
        self.refresh = refresh
        self.load_prefix = load_prefix

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.staging_root}/batch={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        committed = f"{self.batch_dir(batch_id)}/_COMMITTED"
        if path_exists(spark, committed):
            return
        outcome_path = f"{self.batch_dir(batch_id)}/outcome"
        if path_exists(spark, f"{outcome_path}/_SUCCESS"):
            outcome = spark.read.parquet(outcome_path)
        else:
            ledger = ledger_near(spark, self.ledger_path, batch)
            outcome = materialize(
                classify_load(batch, ledger, self.channel_id, "live", self.self_id, self.policy), outcome_path)
        commit_load(spark, outcome, self.ledger_path, self.rejects_path, self.batch_dir(batch_id),
                    f"{self.load_prefix}-{batch_id}", self.turn, self.refresh)
        write_marker(spark, committed, str(batch_id))


def start_live_ingest(spark: SparkSession, source_path: str, ledger_path: str, rejects_path: str,
                      checkpoint_path: str, staging_root: str, channel_id: int, self_id: int | None,
                      policy: str = "scaled", trigger: dict | None = None,
                      max_files_per_trigger: int | None = None, refresh: RefreshFn | None = None,
                      turn: AbstractContextManager | None = None, source_format: str = "parquet",
                      query_name: str | None = None) -> StreamingQuery:
    """Start the live ingest stream; returns the running query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default
    ``{"processingTime": "10 seconds"}``; use ``{"availableNow": True}`` to
    drain what has landed and stop). Progress lives in ``checkpoint_path``,
    so a restart reads only files not processed yet.
    """
    stream = stream_messages(spark, source_path, format=source_format,
                             max_files_per_trigger=max_files_per_trigger)
    sink = LiveIngestSink(ledger_path, rejects_path, staging_root, channel_id, self_id, policy, turn, refresh)
    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint_path)
              .trigger(**(trigger or {"processingTime": "10 seconds"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
