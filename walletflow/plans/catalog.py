"""A data folder: the standard tables of one deployment, by name.

A folder holds ``messages.parquet`` (exported channel history),
``live_messages.parquet`` (deliveries to the listener), ``wallet_transactions.parquet``
(a ledger export) and ``watched_channels.parquet`` (channel configuration).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from walletflow.session import apply_defaults
from walletflow.sources.ledger import scan_transactions
from walletflow.sources.messages import scan_message_archive, tracked_channel


@dataclass(frozen=True)
class DataFolder:
    """Paths of the standard tables under one root folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @property
    def messages(self) -> str:
        return self.table("messages")

    @property
    def live_messages(self) -> str:
        return self.table("live_messages")

    @property
    def wallet_transactions(self) -> str:
        return self.table("wallet_transactions")

    @property
    def watched_channels(self) -> str:
        return self.table("watched_channels")


def open_folder(spark: SparkSession, root: str) -> DataFolder:
    """Pin the session settings walletflow needs and name the folder's tables."""
    apply_defaults(spark)
    return DataFolder(root)


def ledger_of(spark: SparkSession, root: str) -> DataFrame:
    """The ledger export of a data folder."""
    return scan_transactions(spark, open_folder(spark, root).wallet_transactions)


def messages_of(spark: SparkSession, root: str) -> DataFrame:
    """The exported message history of a data folder."""
    return scan_message_archive(spark, open_folder(spark, root).messages)


def channel_of(spark: SparkSession, root: str) -> tuple[int, int]:
    """(tracked channel id, listener account id) from the folder's channel configuration."""
    return tracked_channel(spark, open_folder(spark, root).watched_channels)
