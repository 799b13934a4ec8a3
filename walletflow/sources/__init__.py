"""Readers and writers: message archive and stream, ledger, channel config."""

from walletflow.sources.ledger import (append_transactions, read_ledger, scan_transactions, seed_ledger,
                                       write_ledger_rows)
from walletflow.sources.messages import (read_watched_channels, scan_message_archive, stream_messages,
                                         tracked_channel)

__all__ = ["append_transactions", "read_ledger", "scan_transactions", "seed_ledger", "write_ledger_rows",
           "read_watched_channels", "scan_message_archive", "stream_messages", "tracked_channel"]
