"""walletflow: trade-alert ingest and wallet performance reports on Spark.

Chat alerts posted by a wallet-tracking bot are parsed into a validated,
deduplicated ledger of buys and sells (batch backfill or Structured
Streaming), and per-wallet reports are computed over that ledger with
built-in DataFrame operations only.

Subpackages:

* ``sources``   - readers and writers for the message archive, the live
  message stream and the ledger table.
* ``functions`` - column expressions: the alert grammar, number syntax and
  exact decimal rounding.
* ``operators`` - DataFrame -> DataFrame building blocks (filters, parsing,
  validation, deduplication, aggregations, hold times).
* ``plans``     - end-to-end jobs: backfill, rebuild, reports, audits.
* ``streaming`` - the live ingest and the reports it keeps current.
"""

__version__ = "0.1.0"
