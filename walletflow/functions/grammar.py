"""The alert grammar: the text patterns a trade alert is read with.

All patterns are Java regular expressions (Spark's dialect). Where a field
may hold any Unicode decimal digit, `(?U)` makes `\\d` match them all; the
alias pattern uses `(?d)` so that `.` stops only at a line feed. Address and
ticker patterns stay ASCII-only.
"""

from __future__ import annotations

# Phrases that mark an embed as noise (transfers, account closing, USDC buys);
# matched anywhere in the upper-cased text.
NOISE_PHRASES = ("TRANSFER", "CLOSE TOKEN ACCOUNT", "BUY USDC")

# Action keywords, matched case-sensitively anywhere in the text; BUY wins.
BUY_KEYWORD = "BUY"
SELL_KEYWORD = "SELL"

# Field patterns; group 1 is the value, the first match wins.
WALLET_PATTERN = r"`([A-Za-z0-9]{25,})`"
ALIAS_PATTERN = r"(?d)\*\*(.*?)\*\*"
CONTRACT_PATTERN = r"`([A-Za-z0-9]{25,})`\n\n\[TX\]"
TICKER_PATTERN = "\U0001F517" + r" \*\*#([A-Za-z0-9]+)\*\*"
AMOUNT_SOL_PATTERN = r"(?U)\*\*([\d,]+\.?\d*)\*\* \*\*\[SOL\]"
AMOUNT_USD_PATTERN = r"(?U)\(\$([\d,]+\.\d+)\)"
MARKET_CAP_PATTERN = r"(?U)\*\*MC\*\*: \$(\d+\.\d+[KM]?)"
SOLD_PERCENT_PATTERN = "(?U)➖" + r"Sold: (\d+)%"
PNL_PATTERN = "(?U)\U0001F4C8" + r"PnL: \*\*([\d.+-]+)\*\* SOL"

# Market cap with any magnitude suffix (K, M or B), for the suffix policies
# of `normalize_market_cap`. It matches wherever MARKET_CAP_PATTERN does (both
# need `**MC**: $` and a decimal number; the suffix is optional), so the
# parsed text is this match with a B suffix dropped, and one search yields both.
MARKET_CAP_SUFFIX_PATTERN = r"(?U)\*\*MC\*\*: \$(\d+\.\d+[KMB]?)"

# A decimal number: optional sign, digits with at most one point, at least
# one digit; any Unicode decimal digit counts.
NUMBER_SYNTAX = r"(?U)^[+-]?(\d+\.?\d*|\.\d+)$"

# Required ledger fields, in the order they are reported when missing.
REQUIRED_FIELDS = ("message_id", "wallet_address", "wallet_alias", "contract_address", "ticker",
                   "action", "amount_sol", "timestamp")

# Maximum stored ticker length.
TICKER_MAX_LENGTH = 20

# Market-cap suffix multipliers of the scaled policy.
SUFFIX_MULTIPLIERS = {"K": 1_000, "M": 1_000_000, "B": 1_000_000_000}
