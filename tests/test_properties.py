"""Properties: rendering alert fields and parsing them back is the identity; every input is accounted for."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import CHANNEL, SELF, message, messages_df
from walletflow.operators.messages import explode_embeds, filter_channel
from walletflow.plans.catalog import channel_of, ledger_of, messages_of
from walletflow.plans.ingest import classify_load

ALNUM = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
# Alias characters: letters, digits, spaces and a few non-ASCII ones; no markup or keywords.
ALIAS_CHARS = "abcdefghijklmnopqrstuvwxyz0123456789 _.-éßø🐋"


addresses = st.text(ALNUM, min_size=25, max_size=44)
alerts = st.fixed_dictionaries({
    "action": st.sampled_from(["BUY", "SELL"]),
    "alias": st.text(ALIAS_CHARS, min_size=1, max_size=20).filter(lambda a: a.strip() == a and a.strip()),
    "wallet": addresses,
    "contract": addresses,
    "ticker": st.text("ACDEFGHIJKLMNOPQRTVWXZ0123456789", min_size=1, max_size=10),
    "sol": st.integers(1, 999_999_999_999).map(lambda v: Decimal(v).scaleb(-6)),
    "usd": st.integers(0, 10**12).map(lambda v: Decimal(v).scaleb(-2)),
    "mc": st.tuples(st.integers(0, 10**8), st.sampled_from(["", "K", "M", "B"])),
    "sold": st.integers(0, 100),
    "pnl": st.integers(-10**11, 10**11).map(lambda v: Decimal(v).scaleb(-6)),
})


def render(a: dict) -> str:
    """Lay the fields out as the bot's alerts do (made-up text for the test)."""
    mc_number = Decimal(a["mc"][0]).scaleb(-2)
    pnl = f"{a['pnl']:+f}"
    return (f"{a['action']} {a['ticker']}\n**{a['alias']}**\n`{a['wallet']}`\n"
            f"swapped **{a['sol']:,f}** **[SOL](https://example.invalid/sol)** (${a['usd']:,.2f})\n"
            f"\U0001F517 **#{a['ticker']}** | **MC**: ${mc_number:.2f}{a['mc'][1]}\n"
            f"➖Sold: {a['sold']}%\n\U0001F4C8PnL: **{pnl}** SOL\n`{a['contract']}`\n\n"
            f"[TX](https://example.invalid/tx)")


def expected(a: dict) -> dict:
    mult = {"": 1, "K": 1000, "M": 10**6, "B": 10**9}[a["mc"][1]]
    mc = (Decimal(a["mc"][0]).scaleb(-2) * mult).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return {"action": a["action"], "wallet_alias": a["alias"], "wallet_address": a["wallet"],
            "contract_address": a["contract"], "ticker": a["ticker"][:20], "amount_sol": a["sol"],
            "amount_usd": a["usd"], "market_cap": mc if mc < Decimal(10) ** 18 else None,
            "sold_percent": Decimal(a["sold"]), "pnl": a["pnl"]}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(alerts, min_size=1, max_size=30))
def test_render_then_parse_is_identity(spark, batch):
    rows = [message(i + 1, [render(a)]) for i, a in enumerate(batch)]
    out = {r["message_id"]: r for r in classify_load(messages_df(spark, rows), None, CHANNEL).collect()}
    for i, a in enumerate(batch):
        got = out[i + 1]
        assert got["reject_reason"] is None, (render(a), got["reject_reason"], got["missing_fields"])
        for key, value in expected(a).items():
            assert got[key] == value, (key, render(a))


def test_every_input_is_stored_or_rejected_once(spark, sf001):
    for mode in ("backfill", "live"):
        channel_id, self_id = channel_of(spark, sf001)
        msgs = filter_channel(messages_of(spark, sf001), channel_id)
        if mode == "live":
            msgs = msgs.filter(F.col("author_id") != self_id)
        embeds = explode_embeds(msgs).count()
        empty = msgs.filter(F.col("embeds").isNull() | (F.size("embeds") == 0)).count()
        out = classify_load(messages_of(spark, sf001), ledger_of(spark, sf001), channel_id, mode, self_id)
        assert out.count() == embeds + empty
        stored = out.filter(F.col("reject_reason").isNull())
        assert stored.count() == stored.select("message_id").distinct().count()


def test_listener_posts_are_dropped_only_live(spark):
    rows = [message(1, ["x"], author=SELF)]
    live = classify_load(messages_df(spark, rows), None, CHANNEL, "live", SELF).count()
    backfill = classify_load(messages_df(spark, rows), None, CHANNEL, "backfill", SELF).count()
    assert (live, backfill) == (0, 1)
