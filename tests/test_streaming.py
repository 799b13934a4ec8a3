"""Live ingest: batch boundaries, replays, restarts, overlap with history loads."""

from __future__ import annotations

import glob
import time
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helpers import BASE_ALERT, CHANNEL, SELF, message, messages_df
from walletflow.plans.catalog import channel_of, ledger_of, messages_of
from walletflow.plans.ingest import appended_rows, classify_load, ingest_backfill
from walletflow.schemas import MESSAGE_SCHEMA
from walletflow.session import path_exists
from walletflow.sources.ledger import ledger_near, read_ledger, seed_ledger, write_ledger_rows
from walletflow.streaming import live_jobs as L
from walletflow.streaming.live import LiveIngestSink, run_until_drained, start_live_ingest



def remove_file(spark, path):
    """Delete one file this test wrote."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, False)


def deliveries(spark, root):
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/live_messages.parquet")


def land_in_chunks(df, landing, chunks):
    """Write deliveries as ``chunks`` files in ingest_seq order, one file per arrival."""
    bounds = df.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // chunks + 1
    for i in range(chunks):
        part = df.filter((F.col("ingest_seq") >= lo + i * step) & (F.col("ingest_seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(landing)


def stored_key(df):
    return sorted(tuple(r) for r in df.select("message_id", "wallet_address", "action", "amount_sol",
                                              "timestamp").collect())


@pytest.fixture(scope="module")
def expected_live(spark, data_root):
    """Live ingest of all deliveries as one batch, computed without the stream."""
    root = f"{data_root}/sf0.01"
    channel_id, self_id = channel_of(spark, root)
    out = classify_load(deliveries(spark, root), ledger_of(spark, root), channel_id, "live", self_id)
    return stored_key(appended_rows(out))


def run_stream(spark, root, workdir, landing, max_files=None):
    channel_id, self_id = channel_of(spark, root)
    ledger = f"{workdir}/ledger"
    if not path_exists(spark, ledger):
        seed_ledger(spark, f"{root}/wallet_transactions.parquet", ledger)
    q = start_live_ingest(spark, landing, ledger, f"{workdir}/rejects", f"{workdir}/checkpoint",
                          f"{workdir}/staging", channel_id, self_id, trigger={"availableNow": True},
                          max_files_per_trigger=max_files)
    run_until_drained(q)
    return ledger


def appended(spark, root, ledger):
    seed_ids = spark.read.parquet(f"{root}/wallet_transactions.parquet").select("id")
    return read_ledger(spark, ledger).join(seed_ids, "id", "left_anti")


def test_stream_independent_of_batch_boundaries(spark, sf001, workdir, expected_live):
    landing = f"{workdir}/landing"
    land_in_chunks(deliveries(spark, sf001), landing, 5)
    ledger = run_stream(spark, sf001, workdir, landing, max_files=1)
    batches = spark.read.text(f"{workdir}/checkpoint/commits").count()
    assert batches >= 5
    got = appended(spark, sf001, ledger)
    assert got.select("message_id").distinct().count() == got.count()
    assert stored_key(got) == expected_live


def test_restart_reads_only_new_files(spark, sf001, workdir, expected_live):
    landing = f"{workdir}/landing"
    src = deliveries(spark, sf001)
    median = src.agg(F.percentile_approx("ingest_seq", 0.5)).first()[0]
    src.filter(F.col("ingest_seq") < median).write.mode("append").parquet(landing)
    ledger = run_stream(spark, sf001, workdir, landing)
    first = appended(spark, sf001, ledger).count()
    src.filter(F.col("ingest_seq") >= median).write.mode("append").parquet(landing)
    run_stream(spark, sf001, workdir, landing)
    got = appended(spark, sf001, ledger)
    assert 0 < first < got.count()
    assert stored_key(got) == expected_live


def test_replayed_batch_changes_nothing(spark, sf001, workdir):
    channel_id, self_id = channel_of(spark, sf001)
    ledger = f"{workdir}/ledger"
    seed_ledger(spark, f"{sf001}/wallet_transactions.parquet", ledger)
    sink = LiveIngestSink(ledger, f"{workdir}/rejects", f"{workdir}/staging", channel_id, self_id)
    batch = deliveries(spark, sf001)
    sink(batch, 0)
    after_first = read_ledger(spark, ledger).count()
    rejects_first = spark.read.parquet(f"{workdir}/rejects").count()
    # A retry after a failure between append and commit: the marker is missing.
    remove_file(spark, f"{workdir}/staging/batch=0/_COMMITTED")
    sink(batch, 0)
    assert read_ledger(spark, ledger).count() == after_first
    assert spark.read.parquet(f"{workdir}/rejects").count() == rejects_first
    sink(batch, 0)
    assert read_ledger(spark, ledger).count() == after_first


def test_history_then_live_stores_each_message_once(spark, sf001):
    merged = L.run_merge_backfill_and_live(spark, sf001)
    assert merged.select("message_id").distinct().count() == merged.count()
    assert {r[0] for r in merged.select("source").distinct().collect()} <= {"backfill", "live"}


@pytest.mark.parametrize("report", ["wallet_summary", "wallet_pnl", "wallet_roi"])
def test_live_reports_equal_batch_reports(spark, sf001, report):
    from walletflow.plans import reports as R
    channel_id, self_id = channel_of(spark, sf001)
    ledger = ledger_of(spark, sf001)
    out = classify_load(deliveries(spark, sf001), ledger, channel_id, "live", self_id)
    combined = ledger.unionByName(appended_rows(out).drop("trade_date"))
    batch = {"wallet_summary": lambda tx: R.wallet_summary(tx),
             "wallet_pnl": lambda tx: R.wallet_pnl(tx, R.REPORT_AS_OF),
             "wallet_roi": lambda tx: R.wallet_roi(tx, R.REPORT_AS_OF)}[report]
    expected = [tuple(r) for r in batch(combined).collect()]
    got = [tuple(r) for r in getattr(L, f"run_live_{report}")(spark, sf001).collect()]
    assert got == expected


def test_report_state_over_many_batches(spark, sf001, workdir):
    from walletflow.plans import reports as R
    from walletflow.streaming.live_reports import LiveReportState
    channel_id, self_id = channel_of(spark, sf001)
    landing = f"{workdir}/landing"
    land_in_chunks(deliveries(spark, sf001), landing, 6)
    ledger = f"{workdir}/ledger"
    seed_ledger(spark, f"{sf001}/wallet_transactions.parquet", ledger)
    state = LiveReportState(f"{workdir}/state", R.REPORT_AS_OF)
    state.initialize(spark, read_ledger(spark, ledger))
    q = start_live_ingest(spark, landing, ledger, f"{workdir}/rejects", f"{workdir}/checkpoint",
                          f"{workdir}/staging", channel_id, self_id, trigger={"availableNow": True},
                          max_files_per_trigger=1, refresh=state.update)
    run_until_drained(q)
    final = read_ledger(spark, ledger).drop("trade_date")
    assert [tuple(r) for r in state.wallet_summary(spark).collect()] == \
        [tuple(r) for r in R.wallet_summary(final).collect()]
    assert [tuple(r) for r in state.wallet_roi(spark).collect()] == \
        [tuple(r) for r in R.wallet_roi(final, R.REPORT_AS_OF).collect()]
    assert len(state.versions(spark)) == state.keep_versions
    # A retried batch is in already, for this process and for one that starts anew.
    rows = appended_rows(spark.read.parquet(f"{workdir}/staging/batch=2/outcome"))
    before = sorted(tuple(r) for r in state.partials(spark).collect())
    for same in (state, LiveReportState(f"{workdir}/state", R.REPORT_AS_OF)):
        same.update(spark, "live-2", rows)
        assert sorted(tuple(r) for r in same.partials(spark).collect()) == before
    assert len(before) > 0 and rows.count() > 0


@pytest.fixture()
def new_run(workdir):
    return L.LiveRun(workdir, f"{workdir}/ledger", f"{workdir}/rejects", f"{workdir}/checkpoint", f"{workdir}/staging")


def test_bootstrap_stores_what_either_job_would(spark, sf001, new_run):
    from walletflow.plans import reports as R
    channel_id, self_id = channel_of(spark, sf001)
    landing = f"{new_run.workspace}/landing"
    land_in_chunks(deliveries(spark, sf001), landing, 3)

    def start():
        return L.bootstrap_ledger(spark, messages_of(spark, sf001), landing, new_run, channel_id, self_id, max_files_per_trigger=1)

    reports = start()
    alone = [appended_rows(classify_load(deliveries(spark, sf001), None, channel_id, "live", self_id)),
             appended_rows(classify_load(messages_of(spark, sf001), None, channel_id))]
    possible = {tuple(r) for rows in alone for r in rows.drop("id").collect()}
    stored = read_ledger(spark, new_run.ledger_path)
    found = [tuple(r) for r in stored.drop("id").collect()]
    assert set(found) <= possible
    place = stored.drop("id").columns.index("message_id")
    assert sorted(r[place] for r in found) == sorted({r[place] for r in possible})
    assert [tuple(r) for r in reports.wallet_summary(spark).collect()] == \
        [tuple(r) for r in R.wallet_summary(stored.drop("trade_date")).collect()]
    assert {r[0].split("-")[0] for r in spark.read.parquet(new_run.rejects_path).select("load_id").distinct().collect()} == \
        {"backfill", "live"}
    start()
    assert read_ledger(spark, new_run.ledger_path).count() == len(found)


def test_live_batch_is_stored_while_history_is_classified(spark, new_run):
    """The history's only partition waits for the live rows to appear in the ledger, which they can't if it holds the turn."""
    ledger = new_run.ledger_path

    def after_live_rows(batches):
        waited = 0.0
        while not glob.glob(f"{ledger}/trade_date=*/*.parquet"):
            time.sleep(0.2)
            waited += 0.2
            assert waited < 120, "no live row was stored during the history load"
        yield from batches

    history = messages_df(spark, [message(i, [BASE_ALERT]) for i in (1, 2, 3)]).coalesce(1).mapInPandas(
        after_live_rows, MESSAGE_SCHEMA)
    landing = f"{new_run.workspace}/landing"
    messages_df(spark, [message(i, [BASE_ALERT.replace("MOON", "LIVE")]) for i in (3, 4)]).write.parquet(landing)
    reports = L.bootstrap_ledger(spark, history, landing, new_run, CHANNEL, SELF)
    assert {r.message_id: r.ticker for r in read_ledger(spark, ledger).collect()} == {1: "MOON", 2: "MOON", 3: "LIVE", 4: "LIVE"}
    assert reports.wallet_summary(spark).first().total_sells == 4
    late = spark.read.parquet(new_run.rejects_path).collect()
    assert [(r.message_id, r.reject_reason) for r in late] == [(3, "duplicate")]


def test_ledger_lookup_skips_what_lies_between(spark, workdir):
    day = 1 << 49
    rows = [message(i * day + k, [BASE_ALERT]) for i in range(1, 9) for k in range(3)]
    ingest_backfill(spark, messages_df(spark, rows), f"{workdir}/ledger", f"{workdir}/rejects", f"{workdir}/s", CHANNEL)
    asked = spark.createDataFrame([(day,), (day + 1,), (7 * day + 1,), (None,)], "message_id long")
    assert sorted(r.message_id for r in ledger_near(spark, f"{workdir}/ledger", asked).collect()) == [day, day + 1, 7 * day + 1]
    assert ledger_near(spark, f"{workdir}/ledger", asked, most_ranges=1).count() == 3 * 6 + 2
    assert ledger_near(spark, f"{workdir}/ledger", asked.limit(0)).count() == 0


def test_report_series_moves_with_the_clock(spark, sf001, workdir):
    from walletflow.plans import reports as R
    from walletflow.streaming.report_series import ReportSeries
    channel_id, self_id = channel_of(spark, sf001)
    landing, ledger = f"{workdir}/landing", f"{workdir}/ledger"
    land_in_chunks(deliveries(spark, sf001), landing, 4)
    start = ledger_of(spark, sf001).where("timestamp < timestamp_ntz'2024-12-05 00:00:00'")
    write_ledger_rows(start, ledger)
    series = ReportSeries(f"{workdir}/series", date(2024, 12, 2), date(2025, 1, 31))
    series.update(spark, "start", start)
    published = [series.reports(spark).agg(F.max("report_at")).first()[0]]

    def refresh(session, load_id, rows):
        series.update(session, load_id, rows)
        published.append(series.reports(session).agg(F.max("report_at")).first()[0])

    run_until_drained(start_live_ingest(spark, landing, ledger, f"{workdir}/rejects", f"{workdir}/checkpoint", f"{workdir}/staging",
                                        channel_id, self_id, trigger={"availableNow": True}, max_files_per_trigger=1, refresh=refresh))
    assert published[0] == datetime(2024, 12, 4) and published == sorted(published) and len(set(published)) > 2
    series.finish(spark)
    found = {}
    for r in series.reports(spark).collect():
        assert found.setdefault(r.report_at, {}).setdefault(r.wallet_address, tuple(r)[2:]) == tuple(r)[2:]
    assert sorted(found) == [datetime(2024, 12, 2) + timedelta(days=n) for n in range(61)]
    rows = read_ledger(spark, ledger)
    for day in (datetime(2024, 12, 2), datetime(2024, 12, 17), datetime(2025, 1, 31)):
        before = rows.where(F.col("timestamp") < F.lit(day).cast("timestamp_ntz")).drop("trade_date")
        pnl = {r.wallet_address: tuple(r)[2:] for r in R.wallet_pnl(before, str(day)).collect()}
        roi = {r.wallet_address: tuple(r)[2:] for r in R.wallet_roi(before, str(day)).collect()}
        assert found[day] == {w: pnl[w] + roi[w] for w in pnl}


def test_concurrent_loads_store_each_message_once(spark, sf001):
    both = L.run_concurrent_ingest(spark, sf001)
    assert both.select("message_id").distinct().count() == both.count()


def test_backfill_after_live_skips_live_rows(spark, sf001, workdir):
    channel_id, self_id = channel_of(spark, sf001)
    landing = f"{workdir}/landing"
    deliveries(spark, sf001).write.parquet(landing)
    ledger = run_stream(spark, sf001, workdir, landing)
    live_ids = {r[0] for r in appended(spark, sf001, ledger).select("message_id").collect()}
    result = ingest_backfill(spark, messages_of(spark, sf001), ledger, f"{workdir}/rejects2", f"{workdir}/s2",
                             channel_id)
    again = {r[0] for r in result.appended.select("message_id").collect()}
    assert live_ids and not (live_ids & again)


def test_redelivery_with_another_creation_date_is_not_stored_again(spark, workdir):
    sink = LiveIngestSink(f"{workdir}/ledger", f"{workdir}/rejects", f"{workdir}/staging", CHANNEL, SELF)
    for day in (1, 2):
        created = datetime(2024, 1, day, 12, 0, tzinfo=timezone.utc)
        sink(messages_df(spark, [message(5, [BASE_ALERT], seq=day, created=created)]), day)
    assert [r["message_id"] for r in read_ledger(spark, f"{workdir}/ledger").collect()] == [5]
