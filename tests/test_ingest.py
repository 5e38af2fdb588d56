"""Ingest, alerts and streaming jobs: results against a plain Python pass over
the stored snapshots, plus the rerun and restart laws."""

import datetime as dt
import os
import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricewatch.functions.html import BUILTIN_LAYOUTS, select_text
from pricewatch.operators.summary import build_report
from pricewatch.plans import ingest, report, series
from pricewatch.sources.history import read_history
from pricewatch.streaming import captures as capture_stream
from pricewatch.streaming import summaries
from tests.oracle import assert_same_rows

INT_MAX = 2**31 - 1


def _to_int(run):
    if run is None:
        return None
    digits = run.replace(".", "")
    if not digits:
        return None
    value = int(digits)
    return value if value <= INT_MAX else None


def currency_price(text):
    m = re.search(r"R\$\s*([0-9.]+),", text) if text is not None else None
    return _to_int(m.group(1)) if m else None


def whole_price(text):
    m = re.search(r"[0-9.]+", text) if text is not None else None
    return _to_int(m.group(0)) if m else None


def expected_observations(tables):
    """(created_at, name, price, url, layout) of every accepted watched capture."""
    targets = pq.read_table(os.path.join(tables, "watch_targets.parquet")).to_pylist()
    caps = pq.read_table(os.path.join(tables, "page_captures.parquet")).to_pylist()
    pairs = {(t["url"], t["source_scraper"]) for t in targets}
    seen, out = set(), []
    for c in caps:
        for url, layout in pairs:
            if url != c["url"] or (c["capture_id"], layout) in seen:
                continue
            seen.add((c["capture_id"], layout))
            if not c["html"] or (c["status"] is not None and c["status"] >= 400) or layout not in BUILTIN_LAYOUTS:
                continue
            name, text = select_text(c["html"], BUILTIN_LAYOUTS[layout])
            price = currency_price(text) if layout == "class_layout" else whole_price(text)
            if name is None or price is None:
                continue
            out.append((c["fetched_at"].replace(microsecond=0), name, price, url, layout))
    return sorted(out)


def _rows(df):
    return sorted(tuple(r) for r in df.select("created_at", "product_name", "product_price", "url", "source_scraper").collect())


def _copy_tables(spark, src, dst, captures_filter=None):
    os.makedirs(dst, exist_ok=True)
    for name in ["watch_targets", "raw_extracts"]:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    caps = spark.read.parquet(os.path.join(src, "page_captures.parquet"))
    if captures_filter is not None:
        caps = caps.where(captures_filter)
    caps.write.parquet(os.path.join(dst, "page_captures.parquet"))
    hist = os.path.join(dst, "price_history.parquet")
    spark.read.parquet(os.path.join(src, "price_history.parquet")).write.parquet(hist)
    return hist


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_prices_matches_plain_python(spark, tmp_dir, scale):
    src = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    hist = _copy_tables(spark, src, os.path.join(tmp_dir, "t"))
    stored = read_history(spark, hist)
    n_before, max_before = stored.count(), stored.agg(F.max("id")).first()[0]
    added = ingest.ingest_prices(spark, src, hist, os.path.join(tmp_dir, "rejects"))
    assert _rows(added) == expected_observations(src)
    n = added.count()
    assert added.agg(F.min("id")).first()[0] == max_before + 1
    assert added.select("id").distinct().count() == n
    assert read_history(spark, hist).count() == n_before + n
    rejects = spark.read.parquet(os.path.join(tmp_dir, "rejects")).count()
    assert rejects + n == ingest.watchlist_pages(spark, src).count()


def test_incremental_ingest_is_restart_safe(spark, tmp_dir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    # One uninterrupted run.
    full_hist = _copy_tables(spark, src, os.path.join(tmp_dir, "full"))
    full = _rows(ingest.ingest_incremental(spark, os.path.join(tmp_dir, "full"), full_hist, os.path.join(tmp_dir, "r1")))
    assert full
    again = ingest.ingest_incremental(spark, os.path.join(tmp_dir, "full"), full_hist, os.path.join(tmp_dir, "r1"))
    assert again.count() == 0
    # A run that stopped after the first half of the captures, then a restart on all of them.
    part_dir = os.path.join(tmp_dir, "part")
    part_hist = _copy_tables(spark, src, part_dir, captures_filter=F.col("capture_id") < 1120)
    first = _rows(ingest.ingest_incremental(spark, part_dir, part_hist, os.path.join(tmp_dir, "r2")))
    rest = _rows(ingest.ingest_incremental(spark, os.path.join(tmp_dir, "full"), part_hist, os.path.join(tmp_dir, "r2")))
    assert first and rest
    assert sorted(first + rest) == full
    keys = [(r[3], r[4], r[0]) for r in full]
    assert len(keys) == len(set(keys))


def test_track_prices_writes_one_alert_per_product(spark, tmp_dir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    hist = _copy_tables(spark, src, os.path.join(tmp_dir, "t"))
    outbox = os.path.join(tmp_dir, "outbox")
    day = dt.date(2026, 1, 1)
    alerts = ingest.track_prices(spark, src, hist, os.path.join(tmp_dir, "rej"), outbox, day, "chat-1")
    history = read_history(spark, hist)
    products = history.select("product_name").distinct().count()
    n = alerts.count()
    assert n == products
    assert alerts.select("product_name").distinct().count() == n
    assert alerts.where("chat_id <> 'chat-1' or parse_mode <> 'HTML'").count() == 0
    row = alerts.where(~F.col("product_name").contains("&")).first()
    lines = row.message.split("\n")
    assert lines[0] == "01/01/2026" and lines[1] == row.product_name
    assert re.fullmatch(r"<b>R\$[0-9]+</b>", lines[2])
    # Another day, then a rerun of the first: each day's partition is replaced, not added to.
    ingest.alert_outbox(spark, src, outbox, dt.date(2026, 1, 2), "chat-1")
    again = ingest.alert_outbox(spark, src, outbox, day, "chat-1")
    stored = spark.read.parquet(outbox)
    assert stored.where(F.col("run_date") == F.lit(day)).count() == again.count()
    assert stored.where(F.col("run_date") == F.lit(dt.date(2026, 1, 2))).count() > 0


def _arrivals(spark, src, table, order_col, folder, n_files):
    rows = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
    staged = os.path.join(folder, "staged")
    rows.repartitionByRange(n_files, order_col).sortWithinPartitions(order_col).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return staged, files


def _deliver(staged, files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(os.path.join(staged, f), os.path.join(source, f))


def test_capture_stream_restart_gives_ingest_result(spark, tmp_dir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    staged, files = _arrivals(spark, src, "page_captures", "capture_id", tmp_dir, 4)
    source, history, rejects, ckpt = (os.path.join(tmp_dir, x) for x in ["src", "history", "rejects", "ckpt"])
    targets = spark.read.parquet(os.path.join(src, "watch_targets.parquet"))
    before = spark.read.parquet(os.path.join(src, "price_history.parquet"))
    before.write.parquet(history)
    last = before.agg({"id": "max"}).first()[0]
    for part in (files[:2], files[2:]):
        _deliver(staged, part, source)
        capture_stream.start_capture_ingest(
            spark, source, targets, history, rejects, ckpt, max_files_per_trigger=1
        ).awaitTermination()
    stored = read_history(spark, history)
    rows = stored.where(F.col("id") > last)
    assert _rows(rows) == expected_observations(src)
    assert stored.select("id").distinct().count() == stored.count() == before.count() + rows.count()
    # The reports read the streamed rows like any others.
    assert build_report(stored).count() >= build_report(before).count()


def test_replayed_batch_appends_what_is_missing(spark, tmp_dir, sf0001):
    history, rejects, notes = (os.path.join(tmp_dir, x) for x in ["history", "rejects", "notes"])
    judged = ingest.judged_captures(spark, sf0001).where("capture_id IS NOT NULL")
    capture_stream.append_batch(judged, 0, history, rejects, notes)
    first, refused = _rows(read_history(spark, history)), spark.read.parquet(rejects).count()
    files = sorted(f for f in os.listdir(history) if f.endswith(".parquet"))
    # The batch runs again whole, and after a stop that left only some of its files.
    capture_stream.append_batch(judged, 0, history, rejects, notes)
    assert _rows(read_history(spark, history)) == first
    part = os.path.join(tmp_dir, "part")
    _deliver(history, files[:1], part)
    capture_stream.append_batch(judged, 0, part, rejects, notes)
    stored = read_history(spark, part)
    assert _rows(stored) == first and stored.select("id").distinct().count() == stored.count()
    assert spark.read.parquet(rejects).count() == refused


def test_summary_stream_restart_gives_summary(spark, tmp_dir, sf001):
    staged, files = _arrivals(spark, sf001, "price_history", "id", tmp_dir, 4)
    source, out, ckpt = (os.path.join(tmp_dir, x) for x in ["src", "out", "ckpt"])
    _deliver(staged, files[:1], source)
    summaries.start_summary_stream(spark, source, out, ckpt).awaitTermination()
    _deliver(staged, files[1:], source)
    summaries.start_summary_stream(spark, source, out, ckpt, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    assert os.path.isdir(os.path.join(out, "snapshots"))
    assert_same_rows(summaries.current_summary(spark, out), report.PRICE_SUMMARY_SQL, sf001)


def test_record_low_stream_restart_gives_events(spark, tmp_dir, sf001):
    # Files arrive out of time order: ids are not time order in the history.
    staged, files = _arrivals(spark, sf001, "price_history", "id", tmp_dir, 3)
    source, work, ckpt = (os.path.join(tmp_dir, x) for x in ["src", "work", "ckpt"])
    _deliver(staged, files[:1], source)
    summaries.start_record_low_stream(spark, source, work, ckpt).awaitTermination()
    _deliver(staged, files[1:], source)
    summaries.start_record_low_stream(spark, source, work, ckpt, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(summaries.current_record_lows(spark, work), series.RECORD_LOW_EVENTS_SQL, sf001)


def test_record_low_update_handles_late_rows(spark):
    # Made-up history: a second batch brings one in-order row and one late row
    # that predates an earlier low, which removes one event and adds another.
    ddl = "id long, created_at string, product_name string, product_price int, url string, source_scraper string"

    def frame(rows):
        df = spark.createDataFrame(rows, ddl)
        return df.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))

    first = [
        (1, "2024-01-01 00:00:00", "p", 200, "u", None),
        (2, "2024-01-03 00:00:00", "p", 150, "u", None),
        (3, "2024-01-05 00:00:00", "p", 120, "u", None),
        (4, "2024-01-01 00:00:00", "q", 10, "v", None),
    ]
    second = [
        (5, "2024-01-02 00:00:00", "p", 100, "u", None),
        (6, "2024-01-06 00:00:00", "p", 90, "u", None),
        (7, "2024-01-02 00:00:00", "q", 5, "v", None),
    ]
    events1, state1 = summaries.recompute_record_lows(frame(first), frame(first), None, None)
    events2, _ = summaries.recompute_record_lows(frame(first + second), frame(second), events1, state1)
    expected = series.record_lows(frame(first + second))
    got = sorted(tuple(r) for r in events2.collect())
    assert got == sorted(tuple(r) for r in expected.collect())
    assert {r.id for r in events2.collect()} == {5, 6, 7}


def test_record_low_update_orders_only_rows_below_an_earlier_low(spark, monkeypatch):
    # Made-up prices: the second batch has one late row, for q, a missing price and a row that comes twice.
    ddl = "id long, created_at timestamp_ntz, product_name string, product_price int, url string, source_scraper string"

    def frame(rows):
        day = dt.datetime(2024, 1, 1)
        rows = [(k, day + dt.timedelta(days=at), name, price, "u", None) for k, at, name, price in rows]
        return spark.createDataFrame(rows, ddl)

    first = [(1, 0, "p", 100), (2, 1, "p", 80), (3, 0, "q", 50), (4, 4, "q", 40)]
    second = [(10 + k, 2 + k, "p", 90 + k) for k in range(20)] + [(40, 30, "p", 70), (40, 30, "p", 70), (41, 31, "p", None)]
    second += [(50, 2, "q", 45), (51, 3, "r", 5)]
    events, state = summaries.recompute_record_lows(frame(first), frame(first), None, None)
    ordered, scan = [], summaries.with_prior_min

    def counted(df, *args):
        ordered.append(sorted(r.id for r in df.collect()))
        return scan(df, *args)

    monkeypatch.setattr(summaries, "with_prior_min", counted)
    events, _ = summaries.recompute_record_lows(frame(first + second), frame(second), events, state)
    assert sorted(map(tuple, events.collect())) == sorted(map(tuple, series.record_lows(frame(first + second)).collect()))
    assert ordered == [[4, 40, 40, 50, 51]]


def test_track_prices_from_stored_summary(spark, tmp_dir, sf001):
    day = dt.date(2026, 1, 1)
    runs = {}
    for mode in ["full", "stored"]:
        hist = _copy_tables(spark, sf001, os.path.join(tmp_dir, mode))
        summary = os.path.join(tmp_dir, mode, "summary") if mode == "stored" else None
        alerts = ingest.track_prices(
            spark, sf001, hist, os.path.join(tmp_dir, mode, "rej"), os.path.join(tmp_dir, mode, "outbox"),
            day, "c", summary_path=summary,
        )
        runs[mode] = sorted(tuple(r) for r in alerts.collect())
    assert runs["full"] == runs["stored"]
    assert runs["full"]


def test_capture_stream_drops_copies_arriving_later(spark, tmp_dir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    caps = spark.read.parquet(os.path.join(src, "page_captures.parquet"))
    source, history, rejects, ckpt = (os.path.join(tmp_dir, x) for x in ["src", "history", "rejects", "ckpt"])
    targets = spark.read.parquet(os.path.join(src, "watch_targets.parquet"))
    caps.write.parquet(os.path.join(source, "first"))
    places = os.path.join(source, "*"), targets, history, rejects, ckpt
    capture_stream.start_capture_ingest(spark, *places).awaitTermination()
    # A later delivery repeats every capture already seen.
    caps.write.parquet(os.path.join(source, "again"))
    query = capture_stream.start_capture_ingest(spark, *places)
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == caps.count()
    rows = read_history(spark, history)
    assert _rows(rows) == expected_observations(src)
    assert rows.select("id").distinct().count() == rows.count()


def test_capture_stream_parses_few_pages_at_once(spark, tmp_dir, monkeypatch):
    setting, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []

    def append(judged, *_):
        seen.append((judged.sparkSession.conf.get(setting), judged.count() > 0))

    monkeypatch.setattr(capture_stream, "append_batch", append)
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    source = os.path.join(tmp_dir, "src")
    spark.read.parquet(os.path.join(src, "page_captures.parquet")).write.parquet(source)
    given = spark.conf.get(setting)
    spark.conf.set(setting, "10000")
    try:
        places = (os.path.join(tmp_dir, x) for x in ["history", "rejects", "ckpt"])
        targets = spark.read.parquet(os.path.join(src, "watch_targets.parquet"))
        capture_stream.start_capture_ingest(spark, source, targets, *places).awaitTermination()
        assert spark.conf.get(setting) == "10000"
    finally:
        spark.conf.set(setting, given)
    assert seen == [("1024", True)]
