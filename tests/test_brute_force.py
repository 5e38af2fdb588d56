"""Page-side jobs against a plain Python pass over the stored tables."""

import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pricewatch.functions.html import BUILTIN_LAYOUTS, select_text
from pricewatch.plans import ingest, series
from tests.test_ingest import currency_price, whole_price

SCALES = ["sf0.01", "odd"]


def _tables(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _load(tables):
    targets = pq.read_table(os.path.join(tables, "watch_targets.parquet")).to_pylist()
    caps = pq.read_table(os.path.join(tables, "page_captures.parquet")).to_pylist()
    distinct = {}
    for c in caps:
        distinct.setdefault(c["capture_id"], c)
    return targets, list(distinct.values())


def judge(tables):
    """{(url, layout, capture_id): (fetched_at, price_text, outcome, price)}; capture_id None for pairs without captures."""
    targets, caps = _load(tables)
    pairs = {(t["url"], t["source_scraper"]) for t in targets}
    by_url = defaultdict(list)
    for c in caps:
        by_url[c["url"]].append(c)
    out = {}
    for url, layout in pairs:
        if not by_url[url]:
            out[(url, layout, None)] = (None, None, "fetch_failed", None)
        for c in by_url[url]:
            usable = bool(c["html"]) and (c["status"] is None or c["status"] < 400)
            if not usable:
                out[(url, layout, c["capture_id"])] = (c["fetched_at"], None, "fetch_failed", None)
                continue
            lay = BUILTIN_LAYOUTS.get(layout)
            name, text = select_text(c["html"], lay) if lay else (None, None)
            rule = currency_price if layout == "class_layout" else whole_price
            price = rule(text) if lay else None
            if name is None:
                outcome = "name_missing"
            elif text is None:
                outcome = "price_missing"
            elif price is None:
                outcome = "price_unparseable"
            else:
                outcome = "accepted"
            out[(url, layout, c["capture_id"])] = (c["fetched_at"], text, outcome, price)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_rejected_observations(spark, scale):
    expected = {k: (v[0], v[1], v[2]) for k, v in judge(_tables(scale)).items() if v[2] != "accepted"}
    got = {
        (r.url, r.source_scraper, r.capture_id): (r.fetched_at, r.price_text, r.reject_reason)
        for r in ingest.rejected_observations(spark, _tables(scale)).collect()
    }
    assert got == expected
    assert {v[2] for v in expected.values()} >= {"fetch_failed", "name_missing", "price_missing", "price_unparseable"}


@pytest.mark.parametrize("scale", SCALES)
def test_watchlist_pages(spark, scale):
    expected = {(k[0], k[1], k[2]) for k in judge(_tables(scale))}
    got = ingest.watchlist_pages(spark, _tables(scale)).select("url", "source_scraper", "capture_id").collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_title_variant_groups_on_stored_titles(spark, scale):
    tables = _tables(scale)
    names = Counter(pq.read_table(os.path.join(tables, "price_history.parquet"), columns=["product_name"]).column(0).to_pylist())
    groups = defaultdict(list)
    for name in names:
        groups[" ".join(unicodedata.normalize("NFKC", name).casefold().split())].append(name)
    expected = {n: (norm, len(v), names[n]) for norm, v in groups.items() if len(v) >= 2 for n in v}
    got = {r.product_name: (r.norm_title, r.n_variants, r.n_obs) for r in series.title_variant_groups(spark, tables).collect()}
    assert got == expected
    assert expected


def test_merge_inserts_exactly_the_new_identities(spark, tmp_dir, sf001):
    from pricewatch.plans import batches
    from tests.oracle import duckdb_rows

    hist = os.path.join(tmp_dir, "history")
    spark.read.parquet(os.path.join(sf001, "price_history.parquet")).write.parquet(hist)
    inserted = batches.history_merge_batches(spark, sf001, hist)
    _, accepted = duckdb_rows(
        "SELECT DISTINCT created_at, product_name, product_price, url, source_scraper FROM ("
        + batches.VALIDATE_OBSERVATIONS_SQL + ") EXCEPT SELECT created_at, product_name, product_price, url, "
        "source_scraper FROM price_history",
        sf001,
    )
    got = sorted(tuple(r) for r in inserted.select("created_at", "product_name", "product_price", "url", "source_scraper").collect())
    assert got == sorted(accepted)


def test_track_prices_messages_match_sql(spark, tmp_dir, sf001):
    from tests.oracle import assert_same_rows

    tables = os.path.join(tmp_dir, "t")
    os.makedirs(tables)
    hist = os.path.join(tables, "price_history.parquet")
    spark.read.parquet(os.path.join(sf001, "price_history.parquet")).write.parquet(hist)
    alerts = ingest.track_prices(spark, sf001, hist, os.path.join(tmp_dir, "rej"), os.path.join(tmp_dir, "out"))
    # The alerts describe the history after the ingest, which now lives in ``tables``.
    assert_same_rows(alerts, ingest.ALERT_OUTBOX_SQL, tables)


@pytest.mark.parametrize("scale", SCALES)
def test_build_observations(spark, scale):
    tables = _tables(scale)
    targets, caps = _load(tables)
    pairs = {(t["url"], t["source_scraper"]) for t in targets}
    expected = set()
    for c in caps:
        if not c["html"] or (c["status"] is not None and c["status"] >= 400):
            continue
        for url, layout in pairs:
            if url != c["url"]:
                continue
            lay = BUILTIN_LAYOUTS.get(layout)
            name, text = select_text(c["html"], lay) if lay else (None, None)
            price = (currency_price if layout == "class_layout" else whole_price)(text) if lay else None
            expected.add((c["capture_id"], c["fetched_at"].replace(microsecond=0), name, price, url, layout))
    got = {tuple(r) for r in ingest.build_observations(spark, tables).collect()}
    assert got == expected
    assert any(r[2] is None or r[3] is None for r in expected)
