"""Repairing stored prices, finishing an alert run and finding selectors.

Small pages, extracts and alerts are made up for the tests.
"""

import datetime as dt
import os

from pricewatch.functions.html import Layout, Select, survey_page
from pricewatch.functions.prices import parse_layout_price
from pricewatch.operators import pages
from pricewatch.plans import batches, ingest, repairs
from pricewatch.sources.history import append_observations
from pricewatch.sources.tables import price_history, raw_extracts
from tests.oracle import assert_same_rows


def ingested(spark, tables_dir, folder):
    path = os.path.join(folder, "history")
    price_history(spark, tables_dir).write.parquet(path)
    append_observations(spark, batches.validate_observations(spark, tables_dir).orderBy("extract_id"), path)
    return path


def test_repaired_prices_equal_sql(spark, sf001, tmp_dir):
    path = ingested(spark, sf001, tmp_dir)
    before = {r.id: r for r in spark.read.parquet(path).collect()}
    changes = repairs.repair_history_prices(spark, sf001, path, os.path.join(tmp_dir, "rejects"))
    assert assert_same_rows(changes, repairs.REPAIR_HISTORY_PRICES_SQL, sf001) > 0
    after = {r.id: r for r in spark.read.parquet(path).collect()}
    moved = [k for k in before.keys() & after.keys() if before[k] != after[k]]
    assert all(before[k].asDict() | {"product_price": 0} == after[k].asDict() | {"product_price": 0} for k in moved)
    gone, new = len(before.keys() - after.keys()), len(after.keys() - before.keys())
    assert len(moved) + gone + new == sum(r.corrected for r in changes.collect())
    fixed = repairs.reread_extracts(raw_extracts(spark, sf001), repairs.parse_offer_price).where("new_price IS NOT NULL")
    assert len(after) == price_history(spark, sf001).count() + fixed.count()


def test_unchanged_rules_change_nothing(spark, sf0001, tmp_dir):
    path = ingested(spark, sf0001, tmp_dir)
    files = sorted(os.listdir(path))
    changes = repairs.repair_history_prices(spark, sf0001, path, os.path.join(tmp_dir, "rejects"), parse_layout_price)
    assert changes.count() == 0 and sorted(os.listdir(path)) == files


SHOP = Layout("shop", title=Select(tag="h1"), price=Select(id="price"), text_mode="text_content", price_rule="whole")


def test_parts_of_a_page():
    html = (
        '<div class="all box"><h1 class="name"> TV <b class="size">50</b></h1><img class="pic" id="i">'
        '<p class="cost">R$ 99<script class="code">1</script><template class="t"><i class="inner">x</i></template>'
        '<p id="price" id="second" class="box"> 99 </div><i class="open"> end'
    )
    title, price, text, found = survey_page(html, SHOP)
    parts = {(kind, name): text[start : start + size] for kind, name, start, size in found}
    assert (title, price) == ("TV 50", "99")
    assert parts == {
        ("class", "all"): "TV 50R$ 99 99", ("class", "box"): "TV 50R$ 99 99", ("class", "name"): "TV 50",
        ("class", "size"): "50", ("class", "pic"): "", ("id", "i"): "", ("class", "cost"): "R$ 99", ("class", "code"): "",
        ("class", "t"): "", ("id", "price"): "99", ("class", "open"): "end",
    }


def test_selectors_that_find_what_a_layout_finds(spark):
    page = '<h1 class="{0}">TV</h1><b class="cost">{1}</b><i id="{2}">{3}</i>'
    html = [page.format("name", 5, "price", 5), page.format("name", 6, "price", 7), page.format("title", 8, "new", 8), None, ""]
    captures = spark.createDataFrame(
        [(k, "u", dt.datetime(2025, 1, 1), 200, text) for k, text in enumerate(html)] + [(0, "u", dt.datetime(2025, 1, 1), 200, html[0])],
        "capture_id long, url string, fetched_at timestamp_ntz, status int, html string",
    )
    targets = spark.createDataFrame([("u", "shop"), ("u", "shop"), ("u", "unknown"), ("v", "shop")], "url string, source_scraper string")
    found = pages.suggest_selectors(targets, captures, {"shop": SHOP}).collect()
    assert sorted(map(tuple, found)) == [
        ("shop", "name", "class", "name", 2, 0, 0),
        ("shop", "name", "class", "title", 1, 0, 0),
        ("shop", "price", "class", "cost", 1, 1, 1),
        ("shop", "price", "id", "price", 2, 0, 0),
    ]


def test_the_layouts_own_selectors_are_suggested(spark, sf001):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in ingest.suggest_layout_selectors(spark, sf001).collect()}
    right, wrong, rescued = found["id_layout", "name", "id", "productTitle"]
    assert right > 0 and wrong == rescued == 0
    assert found["id_layout", "price", "class", "a-price-whole"][0] > 0
