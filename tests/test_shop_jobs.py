"""Named tables, a further shop, claims, offers, deliveries and compaction.

Most results are compared with SQL over the stored tables; small cases worked
out by hand cover what those tables don't show. Their rows are made up for the
tests.
"""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.functions.html import BUILTIN_LAYOUTS, Layout, Select
from pricewatch.operators import pages
from pricewatch.operators.summary import build_report
from pricewatch.plans import batches, claims, ingest, insights, offers
from pricewatch.sources import named_tables
from pricewatch.sources.history import TableExists
from pricewatch.sources.tables import SchemaMismatch
from tests.oracle import assert_same_rows

DAY = dt.datetime(2025, 3, 1)


def observations(spark, *rows):
    """``(id, hours after DAY, name, price, url, layout)``"""
    rows = [(key, DAY + dt.timedelta(hours=hours), *rest) for key, hours, *rest in rows]
    return spark.createDataFrame(rows, schemas.PRICE_HISTORY)


def plain(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (claims.false_discount_claims, claims.FALSE_DISCOUNT_CLAIMS_SQL),
        (offers.cross_shop_price_gap, offers.CROSS_SHOP_PRICE_GAP_SQL),
        (insights.outbox_history, insights.OUTBOX_HISTORY_SQL),
    ],
)
def test_jobs_equal_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0


def test_highest_price_before_a_claim(spark):
    hours = 24
    history = observations(
        spark,
        (1, 0, "TV", 900, "u", None),  # exactly 90 days before the first claim
        (2, 30 * hours, "TV", 700, "u", None),
        (3, 90 * hours, "TV", 999, "u", None),  # the claim's own second doesn't count
        (4, 30 * hours, "TV", 5000, "other", None),
    )
    at = [90 * hours, 90 * hours + 1, 121 * hours, 300 * hours]
    moments = spark.createDataFrame([("u", DAY + dt.timedelta(hours=h)) for h in at], "url string, created_at timestamp_ntz")
    found = {r.created_at: r.highest_seen for r in claims.highest_before(moments, history, 90).collect()}
    assert [found.get(DAY + dt.timedelta(hours=h)) for h in at] == [900, 999, 999, None]


def test_verdicts_on_claims(spark):
    texts = ["De R$ 3.000,00 por R$ 2.500,00", "De R$ 2.700,00 por R$ 1,00", "De R$ 1,00 por R$ 2,00", "R$ 5,00", None]
    columns = "extract_id long, batch_id long, extractor string, created_at string, product_name string, price_text string, url string, source_scraper string"
    rows = [(k, 1, "id_layout", "2025-03-02 00:00:00", "TV", text, "u", None) for k, text in enumerate(texts)]
    found = claims.discount_claims(spark.createDataFrame(rows, columns))
    history = observations(spark, (1, 1, "TV", 2600, "u", None), (2, 2, "TV", 2700, "u", None))
    assert [(r.extract_id, r.highest_seen, r.verdict) for r in claims.judge_claims(found, history).orderBy("extract_id").collect()] == [
        (0, 2700, "false"), (1, 2700, "genuine"),
    ]
    assert {r.verdict for r in claims.judge_claims(found, history.limit(0)).collect()} == {"unproven"}


def test_shop_prices_hold_until_the_next_offer(spark):
    rows = [
        (1, 0, "A", "ab-12", 100), (2, 1, "A", "AB 12", 90), (3, 24, "B", "AB12", 90), (4, 72, "A", "ab12", 120),
        (5, 30, "B", "AB12", None), (6, 0, "A", "N/A", 5), (7, 0, "B", "-", 5), (8, 0, "C", "XY1", 7), (9, 999, "C", "AB12", 1),
    ]
    data = [(k, DAY + dt.timedelta(hours=h), shop, "u", None, code, price) for k, h, shop, code, price in rows]
    found = offers.price_gaps(spark.createDataFrame(data, schemas.SHOP_OFFERS), dt.date(2025, 3, 4)).orderBy("day").collect()
    assert [(r.model, r.day.day, r.shops, r.lowest_price, r.highest_price, r.gap, r.cheapest_shop, r.dearest_shop) for r in found] == [
        ("AB12", 2, 2, 90, 90, 0, "A", "A"), ("AB12", 3, 2, 90, 90, 0, "A", "A"), ("AB12", 4, 2, 90, 120, 30, "B", "A"),
    ]


def test_named_history(spark, sf0001, tmp_dir):
    name = f"default.history_{uuid.uuid4().hex}"
    batch = batches.validate_observations(spark, sf0001)
    # The name doesn't exist yet: the run creates it and reports on the batch alone.
    report = batches.report_named_table(spark, sf0001, name, os.path.join(tmp_dir, "rejects"))
    assert report.count() == batch.select("product_name").distinct().count()
    stored = named_tables.read_named_history(spark, name)
    count = batch.count()
    assert stored.count() == stored.select("id").distinct().count() == count
    by_extract = [r.url for r in batch.orderBy("extract_id").collect()]
    assert [r.url for r in stored.orderBy("id").collect()] == by_extract

    more = named_tables.write_named_history(spark, batch.limit(5), name)
    assert sorted(r.id for r in more.collect()) == [count + k for k in range(1, 6)]
    assert named_tables.read_named_history(spark, name).count() == count + 5
    with pytest.raises(TableExists):
        named_tables.write_named_history(spark, batch, name, "fail")
    # The new rows may come from the table that they replace.
    named_tables.replace_named_history(named_tables.read_named_history(spark, name).where("id <= 3"), name)
    assert sorted(r.id for r in named_tables.read_named_history(spark, name).collect()) == [1, 2, 3]
    named_tables.write_named_history(spark, batch.limit(2), name, "replace")
    assert sorted(r.id for r in named_tables.read_named_history(spark, name).collect()) == [1, 2]


def test_failed_replacement_keeps_the_named_history(spark):
    name = f"default.history_{uuid.uuid4().hex}"
    named_tables.create_named_history(observations(spark, (1, 0, "TV", 1, "u", None)), name)
    bad = named_tables.read_named_history(spark, name).withColumn("url", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception, match="stop"):
        named_tables.replace_named_history(bad, name)
    assert [r.id for r in named_tables.read_named_history(spark, name).collect()] == [1]


def test_named_history_needs_its_columns(spark):
    name = f"history_{uuid.uuid4().hex}"
    spark.range(1).write.saveAsTable(name)
    with pytest.raises(SchemaMismatch):
        named_tables.read_named_history(spark, name)


SHOP = Layout("kiosk", Select(tag="title"), Select(class_token="preco"), "text_content", "currency")


def captured(spark, *bodies):
    rows = [(k, f"https://loja/{k}", DAY + dt.timedelta(hours=k), 200, body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.PAGE_CAPTURES)


def watched(spark, layout, count):
    return spark.createDataFrame([(k, f"https://loja/{k}", layout, DAY, None) for k in range(count)], schemas.WATCH_TARGETS)


def test_new_shop_takes_part_in_the_whole_run(spark, tmp_dir):
    page = "<title> Cafeteira </title><p class='velho preco'>R$ 250,00<p>12 x"
    captured(spark, page, "<title>Bule</title>").write.parquet(f"{tmp_dir}/page_captures.parquet")
    alerts = ingest.track_prices(
        spark, tmp_dir, f"{tmp_dir}/history", f"{tmp_dir}/rejects", f"{tmp_dir}/outbox",
        layouts=BUILTIN_LAYOUTS | {"kiosk": SHOP}, targets=watched(spark, "kiosk", 2),
    )
    assert [r.message.split("\n")[1:3] for r in alerts.collect()] == [["Cafeteira", "<b>R$250</b>"]]
    assert [(r.capture_id, r.reject_reason) for r in spark.read.parquet(f"{tmp_dir}/rejects").collect()] == [(1, "price_missing")]


def test_preview_of_a_changed_layout(spark):
    def page(classes, price="R$ 10,00"):
        return f"<div class='sticky__page_title'>TV</div><div class='{classes}'><span>{price}</span></div>"

    pages_ = captured(
        spark, page("ps-dell-price ps-simplified"), page("ps-simplified x ps-dell-price"), page("ps-dell-price"),
        page("ps-simplified ps-dell-price", "indisponível"),
    )
    targets = watched(spark, "class_layout", 4)
    old, new = BUILTIN_LAYOUTS["class_layout"], ingest.LOOSE_CLASS_LAYOUT
    columns = ["capture_id", "old_name", "new_name", "old_price", "new_price"]
    assert plain(pages.compare_layouts(targets, pages_, old, new).select(columns)) == [(1, "TV", "TV", None, 10)]
    assert plain(pages.compare_layouts(targets, pages_, new, old).select(columns)) == [(1, "TV", "TV", 10, None)]


def test_layout_preview_over_the_stored_pages(spark, sf001):
    layout = BUILTIN_LAYOUTS["class_layout"]
    assert ingest.layout_change_preview(spark, sf001, layout, layout).count() == 0
    found = ingest.layout_change_preview(spark, sf001)
    assert found.columns == ["capture_id", "url", "fetched_at", "old_name", "new_name", "old_price", "new_price"]


def test_second_run_parses_no_stored_page(spark, sf0001, tmp_dir):
    history, rejects = os.path.join(tmp_dir, "history"), os.path.join(tmp_dir, "rejects")
    ingest.ingest_incremental(spark, sf0001, history, rejects)
    refused = spark.read.parquet(rejects).count()

    def fail(html):
        raise AssertionError("a stored page was parsed")

    never = {name: Layout(name, None, None, code=fail) for name in BUILTIN_LAYOUTS}
    assert ingest.ingest_incremental(spark, sf0001, history, rejects, never).count() == 0
    assert spark.read.parquet(rejects).count() == refused


def test_only_repeated_pages_are_moved(spark, sf0001):
    captures = spark.read.parquet(os.path.join(sf0001, "page_captures.parquet"))
    found = pages.distinct_captures(captures)
    assert plain(found.select("capture_id", F.xxhash64("html"))) == plain(
        captures.select("capture_id", F.xxhash64("html")).distinct()
    )
