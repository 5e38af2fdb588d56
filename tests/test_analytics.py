"""Analytics jobs against the same results stated in SQL, on the regular and
the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from pricewatch.plans import identity, report, series
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [(r[0], r[1]) for r in [
    (report.price_report, report.PRICE_REPORT_SQL),
    (report.rank_latest, report.RANK_LATEST_SQL),
    (report.rank_cheapest, report.RANK_CHEAPEST_SQL),
    (report.url_price_summary, report.URL_PRICE_SUMMARY_SQL),
    (report.current_observations, report.CURRENT_OBSERVATIONS_SQL),
]], ids=["price_report", "rank_latest", "rank_cheapest", "url_price_summary", "current_observations"])
def test_report_on_odd_tables(spark, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, tables), sql, tables)


def _exact_distinct_per_day(spark, tables):
    h = spark.read.parquet(os.path.join(tables, "price_history.parquet"))
    return {r.day: r.n for r in h.groupBy(F.to_date("created_at").alias("day")).agg(F.countDistinct("product_name").alias("n")).collect()}


def test_title_variants_share_normal_form(spark, tmp_dir):
    # Made-up titles that differ only in case, spacing and accent composition.
    rows = [
        (1, "2024-01-01 00:00:00", "Café  Monitor", 10, "u1", None),
        (2, "2024-01-01 00:00:00", "café monitor ", 10, "u2", None),
        (3, "2024-01-01 00:00:00", "CAFÉ MONITOR", 10, "u3", None),
        (4, "2024-01-01 00:00:00", "Other", 10, "u4", None),
    ]
    df = spark.createDataFrame(rows, "id long, created_at string, product_name string, product_price int, url string, source_scraper string")
    df = df.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    out = {r.product_name: r for r in series.variant_groups(df).collect()}
    assert set(out) == {"Café  Monitor", "café monitor ", "CAFÉ MONITOR"}
    assert {r.norm_title for r in out.values()} == {"café monitor"}
    assert all(r.n_variants == 3 and r.n_obs == 1 for r in out.values())


def test_title_matching_emits_one_row_per_title(spark, sf001):
    out = identity.product_title_matching(spark, sf001)
    titles = spark.read.parquet(os.path.join(sf001, "price_history.parquet")).select("product_name").distinct().count()
    assert out.count() == titles
    assert out.select("product_name").distinct().count() == titles


def test_title_matching_groups_by_model_code(spark):
    # Made-up titles: two wordings of one model, and an unrelated product.
    rows = [
        (1, "Monitor Zentrix 27 4K ZX4K-27", "class_layout"),
        (2, "Zentrix UltraVista monitor zx4k-27", "id_layout"),
        (3, "Cafeteira Kessa KE17-69Y", "id_layout"),
        (4, "Sem codigo", None),
        (5, "Roteador Quorvo QUI-7WK — Branco 110V", "id_layout"),
        (6, "Monitor Corvana CO14-6MG — Grafite 110V", "id_layout"),
    ]
    df = spark.createDataFrame(rows, "id long, product_name string, source_scraper string")
    out = {r.product_name: r for r in identity.title_matches(df).collect()}
    assert out["Monitor Zentrix 27 4K ZX4K-27"].match_key == out["Zentrix UltraVista monitor zx4k-27"].match_key
    assert out["Monitor Zentrix 27 4K ZX4K-27"].n_titles == 2
    assert out["Monitor Zentrix 27 4K ZX4K-27"].n_layouts == 2
    assert out["Cafeteira Kessa KE17-69Y"].n_titles == 1
    assert out["Sem codigo"].match_key == "title:sem codigo"
    assert out["Roteador Quorvo QUI-7WK — Branco 110V"].match_key == "code:QUI-7WK"
    assert out["Monitor Corvana CO14-6MG — Grafite 110V"].n_titles == 1
