"""Chains of titles, late appends, safe replacement and empty runs; all rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricewatch.functions.times import parse_capture_time
from pricewatch.operators.components import connected_components
from pricewatch.plans.identity import title_components
from pricewatch.sources.history import replace_table

HISTORY = "id long, created_at timestamp_ntz, product_name string, product_price int, url string, source_scraper string"


def history(spark, rows):
    day = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, day, name, price, url, None) for i, name, price, url in rows], HISTORY)


def test_long_descending_title_chain_is_one_product(spark):
    rows = [(2 * k + side, f"t{200 - k - side:03d}", 1, f"u{k}") for k in range(199) for side in (0, 1)]
    found = title_components(history(spark, rows)).collect()
    assert {(r.identity, r.n_names, r.n_urls) for r in found} == {("t001", 200, 199)}
    assert len(found) == 200


def test_components_ignore_loops_and_null_ends(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (5, 5), (7, None), (9, 8), (9, 8)], "a int, b int")
    assert sorted(map(tuple, connected_components(edges, "a", "b").collect())) == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]
    assert connected_components(edges.limit(0), "a", "b").count() == 0


def test_a_failed_replace_leaves_the_old_rows(spark, tmp_dir):
    path = os.path.join(tmp_dir, "history")
    history(spark, [(1, "a", 10, "u")]).write.parquet(path)
    broken = history(spark, [(1, "b", 20, "v")]).withColumn("url", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(broken, path)
    assert [r.product_name for r in spark.read.parquet(path).collect()] == ["a"]


def test_capture_time_with_a_final_newline_is_not_a_time(spark):
    texts = spark.createDataFrame([("2025-01-01 10:00:00\n",), ("2025-01-01 10:00:00",)], "t string")
    assert [r[0] is None for r in texts.select(parse_capture_time("t")).collect()] == [True, False]
