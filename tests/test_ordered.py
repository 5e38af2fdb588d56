"""Sliced ordered scans against a plain Python pass, on made-up rows where one
key holds most rows and is cut into many slices."""

import random

import pytest
from pyspark.sql import functions as F

from pricewatch.functions.ordering import time_id_key
from pricewatch.operators.ordered import row_numbers, with_previous, with_prior_min


def _rows(seed=7, n=600):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 20)}"
        ts = 1_700_000_000 + rng.randint(0, 50) * 3600  # many equal times
        out.append((i + 1, key, ts, rng.choice([100, 120, 90, 90, 300, None])))
    return out


@pytest.fixture
def frame(spark):
    df = spark.createDataFrame(_rows(), "id long, k string, ts long, price int")
    return df.withColumn("created_at", F.timestamp_seconds("ts").cast("timestamp_ntz")).drop("ts")


def _by_key(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[2], r[0]))
    return groups


@pytest.mark.parametrize("slices", [1, 3, 16, 64])
def test_row_numbers_match_python(spark, frame, slices):
    order = [F.col("created_at").asc(), F.col("id").asc()]
    got = {r.id: r.rn for r in row_numbers(frame, ["k"], order, "rn", slices=slices).collect()}
    expected = {}
    for g in _by_key(_rows()).values():
        for i, r in enumerate(g, 1):
            expected[r[0]] = i
    assert got == expected


@pytest.mark.parametrize("slices", [1, 5, 32])
def test_previous_and_prior_min_match_python(spark, frame, slices):
    order = [F.col("created_at").asc(), F.col("id").asc()]
    prev = with_previous(frame, ["k"], order, time_id_key(), ["price"], slices=slices)
    low = with_prior_min(frame, ["k"], order, "price", "low", slices=slices)
    got_prev = {r.id: r.prev_price for r in prev.collect()}
    got_low = {r.id: r.low for r in low.collect()}
    exp_prev, exp_low = {}, {}
    for g in _by_key(_rows()).values():
        seen = []
        for i, r in enumerate(g):
            exp_prev[r[0]] = g[i - 1][3] if i > 0 else None
            vals = [p for p in seen if p is not None]
            exp_low[r[0]] = min(vals) if vals else None
            seen.append(r[3])
    assert got_prev == exp_prev
    assert got_low == exp_low


def test_hot_key_spreads_over_slices(spark, frame):
    from pricewatch.operators.ordered import SLICE, slice_rows

    order = [F.col("created_at").asc(), F.col("id").asc()]
    sliced = slice_rows(frame, ["k"], order, 16)
    hot_slices = sliced.where("k = 'hot'").select(SLICE).distinct().count()
    assert hot_slices >= 8


def test_slicing_leaves_no_catalog_tables(spark, frame):
    from pricewatch.operators.ordered import SLICE, SLICE_POS, slice_rows

    before = {t.name for t in spark.catalog.listTables()}
    sliced = slice_rows(frame, ["k"], [F.col("created_at").asc(), F.col("id").asc()], 8)
    assert {t.name for t in spark.catalog.listTables()} == before
    # Each slice position carries one label, and labels are distinct.
    pairs = sliced.select(SLICE_POS, SLICE).distinct().collect()
    assert len({p[0] for p in pairs}) == len(pairs) == len({p[1] for p in pairs})
    assert sliced.count() == frame.count()


def test_row_numbers_without_bucketed_reads(spark, frame):
    order = [F.col("created_at").asc(), F.col("id").asc()]
    expected = {}
    for g in _by_key(_rows()).values():
        for i, r in enumerate(g, 1):
            expected[r[0]] = i
    spark.conf.set("spark.sql.sources.bucketing.enabled", "false")
    try:
        got = {r.id: r.rn for r in row_numbers(frame, ["k"], order, "rn", slices=16).collect()}
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.enabled")
    assert got == expected
