"""Hand-worked cases: price histories and their verdicts, plus properties of
the price rules and the summary."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewatch.functions.prices import parse_currency_price, parse_whole_price
from pricewatch.operators.ranking import rank_cheapest, rank_earliest, rank_latest
from pricewatch.operators.summary import build_report, classify_prices, summarize_prices

ABOVE = "O PREÇO AUMENTOU EM R$ {} COMPARADO COM O MÍNIMO HISTÓRICO"
SAME = "SEM VARIAÇÃO"
LOW = "ESTÁ COM MENOR PRECO HISTÓRICO! DESCONTO DE R$ {}"

# (case, prices oldest first, min, current, first, status, verdict)
CASES = [
    ("single", [100], 100, 100, 100, "unchanged", SAME),
    ("flat", [100, 100, 100], 100, 100, 100, "unchanged", SAME),
    ("round_trip", [100, 150, 100], 100, 100, 100, "unchanged", SAME),
    ("rise", [100, 150], 100, 150, 100, "above_min", ABOVE.format(50)),
    ("partial_fall", [100, 300, 200], 100, 200, 100, "above_min", ABOVE.format(100)),
    ("rebound", [300, 100, 200], 100, 200, 300, "above_min", ABOVE.format(100)),
    ("back_to_first", [200, 100, 200], 100, 200, 200, "above_min", ABOVE.format(100)),
    ("drop", [200, 150], 150, 150, 200, "record_low", LOW.format(50)),
    ("stays_low", [200, 100, 100], 100, 100, 200, "record_low", LOW.format(100)),
    ("peak_then_low", [200, 500, 150], 150, 150, 200, "record_low", LOW.format(50)),
    ("zero", [10, 0], 0, 0, 10, "record_low", LOW.format(10)),
    ("null_last", [100, None], 100, None, 100, None, None),
    ("null_first", [None, 100], 100, 100, None, "record_low", "ESTÁ COM MENOR PRECO HISTÓRICO! DESCONTO DE"),
    ("null_first_rise", [None, 100, 150], 100, 150, None, "above_min", ABOVE.format(50)),
    ("null_between", [200, None, 100], 100, 100, 200, "record_low", LOW.format(100)),
]

DDL = "id long, created_at timestamp_ntz, product_name string, product_price int, url string, source_scraper string"


@pytest.fixture(scope="module")
def histories(spark):
    # Made-up histories, one product per case, one day apart.
    rows, next_id = [], 1
    for name, prices, *_ in CASES:
        for i, p in enumerate(prices):
            rows.append((next_id, dt.datetime(2025, 1, 1) + dt.timedelta(days=i), name, p, "u", None))
            next_id += 1
    # Equal times settled by id: ids 1000 and 1001 at 200 then 100.
    rows.append((1000, dt.datetime(2025, 1, 1), "same_time", 200, "u", None))
    rows.append((1001, dt.datetime(2025, 1, 1), "same_time", 100, "u", None))
    return spark.createDataFrame(rows, DDL)


def test_summary_cases(histories):
    got = {r.product_name: (r.min_price, r.current_price, r.first_price) for r in summarize_prices(histories).collect()}
    for name, _, mn, cur, first, *_ in CASES:
        assert got[name] == (mn, cur, first), name
    assert got["same_time"] == (100, 100, 200)


def test_status_and_verdict_cases(histories):
    status = {r.product_name: r.status for r in classify_prices(summarize_prices(histories)).collect()}
    report = {r.product_name: r.preco for r in build_report(histories).collect()}
    for name, _, _, _, _, st_, verdict in CASES:
        assert status[name] == st_, name
        assert report[name] == verdict, name
    assert report["same_time"] == LOW.format(100)


def test_titles_compare_exactly(spark):
    rows = [
        (1, dt.datetime(2025, 1, 1), "Monitor", 100, "a", "class_layout"),
        (2, dt.datetime(2025, 1, 2), "Monitor", 90, "b", "id_layout"),
        (3, dt.datetime(2025, 1, 3), "monitor", 80, "a", "class_layout"),
    ]
    out = {r.product_name: r for r in summarize_prices(spark.createDataFrame(rows, DDL)).collect()}
    assert set(out) == {"Monitor", "monitor"}
    assert (out["Monitor"].first_price, out["Monitor"].current_price) == (100, 90)


def test_rank_one_rows_carry_the_summary(histories):
    s = {r.product_name: r for r in summarize_prices(histories).collect()}
    latest = {r.product_name: r.product_price for r in rank_latest(histories).where("row_num_desc = 1").collect()}
    first = {r.product_name: r.product_price for r in rank_earliest(histories).where("row_num_asc_date = 1").collect()}
    cheap = {r.product_name: r.product_price for r in rank_cheapest(histories).where("row_num_asc = 1").collect()}
    for name, row in s.items():
        assert latest[name] == row.current_price
        assert first[name] == row.first_price
        assert cheap[name] == row.min_price


def test_report_ignores_row_order_and_partitioning(histories):
    base = sorted(tuple(r) for r in build_report(histories).collect())
    for n in (1, 3, 7):
        shuffled = histories.repartition(n).orderBy(F.rand(seed=n))
        assert sorted(tuple(r) for r in build_report(shuffled).collect()) == base


@settings(max_examples=40, deadline=None)
@given(st.integers(min_value=0, max_value=2**31 - 1), st.integers(min_value=0, max_value=99))
def test_formatted_price_parses_back(spark, reais, cents):
    grouped = f"{reais:,}".replace(",", ".")
    texts = [f"R$ {grouped},{cents:02d}", f"R$\u00a0{grouped},{cents:02d}", f"R${grouped},{cents:02d}", f"De R$ {grouped},{cents:02d} por R$ 1,00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_currency_price("t").alias("c"), parse_whole_price(F.concat(F.lit(grouped), F.lit(","))).alias("w")).collect()
    assert all(r.c == reais for r in got)
    assert all(r.w == reais for r in got)


def test_order_survives_a_daylight_saving_gap(spark):
    # Made-up rows: 02:30 does not exist on this day in New York; 03:30 is later.
    rows = [
        (2, dt.datetime(2024, 3, 10, 2, 30), "p", 100, "u", None),
        (1, dt.datetime(2024, 3, 10, 3, 30), "p", 200, "u", None),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(rows, DDL)
        row = summarize_prices(df).first()
        assert (row.first_price, row.current_price) == (100, 200)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


# (text, currency rule, bare-number rule)
PRICE_TEXTS = [
    ("R$ 2.899,00", 2899, 2899),
    ("R$ 2.899,99", 2899, 2899),
    ("R$899,90", 899, 899),
    ("R$ 0,99", 0, 0),
    ("R$ 1.299", None, 1299),
    ("De R$ 3.000,00 por R$ 2.500,00", 3000, 3000),
    ("1.299,", None, 1299),
    ("1,299.", None, 1),
    ("12.99", None, 1299),
    ("R$ .,", None, None),
    ("Aprox. 50", None, None),
    ("indisponível", None, None),
    ("", None, None),
    (None, None, None),
    ("R$ 2.147.483.648,00", None, None),
    ("R$ 2.147.483.647,00", 2147483647, 2147483647),
    ("3.983\n,\n11", None, 3983),
    ("R$ ١٢٣,00", None, 0),  # only ASCII digits count: the first run is the cents
]


def test_price_text_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PRICE_TEXTS], "t string")
    got = df.select(parse_currency_price("t").alias("c"), parse_whole_price("t").alias("w")).collect()
    for (text, currency, whole), row in zip(PRICE_TEXTS, got):
        assert (row.c, row.w) == (currency, whole), text
