"""Reading with declared schemas, and SQL over the stored tables."""

import os

import pytest

from pricewatch.plans import report
from pricewatch.sources.tables import SchemaMismatch, read_table


def _write(spark, folder, ddl, rows):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, ddl).write.parquet(os.path.join(folder, "price_history.parquet"))


def test_missing_column_fails(spark, tmp_dir):
    _write(spark, tmp_dir, "id long, product_name string", [(1, "x")])
    with pytest.raises(SchemaMismatch):
        read_table(spark, tmp_dir, "price_history")


def test_mistyped_column_fails(spark, tmp_dir):
    ddl = "id string, created_at timestamp_ntz, product_name string, product_price int, url string, source_scraper string"
    _write(spark, tmp_dir, ddl, [])
    with pytest.raises(SchemaMismatch):
        report.history_scan(spark, tmp_dir)


def test_narrow_integer_widens(spark, tmp_dir):
    import datetime as dt

    ddl = "id int, created_at timestamp_ntz, product_name string, product_price int, url string, source_scraper string"
    _write(spark, tmp_dir, ddl, [(7, dt.datetime(2024, 1, 1), " A ", 0, "u", None)])
    rows = report.history_scan(spark, tmp_dir).collect()
    assert rows[0].id == 7 and rows[0].product_name == " A " and rows[0].product_price == 0
    assert dict(report.history_scan(spark, tmp_dir).dtypes)["id"] == "bigint"


def test_history_sql_binds_parameters(spark, sf001):
    out = report.history_sql(
        spark, sf001, "SELECT count(*) AS n FROM price_history WHERE product_price >= :floor", {"floor": 1000}
    )
    assert out.first().n > 0


def test_max_id_from_footers_matches_scan(spark, tmp_dir, sf001):
    from pyspark.sql import functions as F

    from pricewatch.sources.history import max_stored_id_at

    path = os.path.join(sf001, "price_history.parquet")
    scanned = spark.read.parquet(path).agg(F.max("id")).first()[0]
    before = spark.conf.get("spark.sql.sources.useV1SourceList")
    assert max_stored_id_at(spark, path) == scanned
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == before


def test_command_line_writes_a_job_result(spark, tmp_dir, sf001):
    from pricewatch.__main__ import JOBS, main

    out = os.path.join(tmp_dir, "report")
    assert main(["price_report", sf001, out], spark=spark) == 0
    assert spark.read.parquet(out).count() == report.price_report(spark, sf001).count()
    assert len(JOBS) == 60
