import os

import pytest
from pyspark.sql import functions as F

from pricewatch.plans import batches
from pricewatch.sources.history import TableExists, read_history
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (batches.tag_source, batches.TAG_SOURCE_SQL),
    (batches.parse_currency_prices, batches.PARSE_CURRENCY_PRICES_SQL),
    (batches.parse_whole_prices, batches.PARSE_WHOLE_PRICES_SQL),
    (batches.validate_observations, batches.VALIDATE_OBSERVATIONS_SQL),
    (batches.rejected_extracts, batches.REJECTED_EXTRACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_jobs_match_sql(spark, job, sql, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert assert_same_rows(job(spark, tables), sql, tables) > 0


def test_accepted_and_rejected_split_extracts(spark, sf001):
    acc = batches.validate_observations(spark, sf001).select("extract_id")
    rej = batches.rejected_extracts(spark, sf001).select("extract_id")
    raw = spark.read.parquet(os.path.join(sf001, "raw_extracts.parquet")).select("extract_id")
    assert acc.count() + rej.count() == raw.count()
    assert acc.union(rej).distinct().count() == raw.count()


def _copy_history(spark, tables, target):
    spark.read.parquet(os.path.join(tables, "price_history.parquet")).write.parquet(target)


def test_assign_ids_above_stored(spark, sf001):
    out = batches.assign_ids(spark, sf001)
    stored_max = spark.read.parquet(os.path.join(sf001, "price_history.parquet")).agg(F.max("id")).first()[0]
    n = out.count()
    assert n > 0
    assert out.select("id").distinct().count() == n
    assert out.agg(F.min("id")).first()[0] == stored_max + 1
    assert out.agg(F.max("id")).first()[0] == stored_max + n


def test_ingest_extract_batches_appends_accepted(spark, sf001, tmp_dir):
    hist = os.path.join(tmp_dir, "history")
    _copy_history(spark, sf001, hist)
    before = read_history(spark, hist).count()
    added = batches.ingest_extract_batches(spark, sf001, hist, os.path.join(tmp_dir, "rejects"))
    n = added.count()
    after = read_history(spark, hist)
    assert after.count() == before + n
    assert after.select("id").distinct().count() == before + n
    cols, expected = duckdb_rows(batches.VALIDATE_OBSERVATIONS_SQL, sf001)
    assert n == len(expected)
    rejects = spark.read.parquet(os.path.join(tmp_dir, "rejects")).count()
    assert rejects + n == spark.read.parquet(os.path.join(sf001, "raw_extracts.parquet")).count()


def test_merge_batches_is_idempotent(spark, sf001, tmp_dir):
    hist = os.path.join(tmp_dir, "history")
    _copy_history(spark, sf001, hist)
    first = batches.history_merge_batches(spark, sf001, hist).count()
    assert first > 0
    again = batches.history_merge_batches(spark, sf001, hist).count()
    assert again == 0
    stored = read_history(spark, hist)
    ident = ["created_at", "product_name", "product_price", "url", "source_scraper"]
    merged = stored.where(F.col("id") > 15294)
    assert merged.dropDuplicates(ident).count() == merged.count()


def test_write_modes(spark, sf001, tmp_dir):
    target = os.path.join(tmp_dir, "target")
    _copy_history(spark, sf001, target)
    n_old = read_history(spark, target).count()
    n_batch = batches.validate_observations(spark, sf001).count()
    out = batches.history_write(spark, sf001, target, "append")
    assert out.count() == n_old + n_batch
    assert out.select("id").distinct().count() == n_old + n_batch
    with pytest.raises(TableExists):
        batches.history_write(spark, sf001, target, "fail")
    assert read_history(spark, target).count() == n_old + n_batch
    out = batches.history_write(spark, sf001, target, "replace")
    assert out.count() == n_batch
    fresh = os.path.join(tmp_dir, "fresh")
    assert batches.history_write(spark, sf001, fresh, "fail").count() == n_batch
