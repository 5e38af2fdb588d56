"""The price report and the per-product summaries it is made of.

Every job here reads the price history from a tables directory and returns a
DataFrame. A product is its exact title; its rows are ordered by
``(created_at, id)``. Each ``*_SQL`` constant states the same result in
plain SQL over a ``price_history`` view; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.functions.ordering import time_id_key
from pricewatch.functions.times import ntz_literal
from pricewatch.operators import ranking, summary
from pricewatch.sources.tables import price_history

# Shared SQL: one row per product with its lowest, last and first price.
_SUMMARY_CTE = """
summary AS (
    SELECT product_name,
           min(product_price) AS min_price,
           arg_max_null(product_price, (created_at, id)) AS current_price,
           arg_min_null(product_price, (created_at, id)) AS first_price
    FROM {source}
    GROUP BY product_name
)"""

_VERDICT_SQL = """
    CASE
        WHEN current_price > min_price THEN
            'O PREÇO AUMENTOU EM R$ ' || CAST(current_price - min_price AS VARCHAR)
            || ' COMPARADO COM O MÍNIMO HISTÓRICO'
        WHEN current_price = min_price AND current_price = first_price THEN 'SEM VARIAÇÃO'
        WHEN current_price = min_price THEN
            'ESTÁ COM MENOR PRECO HISTÓRICO! DESCONTO DE'
            || coalesce(' R$ ' || CAST(first_price - current_price AS VARCHAR), '')
    END"""

PRICE_SUMMARY_SQL = (
    "WITH" + _SUMMARY_CTE.format(source="price_history")
    + "\nSELECT product_name, min_price, current_price, first_price FROM summary"
)

CLASSIFY_PRICE_SQL = (
    "WITH" + _SUMMARY_CTE.format(source="price_history")
    + """
SELECT product_name,
       CASE WHEN current_price > min_price THEN 'above_min'
            WHEN current_price = min_price AND current_price = first_price THEN 'unchanged'
            WHEN current_price = min_price THEN 'record_low' END AS status
FROM summary"""
)

PRICE_DELTAS_SQL = (
    "WITH" + _SUMMARY_CTE.format(source="price_history")
    + """
SELECT product_name,
       CAST(abs(current_price - min_price) AS INTEGER) AS gap_to_min,
       CAST(abs(first_price - current_price) AS INTEGER) AS gap_to_first
FROM summary"""
)

PRICE_VERDICT_SQL = (
    "WITH" + _SUMMARY_CTE.format(source="price_history")
    + "\nSELECT product_name," + _VERDICT_SQL + " AS preco FROM summary"
)

PRICE_REPORT_SQL = (
    "WITH" + _SUMMARY_CTE.format(source="price_history")
    + "\nSELECT product_name, current_price," + _VERDICT_SQL + " AS preco FROM summary"
)

RANK_LATEST_SQL = """
SELECT id, product_name, created_at, product_price,
       row_number() OVER (PARTITION BY product_name ORDER BY created_at DESC, id DESC) AS row_num_desc
FROM price_history"""

RANK_CHEAPEST_SQL = """
SELECT id, product_name, created_at, product_price,
       row_number() OVER (PARTITION BY product_name ORDER BY product_price ASC NULLS LAST, id ASC) AS row_num_asc
FROM price_history"""

RANK_EARLIEST_SQL = """
SELECT id, product_name, created_at, product_price,
       row_number() OVER (PARTITION BY product_name ORDER BY created_at ASC, id ASC) AS row_num_asc_date
FROM price_history"""

CURRENT_OBSERVATIONS_SQL = """
SELECT latest.* FROM (
    SELECT arg_max_null(
               {'id': id, 'created_at': created_at, 'product_name': product_name,
                'product_price': product_price, 'url': url, 'source_scraper': source_scraper},
               (created_at, id)) AS latest
    FROM price_history GROUP BY product_name)"""

# Default moment of the as-of report: the middle of the history's time range.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)

PRICE_REPORT_AS_OF_SQL = (
    "WITH filtered AS (SELECT * FROM price_history WHERE created_at <= TIMESTAMP '2025-01-01 00:00:00'),"
    + _SUMMARY_CTE.format(source="filtered")
    + "\nSELECT product_name, current_price," + _VERDICT_SQL + " AS preco FROM summary"
)

URL_PRICE_SUMMARY_SQL = """
SELECT url,
       min(product_price) AS min_price,
       arg_max_null(product_price, (created_at, id)) AS current_price,
       arg_min_null(product_price, (created_at, id)) AS first_price,
       arg_max_null(product_name, (created_at, id)) AS current_name,
       count(DISTINCT product_name) AS n_names
FROM price_history GROUP BY url"""


def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, current and first price of every product."""
    return summary.summarize_prices(price_history(spark, tables_dir))


def classify_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's price state: above_min, unchanged or record_low."""
    return summary.classify_prices(price_summary(spark, tables_dir))


def price_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps from the current price to the lowest and to the first price."""
    return summary.price_gaps(price_summary(spark, tables_dir))


def price_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's verdict sentence."""
    return summary.price_verdicts(price_summary(spark, tables_dir))


def price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: ``(product_name, current_price, preco)`` per product."""
    return summary.build_report(price_history(spark, tables_dir))


def rank_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's observations numbered from the newest."""
    return ranking.rank_latest(price_history(spark, tables_dir))


def rank_cheapest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's observations numbered from the cheapest."""
    return ranking.rank_cheapest(price_history(spark, tables_dir))


def rank_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's observations numbered from the oldest."""
    return ranking.rank_earliest(price_history(spark, tables_dir))


def current_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored row of every product, all columns unchanged."""
    return summary.current_rows(price_history(spark, tables_dir))


def report_as_of(history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The report over the rows captured at or before ``cutoff``.

    The filter reaches the Parquet scan, so row groups after the cutoff are skipped.
    """
    return summary.build_report(history.where(F.col("created_at") <= ntz_literal(cutoff)))


def price_report_as_of(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The report as it stood at ``cutoff``."""
    return report_as_of(price_history(spark, tables_dir), cutoff)


def summarize_urls(history: DataFrame) -> DataFrame:
    """Lowest, current and first price per URL, with its current title and title count."""
    order = time_id_key("created_at", "id")
    return history.groupBy("url").agg(
        F.min("product_price").alias("min_price"),
        F.max_by("product_price", order).alias("current_price"),
        F.min_by("product_price", order).alias("first_price"),
        F.max_by("product_name", order).alias("current_name"),
        F.countDistinct("product_name").alias("n_names"),
    )


def url_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price summary per product URL, so a retitled product keeps one history."""
    return summarize_urls(price_history(spark, tables_dir))


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one merge
    of at most ``k`` rows per partition; the ranking window then sees only
    those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


HISTORY_SCAN_SQL = """
SELECT id, created_at, product_name, product_price, url, source_scraper FROM price_history"""

# A caller's SQL run by ``history_sql`` when none is given: rows, products and
# URLs per layout. Tables are visible under their own names.
HISTORY_SQL_EXAMPLE = """
SELECT source_scraper, count(*) AS n_obs, count(DISTINCT product_name) AS n_products,
       count(DISTINCT url) AS n_urls
FROM price_history GROUP BY source_scraper"""


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored history row in the declared schema; fails on a missing or
    mistyped column instead of returning rows."""
    return price_history(spark, tables_dir)


def history_sql(
    spark: SparkSession, tables_dir: str, query: str = HISTORY_SQL_EXAMPLE, args: dict | None = None
) -> DataFrame:
    """Run a caller's SQL over the stored tables, each visible under its name
    and read with its declared schema. ``args`` binds ``:name`` parameters."""
    from pricewatch import schemas
    from pricewatch.sources.history import run_sql
    from pricewatch.sources.tables import read_table

    tables = {}
    for name in schemas.TABLES:
        try:
            tables[name] = read_table(spark, tables_dir, name)
        except AnalysisException as err:
            # A tables folder may hold only some of the tables.
            if "PATH_NOT_FOUND" not in str(err):
                raise
    return run_sql(spark, tables, query, args)
