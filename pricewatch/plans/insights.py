"""Product-level insights over the price history: top lists, discounts,
state changes between two moments, shop comparison and layout coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.functions.ordering import time_id_key
from pricewatch.functions.times import ntz_literal
from pricewatch.operators.summary import status_expr, summarize_prices
from pricewatch.plans.report import top_k
from pricewatch.sources.tables import alert_log, price_history

# Defaults: list sizes, the discount share and the two report moments.
DEFAULT_TOP_OBSERVED = 10
DEFAULT_TOP_DISCOUNTS = 20
DEFAULT_DISCOUNT_SHARE = "0.2"
DEFAULT_T1 = dt.datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_T2 = dt.datetime(2026, 1, 1, 0, 0, 0)

_SUMMARY = """
WITH summary AS (
    SELECT product_name, min(product_price) AS min_price,
           arg_max_null(product_price, (created_at, id)) AS current_price,
           arg_min_null(product_price, (created_at, id)) AS first_price
    FROM price_history GROUP BY product_name)
"""

MOST_OBSERVED_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_obs DESC, product_name ASC) AS INTEGER) AS rank, product_name, n_obs
FROM (SELECT product_name, count(*) AS n_obs FROM price_history GROUP BY product_name)
ORDER BY n_obs DESC, product_name ASC LIMIT 10"""

BIGGEST_DISCOUNTS_SQL = _SUMMARY + """
SELECT CAST(row_number() OVER (ORDER BY first_price - current_price DESC, product_name ASC) AS INTEGER) AS rank,
       product_name, first_price, current_price, first_price - current_price AS discount
FROM summary WHERE current_price = min_price AND min_price < first_price
ORDER BY discount DESC, product_name ASC LIMIT 20"""

DISCOUNT_THRESHOLD_ALERTS_SQL = _SUMMARY + """
SELECT product_name, first_price, current_price,
       CAST(first_price - current_price AS DOUBLE) / first_price AS discount_pct
FROM summary WHERE first_price > 0 AND 5 * CAST(current_price AS BIGINT) <= 4 * CAST(first_price AS BIGINT)"""

CHEAPEST_SOURCE_NOW_SQL = """
WITH last_by_layout AS (
    SELECT product_name, source_scraper, product_price,
           row_number() OVER (PARTITION BY product_name, source_scraper ORDER BY created_at DESC, id DESC) AS rn
    FROM price_history WHERE source_scraper IN ('class_layout', 'id_layout')),
per_product AS (
    SELECT product_name,
           max(CASE WHEN source_scraper = 'class_layout' THEN product_price END) AS class_price,
           max(CASE WHEN source_scraper = 'id_layout' THEN product_price END) AS id_price,
           count(DISTINCT source_scraper) AS n_layouts
    FROM last_by_layout WHERE rn = 1 GROUP BY product_name)
SELECT product_name, class_price, id_price,
       CASE WHEN class_price < id_price THEN 'class_layout'
            WHEN id_price < class_price THEN 'id_layout' ELSE 'tie' END AS cheaper
FROM per_product WHERE n_layouts = 2"""

SOURCE_COVERAGE_SQL = """
SELECT source_scraper, count(*) AS n_obs, count(DISTINCT product_name) AS n_products,
       count(DISTINCT url) AS n_urls, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM price_history GROUP BY source_scraper"""


def _status_at(cutoff: dt.datetime, suffix: str, key):
    """Aggregates giving a product's summary over the rows at or before ``cutoff``."""
    upto = F.col("created_at") <= ntz_literal(cutoff)
    k = F.when(upto, key)
    return [
        F.count(F.when(upto, 1)).alias(f"n{suffix}"),
        F.min(F.when(upto, F.col("product_price"))).alias(f"min{suffix}"),
        F.max_by("product_price", k).alias(f"current{suffix}"),
        F.min_by("product_price", k).alias(f"first{suffix}"),
    ]


def status_changes(history: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Products whose price state at ``t2`` differs from (or did not exist at) ``t1``.

    Both moments come from one pass: each aggregate ignores rows after its
    moment, and the rows after ``t2`` are filtered at the scan.
    """
    key = time_id_key("created_at", "id")
    rows = history.where(F.col("created_at") <= ntz_literal(t2))
    both = rows.groupBy("product_name").agg(*_status_at(t1, "_1", key), *_status_at(t2, "_2", key))
    old = F.when(F.col("n_1") > 0, status_expr(F.col("current_1"), F.col("min_1"), F.col("first_1")))
    new = status_expr(F.col("current_2"), F.col("min_2"), F.col("first_2"))
    out = both.select("product_name", old.alias("old_status"), new.alias("new_status"), F.col("current_2").alias("current_price"))
    return out.where(F.col("old_status").isNull() | (F.col("old_status") != F.col("new_status")))


def most_observed_products(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_OBSERVED) -> DataFrame:
    """The ``k`` products with the most observations."""
    counts = price_history(spark, tables_dir).groupBy("product_name").agg(F.count(F.lit(1)).alias("n_obs"))
    return top_k(counts, [F.col("n_obs").desc(), F.col("product_name").asc()], k).select("rank", "product_name", "n_obs")


def biggest_discounts(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_DISCOUNTS) -> DataFrame:
    """The ``k`` record-low products with the largest discount from their first price."""
    s = summarize_prices(price_history(spark, tables_dir))
    cands = s.where((F.col("current_price") == F.col("min_price")) & (F.col("min_price") < F.col("first_price")))
    cands = cands.withColumn("discount", (F.col("first_price") - F.col("current_price")).cast("int"))
    ranked = top_k(cands, [F.col("discount").desc(), F.col("product_name").asc()], k)
    return ranked.select("rank", "product_name", "first_price", "current_price", "discount")


def discounted_products(summary: DataFrame, share: str) -> DataFrame:
    """Products whose current price is at least ``share`` below their first price,
    compared exactly in decimal arithmetic."""
    p = F.lit(share).cast("decimal(10,6)")
    cond = (F.col("first_price") > 0) & (
        F.col("current_price").cast("decimal(20,6)") <= F.col("first_price").cast("decimal(20,6)") * (F.lit(1) - p)
    )
    pct = (F.col("first_price") - F.col("current_price")).cast("double") / F.col("first_price").cast("double")
    return summary.where(cond).select("product_name", "first_price", "current_price", pct.alias("discount_pct"))


def discount_threshold_alerts(
    spark: SparkSession, tables_dir: str, share: str = DEFAULT_DISCOUNT_SHARE
) -> DataFrame:
    """Products at least ``share`` (default 20%) below their first price."""
    return discounted_products(summarize_prices(price_history(spark, tables_dir)), share)


def status_changes_between_runs(
    spark: SparkSession, tables_dir: str, t1: dt.datetime = DEFAULT_T1, t2: dt.datetime = DEFAULT_T2
) -> DataFrame:
    """Products whose price state changed between the moments ``t1`` and ``t2``."""
    return status_changes(price_history(spark, tables_dir), t1, t2)


def compare_layouts(history: DataFrame) -> DataFrame:
    """For titles seen under both layouts, the latest price under each and the cheaper one."""
    key = time_id_key("created_at", "id")
    is_class = F.col("source_scraper") == schemas.CLASS_LAYOUT
    is_id = F.col("source_scraper") == schemas.ID_LAYOUT
    per = history.where(F.col("source_scraper").isin(*schemas.LAYOUTS)).groupBy("product_name").agg(
        F.max_by("product_price", F.when(is_class, key)).alias("class_price"),
        F.max_by("product_price", F.when(is_id, key)).alias("id_price"),
        F.count(F.when(is_class, 1)).alias("_n_class"),
        F.count(F.when(is_id, 1)).alias("_n_id"),
    )
    cheaper = (
        F.when(F.col("class_price") < F.col("id_price"), F.lit(schemas.CLASS_LAYOUT))
        .when(F.col("id_price") < F.col("class_price"), F.lit(schemas.ID_LAYOUT))
        .otherwise(F.lit("tie"))
    )
    both = per.where((F.col("_n_class") > 0) & (F.col("_n_id") > 0))
    return both.select("product_name", "class_price", "id_price", cheaper.alias("cheaper"))


def cheapest_source_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles listed under both layouts: latest price of each and the cheaper layout."""
    return compare_layouts(price_history(spark, tables_dir))


def coverage(history: DataFrame) -> DataFrame:
    """Per layout (NULL its own group): rows, products, URLs and time range."""
    return history.groupBy("source_scraper").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.countDistinct("product_name").alias("n_products"),
        F.countDistinct("url").alias("n_urls"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations, products, URLs and time range per extractor layout."""
    return coverage(price_history(spark, tables_dir))


STATUS_CHANGES_BETWEEN_RUNS_SQL = """
WITH s1 AS (
    SELECT product_name, min(product_price) AS mn,
        arg_max_null(product_price, (created_at, id)) AS cur,
        arg_min_null(product_price, (created_at, id)) AS fst
    FROM price_history WHERE created_at <= TIMESTAMP '2025-01-01 00:00:00' GROUP BY product_name),
s2 AS (
    SELECT product_name, min(product_price) AS mn,
        arg_max_null(product_price, (created_at, id)) AS cur,
        arg_min_null(product_price, (created_at, id)) AS fst
    FROM price_history WHERE created_at <= TIMESTAMP '2026-01-01 00:00:00' GROUP BY product_name),
st AS (
    SELECT s2.product_name,
        CASE WHEN s1.cur > s1.mn THEN 'above_min' WHEN s1.cur = s1.mn AND s1.cur = s1.fst THEN 'unchanged'
             WHEN s1.cur = s1.mn THEN 'record_low' END AS old_status,
        CASE WHEN s2.cur > s2.mn THEN 'above_min' WHEN s2.cur = s2.mn AND s2.cur = s2.fst THEN 'unchanged'
             WHEN s2.cur = s2.mn THEN 'record_low' END AS new_status,
        s2.cur AS current_price
    FROM s2 LEFT JOIN s1 ON s1.product_name = s2.product_name)
SELECT * FROM st WHERE old_status IS NULL OR old_status <> new_status"""


def news_since(history: DataFrame, previous: dt.datetime) -> DataFrame:
    """Report rows (``product_name, current_price, preco``) of products whose
    price state or current price differs from the report over the rows captured
    at or before ``previous``, or that had no rows by then. One pass: each
    moment's summary ignores the rows after it."""
    from pricewatch.operators.summary import verdict_expr

    key = time_id_key("created_at", "id")
    both = history.groupBy("product_name").agg(
        *_status_at(previous, "_1", key),
        F.min("product_price").alias("min_price"),
        F.max_by("product_price", key).alias("current_price"),
        F.min_by("product_price", key).alias("first_price"),
    )
    old = F.when(F.col("n_1") > 0, status_expr(F.col("current_1"), F.col("min_1"), F.col("first_1")))
    new = status_expr(F.col("current_price"), F.col("min_price"), F.col("first_price"))
    changed = old.isNull() | (old != new) | ~F.col("current_1").eqNullSafe(F.col("current_price"))
    report = both.where(changed)
    return report.select(
        "product_name", "current_price",
        verdict_expr(F.col("current_price"), F.col("min_price"), F.col("first_price")).alias("preco"),
    )


def alert_news_only(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date = dt.date(2026, 1, 1),
    chat_id: str = "price-alerts",
) -> DataFrame:
    """The day's alerts, restricted to products whose price state or current
    price changed since the previous day's run (rows captured before 00:00 of
    the day before ``run_date``), so subscribers only hear news."""
    from pricewatch.operators.alerts import outbox_rows

    previous = dt.datetime.combine(run_date - dt.timedelta(days=1), dt.time())
    return outbox_rows(news_since(price_history(spark, tables_dir), previous), run_date, chat_id)


ALERT_NEWS_ONLY_SQL = """
WITH k AS (
    SELECT *, (created_at, id) AS ord FROM price_history),
s1 AS (
    SELECT product_name, min(product_price) AS mn, arg_max_null(product_price, ord) AS cur, arg_min_null(product_price, ord) AS fst
    FROM k WHERE created_at <= TIMESTAMP '2025-12-31 00:00:00' GROUP BY product_name),
s2 AS (
    SELECT product_name, min(product_price) AS mn, arg_max_null(product_price, ord) AS cur, arg_min_null(product_price, ord) AS fst
    FROM k GROUP BY product_name),
st AS (
    SELECT s2.product_name, s2.cur AS current_price, s2.mn AS min_price, s2.fst AS first_price,
        CASE WHEN s1.cur > s1.mn THEN 'above_min' WHEN s1.cur = s1.mn AND s1.cur = s1.fst THEN 'unchanged'
             WHEN s1.cur = s1.mn THEN 'record_low' END AS old_status,
        CASE WHEN s2.cur > s2.mn THEN 'above_min' WHEN s2.cur = s2.mn AND s2.cur = s2.fst THEN 'unchanged'
             WHEN s2.cur = s2.mn THEN 'record_low' END AS new_status,
        s1.cur AS old_price, s1.product_name IS NULL AS is_new
    FROM s2 LEFT JOIN s1 ON s1.product_name = s2.product_name),
news AS (
    SELECT product_name, current_price,
        CASE WHEN current_price > min_price THEN
                'O PREÇO AUMENTOU EM R$ ' || CAST(current_price - min_price AS VARCHAR) || ' COMPARADO COM O MÍNIMO HISTÓRICO'
             WHEN current_price = min_price AND current_price = first_price THEN 'SEM VARIAÇÃO'
             WHEN current_price = min_price THEN
                'ESTÁ COM MENOR PRECO HISTÓRICO! DESCONTO DE' || coalesce(' R$ ' || CAST(first_price - current_price AS VARCHAR), '')
        END AS preco
    FROM st WHERE is_new OR old_status IS DISTINCT FROM new_status OR old_price IS DISTINCT FROM current_price)
SELECT 'price-alerts' AS chat_id, 'HTML' AS parse_mode, product_name,
       '01/01/2026' || chr(10) || replace(replace(replace(product_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
       || chr(10) || '<b>R$' || CAST(current_price AS VARCHAR) || '</b>' || chr(10) || preco AS message,
       DATE '2026-01-01' AS run_date
FROM news WHERE preco IS NOT NULL AND current_price IS NOT NULL"""


OUTBOX_HISTORY_SQL = """
SELECT run_date, product_name,
       arg_max_null(chat_id, (attempted_at, attempt_id)) FILTER (error IS NULL) AS chat_id,
       arg_max_null(message, (attempted_at, attempt_id)) FILTER (error IS NULL) AS message,
       max(attempted_at) FILTER (error IS NULL) AS sent_at,
       count(*) AS attempts, count(*) FILTER (error IS NULL) AS deliveries
FROM alert_log GROUP BY run_date, product_name"""


def delivered_alerts(log: DataFrame) -> DataFrame:
    """One row for each run date and product of an attempt log: the last alert delivered, and how often it was tried.

    An attempt without an error was delivered. If none was, chat, message and
    time are NULL.
    """
    delivered = F.col("error").isNull()
    sent = F.when(delivered, F.struct("attempted_at", "attempt_id", "chat_id", "message"))
    return log.groupBy("run_date", "product_name").agg(
        F.max(sent).alias("sent"), F.count("*").alias("attempts"), F.count_if(delivered).alias("deliveries")
    ).select(
        "run_date", "product_name", "sent.chat_id", "sent.message", F.col("sent.attempted_at").alias("sent_at"),
        "attempts", "deliveries",
    )


def outbox_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was sent for every run date and product, and when."""
    return delivered_alerts(alert_log(spark, tables_dir))
