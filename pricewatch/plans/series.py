"""Price and title time series per product and per URL.

Everything ordered within a product or URL runs over range slices (see
``operators.ordered``), so a product holding a large share of the history is
processed by many tasks.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch.functions.ordering import time_id_key
from pricewatch.operators.ordered import with_previous, with_prior_min
from pricewatch.session import ship_code
from pricewatch.sources.tables import price_history

DEFAULT_END_DAY = dt.date(2025, 12, 31)

def _order():
    return [F.col("created_at").asc(), F.col("id").asc()]

PRICE_CHANGES_SQL = """
SELECT id, product_name, created_at, prev_price, product_price,
       CAST(product_price AS BIGINT) - prev_price AS change
FROM (SELECT *, lag(product_price) OVER (PARTITION BY product_name ORDER BY created_at, id) AS prev_price
      FROM price_history)
WHERE prev_price IS NOT NULL AND product_price <> prev_price"""

RECORD_LOW_EVENTS_SQL = """
SELECT id, product_name, created_at, product_price, previous_low,
       CAST(previous_low AS BIGINT) - product_price AS drop
FROM (SELECT *, min(product_price) OVER (PARTITION BY product_name ORDER BY created_at, id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
      FROM price_history)
WHERE previous_low IS NOT NULL AND product_price < previous_low"""

DAILY_PRICE_SERIES_SQL = """
SELECT product_name, day,
       max(CASE WHEN rn_first = 1 THEN product_price END) AS open_price,
       max(CASE WHEN rn_last = 1 THEN product_price END) AS close_price,
       min(product_price) AS low_price, max(product_price) AS high_price, count(*) AS n_obs
FROM (SELECT *, CAST(created_at AS DATE) AS day,
             row_number() OVER (PARTITION BY product_name, CAST(created_at AS DATE) ORDER BY created_at, id) AS rn_first,
             row_number() OVER (PARTITION BY product_name, CAST(created_at AS DATE) ORDER BY created_at DESC, id DESC) AS rn_last
      FROM price_history)
GROUP BY product_name, day"""

PRICE_SERIES_GAPFILL_SQL = """
WITH h AS (SELECT * FROM price_history WHERE CAST(created_at AS DATE) <= DATE '2025-12-31'),
closes AS (
    SELECT product_name, day, product_price AS close FROM (
        SELECT product_name, CAST(created_at AS DATE) AS day, product_price,
               row_number() OVER (PARTITION BY product_name, CAST(created_at AS DATE) ORDER BY created_at DESC, id DESC) AS rn
        FROM h) WHERE rn = 1),
grid AS (
    SELECT product_name, CAST(unnest(generate_series(min(day), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM closes GROUP BY product_name)
SELECT g.product_name, g.day,
       last_value(c.close IGNORE NULLS) OVER (PARTITION BY g.product_name ORDER BY g.day
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
       c.close IS NOT NULL AS observed
FROM grid g LEFT JOIN closes c ON g.product_name = c.product_name AND g.day = c.day"""

TITLE_CHANGES_BY_URL_SQL = """
SELECT url, id, created_at, old_name, new_name FROM (
    SELECT url, id, created_at, product_name AS new_name,
           lag(product_name) OVER (PARTITION BY url ORDER BY created_at, id) AS old_name
    FROM price_history)
WHERE old_name IS NOT NULL AND old_name <> new_name"""


def changes(history: DataFrame) -> DataFrame:
    """Observations whose price differs from the product's previous observation."""
    rows = history.select("id", "product_name", "created_at", "product_price")
    prev = with_previous(rows, ["product_name"], _order(), time_id_key(), ["product_price"])
    moved = prev.where(F.col("prev_product_price").isNotNull() & (F.col("product_price") != F.col("prev_product_price")))
    return moved.select(
        "id", "product_name", "created_at",
        F.col("prev_product_price").alias("prev_price"),
        "product_price",
        (F.col("product_price").cast("long") - F.col("prev_product_price")).alias("change"),
    )


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation at which a product's price moved, with the old price."""
    return changes(price_history(spark, tables_dir))


def record_lows(history: DataFrame) -> DataFrame:
    """Observations priced strictly below every earlier observation of the product."""
    rows = history.select("id", "product_name", "created_at", "product_price")
    low = with_prior_min(rows, ["product_name"], _order(), "product_price", "previous_low")
    events = low.where(F.col("previous_low").isNotNull() & (F.col("product_price") < F.col("previous_low")))
    return events.select(
        "id", "product_name", "created_at", "product_price", "previous_low",
        (F.col("previous_low").cast("long") - F.col("product_price")).alias("drop"),
    )


def record_low_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moments each product set a new all-time low, and by how much."""
    return record_lows(price_history(spark, tables_dir))


def daily_bars(history: DataFrame) -> DataFrame:
    """Open, close, low, high and count per product and calendar day (one aggregate)."""
    key = time_id_key()
    return history.groupBy("product_name", F.to_date("created_at").alias("day")).agg(
        F.min_by("product_price", key).alias("open_price"),
        F.max_by("product_price", key).alias("close_price"),
        F.min("product_price").alias("low_price"),
        F.max("product_price").alias("high_price"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def daily_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, close, low, high and observation count per product."""
    return daily_bars(price_history(spark, tables_dir))


def gapfilled(history: DataFrame, end_day: dt.date) -> DataFrame:
    """One row per product and day from its first observed day through ``end_day``,
    with the last known price carried over days without observations.

    One scan: daily closes, then per product a map of its closes keyed by day
    (at most one entry per calendar day, however many observations the product
    has), expanded over the product's day range. The carry-forward window is
    partitioned like that aggregate, so it needs no further shuffle.
    """
    rows = history.where(F.to_date("created_at") <= F.lit(end_day))
    closes = daily_bars(rows).select("product_name", "day", F.col("close_price").alias("close"))
    per_product = closes.groupBy("product_name").agg(
        F.min("day").alias("first_day"),
        F.map_from_entries(F.collect_list(F.struct("day", "close"))).alias("closes"),
    )
    days = per_product.select(
        "product_name", "closes", F.explode(F.sequence("first_day", F.lit(end_day))).alias("day")
    )
    filled = days.select("product_name", "day", F.element_at("closes", F.col("day")).alias("close"))
    upto = Window.partitionBy("product_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "product_name",
        "day",
        F.last("close", ignorenulls=True).over(upto).alias("price"),
        F.col("close").isNotNull().alias("observed"),
    )


def price_series_gapfill(spark: SparkSession, tables_dir: str, end_day: dt.date = DEFAULT_END_DAY) -> DataFrame:
    """A complete daily price series per product through ``end_day``."""
    return gapfilled(price_history(spark, tables_dir), end_day)


def title_changes(history: DataFrame) -> DataFrame:
    """Observations whose title differs from the URL's previous observation."""
    rows = history.select("url", "id", "created_at", "product_name")
    prev = with_previous(rows, ["url"], _order(), time_id_key(), ["product_name"])
    switched = prev.where(
        F.col("prev_product_name").isNotNull() & (F.col("product_name") != F.col("prev_product_name"))
    )
    return switched.select(
        "url", "id", "created_at",
        F.col("prev_product_name").alias("old_name"),
        F.col("product_name").alias("new_name"),
    )


def title_changes_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title edit on each product URL."""
    return title_changes(price_history(spark, tables_dir))


@F.pandas_udf(T.StringType())
def normal_title(titles: pd.Series) -> pd.Series:
    """NFKC, full case folding, runs of white space collapsed to one space, ends trimmed."""
    import unicodedata

    def norm(t):
        if t is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", t).casefold().split())

    return titles.map(norm)


def variant_groups(history: DataFrame) -> DataFrame:
    """Titles that are separate products only through case, spacing or Unicode form.

    The history is first reduced to one row per distinct title (map-side
    partial counts), so the Python normalizer sees each title once.
    """
    ship_code(history.sparkSession)
    names = history.groupBy("product_name").agg(F.count(F.lit(1)).alias("n_obs"))
    normed = names.withColumn("norm_title", normal_title("product_name"))
    sizes = normed.groupBy("norm_title").agg(F.count(F.lit(1)).alias("n_variants")).where(F.col("n_variants") >= 2)
    return normed.join(sizes, "norm_title").select("product_name", "norm_title", "n_variants", "n_obs")


def title_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that split one product's history through case, spacing or Unicode form."""
    return variant_groups(price_history(spark, tables_dir))


PRODUCT_PRICE_INDEX_SQL = """
WITH k AS (SELECT *, CAST(created_at AS DATE) AS day,
                  (created_at, id) AS ord FROM price_history),
firsts AS (SELECT product_name, arg_min_null(product_price, ord) AS first_price FROM k GROUP BY product_name),
bars AS (SELECT product_name, day, arg_max_null(product_price, ord) AS close_price, count(*) AS n_obs
         FROM k GROUP BY product_name, day)
SELECT b.day, count(*) AS n_products, sum(b.n_obs) AS n_obs,
       sum(b.n_obs * CAST(b.close_price AS DOUBLE) / f.first_price) / sum(b.n_obs) AS price_index
FROM bars b JOIN firsts f USING (product_name)
WHERE f.first_price > 0
GROUP BY b.day"""


def price_index(history: DataFrame) -> DataFrame:
    """Per calendar day: the observation-weighted mean of each observed
    product's closing price relative to its first price (products whose first
    price is 0 are left out), with the products and rows behind it.

    Two aggregates of the history (daily bars and first prices), one join of
    their results, one aggregate by day; a product with a huge history adds one
    row per day.
    """
    from pricewatch.operators.joins import join_aggregate

    key = time_id_key()
    firsts = history.groupBy("product_name").agg(F.min_by("product_price", key).alias("first_price"))
    bars = daily_bars(history).select("product_name", "day", "close_price", "n_obs")
    rows = join_aggregate(bars, firsts.where(F.col("first_price") > 0), "product_name")
    ratio = F.col("close_price").cast("double") / F.col("first_price")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum("n_obs").alias("n_obs"),
        (F.sum(F.col("n_obs") * ratio) / F.sum("n_obs")).alias("price_index"),
    )


def product_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily index of observed prices relative to each product's first price."""
    return price_index(price_history(spark, tables_dir))
