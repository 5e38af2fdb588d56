"""Advertised discounts held against the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.functions.ordering import micros
from pricewatch.functions.prices import currency_prices
from pricewatch.functions.times import parse_capture_time
from pricewatch.operators.joins import join_checked
from pricewatch.sources.tables import price_history, raw_extracts

DAY = 86_400_000_000  # microseconds

FALSE_DISCOUNT_CLAIMS_SQL = r"""
WITH parsed AS (
    SELECT extract_id, url,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z')
                THEN TRY_CAST(replace(substr(created_at, 1, 19), 'T', ' ') AS TIMESTAMP) END AS created_at,
           regexp_extract_all(price_text, 'R\$[\s\p{Z}]*([0-9.]+),', 1) AS runs
    FROM raw_extracts),
claims AS (
    SELECT extract_id, url, created_at, TRY_CAST(replace(runs[1], '.', '') AS INTEGER) AS claimed_price,
           TRY_CAST(replace(runs[2], '.', '') AS INTEGER) AS offered_price
    FROM parsed),
seen AS (
    SELECT c.*, (SELECT max(h.product_price) FROM price_history h
                 WHERE h.url = c.url AND h.created_at < c.created_at
                       AND h.created_at >= c.created_at - INTERVAL 90 DAY) AS highest_seen
    FROM claims c WHERE claimed_price > offered_price AND url IS NOT NULL AND created_at IS NOT NULL)
SELECT *, CASE WHEN highest_seen IS NULL THEN 'unproven'
               WHEN claimed_price <= highest_seen THEN 'genuine' ELSE 'false' END AS verdict
FROM seen"""


def discount_claims(extracts: DataFrame) -> DataFrame:
    """Extracts that name a former price above the offered one, as in 'De R$ 3.000,00 por R$ 2.500,00'.

    The first two prices of the text count. Extracts without a URL or a valid
    capture time are left out.
    """
    prices = currency_prices("price_text")
    return extracts.select(
        "extract_id",
        "url",
        parse_capture_time("created_at").alias("created_at"),
        F.get(prices, F.lit(0)).alias("claimed_price"),
        F.get(prices, F.lit(1)).alias("offered_price"),
    ).where("claimed_price > offered_price AND url IS NOT NULL AND created_at IS NOT NULL")


def highest_before(moments: DataFrame, history: DataFrame, days: int) -> DataFrame:
    """``(url, created_at, highest_seen)``: the highest price of the URL in the ``days`` days before each moment.

    ``moments`` are distinct ``(url, created_at)``; those without a price are
    left out. The time before a moment is cut at midnights. Whole days need
    only the day's highest price, so a URL has one row a day there, however
    often it was observed. The two days cut by the ends of the time are
    searched on their own, each day of a URL by itself. So no task has to sort
    all observations of a URL.
    """
    wanted = join_checked(history, moments.select("url").distinct(), "url", "left_semi")
    prices = wanted.groupBy("url", micros("created_at").alias("at")).agg(F.max("product_price").alias("price"))
    prices = prices.withColumn("day", F.floor(F.col("at") / DAY))
    asked = moments.select("url", "created_at", micros("created_at").alias("at"))
    asked = asked.withColumn("day", F.floor(F.col("at") / DAY))

    none = F.lit(None).cast("timestamp_ntz").alias("created_at")
    no_price = F.lit(None).cast("int").alias("price")
    cut = prices.select("url", "day", "at", "price", none, F.lit(False).alias("oldest"))
    cut = cut.union(asked.select("url", "day", "at", no_price, "created_at", F.lit(False)))
    oldest = (F.col("day") - days).alias("day"), (F.col("at") - days * DAY).alias("at")
    cut = cut.union(asked.select("url", *oldest, no_price, "created_at", F.lit(True)))
    within = Window.partitionBy("url", "day").orderBy("at")
    edges = cut.select(
        "url",
        "created_at",
        F.when(F.col("oldest"), F.max("price").over(within.rangeBetween(0, Window.unboundedFollowing)))
        .otherwise(F.max("price").over(within.rangeBetween(Window.unboundedPreceding, -1)))
        .alias("price"),
    ).where("created_at IS NOT NULL")

    daily = prices.groupBy("url", "day").agg(F.max("price").alias("price")).withColumn("asked", F.lit(False))
    asked_days = asked.select("url", "day").distinct().select("url", "day", no_price, F.lit(True))
    between = Window.partitionBy("url").orderBy("day").rangeBetween(1 - days, -1)
    whole = daily.union(asked_days).withColumn("price", F.max("price").over(between)).where("asked").drop("asked")
    whole = asked.join(whole, ["url", "day"]).select("url", "created_at", "price")
    return edges.union(whole).groupBy("url", "created_at").agg(F.max("price").alias("highest_seen"))


def judge_claims(claims: DataFrame, history: DataFrame, days: int = 90) -> DataFrame:
    """Each claim with the highest price seen in the ``days`` days before it, and a verdict.

    'genuine': the former price was charged, or more. 'false': it was not.
    'unproven': no price of the URL is known from that time.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    moments = claims.select("url", "created_at").distinct()
    highest = highest_before(moments, history, days)
    verdict = (
        F.when(F.col("highest_seen").isNull(), "unproven")
        .when(F.col("claimed_price") <= F.col("highest_seen"), "genuine")
        .otherwise("false")
    )
    return claims.join(highest, ["url", "created_at"], "left").select(
        "extract_id", "url", "created_at", "claimed_price", "offered_price", "highest_seen", verdict.alias("verdict")
    )


def false_discount_claims(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Advertised former prices of all extracts, judged by the price history."""
    return judge_claims(discount_claims(raw_extracts(spark, tables_dir)), price_history(spark, tables_dir), days)
