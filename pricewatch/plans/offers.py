"""Prices of the same model at several shops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.sources.tables import shop_offers

DEFAULT_END_DAY = dt.date(2025, 12, 31)

CROSS_SHOP_PRICE_GAP_SQL = """
WITH offers AS (
    SELECT upper(regexp_replace(model_code, '[^A-Za-z0-9]', '', 'g')) AS model, shop, seen_at, offer_id, product_price
    FROM shop_offers WHERE product_price IS NOT NULL AND CAST(seen_at AS DATE) <= DATE '2025-12-31'),
named AS (SELECT * FROM offers WHERE regexp_matches(model, '[A-Z]') AND regexp_matches(model, '[0-9]')),
days AS (
    SELECT model, CAST(unnest(generate_series(min(CAST(seen_at AS DATE)), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM named GROUP BY model),
latest AS (
    SELECT d.model, d.day, o.shop, arg_max(o.product_price, (o.seen_at, o.offer_id)) AS price
    FROM days d JOIN named o ON o.model = d.model AND CAST(o.seen_at AS DATE) <= d.day
    GROUP BY d.model, d.day, o.shop)
SELECT model, day, count(*) AS shops, min(price) AS lowest_price, max(price) AS highest_price,
       CAST(max(price) AS BIGINT) - min(price) AS gap,
       arg_min(shop, (price, shop)) AS cheapest_shop, arg_min(shop, (-price, shop)) AS dearest_shop
FROM latest GROUP BY model, day HAVING count(*) >= 2"""


def model_key(code: Column | str) -> Column:
    """A maker's model code without case, spaces and punctuation; NULL unless it holds a letter and a digit."""
    col = F.col(code) if isinstance(code, str) else code
    key = F.upper(F.regexp_replace(col, "[^A-Za-z0-9]", ""))
    return F.when(key.rlike("[A-Z]") & key.rlike("[0-9]"), key)


def price_gaps(offers: DataFrame, end_day: dt.date) -> DataFrame:
    """For every model and day on which two shops or more have a price: the lowest and the highest one.

    A shop's price holds from its last offer of a day until the day before its
    next one. The offers are first reduced to one a model, shop and day, so a
    model that many offers name costs no more than any other.
    """
    priced = offers.where("product_price IS NOT NULL").select(
        model_key("model_code").alias("model"), "shop", F.to_date("seen_at").alias("day"), "seen_at", "offer_id", "product_price"
    )
    closing = (
        priced.where(F.col("model").isNotNull() & (F.col("day") <= F.lit(end_day)))
        .groupBy("model", "shop", "day")
        .agg(F.max(F.struct("seen_at", "offer_id", F.col("product_price").alias("price"))).alias("last"))
    )
    following = F.lead("day").over(Window.partitionBy("model", "shop").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(end_day))
    each_day = closing.withColumn("until", until).select(
        "model", "shop", F.explode(F.sequence("day", "until")).alias("day"), F.col("last.price").alias("price")
    )
    return (
        each_day.groupBy("model", "day")
        .agg(
            F.count("*").alias("shops"),
            F.min(F.struct("price", "shop")).alias("low"),
            F.min(F.struct((-F.col("price")).alias("minus"), "shop")).alias("high"),
        )
        .where("shops >= 2")
        .select(
            "model",
            "day",
            "shops",
            F.col("low.price").alias("lowest_price"),
            (-F.col("high.minus")).alias("highest_price"),
            (-F.col("high.minus").cast("long") - F.col("low.price")).alias("gap"),
            F.col("low.shop").alias("cheapest_shop"),
            F.col("high.shop").alias("dearest_shop"),
        )
    )


def cross_shop_price_gap(spark: SparkSession, tables_dir: str, end_day: dt.date = DEFAULT_END_DAY) -> DataFrame:
    """The daily gap between the cheapest and the dearest shop of every model sold at several."""
    return price_gaps(shop_offers(spark, tables_dir), end_day)
