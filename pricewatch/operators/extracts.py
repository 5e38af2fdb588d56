"""Extractor batches: tagging, parsing, validation and quarantine.

An extractor row carries text as the layout returned it. Judging a row parses
its price with the extractor's rule and its capture time, then either admits
it as an observation or names the first reason it cannot enter the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.prices import parse_layout_price
from pricewatch.functions.times import parse_capture_time

# Reject reasons, in the order they are tested; the first that holds wins.
FETCH_FAILED = "fetch_failed"
NAME_MISSING = "name_missing"
PRICE_MISSING = "price_missing"
PRICE_UNPARSEABLE = "price_unparseable"
TIME_MISSING = "time_missing"
URL_MISSING = "url_missing"


def tag_source(raw: DataFrame) -> DataFrame:
    """Every row, with ``source_scraper`` set to the extractor of its batch."""
    return raw.withColumn("source_scraper", F.col("extractor"))


def reject_reason(created_at: Column, price_text: Column, price: Column, row: dict) -> Column:
    """The first reason an extractor row cannot enter the history, or NULL."""
    c = F.col
    nothing = (
        c(row["created_at"]).isNull()
        & c(row["product_name"]).isNull()
        & c(row["price_text"]).isNull()
        & c(row["url"]).isNull()
        & c(row["source_scraper"]).isNull()
    )
    return (
        F.when(nothing, F.lit(FETCH_FAILED))
        .when(c(row["product_name"]).isNull(), F.lit(NAME_MISSING))
        .when(price_text.isNull(), F.lit(PRICE_MISSING))
        .when(price.isNull(), F.lit(PRICE_UNPARSEABLE))
        .when(created_at.isNull(), F.lit(TIME_MISSING))
        .when(c(row["url"]).isNull(), F.lit(URL_MISSING))
    )


def judge_extracts(raw: DataFrame, price_rule: Callable[[str, str], Column] = parse_layout_price) -> DataFrame:
    """Adds ``created_ts`` (parsed time), ``product_price`` and ``reject_reason``
    (NULL for rows that can enter the history). Narrow: no shuffle.

    ``price_rule`` reads a price from the names of the layout and text columns."""
    price = price_rule("extractor", "price_text")
    created = parse_capture_time("created_at")
    names = {k: k for k in ["created_at", "product_name", "price_text", "url", "source_scraper"]}
    return raw.select(
        "*",
        created.alias("created_ts"),
        price.alias("product_price"),
        reject_reason(created, F.col("price_text"), price, names).alias("reject_reason"),
    )


def accepted_extracts(judged: DataFrame) -> DataFrame:
    """Admitted rows as observations, keyed by ``extract_id``."""
    return judged.where(F.col("reject_reason").isNull()).select(
        "extract_id",
        F.col("created_ts").alias("created_at"),
        "product_name",
        "product_price",
        "url",
        F.col("extractor").alias("source_scraper"),
    )


def rejected_extracts(judged: DataFrame) -> DataFrame:
    """Refused rows with the first reason each fails."""
    return judged.where(F.col("reject_reason").isNotNull()).select(
        "extract_id", "batch_id", "extractor", "price_text", "reject_reason"
    )
