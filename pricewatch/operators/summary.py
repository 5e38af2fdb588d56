"""Per-product price summary and the report built on it.

A product is its exact title. Its rows are ordered by ``(created_at, id)``:
the current price is the last row's, the first price the first row's, and the
minimum is the lowest price. The summary is one hash aggregate with map-side
partial results, so a product with a huge history still shuffles only one
row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.ordering import time_id_key

ABOVE_MIN = "above_min"
UNCHANGED = "unchanged"
RECORD_LOW = "record_low"

# Verdict sentences, exactly as the alerts print them (Brazilian Portuguese).
# An increase reads "O PREÇO AUMENTOU EM R$ <gap> COMPARADO COM O MÍNIMO HISTÓRICO";
# a record low reads "ESTÁ COM MENOR PRECO HISTÓRICO! DESCONTO DE R$ <gap>", with
# PRECO spelled without the cedilla.
VERDICT_ABOVE_MIN_HEAD = "O PREÇO AUMENTOU EM R$ "
VERDICT_ABOVE_MIN_TAIL = " COMPARADO COM O MÍNIMO HISTÓRICO"
VERDICT_UNCHANGED = "SEM VARIAÇÃO"
VERDICT_RECORD_LOW = "ESTÁ COM MENOR PRECO HISTÓRICO! DESCONTO DE"
VERDICT_RECORD_LOW_AMOUNT = " R$ "


def summarize_prices(history: DataFrame, key: str = "product_name") -> DataFrame:
    """``(key, min_price, current_price, first_price)``, one row per key."""
    order = time_id_key("created_at", "id")
    return history.groupBy(key).agg(
        F.min("product_price").alias("min_price"),
        F.max_by("product_price", order).alias("current_price"),
        F.min_by("product_price", order).alias("first_price"),
    )


def status_expr(current: Column, minimum: Column, first: Column) -> Column:
    """The three price states; NULL when the current price is NULL."""
    return (
        F.when(current > minimum, F.lit(ABOVE_MIN))
        .when((current == minimum) & (current == first), F.lit(UNCHANGED))
        .when(current == minimum, F.lit(RECORD_LOW))
    )


def verdict_expr(current: Column, minimum: Column, first: Column) -> Column:
    """The verdict sentence with the relevant gap.

    A record low whose first price is NULL has no gap, and its sentence ends
    at "DESCONTO DE".
    """
    gap_min = F.abs(current.cast("long") - minimum).cast("string")
    gap_first = F.abs(first.cast("long") - current).cast("string")
    return (
        F.when(
            current > minimum,
            F.concat(F.lit(VERDICT_ABOVE_MIN_HEAD), gap_min, F.lit(VERDICT_ABOVE_MIN_TAIL)),
        )
        .when((current == minimum) & (current == first), F.lit(VERDICT_UNCHANGED))
        .when(
            current == minimum,
            F.concat(
                F.lit(VERDICT_RECORD_LOW),
                F.coalesce(F.concat(F.lit(VERDICT_RECORD_LOW_AMOUNT), gap_first), F.lit("")),
            ),
        )
    )


def classify_prices(summary: DataFrame) -> DataFrame:
    """``(product_name, status)`` from a price summary."""
    c, m, f = F.col("current_price"), F.col("min_price"), F.col("first_price")
    return summary.select("product_name", status_expr(c, m, f).alias("status"))


def price_gaps(summary: DataFrame) -> DataFrame:
    """``(product_name, gap_to_min, gap_to_first)`` from a price summary."""
    c, m, f = F.col("current_price"), F.col("min_price"), F.col("first_price")
    return summary.select(
        "product_name",
        F.abs(c - m).cast("int").alias("gap_to_min"),
        F.abs(f - c).cast("int").alias("gap_to_first"),
    )


def price_verdicts(summary: DataFrame) -> DataFrame:
    """``(product_name, preco)`` from a price summary."""
    c, m, f = F.col("current_price"), F.col("min_price"), F.col("first_price")
    return summary.select("product_name", verdict_expr(c, m, f).alias("preco"))


def report_from_summary(summary: DataFrame) -> DataFrame:
    """``(product_name, current_price, preco)`` from a price summary."""
    c, m, f = F.col("current_price"), F.col("min_price"), F.col("first_price")
    return summary.select("product_name", c.alias("current_price"), verdict_expr(c, m, f).alias("preco"))


def build_report(history: DataFrame) -> DataFrame:
    """``(product_name, current_price, preco)`` for every product in the history."""
    return report_from_summary(summarize_prices(history))


def current_rows(history: DataFrame, key: str = "product_name") -> DataFrame:
    """The last row by ``(created_at, id)`` of every key, all columns unchanged."""
    cols = history.columns
    latest = F.max_by(F.struct(*cols), time_id_key("created_at", "id")).alias("row")
    return history.groupBy(key).agg(latest).select("row.*")
