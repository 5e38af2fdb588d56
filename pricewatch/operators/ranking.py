"""Numbering each product's observations: newest first, cheapest first, oldest first.

Each is ``row_number()`` within a product, computed over range slices so a
product with a huge history is numbered by many tasks (see ``ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.operators.ordered import row_numbers

_COLS = ["id", "product_name", "created_at", "product_price"]


def rank_latest(history: DataFrame) -> DataFrame:
    """``row_num_desc``: 1 on the newest row by ``(created_at, id)``."""
    order = [F.col("created_at").desc(), F.col("id").desc()]
    return row_numbers(history.select(*_COLS), ["product_name"], order, "row_num_desc")


def rank_cheapest(history: DataFrame) -> DataFrame:
    """``row_num_asc``: 1 on the cheapest row; NULL prices last, ties by id."""
    order = [F.col("product_price").asc_nulls_last(), F.col("id").asc()]
    return row_numbers(history.select(*_COLS), ["product_name"], order, "row_num_asc")


def rank_earliest(history: DataFrame) -> DataFrame:
    """``row_num_asc_date``: 1 on the oldest row by ``(created_at, id)``."""
    order = [F.col("created_at").asc(), F.col("id").asc()]
    return row_numbers(history.select(*_COLS), ["product_name"], order, "row_num_asc_date")
