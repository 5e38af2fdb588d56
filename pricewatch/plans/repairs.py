"""Correcting stored prices after a price rule was fixed.

The extracts are kept, so each can be read again. An extract and the row it
became in the history agree in time, title, price, address and source. Rows
that agree in all of these are told apart by their order: extracts were
appended after the rows stored before them, so the last extract belongs to the
last such row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.functions.prices import parse_offer_price
from pricewatch.operators.extracts import judge_extracts
from pricewatch.operators.ids import assign_ids
from pricewatch.operators.joins import join_checked
from pricewatch.operators.summary import build_report
from pricewatch.plans.batches import CURRENCY_PLACES_SQL, JUDGED_SQL
from pricewatch.session import materialize
from pricewatch.sources.history import as_history, max_stored_id_at, replace_table
from pricewatch.sources.tables import raw_extracts, read_parquet

_REPORT_SQL = """
SELECT product_name, cur AS price,
       CASE WHEN cur > mn THEN 'O PREÇO AUMENTOU EM R$ ' || CAST(cur - mn AS VARCHAR) || ' COMPARADO COM O MÍNIMO HISTÓRICO'
            WHEN cur = fst THEN 'SEM VARIAÇÃO'
            ELSE 'ESTÁ COM MENOR PRECO HISTÓRICO! DESCONTO DE R$ ' || CAST(fst - cur AS VARCHAR) END AS preco
FROM (SELECT product_name, min({0}) AS mn, arg_max({0}, ord) AS cur, arg_min({0}, ord) AS fst
      FROM observed WHERE {0} IS NOT NULL GROUP BY product_name)"""

REPAIR_HISTORY_PRICES_SQL = f"""{JUDGED_SQL},
reread AS (
    SELECT extract_id, product_name, created_ts, product_price AS old_price,
           CASE WHEN extractor = 'class_layout'
                THEN TRY_CAST(nullif(replace({CURRENCY_PLACES_SQL}[-1], '.', ''), '') AS INTEGER)
                ELSE product_price END AS new_price
    FROM judged WHERE created_ts IS NOT NULL AND product_name IS NOT NULL AND url IS NOT NULL),
observed AS (
    SELECT product_name, (created_at, 0, id) AS ord, product_price AS old_price, product_price AS new_price FROM price_history
    UNION ALL
    SELECT product_name, (created_ts, 1, extract_id), old_price, new_price FROM reread),
corrections AS (
    SELECT product_name, count(*) AS corrected FROM reread WHERE old_price IS DISTINCT FROM new_price GROUP BY product_name)
SELECT c.product_name, c.corrected, o.price AS old_price, o.preco AS old_preco, n.price AS new_price, n.preco AS new_preco
FROM corrections c
LEFT JOIN ({_REPORT_SQL.format("old_price")}) o ON o.product_name = c.product_name
LEFT JOIN ({_REPORT_SQL.format("new_price")}) n ON n.product_name = c.product_name"""


def reread_extracts(raw: DataFrame, price_rule: Callable[[str, str], Column]) -> DataFrame:
    """The extracts that the present or the fixed rules admit, with ``old_price`` and ``new_price``.

    A price is NULL where those rules refuse the extract; ``reject_reason`` is
    that of the fixed rules.
    """
    old = F.when(F.col("reject_reason").isNull(), F.col("product_price"))
    present = judge_extracts(raw).withColumn("old_price", old).select(*raw.columns, "old_price")
    return judge_extracts(present, price_rule).select(
        "extract_id", "batch_id", "extractor", "price_text", "reject_reason",
        F.col("created_ts").alias("created_at"), "product_name", "url", F.col("extractor").alias("source_scraper"),
        "old_price",
        F.when(F.col("reject_reason").isNull(), F.col("product_price")).alias("new_price"),
    ).where("old_price IS NOT NULL OR new_price IS NOT NULL")


def with_extracts(stored: DataFrame, reread: DataFrame) -> DataFrame:
    """Stored rows beside the extract each came from, if any, and the extracts that only the fixed rules admit."""
    same = ["created_at", "product_name", "old_price", "url", "source_scraper"]

    def numbered(rows: DataFrame, key: str) -> DataFrame:
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy(*same).orderBy(F.desc(key))))

    rows = numbered(stored.withColumnRenamed("product_price", "old_price"), "id")
    known = rows.join(numbered(reread.where("old_price IS NOT NULL"), "extract_id"), [*same, "copy"], "left")
    known = known.withColumn("new_price", F.when(F.col("extract_id").isNull(), F.col("old_price")).otherwise(F.col("new_price")))
    return known.drop("copy").unionByName(reread.where("old_price IS NULL"), allowMissingColumns=True)


def repair_history_prices(
    spark: SparkSession,
    tables_dir: str,
    history_path: str,
    rejects_path: str,
    price_rule: Callable[[str, str], Column] = parse_offer_price,
) -> DataFrame:
    """Repair the history at ``history_path``, which holds the extracts as first read, and show what changes.

    Stored rows whose extract now has another price are corrected and keep
    their id. Extracts that only the fixed rules admit are appended, and rows
    that they refuse move to ``rejects_path`` with their reason. The table is
    replaced as a whole at the end, so a failed run leaves it as it was. Run it
    once for each fixed rule, as corrected rows no longer match their extract.

    Returns one row for each product with corrected extracts: their number,
    and its price and verdict before and after. Only rows of such products are
    shuffled.
    """
    reread = materialize(reread_extracts(raw_extracts(spark, tables_dir), price_rule))
    changed = ~F.col("old_price").eqNullSafe(F.col("new_price"))
    names = materialize(reread.where(changed).select("product_name").distinct())
    stored = read_parquet(spark, history_path, schemas.PRICE_HISTORY)
    rows = materialize(
        with_extracts(
            join_checked(stored, names, "product_name", "left_semi"), join_checked(reread, names, "product_name", "left_semi")
        )
    )
    corrections = rows.where(changed)
    last_id = max_stored_id_at(spark, history_path)
    if not corrections.isEmpty():
        refused = corrections.where("new_price IS NULL")
        if not refused.isEmpty():
            refused.select("extract_id", "batch_id", "extractor", "price_text", "reject_reason").write.mode("append").parquet(rejects_path)
        fixes = corrections.where("id IS NOT NULL").select("id", "new_price", F.lit(True).alias("fixed"))
        kept = join_checked(stored, fixes, "id", "left").where("fixed IS NULL OR new_price IS NOT NULL")
        kept = kept.withColumn("product_price", F.coalesce("new_price", "product_price"))
        added = rows.where("id IS NULL").withColumnRenamed("new_price", "product_price").orderBy("extract_id")
        added = assign_ids(added.select(*schemas.OBSERVATION_COLUMNS), last_id)
        replace_table(as_history(kept).unionByName(as_history(added)), history_path)

    # Extracts follow the rows stored before them, in their own order.
    least = reread.agg(F.min("extract_id")).first()[0] or 0
    place = F.coalesce(F.col("extract_id") - least + last_id + 1, F.col("id"))

    def report(price: str) -> DataFrame:
        seen = rows.where(F.col(price).isNotNull())
        found = build_report(seen.select("product_name", "created_at", place.alias("id"), F.col(price).alias("product_price")))
        when = price.removesuffix("_price")
        return found.toDF("product_name", f"{when}_price", f"{when}_preco")

    counts = corrections.groupBy("product_name").agg(F.count("*").alias("corrected"))
    return counts.join(report("old_price"), "product_name", "left").join(report("new_price"), "product_name", "left")
