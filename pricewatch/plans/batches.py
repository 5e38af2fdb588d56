"""Jobs over extractor batches (``raw_extracts``): tag, parse, validate, load.

Judging a row is narrow (no shuffle). Loading materializes the judged rows
once, so the accepted and the rejected rows come from a single parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.functions.prices import parse_currency_price, parse_whole_price
from pricewatch.functions.times import ntz_literal
from pricewatch.operators import extracts
from pricewatch.operators.ids import assign_ids as number_rows
from pricewatch.operators.joins import join_checked
from pricewatch.operators.summary import build_report
from pricewatch.session import materialize
from pricewatch.sources.history import append_observations, max_stored_id_at, read_history, write_history
from pricewatch.sources.named_tables import read_named_history, write_named_history
from pricewatch.sources.tables import raw_extracts, table_path

TAG_SOURCE_SQL = """
SELECT extract_id, batch_id, extractor, created_at, product_name, price_text, url,
       extractor AS source_scraper
FROM raw_extracts"""

_CURRENCY_SQL = """
CASE WHEN regexp_extract(price_text, 'R\\$[\\s\\x0B\\x85\\p{Z}]*([0-9.]+),', 1) <> ''
      AND replace(regexp_extract(price_text, 'R\\$[\\s\\x0B\\x85\\p{Z}]*([0-9.]+),', 1), '.', '') <> ''
     THEN TRY_CAST(replace(regexp_extract(price_text, 'R\\$[\\s\\x0B\\x85\\p{Z}]*([0-9.]+),', 1), '.', '') AS INTEGER) END"""

# Every place of a text that has the form of a currency price.
CURRENCY_PLACES_SQL = "regexp_extract_all(price_text, 'R\\$[\\s\\x0B\\x85\\p{Z}]*([0-9.]+),', 1)"

_WHOLE_SQL = """
CASE WHEN replace(regexp_extract(price_text, '([0-9.]+)', 1), '.', '') <> ''
     THEN TRY_CAST(replace(regexp_extract(price_text, '([0-9.]+)', 1), '.', '') AS INTEGER) END"""

PARSE_CURRENCY_PRICES_SQL = (
    "SELECT extract_id, price_text," + _CURRENCY_SQL + " AS product_price\n"
    "FROM raw_extracts WHERE extractor = 'class_layout'"
)

PARSE_WHOLE_PRICES_SQL = (
    "SELECT extract_id, price_text," + _WHOLE_SQL + " AS product_price\n"
    "FROM raw_extracts WHERE extractor = 'id_layout'"
)

JUDGED_SQL = (
    """
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(created_at,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
             THEN TRY_CAST(replace(substr(created_at, 1, 19), 'T', ' ') AS TIMESTAMP) END AS created_ts,
        CASE WHEN extractor = 'class_layout' THEN"""
    + _CURRENCY_SQL
    + """
             WHEN extractor = 'id_layout' THEN"""
    + _WHOLE_SQL
    + """
        END AS product_price
    FROM raw_extracts),
judged AS (
    SELECT *,
        CASE WHEN created_at IS NULL AND product_name IS NULL AND price_text IS NULL
                  AND url IS NULL AND source_scraper IS NULL THEN 'fetch_failed'
             WHEN product_name IS NULL THEN 'name_missing'
             WHEN price_text IS NULL THEN 'price_missing'
             WHEN product_price IS NULL THEN 'price_unparseable'
             WHEN created_ts IS NULL THEN 'time_missing'
             WHEN url IS NULL THEN 'url_missing' END AS reject_reason
    FROM parsed)
"""
)

VALIDATE_OBSERVATIONS_SQL = (
    JUDGED_SQL
    + """SELECT extract_id, created_ts AS created_at, product_name, product_price, url,
       extractor AS source_scraper
FROM judged WHERE reject_reason IS NULL"""
)

REJECTED_EXTRACTS_SQL = (
    JUDGED_SQL
    + """SELECT extract_id, batch_id, extractor, price_text, reject_reason
FROM judged WHERE reject_reason IS NOT NULL"""
)


def tag_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extractor row with ``source_scraper`` set to its extractor."""
    return extracts.tag_source(raw_extracts(spark, tables_dir))


def parse_currency_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices of the class-layout rows, read by the currency rule."""
    raw = raw_extracts(spark, tables_dir).where(F.col("extractor") == schemas.CLASS_LAYOUT)
    return raw.select("extract_id", "price_text", parse_currency_price("price_text").alias("product_price"))


def parse_whole_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices of the id-layout rows, read by the bare-number rule."""
    raw = raw_extracts(spark, tables_dir).where(F.col("extractor") == schemas.ID_LAYOUT)
    return raw.select("extract_id", "price_text", parse_whole_price("price_text").alias("product_price"))


def validate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extractor rows that satisfy the history's constraints, as observations."""
    return extracts.accepted_extracts(extracts.judge_extracts(raw_extracts(spark, tables_dir)))


def rejected_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extractor rows that cannot enter the history, with the first failing reason."""
    return extracts.rejected_extracts(extracts.judge_extracts(raw_extracts(spark, tables_dir)))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The admitted extractor rows with ids above every stored id."""
    accepted = validate_observations(spark, tables_dir).drop("extract_id")
    start = max_stored_id_at(spark, table_path(tables_dir, "price_history"))
    return number_rows(accepted, start).select(*schemas.HISTORY_COLUMNS)


def ingest_extract_batches(
    spark: SparkSession, tables_dir: str, history_path: str, rejects_path: str
) -> DataFrame:
    """Load every extractor row: append the admitted ones to the history at
    ``history_path`` with new ids and the refused ones, with their reason, to
    ``rejects_path``. Returns the appended rows."""
    judged = materialize(extracts.judge_extracts(raw_extracts(spark, tables_dir)))
    rejected = extracts.rejected_extracts(judged)
    if not rejected.isEmpty():
        rejected.write.mode("append").parquet(rejects_path)
    accepted = extracts.accepted_extracts(judged).drop("extract_id")
    return append_observations(spark, accepted, history_path)


def report_named_table(spark: SparkSession, tables_dir: str, table: str, rejects_path: str) -> DataFrame:
    """Load every extractor row into the history stored under the name
    ``table``, then report every product's price from that table.

    A missing table is created. Refused rows go to ``rejects_path`` with their
    reason. New ids follow the order of the extracts.
    """
    judged = materialize(extracts.judge_extracts(raw_extracts(spark, tables_dir)))
    rejected = extracts.rejected_extracts(judged)
    if not rejected.isEmpty():
        rejected.write.mode("append").parquet(rejects_path)
    write_named_history(spark, extracts.accepted_extracts(judged).orderBy("extract_id"), table)
    return build_report(read_named_history(spark, table))


def _observation_identity() -> list[str]:
    return list(schemas.OBSERVATION_COLUMNS)


def new_observations(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct accepted observations that the stored history does not hold.

    Only stored rows inside the batch's time range and of the batch's URLs can
    match: the range filter reaches the Parquet scan and the URL semi-join runs
    map-side, so only candidate rows are shuffled for the anti-join.
    """
    cols = _observation_identity()
    distinct = accepted.select(*cols).dropDuplicates(cols)
    bounds = distinct.agg(F.min("created_at"), F.max("created_at")).first()
    if bounds[0] is None:
        return distinct.limit(0)
    window = stored.where(F.col("created_at").between(ntz_literal(bounds[0]), ntz_literal(bounds[1])))
    # Stored rows of other URLs cannot match; a map-side semi-join against the
    # batch's URLs (broadcast after a size check) drops them before the shuffle.
    window = join_checked(window, distinct.select("url").distinct(), "url", "left_semi")
    cond = [distinct[c].eqNullSafe(window[c]) for c in cols]
    return distinct.join(window, cond, "left_anti")


def history_merge_batches(spark: SparkSession, tables_dir: str, history_path: str) -> DataFrame:
    """Insert admitted extractor observations that the history at
    ``history_path`` does not already hold; re-sent batches add nothing twice.
    Returns the inserted rows."""
    accepted = materialize(validate_observations(spark, tables_dir).drop("extract_id"))
    stored = read_history(spark, history_path)
    fresh = new_observations(accepted, stored) if stored is not None else accepted.dropDuplicates()
    return append_observations(spark, fresh, history_path)


def history_write(spark: SparkSession, tables_dir: str, target_path: str, mode: str = "append") -> DataFrame:
    """Write the admitted extractor rows into the history at ``target_path`` in
    the given mode and return the table as stored afterwards."""
    batch = validate_observations(spark, tables_dir).drop("extract_id")
    return write_history(spark, batch, target_path, mode)
