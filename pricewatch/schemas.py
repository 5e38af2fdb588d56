"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

WATCH_TARGETS = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("source_scraper", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
        T.StructField("label", T.StringType()),
    ]
)

PAGE_CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

RAW_EXTRACTS = T.StructType(
    [
        T.StructField("extract_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("extractor", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("source_scraper", T.StringType()),
    ]
)

PRICE_HISTORY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("source_scraper", T.StringType()),
    ]
)

ALERT_LOG = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("chat_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("attempted_at", T.TimestampNTZType()),
        T.StructField("error", T.StringType()),
    ]
)

SHOP_OFFERS = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("seen_at", T.TimestampNTZType()),
        T.StructField("shop", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("model_code", T.StringType()),
        T.StructField("product_price", T.IntegerType()),
    ]
)

# Observation columns in history order, without the id.
OBSERVATION_COLUMNS = ["created_at", "product_name", "product_price", "url", "source_scraper"]
HISTORY_COLUMNS = ["id"] + OBSERVATION_COLUMNS

# Columns the history stores under NOT NULL; source_scraper may be NULL.
HISTORY_REQUIRED = ["created_at", "product_name", "product_price", "url"]

TABLES = {
    "watch_targets": WATCH_TARGETS,
    "page_captures": PAGE_CAPTURES,
    "raw_extracts": RAW_EXTRACTS,
    "price_history": PRICE_HISTORY,
    "alert_log": ALERT_LOG,
    "shop_offers": SHOP_OFFERS,
}

# The two built-in page layouts; a watch target names one of them.
CLASS_LAYOUT = "class_layout"
ID_LAYOUT = "id_layout"
LAYOUTS = (CLASS_LAYOUT, ID_LAYOUT)
