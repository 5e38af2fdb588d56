"""Ingest jobs: from watched URLs and stored snapshots to the price history.

``ingest_prices`` judges every capture of a watched URL once (one extraction
pass, materialized without page bodies), appends the accepted observations
to the history with new ids and appends the rejected candidates, with their
reason, to a rejects table. ``ingest_incremental`` does the same but skips
captures the history already holds, so a rerun after a crash adds nothing
twice. ``track_prices`` runs the ingest, reports over the updated history and
writes the day's alerts.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.functions.html import BUILTIN_LAYOUTS, Layout, Select
from pricewatch.functions.times import ntz_literal
from pricewatch.operators import pages
from pricewatch.operators.alerts import outbox_rows, render_alerts as render, unaccepted_alerts
from pricewatch.operators.joins import join_checked
from pricewatch.operators.summary import build_report, report_from_summary
from pricewatch.session import materialize
from pricewatch.sources.history import append_observations, read_history
from pricewatch.sources.outbox import write_outbox, write_remaining
from pricewatch.sources.tables import alert_log, page_captures, price_history, watch_targets

# Defaults for the alert jobs: the day after the history's last observation
# window, and the chat the alerts go to.
DEFAULT_RUN_DATE = dt.date(2026, 1, 1)
DEFAULT_CHAT_ID = "price-alerts"


def judged_captures(
    spark: SparkSession, tables_dir: str, layouts: dict[str, Layout] | None = None, targets: DataFrame | None = None
) -> DataFrame:
    """Every watched pair and capture judged once: outcome, name, price text and price."""
    targets = watch_targets(spark, tables_dir) if targets is None else targets
    return pages.judge_captures(targets, page_captures(spark, tables_dir), layouts)


def watchlist_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched (url, layout) pair with every distinct snapshot of its URL."""
    return pages.watchlist_pages(watch_targets(spark, tables_dir), page_captures(spark, tables_dir))


def filter_usable_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots worth extracting: fetched successfully, with a non-empty page."""
    return pages.filter_usable_pages(page_captures(spark, tables_dir))


def extract_class_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and price text of usable snapshots of URLs watched under the class layout."""
    return pages.extract_layout_pages(
        watch_targets(spark, tables_dir), page_captures(spark, tables_dir), BUILTIN_LAYOUTS["class_layout"]
    )


def extract_id_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and price text of usable snapshots of URLs watched under the id layout."""
    return pages.extract_layout_pages(
        watch_targets(spark, tables_dir), page_captures(spark, tables_dir), BUILTIN_LAYOUTS["id_layout"]
    )


def build_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows of every usable watched snapshot, NULL fields kept."""
    return pages.build_observations(judged_captures(spark, tables_dir))


def rejected_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each watched snapshot or watched URL yields no observation."""
    return pages.rejected_observations(judged_captures(spark, tables_dir))


def _append_rejects(rejects: DataFrame, rejects_path: str) -> None:
    if not rejects.isEmpty():
        rejects.write.mode("append").parquet(rejects_path)


def ingest_prices(
    spark: SparkSession,
    tables_dir: str,
    history_path: str,
    rejects_path: str,
    layouts: dict[str, Layout] | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Append the observations of every watched snapshot to the history at
    ``history_path``; append the rejected candidates to ``rejects_path``.
    Returns the appended history rows.

    New ids follow the order in which the snapshots arrived. ``layouts`` are
    the shops' page layouts by name, the built-in ones if not given, and
    ``targets`` a watchlist to use in place of the stored one.
    """
    judged = materialize(judged_captures(spark, tables_dir, layouts, targets))
    _append_rejects(pages.rejected_observations(judged), rejects_path)
    accepted = pages.accepted_observations(judged).orderBy("capture_id", "source_scraper")
    return append_observations(spark, accepted, history_path)


def not_yet_ingested(accepted: DataFrame, stored: DataFrame | None) -> DataFrame:
    """One row per accepted ``(url, source_scraper, created_at)`` — from the
    capture with the smallest id — that the stored history does not hold.

    Only stored rows inside the batch's time range and of its URLs can match:
    the range filter reaches the Parquet scan and the URL semi-join runs
    map-side, before the anti-join's shuffle.
    """
    key = ["url", "source_scraper", "created_at"]
    first = accepted.groupBy(*key).agg(
        F.min_by(F.struct("product_name", "product_price"), F.col("capture_id")).alias("v")
    )
    first = first.select("created_at", "v.product_name", "v.product_price", "url", "source_scraper")
    if stored is None:
        return first
    bounds = first.agg(F.min("created_at"), F.max("created_at")).first()
    if bounds[0] is None:
        return first
    window = stored.where(F.col("created_at").between(ntz_literal(bounds[0]), ntz_literal(bounds[1]))).select(*key)
    window = join_checked(window, first.select("url").distinct(), "url", "left_semi")
    return first.join(window, key, "left_anti")


def ingest_incremental(
    spark: SparkSession,
    tables_dir: str,
    history_path: str,
    rejects_path: str,
    layouts: dict[str, Layout] | None = None,
) -> DataFrame:
    """Restart-safe ingest: append only captures the history does not hold yet.

    The history itself records progress: an append is committed atomically,
    so after a stop the next run sees exactly what was stored and appends the
    rest. Rejects already recorded for a capture are not written again. Pages
    that the history or the rejects hold are not parsed again, so after a
    change of a layout, give a new ``rejects_path`` to try rejected ones again.
    """
    stored = read_history(spark, history_path)
    try:
        seen = spark.read.parquet(rejects_path).select("url", "source_scraper", "capture_id")
    except AnalysisException:
        seen = None
    judged = materialize(
        pages.judge_unread(watch_targets(spark, tables_dir), page_captures(spark, tables_dir), stored, seen, layouts)
    )
    rejects = pages.rejected_observations(judged)
    if seen is not None:
        rejects = rejects.join(
            seen, [rejects[c].eqNullSafe(seen[c]) for c in ["url", "source_scraper", "capture_id"]], "left_anti"
        )
    _append_rejects(rejects, rejects_path)
    fresh = not_yet_ingested(pages.accepted_observations(judged), stored)
    return append_observations(spark, fresh, history_path)


def track_prices(
    spark: SparkSession,
    tables_dir: str,
    history_path: str,
    rejects_path: str,
    outbox_path: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    chat_id: str = DEFAULT_CHAT_ID,
    summary_path: str | None = None,
    layouts: dict[str, Layout] | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """The whole run: ingest, report every product of the updated history, and
    replace the outbox partition of ``run_date`` with one alert per product.
    Returns the alerts written.

    With ``summary_path``, the report comes from a stored per-product summary
    that is advanced by the rows appended since its last version, so a daily
    run reads only the new part of the history; without it the whole history
    is summarized.

    A further shop takes part with its layout in ``layouts`` and watch targets
    that name it, either stored or in ``targets``.
    """
    ingest_prices(spark, tables_dir, history_path, rejects_path, layouts, targets)
    history = read_history(spark, history_path)
    if history is None:
        history = spark.createDataFrame([], schemas.PRICE_HISTORY)
        report = build_report(history)
    elif summary_path is not None:
        from pricewatch.plans.maintenance import upsert_summary

        report = report_from_summary(upsert_summary(spark, history_path, summary_path))
    else:
        report = build_report(history)
    alerts = outbox_rows(report, run_date, chat_id)
    return write_outbox(spark, alerts, outbox_path, run_date)


def render_alerts(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The four-line alert text of every reported product."""
    return render(build_report(price_history(spark, tables_dir)), run_date)


def alert_outbox(
    spark: SparkSession,
    tables_dir: str,
    outbox_path: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    chat_id: str = DEFAULT_CHAT_ID,
) -> DataFrame:
    """Write the alerts of the stored history into the outbox partition of ``run_date``."""
    alerts = outbox_rows(build_report(price_history(spark, tables_dir)), run_date, chat_id)
    return write_outbox(spark, alerts, outbox_path, run_date)


def resume_alert_run(
    spark: SparkSession,
    tables_dir: str,
    outbox_path: str,
    run_date: dt.date | None = None,
    chat_id: str = DEFAULT_CHAT_ID,
) -> DataFrame:
    """Finish an interrupted alert run: leave only the alerts in the outbox that were not accepted yet.

    ``run_date`` defaults to the latest in the log of attempts. Returns the
    remaining alerts with the number of failed attempts of each.
    """
    log = alert_log(spark, tables_dir)
    run_date = run_date or log.agg(F.max("run_date")).first()[0] or DEFAULT_RUN_DATE
    due = outbox_rows(build_report(price_history(spark, tables_dir)), run_date, chat_id)
    remaining = materialize(unaccepted_alerts(due, log, run_date))
    write_remaining(remaining.select(*due.columns), outbox_path, run_date)
    return remaining


def suggest_layout_selectors(spark: SparkSession, tables_dir: str, layouts: dict[str, Layout] | None = None) -> DataFrame:
    """Which classes and ids of the stored pages hold a shop's product name and price."""
    return pages.suggest_selectors(watch_targets(spark, tables_dir), page_captures(spark, tables_dir), layouts)


FILTER_USABLE_PAGES_SQL = """
SELECT capture_id, url, fetched_at, status, html FROM page_captures
WHERE html IS NOT NULL AND length(html) > 0 AND (status IS NULL OR status < 400)"""

_REPORT_FOR_ALERTS = """
WITH summary AS (
    SELECT product_name, min(product_price) AS min_price,
           arg_max_null(product_price, (created_at, id)) AS current_price,
           arg_min_null(product_price, (created_at, id)) AS first_price
    FROM price_history GROUP BY product_name),
report AS (
    SELECT product_name, current_price,
        CASE WHEN current_price > min_price THEN
                'O PREÇO AUMENTOU EM R$ ' || CAST(current_price - min_price AS VARCHAR)
                || ' COMPARADO COM O MÍNIMO HISTÓRICO'
             WHEN current_price = min_price AND current_price = first_price THEN 'SEM VARIAÇÃO'
             WHEN current_price = min_price THEN
                'ESTÁ COM MENOR PRECO HISTÓRICO! DESCONTO DE'
                || coalesce(' R$ ' || CAST(first_price - current_price AS VARCHAR), '')
        END AS preco
    FROM summary),
alerts AS (
    SELECT product_name,
           '01/01/2026' || chr(10)
           || replace(replace(replace(product_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || chr(10)
           || '<b>R$' || CAST(current_price AS VARCHAR) || '</b>' || chr(10) || preco AS message
    FROM report WHERE preco IS NOT NULL AND current_price IS NOT NULL)
"""

RENDER_ALERTS_SQL = _REPORT_FOR_ALERTS + "SELECT product_name, message FROM alerts"

ALERT_OUTBOX_SQL = (
    _REPORT_FOR_ALERTS
    + "SELECT 'price-alerts' AS chat_id, 'HTML' AS parse_mode, product_name, message, DATE '2026-01-01' AS run_date FROM alerts"
)

RESUME_ALERT_RUN_SQL = (
    _REPORT_FOR_ALERTS
    + """,
latest AS (SELECT coalesce(max(run_date), DATE '2026-01-01') AS run_date FROM alert_log),
tried AS (
    SELECT product_name, count(*) AS attempts, count(*) FILTER (error IS NULL) AS accepted
    FROM alert_log JOIN latest USING (run_date) GROUP BY product_name)
SELECT 'price-alerts' AS chat_id, 'HTML' AS parse_mode, a.product_name,
       strftime(run_date, '%d/%m/%Y') || substr(message, 11) AS message, run_date, coalesce(attempts, 0) AS failed_attempts
FROM alerts a CROSS JOIN latest LEFT JOIN tried t ON t.product_name = a.product_name
WHERE coalesce(accepted, 0) = 0"""
)


def _page_title(html: str) -> tuple[str | None, str | None]:
    """Example code layout: the document title without its ' | shop' suffix, and
    the first price element of either built-in layout."""
    from pricewatch.functions.html import select_text

    title, _ = select_text(html, Layout(name="_title", title=Select(tag="title"), price=Select(tag="title")))
    if title is not None and " | " in title:
        title = title.rsplit(" | ", 1)[0]
    _, price = select_text(html, BUILTIN_LAYOUTS["id_layout"])
    if price is None:
        _, price = select_text(html, BUILTIN_LAYOUTS["class_layout"])
    return title, price


# A layout given as code: it reads pages of either shop from the document title.
TITLE_TAG_LAYOUT = Layout(
    name="title_tag_layout",
    title=None,
    price=None,
    text_mode="text_content",
    price_rule="whole",
    code=_page_title,
)


# The class layout, but for a price element that may carry its two classes in any order and others among them.
LOOSE_CLASS_LAYOUT = dataclasses.replace(
    BUILTIN_LAYOUTS["class_layout"],
    price=Select(tag="span", no_class=True, within=Select(tag="div", class_token="ps-dell-price ps-simplified")),
)


def layout_change_preview(
    spark: SparkSession,
    tables_dir: str,
    present: Layout = BUILTIN_LAYOUTS["class_layout"],
    proposed: Layout = LOOSE_CLASS_LAYOUT,
) -> DataFrame:
    """Every stored page that a changed layout would read differently, before it goes live."""
    return pages.compare_layouts(watch_targets(spark, tables_dir), page_captures(spark, tables_dir), present, proposed)


def apply_layout(targets: DataFrame, captures: DataFrame, layout: Layout) -> DataFrame:
    """Observation rows from the usable, distinct snapshots of every watched URL
    read with ``layout``: the same rows ``build_observations`` gives for the
    built-in layouts, with ``source_scraper`` set to the layout's name."""
    urls = pages.watched_pairs(targets).select("url").distinct()
    matched = pages.spread(join_checked(captures, urls, "url"), captures.count())
    tagged = matched.withColumn("source_scraper", F.lit(layout.name))
    judged = pages.judge_matched(tagged, {layout.name: layout}).dropDuplicates(["capture_id"])
    return pages.build_observations(judged)


def extract_custom_layout(spark: SparkSession, tables_dir: str, layout: Layout = TITLE_TAG_LAYOUT) -> DataFrame:
    """Read the watched snapshots with a caller-supplied layout (selectors or code)."""
    return apply_layout(watch_targets(spark, tables_dir), page_captures(spark, tables_dir), layout)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations from snapshots and from extractor batches stacked by column
    name; columns a batch lacks are NULL and every row is kept."""
    from pricewatch.plans.batches import validate_observations

    from_pages = build_observations(spark, tables_dir)
    from_batches = validate_observations(spark, tables_dir)
    stacked = from_pages.unionByName(from_batches, allowMissingColumns=True)
    return stacked.select(
        "capture_id", "extract_id", "created_at", "product_name", "product_price", "url", "source_scraper"
    )
