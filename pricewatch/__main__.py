"""Run a read-only job over a tables directory and write its result as Parquet.

    python -m pricewatch price_report /data/tables /data/out/price_report
    spark-submit --py-files pricewatch.zip pricewatch/__main__.py price_report ...   (on a cluster)

Jobs that write tables of their own (ingest, track, alert outbox, dedupe,
streams) take more paths and are called from Python; see the README.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pricewatch.plans import batches, crawl, identity, ingest, insights, maintenance, report, series, stats
from pricewatch.session import apply_recommended_conf

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (report, ["price_report", "price_summary", "classify_price", "price_deltas", "price_verdict",
                  "rank_latest", "rank_cheapest", "rank_earliest", "current_observations",
                  "price_report_as_of", "url_price_summary", "history_scan", "history_sql"]),
        (batches, ["tag_source", "parse_currency_prices", "parse_whole_prices", "validate_observations",
                   "rejected_extracts", "assign_ids"]),
        (ingest, ["watchlist_pages", "filter_usable_pages", "extract_class_layout", "extract_id_layout",
                  "extract_custom_layout", "build_observations", "rejected_observations", "union_batches",
                  "render_alerts"]),
        (maintenance, ["history_constraint_check", "validate_watch_targets"]),
        (crawl, ["latest_usable_capture", "stale_watch_targets", "watch_target_status", "reject_rates_daily",
                 "crawl_runs", "heavy_hitter_urls_approx", "url_canonical_pairs", "layout_break_detection"]),
        (series, ["price_changes", "record_low_events", "daily_price_series", "price_series_gapfill",
                  "title_changes_by_url", "title_variant_groups", "product_price_index"]),
        (insights, ["most_observed_products", "biggest_discounts", "discount_threshold_alerts",
                    "status_changes_between_runs", "cheapest_source_now", "source_coverage", "alert_news_only"]),
        (stats, ["price_volatility", "price_scale_errors", "price_quantiles_approx", "distinct_products_approx",
                 "price_trend_fit", "price_forecast"]),
        (identity, ["product_identity_components", "product_title_matching"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pricewatch", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="Parquet folder to write the result to (must not exist)")
    args = parser.parse_args(argv)
    session = spark or SparkSession.builder.appName(f"pricewatch-{args.job}").getOrCreate()
    apply_recommended_conf(session)
    JOBS[args.job](session, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
