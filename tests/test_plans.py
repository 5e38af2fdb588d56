"""Physical plan shapes: one exchange for the summaries, filters in the scan,
a broadcast watchlist, and no cross or nested-loop joins anywhere."""

import pytest

from pricewatch.plans import identity, ingest, insights, report, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [report.price_report, report.price_summary, report.classify_price, report.price_verdict,
     series.daily_price_series, insights.status_changes_between_runs, insights.cheapest_source_now,
     ],
)
def test_summaries_are_one_hash_aggregate(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "Python" not in plan


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(report.price_report(spark, sf001))
    assert "ReadSchema: struct<id:bigint,created_at:timestamp_ntz,product_name:string,product_price:int>" in plan


def test_as_of_filter_reaches_the_scan(spark, sf001):
    plan = _plan(report.price_report_as_of(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), LessThanOrEqual(created_at" in plan


def test_page_jobs_filter_at_scan_and_broadcast_watchlist(spark, sf001):
    plan = _plan(ingest.extract_class_layout(spark, sf001))
    assert "IsNotNull(html)" in plan
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "job",
    [ingest.watchlist_pages, ingest.rejected_observations,
     series.price_changes, series.title_variant_groups,
     identity.product_title_matching,
     report.rank_latest],
)
def test_no_cross_or_nested_loop_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_gapfill_reads_the_history_once_without_joins(spark, sf001):
    plan = _plan(series.price_series_gapfill(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_sliced_windows_read_buckets_without_another_shuffle(spark, sf001):
    plan = _plan(report.rank_latest(spark, sf001))
    assert "Bucketed: true" in plan
    assert "Exchange rangepartitioning" not in plan
