import pytest

from pricewatch.plans import report
from tests.oracle import assert_same_rows

CASES = [
    (report.price_summary, report.PRICE_SUMMARY_SQL),
    (report.classify_price, report.CLASSIFY_PRICE_SQL),
    (report.price_deltas, report.PRICE_DELTAS_SQL),
    (report.price_verdict, report.PRICE_VERDICT_SQL),
    (report.price_report, report.PRICE_REPORT_SQL),
    (report.rank_latest, report.RANK_LATEST_SQL),
    (report.rank_cheapest, report.RANK_CHEAPEST_SQL),
    (report.rank_earliest, report.RANK_EARLIEST_SQL),
    (report.current_observations, report.CURRENT_OBSERVATIONS_SQL),
    (report.price_report_as_of, report.PRICE_REPORT_AS_OF_SQL),
    (report.url_price_summary, report.URL_PRICE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_jobs_match_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0
