"""Sales reports and fact jobs against their SQL statements."""

from __future__ import annotations

import re

import pytest

from dimkit.plans import reports as r
from dimkit.plans import sales as s
from tests.oracle import assert_same, duck

CASES = [
    (s.sales_fact_line_grain, s.SALES_FACT_LINE_GRAIN_SQL),
    (s.sales_fact_load, s.SALES_FACT_LOAD_SQL),
    (s.fact_rejected_lines, s.FACT_REJECTED_LINES_SQL),
    (r.star_latest_sales, r.STAR_LATEST_SALES_SQL),
    (r.calendar_rollup_weekday, r.CALENDAR_ROLLUP_WEEKDAY_SQL),
    (r.weekend_vs_weekday, r.WEEKEND_VS_WEEKDAY_SQL),
    (r.daily_revenue_moving_average, r.DAILY_REVENUE_MOVING_AVERAGE_SQL),
    (r.running_revenue_monthly, r.RUNNING_REVENUE_MONTHLY_SQL),
    (r.sales_by_genre_month, r.SALES_BY_GENRE_MONTH_SQL),
    (r.genre_year_over_year, r.GENRE_YEAR_OVER_YEAR_SQL),
    (r.sales_by_artist_year, r.SALES_BY_ARTIST_YEAR_SQL),
    (r.top_artists_per_year, r.TOP_ARTISTS_PER_YEAR_SQL),
    (r.top_tracks, r.TOP_TRACKS_SQL),
    (r.sales_by_hour, r.SALES_BY_HOUR_SQL),
    (r.point_in_time_customer, r.POINT_IN_TIME_CUSTOMER_SQL),
    (r.point_in_time_artist, r.POINT_IN_TIME_ARTIST_SQL),
    (r.revenue_by_customer_version, r.REVENUE_BY_CUSTOMER_VERSION_SQL),
    (r.support_rep_revenue, r.SUPPORT_REP_REVENUE_SQL),
    (r.sales_by_quarter_country, r.SALES_BY_QUARTER_COUNTRY_SQL),
    (r.customer_lifetime_value, r.CUSTOMER_LIFETIME_VALUE_SQL),
    (r.customer_rfm, r.CUSTOMER_RFM_SQL),
    (r.monthly_active_customers, r.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (r.cohort_retention, r.COHORT_RETENTION_SQL),
    (r.basket_size_distribution, r.BASKET_SIZE_DISTRIBUTION_SQL),
    (r.invoice_total_reconcile, r.INVOICE_TOTAL_RECONCILE_SQL),
    (r.fact_source_reconciliation, r.FACT_SOURCE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, sf_odd, job, sql):
    assert_same(job(spark, sf_odd), duck(sql, sf_odd))


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_matches_sql_on_small(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), duck(sql, sf_small))


def test_calendar_rollup_keeps_all_revenue(spark, sf_odd):
    from pyspark.sql import functions as F
    from dimkit.plans.store import Star
    total = Star(spark, sf_odd).fact.agg(F.sum("line_amount")).first()[0]
    rolled = r.calendar_rollup_weekday(spark, sf_odd).agg(F.sum("revenue")).first()[0]
    assert total == rolled


@pytest.mark.parametrize("job", [r.sales_by_genre_month, r.genre_year_over_year], ids=lambda job: job.__name__)
def test_lines_are_not_sorted_to_sum_them_by_genre(spark, sf_odd, job):
    plan = job(spark, sf_odd)._jdf.queryExecution().executedPlan().toString()
    sums = re.findall(r"(\w+)\(keys=\[[^]]*\bgenre_id#[^]]*\], functions=\[[^]]*sum", plan)
    assert sums and set(sums) == {"HashAggregate"}
