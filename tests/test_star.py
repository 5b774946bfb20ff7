"""The star's dimensions and facts against independently written SQL."""

from __future__ import annotations

import pytest

from dimkit.plans import dimensions, sales, store
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_line_fact_matches_sql(spark, folder, request):
    src = request.getfixturevalue(folder)
    star = store.Star(spark, src)
    assert_same(star.fact, duck(sales.SALES_FACT_LINE_GRAIN_SQL, src))


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_fact_plus_rejects_equal_lines(spark, folder, request):
    src = request.getfixturevalue(folder)
    star = store.Star(spark, src)
    n_lines = star.lines.count()
    assert star.fact.count() + star.rejected.count() == n_lines
    assert star.rejected.select("invoice_line_id").distinct().count() == star.rejected.count()


def test_incremental_history_equals_backfill(spark, sf_odd):
    star = store.Star(spark, sf_odd)
    per_load = dimensions.customer_dim_scd2(spark, sf_odd)
    assert_same(per_load, star.customer_dim.toPandas())
    per_load_a = dimensions.artist_dim_scd2(spark, sf_odd)
    assert_same(per_load_a, star.artist_dim.toPandas())
