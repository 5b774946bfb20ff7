"""Summaries and customer records against their SQL, on clean and odd tables, and their own laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimkit.plans import customers, summaries
from dimkit.plans.store import Landed, Star
from dimkit.session import new_run_dir
from tests.oracle import assert_same, duck

CASES = [
    (summaries.sales_summary_cube, summaries.SALES_SUMMARY_CUBE_SQL),
    (summaries.composer_royalties, summaries.COMPOSER_ROYALTIES_SQL),
    (customers.customer_master, customers.CUSTOMER_MASTER_SQL),
    (customers.customer_erasure, customers.CUSTOMER_ERASURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, sf_odd, job, sql):
    for source in (sf_small, sf_odd):
        assert_same(job(spark, source), duck(sql, source))


def test_royalties_are_rounded_once(spark):
    day = dt.date(2024, 1, 1)
    sales = spark.createDataFrame(
        [(1, day, 1, Decimal("0.01")), (2, day, 1, Decimal("0.01")), (3, day, 2, Decimal("-0.01")),
         (4, day, 1, Decimal("1.00")), (5, day, 1, Decimal("0.50"))],
        "track_id long, quarter date, lines long, amount decimal(31,2)")
    tracks = spark.createDataFrame(
        [(1, "A, B ,A,"), (2, "A,C,D"), (3, ",".join("ABCDEFGHIJKLMNOPQRST")), (4, " , "), (5, None)],
        "track_id long, composer string")
    got = {r.composer: (r.tracks, r.lines, r.royalty_base)
           for r in summaries.royalties(sales, summaries.composers_of(tracks)).collect()}
    # A: 0.01/2 + 0.01/3 - 0.01/20
    assert got["A"] == (3, 4, Decimal("0.007833"))
    assert got["B"] == (2, 3, Decimal("0.004500")) and got["T"] == (1, 2, Decimal("-0.000500"))
    assert got[None] == (2, 2, Decimal("1.500000"))


def test_halves_round_away_from_zero(spark):
    day = dt.date(2024, 1, 1)
    names = [",".join(f"{k}" for k in range(n)) for n in (32, 3, 6)]
    tracks = spark.createDataFrame(list(enumerate(names)), "track_id long, composer string")
    for sign in (1, -1):
        # 0.01/32 = 0.0003125, and 0.02/3 + 0.02/6 = 0.01 exactly.
        sales = spark.createDataFrame([(0, day, 1, sign * Decimal("0.01")), (1, day, 1, sign * Decimal("0.02")),
                                       (2, day, 1, sign * Decimal("0.02"))],
                                      "track_id long, quarter date, lines long, amount decimal(31,2)")
        rows = summaries.royalties(sales, summaries.composers_of(tracks)).filter("composer = '0'").collect()
        assert [r.royalty_base for r in rows] == [sign * Decimal("0.010313")]


def test_erasing_twice_equals_once_and_keeps_every_row(spark, sf_odd):
    run = new_run_dir(spark, "erase_test")
    star = Star(spark, sf_odd)
    customers.erase_deleted_customers(spark, star.customer_dim, star.landed, f"{run}/once")
    once = Landed(spark, f"{run}/once")
    history = spark.read.parquet(f"{run}/once/customer_dim")
    customers.erase_deleted_customers(spark, history.drop("is_erased"), once, f"{run}/twice")
    for table in ("customer_snapshot.parquet", "invoice.parquet", "customer_dim"):
        a, b = (spark.read.parquet(f"{run}/{turn}/{table}") for turn in ("once", "twice"))
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()
    assert once.invoice.count() == star.landed.invoice.count()
    deleted = customers.deleted_customers(star.landed.customer_snapshot)
    assert not deleted.isEmpty()
    left = once.customer_snapshot.join(deleted, "customer_id", "left_semi")
    assert left.filter(F.coalesce(*customers.PERSONAL_SNAPSHOT).isNotNull()).isEmpty()
    assert not left.filter("country is not null").isEmpty()
