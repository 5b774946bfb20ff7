"""Lineage of the stored fact, restated months and the invoice-grain fact."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dimkit.plans import invoices, lineage
from dimkit.plans.store import Landed, Star
from dimkit.plans.warehouse import Warehouse, load_dates_of
from dimkit.session import new_run_dir
from tests.oracle import assert_same, duck


def test_stamps_match_sql_and_survive_reruns(spark, sf_odd):
    landed = Landed(spark, sf_odd)
    root, dates = new_run_dir(spark, "lineage"), load_dates_of(landed)
    warehouse = Warehouse(spark, root, landed)
    for d in dates:
        warehouse.run_load(d)
    stored = warehouse.fact(lineage=True)
    want = duck(lineage.FACT_LINEAGE_SQL, sf_odd)
    assert_same(lineage.trace_fact(stored, landed.invoice, landed.invoice_line), want)
    assert_same(lineage.restatements(warehouse.fact()), duck(lineage.REVENUE_RESTATEMENT_SQL, sf_odd))

    # A later run of the last load, at another time, changes no stamp.
    Warehouse(spark, root, landed, loaded_at=lambda d: dt.datetime(2031, 1, 1, 4, 5)).run_load(dates[-1])
    assert_same(lineage.trace_fact(warehouse.fact(lineage=True), landed.invoice, landed.invoice_line), want)


def test_rows_carry_the_load_time_given(spark, sf_small):
    landed = Landed(spark, sf_small)
    warehouse = Warehouse(spark, new_run_dir(spark, "stamps"), landed,
                          loaded_at=lambda d: dt.datetime.combine(d, dt.time(23, 15)))
    dates = load_dates_of(landed)[:2]  # the first load holds no sales
    for d in dates:
        warehouse.run_load(d)
    for rows, day in ((warehouse.fact(lineage=True), "loaded_on"),
                      (warehouse.dimension("customer_dim", dates[-1]), "eff_start_date")):
        stamps = rows.select(day, "date_to_warehouse").distinct().collect()
        assert stamps and all(stamp == dt.datetime.combine(d, dt.time(23, 15)) for d, stamp in stamps)


def test_months_without_amounts_and_late_additions(spark):
    one, two = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    fact = spark.createDataFrame([(20240105, one, None), (20240131, two, Decimal("2.50")), (20240131, two, None),
                                  (20240201, two, Decimal("1.00"))],
                                 "date_key int, loaded_on date, line_amount decimal(21,2)")
    got = {(r.month, r.loaded_on): (r.lines_added, r.revenue_added, r.revenue_known, r.restated)
           for r in lineage.restatements(fact).collect()}
    january, nothing = dt.date(2024, 1, 1), Decimal("0.00")
    assert got == {(january, one): (1, nothing, nothing, "N"),
                   (january, two): (2, Decimal("2.50"), Decimal("2.50"), "Y"),
                   (dt.date(2024, 2, 1), two): (1, Decimal("1.00"), Decimal("1.00"), "N")}


def test_invoice_fact_matches_sql_and_reloads_add_nothing(spark, sf_small, sf_odd):
    for source in (sf_small, sf_odd):
        star, run = Star(spark, source), new_run_dir(spark, "invoices")
        paths = f"{run}/fact", f"{run}/rejected"
        assert_same(invoices.load_invoice_fact(spark, star, *paths), duck(invoices.INVOICE_FACT_LOAD_SQL, source))
        again = invoices.load_invoice_fact(spark, star, *paths)
        rejected = spark.read.parquet(paths[1])
        assert again.count() == again.select("invoice_id").distinct().count()
        assert again.count() + rejected.count() == star.landed.invoice.select("invoice_id").distinct().count()
        assert rejected.filter(F.col("reason").isNull()).isEmpty()
