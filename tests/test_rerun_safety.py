"""Reruns, replays and partition rewrites never duplicate rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dimkit.plans import sales
from dimkit.plans.store import Star
from dimkit.session import new_run_dir
from dimkit.sources.catalog import INVOICE, read_landed
from dimkit.streaming.ingest import HeaderUpsert, LineIngest
from dimkit.streaming.revenue import DailyRevenue


def test_line_fact_reload_adds_nothing(spark, sf_small):
    run = new_run_dir(spark, "reload")
    star = Star(spark, sf_small)
    first = sales.load_line_fact(spark, star, f"{run}/fact", f"{run}/rejected").count()
    second = sales.load_line_fact(spark, star, f"{run}/fact", f"{run}/rejected").count()
    assert first == second == star.fact.count()


def test_replayed_batches_are_idempotent(spark, sf_small):
    run = new_run_dir(spark, "replay")
    lines = read_landed(spark, sf_small, "invoice_line")
    job = LineIngest(spark, f"{run}/lines")
    job(lines, 0)
    job(lines, 0)
    job(lines, 1)
    assert job.table().count() == lines.select("invoice_line_id").distinct().count()

    headers = read_landed(spark, sf_small, "invoice")
    upsert = HeaderUpsert(spark, f"{run}/headers")
    upsert(headers, 0)
    upsert(headers, 0)
    assert upsert.table().count() == headers.select("invoice_id").distinct().count()


def test_late_rows_go_to_side_table(spark):
    # Three made-up headers: the third arrives in a later batch, too old.
    schema = INVOICE.schema
    rows = [(1, 1, dt.datetime(2022, 3, 1), None, None, None, None, None, Decimal('10'), dt.date(2022, 4, 1)),
            (2, 1, dt.datetime(2022, 3, 20), None, None, None, None, None, Decimal('5'), dt.date(2022, 4, 1)),
            (3, 1, dt.datetime(2022, 3, 2), None, None, None, None, None, Decimal('7'), dt.date(2022, 5, 1)),
            (1, 1, dt.datetime(2022, 3, 1), None, None, None, None, None, Decimal('99'), dt.date(2022, 5, 1))]
    df = spark.createDataFrame(rows, schema)
    job = DailyRevenue(spark, new_run_dir(spark, "late"), dt.timedelta(days=7))
    job(df.filter("extract_date = DATE'2022-04-01'"), 0)
    job(df.filter("extract_date = DATE'2022-05-01'"), 1)
    assert [r["invoice_id"] for r in job.late_rows().collect()] == [3]
    got = {r["day"]: (r["invoices"], float(r["revenue"])) for r in job.result().collect()}
    assert got == {dt.date(2022, 3, 1): (1, 10.0), dt.date(2022, 3, 20): (1, 5.0)}
