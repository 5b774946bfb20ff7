"""Stream state against files that arrive late or again (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from dimkit.sources.catalog import INVOICE, INVOICE_LINE
from dimkit.streaming.ingest import HeaderUpsert
from dimkit.streaming.revenue import DailyTopTracks

DAY1, DAY2, DAY3 = (dt.date(2024, 5, d) for d in (1, 2, 3))


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _header(invoice_id, day, extract, **more):
    return {"invoice_id": invoice_id, "invoice_date": dt.datetime.combine(day, dt.time(9)),
            "extract_date": extract, **more}


def _line(line_id, invoice_id, track_id, extract):
    return {"invoice_line_id": line_id, "invoice_id": invoice_id, "track_id": track_id,
            "extract_date": extract}


def test_lines_count_once_their_header_lands(spark, tmp_path):
    early = _rows(spark, INVOICE.schema, [_header(1, DAY1, DAY1)])
    both = _rows(spark, INVOICE.schema, [_header(1, DAY1, DAY1), _header(2, DAY1, DAY3)])
    out = str(tmp_path / "top")
    DailyTopTracks(spark, out, early)(_rows(spark, INVOICE_LINE.schema, [
        _line(1, 1, 7, DAY1), _line(2, 2, 8, DAY1), _line(3, 2, 8, DAY1)]), 0)
    assert [tuple(r) for r in DailyTopTracks(spark, out, early).top().collect()] == [(DAY1, 1, 7, 1)]

    # Line 1 lands again with another track, and the header of invoice 2 arrives.
    job = DailyTopTracks(spark, out, both)
    job(_rows(spark, INVOICE_LINE.schema, [_line(1, 1, 9, DAY2)]), 1)
    assert sorted(tuple(r) for r in job.top().collect()) == [(DAY1, 1, 8, 2), (DAY1, 2, 9, 1)]


def test_header_table_keeps_latest_values_in_any_order_of_arrival(spark, tmp_path):
    job = HeaderUpsert(spark, str(tmp_path / "headers"))
    job(_rows(spark, INVOICE.schema, [_header(1, DAY1, DAY2, billing_city="new"),
                                      _header(2, DAY1, DAY2, billing_city="other")]), 0)
    job(_rows(spark, INVOICE.schema, [_header(1, DAY1, DAY1, billing_city="old")]), 1)
    got = {r["invoice_id"]: (r["billing_city"], r["extract_date"], r["first_extract"])
           for r in job.table().collect()}
    assert got == {1: ("new", DAY2, DAY1), 2: ("other", DAY2, DAY2)}
