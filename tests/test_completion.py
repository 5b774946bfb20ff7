"""When invoices are complete: made-up headers and lines that land in awkward orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dimkit.streaming.completion import completion

A, B, C = (dt.date(2024, month, 1) for month in (1, 2, 3))


def test_states_over_time(spark):
    headers = spark.createDataFrame(
        [(1, A, Decimal(3)), (1, A, Decimal(3)),
         # The corrected total undoes completeness; a missing one does too.
         (2, A, Decimal(3)), (2, C, Decimal(4)), (3, A, Decimal(3)), (3, B, None),
         (4, B, Decimal(5)), (5, A, Decimal(0)), (6, A, Decimal(2)), (7, A, Decimal(2))],
        "invoice_id long, extract_date date, total decimal(10,2)")
    lines = spark.createDataFrame(
        [(10, A, 1, Decimal(1)), (10, A, 1, Decimal(1)), (11, B, 1, Decimal(2)),
         (20, A, 2, Decimal(3)), (30, A, 3, Decimal(3)),
         # Landed before its header.
         (40, A, 4, Decimal(5)),
         # No quantity; then a line that moves from invoice 6 to invoice 7.
         (50, A, 5, None), (60, A, 6, Decimal(2)), (60, C, 7, Decimal(2)), (90, A, 99, Decimal(1))],
        "invoice_line_id long, extract_date date, invoice_id long, line_amount decimal(21,2)")
    got = {r.invoice_id: (r.first_landed, r.complete_on, r.is_complete) for r in completion(headers, lines).collect()}
    assert got == {1: (A, B, "Y"), 2: (A, A, "N"), 3: (A, A, "N"), 4: (B, B, "Y"), 5: (A, None, "N"),
                   6: (A, A, "N"), 7: (A, C, "Y")}
