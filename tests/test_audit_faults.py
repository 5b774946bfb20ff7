"""The audits report faults put into small tables made up for these tests."""

from __future__ import annotations

from dimkit.operators.scd2 import Scd2Spec
from dimkit.plans.audits import key_audit
from dimkit.plans.dimensions import history_audit

FACT = "invoice_line_id long, customer_key long, artist_key long, date_key int"


def test_key_audit_counts_each_fault(spark):
    days = spark.createDataFrame([(20240101,), (20240102,), (20240102,)], "date_key int")
    minutes = spark.createDataFrame([(0,), (None,)], "time_key int")
    customers = spark.createDataFrame([(1, 10, "Y"), (2, 10, "Y"), (3, 11, "N")],
                                      "customer_key long, customer_id long, is_active string")
    artists = spark.createDataFrame([(1, 20, "N"), (2, 20, "Y")],
                                    "artist_key long, artist_id long, is_current string")
    fact = spark.createDataFrame(
        [(1, 1, 1, 20240101), (1, 9, 1, 20240101), (2, None, 2, 20240102), (3, 2, 7, 20250101)],
        FACT)
    found = {(r["check_name"], r["table_name"]): r["violations"]
             for r in key_audit(days, minutes, customers, artists, fact).collect()}
    assert {k: n for k, n in found.items() if n} == {
        ("duplicate_key", "date_dim.date_key"): 2,
        ("null_key", "time_dim.time_key"): 1,
        ("duplicate_key", "sales_fact.invoice_line_id"): 2,
        ("orphan_key", "sales_fact.customer_key"): 2,
        ("orphan_key", "sales_fact.artist_key"): 1,
        ("orphan_key", "sales_fact.date_key"): 1,
        ("current_not_one", "customer_dim.customer_id"): 2,
    }


def test_history_audit_counts_each_fault(spark):
    rows = [
        (1, "2024-01-01", "2024-02-01", "N"), (1, "2024-03-01", None, "Y"),   # gap
        (2, "2024-01-01", "2024-03-01", "N"), (2, "2024-02-01", None, "Y"),   # overlap
        (3, "2024-02-01", "2024-01-01", "N"),                                 # ends before it starts
        (4, "2024-01-01", None, "N"),                                         # expired but open
        (5, "2024-01-01", "2024-02-01", "Y"), (5, "2024-02-01", None, "Y"),   # closed but current
        (6, "2024-01-01", "2024-02-01", "N"), (6, "2024-02-01", None, "Y"),   # sound
    ]
    dim = spark.createDataFrame(rows, "id long, s string, e string, is_current string") \
        .selectExpr("id", "date(s) AS eff_start_date", "date(e) AS eff_end_date", "is_current")
    found = {r["check_name"]: r["violations"]
             for r in history_audit(dim, Scd2Spec(key="id", tracked=()), "d").collect()}
    assert found == {"overlap": 1, "gap": 1, "bad_interval": 1, "open_expired": 1,
                     "closed_current": 1, "not_last_current": 1}
