"""Rows of a file that arrives after its load are still loaded."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dimkit.operators.scd2 import Scd2Spec, apply_load
from dimkit.plans.store import Landed, customer_dim
from dimkit.plans.warehouse import Warehouse, keep_keys, load_dates_of
from dimkit.streaming.loads import FactLoad, stream_snapshot_apply


def test_second_half_of_an_extract_is_not_lost(spark, sf_small, tmp_path):
    source = tmp_path / "landed"
    source.mkdir()
    for name in os.listdir(sf_small):
        if name != "invoice_line.parquet":
            (source / name).symlink_to(os.path.join(sf_small, name))
    lines = spark.read.parquet(f"{sf_small}/invoice_line.parquet")
    first, second = load_dates_of(Landed(spark, sf_small))[:2]
    late = (F.col("extract_date") == F.lit(second)) & (F.col("invoice_line_id") % 2 == 0)
    target = str(source / "invoice_line.parquet")
    lines.filter(~late).write.parquet(target)
    root = str(tmp_path / "star")
    warehouse = Warehouse(spark, root, Landed(spark, str(source)))
    warehouse.run_load(first)
    warehouse.run_load(second)
    before = warehouse.fact().count()

    lines.filter(late).write.mode("append").parquet(target)
    # The late file announces the earlier of the two dates as well.
    FactLoad(warehouse)(spark.createDataFrame([(first,), (second,)], "load_date date"), 1)
    rejected = warehouse.waiting_lines()
    stored = warehouse.fact().select("invoice_line_id")
    due = lines.filter(F.col("extract_date") <= F.lit(second)).select("invoice_line_id").distinct()
    assert stored.count() > before
    assert stored.count() == stored.distinct().count()
    assert due.exceptAll(stored.unionByName(rejected.select("invoice_line_id"))).isEmpty()


def _land(spark, source, target, table, rows):
    spark.read.parquet(f"{source}/{table}.parquet").filter(rows) \
         .write.mode("append").parquet(f"{target}/{table}.parquet")


def test_late_snapshot_files_change_the_dimension_as_if_on_time(spark, sf_small, tmp_path):
    first, second, third = load_dates_of(Landed(spark, sf_small))[:3]
    landing, target = str(tmp_path / "landed"), f"{tmp_path}/landed/customer_snapshot.parquet"
    half = F.col("customer_id") % 2 == 0
    arrivals = [F.col("load_date") == F.lit(first), (F.col("load_date") == F.lit(third)) & half,
                F.col("load_date") == F.lit(second), (F.col("load_date") == F.lit(third)) & ~half]
    for rows in arrivals:
        _land(spark, sf_small, landing, "customer_snapshot", rows)
        got = stream_snapshot_apply(spark, target, str(tmp_path / "dim"), str(tmp_path / "seen"))
    want = customer_dim(Landed(spark, landing))
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).isEmpty()


def _load_two(spark, source, tmp_path, late):
    """A warehouse after two loads without the ``late`` rows, which land afterwards."""
    first, second = load_dates_of(Landed(spark, source))[:2]
    landing = str(tmp_path / "landed")
    dates = {"customer_snapshot": "load_date", "artist_snapshot": "load_date",
             "invoice": "extract_date", "invoice_line": "extract_date"}
    for table in ("album", "track", "genre", *dates):
        due = F.col(dates[table]) <= F.lit(second) if table in dates else F.lit(True)
        _land(spark, source, landing, table, due & ~late.get(table, F.lit(False)))
    warehouse = Warehouse(spark, str(tmp_path / "star"), Landed(spark, landing))
    warehouse.run_load(first)
    warehouse.run_load(second)
    before = warehouse.fact().collect(), warehouse.dimension("customer_dim", second).collect()
    for table, rows in late.items():
        _land(spark, source, landing, table, (F.col(dates[table]) <= F.lit(second)) & rows)
    FactLoad(warehouse)(spark.createDataFrame([(first,), (second,)], "load_date date"), 1)
    on_time = Warehouse(spark, str(tmp_path / "on_time"), Landed(spark, landing))
    on_time.run_load(first)
    on_time.run_load(second)
    return second, warehouse, on_time, *before


def test_late_snapshot_files_change_no_key_and_no_stored_fact(spark, sf_small, tmp_path):
    late = {"customer_snapshot": F.col("customer_id") % 2 == 0, "artist_snapshot": F.col("artist_id") % 3 == 0}
    second, warehouse, on_time, facts, customers = _load_two(spark, sf_small, tmp_path, late)
    for name, key in (("customer_dim", "customer_key"), ("artist_dim", "artist_key")):
        got, want = warehouse.dimension(name, second), on_time.dimension(name, second)
        assert got.count() == want.count() == got.select(key).distinct().count()
        assert got.drop(key).exceptAll(want.drop(key)).isEmpty()
    keys = {(r.customer_id, r.eff_start_date): r.customer_key
            for r in warehouse.dimension("customer_dim", second).collect()}
    assert all(keys[r.customer_id, r.eff_start_date] == r.customer_key for r in customers)
    stored = {r.invoice_line_id: r for r in warehouse.fact().collect()}
    assert all(stored[r.invoice_line_id] == r for r in facts) and len(stored) > len(facts)
    assert set(stored) == {r.invoice_line_id for r in on_time.fact().collect()}


def test_late_headers_load_their_lines_on_a_rerun(spark, sf_small, tmp_path):
    late = {"invoice": F.col("invoice_id") % 2 == 0}
    _, warehouse, on_time, facts, _ = _load_two(spark, sf_small, tmp_path, late)
    stored = {r.invoice_line_id: r for r in warehouse.fact().collect()}
    assert all(stored[r.invoice_line_id] == r for r in facts) and len(stored) > len(facts)
    assert set(stored) == {r.invoice_line_id for r in on_time.fact().collect()}


def test_a_load_reads_no_line_file_that_an_earlier_one_finished_with(spark, sf_small, tmp_path):
    # No sales have landed by the first date.
    dates = load_dates_of(Landed(spark, sf_small))[1:4]
    landing = str(tmp_path / "landed")
    for table in ("album", "track", "genre", "customer_snapshot", "artist_snapshot", "invoice"):
        _land(spark, sf_small, landing, table, F.lit(True))
    for k, d in enumerate(dates):
        before = set(Landed(spark, landing).invoice_line.inputFiles()) if k else set()
        _land(spark, sf_small, landing, "invoice_line", F.col("extract_date") == F.lit(d))
        warehouse = Warehouse(spark, str(tmp_path / "star"), Landed(spark, landing))
        unread = set(warehouse._unread_lines().inputFiles())
        assert unread == set(warehouse.landed.invoice_line.inputFiles()) - before != set()
        warehouse.run_load(d)
    assert warehouse._unread_lines() is None


def test_a_version_that_starts_earlier_keeps_its_key(spark):
    d1, d2, d3 = (dt.date(2024, month, 1) for month in (1, 2, 3))
    spec = Scd2Spec(key="id", tracked=("name",), lineage=False)

    def load(dim, rows, day):
        return apply_load(dim, spark.createDataFrame(rows, "id long, name string"), spec, day).checkpoint()

    one = load(None, [(1, "a"), (2, "a"), (3, "a")], d1)
    latest = load(one, [(1, "b"), (2, "b"), (3, "b"), (4, "x")], d3)
    keys = {(r.id, r.name): r.surrogate_key for r in latest.collect()}
    # Rows of the second load arrive late: the first customer's name is the later one already.
    again = keep_keys(load(one, [(1, "b"), (2, "c"), (5, "y")], d2), latest, spec, d2).checkpoint()
    final = keep_keys(load(again, [(1, "b"), (2, "b"), (3, "b"), (4, "x")], d3), latest, spec, d3)
    got = {(r.id, r.name): (r.surrogate_key, r.eff_start_date) for r in final.collect()}
    assert {k: got[k][0] for k in keys} == keys and len({key for key, _ in got.values()}) == len(got) == 9
    assert got[1, "b"][1] == d2 and got[2, "b"][1] == d3 and got[2, "c"][0] > max(keys.values())
