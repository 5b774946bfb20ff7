"""Hand-sized Type 2 cases, properties over random snapshot sequences, and
the generated dimensions. All rows are built here; names are made up."""

from __future__ import annotations

import dataclasses
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimkit.functions.compare import NULL_UNSAFE
from dimkit.functions.hashing import row_hash
from dimkit.operators.changes import change_detect, merge_upsert
from dimkit.operators.generate import date_dim, time_dim
from dimkit.operators.keys import audit_columns, dense_keys
from dimkit.operators.ranking import global_positions, top_k_per_group
from dimkit.operators.scd2 import Scd2Spec, apply_load, backfill, point_in_time, read_dimension, write_load

SPEC = Scd2Spec(key="id", tracked=("name",), carried=("rep",), surrogate="sk", flag="cur")
D1, D2, D3 = dt.date(2021, 1, 1), dt.date(2022, 1, 1), dt.date(2023, 1, 1)
SCHEMA = "id long, name string, rep long"


def staged(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(dim):
    return sorted((r["sk"], r["id"], r["name"], r["cur"], r["eff_start_date"], r["eff_end_date"])
                  for r in dim.collect())


def test_transitions(spark):
    d1 = apply_load(None, staged(spark, [(1, "a", 1), (2, "b", 1), (3, "c", 1)]), SPEC, D1)
    # 1 changes name, 2 changes only its carried rep, 3 is absent, 4 is new.
    d2 = apply_load(d1, staged(spark, [(1, "A", 1), (2, "b", 9), (4, "d", 1)]), SPEC, D2)
    assert rows_of(d2) == [
        (1, 1, "a", "N", D1, D2), (2, 2, "b", "Y", D1, None), (3, 3, "c", "Y", D1, None),
        (4, 1, "A", "Y", D2, None), (5, 4, "d", "Y", D2, None)]
    rep = {r["id"]: r["rep"] for r in d2.filter("cur = 'Y'").collect()}
    assert rep[2] == 1


def test_rerun_same_day_changes_nothing(spark):
    d1 = apply_load(None, staged(spark, [(1, "a", 1)]), SPEC, D1)
    d2 = apply_load(d1, staged(spark, [(1, "b", 1)]), SPEC, D2)
    again = apply_load(d2, staged(spark, [(1, "b", 1)]), SPEC, D2)
    assert rows_of(again) == rows_of(d2)


def test_earlier_load_refused(spark):
    d2 = apply_load(None, staged(spark, [(1, "a", 1)]), SPEC, D2)
    try:
        apply_load(d2, staged(spark, [(1, "b", 1)]), SPEC, D1)
    except ValueError:
        return
    raise AssertionError("a load dated before the latest start was accepted")


def test_null_names_null_safe_and_unsafe(spark):
    unsafe = dataclasses.replace(SPEC, compare=NULL_UNSAFE)
    loads = [[(1, None, 1), (2, "x", 1)], [(1, "X", 1), (2, None, 1)]]
    safe_dim, unsafe_dim = None, None
    for day, rows in zip((D1, D2), loads):
        safe_dim = apply_load(safe_dim, staged(spark, rows), SPEC, day)
        unsafe_dim = apply_load(unsafe_dim, staged(spark, rows), unsafe, day)
    assert safe_dim.count() == 4
    assert unsafe_dim.count() == 2


def test_change_back_and_forth_keeps_three_versions(spark):
    dim = None
    for day, name in ((D1, "a"), (D2, "b"), (D3, "a")):
        dim = apply_load(dim, staged(spark, [(1, name, 1)]), SPEC, day)
    assert [r[2] for r in rows_of(dim)] == ["a", "b", "a"]


def test_expire_missing_and_return(spark):
    spec = dataclasses.replace(SPEC, expire_missing=True)
    dim = apply_load(None, staged(spark, [(1, "a", 1), (2, "b", 1)]), spec, D1)
    dim = apply_load(dim, staged(spark, [(1, "a", 1)]), spec, D2)
    dim = apply_load(dim, staged(spark, [(1, "a", 1), (2, "b", 1)]), spec, D3)
    got = [(r[1], r[3], r[4], r[5]) for r in rows_of(dim)]
    assert got == [(1, "Y", D1, None), (2, "N", D1, D2), (2, "Y", D3, None)]


def test_type1_column_overwritten_in_place(spark):
    spec = dataclasses.replace(SPEC, type1=("rep",))
    dim = apply_load(None, staged(spark, [(1, "a", 1)]), spec, D1)
    dim = apply_load(dim, staged(spark, [(1, "a", 7)]), spec, D2)
    rows = dim.collect()
    assert len(rows) == 1 and rows[0]["rep"] == 7 and rows[0]["eff_start_date"] == D1


def test_point_in_time_takes_new_version_on_change_day(spark):
    d1 = apply_load(None, staged(spark, [(1, "a", 1)]), SPEC, D1)
    d2 = apply_load(d1, staged(spark, [(1, "b", 1)]), SPEC, D2)
    sales = spark.createDataFrame(
        [(10, 1, dt.date(2020, 6, 1)), (11, 1, D1), (12, 1, dt.date(2021, 12, 31)), (13, 1, D2)],
        "line long, id long, day date")
    got = {r["line"]: r["v_name"] for r in
           point_in_time(sales, "id", "day", d2, SPEC, ["name"]).collect()}
    assert got == {10: None, 11: "a", 12: "a", 13: "b"}


def test_change_detect_classes(spark):
    dim = apply_load(None, staged(spark, [(1, "a", 1), (2, "b", 1), (3, "c", 1)]), SPEC, D1)
    got = {r["id"]: r["change_type"] for r in change_detect(
        dim, staged(spark, [(1, "a", 5), (2, "B", 1), (4, "d", 1)]), SPEC).collect()}
    assert got == {1: "unchanged", 2: "changed", 3: "absent", 4: "new"}


def test_merge_upsert(spark):
    src1 = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    t = merge_upsert(None, src1, "id", ["v"], D1)
    src2 = spark.createDataFrame([(2, "B"), (3, "c")], "id long, v string")
    t = merge_upsert(t, src2, "id", ["v"], D2)
    got = sorted(tuple(r) for r in t.collect())
    assert got == [(1, "a", D1, D1), (2, "B", D1, D2), (3, "c", D2, D2)]


def test_fingerprint_known_values(spark):
    # Values and digests from the warehouse's documented hash cases.
    rows = [("Zoë", "Ng", None, "Köln", None, "DE", "50667"),
            (None,) * 7, ("",) * 7, ("a|b", "c", None, None, None, None, None),
            ("a", "b|c", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string, "
                                     "c6 string, c7 string")
    got = [r[0] for r in df.select(row_hash([f"c{i}" for i in range(1, 8)])).collect()]
    assert got[0] == "784214f6fa2fe66632ccbb98ae65b9027b4cabe0f026f37c4e8dae5af5987d26"
    assert got[1] == got[2] == "2dca6397f6798483d79ea9e0dcd45477d3fed0547a9194bef7440cfee3b2bf32"
    assert got[3] == got[4] == "2608afed3deeec23b9bdccae21eb45c51544cf7fb83cf9119281269350280c10"


def test_calendar_known_days(spark):
    cal = date_dim(spark)
    assert cal.count() == 36525
    assert cal.filter("is_weekend = 'Y'").count() == 10436
    assert cal.filter("month_num = 2 AND day_num = 29").count() == 25
    want = {20000101: ("Sat", 6, 1, 52, "Y"), 20000102: ("Sun", 0, 2, 52, "Y"),
            20000103: ("Mon", 1, 3, 1, "N"), 20000229: ("Tue", 2, 60, 9, "N"),
            20241230: ("Mon", 1, 365, 1, "N"), 20991231: ("Thu", 4, 365, 53, "N")}
    got = {r["date_key"]: (r["weekday_abbr"], r["weekday_num"], r["day_of_year_num"],
                           r["week_of_year"], r["is_weekend"])
           for r in cal.filter(F.col("date_key").isin(list(want))).collect()}
    assert got == want


def test_clock(spark):
    clock = {r["time_key"]: r["time_24_hr"] for r in time_dim(spark).collect()}
    assert len(clock) == 1440 and clock[0] == "00:00" and clock[570] == "09:30"
    assert clock[1439] == "23:59"
    seconds = time_dim(spark, "second")
    assert seconds.count() == 86400
    assert seconds.filter("time_key = 86399").first()["time_24_hr"] == "23:59:59"


def test_dense_keys_equal_row_number(spark):
    df = spark.createDataFrame([(g, k) for g in (2, 1) for k in (50, 7, 3000000000, 12, 8)],
                               "g int, k long")
    got = sorted((r["g"], r["k"], r["key"]) for r in
                 dense_keys(df, "k", "key", group="g", start=100, ranges=3).collect())
    expected = [(g, k, 100 + i + 1) for i, (g, k) in enumerate(sorted(
        (g, k) for g in (2, 1) for k in (50, 7, 3000000000, 12, 8)))]
    assert got == sorted(expected)


def test_dense_keys_with_many_more_ranges_than_tasks(spark):
    df = spark.range(3000).selectExpr("id * 7919 % 3001 AS k")
    keyed = dense_keys(df, "k", "key", ranges=1000)
    ordered = [r["k"] for r in keyed.orderBy("key").collect()]
    assert ordered == sorted(ordered)
    assert keyed.agg(F.min("key"), F.max("key"), F.countDistinct("key")).first()[:] == (1, 3000, 3000)


def test_global_positions_and_top_k(spark):
    df = spark.createDataFrame([(i % 3, i * 7 % 11, i) for i in range(30)], "g int, v int, id int")
    pos = global_positions(df, [F.col("v").desc(), F.col("id").asc()], "p", partitions=4)
    got = [r["id"] for r in pos.orderBy("p").collect()]
    assert got == [r["id"] for r in df.orderBy(F.col("v").desc(), F.col("id")).collect()]
    assert sorted(r["p"] for r in pos.collect()) == list(range(1, 31))
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2,
                          spread_by="id", buckets=4)
    for g in range(3):
        want = [r["id"] for r in df.filter(F.col("g") == g)
                .orderBy(F.col("v").desc(), F.col("id")).limit(2).collect()]
        assert [r["id"] for r in top.filter(F.col("g") == g).orderBy("rank").collect()] == want


def test_audit_columns_defaults(spark):
    df = spark.createDataFrame([(1, None), (2, "N")], "id long, is_active string")
    out = audit_columns(df, "TAG", dt.datetime(2021, 1, 1, 12, 30), {"is_active": "Y"}).collect()
    assert {r["id"]: r["is_active"] for r in out} == {1: "Y", 2: "N"}
    assert {r["date_to_warehouse"] for r in out} == {dt.datetime(2021, 1, 1, 12, 30)}


names = st.sampled_from(["a", "b", None])
loads = st.lists(st.dictionaries(st.integers(1, 5), names, max_size=5), min_size=1, max_size=3)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(loads)
def test_incremental_equals_backfill_and_history_is_sound(spark, sequence):
    dim, accepted = None, []
    days = [dt.date(2021 + i, 1, 1) for i in range(len(sequence))]
    for day, snap in zip(days, sequence):
        rows = [(k, v, 0) for k, v in sorted(snap.items())]
        # Store each load's result, as the per-load job does, so plans stay short.
        dim = apply_load(dim, staged(spark, rows), SPEC, day).checkpoint()
        accepted += [(day, k, v, 0) for k, v, _ in rows]
    whole = spark.createDataFrame(accepted, "load_date date, id long, name string, rep long")
    one_pass = backfill(whole, SPEC)
    assert rows_of(dim) == rows_of(one_pass)
    per_key = {}
    for sk, key, _, cur, start, end in rows_of(dim):
        per_key.setdefault(key, []).append((start, end, cur))
    for versions in per_key.values():
        versions.sort()
        assert sum(1 for v in versions if v[2] == "Y") == 1
        assert versions[-1][1] is None
        for (s1, e1, _), (s2, _, _) in zip(versions, versions[1:]):
            assert e1 == s2
    keys = [r[0] for r in rows_of(dim)]
    assert len(keys) == len(set(keys))
    again = apply_load(dim, staged(spark, [(k, v, 0) for k, v in sorted(sequence[-1].items())]),
                       SPEC, days[-1])
    assert rows_of(again) == rows_of(dim)


def test_each_closed_version_is_written_once(spark, tmp_path):
    loads = {D1: [(1, "a", 1), (2, "a", 1)], D2: [(1, "b", 1), (2, "a", 1)], D3: [(1, "c", 1), (2, "a", 1)]}
    folders, dim, plain = [], None, None
    for day, rows in loads.items():
        folders.append(str(tmp_path / day.isoformat()))
        write_load(dim, staged(spark, rows), SPEC, day, folders[-1])
        dim, plain = read_dimension(spark, folders), apply_load(plain, staged(spark, rows), SPEC, day).checkpoint()
        assert sorted(map(tuple, dim.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert [spark.read.parquet(f"{folder}/closed").count() for folder in folders] == [0, 1, 1]
