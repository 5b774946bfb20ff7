"""Landing, staging and partitioned writes on rows made up to be awkward."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from dimkit.session import new_run_dir
from dimkit.sources.catalog import ARTIST_SNAPSHOT
from dimkit.sources.landing import bulk_load, land, roundtrip_report
from dimkit.sources.staging import read_staged, stage_table

DAY = dt.date(2024, 1, 1)
ROWS = [(DAY, 1, 'quote " and, comma'), (DAY, 2, ""), (DAY, 2, ""), (None, 3, None), (DAY, None, "\\N "), (DAY, 4, "x" * 121)]


@pytest.mark.parametrize("name,breaks", [("plain", False), ("two\nlines", True), ("old\rline", True)])
def test_csv_keeps_every_value_with_and_without_line_breaks(spark, name, breaks):
    rows = spark.createDataFrame([*ROWS, (DAY, 9, name)], ARTIST_SNAPSHOT.schema)
    path = new_run_dir(spark, "land_test")
    assert land(rows, path) is breaks
    loaded = bulk_load(spark, path, ARTIST_SNAPSHOT.schema, line_breaks=breaks)
    assert tuple(roundtrip_report("t", rows, loaded).first()) == ("t", 7, 7, 0)


def test_roundtrip_report_counts_lost_changed_and_repeated_rows(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, ""), (3, "c"), (3, "c")], "k int, v string")
    assert tuple(roundtrip_report("t", before, after).first()) == ("t", 4, 4, 4)
    assert tuple(roundtrip_report("t", before.limit(0), after.limit(0)).first()) == ("t", 0, 0, 0)


def test_staging_keeps_rejected_rows_with_reason_and_takes_empty_extracts(spark):
    rows = spark.createDataFrame(ROWS, ARTIST_SNAPSHOT.schema)
    path = new_run_dir(spark, "stage_test")
    counts = {r.load_date: tuple(r)[2:] for r in stage_table(rows, ARTIST_SNAPSHOT, path).collect()}
    assert counts == {DAY: (5, 3, 2), None: (1, 1, 0)}
    staged = read_staged(spark, path, ARTIST_SNAPSHOT)
    assert sorted(r.reason for r in staged.filter("not accepted").collect()) == ["null_key", "too_long:name"]
    assert roundtrip_report("t", rows, staged.select(*rows.columns)).first().mismatched == 0
    assert stage_table(rows.limit(0), ARTIST_SNAPSHOT, new_run_dir(spark, "stage_test")).collect() == []
