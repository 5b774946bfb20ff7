"""Sales that nearly all have one track and one customer: no task may get them whole."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from dimkit.plans.store import SPREAD, Star, copied_for_parts, frequent_keys, spread_lookup
from dimkit.sources.catalog import LANDED_TABLES, table_path

LINES = 4000


@pytest.fixture(scope="module")
def one_track(spark, tmp_path_factory):
    folder, day = str(tmp_path_factory.mktemp("one_track")), dt.date(2021, 1, 1)
    rows = {
        "genre": [{"genre_id": 1, "name": "Rock"}],
        "artist_snapshot": [{"load_date": day, "artist_id": 1, "name": "A"},
                            {"load_date": dt.date(2022, 1, 1), "artist_id": 1, "name": "B"}],
        "customer_snapshot": [{"load_date": day, "customer_id": 1, "city": "Oslo"}],
        "album": [{"album_id": 1, "title": "T", "artist_id": 1}],
        "track": [{"track_id": 1, "name": "S", "album_id": 1, "genre_id": 1}],
        "invoice": [{"invoice_id": i, "customer_id": 1, "extract_date": day,
                     "invoice_date": dt.datetime(2020 + i % 3, 6, 1)} for i in range(LINES // 4)],
        "invoice_line": [{"invoice_line_id": n, "invoice_id": n // 4, "track_id": 1, "unit_price": Decimal(1),
                          "quantity": 1, "extract_date": day} for n in range(LINES)]}
    for name, table in LANDED_TABLES.items():
        values = [tuple(row.get(c) for c in table.columns) for row in rows[name]]
        spark.createDataFrame(values, table.schema).write.parquet(table_path(folder, name))
    return folder


@pytest.fixture
def plain_joins(spark):
    """Joins by shuffle, as for large tables, without help from adaptive execution."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def largest_task(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_fact_spreads_a_hot_track(spark, one_track, plain_joins):
    fact = Star(spark, one_track, keyed=False).fact_lines
    assert fact.count() == LINES and largest_task(fact) < LINES / 2


def test_only_frequent_keys_are_copied_for_a_lookup(spark):
    table = spark.range(5000).withColumn("name", F.concat(F.lit("n"), "id"))
    rows = spark.range(20000).select(F.col("id").alias("row"), F.when(F.col("id") % 4 == 0, 7)
                                     .when(F.col("id") % 4 == 1, F.lit(None)).otherwise(F.col("id") % 6000).alias("key"))
    frequent = frequent_keys(rows, "key")
    assert 7 in frequent and len(frequent) <= 100
    assert copied_for_parts(table, "id", frequent).count() == 5000 + len(frequent) * (SPREAD - 1)
    found = spread_lookup(rows, "key", "row", table, "id", frequent)
    assert found.count() == 20000
    assert found.filter(~F.col("name").eqNullSafe(F.when(F.col("key") < 5000, F.concat(F.lit("n"), "key")))).isEmpty()
    assert frequent_keys(rows.limit(0), "key") == []
