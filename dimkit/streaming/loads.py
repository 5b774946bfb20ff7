"""Warehouse loads driven by arriving snapshot files.

A micro-batch names the load dates of which files arrived. The batch handler
applies all landed rows of these dates in date order, and then applies the later
loads again, since each builds on the one before. So a load may arrive in several
files and at any time, and files seen again after a restart change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.operators.scd2 import read_dimension, write_load
from dimkit.plans.sales import read_if_exists
from dimkit.plans.store import CUSTOMER_SPEC, SOURCE_TAG, Landed, staged_customers
from dimkit.plans.warehouse import Warehouse
from dimkit.sources.catalog import ARTIST_SNAPSHOT, CUSTOMER_SNAPSHOT, INVOICE, INVOICE_LINE
from dimkit.streaming.ingest import landed_stream, trigger_available_now


def _batch_dates(batch: DataFrame, column: str) -> list[dt.date]:
    """Distinct load dates of one micro-batch (one per landed load)."""
    return [r[0] for r in batch.select(column).distinct().orderBy(column).collect()
            if r[0] is not None]


class SnapshotApply:
    """Apply the customer snapshot loads of a landing folder to a Type 2 dimension."""

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str,
                 source_id: str = SOURCE_TAG):
        self.spark = spark
        self.landing_dir = landing_dir
        self.out_dir = out_dir.rstrip("/")
        self.source_id = source_id

    def applied(self) -> list[dt.date]:
        done = read_if_exists(self.spark, f"{self.out_dir}/_applied")
        return sorted(r["load_date"] for r in done.collect()) if done is not None else []

    def _folder(self, load_date: dt.date) -> str:
        return f"{self.out_dir}/dim/load_date={load_date.isoformat()}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        dates, applied = _batch_dates(batch, "load_date"), self.applied()
        landed = self.spark.read.schema(CUSTOMER_SNAPSHOT.schema).parquet(self.landing_dir)
        for d in sorted({*dates, *[a for a in applied if dates and a > dates[0]]}):
            accepted, _ = staged_customers(landed.filter(F.col("load_date") == F.lit(d)))
            earlier = [self._folder(a) for a in applied if a < d]
            previous = read_dimension(self.spark, earlier) if earlier else None
            write_load(previous, accepted.drop("load_date"), CUSTOMER_SPEC, d,
                       self._folder(d), source_id=self.source_id)
            if d not in applied:
                self.spark.createDataFrame([(d,)], "load_date date").write.mode("append") \
                    .parquet(f"{self.out_dir}/_applied")
                applied = sorted([*applied, d])

    def current(self) -> DataFrame | None:
        applied = self.applied()
        return read_dimension(self.spark, [self._folder(d) for d in applied]) if applied else None


def stream_snapshot_apply(spark: SparkSession, landing_dir: str, out_dir: str,
                          checkpoint_dir: str) -> DataFrame | None:
    """Apply every landed customer snapshot load; the dimension after the last."""
    job = SnapshotApply(spark, landing_dir, out_dir)
    trigger_available_now(landed_stream(spark, landing_dir, CUSTOMER_SNAPSHOT.schema), job,
                          checkpoint_dir)
    return job.current()


class FactLoad:
    """Run the warehouse load of each load date whose files arrived.

    The warehouse reads the landing folders as tables, so a load sees all
    extracts landed up to its date. When a file arrives after the load of its
    date, the latest load runs again and takes the lines it could not load before;
    late snapshot rows also change the dimensions from their load on. Without new
    rows this is a no-op.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Files that arrived since the last batch are not in the old listing.
        self.warehouse.landed = Landed(self.warehouse.spark, self.warehouse.landed.source_dir)
        self.warehouse.progress(refresh=True)
        for d in _batch_dates(batch, "load_date"):
            latest = self.warehouse.completed_loads("sales_fact")[-1:]
            self.warehouse.run_load(max([d, *latest]))


def load_announcements(spark: SparkSession, landing_root: str) -> DataFrame:
    """One stream of the load dates carried by every arriving extract file."""
    parts = []
    for table, column in ((CUSTOMER_SNAPSHOT, "load_date"), (ARTIST_SNAPSHOT, "load_date"),
                          (INVOICE, "extract_date"), (INVOICE_LINE, "extract_date")):
        parts.append(landed_stream(spark, f"{landing_root}/{table.name}.parquet", table.schema)
                     .select(F.col(column).alias("load_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def stream_fact_load(spark: SparkSession, landing_root: str, warehouse_dir: str,
                     checkpoint_dir: str) -> Warehouse:
    """Run, in date order, the loads whose extract files have landed; the warehouse."""
    wh = Warehouse(spark, warehouse_dir, Landed(spark, landing_root))
    trigger_available_now(load_announcements(spark, landing_root), FactLoad(wh), checkpoint_dir)
    return wh
