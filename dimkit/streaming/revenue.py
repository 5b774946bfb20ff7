"""Streaming sales metrics with event-time lateness and running top-k.

``DailyRevenue`` keeps, per micro-batch: the invoice ids it accepted, the
greatest sale time seen, the late rows (a side table) and partial daily
sums. The watermark a batch is judged by is the greatest sale time of all
earlier batches minus the allowed delay, as in Structured Streaming's own
event-time watermark; keeping it in a table makes the lateness test
explicit and lets late rows be written out instead of silently dropped.

``DailyTopTracks`` keeps each batch's lines. When the ranking is read, a line
counts by its latest version and by the sale day its header has by then, so a
line landed again replaces its earlier version, and a line counts even where
its header lands after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.operators.dedup import latest_per_key
from dimkit.operators.ranking import top_k_per_group
from dimkit.sources.catalog import INVOICE, INVOICE_LINE
from dimkit.streaming.batchlog import BatchLog
from dimkit.streaming.ingest import landed_stream, trigger_available_now

_SEEN = T.StructType([T.StructField("invoice_id", T.LongType())])
_MAX_TIME = T.StructType([T.StructField("max_time", T.TimestampNTZType())])
_DAILY = T.StructType([T.StructField("day", T.DateType()),
                       T.StructField("invoices", T.LongType()),
                       T.StructField("revenue", T.DecimalType(20, 2))])


class DailyRevenue:
    """Daily invoices and revenue from a header stream, late headers set aside."""

    def __init__(self, spark: SparkSession, out_dir: str, delay: dt.timedelta):
        self.delay_seconds = int(delay.total_seconds())
        self.seen = BatchLog(spark, f"{out_dir}/seen", _SEEN)
        self.max_time = BatchLog(spark, f"{out_dir}/max_time", _MAX_TIME)
        self.late = BatchLog(spark, f"{out_dir}/late", INVOICE.schema)
        self.daily = BatchLog(spark, f"{out_dir}/daily", _DAILY)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("invoice_date").isNotNull() & F.col("invoice_id").isNotNull()) \
                    .dropDuplicates()
        earlier = self.seen.before(batch_id)
        fresh = rows.join(earlier, "invoice_id", "left_anti")
        mark = self.max_time.before(batch_id).agg(F.max("max_time").alias("_mark"))
        watermark = F.col("_mark") - F.expr(f"INTERVAL {self.delay_seconds} SECONDS")
        judged = fresh.join(F.broadcast(mark), how="left") \
                      .withColumn("_late", F.coalesce(F.col("invoice_date") < watermark,
                                                      F.lit(False)))
        judged = judged.persist()
        self.late.write(batch_id, judged.filter(F.col("_late")))
        on_time = judged.filter(~F.col("_late"))
        self.daily.write(batch_id, on_time.groupBy(F.to_date("invoice_date").alias("day"))
                         .agg(F.countDistinct("invoice_id").alias("invoices"),
                              F.sum("total").alias("revenue")))
        self.seen.write(batch_id, rows.select("invoice_id").distinct())
        self.max_time.write(batch_id, rows.agg(F.max("invoice_date").alias("max_time")))
        judged.unpersist()

    def result(self) -> DataFrame:
        return self.daily.read().groupBy("day").agg(
            F.sum("invoices").cast("long").alias("invoices"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"))

    def late_rows(self) -> DataFrame:
        return self.late.read()


def stream_daily_revenue(spark: SparkSession, landing_dir: str, out_dir: str,
                         checkpoint_dir: str, delay: dt.timedelta = dt.timedelta(days=7)
                         ) -> DataFrame:
    """Run the daily-revenue stream over everything landed; the daily table so far."""
    job = DailyRevenue(spark, out_dir, delay)
    trigger_available_now(landed_stream(spark, landing_dir, INVOICE.schema), job, checkpoint_dir)
    return job.result()


_LINE = T.StructType([T.StructField("invoice_line_id", T.LongType()),
                      T.StructField("extract_date", T.DateType()),
                      T.StructField("invoice_id", T.LongType()),
                      T.StructField("track_id", T.LongType())])


class DailyTopTracks:
    """Line counts per (sale day, track) from a line stream and the landed headers."""

    def __init__(self, spark: SparkSession, out_dir: str, headers: DataFrame):
        self.days = latest_per_key(
            headers.filter(F.col("invoice_id").isNotNull())
                   .select("invoice_id", "invoice_date", "extract_date"),
            "invoice_id", "extract_date") \
            .select("invoice_id", F.to_date("invoice_date").alias("day")) \
            .filter(F.col("day").isNotNull())
        self.lines = BatchLog(spark, f"{out_dir}/lines", _LINE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("invoice_line_id").isNotNull()).select(*_LINE.names)
        self.lines.write(batch_id, latest_per_key(rows, "invoice_line_id", "extract_date"))

    def counts(self) -> DataFrame:
        current = latest_per_key(self.lines.read(), "invoice_line_id", "extract_date")
        return (current.filter(F.col("track_id").isNotNull())
                       .join(self.days, "invoice_id")
                       .groupBy("day", "track_id").agg(F.count(F.lit(1)).alias("lines")))

    def top(self, k: int = 3) -> DataFrame:
        ranked = top_k_per_group(self.counts(), ["day"],
                                 [F.col("lines").desc(), F.col("track_id").asc()], k,
                                 spread_by="track_id")
        return ranked.select("day", F.col("rank").cast("int"), "track_id", "lines")


def stream_daily_top_tracks(spark: SparkSession, landing_dir: str, headers: DataFrame,
                            out_dir: str, checkpoint_dir: str, k: int = 3) -> DataFrame:
    """Run the line stream over everything landed; the top k tracks of each day."""
    job = DailyTopTracks(spark, out_dir, headers)
    trigger_available_now(landed_stream(spark, landing_dir, INVOICE_LINE.schema), job,
                          checkpoint_dir)
    return job.top(k)
