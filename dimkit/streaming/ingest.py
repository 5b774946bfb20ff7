"""Streaming ingestion of landed sales files.

Both jobs read a landing folder as a file stream with the declared schema
(no inference), so files are picked up as they arrive, and do their work in
``foreachBatch`` against ``BatchLog`` tables, which makes every micro-batch
exactly-once across stops and restarts. ``trigger_available_now`` runs a
query over everything that has landed and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.operators.dedup import latest_per_key
from dimkit.sources.catalog import INVOICE, INVOICE_LINE
from dimkit.streaming.batchlog import BatchLog


def landed_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                  max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet extracts with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing_dir)


def trigger_available_now(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    """Process everything available through ``handler(batch_df, batch_id)`` and stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def earliest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Per key, the row with the smallest ``order`` value (ties are copies)."""
    rest = [c for c in df.columns if c not in (key, order)]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    return (df.groupBy(key).agg(first)
              .select(key, *[F.col(f"_first.{c}").alias(c) for c in [order, *rest]])
              .select(*df.columns))


class LineIngest:
    """Clean invoice lines: one row per line id, the first extract that landed it."""

    def __init__(self, spark: SparkSession, target_dir: str):
        self.log = BatchLog(spark, target_dir, INVOICE_LINE.schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = earliest_per_key(batch.filter(F.col("invoice_line_id").isNotNull()),
                                "invoice_line_id", "extract_date")
        seen = self.log.before(batch_id).select("invoice_line_id")
        self.log.write(batch_id, rows.join(seen, "invoice_line_id", "left_anti"))

    def table(self) -> DataFrame:
        return self.log.read()


def stream_line_ingest(spark: SparkSession, landing_dir: str, target_dir: str,
                       checkpoint_dir: str) -> DataFrame:
    """Consume every landed line file once; the clean line table so far."""
    job = LineIngest(spark, target_dir)
    trigger_available_now(landed_stream(spark, landing_dir, INVOICE_LINE.schema), job,
                          checkpoint_dir)
    return job.table()


HEADER_TARGET = T.StructType([
    T.StructField("invoice_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("billing_city", T.StringType()), T.StructField("billing_country", T.StringType()),
    T.StructField("total", T.DecimalType(10, 2)), T.StructField("extract_date", T.DateType()),
    T.StructField("first_extract", T.DateType()),
])


def merge_headers(rows: DataFrame) -> DataFrame:
    """Per invoice, the latest extract's values and the first extract that held it."""
    firsts = rows.groupBy("invoice_id").agg(F.min("first_extract").alias("first_extract"))
    return latest_per_key(rows.drop("first_extract"), "invoice_id", "extract_date") \
        .join(firsts, "invoice_id").select(*HEADER_TARGET.names)


class HeaderUpsert:
    """A current-invoice table: later extracts overwrite earlier ones.

    Each batch appends its own merged rows only; the batches are merged with
    each other when the table is read.
    """

    def __init__(self, spark: SparkSession, target_dir: str):
        self.log = BatchLog(spark, target_dir, HEADER_TARGET)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("invoice_id").isNotNull()) \
                    .withColumn("first_extract", F.col("extract_date"))
        self.log.write(batch_id, merge_headers(rows.select(*HEADER_TARGET.names)))

    def table(self) -> DataFrame:
        return merge_headers(self.log.read())


def stream_header_upsert(spark: SparkSession, landing_dir: str, target_dir: str,
                         checkpoint_dir: str) -> DataFrame:
    """Merge every landed header file into the current-invoice table."""
    job = HeaderUpsert(spark, target_dir)
    trigger_available_now(landed_stream(spark, landing_dir, INVOICE.schema), job, checkpoint_dir)
    return job.table()



