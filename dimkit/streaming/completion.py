"""When each invoice was complete, from streams of headers and lines that arrive in any order.

An invoice is complete at an extract date when its header's total equals the sum
of its lines landed by then. Each stream appends what it reads to a table of its
own. The result joins both: every header and line is an event of its invoice, and
running totals over an invoice's events tell its state after each. Only sums
travel, so it doesn't matter which side of an invoice arrived first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.plans.store import line_amount
from dimkit.sources.catalog import INVOICE, INVOICE_LINE
from dimkit.streaming.batchlog import BatchLog
from dimkit.streaming.ingest import landed_stream, trigger_available_now

HEADER_EVENT = T.StructType([T.StructField("invoice_id", T.LongType()),
                             T.StructField("extract_date", T.DateType()),
                             T.StructField("total", T.DecimalType(10, 2))])
LINE_EVENT = T.StructType([T.StructField("invoice_line_id", T.LongType()),
                           T.StructField("extract_date", T.DateType()),
                           T.StructField("invoice_id", T.LongType()),
                           T.StructField("line_amount", T.DecimalType(21, 2))])


def line_changes(lines: DataFrame) -> DataFrame:
    """What each extract adds to an invoice's sum and number of priced lines.

    A line that lands again counts with its new values, perhaps for another
    invoice; what it counted for before is taken back.
    """
    history = Window.partitionBy("invoice_line_id").orderBy("extract_date")
    known = lines.dropDuplicates(["invoice_line_id", "extract_date"]) \
                 .withColumn("replaced_on", F.lead("extract_date").over(history)) \
                 .filter("line_amount is not null")
    added = known.select("invoice_id", "extract_date", F.col("line_amount").alias("amount"), F.lit(1).alias("lines"))
    taken = known.filter("replaced_on is not null").select(
        "invoice_id", F.col("replaced_on").alias("extract_date"), (-F.col("line_amount")).alias("amount"),
        F.lit(-1).alias("lines"))
    return added.unionByName(taken)


def completion(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """invoice_id, first_landed, complete_on and is_complete of every invoice with a header."""
    changes = line_changes(lines).groupBy("invoice_id", "extract_date") \
        .agg(F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))
    landed = headers.groupBy("invoice_id", "extract_date").agg(F.max(F.struct("total")).alias("header"))
    so_far = Window.partitionBy("invoice_id").orderBy("extract_date") \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = landed.join(changes, ["invoice_id", "extract_date"], "full_outer").select(
        "invoice_id", "extract_date", F.col("header").isNotNull().alias("lands"),
        F.last("header", ignorenulls=True).over(so_far)["total"].alias("total"),
        F.sum("amount").over(so_far).alias("amount"), F.sum("lines").over(so_far).alias("lines"))
    complete = F.coalesce((F.col("lines") > 0) & (F.col("amount") == F.col("total")), F.lit(False))
    return states.withColumn("complete", complete).groupBy("invoice_id").agg(
        F.min(F.when(F.col("lands"), F.col("extract_date"))).alias("first_landed"),
        F.min(F.when(F.col("complete"), F.col("extract_date"))).alias("complete_on"),
        F.when(F.max_by("complete", "extract_date"), "Y").otherwise("N").alias("is_complete")) \
        .filter("first_landed is not null")


def stream_invoice_completion(spark: SparkSession, landing_root: str, target_dir: str,
                              checkpoint_dir: str) -> DataFrame:
    """Read every header and line file that landed since the last run; the state of all invoices so far.

    Each stream keeps its own progress. A batch replayed after a stop rewrites
    its own folder, so it never counts twice.
    """
    headers = BatchLog(spark, f"{target_dir}/headers", HEADER_EVENT)
    lines = BatchLog(spark, f"{target_dir}/lines", LINE_EVENT)

    def take_headers(batch: DataFrame, batch_id: int) -> None:
        headers.write(batch_id, batch.select(*HEADER_EVENT.names).distinct())

    def take_lines(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("invoice_line_id", "extract_date", "invoice_id", line_amount())
        lines.write(batch_id, rows.distinct())

    for table, take in ((INVOICE, take_headers), (INVOICE_LINE, take_lines)):
        trigger_available_now(landed_stream(spark, f"{landing_root}/{table.name}.parquet", table.schema), take,
                              f"{checkpoint_dir}/{table.name}")
    return completion(headers.read(), lines.read())
