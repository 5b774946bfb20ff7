"""The invoice-grain fact: each invoice total once, so that totals can be summed."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.calendar import date_key, hour_minute_key
from dimkit.plans.sales import read_if_exists, year_of_key
from dimkit.plans.store import STAR_SQL_CTES, Landed, Star, line_amount, resolved_headers
from dimkit.session import new_run_dir
from dimkit.sources.tables import write_partitioned

INVOICE_FACT_COLUMNS = ["invoice_id", "customer_id", "customer_key", "date_key", "time_key",
                        "total_sale_amt", "line_count", "line_total"]


def line_totals(lines: DataFrame) -> DataFrame:
    """(invoice_id, line_count, line_total) of every invoice that has lines."""
    return lines.select("invoice_id", line_amount()).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_amount").alias("line_total"))


def resolve_invoices(landed: Landed, headers: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every header with its keys and line totals, and the first reason it fails, if any.

    ``headers`` and ``lines`` hold one row per id. An invoice without lines has
    line_count 0 and no line_total.
    """
    found = resolved_headers(landed, headers, customers).withColumnRenamed("h_invoice_id", "invoice_id")
    reason = F.when(F.col("h_has_customer").isNull(), "no_customer").when(~F.col("h_date_ok"), "bad_date")
    return found.join(line_totals(lines), "invoice_id", "left").select(
        "invoice_id", F.col("h_customer_id").alias("customer_id"), F.col("h_customer_key").alias("customer_key"),
        date_key("h_invoice_date").alias("date_key"), hour_minute_key("h_invoice_date").alias("time_key"),
        F.col("h_total").alias("total_sale_amt"), F.coalesce("line_count", F.lit(0)).alias("line_count"),
        "line_total", reason.alias("reason"))


def load_invoice_fact(spark: SparkSession, star: Star, fact_dir: str, rejects_dir: str) -> DataFrame:
    """Append the invoices not yet in ``fact_dir``, write those that fail to ``rejects_dir``.

    Returns the fact as stored after the load. Loading the same headers again adds nothing.
    """
    stored = read_if_exists(spark, fact_dir)
    # The fact and the rejects are two filters of the same resolved headers.
    resolved = resolve_invoices(star.landed, star.headers, star.lines, star.customer_dim) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new = resolved.filter(F.col("reason").isNull()).select(*INVOICE_FACT_COLUMNS)
        if stored is not None:
            new = new.join(stored.select("invoice_id"), "invoice_id", "left_anti")
        write_partitioned(new.withColumn("year", year_of_key()), fact_dir, "year", mode="append")
        resolved.filter(F.col("reason").isNotNull()).select("invoice_id", "reason") \
            .write.mode("overwrite").parquet(rejects_dir)
    finally:
        resolved.unpersist()
    return spark.read.parquet(fact_dir).select(*INVOICE_FACT_COLUMNS)


def invoice_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the invoice-grain fact from the latest header of every invoice."""
    run = new_run_dir(spark, "invoice_fact")
    return load_invoice_fact(spark, Star(spark, source_dir), f"{run}/fact", f"{run}/rejected")


# --- the same question as DuckDB SQL -----------------------------------------------------
INVOICE_FACT_LOAD_SQL = "WITH " + STAR_SQL_CTES + """,
per_invoice AS (SELECT invoice_id, count(*) AS line_count, sum(unit_price * quantity) AS line_total
                FROM lin GROUP BY invoice_id)
SELECT h.invoice_id, h.customer_id, c.customer_key,
       CAST(strftime(h.invoice_date, '%Y%m%d') AS INTEGER) AS date_key,
       hour(h.invoice_date) * 60 + minute(h.invoice_date) AS time_key, h.total AS total_sale_amt,
       coalesce(p.line_count, 0) AS line_count, p.line_total
FROM hdr h JOIN cur_cust c USING (customer_id) LEFT JOIN per_invoice p USING (invoice_id)
WHERE CAST(h.invoice_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2099-12-31'"""
