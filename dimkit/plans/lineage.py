"""Where the stored fact came from: the extracts behind each row, and how reported months grew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.plans.store import STAR_SQL_CTES
from dimkit.plans.warehouse import INCREMENTAL_SQL_CTES, run_all_loads


def extract_of_load(rows: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """(key, loaded_on, extract): the latest extract of each key that its load could read.

    ``landed`` is reduced to the dates of each key before it is joined.
    """
    extracts = landed.select(key, "extract_date").distinct()
    return rows.select(key, "loaded_on").distinct().join(extracts, key) \
        .filter(F.col("extract_date") <= F.col("loaded_on")) \
        .groupBy(key, "loaded_on").agg(F.max("extract_date").alias("extract"))


def trace_fact(fact: DataFrame, invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Each stored fact row with its stamps and the extracts of its line and its header.

    A row whose extracts are no longer landed is kept, with NULL in their place.
    """
    by_line = extract_of_load(fact, invoice_line, "invoice_line_id").withColumnRenamed("extract", "line_extract")
    by_header = extract_of_load(fact, invoice, "invoice_id").withColumnRenamed("extract", "header_extract")
    return fact.join(by_line, ["invoice_line_id", "loaded_on"], "left") \
        .join(by_header, ["invoice_id", "loaded_on"], "left") \
        .select("invoice_line_id", "source_id", "date_to_warehouse", "loaded_on", "line_extract", "header_extract")


def fact_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all loads and trace every stored fact row to its invoice, its load and its extracts."""
    warehouse = run_all_loads(spark, source_dir)
    return trace_fact(warehouse.fact(lineage=True), warehouse.landed.invoice, warehouse.landed.invoice_line)


def restatements(fact: DataFrame) -> DataFrame:
    """Per sale month and load date: what the load added to the month, and what was known after it.

    Amounts that are NULL count as nothing. ``restated`` marks additions to a
    month that an earlier load had reported already.
    """
    day = F.col("date_key")
    month = F.make_date(F.floor(day / 10000).cast("int"), F.floor(day / 100).cast("int") % 100, F.lit(1))
    added = fact.groupBy(month.alias("month"), "loaded_on").agg(
        F.count(F.lit(1)).alias("lines_added"),
        F.coalesce(F.sum("line_amount"), F.lit(0)).cast("decimal(31,2)").alias("revenue_added"))
    loads = Window.partitionBy("month").orderBy("loaded_on")
    return added.select(
        "*", F.sum("revenue_added").over(loads.rowsBetween(Window.unboundedPreceding, 0))
              .cast("decimal(38,2)").alias("revenue_known"),
        F.when(F.row_number().over(loads) > 1, "Y").otherwise("N").alias("restated"))


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all loads and show how each month's reported revenue grew from load to load."""
    return restatements(run_all_loads(spark, source_dir).fact())


# --- the same questions as DuckDB SQL ----------------------------------------------------
FACT_LINEAGE_SQL = "WITH " + STAR_SQL_CTES + INCREMENTAL_SQL_CTES + """
SELECT f.invoice_line_id, f.invoice_id AS source_id, CAST(f.loaded_on AS TIMESTAMP) AS date_to_warehouse,
       f.loaded_on,
       (SELECT max(l.extract_date) FROM invoice_line l
        WHERE l.invoice_line_id = f.invoice_line_id AND l.extract_date <= f.loaded_on) AS line_extract,
       (SELECT max(h.extract_date) FROM invoice h
        WHERE h.invoice_id = f.invoice_id AND h.extract_date <= f.loaded_on) AS header_extract
FROM inc_fact f"""

REVENUE_RESTATEMENT_SQL = "WITH " + STAR_SQL_CTES + INCREMENTAL_SQL_CTES + """,
monthly AS (SELECT make_date(date_key // 10000, date_key // 100 % 100, 1) AS month, loaded_on, line_amount
            FROM inc_fact)
SELECT m.month, m.loaded_on, count(*) AS lines_added, coalesce(sum(m.line_amount), 0) AS revenue_added,
       (SELECT coalesce(sum(k.line_amount), 0) FROM monthly k
        WHERE k.month = m.month AND k.loaded_on <= m.loaded_on) AS revenue_known,
       CASE WHEN m.loaded_on > (SELECT min(k.loaded_on) FROM monthly k WHERE k.month = m.month)
            THEN 'Y' ELSE 'N' END AS restated
FROM monthly m GROUP BY m.month, m.loaded_on"""
