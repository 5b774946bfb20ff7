"""Sales fact jobs: the line-grain fact, its rejects, and the first-design fact.

``load_line_fact`` is rerun-safe: it writes only lines whose id is not yet in
the fact folder (a left anti join on invoice_line_id), partitioned by sale
year, and writes the lines it cannot resolve to a rejects folder with the
first failing test.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dimkit.plans.store import (
    FIRST_DESIGN_FACT_SQL_CTE, LINE_FACT_COLUMNS, STAR_SQL_CTES, Star, first_design_fact,
    line_fact, rejected_lines,
)
from dimkit.session import new_run_dir
from dimkit.sources.tables import write_partitioned


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def year_of_key(date_key: str = "date_key") -> F.Column:
    """Sale year from a yyyyMMdd date key."""
    return F.floor(F.col(date_key) / 10000).cast("int")


def load_line_fact(spark: SparkSession, star: Star, fact_dir: str, rejects_dir: str) -> DataFrame:
    """Append the star's resolvable lines not yet in ``fact_dir``; write rejects.

    Returns the fact as stored after the load.
    """
    existing = read_if_exists(spark, fact_dir)
    # The fact and the rejects are two filters of the same resolved lines.
    resolved = star.resolved.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new_rows = line_fact(resolved)
        if existing is not None:
            new_rows = new_rows.join(existing.select("invoice_line_id"), "invoice_line_id",
                                     "left_anti")
        write_partitioned(new_rows.withColumn("year", year_of_key()), fact_dir, "year", mode="append")
        rejected_lines(resolved).write.mode("overwrite").parquet(rejects_dir)
    finally:
        resolved.unpersist()
    return spark.read.parquet(fact_dir).select(*LINE_FACT_COLUMNS)


def sales_fact_line_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line-grain fact: line amount as measure, track -> album -> artist bridge,
    current dimension versions, one row per resolvable line id."""
    run = new_run_dir(spark, "sales_fact")
    return load_line_fact(spark, Star(spark, source_dir), f"{run}/fact", f"{run}/rejected")


def fact_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line the line-grain fact drops, with the first test it fails."""
    return Star(spark, source_dir).rejected


def sales_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact as first designed: header total on each line, track id matched to
    album id, current versions, lines failing any match dropped."""
    return first_design_fact(Star(spark, source_dir))


# --- the same questions as DuckDB SQL ----------------------------------------------------
SALES_FACT_LINE_GRAIN_SQL = "WITH " + STAR_SQL_CTES + """
SELECT invoice_line_id, invoice_id, customer_id, customer_key, artist_id, artist_key, track_id,
       date_key, line_amount, total_sale_amt
FROM fact_lines
"""

SALES_FACT_LOAD_SQL = "WITH " + STAR_SQL_CTES + FIRST_DESIGN_FACT_SQL_CTE + " SELECT * FROM design_fact"

FACT_REJECTED_LINES_SQL = "WITH " + STAR_SQL_CTES + """
SELECT * FROM (
  SELECT l.invoice_line_id, l.invoice_id,
         CASE WHEN h.invoice_id IS NULL THEN 'no_header'
              WHEN cc.customer_id IS NULL THEN 'no_customer'
              WHEN h.invoice_date IS NULL
                OR CAST(h.invoice_date AS DATE) NOT BETWEEN DATE '2000-01-01'
                                                        AND DATE '2099-12-31' THEN 'bad_date'
              WHEN t.track_id IS NULL THEN 'no_track'
              WHEN a.album_id IS NULL THEN 'no_album'
              WHEN ca.artist_id IS NULL THEN 'no_artist' END AS reason
  FROM lin l LEFT JOIN hdr h ON l.invoice_id = h.invoice_id
  LEFT JOIN cur_cust cc ON h.customer_id = cc.customer_id
  LEFT JOIN trk t ON l.track_id = t.track_id
  LEFT JOIN alb a ON t.album_id = a.album_id
  LEFT JOIN cur_art ca ON a.artist_id = ca.artist_id) x
WHERE reason IS NOT NULL"""
