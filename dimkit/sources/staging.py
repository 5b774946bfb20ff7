"""Staging: land each extract as a typed table, quarantining rows that break
the source's declared key and text lengths.

Rows are read with the declared schema (no inference) and accepted
unchanged: no trimming, case change or de-duplication. A row is quarantined
when its natural key is NULL or a text value is longer, in characters, than
its declared length; the reason names the first failing test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.sources.catalog import DECLARED_LENGTHS, LANDED_TABLES, LandedTable, read_landed


def quarantine_reason(table: LandedTable) -> Column:
    """First failing test of a row: 'null_key', 'too_long:<column>', or NULL."""
    reason = F.when(F.col(table.key).isNull(), F.lit("null_key"))
    for column, limit in DECLARED_LENGTHS.get(table.name, {}).items():
        reason = reason.when(F.char_length(F.col(column)) > limit, F.lit(f"too_long:{column}"))
    return reason


def stage_table(df: DataFrame, table: LandedTable, path: str) -> DataFrame:
    """Write an extract's accepted and quarantined rows in one pass; return counts per load.

    Both are partitions of one table, ``accepted=true`` and ``accepted=false``, with
    the load below them. Quarantined rows carry the reason.
    """
    load = [table.load_column] if table.load_column else []
    df.withColumn("reason", quarantine_reason(table)).withColumn("accepted", F.col("reason").isNull()) \
      .write.mode("overwrite").partitionBy("accepted", *load).parquet(path)
    load_date = F.col(table.load_column) if load else F.lit(None).cast("date")
    return read_staged(df.sparkSession, path, table).groupBy(load_date.alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if("accepted").alias("rows_accepted"),
        F.count_if(~F.col("accepted")).alias("rows_quarantined")) \
        .select(F.lit(table.name).alias("table_name"), "load_date", "rows_read", "rows_accepted", "rows_quarantined")


def read_staged(spark: SparkSession, path: str, table: LandedTable) -> DataFrame:
    """A staged table with its declared types, reason and accepted; also one without any rows."""
    schema = T.StructType([*table.schema.fields, T.StructField("reason", T.StringType()),
                           T.StructField("accepted", T.BooleanType())])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def staging_ingest(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Stage all seven extracts under ``out_dir``; per table and load, rows read,
    accepted and quarantined."""
    parts = []
    for name, table in LANDED_TABLES.items():
        df = read_landed(spark, source_dir, name)
        parts.append(stage_table(df, table, f"{out_dir}/{name}"))
    return reduce(lambda a, b: a.unionByName(b), parts)
