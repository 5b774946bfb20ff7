"""Landing folders: extracted rows written as files and bulk-loaded back.

CSV landing states every choice that decides whether a value survives:
NULL is written as ``\\N`` and the empty string as ``""``, so the two stay
apart; white space is never trimmed; every field is quoted; timestamps carry
microseconds. The read-back uses the declared schema and fails on the first
malformed record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def land(df: DataFrame, path: str, fmt: str = "csv") -> bool:
    """Write rows to a landing folder as CSV or Parquet files.

    Returns whether some text holds a line break, as seen while writing.
    """
    if fmt not in ("csv", "parquet"):
        raise ValueError("landing format must be 'csv' or 'parquet'")
    texts = [F.col(f.name).rlike("[\\r\\n]") for f in df.schema if isinstance(f.dataType, T.StringType)]
    breaks = reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in texts], F.lit(False))
    seen = Observation()
    writer = df.observe(seen, F.count_if(breaks).alias("breaks")).write.mode("overwrite")
    if fmt == "csv":
        writer.options(**_CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    return seen.get["breaks"] > 0


def bulk_load(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv",
              line_breaks: bool = True) -> DataFrame:
    """Read a landing folder with the declared schema, failing on malformed records.

    Without line breaks inside its values, a large CSV file is split over many tasks.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        read_opts = dict(_CSV_OPTIONS)
        read_opts.pop("quoteAll")
        read_opts["emptyValue"] = ""
        return (reader.options(**read_opts).option("mode", "FAILFAST")
                .option("multiLine", str(line_breaks).lower()).csv(path))
    return reader.parquet(path)


def roundtrip_report(name: str, original: DataFrame, loaded: DataFrame) -> DataFrame:
    """rows_in, rows_out and the size of the multiset difference both ways."""
    both = original.withColumns({"_in": F.lit(1), "_out": F.lit(0)}) \
        .unionByName(loaded.withColumns({"_in": F.lit(0), "_out": F.lit(1)}))
    per_row = both.groupBy(*original.columns).agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))

    def total(column: F.Column | str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return per_row.agg(total("_in").alias("rows_in"), total("_out").alias("rows_out"),
                       total(F.abs(F.col("_in") - F.col("_out"))).alias("mismatched")) \
                  .select(F.lit(name).alias("table_name"), "rows_in", "rows_out", "mismatched")
