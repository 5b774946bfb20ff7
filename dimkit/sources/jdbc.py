"""Parallel copies out of a relational database over JDBC.

Each table is read by ``numPartitions`` concurrent range queries on a
numeric column; the bounds come from one ``min``/``max`` query pushed to the
database. Connection settings (URL, user, password, driver) are arguments,
given at run time, never stored in code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    """Where and how to connect; ``properties`` holds user, password, driver and so on."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


def partition_bounds(spark: SparkSession, source: JdbcSource, table: str,
                     column: str) -> tuple[int, int] | None:
    """(min, max) of the partition column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(source.url, query, properties=source.properties).first()
    if row is None or row[0] is None or row[1] is None:
        return None
    return int(row[0]), int(row[1])


def extract_table(spark: SparkSession, source: JdbcSource, table: str,
                  partition_column: str | None = None, partitions: int = 8,
                  fetch_size: int = 10000) -> DataFrame:
    """Read one table, split into ``partitions`` range queries when a numeric
    partition column is given."""
    props = dict(source.properties)
    props.setdefault("fetchsize", str(fetch_size))
    if not partition_column:
        return spark.read.jdbc(source.url, table, properties=props)
    bounds = partition_bounds(spark, source, table, partition_column)
    if bounds is None:
        return spark.read.jdbc(source.url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(source.url, table, column=partition_column, lowerBound=lo,
                           upperBound=hi + 1, numPartitions=max(1, partitions),
                           properties=props)


def extract_tables(spark: SparkSession, source: JdbcSource,
                   tables: dict[str, str | None], out_dir: str, partitions: int = 8) -> None:
    """Copy several tables to Parquet under ``out_dir``, one folder per table.

    ``tables`` maps a table name to its numeric partition column (or None).
    Each copy is its own Spark job; the copies' partitions run in parallel
    across the cluster.
    """
    for table, column in tables.items():
        extract_table(spark, source, table, column, partitions) \
            .write.mode("overwrite").parquet(f"{out_dir}/{table.lower()}")
