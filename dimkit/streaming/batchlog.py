"""Exactly-once tables for ``foreachBatch`` jobs.

A micro-batch that fails part-way is replayed by Structured Streaming with
the same batch id. ``BatchLog`` keeps each batch's output in its own folder
(``<root>/batch_id=N``) and rewrites that folder on replay, so a replay never
duplicates rows, and state read for batch N only ever comes from batches
before N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class BatchLog:
    """Per-batch folders of one table with a fixed schema."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        (df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
           .write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}"))

    def _all(self) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self.root)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], full)
            raise

    def before(self, batch_id: int) -> DataFrame:
        """Rows written by batches earlier than ``batch_id``."""
        return self._all().filter(F.col("batch_id") < batch_id)

    def read(self) -> DataFrame:
        """Rows of every batch written so far (without the batch column)."""
        return self._all().drop("batch_id")

    def with_batch(self) -> DataFrame:
        return self._all()
