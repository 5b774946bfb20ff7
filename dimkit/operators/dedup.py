"""Reducing landed extracts to one row per key.

All three reductions are bounded aggregates (``max``/``min`` of a struct,
``count``) that Spark combines map-side before the shuffle, so a key repeated
millions of times costs one small partial result per task, never a
collected group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    Rows equal in key and order value must be copies of each other (the
    landed tables promise this for their extract date); the struct maximum
    then picks one of them. Rows with a NULL key are kept as their own group.
    Every column rides in the struct, so project to the columns needed first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order, *rest]])
              .select(*df.columns))


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, for tables whose rows equal in key are copies."""
    return df.dropDuplicates([key])


def accept_snapshot(snapshot: DataFrame, key: str, group: str = "load_date"
                    ) -> tuple[DataFrame, DataFrame]:
    """Split one or more snapshot loads into accepted rows and rejected-row counts.

    Per ``group`` (a load) and key: rows with a NULL key are rejected; exact
    repeats count once; a key carrying two or more different rows in one load
    is rejected for that load. Accepted rows keep the snapshot's columns.
    Rejected counts give, per load and reason, the number of landed rows
    dropped (repeats counted) and keys affected.

    Detecting "two different rows" compares the struct minimum and maximum of
    each key's rows, which needs no per-key collection.
    """
    rest = [c for c in snapshot.columns if c not in (key, group)]
    row = F.struct(*[F.col(c) for c in rest])
    per_key = (snapshot.filter(F.col(key).isNotNull())
               .groupBy(group, key)
               .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                    F.count(F.lit(1)).alias("_rows")))
    agree = F.col("_lo") == F.col("_hi")
    accepted = (per_key.filter(agree)
                .select(group, key, *[F.col(f"_lo.{c}").alias(c) for c in rest])
                .select(*snapshot.columns))
    conflicting = (per_key.filter(~agree)
                   .groupBy(group)
                   .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("keys"))
                   .withColumn("reason", F.lit("conflicting_rows")))
    null_keys = (snapshot.filter(F.col(key).isNull())
                 .groupBy(group)
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("keys", F.lit(0).cast("long"))
                 .withColumn("reason", F.lit("null_key")))
    rejected = conflicting.unionByName(null_keys)
    return accepted, rejected


def rejected_rows(snapshot: DataFrame, key: str, group: str = "load_date") -> DataFrame:
    """The landed rows ``accept_snapshot`` drops, each with its reason."""
    bad = conflicting_keys(snapshot, key, group).withColumn("_bad", F.lit(True))
    conflicting = (snapshot.filter(F.col(key).isNotNull())
                   .join(bad, [group, key], "left_semi")
                   .withColumn("reason", F.lit("conflicting_rows")))
    null_keys = snapshot.filter(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
    return null_keys.unionByName(conflicting)


def conflicting_keys(snapshot: DataFrame, key: str, group: str = "load_date") -> DataFrame:
    """(group, key) pairs whose key carries two or more different rows in one load."""
    rest = [c for c in snapshot.columns if c not in (key, group)]
    row = F.struct(*[F.col(c) for c in rest])
    return (snapshot.filter(F.col(key).isNotNull())
            .groupBy(group, key)
            .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .filter(F.col("_lo") != F.col("_hi"))
            .select(group, key))
