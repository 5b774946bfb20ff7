"""Exact ranking without funnelling rows through one task.

``Window.orderBy(...)`` with no partition clause sorts every row in a single
task. ``global_positions`` instead range-partitions on the full ordering
(ties split across partitions by the later sort columns), sorts inside each
partition, and adds to each row's index inside its partition the number of
rows in all earlier partitions. The per-partition counts are one small row
per partition.

``top_k_per_group`` ranks within groups in two phases: first inside
(group, hash bucket) sub-groups, keeping k rows each, then among the
survivors of each group. A group holding a third of all rows is spread over
the buckets, and the final phase sees at most k x buckets rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.session import work_root

_LOW_BITS = 33


def global_positions(df: DataFrame, order: Sequence[Column], position: str,
                     partitions: int | None = None) -> DataFrame:
    """Append ``position`` = 1, 2, ... n in ``order`` (which must be a total order).

    The range-partitioned, sorted rows are checkpointed to the shared work
    folder so that counting and numbering see the same partitions.
    """
    spark = df.sparkSession
    work_root(spark)
    n_parts = max(1, partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    # monotonically_increasing_id() holds the partition index in the upper
    # bits and the row's index within its partition in the lower 33 bits.
    tagged = (df.repartitionByRange(n_parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    index = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (tagged.withColumn("_pid", part)
                  .join(F.broadcast(offsets), "_pid")
                  .withColumn(position, (F.col("_off") + index + 1).cast("long"))
                  .drop("_mid", "_pid", "_off"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank", spread_by: str | None = None,
                    buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order within a group).

    ``spread_by`` names a column whose hash spreads a group's rows over
    ``buckets`` sub-groups for the first phase.
    """
    if spread_by:
        bucket = F.pmod(F.hash(F.col(spread_by)), F.lit(buckets))
        first = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(first)).filter(F.col("_r1") <= k) \
               .drop("_r1")
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(final)).filter(F.col(rank) <= k)
