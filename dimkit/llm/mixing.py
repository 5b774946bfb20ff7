"""Mix document sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the output divided by
its share of the input. Each document draws its number of copies from a Poisson
distribution with that mean, by inverting the distribution at a number hashed
from the document and a seed. A rerun, or a task repeated after an executor is
lost, draws the same copies. The copies are then shuffled globally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.session import work_root

# Default target: a source's weight is its size to this power, which lifts small sources.
TEMPER = 0.5
# A larger mean is drawn as a sum of equal parts, so exp(-mean) never vanishes.
PART_MEAN = 32
# The chance of more copies than this in one part is below 1e-30.
PART_COPIES = 160
# The source table is sent to every task only up to this many characters of names.
BROADCAST_CHARS = 1_000_000


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def source_rates(docs: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """(source, rate): mean copies per document so that sources reach their target shares.

    ``targets`` holds (source, weight); a source without a weight there gets no
    copies. By default weights are tempered sizes. The output is about as large
    as the input. A null source counts as one source.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if targets is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(TEMPER)))
    else:
        wanted = targets.select(F.col("source").alias("_named"), "weight")
        sizes = sizes.join(wanted, F.col("source").eqNullSafe(F.col("_named")), "left") \
                     .select("source", "n", F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
                             .alias("weight"))
    sizes = sizes.checkpoint()
    total, weights = sizes.agg(F.sum("n"), F.sum("weight")).first()
    if not weights:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    return sizes.select("source", (F.col("weight") / F.lit(weights) * F.lit(total) / F.col("n"))
                        .alias("rate"))


def _copies(rate: str, key: Column, seed: int) -> Column:
    """The Poisson number of copies at the given mean, hashed from the key."""
    parts = F.ceil(F.col(rate) / PART_MEAN).cast("int")
    return F.when(F.col(rate) > 0, F.aggregate(
        F.sequence(F.lit(1), parts), F.lit(0),
        lambda sum_, part: sum_ + F.size(F.filter(
            "_below", lambda chance: chance <= _uniform(key, F.lit(seed), part))))).otherwise(0)


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, seed: int = 1) -> DataFrame:
    """Replicate documents so that sources reach their target weights, in random order.

    Returns the columns of ``docs`` and copy_no (from 1; it replaces a column of
    that name). Documents that draw zero are absent. Rows equal in doc_id and
    text draw the same number. Without doc_id the text alone decides.
    """
    work_root(docs.sparkSession)
    rates = source_rates(docs, targets)
    mean = F.col("rate") / F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1))
    # _below[k] is the chance of at most k copies in one part.
    chances = F.transform(F.sequence(F.lit(0), F.lit(PART_COPIES)), lambda k: F.exp(
        -mean + k * F.log(mean) - F.element_at(_log_factorials(), k + 1)))
    rates = rates.withColumn("_chances", F.when(F.col("rate") > 0, chances)) \
        .withColumn("_below", F.aggregate(
            "_chances", F.array().cast("array<double>"),
            lambda list_, chance: F.concat(list_, F.array(
                F.coalesce(F.try_element_at(list_, F.lit(-1)), F.lit(0.0)) + chance)))) \
        .select(F.col("source").alias("_source"), "rate", "_below").checkpoint()
    chars = rates.agg(F.sum(F.length("_source") + F.lit(1))).first()[0] or 0
    if chars <= BROADCAST_CHARS and rates.count() <= BROADCAST_CHARS // 100:
        rates = F.broadcast(rates)
    kept = [c for c in docs.columns if c != "copy_no"]
    key = F.xxhash64("doc.doc_id", "doc.text")
    copies = docs.select(F.struct(*kept).alias("doc")) \
        .join(rates, F.col("doc.source").eqNullSafe(F.col("_source"))) \
        .withColumn("_copies", _copies("rate", key, seed)).filter("_copies > 0") \
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy_no"))
    order = F.xxhash64(key, "copy_no", F.lit(seed), F.lit("order"))
    return copies.withColumn("_order", order).repartition("_order") \
        .sortWithinPartitions(F.xxhash64("_order")).select("doc.*", "copy_no")


def _log_factorials() -> Column:
    return F.array(*[F.lit(math.lgamma(k + 1)) for k in range(PART_COPIES + 1)])
