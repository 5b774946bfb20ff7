"""Graph algorithms over edge DataFrames, iterated as Spark jobs.

Vertices and edges stay distributed; each round is a join of the edge list
with the current vertex values and a grouped aggregate. The vertex table is
checkpointed to the shared work folder every few rounds so plans and lineage
stay short, and the only values brought to the driver are one number per
convergence check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.session import work_root


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst",
               weight: str | None = None) -> DataFrame:
    """Both directions of every edge, as (src, dst[, weight])."""
    cols = [F.col(src).alias("src"), F.col(dst).alias("dst")]
    back = [F.col(dst).alias("src"), F.col(src).alias("dst")]
    if weight:
        cols.append(F.col(weight).alias("weight"))
        back.append(F.col(weight).alias("weight"))
    return edges.select(*cols).unionByName(edges.select(*back))


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component, size): component is the smallest vertex id reachable.

    Large-star and small-star rounds: every vertex hands its larger neighbours,
    then its smaller ones, to the smallest vertex it knows, until each component
    is one star around its smallest vertex. The number of rounds grows with the
    logarithm of the graph's size, not with its longest path, and rounds run
    until the edge list no longer changes. Self-loops keep a lone vertex in the
    result; edges with a null end are ignored.
    """
    work_root(edges.sparkSession)
    named = edges.select("src", "dst").dropna().distinct().checkpoint()
    links = named.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    seen = None
    while True:
        around = undirected(links)
        least = around.groupBy("src").agg(F.min("dst").alias("_near")) \
                      .select("src", F.least("src", "_near").alias("root"))
        # Large star: neighbours above the vertex go to its smallest neighbour.
        links = around.filter(F.col("dst") > F.col("src")).join(least, "src") \
                      .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct()
        # Small star: the vertex and its smaller neighbours do the same.
        least = links.groupBy("src").agg(F.min("dst").alias("root"))
        down = links.join(least, "src")
        links = down.select(F.col("dst").alias("src"), F.col("root").alias("dst")) \
                    .unionByName(least.select("src", F.col("root").alias("dst"))) \
                    .filter(F.col("src") != F.col("dst")).distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)),
                          F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("dst").alias("vertex"), F.col("dst").alias("component"))
    alone = named.select(F.explode(F.array("src", "dst")).alias("vertex"))
    labels = links.select(F.col("src").alias("vertex"), F.col("dst").alias("component")) \
                  .unionByName(roots) \
                  .unionByName(alone.select("vertex", F.col("vertex").alias("component"))) \
                  .groupBy("vertex").agg(F.min("component").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("vertex", "component", "size")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """(vertex, rank) of an undirected weighted graph: the fixed point of
    rank(v) = (1 - d)/n + d * sum over neighbours u of rank(u) * w(u,v) / W(u),
    where W(u) is the sum of u's edge weights. Every vertex must have an edge.

    Rounds run until that formula moves no rank by more than ``tolerance``. Each
    round also goes on in the direction of the last one (Chebyshev's iteration,
    which undirected graphs allow), so a third of the plain formula's rounds are
    enough. Edges are dealt out once, by vertex; later only ranks move. Without
    edges the result is empty.
    """
    work_root(edges.sparkSession)
    parts = 2 * edges.sparkSession.sparkContext.defaultParallelism
    links = undirected(edges, weight="weight").repartition(parts, "src").sortWithinPartitions("src").persist()
    ranks = links.groupBy(F.col("src").alias("vertex")).agg(F.sum("weight").alias("total")).checkpoint()
    n = ranks.count()
    if n == 0:
        links.unpersist()
        return ranks.select("vertex", F.lit(0.0).alias("rank"))
    base, pull = (1.0 - damping) / n, 1.0
    ranks = ranks.select("vertex", "total", F.lit(1.0 / n).alias("rank"), F.lit(1.0 / n).alias("before"))
    while True:
        given = ranks.select(F.col("vertex").alias("src"), (F.col("rank") / F.col("total")).alias("_each"))
        flow = links.join(given, "src").groupBy(F.col("dst").alias("vertex")) \
                    .agg(F.sum(F.col("_each") * F.col("weight")).alias("_in"))
        moved = ranks.join(flow, "vertex") \
                     .withColumn("next", F.lit(base) + F.lit(damping) * F.col("_in")).checkpoint()
        if moved.agg(F.max(F.abs(F.col("next") - F.col("rank")))).first()[0] <= tolerance:
            break
        ranks = moved.select(
            "vertex", "total", (F.lit(pull) * (F.col("next") - F.col("before")) + F.col("before")).alias("rank"),
            F.col("rank").alias("before"))
        pull = 1 / (1 - damping ** 2 / 2) if pull == 1.0 else 1 / (1 - damping ** 2 * pull / 4)
    links.unpersist()
    return moved.select("vertex", F.col("next").alias("rank"))
