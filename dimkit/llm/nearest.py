"""Exact top-k search by inner product, with a KD-tree in each shard.

Vectors are dealt into shards. Each shard builds a KD-tree by median splits
and keeps a tight bounding box for every leaf. A query visits leaves best-first
by the largest inner product their box allows, and stops when that falls below
the k-th score it has. Queries first search one shard each; the k-th score found
there travels with them to all other shards and prunes from the start.

Queries and vectors meet in blocks of bounded size, so neither has to fit into
one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.session import work_root

SCALE = 1024
SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
LEAF_ROWS = 128
_FOUND = "query_id long, vec_id long, score long"


def build_leaves(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of each KD-tree leaf: split at the median of the widest dimension."""
    leaves, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        own = points[rows]
        widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        half = len(rows) // 2
        order = np.argpartition(own[:, widest], half)
        waiting += [rows[order[:half]], rows[order[half:]]]
    return leaves


def search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           floors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of the k best vectors for each query.

    Those below the query's floor may be missing. A vector with the query's id is
    not its neighbour. Ties go to the smaller id.
    """
    leaves = build_leaves(points)
    low = np.array([points[rows].min(axis=0) for rows in leaves])
    high = np.array([points[rows].max(axis=0) for rows in leaves])
    zero = queries * 0
    limits = np.maximum(queries, zero) @ high.T + np.minimum(queries, zero) @ low.T
    found = []
    for n, query in enumerate(queries):
        best_ids, best, floor = ids[:0], points[:0, 0], floors[n]
        for leaf in np.argsort(-limits[n], kind="stable"):
            if limits[n][leaf] < floor:
                break
            rows = leaves[leaf]
            scores = points[rows] @ query
            better = (scores >= floor) & (ids[rows] != query_ids[n])
            if not better.any():
                continue
            best_ids = np.concatenate([best_ids, ids[rows][better]])
            best = np.concatenate([best, scores[better]])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k:
                floor = max(floor, best[-1])
        found += [(int(query_ids[n]), int(i), int(s)) for i, s in zip(best_ids, best, strict=True)]
    return found


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers, padded with zeros to the same width."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _searcher(k: int):
    largest = np.iinfo(np.int64).max

    def run(table: pa.Table) -> pa.Table:
        ask = table.column("is_query")
        vectors, queries = table.filter(pc.invert(ask)), table.filter(ask)
        found = []
        if vectors.num_rows and queries.num_rows:
            width = pc.max(pc.list_value_length(table.column("v"))).as_py()
            points, asked = _matrix(vectors.column("v"), width), _matrix(queries.column("v"), width)
            floors = queries.column("floor").to_numpy().astype(np.float64)
            if width * np.abs(points).max(initial=1) * np.abs(asked).max(initial=1) >= 2.0 ** 53:
                # Doubles would round such sums; Python's integers do not.
                whole = np.vectorize(int, otypes=[object])
                points, asked, floors = whole(points), whole(asked), whole(floors)
            found = search(vectors.column("id").to_numpy(), points,
                           queries.column("id").to_numpy(), asked, floors, k)
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        columns[2] = [max(-largest, min(largest, score)) for score in columns[2]]
        return pa.table({name: pa.array(values, pa.int64()) for name, values in
                         zip(("query_id", "vec_id", "score"), columns, strict=True)})
    return run


def quantized(embedding: str) -> Column:
    """floor(1024 * x) of every component; null if the vector, or any component, is not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest rows of each query row: query_id, rank (from 1), vec_id, score.

    ``vectors`` holds vec_id and embedding; ``is_query`` marks the rows to search
    for. Scores are inner products of quantized vectors, up to the range of a
    long. Rows with a null id or a vector that is null or not finite take no
    part. A shorter vector counts as padded with zeros. Of rows that repeat an
    id, none is a neighbour of another, and they are searched for as one.
    """
    work_root(vectors.sparkSession)
    usable = vectors.select(F.col("vec_id").cast("long").alias("id"),
                            quantized("embedding").alias("v"),
                            F.coalesce(is_query, F.lit(False)).alias("ask")) \
                    .filter("id is not null and v is not null").checkpoint()
    rows, asked = usable.agg(F.count(F.lit(1)), F.count_if("ask")).first()
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-asked // QUERY_ROWS))
    queries = usable.filter("ask").dropDuplicates(["id"]).withColumn(
        "block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))
    home = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(shards))
    stored = usable.select("id", "v", F.lit(0).cast("long").alias("floor"),
                           F.lit(False).alias("is_query"),
                           F.pmod(F.xxhash64("id", F.lit(3)), F.lit(shards)).alias("shard"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
                           .alias("block"))

    def search_shards(asking: DataFrame) -> DataFrame:
        return stored.unionByName(asking.withColumn("is_query", F.lit(True))
                                  .select("id", "v", "floor", "is_query", "shard", "block")) \
            .groupBy("shard", "block").applyInArrow(_searcher(k), _FOUND)

    lowest = F.lit(-(1 << 63)).cast("long")
    first = search_shards(queries.withColumn("shard", home).withColumn("floor", lowest)).checkpoint()
    kth = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
    found = first
    if shards > 1:
        others = queries.join(kth, "id", "left") \
            .withColumn("floor", F.coalesce("floor", lowest)) \
            .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       F.lit(shards - 1).cast("long")))) \
            .filter(F.col("shard") != home)
        found = first.unionByName(search_shards(others))
    by_score = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id")))
    return found.withColumn("rank", by_score).filter(F.col("rank") <= k) \
                .select("query_id", "rank", "vec_id", "score")
