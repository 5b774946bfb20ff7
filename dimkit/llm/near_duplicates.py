"""Near-duplicate groups of documents by MinHash sketches and exact checks.

A document is the set of its five-word shingles. Two documents are linked when
their sets' Jaccard similarity is 0.75 or more; a group is everything reachable
over links.

1. Fast similarity sketching fills 128 coordinates per document: each round
   throws every shingle into one hashed bin and keeps the smallest value per
   bin. A later round's values are larger than all earlier ones, and after 128
   random rounds, round 128 + i throws everything into bin i. So every
   coordinate fills, most documents need one or two rounds, and the share of
   equal coordinates estimates the similarity with Chernoff-type bounds.
2. Documents with equal sets collapse to the one with the smallest id.
3. 32 bands of 4 coordinates make buckets. A pair at 0.75 shares no bucket with
   a chance of about five in a million.
4. Within a bucket, sketches choose pairs. First only a spanning forest of the
   most similar ones, which already joins most members of a large group.
5. Every chosen pair is confirmed on the full shingle sets of both texts.
6. Buckets whose documents are still in different groups are then compared in
   full, so no link is lost to the shortcut. A small bucket gives its pairs. A
   larger one would give too many: its texts are brought together in blocks of
   about ``BLOCK`` members, and one matrix product counts what they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm import textcodes
from dimkit.llm.steps import settled
from dimkit.operators.graph import connected_components
from dimkit.session import work_root

SHINGLE_WORDS = 5
MIN_PERCENT = 75
COORDINATES = 128
BAND_ROWS = 4
BLOCK = 512
BLOCK_WORDS = 1_000_000
# Up to this many members, a bucket's pairs are listed one by one.
FEW = 8
# Columns of the membership matrix that are multiplied at once.
COLUMNS = 8192
# Five standard deviations of the estimate below a true similarity of 0.75.
MIN_ESTIMATE = 0.55

_UNSET = np.uint64(textcodes.MASK)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle codes of each row, and the offsets between rows."""
    codes, rows = textcodes.shingle_codes(*textcodes.word_codes(texts), SHINGLE_WORDS)
    for lo, hi in zip(rows[:-1], rows[1:], strict=True):
        codes[lo:hi].sort()
    first = np.ones(len(codes), dtype=bool)
    first[1:] = codes[1:] != codes[:-1]
    first[rows[:-1][rows[:-1] < len(codes)]] = True
    return codes[first], np.concatenate([[0], np.cumsum(first)])[rows]


def fast_sketch(codes: np.ndarray, rows: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` coordinates for each set; ``size`` is a power of two up to 128."""
    n = len(rows) - 1
    owner = np.repeat(np.arange(n), np.diff(rows))
    best = np.full(n * size, _UNSET, dtype=np.uint64)
    for turn in range(2 * size):
        if not len(codes):
            break
        seed = ((turn + 1) * textcodes.BASE) & textcodes.MASK
        hashed = textcodes.mix(codes ^ np.uint64(seed))
        bins = (hashed & np.uint64(size - 1)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(best, owner * size + bins,
                      (hashed >> np.uint64(8)) | np.uint64(turn << 56))
        unfilled = (best.reshape(n, size) == _UNSET).any(axis=1)[owner]
        codes, owner = codes[unfilled], owner[unfilled]
    return best.reshape(n, size)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in textcodes.pieces(batch):
            codes, rows = shingle_sets(part.column("text"))
            sketch = fast_sketch(codes, rows)
            sums = np.zeros((2, len(codes) + 1), dtype=np.uint64)
            np.cumsum(codes, out=sums[0, 1:])
            np.cumsum(textcodes.mix(codes), out=sums[1, 1:])
            keys = (sums[:, rows[1:]] - sums[:, rows[:-1]]).view(np.int64)
            bands = np.zeros((part.num_rows, COORDINATES // BAND_ROWS), dtype=np.uint64)
            bands += np.arange(bands.shape[1], dtype=np.uint64)
            for k in range(BAND_ROWS):
                bands = textcodes.mix(bands + sketch[:, k::BAND_ROWS])
            flat = pa.array(bands.view(np.int64).ravel())
            low = np.ascontiguousarray((sketch & np.uint64(255)).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(rows)), pa.array(keys[0]),
                 pa.array(keys[1]),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(part.num_rows + 1) * bands.shape[1], pa.int32()), flat),
                 pa.array([row.tobytes() for row in low], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands, sketch) of each row of (doc_id, text).

    ``set_a`` and ``set_b`` together identify the shingle set.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketch_batches, "doc_id long, n_shingles long, set_a long, set_b long, "
                         "bands array<long>, sketch binary")


def _spanning_pairs(alike: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges of a spanning forest that joins the most similar members first."""
    n = len(alike)
    parent = np.zeros(n, dtype=np.int64)
    near = np.full(n, -1.0)
    waiting = np.ones(n, dtype=bool)
    for _ in range(n):
        at = int(np.argmax(np.where(waiting, near, -2.0)))
        waiting[at] = False
        if near[at] >= MIN_ESTIMATE:
            yield int(parent[at]), at
        closer = alike[at] > near
        near[closer], parent[closer] = alike[at][closer], at


def _forest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most similar pairs of each block; rows hold lists of members (doc_id, sketch)."""
    for batch in batches:
        pairs = []
        for row in range(batch.num_rows):
            members = batch.column("members")[row].values
            ids = members.field(0).to_pylist()
            codes = np.frombuffer(b"".join(members.field(1).to_pylist()), dtype=np.uint8)
            codes = codes.reshape(len(ids), COORDINATES)
            alike = np.empty((len(ids), len(ids)), dtype=np.float32)
            for k in range(len(ids)):
                alike[k] = np.count_nonzero(codes == codes[k], axis=1)
            # Two unequal coordinates agree in their low byte once in 256 times.
            alike = (alike / COORDINATES - 1 / 256) / (1 - 1 / 256)
            pairs += [(min(ids[a], ids[b]), max(ids[a], ids[b])) for a, b in _spanning_pairs(alike)]
        yield _pair_batch(pairs)


def _pair_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)],
                                      names=["src", "dst"])


def shared_counts(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many codes each two sets have in common."""
    n = len(rows) - 1
    owner = np.repeat(np.arange(n), np.diff(rows))
    _, column, times = np.unique(codes, return_inverse=True, return_counts=True)
    several = times > 1
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n))
    for start in range(0, int(several.sum()), COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS])
        present = np.zeros((n, COLUMNS), dtype=np.float32)
        present[owner[lo:hi], column[lo:hi] - start] = 1
        shared += present @ present.T
    return shared


def _block_link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join different groups of a block; members are (doc_id, group, text)."""
    for batch in batches:
        for row in range(batch.num_rows):
            members = batch.column("members")[row].values
            ids, groups = members.field(0).to_pylist(), members.field(1).to_pylist()
            codes, rows = shingle_sets(members.field(2))
            shared, sizes = shared_counts(codes, rows), np.diff(rows)
            alike = 100 * shared >= MIN_PERCENT * (sizes[:, None] + sizes - shared)
            _, group = np.unique(groups, return_inverse=True)
            alike &= group[:, None] != group
            pairs = []
            while len(found := np.argwhere(alike)):
                a, b = found[0].tolist()
                pairs.append((min(ids[a], ids[b]), max(ids[a], ids[b])))
                group[group == group[b]] = group[a]
                alike &= group[:, None] != group
            yield _pair_batch(pairs)


def _blocks(members: DataFrame, all_pairs: bool, *columns: str) -> DataFrame:
    """Members (bucket, size, words, doc_id, ...) gathered by bucket: one row per block.

    A bucket larger than a block is dealt into blocks by a hash of the member
    and the bucket; with ``all_pairs`` each two blocks also meet once.
    """
    count = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("words") / BLOCK_WORDS)).cast("int")
    dealt = members.withColumn("side", F.pmod(F.xxhash64("doc_id", "bucket"), count).cast("int"))
    other = F.explode(F.sequence(F.lit(0), count - 1)) if all_pairs else F.col("side")
    return (dealt.withColumn("other", other)
                 .groupBy("bucket", F.least("side", "other").alias("lo"),
                          F.greatest("side", "other").alias("hi"))
                 .agg(F.collect_list(F.struct(*columns)).alias("members"))
                 .filter(F.size("members") > 1).select("members"))


def _linked_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A fraction of the usual piece, since each row holds two texts.
        for part in textcodes.pieces(batch, "text_a", textcodes.PIECE_BYTES // 4):
            a, rows_a = shingle_sets(part.column("text_a"))
            b, rows_b = shingle_sets(part.column("text_b"))
            keep = np.zeros(part.num_rows, dtype=bool)
            for k in range(part.num_rows):
                x, y = a[rows_a[k]:rows_a[k + 1]], b[rows_b[k]:rows_b[k + 1]]
                both = np.concatenate([x, y])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[k] = 100 * shared >= MIN_PERCENT * (len(both) - shared)
            yield part.select(["src", "dst"]).filter(pa.array(keep))


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose full shingle sets are similar enough."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return (pairs.join(texts.select(F.col("doc_id").alias("src"), F.col("text").alias("text_a")),
                       "src")
                 .join(texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("text_b")),
                       "dst")
                 .select("src", "dst", "text_a", "text_b")
                 .mapInArrow(_linked_batches, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text; other columns are ignored) by near-duplicate links.

    Returns one row per input row: doc_id, n_shingles (size of its shingle set),
    component_id (the smallest doc_id reachable over links, itself included) and
    kept (true for the one document that stands for its group).

    A text with one to four words counts as a single shingle. Null, empty and
    blank texts have no shingles and link with nothing. Rows that repeat a
    doc_id count as one document. A row without doc_id joins the group of an
    equal text, or stays alone with a null component_id and is kept.
    """
    work_root(docs.sparkSession)
    known = settled(sketches(docs))
    sets = known.filter("n_shingles > 0")
    by_set = ["n_shingles", "set_a", "set_b"]
    reps = settled(sets.groupBy(*by_set).agg(F.min("doc_id").alias("rep"),
                                             F.first("bands").alias("bands"),
                                             F.first("sketch").alias("sketch")))
    named = reps.filter(F.col("rep").isNotNull()).withColumnRenamed("rep", "doc_id")
    placed = named.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"),
                                          F.sum("n_shingles").alias("words")).filter("size > 1")
    members = settled(placed.drop("n_shingles").join(shared, "bucket"))
    first = settled(_blocks(members.join(named.select("doc_id", "sketch"), "doc_id"), False,
                            "doc_id", "sketch")
                    .mapInArrow(_forest_batches, "src long, dst long").distinct())
    links = settled(confirmed(first, docs))
    groups = connected_components(links).select(F.col("vertex").alias("doc_id"),
                                                F.col("component").alias("group"))
    grouped = members.join(groups, "doc_id", "left") \
                     .withColumn("group", F.coalesce("group", "doc_id"))
    mixed = grouped.groupBy("bucket").agg(F.min("group").alias("_lo"), F.max("group").alias("_hi")) \
                   .filter("_lo < _hi").select("bucket")
    mixed = settled(grouped.join(mixed, "bucket"))
    few, many = mixed.filter(F.col("size") <= FEW), mixed.filter(F.col("size") > FEW)
    partner = few.select("bucket", F.col("doc_id").alias("dst"), F.col("group").alias("_group"))
    rest = few.withColumnRenamed("doc_id", "src").join(partner, "bucket") \
              .filter("src < dst and group != _group").select("src", "dst").distinct() \
              .join(first, ["src", "dst"], "left_anti")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    more = settled(confirmed(rest, docs)).unionByName(settled(
        _blocks(many.join(texts, "doc_id"), True, "doc_id", "group", "text")
        .mapInArrow(_block_link_batches, "src long, dst long")))
    final = connected_components(links.unionByName(more)) \
        .select(F.col("vertex").alias("rep"), "component")
    members_of = reps.select(*by_set, "rep").join(final, "rep", "left") \
                     .select(*by_set, F.coalesce("component", "rep").alias("component_id"))
    grouped_docs = sets.select("doc_id", *by_set).join(members_of, by_set) \
                       .select("doc_id", "n_shingles", "component_id")
    alone = known.filter("n_shingles = 0").select("doc_id", "n_shingles",
                                                  F.col("doc_id").alias("component_id"))
    return grouped_docs.unionByName(alone) \
                       .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
