"""Find benchmark items copied into documents, also when their passages are reordered.

Greedy string tiling measures how much of an item a document holds: the longest
common run of words that no earlier tile covers is marked in both texts, again
and again, until no common run of ``MIN_TILE`` words is left. An item is leaked
when tiles cover at least ``MIN_COVERED`` of its words. Order does not matter.

1. A bitmap of fixed size marks the seeds (hashes of ``MIN_TILE`` words) that
   occur in the benchmark. It reaches every task; its size does not depend on
   the data. A larger benchmark only makes it less selective.
2. Documents keep just the runs of words whose seeds are marked. Nothing else in
   them can be part of a tile, so this loses nothing, and a clean document
   leaves the job here.
3. Kept runs are joined with the benchmark on shared seeds. An item must share
   at least one of its rarest seeds, or too little of it would be covered;
   seeds common to many items therefore make no pairs.
4. Each joined pair of document and item is tiled by running Karp-Rabin hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm import textcodes
from dimkit.session import work_root

MIN_TILE = 5
MIN_COVERED = 0.6
# The bitmap has 2**BITMAP_BITS bits: 4 MB.
BITMAP_BITS = 25


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, words, seeds): all word codes of an item, and its distinct seeds."""
    for batch in batches:
        for part in textcodes.pieces(batch):
            words, rows = textcodes.word_codes(part.column("text"))
            seeds, at = textcodes.shingle_codes(words, rows, MIN_TILE)
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id"), _lists(words, rows),
                 pa.array([np.unique(seeds[a:b]).view(np.int64)
                           for a, b in zip(at[:-1], at[1:], strict=True)],
                          pa.list_(pa.int64()))], names=["item_id", "words", "seeds"])


def _lists(codes: np.ndarray, rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(codes.view(np.int64)))


def _marked_runs(bitmap: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the runs of each document whose seeds are in the bitmap.

    ``words`` holds the runs one after the other, with a zero between them.
    """
    shift = np.uint64(64 - BITMAP_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textcodes.pieces(batch):
                words, rows = textcodes.word_codes(part.column("text"))
                seeds, at = textcodes.shingle_codes(words, rows, MIN_TILE)
                spot = seeds >> shift
                marked = np.flatnonzero((bitmap[spot >> np.uint64(3)]
                                         >> (spot & np.uint64(7)).astype(np.uint8)) & 1)
                if not len(marked):
                    continue
                row = np.searchsorted(at, marked, side="right") - 1
                begin = marked - at[row] + rows[row]
                end = np.minimum(begin + MIN_TILE, rows[row + 1])
                ids, kept, found = [], [], []
                for k in np.unique(row).tolist():
                    own = slice(*np.searchsorted(row, [k, k + 1]).tolist())
                    covered = np.zeros(rows[k + 1] - rows[k] + 1, dtype=np.int64)
                    np.add.at(covered, begin[own] - rows[k], 1)
                    np.add.at(covered, end[own] - rows[k], -1)
                    inside = np.cumsum(covered[:-1]) > 0
                    # A word after a gap is preceded by a zero, so no tile spans the gap.
                    breaks = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
                    text = words[rows[k]:rows[k + 1]].copy()
                    spaced = np.insert(text, breaks, 0)
                    kept.append(spaced[np.insert(inside, breaks, True)].view(np.int64))
                    found.append(np.unique(seeds[marked[own]]).view(np.int64))
                    ids.append(k)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(ids)),
                     pa.array(kept, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64()))],
                    names=["doc_id", "words", "seeds"])
    return run


def seed_bitmap(items: DataFrame) -> np.ndarray:
    """The fixed-size bitmap of all seeds of ``items``, merged in Spark 64 bits at a time."""
    spot = F.shiftrightunsigned(F.col("seed"), 64 - BITMAP_BITS)
    cells = items.select(F.explode("seeds").alias("seed")) \
        .groupBy((spot / 64).cast("int").alias("cell")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(shiftrightunsigned(seed, "
                             f"{64 - BITMAP_BITS}), 64) as int))")).alias("bits")).collect()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.int64)
    for cell, bits in cells:
        bitmap[cell] = bits
    return bitmap.view(np.uint8)


def _free_runs(words: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of all runs of ``size`` words that are free throughout."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[size:] == taken[:-size])
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * textcodes.powers(textcodes.BASE, len(words)), out=sums[1:])
    back = textcodes.powers(pow(textcodes.BASE, -1, 1 << 64), len(words))
    return starts, (sums[starts + size] - sums[starts]) * back[starts]


def tiled_words(item: np.ndarray, text: np.ndarray) -> int:
    """How many words of ``item`` greedy string tiling covers with runs of ``text``.

    Zeros in ``text`` match nothing. An item shorter than a tile must match whole.
    """
    free_item, free_text = np.ones(len(item), dtype=bool), text != 0
    least = min(MIN_TILE, len(item))
    size = min(len(item), len(text))

    def common(length: int) -> bool:
        return bool(np.isin(_free_runs(item, free_item, length)[1],
                            _free_runs(text, free_text, length)[1]).any())

    while size >= least:
        # The longest common run: a shorter one exists wherever a longer one does.
        low, high = least - 1, size
        while low < high:
            middle = high if high == size else (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        size = low
        if size < least:
            break
        places: dict[int, list[int]] = {}
        for at, code in zip(*_free_runs(text, free_text, size), strict=True):
            places.setdefault(int(code), []).append(int(at))
        for at, code in zip(*_free_runs(item, free_item, size), strict=True):
            for other in places.get(int(code), ()):
                mine, its = slice(at, at + size), slice(other, other + size)
                if free_item[mine].all() and free_text[its].all():
                    free_item[mine] = free_text[its] = False
                    break
    return int(len(item) - free_item.sum())


def _tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        item, text = batch.column("item_words"), batch.column("words")
        covered, sizes = [], []
        for k in range(batch.num_rows):
            words = item[k].values.to_numpy().view(np.uint64)
            covered.append(tiled_words(words, text[k].values.to_numpy().view(np.uint64)))
            sizes.append(len(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(covered, pa.int64()),
             pa.array(sizes, pa.int64())], names=["doc_id", "item_id", "covered_words", "item_words"])


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_covered: float = MIN_COVERED) -> DataFrame:
    """Pairs of document and benchmark item of which the document holds ``min_covered`` or more.

    Takes docs (doc_id, text) and benchmark (item_id, text). Returns doc_id,
    item_id, covered_words and item_words. Null, empty and blank texts match
    nothing. An item of fewer than five words counts only where it is a
    document's whole text. Rows that repeat a doc_id or item_id are matched one
    by one, and each pair is returned once, with its best coverage. Rows
    without an id take no part.
    """
    work_root(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna() \
        .mapInArrow(_word_batches, "item_id long, words array<long>, seeds array<long>") \
        .filter(F.size("words") > 0).withColumn("item", F.xxhash64("item_id", "words")) \
        .dropDuplicates(["item"]).checkpoint()
    parts = docs.select(F.col("doc_id").cast("long"), "text").dropna() \
        .mapInArrow(_marked_runs(seed_bitmap(items)),
                    "doc_id long, words array<long>, seeds array<long>") \
        .withColumn("part", F.xxhash64("doc_id", "words")).checkpoint()
    pairs = parts.select("part", F.explode("seeds").alias("seed")) \
                 .join(_rare_seeds(items, min_covered), "seed").select("part", "item").distinct()
    return pairs.join(parts.select("part", "doc_id", "words"), "part") \
        .join(items.select("item", "item_id", F.col("words").alias("item_words")), "item") \
        .select("doc_id", "item_id", "words", "item_words") \
        .mapInArrow(_tile_batches,
                    "doc_id long, item_id long, covered_words long, item_words long") \
        .filter(F.col("covered_words") >= F.col("item_words") * min_covered) \
        .groupBy("doc_id", "item_id").agg(F.max("covered_words").alias("covered_words"),
                                          F.max("item_words").alias("item_words"))


def _rare_seeds(items: DataFrame, min_covered: float) -> DataFrame:
    """(item, seed): each item's rarest seeds, so many that a leak must share one of them.

    Tiles that cover w words hold at least w / MIN_TILE seeds. Less those that
    repeat within the item, so many of its distinct seeds must be shared, and
    the seeds that are not shared cannot fill the list.
    """
    seeds = items.select("item", F.size("words").alias("n_words"),
                         F.size("seeds").alias("n_seeds"), F.explode("seeds").alias("seed"))
    frequency = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("n_items"))
    repeats = F.greatest(F.col("n_words") - MIN_TILE + 1, F.lit(1)) - F.col("n_seeds")
    shared = F.greatest(F.ceil(F.col("n_words") * min_covered / MIN_TILE) - repeats, F.lit(1))
    return seeds.join(frequency, "seed").groupBy("item", "n_words", "n_seeds") \
        .agg(F.sort_array(F.collect_list(F.struct("n_items", "seed"))).alias("by_rarity")) \
        .select("item", F.explode(F.slice("by_rarity", F.lit(1),
                                          (F.col("n_seeds") - shared + 1).cast("int"))).alias("s")) \
        .select("item", F.col("s.seed").alias("seed"))
