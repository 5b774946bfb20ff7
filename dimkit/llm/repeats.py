"""Remove every passage of 100 bytes or more that already occurs earlier in the corpus.

The method is a suffix array over sampled suffixes, sorted across the cluster.

1. Anchors sample the text: in each stretch of 100 bytes, the 50-byte string
   with the smallest hash. Equal stretches choose the same anchor, so no repeat
   is missed, and only about one suffix in 25 is kept. A run is the group of
   neighbouring 100-byte strings that chose the same anchor.
2. Runs are range-partitioned by their leading tokens (anchor, then content),
   with splitters that Spark samples, and sorted within each partition by these
   keys and their place in the corpus. A run equal to the one before it repeats
   as a whole. A key that fills many partitions is split by place as well.
3. Runs that differ but share an anchor may still have some 100-byte strings in
   common. Only for them are all their 100-byte strings sorted in the same way.
4. A partition cannot see what lies just before its first row. In step 2 such a
   row goes on to step 3. In step 3 the first and last rows of all partitions
   are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimkit.llm import textcodes
from dimkit.llm.steps import settled
from dimkit.session import work_root

SPAN = 100
ANCHOR = 50
# A run is kept as one number: its start times this, plus how many strings it holds (51 at most).
PACK = 64
# Of a packed minimum, the low bits hold the place within a piece of text.
_PLACE_BITS = np.uint64(30)
_NO_ANCHOR = np.uint64(textcodes.MASK)


class Fingerprints:
    """Hashes of any stretch of a byte array, from one prefix sum."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(textcodes.BYTE_CODES[data] * textcodes.powers(textcodes.BASE, n), out=self.sums[1:])
        self.back = textcodes.powers(pow(textcodes.BASE, -1, 1 << 64), n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return textcodes.mix((self.sums[ends] - self.sums[starts]) * self.back[starts]
                             + (ends - starts).astype(np.uint64))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, _NO_ANCHOR)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 100-byte strings that share an anchor, within the rows that ``bounds`` separates.

    Returns row, start (in ``data``), number of strings, anchor hash and content hash.
    """
    prints = Fingerprints(data)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = prints.of(places, places + ANCHOR)
    packed = ((hashes >> _PLACE_BITS) << _PLACE_BITS) | places.astype(np.uint64)
    best = _window_minimum(packed, SPAN - ANCHOR + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    count = len(best)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = row[:count] == row[SPAN - 1:]
    new = np.ones(count, dtype=bool)
    new[1:] = (best[1:] != best[:-1]) | (inside[1:] != inside[:-1]) | (row[1:count] != row[:count - 1])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, count))
    starts, lengths = starts[inside[starts]], lengths[inside[starts]]
    return (row[starts], starts, lengths, hashes[best[starts].astype(np.int64)],
            prints.of(starts, starts + lengths + SPAN - 1))


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in textcodes.pieces(batch):
            raw, ends = textcodes.text_bytes(part.column("text"))
            if ends[-1] - ends[0] < SPAN:
                continue
            row, start, length, anchor, content = anchored_runs(raw[ends[0]:ends[-1]], ends - ends[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)),
                 pa.array(content.view(np.int64)), part.column("doc_id").take(pa.array(row)),
                 pa.array(start - (ends[:-1] - ends[0])[row]), pa.array(length, pa.int32())],
                names=["anchor", "content", "doc_id", "start", "length"])


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted runs, those that repeat the run before them, and those to look at more closely."""
    before = None     # the last row of the previous batch
    waiting = None    # the first run of the current anchor, while no other content follows
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, content, doc, start, length = _columns(batch, "anchor", "content", "doc_id", "start",
                                                       "length")
        last = before or (~anchor[0], 0, 0, 0)
        same_anchor = anchor == np.append(last[0], anchor[:-1])
        same = same_anchor & (content == np.append(last[1], content[:-1]))
        same_place = same & (doc == np.append(last[2], doc[:-1])) & (start == np.append(last[3], start[:-1]))
        closer = same_anchor & ~same
        # The first run of an anchor matters once a second content follows.
        heads = np.flatnonzero(~same_anchor)
        group = np.cumsum(~same_anchor)
        several = np.bincount(group[closer], minlength=group[-1] + 1) > 0
        closer[heads[several[1:][:len(heads)]]] = True
        extra = []
        if before is None:
            closer[0] = True
        elif waiting and several[0]:
            extra.append(waiting)
        if len(heads):
            k = heads[-1]
            waiting = None if closer[k] else (doc[k], start[k] * PACK + length[k])
        elif several[0]:
            waiting = None
        before = (anchor[-1], content[-1], doc[-1], start[-1])
        chosen = (same | closer) & ~same_place
        yield _found(doc[chosen], start[chosen] * PACK + length[chosen], same[chosen], extra)
    if waiting:
        none = np.zeros(0, np.int64)
        yield _found(none, none, none, [waiting])


def _found(doc: np.ndarray, run: np.ndarray, repeated: np.ndarray,
           extra: list[tuple[int, int]]) -> pa.RecordBatch:
    more = np.array(extra, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(doc, more[:, 0]), pa.int64()), pa.array(np.append(run, more[:, 1]), pa.int64()),
         pa.array(np.append(repeated, np.zeros(len(more))).astype(bool))],
        names=["doc_id", "run", "repeated"])


def _string_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All 100-byte strings of each row's runs: (content, doc_id, start)."""
    for batch in batches:
        for part in textcodes.pieces(batch):
            raw, ends = textcodes.text_bytes(part.column("text"))
            runs = part.column("runs")
            sizes = runs.value_lengths().to_numpy()
            first, length = np.divmod(runs.flatten().to_numpy(), PACK)
            row = np.repeat(np.repeat(np.arange(part.num_rows), sizes), length)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
            start = np.repeat(first, length) + nth
            at = start + (ends[:-1] - ends[0])[row]
            content = Fingerprints(raw[ends[0]:ends[-1]]).of(at, at + SPAN)
            yield pa.RecordBatch.from_arrays(
                [pa.array(content.view(np.int64)), part.column("doc_id").take(pa.array(row)),
                 pa.array(start)], names=["content", "doc_id", "start"])


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted strings, those equal to the one before; also the partition's first and last, marked."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        content, doc, start = _columns(batch, "content", "doc_id", "start")
        last = before or (~content[0], 0, 0)
        chosen = (content == np.append(last[0], content[:-1])) \
            & ((doc != np.append(last[1], doc[:-1])) | (start != np.append(last[2], start[:-1])))
        edge = np.zeros(len(content), dtype=bool)
        if before is None:
            chosen[0] = edge[0] = True
        before = (content[-1], doc[-1], start[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[chosen]) for x in (content, doc, start, edge)],
            names=["content", "doc_id", "start", "edge"])
    if before:
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([x], pa.int64()) for x in before), pa.array([True])],
            names=["content", "doc_id", "start", "edge"])


def _sorted(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, found): packed runs of 100-byte strings that all start earlier too."""
    runs = docs.mapInArrow(_run_batches, "anchor long, content long, doc_id long, start long, length int")
    compared = settled(
        _sorted(runs, "anchor", "content", "doc_id", "start")
        .mapInArrow(_compare_runs, "doc_id long, run long, repeated boolean").groupBy("doc_id")
        .agg(F.collect_list(F.expr("if(repeated, run, null)")).alias("found"),
             F.collect_set(F.expr("if(repeated, null, run)")).alias("runs")))
    strings = docs.join(compared.filter(F.size("runs") > 0), "doc_id").select("doc_id", "text", "runs") \
                  .mapInArrow(_string_batches, "content long, doc_id long, start long")
    edge = F.struct("content", "start")
    alike = settled(
        _sorted(strings, "content", "doc_id", "start")
        .mapInArrow(_compare_strings, "content long, doc_id long, start long, edge boolean")
        .groupBy("doc_id").agg(F.collect_list(F.when(~F.col("edge"), F.col("start") * PACK + 1))
                               .alias("found"),
                               F.collect_set(F.when(F.col("edge"), edge)).alias("edges")))
    # Two rows for each partition: a first row repeats if the last row before it is equal.
    in_order = Window.orderBy("content", "doc_id", "start")
    first = alike.select("doc_id", F.explode("edges").alias("edge")).select("doc_id", "edge.*") \
        .withColumn("_before", F.lag("content").over(in_order)).filter("content = _before") \
        .select("doc_id", F.array(F.col("start") * PACK + 1).alias("found"))
    return compared.select("doc_id", "found").unionByName(alike.select("doc_id", "found")) \
        .unionByName(first).filter(F.size("found") > 0) \
        .groupBy("doc_id").agg(F.flatten(F.collect_list("found")).alias("found"))


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        texts, found = batch.column("text"), batch.column("found")
        for k in range(batch.num_rows):
            data = (texts[k].as_py() or "").encode()
            own, parts, at = [], [], 0
            if found[k].is_valid:
                start, length = np.divmod(np.sort(found[k].values.to_numpy()), PACK)
                end = np.maximum.accumulate(start + length + SPAN - 1)
                gap = np.append(True, start[1:] > end[:-1])
                own = list(zip(start[gap].tolist(), end[np.append(gap[1:], True)].tolist(), strict=True))
            for a, b in own:
                parts.append(data[at:a])
                at = b
            kept.append(b"".join([*parts, data[at:]]))
            spans.append([{"start": a, "end": b} for a, b in own])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=["doc_id", "kept", "spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier in the corpus.

    Takes (doc_id, text) and returns doc_id, kept (the remaining UTF-8 bytes)
    and spans (start and end, in bytes, of what was removed). Earlier means a
    smaller doc_id, or the same document and a smaller start. Repeats are judged
    on the input, and never reach across documents. Texts that are null, empty
    or under 100 bytes stay whole, and so do rows without doc_id. A doc_id must
    stand for one text; equal rows count as one document and are all returned.
    """
    work_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.join(repeated_runs(rows.dropna()), "doc_id", "left").select("doc_id", "text", "found") \
        .mapInArrow(_cut_batches, "doc_id long, kept binary, spans array<struct<start:long,end:long>>")
