"""Find personal data in texts: exact formats, and likely ones by boosted trees.

Exact formats are email addresses, IPv4 addresses, payment cards (with a valid
check digit) and international phone numbers. Beyond them, generators with high
recall propose every span that could be such data: anything around an at-sign
(also a written one), and every longer run of digits and separators. Proposals
overlap freely. Boosted trees score them by their shape and by the words around
them. A proposal above the calibrated threshold becomes a span of kind
``likely``, unless an exact span or a better proposal overlaps it.

The trees learn from what they are to find. Their examples are addresses and
phone numbers that an exact format confirms, rewritten in looser forms in place.
Proposals that overlap no exact span are the counterexamples, except those that
look like the examples, since they may be personal data themselves.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from dimkit.llm.boosting import (
    QUANTILES, Block, Blocks, BoostedTrees, fit_blocks, on_values, safe_threshold, to_bins, total,
)
from dimkit.llm.secrets import SPANS
from dimkit.llm.steps import batchwise, settled
from dimkit.operators.ranking import global_positions
from dimkit.session import work_root

KINDS = ("email", "ip", "card", "phone")
# What follows the at-sign of an email address.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Starting at a run's first digit only keeps the search linear on very long runs.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
AROUND_AT = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9.-]+")
NUMBER = re.compile(r"[+(]?[0-9][0-9 ().-]{5,}[0-9]")
DIGITS = re.compile(r"[0-9]{7,}")
_AT = re.compile(r"@|[(\[]at[)\]]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HINTS = re.compile(r"mail|phone|tel|call|mobile|fax|contact|card|visa|account|address|\bip\b", re.I)
CONTEXT = 30
WRITTEN_AT = (" (at) ", "(at)", " [at] ", "[at]", " @ ")
COUNTRY = re.compile(r"\+([0-9]{1,3}[ .-]+)?")

# Up to this many proposals are summed in one place, more of them where they are.
TOGETHER = 20_000
# Every fifth proposal is kept for the threshold.
HELD_OUT = 5
PRECISION = 0.98
# What scores higher than this share of the examples may be personal data. Each fit leaves
# that out of the counterexamples of the next.
LEAST_LIKE = 0.02
FITS = 3
# Scores are counted in steps of this size, up to a limit on either side.
SCORE_STEP, SCORE_LIMIT = 1 / 1024, 32

_PROPOSALS = T.ArrayType(T.StructType([T.StructField("label", T.IntegerType()),
                                       T.StructField("features", T.ArrayType(T.FloatType()))]))


def passes_luhn(digits: str) -> bool:
    """Whether a digit string ends in the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(d - 9 if d > 9 else d for d in doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Email addresses: all address characters before an at-sign, and a dotted domain after it."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", free)
    return found


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every exact format, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255
                     for part in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def proposals(text: str) -> list[tuple[int, int]]:
    """Every span that could be personal data; they may overlap."""
    found = {m.span() for pattern in (NUMBER, DIGITS) for m in pattern.finditer(text)}
    if _AT.search(text):
        found |= {m.span() for m in AROUND_AT.finditer(text)}
    return sorted(found)


def describe(text: str, start: int, end: int) -> list[float]:
    """Shape and context of a span as numbers. It leaves out what the exact formats check."""
    span = text[start:end]
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    tail = re.search(r"[A-Za-z]*$", span)[0]
    return [len(span), sum(groups), len(groups), max(groups, default=0), min(groups, default=0),
            groups[-1] if groups else 0, span.count("."), span.count("-"), span.count(" "),
            span.count("("), len(tail), sum(c.isalpha() for c in span),
            float(before[-1:].isalnum()), float(after[:1].isalnum()),
            float(bool(HINTS.search(before))), sum(c.isdigit() for c in before + after)]


def looser_forms(kind: str, span: str) -> list[str]:
    """An exact email address or phone number as people also write it, outside the exact formats."""
    if kind == "email":
        return [span.replace("@", at) for at in WRITTEN_AT]
    if kind == "phone":
        return sorted({span[1:], COUNTRY.sub("", span, count=1)})
    return []


def _examples(text: str, exact: list[tuple[str, int, int]]) -> Iterator[list[float]]:
    """Descriptions of the proposals that looser forms of the exact spans would make."""
    for kind, start, end in exact:
        before, after = text[max(0, start - 2 * CONTEXT):start], text[end:end + 2 * CONTEXT]
        for form in looser_forms(kind, text[start:end]):
            changed = before + form + after
            for a, b in proposals(changed):
                if a <= len(before) and b >= len(before) + len(form):
                    yield describe(changed, a, b)


def _open_proposals(text: str, exact: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Proposals that overlap no exact span."""
    taken = sorted(span[1:] for span in exact)
    # Up to each exact span, the furthest end of all so far.
    ends = list(accumulate((end for _, end in taken), max))
    free = []
    for a, b in proposals(text):
        before = bisect_left(taken, (b, 0))
        if not before or ends[before - 1] <= a:
            free.append((a, b))
    return free


@arrow_udf(_PROPOSALS)
@batchwise
def _described(texts: pa.Array) -> pa.Array:
    out = []
    for value in texts:
        text = value.as_py() or ""
        exact = exact_spans(text)
        out.append([{"label": 1, "features": found} for found in _examples(text, exact)]
                   + [{"label": 0, "features": describe(text, a, b)}
                      for a, b in _open_proposals(text, exact)])
    return pa.array(out, pa.list_(pa.struct([("label", pa.int32()),
                                             ("features", pa.list_(pa.float32()))])))


@dataclass
class Judge:
    """Fitted trees and the score from which on a proposal is taken."""

    trees: BoostedTrees
    threshold: float


def _in_blocks(known: DataFrame, edges: list[np.ndarray], together: int) -> Blocks:
    """All described proposals; only few are brought together."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.record_batch([
                    pa.array([to_bins(rows, edges).astype(np.uint8).tobytes()]),
                    pa.array([batch.column("label").to_numpy().astype(np.uint8).tobytes()]),
                    pa.array([batch.column("held_out").to_numpy(zero_copy_only=False).tobytes()])],
                    ["bins", "labels", "held_out"])

    def unpack(row: Row) -> Block:
        labels = np.frombuffer(row.labels, np.uint8)
        return Block(np.frombuffer(row.bins, np.uint8).reshape(len(labels), -1), labels.astype(float),
                     np.frombuffer(row.held_out, bool), np.ones(len(labels), dtype=bool))

    packed = known.mapInArrow(pack, "bins binary, labels binary, held_out binary")
    if known.count() <= together:
        return [unpack(row) for row in packed.collect()]
    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def _score_counts(trees: BoostedTrees) -> Callable[[Block], np.ndarray]:
    """Rows per score: the examples, then those kept for the threshold by label."""
    size = int(2 * SCORE_LIMIT / SCORE_STEP)

    def work(block: Block) -> np.ndarray:
        at = np.clip((trees.scores(block.bins) + SCORE_LIMIT) // SCORE_STEP, 0, size - 1).astype(np.int64)
        ones, judged = block.labels == 1, block.held_out & block.sure
        return np.stack([np.bincount(at[rows], minlength=size)
                         for rows in (ones, judged & ~ones, judged & ones)])
    return work


def _without_likely(blocks: Blocks, trees: BoostedTrees, least: float) -> Blocks:
    """The same rows; counterexamples that look like the examples are no longer sure."""
    def mark(block: Block) -> Block:
        return replace(block, sure=(block.labels == 1) | (trees.scores(block.bins) < least))

    if isinstance(blocks, list):
        return [mark(block) for block in blocks]
    return blocks.map(mark).persist(StorageLevel.MEMORY_AND_DISK)


def learn_judge(docs: DataFrame, together: int = TOGETHER) -> Judge | None:
    """Fit trees on the proposals of all texts, each shape and context once.

    Up to ``together`` of them are fitted on in one place; the result does not depend
    on it. None if there are no examples, or no counterexamples.
    """
    work_root(docs.sparkSession)
    found = settled(docs.filter(F.col("text").isNotNull())
                    .select(F.explode(_described("text")).alias("p")).select("p.label", "p.features")
                    .distinct())
    order = [F.xxhash64("features", "label"), F.col("features"), F.col("label")]
    known = global_positions(found, order, "place") \
        .select("label", "features", ((F.col("place") - 1) % HELD_OUT == 0).alias("held_out"))
    kinds = {tuple(row) for row in known.select("label", "held_out").distinct().collect()}
    if (1, False) not in kinds or not kinds & {(0, False), (0, True)}:
        return None
    edges = [np.unique(cuts) for cuts in known.filter(~F.col("held_out")).select(
        *[F.percentile(F.col("features")[k], QUANTILES) for k in range(len(describe("", 0, 0)))]).first()]
    every = blocks = _in_blocks(known, edges, together)
    levels = np.arange(-SCORE_LIMIT, SCORE_LIMIT, SCORE_STEP)
    for fit in range(FITS):
        if fit:
            blocks = _without_likely(every, trees, least)
        trees = fit_blocks(blocks)
        examples, *judged = total(blocks, _score_counts(trees))
        # The quantile lies between the scores of two neighbours in order.
        place = LEAST_LIKE * (examples.sum() - 1)
        below, above = levels[np.searchsorted(examples.cumsum(), [np.floor(place), np.ceil(place)], side="right")]
        least = float(below + place % 1 * (above - below))
        if fit and not isinstance(blocks, list):
            blocks.unpersist()
    if not isinstance(every, list):
        every.unpersist()
    label, level = np.nonzero(judged)
    threshold = safe_threshold(levels[level], label, PRECISION, np.stack(judged)[label, level])
    return Judge(on_values(trees, edges), max(least, threshold))


def personal_spans(judge: Judge | None) -> Callable[[str], Column]:
    """A function of a text column's name giving array<struct<kind, start, end>>.

    Offsets count code points, with an exclusive end. Spans are sorted by kind
    (email, ip, card, phone, likely), then start. Null and empty texts have none.
    """
    @arrow_udf(SPANS)
    @batchwise
    def find(texts: pa.Array) -> pa.Array:
        out, open_spans, shapes = [], [], []
        for n, value in enumerate(texts):
            text = value.as_py() or ""
            exact = exact_spans(text)
            out.append([{"kind": k, "start": a, "end": b} for k, a, b in exact])
            if judge:
                for a, b in _open_proposals(text, exact):
                    open_spans.append((n, a, b))
                    shapes.append(describe(text, a, b))
        if open_spans:
            scores = judge.trees.scores(np.array(shapes))
            chosen: dict[int, list[tuple[int, int]]] = {}
            for k in np.argsort(-scores, kind="stable"):
                if scores[k] < judge.threshold:
                    break
                n, a, b = open_spans[k]
                spans = chosen.setdefault(n, [])
                at = bisect_left(spans, (a, b))
                if (not at or spans[at - 1][1] <= a) and (at == len(spans) or spans[at][0] >= b):
                    spans.insert(at, (a, b))
            for n, spans in chosen.items():
                out[n] += [{"kind": "likely", "start": a, "end": b} for a, b in spans]
        return pa.array(out, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return lambda text: find(F.col(text))
