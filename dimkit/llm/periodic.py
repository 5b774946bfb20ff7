"""Find stretches of words that repeat themselves, and keep one period of each.

A run is a stretch in which words ``period`` apart are equal, with the smallest
such period, at least two periods and 12 words long, and as long as it can be.
Seen as a table of all pairs of equal words, a run is a diagonal: every pair
has the same lag. The text is read once from the left; earlier occurrences of
what was just read open diagonals or lengthen open ones, and a diagonal that ends
long enough gives its run at once.

Only diagonals that can become runs are followed. A run's match is as long as
its lag, so a lag of 24 to 48 words, say, is opened by an aligned block of
12 words that occurred so far back. A text of n words has about 2n such pairs for
each doubling of the lag, even if all its words are the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from dimkit.llm.steps import batchwise
from dimkit.llm.textcodes import BASE, mix

MIN_WORDS = 12
_FIRST_BLOCK = 3

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("text", pa.string())])
FOUND = T.StructType([
    T.StructField("runs", T.ArrayType(T.StructType([
        T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))),
    T.StructField("text", T.StringType())])


def _earlier(codes: np.ndarray, block: int, lags: range) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of every aligned block that also starts ``lag`` words earlier, by place."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    kind = np.concatenate([[0], np.cumsum(np.diff(codes[order]) != 0)])
    keys = kind * n + order
    kind_at = np.empty(n, dtype=np.int64)
    kind_at[order] = kind
    place = np.arange(0, n, block)
    first = np.searchsorted(keys, kind_at[place] * n + np.maximum(place - lags[-1], 0))
    counts = np.maximum(np.searchsorted(keys, kind_at[place] * n + place - lags[0], side="right") - first, 0)
    # A block with no room for the smallest lag would look among another block's places.
    counts[place < lags[0]] = 0
    place = np.repeat(place, counts)
    within = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)
    return place, place - order[np.repeat(first, counts) + within]


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """How many leading entries are equal."""
    at, size = 0, 16
    while at < len(x):
        differ = np.flatnonzero(x[at:at + size] != y[at:at + size])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, size * 2
    return len(x)


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run among the words, given as numbers, by start, then period."""
    n = len(words)
    if n < MIN_WORDS:
        return []
    codes = mix(words.astype(np.uint64) + np.uint64(1))
    codes = mix((codes[:-2] * np.uint64(BASE) + codes[1:-1]) * np.uint64(BASE) + codes[2:])
    block, lags = _FIRST_BLOCK, range(1, 4 * _FIRST_BLOCK)
    periods: dict[tuple[int, int], int] = {}
    while 2 * lags[0] <= n and len(np.unique(codes)) < len(codes):
        places, found = _earlier(codes, block, lags)
        # Both occurrences well inside one known run have a multiple of its period between them,
        # or match for less than their lag.
        reach = np.zeros(n + 1, dtype=np.int64)
        for start, end in periods:
            reach[start] = max(reach[start], end)
        reach = np.maximum.accumulate(reach)
        news = reach[np.maximum(places - found - block, 0)] < np.minimum(places + 2 * block, n)
        open_until: dict[int, int] = {}
        for place, lag in zip(places[news].tolist(), found[news].tolist(), strict=True):
            if open_until.get(lag, 0) > place:
                continue
            end = place + _common(words[place:], words[place - lag:n - lag])
            start = place - _common(words[lag:place][::-1], words[:place - lag][::-1])
            open_until[lag] = end
            if end - start >= max(lag, MIN_WORDS - lag):
                stretch = start - lag, end
                periods[stretch] = min(lag, periods.get(stretch, lag))
        codes = mix(codes[:-block] * np.uint64(BASE) + codes[block:])
        block, lags = 2 * block, range(4 * block, 8 * block)
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def _cut(data: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
    """A text's runs, and its words without the repetitions, joined by blanks."""
    words = data.split()
    numbers = {word: k for k, word in enumerate(dict.fromkeys(words))}
    runs = []
    if len(numbers) < len(words):
        runs = word_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    if runs:
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return runs, b" ".join(words)


@arrow_udf(FOUND)
@batchwise
def _find(texts: pa.Array) -> pa.Array:
    runs, kept = [], []
    for value in texts.cast(pa.binary()):
        own, text = _cut(value.as_py() or b"")
        runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in own])
        kept.append(text)
    return pa.StructArray.from_arrays(
        [pa.array(runs, pa.list_(_RUN)), pa.array(kept, pa.binary()).cast(pa.string())], fields=list(_FOUND))


def without_repetitions(docs: DataFrame, text: str = "text", found: str = "found") -> DataFrame:
    """Add ``found``: struct<runs, text>, the runs of ``text`` and its words without their repetitions.

    Words are separated by spaces, tabs and line breaks, and compared exactly.
    A run's start is a word number from 0. Of each run the first period stays, unless
    it lies in the repetitions of another run; the remaining words are joined by
    single spaces. A null or empty text has no runs and an empty text. A column
    that is already called ``found`` is replaced.
    """
    return docs.withColumn(found, _find(text))
