"""Vectorised word and shingle codes of whole texts, computed from Arrow buffers.

Texts arrive as Arrow string columns. Their UTF-8 bytes are hashed in numpy,
all words of many documents at once: a Karp-Rabin prefix sum over the bytes
gives each word's code from its two ends, so no Python loop runs per word.
Codes are 64-bit; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15 | 1
# Bytes handled at once; a longer document is handled alone.
PIECE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64 (kept, and grown when needed)."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base & MASK, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = have = np.multiply.accumulate(steps)
    return have[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, ends


def pieces(batch: pa.RecordBatch, column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch by rows so that each part holds about ``limit`` bytes of text."""
    if not batch.num_rows:
        return
    _, ends = text_bytes(batch.column(column))
    part = (ends[1:] - ends[0]) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, and the offsets that separate the rows' words.

    Words are runs of bytes other than blanks (space, tab, line breaks), with
    A-Z lower-cased.
    """
    raw, ends = text_bytes(texts)
    first, last = int(ends[0]), int(ends[-1])
    data = _LOWER[raw[first:last]]
    bounds = ends - first
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    word = ~_SPACE[data]
    # A word starts after a blank or at a row's first byte, and ends likewise.
    before = np.empty(n, dtype=bool)
    before[0], before[1:] = False, word[:-1]
    row_start = np.zeros(n + 1, dtype=bool)
    row_start[bounds] = True
    starts = np.flatnonzero(word & (~before | row_start[:n]))
    after = np.empty(n, dtype=bool)
    after[-1], after[:-1] = False, word[1:]
    stops = np.flatnonzero(word & (~after | row_start[1:])) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, n), out=sums[1:])
    inverse = pow(BASE, -1, 1 << 64)
    codes = (sums[stops] - sums[starts]) * powers(inverse, n)[starts]
    return mix(codes), np.searchsorted(starts, bounds)


def shingle_codes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``size`` words, and the offsets that separate the rows' runs.

    A row with fewer words, but at least one, gets a single code for its whole
    sequence. A row without words gets none.
    """
    n_words = np.diff(rows)
    counts = np.where(n_words >= size, n_words - size + 1, (n_words > 0).astype(np.int64))
    out_rows = np.concatenate([[0], np.cumsum(counts)])
    total = int(out_rows[-1])
    first = np.repeat(rows[:-1] - out_rows[:-1], counts) + np.arange(total)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    stop = np.repeat(rows[1:], counts)
    codes = np.zeros(total, dtype=np.uint64)
    for k in range(size):
        at = first + k
        codes = codes * np.uint64(BASE) + np.where(at < stop, padded[at], np.uint64(k))
    return mix(codes), out_rows
