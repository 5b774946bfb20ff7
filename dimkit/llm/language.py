"""Language identification with a small convolutional network over bytes.

A text is cut into windows of 256 UTF-8 bytes, all of it. Filters of several
widths slide over learned byte vectors; each filter's largest response in the
window feeds a softmax over the languages. The text's score for a language is
the mean of its windows' probabilities, weighted by their length.

The network is small (a few thousand numbers). It is fitted in numpy on a
bounded sample of windows of labelled texts, and is then applied to all texts
inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from dimkit.llm import textcodes
from dimkit.llm.steps import batchwise

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
BYTE_DIMS = 8
UNKNOWN = "und"
# The network is fitted on at most this many windows, and at most this many of one text.
SAMPLE_WINDOWS = 6000
WINDOWS_PER_TEXT = 4
EPOCHS = 6
# Windows convolved at once inside a task; so few that their responses stay in the CPU's cache.
BLOCK = 16


@dataclass
class ByteNetwork:
    """Fitted weights; ``languages`` are in sorted order."""

    languages: list[str]
    vectors: np.ndarray   # byte value -> BYTE_DIMS numbers; the padding byte 0 is all zero
    filters: np.ndarray   # widest width * BYTE_DIMS rows, one column for each filter
    shift: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Filter responses at each position: (windows, positions, filters)."""
        widest = max(WIDTHS)
        padded = np.zeros((len(windows), WINDOW + widest - 1), dtype=np.uint8)
        padded[:, :WINDOW] = windows
        seen = self.vectors[padded]
        spans = np.concatenate([seen[:, k:k + WINDOW] for k in range(widest)], axis=2)
        return spans.reshape(-1, widest * BYTE_DIMS) @ self.filters

    def largest(self, windows: np.ndarray) -> np.ndarray:
        """Each filter's largest response in each window.

        The byte vectors are laid out once; read from the first, second, ...
        byte on, the same memory holds every span without copying any.
        """
        widest = max(WIDTHS)
        padded = np.zeros((len(windows), WINDOW + widest), dtype=np.intp)
        padded[:, :WINDOW] = windows
        seen = np.zeros((padded.size + widest) * BYTE_DIMS, dtype=np.float32)
        seen[:padded.size * BYTE_DIMS] = self.vectors.take(padded.ravel(), axis=0).ravel()
        most = None
        for first in range(widest):
            spans = seen[first * BYTE_DIMS:][:padded.size * BYTE_DIMS]
            found = spans.reshape(-1, widest * BYTE_DIMS) @ self.filters
            # The last span of each window reaches into the next window.
            found = found.reshape(len(windows), -1, found.shape[1])[:, :-1].max(axis=1)
            most = found if most is None else np.maximum(most, found)
        return most

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), dtype=np.float32)
        for at in range(0, len(windows), BLOCK):
            part = windows[at:at + BLOCK]
            out[at:at + BLOCK] = np.maximum(self.largest(part) + self.shift, 0) @ self.dense + self.bias
        return _softmax(out)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit_network(windows: np.ndarray, labels: list[str], seed: int = 7) -> ByteNetwork:
    """Fit the network to byte windows (one row of WINDOW bytes each) by Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    truth = np.searchsorted(languages, labels)
    widest, n_filters = max(WIDTHS), FILTERS * len(WIDTHS)
    # A filter narrower than the widest one keeps zeros in its last rows.
    inside = np.zeros((widest * BYTE_DIMS, n_filters), dtype=np.float32)
    for k, width in enumerate(WIDTHS):
        inside[:width * BYTE_DIMS, k * FILTERS:(k + 1) * FILTERS] = 1

    def draw(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    net = ByteNetwork(languages, draw(256, BYTE_DIMS, scale=0.5),
                      draw(*inside.shape, scale=0.25) * inside,
                      np.zeros(n_filters, np.float32),
                      draw(n_filters, len(languages), scale=0.1),
                      np.zeros(len(languages), np.float32))
    net.vectors[0] = 0
    names = ["vectors", "filters", "shift", "dense", "bias"]
    moments = {name: [np.zeros_like(getattr(net, name)) for _ in range(2)] for name in names}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at:at + 64]
            batch, n = windows[rows], len(rows)
            found = net.responses(batch).reshape(n, WINDOW, n_filters)
            best = found.argmax(axis=1)
            pooled = np.take_along_axis(found, best[:, None], axis=1)[:, 0] + net.shift
            active = np.maximum(pooled, 0)
            error = _softmax(active @ net.dense + net.bias)
            error[np.arange(n), truth[rows]] -= 1
            error /= n
            back = (error @ net.dense.T) * (pooled > 0)
            # Only the winning position of each filter carries a gradient.
            padded = np.pad(batch, ((0, 0), (0, widest - 1)))
            codes = padded[np.arange(n)[:, None, None], best[:, :, None] + np.arange(widest)]
            spans = net.vectors[codes].reshape(n, n_filters, -1)
            grads = {"filters": np.einsum("nf,nfd->df", back, spans) * inside,
                     "shift": back.sum(axis=0), "dense": active.T @ error,
                     "bias": error.sum(axis=0), "vectors": np.zeros_like(net.vectors)}
            pull = (back[:, :, None] * net.filters.T[None]).reshape(-1, BYTE_DIMS)
            np.add.at(grads["vectors"], codes.ravel(), pull)
            grads["vectors"][0] = 0
            step += 1
            for name in names:
                mean, square = moments[name]
                mean += 0.1 * (grads[name] - mean)
                square += 0.001 * (grads[name] ** 2 - square)
                rate = 0.005 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                getattr(net, name)[...] -= rate * mean / (np.sqrt(square) + 1e-8)
    return net


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all rows (zero-padded), the row of each, and its length in bytes."""
    raw, ends = textcodes.text_bytes(texts)
    counts = -(-np.diff(ends) // WINDOW)
    row = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = ends[:-1][row] + nth * WINDOW
    length = np.minimum(ends[1:][row] - start, WINDOW)
    at = np.arange(WINDOW)
    inside = at < length[:, None]
    windows = np.zeros((len(row), WINDOW), dtype=np.uint8)
    windows[inside] = raw[(start[:, None] + at)[inside]]
    return windows, row, length


@arrow_udf(T.ArrayType(T.BinaryType()))
@batchwise
def _some_windows(texts: pa.Array) -> pa.Array:
    """Up to WINDOWS_PER_TEXT windows of each text, spread evenly over it."""
    out = []
    for text in texts.to_pylist():
        data = (text or "").encode()
        count = -(-len(data) // WINDOW)
        chosen = range(count) if count <= WINDOWS_PER_TEXT else \
            [k * (count - 1) // (WINDOWS_PER_TEXT - 1) for k in range(WINDOWS_PER_TEXT)]
        out.append([data[k * WINDOW:(k + 1) * WINDOW] for k in chosen])
    return pa.array(out, pa.list_(pa.binary()))


def learn_languages(labelled: DataFrame, sample_windows: int = SAMPLE_WINDOWS) -> ByteNetwork | None:
    """Fit a network on rows (text, lang); None if no row has both.

    At most ``sample_windows`` windows reach the fit. They are chosen by a hash
    of the text, about equally many of each language, whatever its share. Copies
    of a text count once.
    """
    usable = labelled.select("text", "lang").dropna()
    code = F.xxhash64("text", F.lit(11))
    # One number per language, as in the network itself.
    sizes = {row.lang: row.n for row in usable.select("lang", code.alias("code")).distinct()
             .groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    size_of = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    # Of each language, about as many texts lie below any limit, whatever its size.
    order = (code / F.lit(2.0 ** 64) + 0.5) * size_of[F.col("lang")]
    sample = usable.withColumn("_order", order).filter(F.col("_order") <= sample_windows) \
        .select("lang", "_order", F.explode(_some_windows("text")).alias("window")).distinct() \
        .orderBy("_order", "lang", "window").limit(sample_windows).collect()
    if not sample:
        return None
    windows = np.zeros((len(sample), WINDOW), dtype=np.uint8)
    for k, row in enumerate(sample):
        windows[k, :len(row.window)] = np.frombuffer(row.window, dtype=np.uint8)
    return fit_network(windows, [row.lang for row in sample])


def has_letter(text: str) -> Column:
    """Whether the text column holds any letter; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language_of(network: ByteNetwork | None) -> Callable[[str], Column]:
    """A function of a text column's name giving struct<lang, score> of its whole text.

    A null text, or one without any letter, is ``und`` with score 0. So is every
    text if there is no network.
    """
    @arrow_udf("struct<lang:string,score:double>")
    @batchwise
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for part in textcodes.pieces(pa.RecordBatch.from_arrays([texts], names=["text"])):
            windows, row, length = cut_windows(part.column("text"))
            weighted = network.probabilities(windows) * length[:, None]
            mean = np.zeros((part.num_rows, len(network.languages)))
            np.add.at(mean, row, weighted)
            mean /= np.maximum(mean.sum(axis=1, keepdims=True), 1e-9)
            langs += [network.languages[k] for k in mean.argmax(axis=1)]
            scores += np.clip(mean.max(axis=1), 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()),
                                           pa.array(scores, pa.float64())], names=["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return lambda text: unknown
    return lambda text: F.when(has_letter(text), predict(F.col(text))).otherwise(unknown)
