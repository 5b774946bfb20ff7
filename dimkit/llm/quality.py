"""Score document quality by co-training two classifiers on separate views.

One view is the text's content: proportions of characters, words and repeats.
The other is the page's metadata: source, language and length as recorded.
Each view has a logistic model. Starting from labelled documents, each round
lets both models score all unlabelled documents; the ones that a model is
surest about become training rows of the other model, with its verdict as their
label. In the end a logistic model fitted on held-out labels calibrates both
scores and joins them into one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from dimkit.llm import textcodes
from dimkit.session import work_root

VIEWS = ("content", "metadata")
# Sources and languages are hashed to this many columns.
SOURCE_COLUMNS = 64
LANG_COLUMNS = 16
LENGTH_COLUMNS = 12
# At most this many labelled documents are used for fitting; every fourth calibrates.
SAMPLE = 20_000
ROUNDS = 3
# Pseudo-labels that each model hands over per class and round, as a share of the labelled rows.
HANDED_OVER = 0.1
# A pseudo-label must be at least this likely.
SURE = 0.9

_KIND_OF_BYTE = np.full(256, 6, dtype=np.int64)
_KIND_OF_BYTE[[32, 9, 11, 12, 13]] = 0
_KIND_OF_BYTE[10] = 1
_KIND_OF_BYTE[48:58] = 2
_KIND_OF_BYTE[65:91] = 3
_KIND_OF_BYTE[97:123] = 4
_KIND_OF_BYTE[128:] = 5


def content_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, computed over all of it."""
    raw, ends = textcodes.text_bytes(texts)
    data, bounds = raw[ends[0]:ends[-1]], ends - ends[0]
    n, sizes = len(texts), np.diff(ends)
    owner = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(owner * 7 + _KIND_OF_BYTE[data], minlength=n * 7).reshape(n, 7)
    words, rows = textcodes.word_codes(texts)
    n_words = np.diff(rows)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(rows[:-1], rows[1:], strict=True)])
    # Words whose last byte is neither letter, digit nor usual punctuation.
    odd = (_KIND_OF_BYTE[data] == 6) & ~np.isin(data, np.frombuffer(b".,;:'\"()-", np.uint8))
    odds = np.concatenate([[0], np.cumsum(odd)])
    known = np.maximum(n_words, 1)
    return np.column_stack([
        kinds / np.maximum(sizes, 1)[:, None], (odds[bounds[1:]] - odds[bounds[:-1]]) / known,
        distinct / known, distinct / np.sqrt(known) / 10, np.log1p(n_words) / 5,
        np.minimum(sizes / known, 50) / 10, kinds[:, 1] / known, n_words == 0]).astype(np.float32)


@arrow_udf(T.ArrayType(T.FloatType()))
def _content(texts: pa.Array) -> pa.Array:
    parts = [content_features(part.column("text")) for part in
             textcodes.pieces(pa.RecordBatch.from_arrays([texts], names=["text"]))]
    rows = np.concatenate(parts) if parts else np.zeros((0, 1), np.float32)
    return pa.array(list(rows), pa.list_(pa.float32()))


def _metadata(source: str, lang: str, n_chars: str) -> Column:
    """One-hot columns of the hashed source and language and of the recorded length's magnitude."""
    def column(value: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(size)).cast("int")

    length = F.coalesce(F.least(F.floor(F.log2(F.greatest(F.col(n_chars), F.lit(1))) * 0.75),
                                F.lit(LENGTH_COLUMNS - 2)) + 1, F.lit(0)).cast("int")
    return F.array(column(F.col(source), SOURCE_COLUMNS),
                   SOURCE_COLUMNS + column(F.col(lang), LANG_COLUMNS),
                   SOURCE_COLUMNS + LANG_COLUMNS + length)


def _one_hot(columns: np.ndarray) -> np.ndarray:
    out = np.zeros((len(columns), SOURCE_COLUMNS + LANG_COLUMNS + LENGTH_COLUMNS), np.float32)
    np.put_along_axis(out, columns.astype(np.int64), 1, axis=1)
    return out


@dataclass
class Logistic:
    """A logistic model over standardised numbers."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds, kept within what the model can claim to know."""
        return np.clip(((rows - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1], -20, 20)


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> Logistic:
    """Fit by Newton's method with a ridge penalty."""
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    full = np.column_stack([(rows - mean) / scale, np.ones(len(rows))]).astype(float)
    weights = np.zeros(full.shape[1])
    ridge = np.append(np.full(len(weights) - 1, penalty), 1e-6)
    for _ in range(15):
        chance = 1 / (1 + np.exp(-np.clip(full @ weights, -20, 20)))
        slope = full.T @ (labels - chance) - ridge * weights
        curve = (full * (chance * (1 - chance))[:, None]).T @ full + np.diag(ridge + 1e-6)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return Logistic(mean, scale, weights)


@dataclass
class QualityModel:
    """Both views' models, and the model that calibrates and joins their scores."""

    views: dict[str, Logistic]
    joint: Logistic


def _view_rows(batch: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    column = batch.column(view)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return _one_hot(rows) if view == "metadata" else rows


def _scored(model: QualityModel, table: DataFrame, extra: str) -> DataFrame:
    """(doc_id, content_score, metadata_score, score) of a feature table, plus an extra column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                odds = np.column_stack([model.views[v].scores(_view_rows(batch, v)) for v in VIEWS])
                chances = 1 / (1 + np.exp(-np.column_stack([odds, model.joint.scores(odds)])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, chances.astype(float).T.copy()),
                     batch.column(extra)],
                    names=["doc_id", "content_score", "metadata_score", "score", extra])
    kind = table.schema[extra].dataType.simpleString()
    return table.mapInArrow(run, "doc_id long, content_score double, metadata_score double, "
                                 f"score double, {extra} {kind}")


def feature_table(docs: DataFrame) -> DataFrame:
    """(doc_id, content, metadata, tie) of documents (doc_id, text, source, lang, n_chars)."""
    return docs.select(F.col("doc_id").cast("long"), _content("text").alias("content"),
                       _metadata("source", "lang", "n_chars").alias("metadata"),
                       F.xxhash64("doc_id", F.lit(5)).alias("tie"))


def _collected(rows: DataFrame) -> pa.Table:
    return rows.select("content", "metadata", "label").toArrow()


def co_train(features: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit both views on labels (doc_id, quality 0 or 1) and on each other's surest verdicts.

    At most ``sample`` labelled documents are used, chosen by hash. All
    unlabelled ones are scored in every round. None if a class has no label.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").alias("label")) \
                  .filter("label in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
    chosen = _collected(features.join(known, "doc_id").orderBy("tie", "doc_id").limit(sample))
    truth = chosen.column("label").to_numpy().astype(float)
    held_out = np.arange(len(truth)) % 4 == 0
    if min(truth[held_out].sum(), (~held_out & (truth == 1)).sum(), (truth[held_out] == 0).sum(),
           (~held_out & (truth == 0)).sum()) == 0:
        return None
    rows = {v: _view_rows(chosen, v) for v in VIEWS}
    training = {v: [(rows[v][~held_out], truth[~held_out])] for v in VIEWS}
    unlabelled = features.join(known, "doc_id", "left_anti").checkpoint()
    share = max(1, int(HANDED_OVER * (~held_out).sum()))

    def fitted() -> QualityModel:
        views = {v: fit_logistic(*map(np.concatenate, zip(*training[v], strict=True))) for v in VIEWS}
        odds = np.column_stack([views[v].scores(rows[v][held_out]) for v in VIEWS])
        return QualityModel(views, fit_logistic(odds, truth[held_out]))

    model = fitted()
    for turn in range(ROUNDS):
        scored = _scored(model, unlabelled.withColumn("row", F.struct("content", "metadata", "tie")),
                         "row").checkpoint()
        for view, other in (VIEWS, VIEWS[::-1]):
            score = F.col(f"{view}_score")
            for label, sure in ((1, score), (0, 1 - score)):
                # Equally sure rows take turns from round to round.
                best = scored.filter(sure >= SURE) \
                    .orderBy(F.desc(F.round(sure, 3)), F.xxhash64("row.tie", F.lit(turn))) \
                    .limit(share).select("row.*", F.lit(label).alias("label"))
                taken = _collected(best)
                if taken.num_rows:
                    training[other].append((_view_rows(taken, other),
                                            np.full(taken.num_rows, float(label))))
        model = fitted()
    return model


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents: doc_id, score, content_score and metadata_score, from 0 to 1.

    ``docs`` holds doc_id, text, source, lang and n_chars. Nulls are values of
    their own in every column; a null text counts as empty. Rows that repeat an
    id are scored one by one. If a class has no labels, every score is 0.5.
    """
    work_root(docs.sparkSession)
    features = feature_table(docs).checkpoint()
    model = co_train(features, labels)
    names = ("score", "content_score", "metadata_score")
    if model is None:
        return features.select("doc_id", *[F.lit(0.5).alias(n) for n in names])
    return _scored(model, features, "tie").select("doc_id", *names)
