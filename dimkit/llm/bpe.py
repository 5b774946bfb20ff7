"""Encode texts with a BPE tokenizer, long ones in halves that are joined again, and decode them.

A short text is encoded as it is. A longer one is halved until each part is
short, wherever the cuts fall, so one word without a blank can be as long as a
document. All parts are encoded side by side. Then neighbours are joined, pair
by pair up to the root of the tree: the text around a cut is encoded once more,
in a window that grows until it has a token in common with each neighbour. The
window's tokens replace those between the two.

The result is exact. BPE leaves two adjacent tokens apart only if it does so
wherever they meet, and after such a join any two adjacent tokens have met in
text that was encoded as one.

Where a tokenizer drops blanks and never looks across them (see ``splits_at_blanks``),
a text's tokens are those of its words, one after the other. Each word is then
encoded once and remembered, since texts repeat most of their words.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from dimkit.llm.steps import give_back_memory
from dimkit.llm.textcodes import pieces

# A longer text is halved; a window starts with this many characters on each side of a cut.
PART_CHARS = 16_384
WINDOW_CHARS = 64
# Text encoded at once: until its ids are read, a token takes a hundred times its bytes.
ENCODED_BYTES = 1 << 18
# A text is cut into words over stretches of about this many characters.
STRETCH_CHARS = 1 << 16
# A task remembers words of about this many characters, and as many met before them.
REMEMBERED_CHARS = 1 << 21
# Patterns of word parts that match no blank.
WORD_PARTS = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}

# (id, start, end) of each token, in characters of the whole text.
Tokens = np.ndarray


@contextmanager
def _threads(wanted: bool) -> Iterator[None]:
    """Let the tokenizer use threads or not. Short texts need none, since Spark fills the cores."""
    before = os.environ.get("TOKENIZERS_PARALLELISM", "false")
    os.environ["TOKENIZERS_PARALLELISM"] = str(wanted).lower()
    try:
        yield
    finally:
        os.environ["TOKENIZERS_PARALLELISM"] = before


def _halves(start: int, end: int, limit: int) -> Iterator[tuple[int, int]]:
    if end - start <= limit:
        yield start, end
    else:
        middle = (start + end) // 2
        yield from _halves(start, middle, limit)
        yield from _halves(middle, end, limit)


def _encode(tokenizer: Tokenizer, text: str, spans: list[tuple[int, int]]) -> list[Tokens]:
    found = tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
    out = []
    for (start, _), part in zip(spans, found, strict=True):
        tokens = np.empty((len(part.ids), 3), dtype=np.int64)
        tokens[:, 0] = part.ids
        ends = np.fromiter(chain.from_iterable(part.offsets), np.int64, 2 * len(tokens))
        tokens[:, 1:] = ends.reshape(-1, 2) + start
        out.append(tokens)
    return out


def _common(one: Tokens, other: Tokens, last: bool) -> tuple[int, int] | None:
    """Where both hold the same token, in each of them: the last such place, or the first.

    Only a token that starts after the one before it counts, since several
    tokens may spell a single character.
    """
    def places(tokens: Tokens) -> np.ndarray:
        return np.flatnonzero(np.diff(tokens[:, 1], prepend=-1) > 0)

    at, to = places(one), places(other)
    _, i, j = np.intersect1d(one[at, 1], other[to, 1], assume_unique=True, return_indices=True)
    same = np.flatnonzero((one[at[i]] == other[to[j]]).all(axis=1))
    if not len(same):
        return None
    k = same[-1 if last else 0]
    return int(at[i[k]]), int(to[j[k]])


def _near(tokens: Tokens, start: int, end: int) -> tuple[int, int]:
    """The range of the tokens that start in a stretch of text."""
    return int(np.searchsorted(tokens[:, 1], start)), int(np.searchsorted(tokens[:, 1], end))


def _join(tokenizer: Tokenizer, text: str, pairs: list[tuple], window: int) -> list[tuple]:
    """Join neighbours, each given as (start, end, tokens); all windows of a round side by side."""
    joined: dict[int, Tokens] = {}
    while len(joined) < len(pairs):
        open_pairs = [k for k in range(len(pairs)) if k not in joined]
        spans = [(max(left[0], left[1] - window), min(right[1], right[0] + window))
                 for left, right in (pairs[k] for k in open_pairs)]
        for k, (start, end), between in zip(open_pairs, spans, _encode(tokenizer, text, spans), strict=True):
            (first, cut, left), (_, last, right) = pairs[k]
            a, b = (0, 0), (len(between), len(right))
            if start > first:
                lo, hi = _near(left, start, cut)
                if (a := _common(left[lo:hi], between, last=True)) is None:
                    continue
                a = a[0] + lo, a[1]
            if end < last:
                lo, hi = _near(right, cut, end)
                if (b := _common(between, right[lo:hi], last=False)) is None:
                    continue
                b = b[0], b[1] + lo
            if a[1] <= b[0]:
                joined[k] = np.concatenate([left[:a[0]], between[a[1]:b[0]], right[b[1]:]])
        window *= 2
    return [(pairs[k][0][0], pairs[k][1][1], joined[k]) for k in range(len(pairs))]


def encode_long(tokenizer: Tokenizer, text: str, part: int = PART_CHARS,
                window: int = WINDOW_CHARS) -> list[int]:
    """The ids of one text, encoded in halves."""
    # A cut may fall into a special token, which a window must show whole.
    special = tokenizer.get_added_tokens_decoder().values()
    window = max([window, *(len(token.content) for token in special)])
    spans = list(_halves(0, len(text), part))
    with _threads(True):
        row = [(a, b, tokens) for (a, b), tokens in zip(spans, _encode(tokenizer, text, spans), strict=True)]
    while len(row) > 1:
        pairs = list(zip(row[::2], row[1::2], strict=False))
        row = _join(tokenizer, text, pairs, window) + row[2 * len(pairs):]
    return row[0][2][:, 0].tolist()


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content; by default that of word_bpe_49k.json in $TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text("utf-8")


def load(content: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_at_blanks(content: str) -> bool:
    """Whether a text is encoded and decoded like its words, one after the other.

    False for tokenizers that are not known to do so.
    """
    def steps(part: dict | None, name: str) -> list[dict]:
        return part[name] if part and part["type"] == "Sequence" else [part] if part else []

    rules = json.loads(content)
    first, *rest = steps(rules["pre_tokenizer"], "pretokenizers") or [{"type": None}]
    return (first["type"] == "Split" and first["behavior"] == "Removed" and first["invert"]
            and first["pattern"].get("Regex") in WORD_PARTS
            and all(step["type"] == "ByteLevel" for step in rest)
            and all(step["type"] in ("NFC", "Lowercase")
                    or step["type"] == "Replace" and step["pattern"] == {"Regex": r"\s+"} and step["content"] == " "
                    for step in steps(rules["normalizer"], "normalizers"))
            and rules["model"]["type"] == "BPE" and not rules["model"]["dropout"]
            and not rules["post_processor"] and not rules["decoder"]
            and not any(c.isspace() for token in rules["added_tokens"] for c in token["content"]))


class WordEncoder:
    """Encodes and decodes texts by their words, for a tokenizer that splits at blanks."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.tokens = np.full(max(vocabulary.values(), default=0) + 1, "", dtype=object)
        self.tokens[list(vocabulary.values())] = list(vocabulary)
        # Words met lately, and those met before them: frequent words stay.
        self.ids: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.size = 0

    def _learn(self, words: set[str]) -> None:
        short = []
        for word in words:
            self.size += len(word)
            if word in self.earlier:
                self.ids[word] = self.earlier[word]
            elif len(word) > PART_CHARS:
                self.ids[word] = np.asarray(encode_long(self.tokenizer, word), dtype="<u4").tobytes()
            else:
                short.append(word)
        for word, found in zip(short, self.tokenizer.encode_batch_fast(short, add_special_tokens=False), strict=True):
            self.ids[word] = pack(f"<{len(found.ids)}I", *found.ids)

    def encode(self, text: str) -> bytes:
        """The packed ids of a text."""
        packed, start = [], 0
        while start < len(text):
            end = text.find(" ", start + STRETCH_CHARS)
            end = len(text) if end < 0 else end
            words = text[start:end].replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            start = end
            if self.size > REMEMBERED_CHARS:
                self.ids, self.earlier, self.size = {}, self.ids, 0
            if new := set(words).difference(self.ids):
                self._learn(new)
            packed.append(b"".join(map(self.ids.__getitem__, words)))
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        return " ".join(self.tokens[np.frombuffer(packed, dtype="<u4")].tolist())


def _encoded_rows(ids: list[bytes], texts: list[str | None]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["ids", "text"])


def encoded(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids",
            decoded: str | None = None) -> DataFrame:
    """Add the column ``ids``: the tokens of ``text`` as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the content of a tokenizer file (see ``tokenizer_json``); it
    is sent to every executor once. Null and empty texts have no tokens. With
    ``decoded``, a column of that name holds what the tokens decode to, without
    another pass. Columns that already have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    by_words = splits_at_blanks(tokenizer)

    @arrow_udf(T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("text", T.StringType())]))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = load(shared.value)
        words = WordEncoder(own) if by_words else None
        for texts in batches:
            packed, back = [], []
            if words:
                with _threads(False):
                    for value in texts:
                        packed.append(words.encode(value.as_py() or ""))
                        back.append(words.decode(packed[-1]) if decoded else None)
                yield _encoded_rows(packed, back)
                give_back_memory()
                continue
            for piece in pieces(pa.record_batch([texts], ["text"]), limit=ENCODED_BYTES):
                values = [value or "" for value in piece.column(0).to_pylist()]
                short = [value for value in values if len(value) <= PART_CHARS]
                with _threads(False):
                    found = iter(own.encode_batch_fast(short, add_special_tokens=False))
                for value in values:
                    row = encode_long(own, value) if len(value) > PART_CHARS else next(found).ids
                    packed.append(np.asarray(row, dtype="<u4").tobytes())
                    back.append(own.decode(row, skip_special_tokens=False) if decoded else None)
            yield _encoded_rows(packed, back)
            give_back_memory()

    rows = docs.withColumn(ids, encode(text))
    if decoded:
        rows = rows.withColumn(decoded, F.col(ids)["text"])
    return rows.withColumn(ids, F.col(ids)["ids"])


def decoded(rows: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: what the tokenizer reads from ``ids``, special tokens included.

    Null ids give an empty text.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = load(shared.value)
        for packed in batches:
            yield pa.array([own.decode(np.frombuffer(value.as_py() or b"", dtype="<u4").tolist(),
                                       skip_special_tokens=False) for value in packed], pa.string())

    return rows.withColumn(text, decode(ids))
