"""Find credentials in texts: fixed patterns, and formats inferred from examples.

The patterns cover assignments to telling names, access keys and long
hexadecimal strings. What they find serves as labelled examples: a
probabilistic automaton is inferred for each kind, and one for other long
tokens. Every long token that the patterns do not cover whole is then scored by
each automaton. One that fits a credential's format much better than ordinary
text becomes a span of kind ``format``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from dimkit.llm.automata import Automaton, infer
from dimkit.llm.steps import batchwise, hashed_sample
from dimkit.session import work_root

KINDS = ("assign", "access", "hex")
ORDINARY = "text"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
# Automata are inferred from at most this many examples of each kind.
EXAMPLES = 400
# So much of a long example shows its format; tokens are still scored whole.
EXAMPLE_CHARS = 256
# A format must be likelier than ordinary text by this much for each character (a factor of 1.6),
# and as likely as all but one in twenty of the examples.
MARGIN = 0.5

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                  T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))
_VALUES = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                    T.StructField("value", T.StringType())]))


def known_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the credential itself) of every pattern match, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)
                  if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def long_tokens(text: str, spans: list[tuple[str, int, int, int]]) -> Iterator[tuple[re.Match, bool]]:
    """Long tokens that known spans do not cover whole, and whether one overlaps them."""
    joined: list[list[int]] = []
    for start, end in sorted((start, end) for _, start, end, _ in spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    taken = iter(joined)
    now = next(taken, None)
    for token in TOKEN.finditer(text):
        while now and now[1] <= token.start():
            now = next(taken, None)
        if not now or now[0] >= token.end():
            yield token, False
        elif now[0] > token.start() or now[1] < token.end():
            yield token, True


@arrow_udf(_VALUES)
@batchwise
def _examples(texts: pa.Array) -> pa.Array:
    out = []
    for value in texts:
        text = value.as_py() or ""
        spans = known_spans(text)
        out.append([{"kind": kind, "value": text[start:end][:EXAMPLE_CHARS]}
                    for kind, _, end, start in spans]
                   + [{"kind": ORDINARY, "value": m[0][:EXAMPLE_CHARS]} for m, known in long_tokens(text, spans) if not known])
    return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))


@dataclass
class Formats:
    """An automaton for each kind of credential with its least likelihood, and for other text."""

    kinds: list[tuple[Automaton, float]]
    ordinary: Automaton

    def fits(self, token: str) -> bool:
        """Whether the token has a credential's format and not that of ordinary text."""
        usual = self.ordinary.log_likelihood(token)
        for automaton, least in self.kinds:
            score = automaton.log_likelihood(token)
            if score >= least and score - usual >= MARGIN:
                return True
        return False

    def is_ordinary(self, token: str) -> bool:
        """Whether ordinary text explains the token clearly better than any credential's format."""
        usual = self.ordinary.log_likelihood(token)
        return all(usual - automaton.log_likelihood(token) > MARGIN for automaton, _ in self.kinds)


def learn_formats(docs: DataFrame, examples: int = EXAMPLES) -> Formats | None:
    """Infer formats from the credentials and long tokens of all texts; None without credentials.

    At most ``examples`` distinct strings of each kind reach the inference,
    chosen by their hash, each with its first ``EXAMPLE_CHARS`` characters. Long
    tokens that fit a credential's format about as well as they fit all long tokens
    may be credentials themselves, however many there are, and don't count as
    ordinary text.
    """
    work_root(docs.sparkSession)
    values = docs.filter(F.col("text").isNotNull()) \
        .select(F.explode(_examples("text")).alias("v")).select("v.kind", "v.value") \
        .distinct().checkpoint()

    def sample(kind: str) -> list[str]:
        rows = hashed_sample(values.filter(F.col("kind") == kind), examples, "value").collect()
        return [row.value for row in rows]

    kinds = []
    for kind in KINDS:
        if strings := sample(kind):
            automaton = infer(strings)
            scores = sorted(automaton.log_likelihood(s) for s in strings)
            kinds.append((automaton, scores[len(scores) // 20]))
    if not kinds:
        return None
    tokens = sample(ORDINARY)
    mixed = Formats(kinds, infer(tokens))
    return Formats(kinds, infer(filter(mixed.is_ordinary, tokens)))


def all_spans(text: str, formats: Formats | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all credentials, by start, then kind."""
    order = {kind: k for k, kind in enumerate([*KINDS, "format"])}
    known = known_spans(text)
    spans = [span[:3] for span in known]
    if formats:
        spans += [("format", m.start(), m.end()) for m, _ in long_tokens(text, known) if formats.fits(m[0])]
    return sorted(spans, key=lambda s: (s[1], order[s[0]]))


def secret_spans(formats: Formats | None) -> Callable[[str], Column]:
    """A function of a text column's name giving array<struct<kind, start, end>>.

    Offsets count code points, with an exclusive end. Spans are sorted by start,
    then kind. Null and empty texts have none. Without formats only the fixed
    patterns count.
    """
    @arrow_udf(SPANS)
    @batchwise
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in all_spans(text.as_py() or "", formats)]
                         for text in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return lambda text: find(F.col(text))


def _redact(text: str | None, formats: Formats | None, mark: str) -> str | None:
    parts, at = [], 0
    for _, start, end in all_spans(text or "", formats):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def without_secrets(formats: Formats | None, mark: str = "[REMOVED]") -> Callable[[str], Column]:
    """A function of a text column's name giving the text with each credential replaced.

    Overlapping spans of ``secret_spans`` become one mark. A null text stays null.
    """
    @arrow_udf(T.StringType())
    @batchwise
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([_redact(text.as_py(), formats, mark) for text in texts], pa.string())

    return lambda text: clean(F.col(text))
