"""Personal data in texts. All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from dimkit.llm.boosting import fit_trees, safe_threshold
from dimkit.llm.personal_data import exact_spans, learn_judge, passes_luhn, personal_spans


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(3)
    rows = rng.uniform(-1, 1, (4000, 5))
    labels = ((rows[:, 1] > 0) ^ (rows[:, 3] > 0.2)).astype(float)
    trees = fit_trees(rows[:3000], labels[:3000])
    scores = trees.scores(rows[3000:])
    assert ((scores > 0) == labels[3000:]).mean() > 0.95
    threshold = safe_threshold(scores, labels[3000:], 0.99)
    assert labels[3000:][scores >= threshold].mean() >= 0.99


def test_exact_formats():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    text = "é a.b@x.org, 10.0.0.255 300.1.1.1 no 4111 1111-1111 1111 and +1 (555) 010-9999 +12"
    assert [(k, text[a:b]) for k, a, b in exact_spans(text)] == [
        ("email", "a.b@x.org"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("ab.@- %") for _ in range(25))
        assert [s[1:] for s in exact_spans(text) if s[0] == "email"] == \
            [m.span() for m in email.finditer(text)]


def test_spans_of_a_table(spark):
    rng = random.Random(2)

    def phone():
        return f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"

    lines = [f"some words call me +1-{phone()} or write u{k}@mail.example.com today, in year "
             f"{rng.randint(1000, 9999)} {rng.randint(1000, 9999)} things" for k in range(200)]
    odd = [None, "", "no data at all", "1" * 300_000, "@" * 1000, "x@y", "1.2.3.4 " * 3]
    docs = spark.createDataFrame([(t, 0) for t in lines + odd], "text string, label int")
    judge = learn_judge(docs)
    got = [r.s for r in docs.select(personal_spans(judge)("text").alias("s")).collect()]
    assert all([s.kind for s in spans][:2] == ["email", "phone"] for spans in got[:200])
    assert got[200:203] == [[], [], []]
    assert [tuple(s) for s in got[206]][:3] == [("ip", 0, 7), ("ip", 8, 15), ("ip", 16, 23)]
    assert learn_judge(docs.limit(0)) is None


def test_looser_forms_are_found_however_often_they_occur(spark):
    rng = random.Random(5)

    def some(chars, least, most):
        return "".join(rng.choice(chars) for _ in range(rng.randint(least, most)))

    def line():
        """A text, and the personal data in it that no exact format covers."""
        name, host = some("abcdeo123", 3, 12), f"{some('abcdeo', 3, 12)}.example.org"
        phone = "-".join(some("123456789", n, n) for n in (3, 3, 4))
        code, part = some("123456789", 4, 6), some("123456789", 7, 14)
        text, loose = rng.choice([
            (f"call me +1-{phone}", None), (f"write to {name}@{host}", None),
            (f"call me {phone}", phone), *[(f"write to {own}", own) for own in (
                f"{name} (at) {host}", f"{name}[at]{host}")],
            (f"between {code} {code}", None), (f"part {part}", None)])
        year = rng.choice(["", " 7", " 12", " 1999"])
        return f"{some('etaoin ', 5, 40)}{year} {text} today{year} {some('etaoin ', 5, 40)}", loose

    cases = [line() for _ in range(1800)]
    docs = spark.createDataFrame(cases, "text string, loose string")
    judge = learn_judge(docs.limit(1500))
    got = docs.select("text", "loose", personal_spans(judge)("text").alias("s")).collect()[1500:]
    found = [(r.loose, r.text[s.start:s.end]) for r in got for s in r.s if s.kind == "likely"]
    right = sum(want == span for want, span in found)
    assert right >= 0.75 * sum(r.loose is not None for r in got)
    assert right >= 0.95 * len(found)


def test_judge_learns_from_every_proposal_wherever_it_is(spark):
    # Made-up texts: mostly part numbers, and a few addresses.
    rng = random.Random(5)
    texts = [f"part {'7' * rng.randint(7, 60)}{' x' * rng.randint(0, 9)} {rng.randint(1, 10 ** 9)} a" for _ in range(600)]
    texts += [f"write to {'ab' * rng.randint(2, 9)}@site.example.org now" for _ in range(60)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    here, there = learn_judge(docs), learn_judge(docs, together=0)
    assert (here.trees.features == there.trees.features).all()
    assert np.allclose(here.trees.values, there.trees.values)
    assert here.threshold == there.threshold


def test_exact_formats_match_plain_regular_expressions():
    rng = random.Random(14)
    parts = ["1", "25", "255", "256", "0", "000", ".", ".", " ", "-", "+", "(", ")", "4111 1111 1111 1111",
             "4111111111111111", "a", "b@c.de", "@", "10.0.0.1", "+44 20 7946 0958", "x"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        want = [("email", *m.span()) for m in
                re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(part) <= 255 for part in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                want.append(("card", *m.span()))
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                 if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert exact_spans(text) == want, text


def test_addresses_with_very_many_zeros():
    zeros = "0" * 5000
    text = f"{zeros}.{zeros}7.1.2 and {zeros}1.2.3.{zeros}999"
    assert exact_spans(text) == [("ip", 0, 10_006)]
