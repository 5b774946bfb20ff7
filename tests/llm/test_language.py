"""Language identification on sentences made up from each language's common words."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dimkit.llm.language import language_of, learn_languages

WORDS = {
    "en": "the of and to in is that it was for with this have from they would there been".split(),
    "de": "der die und das nicht ist eine mit auch über wird sich nach schon weil ihre".split(),
    "fr": "le la les des et est une dans que pour être avec cette plus sont très où".split(),
}


def made_up_rows(seed, count, length):
    rng = random.Random(seed)
    return [(" ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(*length))), lang)
            for lang in WORDS for _ in range(count)]


def test_held_out_accuracy_and_undefined_texts(spark):
    train = spark.createDataFrame(made_up_rows(1, 150, (5, 120)) + [(None, "en"), ("text", None)],
                                  "text string, lang string")
    network = learn_languages(train)
    assert network.languages == ["de", "en", "fr"]
    held_out = made_up_rows(2, 60, (8, 60)) + made_up_rows(3, 1, (90_000, 90_000))
    odd = [(None, "und"), ("", "und"), ("12 + 3 ... !!", "und")]
    got = spark.createDataFrame(held_out + odd, "text string, truth string") \
               .withColumn("found", language_of(network)("text")).collect()
    right = [r.found.lang == r.truth for r in got]
    assert sum(right) >= 0.98 * len(right)
    assert [r.found for r in got[-3:]] == [("und", 0.0)] * 3
    assert all(0 <= r.found.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert learn_languages(none) is None
    got = spark.createDataFrame([("some text",)], "text string") \
               .select(language_of(None)("text").alias("f")).select(F.col("f.lang")).first()
    assert got.lang == "und"


def test_copies_of_a_text_do_not_change_the_network(spark):
    rows = made_up_rows(4, 40, (20, 60))
    once, often = (learn_languages(spark.createDataFrame(part, "text string, lang string"), 60)
                   for part in (rows, rows + rows[:3] * 200))
    assert (once.vectors == often.vectors).all() and (once.dense == often.dense).all()
