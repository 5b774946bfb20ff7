"""The corpus pipeline on a few made-up documents, each with a known fate."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choice("etaoinsr") for _ in range(rng.randint(2, 9)))
                        for _ in range(n))

    clean = {k: prose(80) for k in range(10, 60)}
    item = prose(30)
    special = {1: "12345 ...", 2: None, 60: clean[10], 61: clean[11] + " end",
               62: prose(40) + " " + item + " " + prose(40),
               # An invented credential.
               63: prose(50) + " password=abcdef123456 " + prose(5)}
    rows = [(k, t, "en" if k % 3 else None, "s1" if k % 4 else None, len(t or ""))
            for k, t in {**clean, **special}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / f"stage{k}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{k}"))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    every = set(clean) | set(special)
    assert kept == [every - {1, 2}, every - {1, 2, 60, 61}, every - {1, 2, 60, 61, 62},
                    every - {1, 2, 60, 61, 62}]
    text = docs.filter("doc_id = 63").first()
    assert "abcdef123456" not in text.text and text.n_chars == len(text.text)
    assert {r.text for r in docs.filter("doc_id < 60").collect()} == set(clean.values())
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == [*docs.columns, "copy_no"]


def test_unlabelled_texts_pass_the_language_stage(spark, tmp_path):
    rows = [(1, "some words", None), (2, "другие слова", None), (3, "12 + 3", None), (4, "", None),
            (5, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_missing_and_repeated_ids_neither_save_copies_nor_drop_clean_texts(spark, tmp_path):
    rng = random.Random(9)
    a, b, c, d, item = (" ".join(str(rng.random()) for _ in range(40)) for _ in range(5))
    rows = [(1, a), (1, a), (None, a), (2, b), (3, b), (3, c), (None, d), (None, d),
            (4, item), (None, item + " end"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))

    def left(stage):
        return sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect()), key=str)

    assert left(corpus_pipeline.keep_one_of_each_group) == sorted(
        [(1, a), (2, b), (3, c), (None, d), (4, item), (None, None), (None, None)], key=str)
    docs = docs.unionByName(spark.createDataFrame([(4, c)], docs.schema))
    assert left(corpus_pipeline.drop_benchmark_leaks) == sorted([*rows[:8], *rows[10:], (4, c)], key=str)
