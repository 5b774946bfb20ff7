"""Corpus jobs over a folder of tables: each takes (spark, source folder).

The folder holds ``documents``, ``benchmark``, ``labels``, ``embeddings`` and
``conversations`` as ``<name>.parquet``. Each job applies one operator of this
package, with its default settings, to the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm import (
    bpe, decontaminate, language, mixing, near_duplicates, nearest, personal_data, quality, repeats, secrets,
    whitening,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined in their order."""
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's shingle count, near-duplicate group and whether it stands for the group."""
    return near_duplicates.near_duplicate_groups(table(spark, source_dir, "documents"))


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, predicted from its whole text alone.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out: the network
    never sees them while it is fitted, so their labels can measure it.
    """
    docs = table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = language.learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.language_of(network)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document and benchmark item of which the document holds most words."""
    return decontaminate.leaked_items(table(spark, source_dir, "documents"),
                                      table(spark, source_dir, "benchmark"))


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in each document: counts by pattern, a digest of the pattern spans, all spans."""
    docs = table(spark, source_dir, "documents")
    find = secrets.secret_spans(secrets.learn_formats(docs))
    found = docs.select("doc_id", find("text").alias("found"))
    known = F.filter("found", lambda s: s["kind"].isin(*secrets.KINDS))
    return found.select("doc_id", *[_count("found", k).alias(f"n_{k}") for k in secrets.KINDS],
                        F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def mixed_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents replicated so that small sources weigh more, in random order."""
    return mixing.mix_sources(table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100, among all vectors."""
    return nearest.top_k(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts by exact format, a digest of those spans, all spans."""
    docs = table(spark, source_dir, "documents")
    find = personal_data.personal_spans(personal_data.learn_judge(docs))
    found = docs.select("doc_id", find("text").alias("found"))
    exact = F.filter("found", lambda s: s["kind"].isin(*personal_data.KINDS))
    return found.select("doc_id", *[_count("found", k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(_listed(exact), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    return quality.quality_scores(table(spark, source_dir, "documents"),
                                  table(spark, source_dir, "labels"))


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier, in numbers and a digest."""
    cut = repeats.without_repeats(table(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.length("kept") + removed).alias("n_bytes"),
                      removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def token_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's number of tokens, with digests of the tokens and of the text they decode to."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    rows = bpe.encoded(docs, bpe.tokenizer_json(), decoded="decoded")
    return rows.select("doc_id", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector on up to 16 whitened components, one row each, with checks of the projection.

    Deviations beyond the range of a long are given as its largest value.
    """
    found = whitening.whiten(table(spark, source_dir, "embeddings"))
    largest = F.lit((1 << 63) - 1).cast(whitening.EXACT)
    explained = F.get(F.lit(found.explained).cast("array<double>"), F.col("k"))
    return found.rows.select("vec_id", F.least("deviation", largest).cast("long").alias("deviation"),
                             F.posexplode("whitened").alias("k", "whitened")) \
        .select("vec_id", (F.col("k") + 1).alias("component"),
                F.lit(found.vectors).cast("long").alias("n"), "deviation", "whitened",
                explained.alias("explained"), F.lit(found.identity_error).alias("identity_error"))
