"""Turn raw documents into a training corpus, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, source folder)
and returns the documents that go on, as a DataFrame with the same columns.
``run`` writes every stage's result as Parquet and reads it back, so a stage
restarts from files, not from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm import decontaminate, language, mixing, near_duplicates, secrets
from dimkit.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: null, empty or without any letter.

    Without any labelled text no language can be told, and every text with a letter stays.
    """
    network = language.learn_languages(docs)
    if network is None:
        return docs.filter(language.has_letter("text"))
    return docs.filter(language.language_of(network)("text")["lang"] != language.UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Ids may be missing or repeat, so each row gets a number of its own, written with it.
    """
    path = new_run_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text")) \
        .select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    chosen = groups.join(rows.select("row", "doc.doc_id"), "row") \
                   .groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(chosen, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item.

    Only the text decides, so its hash stands for the id, which may be missing or repeat.
    """
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    key = F.xxhash64("text").alias("doc_id")
    leaks = decontaminate.leaked_items(docs.select(key, "text"), benchmark).select("doc_id").distinct()
    return docs.select(key, F.struct("*").alias("doc")).join(leaks, "doc_id", "left_anti").select("doc.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    cleaned = docs.withColumn("text", secrets.without_secrets(secrets.learn_formats(docs))("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replicate documents so that small sources weigh more, and shuffle them."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("MinHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", remove_secrets),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last stage's result."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    root = new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, source_dir)
        result.write.parquet(f"{root}/{k}")
        docs = spark.read.schema(result.schema).parquet(f"{root}/{k}")
    return docs
