"""From raw documents to a training mix, stage by stage.

Each stage takes a session, the documents its predecessor kept and the folder of
the corpus tables.  Stages keep the columns of the documents; the last one adds
how many words the mix takes of each.  ``run`` writes every stage's result to the
shared checkpoint folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm import contamination, language, mixing, secret_scan, simhash
from pressroom.llm.storage import broadcast_if_small, saved, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose language can be told; null, empty and letterless ones go."""
    model = language.train(docs)
    found = language.identify(docs.select(F.struct("*").alias("doc"), "text"), model)
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group; rows
    that repeat a doc_id stay or go together."""
    groups = simhash.near_duplicates(docs)
    copies = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(broadcast_if_small(saved(copies, "copies")), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contamination.contaminated(docs, table(spark, base, "benchmark"))
    return docs.join(broadcast_if_small(saved(leaks.select("doc_id"), "leaks")), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    clean = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents in the mix, with size, source_size, target and taken."""
    return mixing.mix(docs).filter("taken > 0")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base), name)
    return STAGES[-1][1](spark, docs, base)
