"""Mixing sources to target weights, without sorting documents.

Every document gets a hash of its id.  A source's budget is met by taking the
documents below a threshold of that hash: a histogram of word counts by source
and hash bucket names the bucket in which the budget runs out, and only that
bucket is divided further, until one document is left in it, of which the mix
takes the words still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.storage import numbered, saved, table

# Sources in code point order weigh these, repeating.
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
HASH_BITS = 63
BUCKET_BITS = 9


def word_count(text: Column) -> Column:
    """Runs between ASCII white space; 0 for null."""
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def id_hash(doc_id: str = "doc_id") -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size, target from one row per source (source, source_size).

    All words are shared out by weight; a target stops at ``max_repeats`` times
    the source's size and the excess goes to the others by weight.  So every
    source gets the same number of words per weight, unless it is capped; each
    turn recomputes that number from the sources not capped yet.
    """
    cycle = F.array(*[F.lit(w) for w in WEIGHTS])
    sources = numbered(sizes, F.col("source").asc_nulls_last())
    sources = saved(
        sources.withColumn(
            "weight", F.element_at(cycle, (F.col("position") % len(WEIGHTS) + 1).cast("int"))
        ),
        "sources",
    )
    cap = F.col("source_size") * float(max_repeats)
    per_weight, capped = 0.0, -1
    while True:
        over = F.col("weight") * per_weight > cap
        now = sources.agg(
            F.sum("source_size").alias("words"),
            F.count_if(over).alias("capped"),
            F.sum(F.when(over, cap).otherwise(0.0)).alias("used"),
            F.sum(F.when(over, 0).otherwise(F.col("weight"))).alias("weights"),
        ).first()
        if now["capped"] == capped or not now["weights"]:
            break
        per_weight, capped = (now["words"] - now["used"]) / now["weights"], now["capped"]
    target = F.least(cap, F.col("weight") * F.lit(per_weight))
    return sources.select("source", "source_size", target.alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how its target is taken from its documents.

    ``sizes`` has source, size and hash of each document.  The result has
    copies (whole passes over the source), and for the rest of the target the
    hash range low..high in which it runs out, with the words still missing
    there (missing) and the words it holds (available).
    """
    words = F.round("target").cast("long")
    state = saved(
        targets.select(
            "source",
            "source_size",
            "target",
            F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).alias("copies"),
            F.when(F.col("source_size") > 0, words % F.col("source_size")).otherwise(0).alias("missing"),
            F.lit(0).cast("long").alias("low"),
            F.col("source_size").alias("available"),
        ),
        "thresholds",
    )
    order = Window.partitionBy("source").orderBy("bucket")
    for left in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("hash", left)
        inside = F.shiftright("hash", left + BUCKET_BITS) == F.shiftright("low", left + BUCKET_BITS)
        bounds = state.select(F.col("source").alias("of"), "low")
        histogram = (
            sizes.join(bounds, F.col("source").eqNullSafe(F.col("of")) & inside)
            .filter("size > 0")
            .groupBy("source", bucket.alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
            .withColumn("before", F.sum("words").over(order) - F.col("words"))
            .withColumnRenamed("source", "of")
        )
        ends_here = (F.col("before") <= F.col("missing")) & (F.col("missing") < F.col("before") + F.col("words"))
        state = saved(
            state.drop("documents").join(histogram, F.col("source").eqNullSafe(F.col("of")) & ends_here, "left").select(
                "source",
                "source_size",
                "target",
                "copies",
                (F.col("missing") - F.coalesce("before", F.lit(0))).alias("missing"),
                F.coalesce(F.shiftleft("bucket", left), F.lit(0)).alias("low"),
                F.coalesce("words", F.lit(0)).alias("available"),
                F.coalesce("documents", F.lit(0)).alias("documents"),
            ),
            "thresholds",
        )
        if state.filter("documents > 1").isEmpty():
            break
    high = F.col("low") + (1 << left)
    return state.withColumn("high", high).drop("documents")


def taken(size: Column, hash_: Column) -> Column:
    """The words that the mix takes of a document, its source's thresholds being
    in the same row.  Documents of equal hash share what is missing."""
    part = F.floor(F.col("missing") * (size / F.col("available")) + 1e-6)
    rest = F.when((size == 0) | (F.col("available") == 0), 0).when(hash_ < F.col("low"), size)
    return (F.col("copies") * size + rest.when(hash_ < F.col("high"), part).otherwise(0)).cast("long")


def mix(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with size, source_size, target and taken, which replace columns
    of those names.

    ``taken`` is the number of words to read from the document, starting over
    at its end: up to ``max_repeats`` times its size, 0 where the mix leaves it
    out.  Null texts have size 0; a null source is a source of its own.  Rows
    with the same doc_id are taken alike.
    """
    measured = docs.select("source", word_count(F.col("text")).alias("size"), id_hash().alias("hash"))
    sizes = saved(measured, "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = saved(thresholds(sizes, source_targets(totals, max_repeats)), "plan")
    new = ("size", "source_size", "target", "taken")
    kept = [c for c in docs.columns if c.lower() not in new]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_doc"),
        word_count(F.col("text")).alias("size"),
        id_hash().alias("hash"),
    )
    return rows.join(plan, F.col("_doc.source").eqNullSafe(plan["source"])).select(
        "_doc.*", "size", "source_size", "target", taken(F.col("size"), F.col("hash")).alias("taken")
    )


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's size and what the mix takes of it."""
    docs = table(spark, base, "documents", "doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
