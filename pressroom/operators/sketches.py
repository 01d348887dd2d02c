"""Approximate word statistics and near-duplicate detection.

All sketches are Spark aggregate functions that merge partial results, so
each runs in one pass with memory bounded by the sketch size, however large
a word or domain group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.text import tokens
from pressroom.session import cut_lineage

# Frequent-items sketch size: its error bound (about 3.5 N / map size) stays
# well under 0.1 % of all tokens.
TOP_K_ITEMS_TRACKED = 10000
# Theta sketch size (log2 of nominal entries): exact below 16384 distinct
# values, about 0.8 % relative standard error above.
THETA_LG_ENTRIES = 14
# Relative rank accuracy of the quantile sketch: 1 / 1000.
QUANTILE_ACCURACY = 1000
QUANTILES = (0.5, 0.9, 0.99)

# Near duplicates: shingles of this many tokens, and MinHash bands x rows.
SHINGLE_TOKENS = 5
LSH_BANDS = 20
LSH_ROWS = 5
# Verified Jaccard similarity a candidate pair must reach.
SIMILARITY_THRESHOLD = 0.8


def _sketch_item(word: F.Column) -> F.Column:
    # Sketches skip empty strings, but the empty word is a word here: prefix
    # one character so every word, '' included, is a distinct non-empty item.
    return F.concat(F.lit("w"), word)


def approx_top_words(word_stream: DataFrame, k: int = 100) -> DataFrame:
    """word, estimate for about the k most frequent words, from a
    frequent-items sketch merged across partitions."""
    items = word_stream.select(_sketch_item(F.col("word")).alias("_item"))
    top = items.agg(
        F.expr(f"approx_top_k(_item, {int(k)}, {TOP_K_ITEMS_TRACKED})").alias("_top")
    )
    return top.select(F.inline("_top")).select(
        F.expr("substring(item, 2)").alias("word"), F.col("count").cast("long").alias("estimate")
    )


def approx_distinct_words(domain_words: DataFrame) -> DataFrame:
    """domain, distinct_words: a theta-sketch estimate per domain."""
    sketch = F.theta_sketch_agg(_sketch_item(F.col("word")), THETA_LG_ENTRIES)
    return domain_words.groupBy("domain").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("distinct_words")
    )


def approx_token_quantiles(lengths: DataFrame) -> DataFrame:
    """domain, q, value: approximate quantiles of article length in tokens."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_domain = lengths.groupBy("domain").agg(
        F.percentile_approx("tokens", qs, QUANTILE_ACCURACY).alias("_v")
    )
    return per_domain.select(
        "domain", F.posexplode("_v").alias("_i", "value")
    ).select(
        "domain",
        F.element_at(qs, F.col("_i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"),
    )


def shingle_hashes(words: F.Column) -> F.Column:
    """Distinct 64-bit hashes of every run of SHINGLE_TOKENS consecutive
    words of a word array (the whole list when it is shorter).  Pass a
    column that already holds the array, so it is not re-split per shingle."""
    n = F.size(words)
    starts = F.sequence(F.lit(1), F.greatest(n - SHINGLE_TOKENS + 1, F.lit(1)))
    shingles = F.transform(
        starts, lambda i: F.array_join(F.slice(words, i, SHINGLE_TOKENS), " ")
    )
    return F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s)))


def minhash(hashes: F.Column, count: int) -> F.Column:
    """``count`` MinHash values of a hash set, one per seeded hash function."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(count)),
        lambda seed: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, seed))),
    )


def near_duplicate_articles(articles: DataFrame) -> DataFrame:
    """Pairs (page_a < page_b) of articles whose shingle sets have a
    Jaccard similarity of at least SIMILARITY_THRESHOLD.

    Articles with identical content are first collapsed to one
    representative per content digest, so a widely syndicated text does not
    fill LSH buckets.  Representatives are bucketed by MinHash bands (an
    equi-join on band and band hash), candidates are verified with the exact
    Jaccard index of their shingle hash sets, and pairs are expanded back to
    page ids, including every pair within a group of identical contents.
    """
    split = articles.select("page_id", F.sha2("content", 256).alias("digest"), tokens(F.col("content")).alias("_words"))
    shingled = cut_lineage(split.select("page_id", "digest", shingle_hashes(F.col("_words")).alias("shingles")))
    members = shingled.select("page_id", "digest")
    # MinHash costs CPU, not bytes: fix the partition count so adaptive
    # coalescing cannot fold the signing into a single task.
    parts = int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reps = (
        shingled.repartition(parts, "digest")
        .groupBy("digest")
        .agg(F.first("shingles").alias("shingles"))
    )
    signed = cut_lineage(
        reps.select("digest", "shingles", minhash(F.col("shingles"), LSH_BANDS * LSH_ROWS).alias("_sig"))
    )
    bands = signed.select(
        "digest",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(LSH_BANDS - 1)),
                lambda b: F.xxhash64(F.slice(F.col("_sig"), b * LSH_ROWS + 1, LSH_ROWS)),
            )
        ).alias("band", "bucket"),
    )
    a, b = bands.alias("a"), bands.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .filter(F.col("a.digest") < F.col("b.digest"))
        .select(F.col("a.digest").alias("da"), F.col("b.digest").alias("db"))
        .distinct()
    )
    sets = signed.select("digest", "shingles")
    scored = (
        candidates.join(sets.withColumnRenamed("digest", "da").withColumnRenamed("shingles", "sa"), "da")
        .join(sets.withColumnRenamed("digest", "db").withColumnRenamed("shingles", "sb"), "db")
        .select(
            "da",
            "db",
            (
                F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
            ).alias("jaccard"),
        )
        .filter(F.col("jaccard") >= SIMILARITY_THRESHOLD)
    )
    ma, mb = members.alias("ma"), members.alias("mb")
    across = (
        scored.join(ma, F.col("da") == F.col("ma.digest"))
        .join(mb, F.col("db") == F.col("mb.digest"))
        .select(F.col("ma.page_id").alias("x"), F.col("mb.page_id").alias("y"))
    )
    within = (
        ma.join(mb, F.col("ma.digest") == F.col("mb.digest"))
        .filter(F.col("ma.page_id") < F.col("mb.page_id"))
        .select(F.col("ma.page_id").alias("x"), F.col("mb.page_id").alias("y"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("x", "y").alias("page_a"), F.greatest("x", "y").alias("page_b")
    ).filter(F.col("page_a") != F.col("page_b")).distinct()
