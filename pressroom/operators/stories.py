"""Stories: articles joined by chains of nearly equal texts.

Two articles are linked if their shingle sets have a Jaccard similarity of at
least a threshold, computed exactly.  Sets this similar share one of their first
few shingles in any common order, so articles meet only there; with frequent
shingles last in that order, boilerplate brings few together.

A story needs no pair of articles that a chain joins already.  Those that meet
are first compared with one of them only, and then only across what this has not
joined, so a story of many slightly different copies costs no comparison of all
its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.text import tokens
from pressroom.operators.graph import components
from pressroom.operators.sketches import SIMILARITY_THRESHOLD, shingle_hashes
from pressroom.session import broadcast_if_few, cut_lineage

# Most shingles that are put in order of their frequency; all others come before them.
FREQUENT_SHINGLES = 200_000
# Upper bits by which shingles are counted: enough to tell nearly all apart.
COUNTED_BITS = 40
# Bits that stand for a set when pairs are sifted; a power of two.
PARITY_BITS = 1024


def story_clusters(articles: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """page_id, story_id (the smallest page_id of the story) and articles (its size)
    for every row of ``articles`` (page_id, content)."""
    split = articles.select("page_id", tokens(F.col("content")).alias("_words"))
    sets = split.select("page_id", F.array_sort(shingle_hashes(F.col("_words"))).alias("shingles"))
    # Equal sets are one node, named by its first page.
    pages = cut_lineage(sets.withColumn("digest", F.sha2(F.to_json(F.struct("shingles")), 256)))
    firsts = cut_lineage(pages.groupBy("digest").agg(F.min("page_id").alias("node")))
    nodes = pages.join(broadcast_if_few(firsts.select(F.col("node").alias("page_id"))), "page_id", "left_semi")
    nodes = nodes.select(F.col("page_id").alias("node"), "shingles")
    groups = components(similar(nodes, threshold))
    named = firsts.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("story_id"))
    stories = cut_lineage(pages.select("page_id", "digest").join(named, "digest").select("page_id", "story_id"))
    sizes = stories.groupBy("story_id").agg(F.count("*").alias("articles"))
    return stories.join(sizes, "story_id").select("page_id", "story_id", "articles")


def similar(nodes: DataFrame, threshold: float) -> DataFrame:
    """Links a, b whose components are those of all pairs of ``nodes`` (node,
    shingles) with a similarity of at least ``threshold``."""
    marks = cut_lineage(nodes.select("node", F.size("shingles").alias("size"), _parity()(F.col("shingles")).alias("parity")))
    met = meetings(nodes, threshold)
    links = cut_lineage(verified(met.select(F.col("node").alias("a"), F.col("first").alias("b")), nodes, marks, threshold))

    groups = components(links)
    grouped = met.join(groups, "node", "left").select("shingle", "node", F.coalesce("component", "node").alias("group"))
    counts = grouped.groupBy("shingle", "group").agg(F.count("*").alias("n"))
    # Where several groups meet, all but the largest look for links to the others.
    largest = counts.groupBy("shingle").agg(F.max_by("group", "n").alias("largest"), F.count("*").alias("groups"))
    mixed = cut_lineage(grouped.join(largest.filter("groups > 1"), "shingle"))
    seeking = mixed.filter(F.col("group") != F.col("largest"))
    x, y = seeking.alias("x"), mixed.alias("y")
    across = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") != F.col("y.group")))
    pairs = across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    return links.unionByName(verified(pairs, nodes, marks, threshold))


def meetings(nodes: DataFrame, threshold: float) -> DataFrame:
    """node, shingle and first (the smallest node there) for each shingle at which two
    or more ``nodes`` meet, saved.  Most are met by one node only, and are not kept."""
    sought = nodes.select("node", F.explode(_prefix(nodes, threshold)(F.col("shingles"))).alias("shingle")).repartition("shingle")
    firsts = sought.groupBy("shingle").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return cut_lineage(sought.join(firsts.drop("n"), "shingle").select("node", "shingle", "first"))


def verified(pairs: DataFrame, nodes: DataFrame, marks: DataFrame, threshold: float) -> DataFrame:
    """The distinct ``pairs`` (a, b) of nodes that are similar enough.

    Sets are fetched only for pairs whose ``marks`` (node, size, parity) allow it.
    """
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    for end in ("a", "b"):
        mark = [F.col(old).alias(new) for old, new in (("node", end), ("size", f"size_{end}"), ("parity", f"parity_{end}"))]
        pairs = pairs.join(marks.select(*mark), end)
    # Each shingle that only one of two sets holds changes one bit at most.
    bits = F.zip_with("parity_a", "parity_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differing = F.greatest(F.aggregate(bits, F.lit(0), lambda x, y: x + y), F.abs(F.col("size_a") - F.col("size_b")))
    most = (F.col("size_a") + F.col("size_b")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    pairs = cut_lineage(pairs.filter(differing <= most).select("a", "b"))

    ends = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    sets = nodes.join(broadcast_if_few(ends), "node", "left_semi")
    pairs = broadcast_if_few(pairs)
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}")), end)
    shared = F.size(F.array_intersect("of_a", "of_b"))
    together = F.size("of_a") + F.size("of_b") - shared
    return pairs.filter(shared / together >= threshold).select("a", "b")


def _parity():
    """A function from a shingle set to bits that tell, for each of PARITY_BITS
    classes of shingles, whether the set holds an odd number of them."""

    @F.pandas_udf("array<long>")
    def parity(sets: pd.Series) -> pd.Series:
        odd = (np.bincount(s & (PARITY_BITS - 1), minlength=PARITY_BITS).astype(np.uint8) & 1 for s in sets)
        return pd.Series([np.packbits(bits).view(np.int64) for bits in odd])

    return parity


def frequent_shingles(nodes: DataFrame) -> np.ndarray:
    """The COUNTED_BITS of the shingles that most sets of ``nodes`` hold, the rarer
    first; at most FREQUENT_SHINGLES, and all that more sets hold than any other.

    Nearly all shingles are distinct: counting them before the shuffle would only
    fill the disk, as would their other bits, or counting them in fewer partitions.
    """
    each = nodes.select(F.explode("shingles").alias("shingle"))
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = each.select(F.shiftrightunsigned("shingle", 64 - COUNTED_BITS).alias("shingle")).repartition(parts, "shingle")
    counts = cut_lineage(each.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1"))
    # Few rows: the number of shingles for each power of two of their frequency.
    powers = counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("shingles")).collect()
    least, found = 64, 0
    for power, shingles in sorted(powers, reverse=True):
        found += shingles
        if found > FREQUENT_SHINGLES:
            break
        least = power
    return counts.filter(F.floor(F.log2("n")) >= least).orderBy("n", "shingle").select("shingle").toArrow()["shingle"].to_numpy()


def _prefix(nodes: DataFrame, threshold: float):
    """A function from a shingle set to as many of its rarest shingles as any set
    similar enough must share one of.

    The order need only be the same for all sets: what it takes for frequent makes
    the search faster, never incomplete.
    """
    frequent = frequent_shingles(nodes)
    order = np.argsort(frequent)

    @F.pandas_udf("array<long>")
    def prefix(sets: pd.Series) -> pd.Series:
        found = []
        for shingles in sets:
            ranks = np.zeros(len(shingles), dtype=np.int64)
            if len(frequent):
                counted = (shingles >> (64 - COUNTED_BITS)) & ((1 << COUNTED_BITS) - 1)
                at = np.minimum(np.searchsorted(frequent, counted, sorter=order), len(frequent) - 1)
                ranks = np.where(frequent[order[at]] == counted, order[at] + 1, 0)
            # Rounded up with room for error: a longer prefix loses nothing.
            needed = math.ceil(threshold * len(shingles) - 1e-9)
            found.append(shingles[np.lexsort((shingles, ranks))][: len(shingles) - needed + 1])
        return pd.Series(found)

    return prefix
