"""Word statistics over article content.

Words are the pieces of the raw content (tags included) after stripping
Unicode white space at both ends and splitting at every single space.
Counting is a hash aggregation with map-side partial aggregation, so very
common words are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressroom.functions.text import tokens
from pressroom.session import cut_lineage



def rank_order() -> tuple:
    """Count descending, then word ascending in code point order."""
    return (F.col("count").desc(), F.col("word").asc())


def tokenize(articles: DataFrame, key: str = "page_id") -> DataFrame:
    """One row per token: ``key``, pos (1-based), word."""
    return articles.select(key, F.posexplode(tokens(F.col("content")))).select(
        key, (F.col("pos") + 1).alias("pos"), F.col("col").alias("word")
    )


def words(df: DataFrame, column: str = "content", *keep: str) -> DataFrame:
    """Token stream of a text column (positions dropped), with ``keep`` columns."""
    return df.select(*keep, F.explode(tokens(F.col(column))).alias("word"))


def word_count(df: DataFrame, column: str = "content") -> DataFrame:
    """word, count over every token of ``column``."""
    return words(df, column).groupBy("word").agg(F.count("*").alias("count"))


def ranked(counts: DataFrame) -> DataFrame:
    """Counts ordered by count descending, then word in code point order."""
    return counts.orderBy(*rank_order())


def rank_words(counts: DataFrame) -> DataFrame:
    """word, count, rank: rank is the 1-based position by count descending,
    then word ascending; rows come in rank order.

    A global row number normally needs a single-partition window.  Instead
    the counts are range-partitioned and sorted once, each row gets its
    position inside its partition, and a per-partition offset -- a table with
    one row per partition, so its size is bounded by the partition count --
    is broadcast back.  The sorted data is checkpointed so both passes see
    the same partitions.
    """
    sorted_counts = counts.repartitionByRange(*rank_order()).sortWithinPartitions(*rank_order())
    indexed = cut_lineage(
        sorted_counts.select(
            "word",
            "count",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row_id"),
        )
    )
    sizes = indexed.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    in_partition = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        indexed.join(F.broadcast(offsets), "_part")
        .select("word", "count", (F.col("_offset") + in_partition + 1).alias("rank"))
        .orderBy(*rank_order())
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words with rank 1..k (a top-k sort, no full sort)."""
    top = counts.orderBy(*rank_order()).limit(k)
    return top.select(
        "word", "count", F.row_number().over(Window.orderBy(*rank_order())).alias("rank")
    ).orderBy("rank")


def domain_word_count(articles: DataFrame) -> DataFrame:
    """domain, word, count: occurrences of each token within a domain."""
    return words(articles, "content", "domain").groupBy("domain", "word").agg(
        F.count("*").alias("count")
    )


def domain_top_words(domain_counts: DataFrame, k: int = 10) -> DataFrame:
    """Each domain's k most frequent words with their rank.

    The rank filter lets Spark apply a per-partition top-k before the
    shuffle, so a domain holding much of the corpus sends only k rows per
    map task.
    """
    order = Window.partitionBy("domain").orderBy(*rank_order())
    return (
        domain_counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("long"))
    )


def article_token_counts(articles: DataFrame, *keep: str) -> DataFrame:
    """page_id, ``keep`` columns, tokens, distinct_tokens, chars per article."""
    toks = tokens(F.col("content"))
    return articles.select(
        "page_id",
        *keep,
        F.size(toks).cast("long").alias("tokens"),
        F.size(F.array_distinct(toks)).cast("long").alias("distinct_tokens"),
        F.length("content").cast("long").alias("chars"),
    )
