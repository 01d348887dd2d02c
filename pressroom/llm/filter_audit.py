"""How quality filters overlap, and what each one's removals are worth.

Filters run one after another, so what one removes depends on those before it.
The removal game makes this comparable: a coalition of filters is worth the
number of documents it removes.  Its Hart-Mas-Colell potential, computed from
the smaller coalitions up, gives each filter's Shapley value as the potential of
all filters less that of all others; differences between coalitions give every
step of every order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.storage import saved, table

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"

FILTERS = "ABCDE"
COPY_FILTER = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text: A too few words, B too few distinct words,
    C too many capitals, D symbols of markup or code."""
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
        "C": capitals * 100 > F.length(text) * MAX_CAPITALS_PERCENT,
        "D": text.rlike(SYMBOLS),
    }


def verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, fails, good, toxic and n: documents counted by source, failed filters
    and labels.

    Bit i of fails stands for the i-th of FILTERS.  E fails a document whose text
    equals that of a smaller doc_id.  Null texts and sources count as empty; a
    document without labels is neither good nor toxic, one with several is what
    any of them says.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << FILTERS.index(f)).otherwise(0) for f, fails in text_failures(text).items()]
    judged = saved(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("part"),
            sum(bits[1:], bits[0]).alias("fails"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "judged",
    )
    # One row for each text, however many copies it has; its document is found
    # by id, so that no task has to hold all copies.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit(True).alias("first"))
    labelled = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    is_copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    fails = F.col("fails") + F.when(is_copy, 1 << FILTERS.index(COPY_FILTER)).otherwise(0)
    return (
        judged.join(firsts, ["doc_id", "digest"], "left")
        .join(labelled, "doc_id", "left")
        .groupBy(
            "part",
            fails.alias("fails"),
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
        .agg(F.count("*").alias("n"))
    )


def coalition_worths(counts: DataFrame, filters: int = len(FILTERS)) -> DataFrame:
    """One row per part: documents, and the arrays removed, good_removed and
    toxic_removed, whose element c + 1 is for the coalition of the filters whose
    bits are set in c."""
    coalition = F.explode(F.sequence(F.lit(0), F.lit((1 << filters) - 1))).alias("coalition")
    hit = F.when(F.col("fails").bitwiseAND(F.col("coalition")) != 0, F.col("n")).otherwise(0)
    worths = counts.select("*", coalition).groupBy("part", "coalition").agg(
        F.sum("n").alias("documents"),
        F.sum(hit).alias("removed"),
        F.sum(F.when(F.col("good"), hit).otherwise(0)).alias("good_removed"),
        F.sum(F.when(F.col("toxic"), hit).otherwise(0)).alias("toxic_removed"),
    )
    names = ("removed", "good_removed", "toxic_removed")
    rows = F.array_sort(F.collect_list(F.struct("coalition", *names)))
    gathered = worths.groupBy("part").agg(F.first("documents").alias("documents"), rows.alias("rows"))
    return gathered.select("part", "documents", *[F.col("rows")[n].alias(n) for n in names])


def potentials(worths: Column, filters: int = len(FILTERS)) -> Column:
    """The potential of every coalition, times the factorial of its size, which
    keeps it whole.

    P(S) = (v(S) + sum of P(S without i) over i in S) / |S|, and P of no filter
    is 0.  Coalitions are visited in the order of their bits, after all their
    subsets.
    """
    factorials = F.array(*[F.lit(factorial(max(i - 1, 0))) for i in range(filters + 1)])

    def add(known: Column, coalition: Column) -> Column:
        own = F.get(factorials, F.bit_count(coalition)) * F.get(worths, coalition)
        for i in range(filters):
            has = F.getbit(coalition, F.lit(i)) == 1
            own += F.when(has, F.get(known, coalition - (1 << i))).otherwise(0)
        return F.concat(known, F.array(own.cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), add)


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For each part, each order of the filters and each step of it, what the
    filter at that step removes; see ``filter_interactions`` for the columns.

    ``counts`` has part, fails, good, toxic and n, as ``verdicts`` returns them.
    """
    size, everyone = len(filters), (1 << len(filters)) - 1
    steps = []
    for order in permutations(range(size)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(filters[j] for j in order), step, before, before | 1 << i, 1 << i))
            before |= 1 << i
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, after int, own int")
    parts = coalition_worths(counts, size).withColumn("potentials", potentials(F.col("removed"), size))

    def gain(worths: str, low: Column = F.col("before"), high: Column = F.col("after")) -> Column:
        return F.get(worths, high) - F.get(worths, low)

    others = F.lit(everyone) - F.col("own")
    coalitions = F.explode(F.sequence(F.lit(1), F.lit(everyone))).alias("after")
    # The list of steps is the same for all data: five for each of 120 orders.
    return parts.select("*", coalitions).join(F.broadcast(steps), "after").select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.get("removed", "after")).alias("kept"),
        gain("removed").alias("removed"),
        (F.get("removed", "own") - gain("removed")).alias("redundant"),
        gain("removed", others, F.lit(everyone)).alias("unique_fails"),
        gain("good_removed").alias("good_lost"),
        gain("toxic_removed").alias("toxic_lost"),
        (F.get("potentials", F.lit(everyone)) - F.get("potentials", others) * size).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Per source, filter order and step: documents kept after the step, removed by
    it, failing its filter but removed earlier (redundant), failing no other
    filter (unique_fails), removed though good, removed as toxic, and removed by
    its filter over all orders (shapley: the Shapley value times their number)."""
    docs = table(spark, base, "documents", "doc_id", "source", "text")
    return interactions(verdicts(docs, table(spark, base, "labels", "doc_id", "quality", "toxic")))
