"""What publishers change in articles after publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def passage_changes(texts: DataFrame, successions: DataFrame) -> DataFrame:
    """page_id, passage, prev_page_id and change: how much more often each passage
    stands in an article than in the one before it (less often: below 0).

    ``texts`` has page_id and passages; ``successions`` has page_id and
    prev_page_id.  Moved passages are no change.
    """
    pairs = successions.select("page_id", "prev_page_id")
    sides = []
    for side, sign in (("page_id", 1), ("prev_page_id", -1)):
        text = texts.select(F.col("page_id").alias(side), F.explode("passages").alias("passage"))
        sides.append(pairs.join(text, side).select("page_id", "prev_page_id", "passage", F.lit(sign).alias("change")))
    changes = sides[0].unionByName(sides[1]).groupBy("page_id", "passage", "prev_page_id")
    return changes.agg(F.sum("change").alias("change")).filter("change <> 0")
