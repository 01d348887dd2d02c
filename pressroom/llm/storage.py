"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.session import scratch_dir


def table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one corpus table."""
    found = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return found.select(*columns) if columns else found


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks; the planner knows the table's size; and
    joins on it exchange both sides, which lets adaptive execution split a
    skewed key.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def kept_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As ``saved``, for a table that only the steps inside the ``with`` block need:
    its files go at the end."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with a column position, from 0 in the given order.

    Rows are sorted by range, not in one task; only the row count of each
    partition reaches the driver.
    """
    rows = saved(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "position": F.monotonically_increasing_id()}),
        "numbered",
    )
    counts = dict(rows.groupBy("_part").count().collect())
    offsets, seen = [], 0
    for part in sorted(counts):
        offsets += [F.lit(part), F.lit(seen - (part << 33))]
        seen += counts[part]
    if not offsets:
        return rows.drop("_part")
    shifted = F.col("position") + F.element_at(F.create_map(*offsets), F.col("_part"))
    return rows.withColumn("position", shifted).drop("_part")


# Rows of ids sent to every executor: some 16 bytes each.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """``ids`` (a table of few narrow columns) for a join with whole texts.

    Up to BROADCAST_ROWS rows go to every executor, so that the texts stay where
    they are; a larger table is joined by a shuffle.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
