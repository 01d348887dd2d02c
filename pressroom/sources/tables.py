"""Readers for the crawl tables.

Each table is a Parquet dataset named after the table under a base folder.
Readers declare the schema, so a drifted file fails loudly instead of being
silently re-typed, and they select only what callers use so Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom import schemas
from pressroom.session import cut_lineage


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one crawl table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_feed_text(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every line of the feed files in a folder, unchanged; only LF ends a line."""
    return spark.read.option("lineSep", "\n").text(feed_dir).select("value")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over the cluster when it arrives in too few partitions.

    Parquet splits by row group; a table written as one big row group loads
    into a single task, which would serialise the Python HTML scan.  Large
    inputs already have many splits and are left alone, so no shuffle is
    added where the scan is parallel on its own.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def is_success(status: Column) -> Column:
    return status.between(200, 299)


def successful_fetches(pages: DataFrame) -> DataFrame:
    """Rows that can reach extraction: a 2xx response with HTML (empty HTML kept)."""
    return pages.filter(is_success(F.col("status")) & F.col("html").isNotNull())


# Places of surplus rows sent to every executor: some 200 bytes each.
BROADCAST_PLACES = 1_000_000


def with_places(rows: DataFrame) -> DataFrame | None:
    """``rows`` with _file and _row, their place in the Parquet files they are
    read from; None for rows of another origin."""
    try:
        return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None


def first_places(places: DataFrame, key: str) -> DataFrame:
    """The first place of each ``key``: key, _file, _row."""
    return places.groupBy(key).agg(F.min(F.struct("_file", "_row")).alias("_at")).select(key, "_at.*")


def each_once(rows: DataFrame, key: str = "page_id") -> DataFrame:
    """``rows`` without the surplus copies that an at-least-once writer left.

    Copies are identical, so the first stays.  The others are found by their
    place in the files, for which only ``key`` is read, and left out while the
    table is scanned: page texts are neither compared nor shuffled, unless there
    are more than BROADCAST_PLACES copies.  Rows that don't come from files are
    compared whole.  A stream is returned as it is.
    """
    if rows.isStreaming:
        return rows
    placed = with_places(rows)
    if placed is None:
        return rows.distinct()
    places = placed.select(key, "_file", "_row")
    repeated = places.groupBy(key).count().filter("count > 1")
    copies = places.join(repeated, key, "left_semi")
    surplus = cut_lineage(copies.join(first_places(copies, key), [key, "_file", "_row"], "left_anti").drop(key))
    found = surplus.count()
    if not found:
        return rows
    surplus = F.broadcast(surplus) if found <= BROADCAST_PLACES else surplus
    return placed.join(surplus, ["_file", "_row"], "left_anti").select(rows.columns)


def scan_pages(pages: DataFrame) -> DataFrame:
    """Fetched pages that can reach extraction, each fetch (page_id) once."""
    return successful_fetches(each_once(pages)).select("page_id", "url", "fetched_at", "html")
