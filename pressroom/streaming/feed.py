"""Structured Streaming jobs over the watched JSON feed folder.

The feed folder receives whole JSON Lines files.  The stream reads each new
file once (the checkpoint's source log remembers which files were taken, so
a restart neither repeats nor loses a file) and stamps every line with
``batch_start``: the start of the epoch-aligned 3-second interval in which
its file arrived (its modification time).  With a 3-second processing-time
trigger -- Spark aligns trigger times to the epoch -- this is the micro-batch
the file lands in; replaying an old feed with ``availableNow`` gives the same
intervals.

Per-batch jobs run in ``foreachBatch``.  Word counts and text dumps get one folder
per interval (``interval=<epoch seconds>``), within it one per Spark micro-batch that
held files of the interval (``batch=<id>``); an interval with nothing to write gets
none.  All other tables get one folder per micro-batch and keep batch_start as a
column, so a backfill of very many intervals writes few files.  Dynamic partition
overwrite lets a micro-batch replayed after a failure replace its own output.
Readers put the parts of an interval together.
"""

from __future__ import annotations

import datetime as dt
import json
import zlib
from collections.abc import Callable
from itertools import batched
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from pressroom.functions.text import tokens
from pressroom.operators.extract import CATALOG_FIELD_LIMIT
from pressroom.operators.feed import BATCH_SECONDS, batch_start, decoded

BATCH_COLUMN = "batch"
INTERVAL_COLUMN = "interval"
LIVE_TRIGGER = {"processingTime": f"{BATCH_SECONDS} seconds"}
BACKFILL_TRIGGER = {"availableNow": True}
# Separates records of the text dump, whose contents may hold line breaks.
RECORD_SEPARATOR = "\x1e"
# Stands before the letter that replaces a separator or this character in a content.
ESCAPE = "\x1b"


def _feed_reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _arrival() -> list[Column]:
    arrived = F.col("_metadata.file_modification_time")
    return [
        F.col("_metadata.file_path").alias("file_name"),
        arrived.alias("arrived_at"),
        batch_start(arrived).alias("batch_start"),
    ]


def feed_stream(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of new feed files, cut at LF: file_name, arrived_at,
    batch_start, value.  Large files are read in several tasks."""
    lines = _feed_reader(spark, max_files_per_trigger).option("lineSep", "\n").load(feed_dir)
    return lines.select(*_arrival(), "value")


def placed_feed_stream(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """As ``feed_stream``, with split: the byte at which the part of the file begins
    that one task reads."""
    lines = _feed_reader(spark, max_files_per_trigger).option("lineSep", "\n").load(feed_dir)
    return lines.select(*_arrival(), F.col("_metadata.file_block_start").alias("split"), "value")


def positioned(lines: DataFrame) -> DataFrame:
    """A micro-batch's lines with position, which rises by one from line to line of
    a split."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def numbered(lines: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``wanted`` ones (default: all) of a micro-batch's ``lines``, with line_no
    counted from 1 in place of split and position.

    Lines are counted in each split, then those of the file's earlier splits are
    added, so a file need not be read by one task.  ``lines`` must be persisted:
    both steps have to see the same splits.
    """
    splits = lines.groupBy("file_name", "split").agg(F.min("position").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    line_no = (F.col("position") - F.col("_first") + F.col("_before") + 1).cast("int")
    rows = lines if wanted is None else wanted
    # One row for each file part that a task reads.
    return rows.join(F.broadcast(splits.drop("_lines")), ["file_name", "split"]).select(
        *[c for c in rows.columns if c not in ("split", "position")], line_no.alias("line_no")
    )


def write_batch(
    df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", by_interval: bool = True, **options
) -> None:
    """Write one micro-batch's rows below ``path``, replacing an earlier attempt
    of the same batch.  Rows with a batch_start are written in files whose number
    follows from their size: in the folder of their interval, or with ``by_interval``
    off in that of the micro-batch."""
    parts = [BATCH_COLUMN]
    if "batch_start" in df.columns:
        if by_interval:
            parts = [INTERVAL_COLUMN, BATCH_COLUMN]
            df = df.withColumn(INTERVAL_COLUMN, F.unix_seconds("batch_start")).drop("batch_start")
            df = df.hint("rebalance", INTERVAL_COLUMN)
        else:
            df = df.hint("rebalance")
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*parts)
        .format(fmt)
        .save(path)
    )


def read_batches(
    spark: SparkSession, path: str, columns: str, fmt: str = "parquet", by_interval: bool = True, **options
) -> DataFrame:
    """Rows with a batch_start that ``write_batch`` wrote: batch_start and ``columns`` (as DDL)."""
    names = T.StructType.fromDDL(columns).fieldNames()
    start = f"{INTERVAL_COLUMN} long" if by_interval else "batch_start timestamp"
    rows = spark.read.schema(f"{columns}, {start}, {BATCH_COLUMN} long").options(**options).format(fmt).load(path)
    at = F.timestamp_seconds(INTERVAL_COLUMN).alias("batch_start") if by_interval else "batch_start"
    return rows.select(at, *names)


def run_per_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``handler`` on every micro-batch of ``stream``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER)).start()


def run_on_decoded(
    lines: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start ``handler`` on the decoded lines of every micro-batch, parsed once
    however many tables it writes."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = decoded(positioned(batch) if "split" in batch.columns else batch).persist()
        try:
            handler(rows, batch_id)
        finally:
            rows.unpersist()

    return run_per_batch(lines, handle, checkpoint, trigger)


def batch_word_counts(lines: DataFrame) -> DataFrame:
    """(batch_start, word, count) of the good ones among decoded ``lines``."""
    return (
        lines.filter("ok")
        .select("batch_start", F.explode(tokens(F.col("content"))).alias("word"))
        .groupBy("batch_start", "word")
        .agg(F.count("*").alias("count"))
    )


def batch_rejects(lines: DataFrame) -> DataFrame:
    """Decoded ``lines`` that hold no usable record, unchanged and with the reason."""
    numbers = [c for c in ("line_no",) if c in lines.columns]
    return lines.filter("NOT ok").select("file_name", *numbers, "batch_start", "reason", "value")


def batch_domain_urls(lines: DataFrame) -> DataFrame:
    """Records per lower-cased domain ('' for none) and url."""
    domain = F.coalesce(F.lower(F.col("domain")), F.lit(""))
    good = lines.filter("ok AND content <> ''")
    return good.groupBy("batch_start", domain.alias("domain"), "url").agg(F.count("*").alias("records"))


def batch_catalog_rows(lines: DataFrame, written_at: dt.datetime) -> DataFrame:
    """Catalog rows of usable records, each with a body key of its own; rows too
    long for the catalog carry a reason."""
    fields = {f: F.coalesce(F.col(f), F.lit("")) for f in ("domain", "url", "title")}
    reason = F.coalesce(
        *[F.when(F.length(c) > CATALOG_FIELD_LIMIT, F.lit(f"{n}_long")) for n, c in fields.items()]
    )
    return lines.filter("ok AND content <> ''").select(
        *[c.alias(n) for n, c in fields.items()],
        F.lit(None).cast("string").alias("date_published"),
        F.lit(written_at).cast("timestamp").alias("date_stored"),
        F.format_string("media/%s.md", F.expr("uuid()")).alias("body_key"),
        reason.alias("reason"),
        "file_name",
        "batch_start",
        "value",
    )


def stream_word_count(spark, feed_dir, out, rejects, checkpoint, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Word counts of each interval; lines without a usable record go to ``rejects``."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        write_batch(batch_rejects(lines), rejects, batch_id, by_interval=False)
        write_batch(batch_word_counts(lines), out, batch_id)

    return run_on_decoded(feed_stream(spark, feed_dir, max_files_per_trigger), handle, checkpoint, trigger)


def read_batch_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts written by ``stream_word_count``, ranked within each interval
    (count descending, then word)."""
    return (
        read_batches(spark, out, "word string, count long")
        .groupBy("batch_start", "word")
        .agg(F.sum("count").alias("count"))
        .orderBy("batch_start", F.col("count").desc(), "word")
    )


def stream_rejects(spark, feed_dir, out, checkpoint, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Quarantine undecodable or content-less lines with their line numbers."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        write_batch(batch_rejects(numbered(lines, lines.filter("NOT ok"))), out, batch_id, by_interval=False)

    return run_on_decoded(placed_feed_stream(spark, feed_dir, max_files_per_trigger), handle, checkpoint, trigger)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Lines quarantined by ``stream_rejects``."""
    rows = read_batches(spark, out, "file_name string, line_no int, reason string, value string", by_interval=False)
    return rows.select("file_name", "line_no", "batch_start", "reason", "value")


def stream_domain_counts(spark, feed_dir, out, checkpoint, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Records per domain and url in each interval."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_domain_urls(decoded(batch)), out, batch_id, by_interval=False)

    return run_per_batch(feed_stream(spark, feed_dir, max_files_per_trigger), handle, checkpoint, trigger)


def read_domain_counts(spark: SparkSession, out: str) -> DataFrame:
    """Records and distinct urls per interval and domain.  Urls are told apart
    here, since an interval's parts may share them."""
    per_url = read_batches(spark, out, "domain string, url string, records long", by_interval=False)
    return per_url.groupBy("batch_start", "domain").agg(
        F.sum("records").alias("records"), F.countDistinct("url").alias("distinct_urls")
    )


def write_text(spark, feed_dir, out, checkpoint, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Dump the raw content of decodable records as text, one folder per interval.

    Records are separated by U+001E so contents keep their line breaks; a content's
    own U+001E and U+001B become U+001B with 'e' and 'b'.
    """
    kept = F.replace(F.col("content"), F.lit(ESCAPE), F.lit(ESCAPE + "b"))
    kept = F.replace(kept, F.lit(RECORD_SEPARATOR), F.lit(ESCAPE + "e"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = decoded(batch).filter("ok").select("batch_start", kept.alias("value"))
        write_batch(good, out, batch_id, "text", lineSep=RECORD_SEPARATOR)

    return run_per_batch(feed_stream(spark, feed_dir, max_files_per_trigger), handle, checkpoint, trigger)


def read_text_dump(spark: SparkSession, out: str) -> DataFrame:
    """batch_start and content of every record written by ``write_text``."""
    content = F.replace(F.col("value"), F.lit(ESCAPE + "e"), F.lit(RECORD_SEPARATOR))
    content = F.replace(content, F.lit(ESCAPE + "b"), F.lit(ESCAPE))
    dumped = read_batches(spark, out, "value string", "text", lineSep=RECORD_SEPARATOR)
    return dumped.select("batch_start", content.alias("content"))


def stream_to_catalog(spark, feed_dir, out, rejects, checkpoint, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Append each micro-batch's usable records to the catalog as rows; lines
    without one and rows over the catalog's field limits go to ``rejects``."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        rows = batch_catalog_rows(lines, dt.datetime.now(dt.timezone.utc))
        too_long = rows.filter("reason IS NOT NULL")
        bad = batch_rejects(lines)
        write_batch(bad.unionByName(too_long.select(bad.columns)), rejects, batch_id, by_interval=False)
        write_batch(
            rows.filter("reason IS NULL").select("domain", "url", "title", "date_published", "date_stored", "body_key"),
            out,
            batch_id,
        )

    return run_on_decoded(feed_stream(spark, feed_dir, max_files_per_trigger), handle, checkpoint, trigger)


def preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` good records of each interval among decoded ``lines``, by
    file name and place: batch_start, pos, records (all good ones), and the record."""
    good = lines.filter("ok")
    order = Window.partitionBy("batch_start").orderBy("file_name", "split", "position")
    first = good.withColumn("pos", F.row_number().over(order)).filter(F.col("pos") <= n)
    records = good.groupBy("batch_start").agg(F.count("*").alias("records"))
    return first.join(records, "batch_start").select(
        "batch_start", "pos", "records", "content", "domain", "url", "title"
    )


def _packed(records: Iterator[tuple]) -> Iterator[bytes]:
    """The records, a hundred in each compressed block."""
    for some in batched(records, 100):
        yield zlib.compress(json.dumps(some).encode())


def print_records(rows: DataFrame, batch_id: int) -> None:
    """Print the records of a preview in order, whole.  They reach the console's
    process compressed, one partition at a time."""
    fields = [F.unix_seconds("batch_start"), "pos", "records", "domain", "url", "title", "content"]
    for block in rows.orderBy("batch_start", "pos").select(*fields).rdd.mapPartitions(_packed).toLocalIterator():
        for start, pos, records, domain, url, title, content in json.loads(zlib.decompress(block)):
            print(f"{dt.datetime.fromtimestamp(start)} {pos}/{records} {domain} {url} {title}\n{content}")


def stream_preview(
    spark, feed_dir, checkpoint, n=10, trigger=None, max_files_per_trigger=None, show=print_records
) -> StreamingQuery:
    """Show the first ``n`` good records of each micro-batch; nothing is stored.
    ``show`` takes the records and the batch id."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        show(preview(lines, n), batch_id)

    return run_on_decoded(placed_feed_stream(spark, feed_dir, max_files_per_trigger), handle, checkpoint, trigger)


def stream_running_word_count(spark, feed_dir, out, checkpoint, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Running totals per word kept in the state store; every micro-batch
    writes the words it updated, with their new totals."""
    lines = decoded(feed_stream(spark, feed_dir, max_files_per_trigger)).filter(F.col("ok"))
    totals = (
        lines.select("batch_start", F.explode(tokens(F.col("content"))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("total"), F.max("batch_start").alias("last_batch"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return run_per_batch(totals, handle, checkpoint, trigger, "update")


def read_running_word_count(spark: SparkSession, out: str) -> DataFrame:
    """Latest total of every word: its row from the last batch that updated it."""
    schema = "word string, total long, last_batch timestamp, batch long"
    updates = spark.read.schema(schema).parquet(out)
    latest = F.max_by(F.struct("total", "last_batch"), F.col(BATCH_COLUMN))
    return updates.groupBy("word").agg(latest.alias("_w")).select("word", "_w.total", "_w.last_batch")


SIGHTING = "url string, batch_start timestamp, file_name string"
SIGHTING_ORDER = ["batch_start", "file_name"]
USABLE = "ok AND content <> '' AND url <> ''"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _first_in_each_chunk(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # A url repeated many times in a batch crosses the shuffle once per chunk.
    for chunk in chunks:
        yield chunk.sort_values(SIGHTING_ORDER).drop_duplicates("url")


class FirstSighting(StatefulProcessor):
    """Passes the first row of each url, unless the url is in the state already."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.seen.update((True,))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if self.seen.exists():
            return
        first = None
        for some in rows:
            first = pd.concat([first, some]).sort_values(SIGHTING_ORDER).head(1)
        self.seen.update((True,))
        yield first

    def close(self) -> None:
        pass


def lines_of(files: DataFrame) -> DataFrame:
    """The decoded lines of the feed files in column file_name, with their places."""
    paths = [r["file_name"] for r in files.select("file_name").distinct().toLocalIterator()]
    lines = files.sparkSession.read.option("lineSep", "\n").text(paths)
    place = [F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split")]
    return decoded(positioned(lines.select(*place, "value")))


def first_records(passed: DataFrame, lines: DataFrame) -> DataFrame:
    """line_no, domain and title of the first usable record of each ``passed`` url in
    its file, from the persisted ``lines`` of these files."""
    usable = lines.filter(USABLE).join(passed, ["file_name", "url"])
    record = F.struct("line_no", "domain", "title")
    first = numbered(lines, usable).groupBy("url", "batch_start", "file_name").agg(F.min(record).alias("_first"))
    return first.select("url", "batch_start", "file_name", "_first.*")


def stream_new_articles(spark, feed_dir, known_urls: DataFrame, out, checkpoint, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Pass each url the first time it is ever seen, and never when ``known_urls``
    holds it.

    All urls seen lie in the state store, which starts out with the known ones: a
    micro-batch doesn't read them again, and a restart passes no url twice.
    """
    # This kind of state needs a store other than the default one.
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    lines = decoded(feed_stream(own, feed_dir, max_files_per_trigger))
    sightings = lines.filter(USABLE).select(*T.StructType.fromDDL(SIGHTING).fieldNames())
    passed = (
        sightings.mapInPandas(_first_in_each_chunk, SIGHTING)
        .groupBy("url")
        .transformWithStateInPandas(
            FirstSighting(), SIGHTING, "append", "none", known_urls.select("url").distinct().groupBy("url")
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        if not fresh.isEmpty():
            # The state keeps urls only; the few files that brought new ones are read again.
            lines = lines_of(fresh).persist()
            write_batch(first_records(fresh, lines), out, batch_id, by_interval=False)
            lines.unpersist()
        fresh.unpersist()

    return run_per_batch(passed, handle, checkpoint, trigger)


def read_new_articles(spark: SparkSession, out: str) -> DataFrame:
    """First sightings written by ``stream_new_articles``."""
    columns = "url string, file_name string, line_no int, domain string, title string"
    rows = read_batches(spark, out, columns, by_interval=False)
    return rows.select("url", "batch_start", "file_name", "line_no", "domain", "title")


def stream_extract_articles(spark, pages_dir, out, checkpoint, trigger=None, max_files_per_trigger=None) -> StreamingQuery:
    """Extract articles from crawl snapshots landing in ``pages_dir`` and
    append them to a Parquet article table; a page_id repeated in a later
    file is dropped by the state store."""
    from pressroom import schemas
    from pressroom.operators.extract import extract_articles

    reader = spark.readStream.schema(schemas.CRAWLED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(pages_dir).select("page_id", "url", "status", "html")
    arts = extract_articles(pages)
    return (
        arts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .outputMode("append")
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )
