"""JSON feed records: encoding, decoding with reasons, and feed audits.

Lines are parsed into Spark's VARIANT type, which keeps JSON types, so a
number or an object given as ``content`` is told apart from a string
(``from_json`` with a string schema would silently turn ``5`` into ``'5'``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_FIELDS = ("content", "domain", "url", "title")
# Micro-batch length of the feed stream; batches are aligned to the Unix epoch.
BATCH_SECONDS = 3
# Feed file names carry the UTC time they were written, as YYYYMMDDTHHMMSS.
FILE_TIME_PATTERN = r"(\d{8}T\d{6})"


def _field_type(parsed: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(parsed, f"$.{field}", "variant"))


def json_string_field(parsed: Column, field: str) -> Column:
    """The field's value when it is a JSON string, else NULL."""
    return F.when(
        _field_type(parsed, field) == "STRING", F.variant_get(parsed, f"$.{field}", "string")
    )


def is_object(parsed: Column) -> Column:
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def with_json(rows: DataFrame, text: str, name: str = "_json") -> DataFrame:
    """``rows`` with the JSON value of a text column as a VARIANT; NULL unless the
    text is exactly one value.

    The parser stops after the first value, so the text is read as the first of
    two items, the other being its own hash: whatever follows the value then ends
    the array early or takes the second place.
    """
    mark = F.xxhash64(text)
    items = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), mark.cast("string"), F.lit("]")))
    # The optimizer copies expressions into filters, but not those of a generator:
    # each text is parsed once.
    parsed = rows.select("*", F.explode(F.array(items)).alias(name))
    whole = F.try_variant_get(F.col(name), "$[1]", "long") == mark
    return parsed.withColumn(name, F.when(whole, F.variant_get(F.col(name), "$[0]", "variant")))


def decoded(lines: DataFrame) -> DataFrame:
    """``lines`` with ok, reason and the four record fields of column value."""
    parsed = F.col("_json")
    content_type = _field_type(parsed, "content")
    reason = (
        F.when(parsed.isNull(), F.lit("not_json"))
        .when(~is_object(parsed), F.lit("not_object"))
        .when(content_type.isNull() | (content_type == "VOID"), F.lit("no_content"))
        .when(content_type != "STRING", F.lit("bad_content"))
    )
    judged = with_json(lines, "value").withColumn("reason", reason)
    fields = [F.when(F.col("reason").isNull(), json_string_field(parsed, f)).alias(f) for f in FEED_FIELDS]
    return judged.select(*lines.columns, F.col("reason").isNull().alias("ok"), "reason", *fields)


def decode_feed(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """One row per line: ``keep`` columns, ok, reason, content, domain, url, title."""
    return decoded(lines.select(*keep, "value")).drop("value")


def feed_line(content: Column, domain: Column, url: Column, title: Column) -> Column:
    """One JSON line holding the four feed fields; a NULL field becomes ''."""
    fields = {"content": content, "domain": domain, "url": url, "title": title}
    return F.to_json(F.struct(*[F.coalesce(c, F.lit("")).alias(n) for n, c in fields.items()]))


def feed_records(articles: DataFrame) -> DataFrame:
    """page_id, feed: the raw content, domain, url and title as one JSON line."""
    return articles.select(
        "page_id", feed_line(F.col("content"), F.col("domain"), F.col("url"), F.col("title")).alias("feed")
    )


def batch_start(arrived_at: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Start of the epoch-aligned interval in which a file arrived."""
    micros = F.unix_micros(arrived_at)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def file_time(file_name: Column) -> Column:
    """UTC time written in a feed file's name (after the last '/'), or NULL."""
    base = F.element_at(F.split(file_name, "/", -1), -1)
    stamp = F.regexp_extract(base, FILE_TIME_PATTERN, 1)
    # The name is in UTC: parse it with an explicit zone, not the session's.
    parsed = F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmssX"))
    return F.when(stamp != "", parsed)


def feed_file_audit(lines: DataFrame) -> DataFrame:
    """Per feed file: arrival, named time, whole seconds of lag, and lines
    read, accepted and rejected."""
    per_file = decode_feed(lines, keep=("file_name", "arrived_at")).groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count("*").alias("lines"),
        F.count(F.when(F.col("ok"), True)).alias("accepted"),
    )
    named = file_time(F.col("file_name"))
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros(named)) / F.lit(1_000_000))
    return per_file.select(
        "file_name",
        "arrived_at",
        named.alias("named_at"),
        lag.cast("long").alias("lag_seconds"),
        "lines",
        "accepted",
        (F.col("lines") - F.col("accepted")).alias("rejected"),
    )


def usable_records(records: DataFrame) -> DataFrame:
    """Decoded lines that can become articles: ok with non-empty content."""
    return records.filter(F.col("ok") & (F.col("content") != ""))


def feed_catalog_gaps(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """URLs present in only one of feed and catalog, with counts on each side."""
    feed_urls = (
        usable_records(decode_feed(lines))
        .filter(F.col("url").isNotNull() & (F.col("url") != ""))
        .groupBy("url")
        .agg(F.count("*").alias("feed_records"))
    )
    catalog_urls = catalog.groupBy("url").agg(F.count("*").alias("catalog_rows"))
    both = feed_urls.join(catalog_urls, "url", "full_outer")
    return both.filter(F.col("feed_records").isNull() | F.col("catalog_rows").isNull()).select(
        "url",
        F.when(F.col("catalog_rows").isNull(), F.lit("feed_only")).otherwise(F.lit("catalog_only")).alias("side"),
        F.coalesce("feed_records", F.lit(0)).cast("long").alias("feed_records"),
        F.coalesce("catalog_rows", F.lit(0)).cast("long").alias("catalog_rows"),
    )
