"""Documents with equal texts, found without moving the texts that have no copy.

Each partition keeps its texts in the order of their hashes.  It sends only the
hashes, shortened and Golomb-coded, to the owners of their ranges, which answer
with bitmaps of the rows whose hash came from elsewhere too.  The texts marked
there are shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm import golomb
from pressroom.llm.storage import BROADCAST_ROWS, saved, table

# Hashes are cut to so many bits more than it takes to number all rows: of the
# texts without a copy, one in 2 ** SPARE_BITS is compared in vain.
SPARE_BITS = 8
# Distinct hashes that an owner holds in memory, on average.
OWNER_HASHES = 1 << 22
OWNERS = 64

_MESSAGES = "owner long, first_row long, count int, first_ones binary, gap_bits int, codes binary, word long, marks long"
_WORDS = "word long, marks long"
_SIGN = np.uint64(1 << 63)


def in_hash_order(docs: DataFrame) -> DataFrame:
    """doc_id, text, hash, text_sha256 and row, saved.

    Runs of white space in the text become one space.  Within a partition, rows
    are numbered on in the order of their hashes.
    """
    # A single space stays as it is, so it needn't match.
    text = F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]{2,}|[\\t-\\r]", " ")
    texts = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256")
    )
    return saved(texts.sortWithinPartitions("hash").withColumn("row", F.monotonically_increasing_id()), "texts")


def marked_rows(texts: DataFrame, owner_hashes: int = OWNER_HASHES) -> DataFrame:
    """Bitmaps of the rows that may have a copy: bit i of marks stands for row
    64 * word + i.  Words without a mark are left out."""
    rows = max(texts.count(), 1)
    owner_bits = max(OWNERS, rows // owner_hashes).bit_length() - 1
    hash_bits = min(64, rows.bit_length() + SPARE_BITS)
    sent = saved(texts.select("row", "hash").mapInPandas(_send(hash_bits, owner_bits), _MESSAGES), "messages")
    answers = sent.filter("owner is not null").groupBy("owner").applyInPandas(_answer, _WORDS)
    marks = answers.unionByName(sent.filter("word is not null").select("word", "marks"))
    return saved(marks.groupBy("word").agg(F.bit_or("marks").alias("marks")), "marks")


def _send(hash_bits: int, owner_bits: int):
    """Messages to owners, each on consecutive rows of ascending hashes.

    Of rows with one hash only the first is told, whose places are a bitmap of the
    message (first_ones); the sender marks such rows itself.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            rows = batch["row"].to_numpy()
            hashes = (batch["hash"].to_numpy().view(np.uint64) ^ _SIGN) >> np.uint64(64 - hash_bits)
            goes_on = np.r_[False, rows[1:] == rows[:-1] + 1]
            again = goes_on & np.r_[False, hashes[1:] == hashes[:-1]]
            yield _words(rows[again | np.r_[again[1:], False]])
            owners = (hashes >> np.uint64(hash_bits - owner_bits)).astype(np.int64)
            starts = np.flatnonzero(~goes_on | np.r_[True, owners[1:] != owners[:-1]])
            ends = np.r_[starts[1:], len(rows)]
            told = [(~again[s:e], hashes[s:e]) for s, e in zip(starts, ends)]
            gap_bits, codes = zip(*[golomb.encode(values[first]) for first, values in told])
            yield pd.DataFrame(
                {
                    "owner": owners[starts],
                    "first_row": rows[starts],
                    "count": ends - starts,
                    "first_ones": [np.packbits(first).tobytes() for first, _ in told],
                    "gap_bits": gap_bits,
                    "codes": codes,
                }
            ).assign(word=None, marks=None)

    return run


def _words(rows: np.ndarray) -> pd.DataFrame:
    """The bitmap words of ascending rows, in the columns of a message."""
    words, starts = np.unique(rows >> 6, return_index=True)
    bits = np.uint64(1) << (rows & 63).astype(np.uint64)
    marks = np.bitwise_or.reduceat(bits, starts).view(np.int64) if len(rows) else rows
    return pd.DataFrame({"word": words, "marks": marks}).assign(
        owner=None, first_row=None, count=None, first_ones=None, gap_bits=None, codes=None
    )


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """Marks the rows whose hash is in more than one message to this owner."""
    rows, hashes = [], []
    for m in messages.itertuples(index=False):
        told = np.flatnonzero(np.unpackbits(np.frombuffer(m.first_ones, dtype=np.uint8), count=m.count))
        rows.append(m.first_row + told)
        hashes.append(golomb.decode(len(told), m.gap_bits, m.codes))
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    return _words(np.sort(rows[order[np.r_[same, False] | np.r_[False, same]]]))[["word", "marks"]]


def marked_texts(texts: DataFrame, marks: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The rows of ``texts`` that ``marks`` names.

    Texts stay where they are: the bitmaps go to every executor, a slice of at
    most some ``broadcast_rows`` words at a time, for which only the texts of
    that slice are read.
    """
    slices = -(-marks.count() // broadcast_rows)
    cuts = marks.approxQuantile("word", [i / slices for i in range(1, slices)], 0.1 / slices) if slices > 1 else []
    found = None
    for low, high in zip([None, *cuts], [*cuts, None]):
        words, rows = marks, texts
        if low is not None:
            words, rows = words.filter(F.col("word") >= int(low)), rows.filter(F.col("row") >= int(low) * 64)
        if high is not None:
            words, rows = words.filter(F.col("word") < int(high)), rows.filter(F.col("row") < int(high) * 64)
        part = rows.join(F.broadcast(words), F.shiftright("row", 6) == F.col("word")).filter(
            F.getbit("marks", F.col("row") % 64) == 1
        )
        found = part if found is None else found.unionByName(part)
    return found.select(texts.columns)


def exact_copies(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 for every row of ``docs``.

    Texts are equal if they are after each run of ASCII white space has become
    one space; a null text counts as empty.  Of equal texts one row is kept, that
    of the smallest doc_id (keep_id); of rows that repeat this doc_id too, any
    one.  A null doc_id comes after all others.  Only doc_id and text are read.
    """
    texts = in_hash_order(docs)
    suspects = marked_texts(texts, marked_rows(texts))
    last = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    groups = suspects.groupBy("text", "text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.min_by("row", last).alias("keep_row")
    )
    groups = saved(groups.filter("group_size > 1").drop("text"), "groups")
    return texts.select("doc_id", "row", "text_sha256").join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def document_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Each document with the one that stays of its equals."""
    return exact_copies(table(spark, base, "documents", "doc_id", "text"))


DOCUMENT_EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""
