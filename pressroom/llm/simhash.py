"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most ``radius`` bits, and linked documents form components.

The search is exact.  Every bit position gets a nonzero vector of radius + 1
bits, and every nonzero vector v of that length defines a table whose mask
holds the positions whose vector has an odd inner product with v.  The vectors
of any ``radius`` positions leave some v orthogonal to all of them, so two
fingerprints that differ only in those positions agree under v's mask: every
pair within the radius meets in some table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.components import components
from pressroom.llm.storage import saved, table

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Distinct fingerprints of one bucket that a task compares in memory; larger
# buckets are divided further, without losing a pair.
BUCKET_LIMIT = 20_000
# Hashes whose bits are counted at once.
BLOCK = 1 << 15

_LINKS = "a long, b long, table long, key long, free long"


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 where it has no word.

    Words are the runs between ASCII white space, A-Z lower-cased.  A bit is set
    if it is set in more than half of the hashes of all word shingles, repeats
    included; a text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), BLOCK):
        hashes = b"".join(
            [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])]
        )
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(ones * 2 > len(starts)).tobytes()
    return int.from_bytes(packed, "big", signed=True)


def covering_masks(radius: int) -> list[int]:
    """One signed 64-bit mask for each table."""
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(64)]
    masks = []
    for v in range(1, 2 ** (radius + 1)):
        bits = sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def near_links(fingerprints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links a, b between the distinct values of column ``fingerprint`` such that
    the linked values are the components of "at most ``radius`` bits apart".

    Within a bucket only a spanning forest is returned, never all pairs.  A
    bucket of more than ``bucket_limit`` fingerprints is divided: of the bits not
    yet compared, radius + 1 groups are formed, of which any close pair agrees
    in one at least, and the bucket is dealt out anew by each group.
    """
    # Fewer than this many free bits can't fill a bucket, so dividing ends.
    bucket_limit = max(bucket_limit, 2**radius)
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(i).cast("long").alias("table")) for i, m in enumerate(masks)])
    rows = fingerprints.select("fingerprint", F.inline(tables)).select(
        F.col("fingerprint").alias("a"),
        "table",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
        F.bitwise_not("mask").alias("free"),
    )
    links = None
    while True:
        dealt = rows.repartition("table", "key").sortWithinPartitions("table", "key", "free")
        out = saved(dealt.mapInPandas(_bucket_links(radius, bucket_limit), _LINKS), "links")
        found = out.filter("key is null").select("a", "b")
        links = found if links is None else links.unionByName(found)
        rows = out.filter("key is not null").select("a", "table", "key", "free")
        if rows.isEmpty():
            return links


def _bucket_links(radius: int, limit: int):
    """A task's work on rows sorted by bucket: links within small buckets, and
    the rows of large ones dealt out anew.  The last bucket of a batch may go on
    in the next, so it is held back, up to ``limit`` rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None
        for rows in batches:
            if rows.empty:
                continue
            values = rows["a"].to_numpy()
            buckets = rows[["table", "key", "free"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (buckets[1:] != buckets[:-1]).any(axis=1)])
            if last is not None and (buckets[0] == last).all():
                goes_on = starts[1] if len(starts) > 1 else len(rows)
                held.append(values[:goes_on])
                size += goes_on
                starts = starts[1:]
            if size > limit:
                yield from (_divided(x, last, radius) for x in held)
                held = []
            if not len(starts):
                continue
            ends = starts[1:]
            found = [_forest(np.concatenate(held), radius)] if held else []
            pairs = starts[:-1][ends - starts[:-1] == 2]
            close = _apart(values[pairs], values[pairs + 1]) <= radius
            found.append((values[pairs[close]], values[pairs[close] + 1]))
            for k in np.flatnonzero(ends - starts[:-1] > 2):
                members = values[starts[k] : ends[k]]
                if len(members) > limit:
                    yield _divided(members, buckets[starts[k]], radius)
                else:
                    found.append(_forest(members, radius))
            yield _links(found)
            held, size, last = [values[starts[-1] :]], len(values) - starts[-1], buckets[-1]
        if size > limit:
            yield from (_divided(x, last, radius) for x in held)
        elif held:
            yield _links([_forest(np.concatenate(held), radius)])

    return run


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of differing bits."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _links(found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    a, b = (np.concatenate(x) for x in zip(*found))
    none = pd.array([None] * len(a), dtype="Int64")
    return pd.DataFrame({"a": a, "b": b, "table": none, "key": none, "free": none})


def _forest(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning trees of the fingerprints at most ``radius`` bits apart: each one
    reached looks only for those not reached yet."""
    a, b, left = [values[:0]], [values[:0]], values
    while len(left) > 1:
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _apart(left, one) <= radius
            if near.any():
                new = left[near]
                a.append(np.repeat(one, len(new)))
                b.append(new)
                reached.extend(new[i : i + 1] for i in range(len(new)))
                left = left[~near]
    return np.concatenate(a), np.concatenate(b)


def _divided(values: np.ndarray, bucket: np.ndarray, radius: int) -> pd.DataFrame:
    """The fingerprints of a too large bucket, once for each of radius + 1 groups
    of the bits that its key leaves free, with that group added to the key."""
    table_id, _, free = (int(x) for x in bucket)
    positions = [i for i in range(64) if free >> i & 1]
    parts = []
    for group in range(radius + 1):
        added = sum(1 << i for i in positions[group :: radius + 1])
        still_free = np.int64(free & ~(added - (1 << 64) if added >> 63 else added))
        parts.append(
            pd.DataFrame(
                {"a": values, "b": 0, "table": table_id * (radius + 1) + group, "key": values & ~still_free, "free": still_free}
            )
        )
    return pd.concat(parts)


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """doc_id, fingerprint (long), component_id for every row of ``docs``.

    component_id is the smallest doc_id reachable over links of at most
    ``radius`` differing bits.  Null, empty and blank texts have fingerprint 0
    and are linked like any other.  Only doc_id and text are read; repeated
    rows stay repeated.
    """

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    prints = saved(
        docs.select("doc_id", signed(F.col("text").cast("binary")).alias("fingerprint")), "fingerprints"
    )
    # Copies meet here: from now on each distinct fingerprint counts once.
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    links = near_links(distinct, radius)
    for end in ("a", "b"):
        ids = distinct.select(F.col("fingerprint").alias(end), F.col("first").alias(f"{end}_first"))
        links = links.join(ids, end)
    groups = components(links.select(F.col("a_first").alias("a"), F.col("b_first").alias("b")))
    classes = saved(
        distinct.join(groups, F.col("first") == F.col("node"), "left").select(
            "fingerprint", F.coalesce("component", "first").alias("component_id")
        ),
        "classes",
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and component."""
    found = near_duplicates(table(spark, base, "documents", "doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
