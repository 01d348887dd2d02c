"""Which tokens of two tokenizers stand for each other.

Both cut the same bytes.  Tokens that overlap belong to one group, which ends
where a token of each ends; the two tokens that end there are linked.  Groups are
found for many texts at once by pointer jumping: every token points to the
farthest-right token that overlaps it, and pointers are doubled until each
reaches the last token of its group.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as compute
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.storage import BROADCAST_ROWS, saved, table

# How the byte-level tokenizer cuts a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text aligned at once; a longer text is aligned alone.
CHUNK_CHARS = 1 << 20

Encode = Callable[[str], np.ndarray]

_ALIGNED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_a", pa.int64()),
        ("n_b", pa.int64()),
        ("n_groups", pa.int64()),
        ("groups_sha256", pa.string()),
        ("links", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))),
    ]
)
_ALIGNED_DDL = (
    "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<a: int, b: int, times: int>>"
)


def byte_level(vocabulary: bytes) -> tuple[Encode, list[bytes]]:
    """The encoder of a byte-level BPE tokenizer file (JSON), and its tokens' bytes.

    Ids are in the order of the merges, so they serve as ranks.  The file writes
    bytes that aren't printable as the characters from U+0100 on.
    """
    spec = json.loads(vocabulary)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(map(to_byte.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return lambda text: encoding.encode_to_numpy(f" {text}").astype(np.int64), pieces


def sentence_pieces(model: bytes) -> tuple[Encode, list[bytes]]:
    """The encoder of a SentencePiece model file, which puts a space in front
    itself, and its tokens' bytes."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    pieces = [
        bytes([int(piece[1:-1], 16)]) if processor.is_byte(i) else piece.replace("\u2581", " ").encode()
        for i, piece in zip(ids, map(processor.id_to_piece, ids))
    ]
    return lambda text: np.array(processor.encode(text, num_threads=1), dtype=np.int64), pieces


def group_numbers(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from 0, given where the tokens of both sides end;
    both end with the same last byte."""
    n = len(a_ends)
    holds_a, holds_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    # The token that holds another's last byte reaches farthest right of those
    # that overlap it; a token on side b that none outreaches ends its group.
    own = np.arange(n, n + len(b_ends))
    to = np.concatenate([n + holds_a, np.where(a_ends[holds_b] > b_ends, holds_b, own)])
    last = to[n:] == own
    while not np.array_equal(further := to[to], to):
        to = further
    numbers = (np.cumsum(last) - 1)[to - n]
    return numbers[:n], numbers[n:]


class Aligner:
    """Aligns batches of texts; made in each task from the tokenizers' files."""

    def __init__(self, a_file: bytes, b_file: bytes):
        self.encode, pieces = zip(byte_level(a_file), sentence_pieces(b_file))
        self.pieces = pieces
        self.lengths = [np.array([len(p) for p in side]) for side in pieces]
        most = max(map(len, pieces))
        width = len(str(most))
        # Each id's decimal digits as bytes, filled up with 0 bytes in front.
        self.digits = np.array([f"{i:\0>{width}}".encode() for i in range(most)], dtype=f"S{width}")
        self.digits = self.digits.view(np.uint8).reshape(most, width)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Both sides' ids, or None where a side doesn't give back the text."""
        if not text:
            return None
        ids, expected = [encode(text) for encode in self.encode], f" {text}".encode()
        for side, pieces in zip(ids, self.pieces):
            if b"".join([pieces[i] for i in side.tolist()]) != expected:
                return None
        return tuple(ids)

    def align(self, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        """A row for each text, with its distinct links and how often each occurs."""
        found = [self.tokens(t) for t in texts]
        whole = [i for i, x in enumerate(found) if x]
        counts = np.zeros((3, len(texts)), dtype=np.int64)
        digests, links = [""] * len(texts), np.zeros((4, 0), dtype=np.int64)
        if whole:
            a, b = (np.concatenate([found[i][side] for i in whole]) for side in (0, 1))
            counts[:2, whole] = [[len(found[i][side]) for i in whole] for side in (0, 1)]
            a_groups, b_groups = group_numbers(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]))
            a_last, b_last = (np.flatnonzero(np.diff(g, append=g[-1] + 1)) for g in (a_groups, b_groups))
            doc_ends = b_groups[np.cumsum(counts[1, whole]) - 1] + 1
            counts[2, whole] = np.diff(doc_ends, prepend=0)
            for i, said in zip(whole, self._written(a, b, a_groups, b_groups, a_last, b_last, doc_ends)):
                digests[i] = hashlib.sha256(said).hexdigest()
            docs = np.repeat(np.array(whole), counts[2, whole])
            links = _distinct(docs, a[a_last], b[b_last])
        offsets = np.searchsorted(links[0], np.arange(len(texts) + 1)).astype(np.int32)
        fields = [pa.array(x.astype(np.int32)) for x in links[1:]]
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["a", "b", "times"]))
        columns = [doc_ids, *map(pa.array, counts), pa.array(digests, pa.string()), lists]
        return pa.RecordBatch.from_arrays(columns, schema=_ALIGNED)

    def _written(self, a, b, a_groups, b_groups, a_last, b_last, doc_ends) -> Iterator[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        # Before a token stand its own side's earlier ones, and the other side's
        # of all earlier groups; before one of side b also those of its own group.
        b_before = np.r_[0, b_last + 1][a_groups]
        places = np.concatenate([np.arange(len(a)) + b_before, np.arange(len(b)) + a_last[b_groups] + 1])
        signs = np.full(len(places), ord(","), dtype=np.uint8)
        signs[a_last], signs[len(a) + b_last] = ord("|"), ord(";")
        written = np.empty((len(places), self.digits.shape[1] + 1), dtype=np.uint8)
        written[places, :-1] = self.digits[np.concatenate([a, b])]
        written[places, -1] = signs
        ends = np.cumsum(np.count_nonzero(written, axis=1))[a_last + b_last + 1][doc_ends - 1]
        said = written[written != 0].tobytes()
        for start, end in zip([0, *ends[:-1]], ends):
            yield said[start : end - 1]


def _distinct(docs: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rows doc, a, b, times of the distinct links, by doc."""
    # Ids and places in a chunk stay under 2 ** 21.
    links, times = np.unique(docs << 42 | a << 21 | b, return_counts=True)
    low = (1 << 21) - 1
    return np.stack([links >> 42, links >> 21 & low, links & low, times])


def aligned(docs: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups_sha256 and links for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_file, b_file)
        for batch in batches:
            lengths = compute.utf8_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
            chunks = np.cumsum(lengths, dtype=np.int64) // CHUNK_CHARS
            starts = np.flatnonzero(np.diff(chunks, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                part = batch.slice(start, end - start)
                yield aligner.align(part["doc_id"], part["text"].to_pylist())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ALIGNED_DDL)


def link_counts(links: DataFrame) -> DataFrame:
    """a, b, count and whether no other a is linked to b more often, saved."""
    counts = saved(links.groupBy("a", "b").agg(F.sum("times").alias("count")), "counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return saved(counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")), "best")


def with_counts(links: DataFrame, counts: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``links`` with count and best.

    The most frequent pairs, ``broadcast_rows`` at most, go to every executor;
    only links of rarer pairs are shuffled.
    """
    pairs = counts.count()
    if pairs <= broadcast_rows:
        return links.join(F.broadcast(counts), ["a", "b"])
    (least,) = counts.approxQuantile("count", [1 - broadcast_rows / pairs / 2], broadcast_rows / pairs / 2)
    frequent = F.broadcast(counts.filter(F.col("count") > least))
    rare = links.join(frequent, ["a", "b"], "left_anti")
    return links.join(frequent, ["a", "b"]).unionByName(rare.join(counts, ["a", "b"]))


def alignments(docs: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 for
    every row of ``docs``.

    A pair's count is the number of links in all rows; n_best counts the links
    whose a is the most frequent one of their b, ties included.  Null and empty
    texts, and those that a tokenizer changes, have no tokens: zeros and an empty
    string.  Only doc_id and text are read; repeated rows count again.
    """
    rows = saved(aligned(docs, a_file, b_file).withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.inline("links"))
    sums = with_counts(links, link_counts(links)).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count") * F.col("times")).alias("count_sum"),
    )
    none = F.lit(0).cast("long")
    return rows.drop("links").join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),  # one where a group ends
        F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"),
        "groups_sha256",
    )


def document_alignments(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model match in each
    document; ``tokenizers`` holds both files (default: TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return alignments(table(spark, base, "documents", "doc_id", "text"), *files)
