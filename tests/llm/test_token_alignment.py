import functools
import hashlib
import os
import random
from collections import Counter

import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pressroom.llm import token_alignment


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@functools.cache
def slow_tokenizers():
    """Functions from a text to (id, bytes), from the tokenizers' own libraries."""
    a_file, b_file = files()
    a = Tokenizer.from_str(a_file.decode())
    a.encode_special_tokens = True
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    to_byte = {chr(b): b for b in plain}
    for i, b in enumerate(b for b in range(256) if b not in plain):
        to_byte[chr(256 + i)] = b
    b = sentencepiece.SentencePieceProcessor(model_proto=b_file)

    def piece(i):
        p = b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()

    def a_tokens(text):
        found = a.encode(" " + text, add_special_tokens=False)
        return [(i, bytes(to_byte[c] for c in t)) for i, t in zip(found.ids, found.tokens)]

    return a_tokens, lambda text: [(i, piece(i)) for i in b.encode(text)]


def slow_groups(text):
    """[(ids of a, ids of b)], cut wherever both sides have an end."""
    if not text:
        return []
    sides = [tokens(text) for tokens in slow_tokenizers()]
    if any(b"".join(p for _, p in side) != b" " + text.encode() for side in sides):
        return []
    ends = []
    for side in sides:
        at, found = 0, []
        for i, p in side:
            at += len(p)
            found.append((at, i))
        ends.append(found)
    groups, start = [], 0
    for end in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
        groups.append(tuple([i for e, i in side if start < e <= end] for side in ends))
        start = end
    return groups


def slow_alignments(docs):
    groups = {d: slow_groups(t) for d, t in docs}
    count = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    found = {}
    for d, g in groups.items():
        links = [(a[-1], b[-1]) for a, b in g]
        said = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        found[d] = (
            sum(len(a) for a, _ in g),
            sum(len(b) for _, b in g),
            len(g),
            len(links),
            sum(count[x] == most[x[1]] for x in links),
            sum(count[x] for x in links),
            hashlib.sha256(said.encode()).hexdigest() if g else "",
        )
    return found


def as_dict(df):
    return {r["doc_id"]: tuple(r)[1:] for r in df.collect()}


def test_documents_match_a_slow_alignment(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = pd.read_parquet(f"{base}/documents.parquet", columns=["doc_id", "text"])
    docs = [(d, t) for d, t in zip(docs.doc_id, docs.text) if t is None or len(t) < 8000]
    frame = spark.createDataFrame([(int(d), t) for d, t in docs], "doc_id long, text string").repartition(3)
    assert as_dict(token_alignment.alignments(frame, *files())) == slow_alignments(docs)


def test_odd_texts(spark, documents):
    texts = [None, "", " ", "  two  spaces ", "a▁b", "tabs\tand\r\nlines\n\n", "<|endoftext|> </s> <0x41> <unk>", "日本語 🙂🙂 é", " x​", "é ﬁ Ⅷ", "x"]
    docs = list(enumerate(texts))
    frame = documents(docs).withColumn("links", F.lit("clash")).withColumn("row", F.lit(1))
    assert as_dict(token_alignment.alignments(frame, *files())) == slow_alignments(docs)
    assert token_alignment.alignments(frame.limit(0), *files()).count() == 0


def test_very_long_texts(spark, documents):
    long = ["word " * 400_000, "a" * 200_000, " " * 100_000, "x1,\n" * 100_000]
    found = as_dict(token_alignment.alignments(documents(list(enumerate(long))), *files()))
    assert found[0][0] >= 400_000 and found[3][2] > 0


def test_repeated_rows_count_again(spark, documents):
    rows = token_alignment.alignments(documents([(1, "a tree"), (1, "a tree")]), *files()).collect()
    assert len(rows) == 2 and all(r["count_sum"] == 2 * r["n_links"] for r in rows)


@pytest.mark.parametrize("seed", range(5))
def test_groups_end_where_both_sides_end(seed):
    rnd = random.Random(seed)
    a, b = (sorted({*rnd.sample(range(1, 300), 120), 300}) for _ in range(2))
    both = sorted({*a} & {*b})
    got = token_alignment.group_numbers(*map(pd.Series.to_numpy, map(pd.Series, (a, b))))
    for ends, groups in zip((a, b), got):
        assert groups.tolist() == [sum(x < e for x in both) for e in ends]


def test_rare_pairs_are_joined_apart(spark):
    counts = [(a, a % 7, a * a, a % 2 == 0) for a in range(1, 200)]
    counts = spark.createDataFrame(counts, "a int, b int, count long, best boolean")
    links = spark.createDataFrame([(r, a, a % 7, 1) for r in range(3) for a in range(1, 200)], "row long, a int, b int, times int")
    found = [token_alignment.with_counts(links, counts, n) for n in (20, 1000)]
    few, all_ = (sorted(tuple(r[c] for c in ("row", "a", "b", "count", "best")) for r in f.collect()) for f in found)
    assert few == all_ and len(few) == 3 * 199
