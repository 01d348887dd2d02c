import os
import random
import re

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pressroom.llm import exact_copies, golomb
from tests.compare import assert_same


@pytest.mark.parametrize("count", [1, 2, 3, 1000])
@pytest.mark.parametrize("top", [1 << 4, 1 << 30, 1 << 63])
def test_golomb_codes_come_back(count, top):
    values = np.sort(np.random.default_rng(count).integers(0, top, count, dtype=np.uint64))
    gap_bits, codes = golomb.encode(values)
    assert (golomb.decode(count, gap_bits, codes) == values).all()


def test_codes_are_much_shorter_than_hashes():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 28, 10_000, dtype=np.uint64))
    assert len(golomb.encode(values)[1]) * 8 < 18 * len(values)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_sql(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{base}/documents.parquet'")
    found = exact_copies.document_exact_copies(spark, base)
    assert_same(found, con, exact_copies.DOCUMENT_EXACT_COPIES_SQL)


def test_odd_rows(spark, documents):
    long = "word " * 300_000
    rows = [(5, None), (3, ""), (7, "a b"), (9, "a\t\n b"), (8, " a b"), (6, long), (2, long), (7, "a b"), (None, "a b"), (1, "é e"), (4, "é e")]
    docs = documents(rows).withColumn("row", F.lit("clash")).withColumn("hash", F.lit(0))
    found = exact_copies.exact_copies(docs)
    got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in found.collect())
    assert got == [
        (0, 7, 4, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 3, 2, False),
        (6, 2, 2, False),
        (7, 7, 4, False),
        (7, 7, 4, True),
        (8, 8, 1, True),
        (9, 7, 4, False),
    ]
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_marks_hold_every_copy_whatever_the_slices(spark, documents):
    rnd = random.Random(3)
    rows = [(i, f"text {rnd.randrange(4000)}" if i % 3 else "the same") for i in range(6000)]
    texts = exact_copies.in_hash_order(documents(rows).repartition(7))
    marks = exact_copies.marked_rows(texts)
    counts = pd.Series([t for _, t in rows]).value_counts()
    copies = sorted(i for i, t in rows if counts[t] > 1)
    for broadcast_rows in (10, 1000):
        found = exact_copies.marked_texts(texts, marks, broadcast_rows)
        ids = sorted(r["doc_id"] for r in found.select("doc_id").collect())
        assert len(set(ids)) == len(ids) and set(copies) <= set(ids)
        assert len(ids) < len(copies) + 100


def test_equal_hashes_of_different_texts_stay_apart(spark, documents):
    texts = exact_copies.in_hash_order(documents([(1, "one"), (2, "two"), (3, "one")]))
    collided = texts.withColumn("hash", F.lit(7).cast("long"))
    marked = exact_copies.marked_texts(texts, exact_copies.marked_rows(collided))
    assert re.fullmatch("one one two", " ".join(sorted(r["text"] for r in marked.collect())))
