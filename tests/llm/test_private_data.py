import hashlib
import re

import pytest
from pyspark.sql import functions as F

from pressroom.llm import private_data
from pressroom.llm.spans import digests


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def slow_spans(text):
    text = text or ""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for kind, pattern in (("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (16 <= len(digits) <= 19 and luhn(digits)) if kind == "card" else 8 <= len(digits) <= 15:
                out.append((kind, *m.span()))
    return [":".join(map(str, s)) for s in out]


# Made up for the test.
TEXTS = [
    None,
    "",
    "😀 ann@mail.example.com_bob@x.example.org, a@b, @x.y a@@b.cc a.b@c.d.",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 and 001.02.255.0, v1.2.3",
    "4111 1111 1111 1111 or 4111-1111-1111-1112, 41111111111111114111111111111111 4 1 1 1",
    "+1 (017) 555-7713 +49 30 1234 +1 ( +123456789012345678 ++4412345678.",
    "9" * 3_000 + "@" + "a" * 3_000 + " " + "1 " * 3_000,
    "x@y.example " * 300,
    "né@y.example 1.2.3.4 " * 20_000,
]


def test_clear_spans_match_their_patterns(spark, documents):
    docs = documents([(i, t) for i, t in enumerate(TEXTS)] + [(1, "")]).withColumn("spans", F.lit("clash"))
    found = private_data.personal_data(docs).select("doc_id", "spans", *digests("spans", private_data.CLEAR)[:-1]).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        expected = slow_spans(TEXTS[row["doc_id"]])
        clear = [f"{s.kind}:{s.start}:{s.end}" for s in row["spans"] if s.kind in private_data.CLEAR]
        assert clear == expected
        assert row["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert row["n_email"] == sum(x.startswith("email") for x in expected)


def test_shared_documents(spark, sf01):
    texts = dict(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect())
    for row in private_data.document_personal_data(spark, sf01).collect():
        assert row["spans"] == ",".join(slow_spans(texts[row["doc_id"]]))


@pytest.fixture(scope="module")
def weakly_marked(spark):
    """Local numbers and names, made up for the test, with and without cues."""
    personal = ["Call our contact at (212) 555-{n:04d} today", "Dear customer, Mrs Maria Lopez{n} wrote", "my ssn is 219-09-{n:04d} ok"]
    public = ["order 123-000 see invoice 123-000-{n:04d} now", "the novel by Dr Quill{q} is long"]
    rows = [(i, (personal + public)[i % 5].format(n=1000 + i, q="x" * (i % 7))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r["doc_id"]: r["spans"] for r in private_data.personal_data(docs).collect()}


def test_votes_tell_personal_spans_from_public_ones(weakly_marked):
    hits = {k: sum(len(v) for i, v in weakly_marked.items() if i % 5 == k) for k in range(5)}
    assert all(hits[k] == 40 for k in (0, 1, 2)) and hits[3] == hits[4] == 0


def test_empty_table(documents):
    assert private_data.personal_data(documents([])).count() == 0
