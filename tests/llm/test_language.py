import numpy as np
from pyspark.sql import functions as F

from pressroom.llm import language


def test_presence_is_the_same_in_pieces(monkeypatch):
    text = "Äußere Straße, año y niño. " * 40 + "end"
    whole = language.presence(text)
    monkeypatch.setattr(language, "PIECE", 17)
    assert (language.presence(text) == whole).all()
    assert not language.presence("").any() and language.presence("ab").sum() == 3


def test_folded_weights_equal_the_kernel_expansion():
    texts = ["the cat and the dog", "der Hund und die Katze", "the dogs", "die Hunde"] * 3
    sets = np.stack([language.presence(t) for t in texts])
    model = language.fit(sets, ["en", "de", "en", "de"] * 3)
    names, scores = language.predict(model, ["the dog and cat", "die Katze und Hund", None, " 12,5 ", "", "½ ²", "Ⅷ ٣"])
    assert names == ["en", "de"] + ["und"] * 5
    assert (scores[:2] > 0.5).all() and (scores[2:] == 0).all()


def test_held_out_accuracy(spark, sf01):
    found = language.document_languages(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    row = found.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert row[0] >= 0.98 and row[1] > 100


def test_odd_rows(spark, documents):
    rows = [(i, "the cat sat on the mat" if i % 2 else "el gato y la niña", "en" if i % 2 else "es", None) for i in range(20)]
    docs = documents(rows + [(30, None), (31, "..."), (32, "the mat", None), (32, "the mat", None)]).withColumn("score", F.lit("clash"))
    model = language.train(docs)
    got = [(r["doc_id"], r["lang_pred"]) for r in language.identify(docs.filter("doc_id >= 30"), model).collect()]
    assert sorted(got) == [(30, "und"), (31, "und"), (32, "en"), (32, "en")]
    none = language.train(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify(docs, none).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0
