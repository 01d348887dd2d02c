"""Language identification with a string kernel.

A text is represented by the set of its character n-grams of one to
``MAX_GRAM`` characters (blended-spectrum presence), hashed into ``BUCKETS``
features.  The kernel of two texts is the size of the sets' intersection over
the geometric mean of their sizes.  A Nystroem approximation on landmark texts
turns the kernel into features for one ridge regression per language.  Since
the kernel is linear in the presence vector, landmarks and regression weights
fold into one ``BUCKETS`` x languages matrix, and a batch of texts is scored
with a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.storage import table

UNKNOWN = "und"
MAX_GRAM = 4
BUCKETS = 1 << 15
# Labelled texts used for training, per language.  The sample is the only part
# of the corpus that reaches the driver, as packed sets of BUCKETS / 8 bytes.
SAMPLE_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 50
RIDGE = 1e-2
SCORED_AT_ONCE = 128
# Characters hashed at once, so that a very long text needs no more memory.
PIECE = 1 << 20
HELD_OUT_FOLD = 2


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # BUCKETS x languages


def presence(text: str) -> np.ndarray:
    """The set of hashed character n-grams of the whole text, as booleans."""
    found = np.zeros(BUCKETS, dtype=bool)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    for start in range(0, len(codes), PIECE):
        piece = codes[start : start + PIECE + MAX_GRAM - 1]
        grams = piece + np.uint32(1)
        for length in range(1, MAX_GRAM + 1):
            found[(grams * np.uint32(2654435769)) >> shift] = True
            if len(piece) <= length:
                break
            grams = grams[:-1] * np.uint32(1000003) + piece[length:] + np.uint32(1)
    return found


def fit(sets: np.ndarray, languages: list[str]) -> LanguageModel:
    """Train on presence sets (one row per text) and their languages."""
    names = sorted(set(languages))
    labels = np.array([names.index(x) for x in languages], dtype=int)
    scale = 1 / np.sqrt(np.maximum(sets.sum(axis=1), 1)).astype(np.float32)
    landmarks = np.concatenate(
        [np.flatnonzero(labels == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(names))]
    )
    basis = sets[landmarks].astype(np.float32) * scale[landmarks, None]
    kernel = np.concatenate(
        [
            (sets[i : i + SCORED_AT_ONCE].astype(np.float32) @ basis.T)
            * scale[i : i + SCORED_AT_ONCE, None]
            for i in range(0, len(sets), SCORED_AT_ONCE)
        ]
    ).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[landmarks])
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ whiten
    # Each text weighs as much as its language is rare, so that the frequent
    # languages don't pull unclear texts to them.
    weight = 1 / np.bincount(labels, minlength=len(names))[labels]
    target = np.eye(len(names))[labels]
    gram = features.T @ (features * weight[:, None])
    ridge = RIDGE * np.trace(gram) / len(gram) * np.eye(len(gram))
    solved = np.linalg.solve(gram + ridge, features.T @ (target * weight[:, None]))
    return LanguageModel(tuple(names), (basis.T @ (whiten @ solved)).astype(np.float32))


def predict(model: LanguageModel, texts: Iterable[str | None]) -> tuple[list[str], np.ndarray]:
    """Each text's language and the regression's score for it, cut to 0..1."""
    texts = list(texts)
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [i for i, x in enumerate(texts) if x and any(map(str.isalpha, x))] if model.languages else []
    for start in range(0, len(known), SCORED_AT_ONCE):
        part = known[start : start + SCORED_AT_ONCE]
        sets = np.stack([presence(texts[i]) for i in part]).astype(np.float32)
        fits = (sets @ model.weights) / np.sqrt(sets.sum(axis=1))[:, None]
        for i, best, score in zip(part, fits.argmax(axis=1), fits.max(axis=1)):
            names[i], scores[i] = model.languages[best], min(1.0, max(0.0, float(score)))
    return names, scores


def fold(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model on a bounded sample of ``labelled`` (doc_id, text, lang).

    The sample takes about SAMPLE_PER_LANGUAGE texts of each language, chosen
    by a hash of doc_id, so that reruns train the same model.  Texts without a
    letter and rows without a language are left out; with no rows left, the
    model predicts UNKNOWN for every text.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), np.zeros((BUCKETS, 0), dtype=np.float32))
    share = F.create_map(
        *[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_PER_LANGUAGE / n))]
    )
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [np.packbits(presence(x)).tobytes() for x in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "lang": rows["lang"], "grams": sets})

    sample = (
        usable.filter(drawn < F.element_at(share, F.col("lang")))
        .select("doc_id", "lang", "text")
        .mapInPandas(pack, "doc_id long, lang string, grams binary")
        .collect()
    )
    sample.sort(key=lambda r: (r["doc_id"], r["lang"], bytes(r["grams"])))
    if not sample:
        return LanguageModel((), np.zeros((BUCKETS, 0), dtype=np.float32))
    packed = np.stack([np.frombuffer(r["grams"], dtype=np.uint8) for r in sample])
    return fit(np.unpackbits(packed, axis=1).view(bool), [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score, which replace columns of those names.

    lang_pred is UNKNOWN, with score 0, where the text is null, empty or holds
    no letter.  Only the text is looked at.
    """

    @F.pandas_udf("lang_pred string, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        names, scores = predict(model, texts)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, scored("text").alias("_found")).select(*kept, "_found.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score for every document.

    Documents of the held-out fold are never trained on, so their labels can
    measure the model's accuracy.
    """
    docs = table(spark, base, "documents", "doc_id", "text", "lang")
    held_out = fold() == HELD_OUT_FOLD
    model = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
