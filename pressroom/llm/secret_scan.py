"""Secrets in texts: clear ones by pattern, weak ones by the company they keep.

A credential often comes in parts: an identifier, a secret and the endpoint they
open.  Each part alone is too common to report.  The scan therefore joins the
parts of a text by position: a weak candidate counts only if the parts that
complete it lie within ``SCOPE`` characters.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.spans import digests
from pressroom.llm.storage import table

SCOPE = 200
CLEAR = ("assign", "access", "hex")
WEAK = ("identifier", "secret", "endpoint")
REDACTED = "[secret]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ASSIGN_WORDS = ("passw", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""\b(?:user(?:_?name)?|login|client_?id|account_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    re.I | re.A,
)
_ENDPOINT = re.compile(r"""\b(?:https?|ftp|sftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""", re.A)
_NAMED = re.compile(r"""\b(?:pass|pwd|pw|auth|credentials?)["']?\x20*[:=]\x20*["']?[^\s"',;]{6,}""", re.I | re.A)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
# Bits per character from which a mixed string counts as random.
_MIN_ENTROPY = 3.5

Span = tuple[str, int, int]


def _entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def _looks_random(text: str) -> bool:
    mixed = re.search("[0-9]", text) and re.search("[a-z]", text) and re.search("[A-Z]", text)
    return bool(mixed) and _entropy(text) >= _MIN_ENTROPY


def clear_secrets(text: str) -> list[Span]:
    """Spans that are secrets by their own form, leftmost first in each kind."""
    found: list[Span] = []
    lowered = text.lower()
    if any(w in lowered for w in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _near(spans: list[Span], others: list[Span]) -> np.ndarray:
    """Which of ``spans`` have one of ``others`` within SCOPE: an interval join
    that asks for existence only, by the furthest end among the earlier starts."""
    if not spans or not others:
        return np.zeros(len(spans), dtype=bool)
    others = sorted(others, key=lambda s: s[1])
    starts = np.array([s[1] for s in others])
    furthest = np.maximum.accumulate([s[2] for s in others])
    before = np.searchsorted(starts, [s[2] + SCOPE for s in spans], side="right")
    reach = np.where(before > 0, furthest[np.maximum(before - 1, 0)], -1)
    return (before > 0) & (reach >= np.array([s[1] for s in spans]) - SCOPE)


def linked_secrets(text: str, clear: list[Span]) -> list[Span]:
    """Weak candidates whose complementary parts lie in their scope: secrets near
    an identifier, identifiers near a secret, endpoints near both."""
    identifiers = [("identifier", *m.span()) for m in _IDENTIFIER.finditer(text)]
    known_ids = identifiers + [s for s in clear if s[0] == "access"]
    if not known_ids:
        return []
    secrets = [("secret", *m.span()) for m in _NAMED.finditer(text)]
    secrets += [("secret", *m.span()) for m in _RANDOM.finditer(text) if _looks_random(m[0])]
    known_secrets = secrets + [s for s in clear if s[0] != "access"]
    endpoints = [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    linked = [s for s, ok in zip(secrets, _near(secrets, known_ids)) if ok]
    linked += [s for s, ok in zip(identifiers, _near(identifiers, known_secrets)) if ok]
    both = _near(endpoints, known_ids) & _near(endpoints, known_secrets)
    return linked + [s for s, ok in zip(endpoints, both) if ok]


def find_secrets(text: str | None) -> list[Span]:
    """All secrets of the whole text by start, then kind; none in a null text."""
    if not text:
        return []
    clear = clear_secrets(text)
    order = {k: i for i, k in enumerate(CLEAR + WEAK)}
    return sorted({*clear, *linked_secrets(text, clear)}, key=lambda s: (s[1], order[s[0]], s[2]))


def redact(text: str | None) -> str | None:
    """The text with each run of overlapping secrets replaced by REDACTED."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def secret_spans(text: Column) -> Column:
    """The secrets of a text column as an array of (kind, start, end)."""

    def scan(texts: pd.Series) -> pd.Series:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(x)] for x in texts]
        return pd.Series(found, dtype=object)

    return F.pandas_udf(scan, "array<struct<kind:string,start:int,end:int>>")(text)


def redacted(text: Column) -> Column:
    """A text column with its secrets replaced; null stays null."""

    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(x) for x in texts], dtype=object)

    return F.pandas_udf(clean, "string")(text)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many clear secrets it holds and where all secrets are."""
    docs = table(spark, base, "documents", "doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("_spans"))
    return found.select("doc_id", *digests("_spans", CLEAR))
