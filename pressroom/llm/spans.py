"""Spans of a text: arrays of (kind, start, end), in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def listed(spans: Column) -> Column:
    """All spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def digests(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """n_<kind> for each of ``kinds``, the SHA-256 of their list, and the list of
    all spans; the column ``spans`` is in its final order."""
    counts = [_count(spans, k).alias(f"n_{k}") for k in kinds]
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return [*counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col(spans)).alias("spans")]


def matches(
    df: DataFrame, text: str, patterns: dict[str, str], context: int = 0, needs: dict[str, str] | None = None
) -> DataFrame:
    """``df`` with a column of that name for each of ``patterns`` (kind to Java
    regular expression): its non-overlapping matches, leftmost first, as an array
    of (kind, start, end, found, before); before holds up to ``context``
    characters in front of the match.  ``needs`` may name a cheap pattern without
    which a kind can't match.

    Start positions are the running length of the pieces between the matches.
    """
    for kind, pattern in patterns.items():
        hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        if kind in (needs or {}):
            hits = F.when(F.col(text).rlike(needs[kind]), hits).otherwise(F.array().cast("array<string>"))
        split = df.withColumn("_hits", hits).withColumn(
            "_gaps", F.when(F.size("_hits") > 0, F.split(text, pattern, -1))
        )
        split = split.withColumn("_sums", _sums_in_runs()).withColumn("_before_run", _before_runs())
        df = split.withColumn(kind, _placed(kind, context)).drop("_hits", "_gaps", "_sums", "_before_run")
    return df


# Matches whose lengths are added up together.  Adding to an array copies it, so one
# array for all matches of a text would cost the square of their number.
_RUN = 200


def _running(items: Column, length: Callable[[Column], Column]) -> Column:
    """For each of ``items``, the sum of the lengths up to and with it."""
    none = F.array().cast("array<int>")
    return F.aggregate(items, none, lambda sums, x: F.array_append(sums, F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + length(x)))


def _sums_in_runs() -> Column:
    """The matches in runs of _RUN: where each ends, counted from the start of its run."""
    runs = F.sequence(F.lit(0), F.floor((F.size("_hits") - 1) / _RUN).cast("int"))

    def ends(run: Column) -> Column:
        first = run * _RUN
        places = F.sequence(first, F.least(first + _RUN, F.size("_hits")) - 1)
        return _running(places, lambda i: F.length(F.get("_gaps", i)) + F.length(F.get("_hits", i)))

    return F.when(F.size("_hits") > 0, F.transform(runs, ends))


def _before_runs() -> Column:
    """Where each run ends in the text."""
    return _running(F.col("_sums"), lambda ends: F.get(ends, F.size(ends) - 1))


def _placed(kind: str, context: int) -> Column:
    empty = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,found:string,before:string>>)")

    def span(i: Column) -> Column:
        gap, hit, run = F.get("_gaps", i), F.get("_hits", i), F.floor(i / _RUN).cast("int")
        end = F.get(F.get("_sums", run), i % _RUN) + F.coalesce(F.get("_before_run", run - 1), F.lit(0))
        return F.struct(
            F.lit(kind).alias("kind"),
            (end - F.length(hit)).alias("start"),
            end.alias("end"),
            hit.alias("found"),
            F.right(gap, F.lit(context)).alias("before"),
        )

    placed = F.transform(F.sequence(F.lit(0), F.size("_hits") - 1), span)
    return F.when(F.size("_hits") > 0, placed).otherwise(empty)
