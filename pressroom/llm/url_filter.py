"""Allowing and blocking URLs: by rules where one fits, else by a learned model.

The model is a set of gradient-boosted trees on lexical features of the URL.  It
learns from the URLs that the rules decide, which are the labelled ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.storage import broadcast_if_small, saved, table


@dataclass(frozen=True)
class Rule:
    """Decides the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Labelled URLs that the trees are trained on, half of them of each verdict if there
# are so many, chosen by a hash of the URL.
TRAINING_SAMPLE = 20_000
TREES = 15
DEPTH = 4
# URLs that a suffix counts as having beside its own, with the overall share of
# blocked ones, so that rare suffixes say little.
SMOOTHING = 20

_FEATURES = (
    "url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "entropy", "parameters",
    "hyphens", "secure", "suffix_share", "section_share",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path; both empty for null or no "://"."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(rules: tuple[Rule, ...] = RULES) -> Column:
    """name and verdict of the longest rule that fits the columns host and path."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        inside = (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
        named = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits = F.when(inside & F.startswith("path", F.lit(rule.path)), named).otherwise(fits)
    return fits


def _entropy(text: Column) -> Column:
    """Bits per character, over letters, digits and the marks of URLs."""
    length = F.greatest(F.length(text), F.lit(1))
    alphabet = F.array(*[F.lit(c) for c in "abcdefghijklmnopqrstuvwxyz0123456789-./_"])

    def part(total: Column, character: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, character, F.lit("")))) / length
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    return F.aggregate(alphabet, F.lit(0.0), part)


def _suffix() -> Column:
    return F.concat(F.lit("host "), F.substring_index("host", ".", -1))


def _section() -> Column:
    """The first directory of the path."""
    return F.concat(F.lit("path "), F.regexp_extract("path", "^/([^/]*)/", 1))


def with_features(urls: DataFrame, shares: DataFrame, overall: float) -> DataFrame:
    """``urls`` (url, host, path) with the trees' features; names that ``shares``
    lacks have the ``overall`` share."""
    for column, name in (("suffix_share", _suffix()), ("section_share", _section())):
        named = shares.select(F.col("name").alias("_name"), F.col("share").alias(column))
        urls = urls.withColumn("_name", F.xxhash64(name)).join(named, "_name", "left").drop("_name")
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    columns = {
        "url_length": length,
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "depth": F.size(F.array_remove(F.split("path", "/"), "")),
        "labels": F.size(F.split("host", r"\.")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)),
        "entropy": _entropy(F.lower(url)),
        "parameters": F.size(F.array_remove(F.split(query, "&"), "")),
        "hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
        "secure": F.startswith(url, F.lit("https:")),
        "suffix_share": F.coalesce("suffix_share", F.lit(overall)),
        "section_share": F.coalesce("section_share", F.lit(overall)),
    }
    return urls.withColumns({k: v.cast("double") for k, v in columns.items()})


def blocked_shares(labelled: DataFrame, overall: float) -> DataFrame:
    """name (its hash) and share: the smoothed share of blocked URLs of every host
    ending and every first directory."""
    blocked = (F.col("verdict") == "block").cast("int")
    names = labelled.select(F.explode(F.array(F.xxhash64(_suffix()), F.xxhash64(_section()))).alias("name"), blocked.alias("blocked"))
    share = (F.sum("blocked") + SMOOTHING * overall) / (F.count("*") + SMOOTHING)
    return saved(names.groupBy("name").agg(share.alias("share")), "shares")


def _trees(sample: DataFrame) -> PipelineModel:
    """Adds probability, whose second value is that of "block"."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="_features")
    trees = GBTClassifier(featuresCol="_features", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=1)
    return PipelineModel([assembler, trees.fit(assembler.transform(sample))])


def judged(urls: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``urls`` with host, path, rule, verdict and block_score, which replace
    columns of those names.

    rule is null where no rule fits; the verdict is then the trees' ("block" from
    a block_score of a half), and "allow" where the rules leave nothing to learn
    from, because they decide no URL of the table or all of them alike.  Null and
    odd URLs are judged like any other.
    """
    new = ("host", "path", "rule", "verdict", "block_score")
    kept = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in new]
    host, path = host_and_path(F.col("url"))
    parsed = urls.select(F.struct(*kept).alias("_row"), "url", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("_fits", fitting_rule(rules)).select("_row", "url", "host", "path", "_fits.*")
    labelled = parsed.filter("rule is not null").select("url", "host", "path", "verdict")
    counts = {r["verdict"]: r["count"] for r in labelled.groupBy("verdict").count().collect()}
    score = F.lit(0.0)
    if len(counts) == 2:
        overall = counts["block"] / sum(counts.values())
        shares = broadcast_if_small(blocked_shares(labelled, overall))
        # The rarer verdict is drawn more often, and weighs less for it.
        drawn = {verdict: min(1.0, TRAINING_SAMPLE / 2 / n) for verdict, n in counts.items()}
        part = F.when(F.col("verdict") == "block", drawn["block"]).otherwise(drawn["allow"])
        sample = labelled.filter(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < (1 << 20) * part).withColumn("weight", 1 / part)
        label = (F.col("verdict") == "block").cast("double").alias("label")
        sample = saved(with_features(sample, shares, overall).select(*_FEATURES, "weight", label), "labelled")
        if sample.select("label").distinct().count() == 2:
            parsed = _trees(sample).transform(with_features(parsed, shares, overall))
            score = F.get(vector_to_array("probability"), 1)
    learned = F.when(score >= 0.5, "block").otherwise("allow")
    return parsed.select("_row.*", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), score.alias("block_score"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL."""
    found = judged(table(spark, base, "pages", "page_id", "url"))
    return found.select("page_id", "host", "path", "rule", "verdict", "block_score")
