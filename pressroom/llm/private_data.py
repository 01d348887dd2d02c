"""Personal data in texts, with a classifier trained by weak supervision.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Other spans only may be personal: names after a form of address, local phone
numbers, identity numbers, spelled-out e-mail addresses.  No labels exist for
these, so simple labelers vote on every span, by its form (regular
expressions), by word lists (gazetteers) and by the words in front of it
(context).  Expectation-maximisation estimates from their agreement how reliable
each labeler is; the resulting probabilities train a naive Bayes classifier on
features of the spans, which decides.  All of it runs as DataFrame operations;
only sums over vote patterns and features reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.spans import digests, matches
from pressroom.llm.storage import saved, table

CLEAR = ("email", "ip", "card", "phone")
LIKELY = ("spelled_email", "local_phone", "identity", "person")
CONTEXT = 40
EM_TURNS = 15
MIN_PROBABILITY = 0.9

# A match can start only where the run of its first characters starts, or where
# the match before it ended: without that, a long run is tried from each place.
# Most texts lack the character that a pattern needs, and are passed over.
_NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[+]", "local_phone": "[0-9]", "identity": "[0-9]", "spelled_email": "(?i)at[)\\]]"}
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "spelled_email": r"(?i)\b[a-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[a-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[a-z0-9-]{1,63})+",
    "local_phone": r"(?<![\p{L}0-9+.-])(?<![0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\p{L}0-9-])",
    "identity": r"[0-9](?<![\p{L}0-9+.-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\p{L}0-9-])",
    "person": r"\b(?:Mrs?|Ms|Dr|Prof|Herrn?|Frau|Sra?|Señora?|Mme|Monsieur|Madame)\.? \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?",
}
_GIVEN_NAMES = (
    "anna|maria|john|james|mary|robert|michael|linda|david|sarah|peter|thomas|hans|karl|ursula|monika|jean|pierre|"
    "marie|claire|luis|jose|carmen|ana|juan|carlos|elena|paul|laura|emma|lucas|sofia"
)
_MAIL_ENDINGS = "com|org|net|edu|gov|info|io|de|fr|es|uk"
_PRIVATE_CUES = (
    "phone|tel|telefon|téléphone|teléfono|mobile|cell|call|fax|contact|mail|write to|ssn|social security|identity|"
    "passport|name|born|lives|card|address|patient|client|customer|signed|dear"
)
_PUBLIC_CUES = "version|isbn|issn|order|invoice|page|chapter|article|section|figure|table|doi|part no|serial|novel|film|by"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column) -> Column:
    digits = F.reverse(_digits(found))
    # Every second digit from the right counts twice, less 9 if over 9.
    twice = F.translate(digits, "0123456789", "0246813579")
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(
        places, F.lit(0), lambda s, i: s + F.when(i % 2 == 0, twice).otherwise(digits).substr(i, F.lit(1)).cast("int")
    )
    return total % 10 == 0


def _is_valid(kind: str, span: Column) -> Column:
    found = span["found"]
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.ltrim(p, F.lit("0")).rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(found)).between(16, 19) & _passes_luhn(found)
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def candidates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """key, clear (valid spans of the CLEAR kinds), likely (spans of the LIKELY
    kinds that overlap no clear one); null texts have none."""
    found = matches(docs.select(key, F.coalesce("text", F.lit("")).alias("text")), "text", _PATTERNS, CONTEXT, _NEEDS)
    valid = [_filtered(k) for k in CLEAR]
    found = found.select(key, F.concat(*valid).alias("clear"), F.concat(*LIKELY).alias("likely"))
    free = F.filter(
        "likely", lambda s: ~F.exists("clear", lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))
    )
    return found.select(key, "clear", free.alias("likely"))


def _filtered(kind: str) -> Column:
    return F.filter(kind, lambda span: _is_valid(kind, span))


def votes(span: Column) -> dict[str, Column]:
    """Each labeler's vote on a span: 1 personal, 0 not, -1 no opinion."""
    found, before = F.lower(span["found"]), F.lower(span["before"])
    form = F.when(span["kind"].isin(*CLEAR, "spelled_email"), 1)
    form = form.when((span["kind"] == "identity") & ~found.rlike("^(?:000|666|9)|-00-|-0000$"), 1)
    form = form.when(found.rlike(r"^(?:\(|[2-9][0-9]{2}[ .-][2-9])"), 1).when(span["kind"] == "person", -1)
    listed = F.when(found.rlike(rf"\b(?:{_GIVEN_NAMES})\b"), 1).when(found.rlike(rf"[. )\]](?:{_MAIL_ENDINGS})$"), 1)
    listed = listed.when(found.rlike(r"^[0-9. -]*(?:123|000)[0-9. -]*$"), 0)
    context = F.when(before.rlike(rf"\b(?:{_PRIVATE_CUES})\b[^.]*$"), 1)
    context = context.when(before.rlike(rf"\b(?:{_PUBLIC_CUES})\b[^.]*$"), 0)
    return {"form": form.otherwise(0), "listed": listed.otherwise(-1), "context": context.otherwise(-1)}


def features(span: Column) -> Column:
    """The span as an array of name=value strings, of few different values."""
    length = F.least(F.floor(F.length(span["found"]) / 4), F.lit(10))
    separators = F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace(span["found"], r"[^().@ -]", ""), ""))), "")
    said = [F.concat(F.lit(f"{name}="), vote.cast("string")) for name, vote in votes(span).items()]
    return F.array(
        F.concat(F.lit("kind="), span["kind"]),
        F.concat(F.lit("length="), length.cast("string")),
        F.concat(F.lit("separators="), separators),
        *said,
    )


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def vote_model(patterns: dict[tuple[int, ...], int], turns: int = EM_TURNS) -> dict[tuple[int, ...], float]:
    """The probability that a span with these votes is personal.

    ``patterns`` tells how many spans got each combination of votes.  Each turn
    weighs the labelers by how often they agree with the last turn's
    probabilities, starting from the mean vote.
    """
    chance = {}
    for cast in patterns:
        said = [v for v in cast if v >= 0]
        chance[cast] = 0.1 + 0.8 * sum(said) / len(said) if said else 0.5
    for _ in range(turns):
        yes = sum(n * chance[cast] for cast, n in patterns.items())
        no = sum(patterns.values()) - yes
        logit = dict.fromkeys(patterns, math.log((yes + 1) / (no + 1)))
        for labeler in range(len(next(iter(patterns), ()))):
            says = []
            for vote in (0, 1):
                same = [(n * chance[cast], n) for cast, n in patterns.items() if cast[labeler] == vote]
                says.append((sum(y for y, _ in same) + 1, sum(n - y for y, n in same) + 1))
            (yes0, no0), (yes1, no1) = says
            weight = [math.log(y / (yes0 + yes1)) - math.log(n / (no0 + no1)) for y, n in says]
            # A labeler that is wrong more often than right is left out, so that
            # the two classes can't change places.
            if weight[1] > weight[0]:
                for cast in patterns:
                    if cast[labeler] >= 0:
                        logit[cast] += weight[cast[labeler]]
        chance = {cast: _sigmoid(x) for cast, x in logit.items()}
    return chance


def span_classifier(spans: DataFrame) -> dict[str, float]:
    """The weight of each feature for "personal", trained on ``spans`` (a column
    span).  The prior has the name "" ."""
    span = F.col("span")
    cast = F.array(*votes(span).values())
    groups = saved(
        spans.select(features(span).alias("features"), cast.alias("votes")).groupBy("features", "votes").count(), "votes"
    )
    patterns = groups.groupBy("votes").agg(F.sum("count")).collect()
    chance = vote_model({tuple(votes_): n for votes_, n in patterns})
    if not chance:
        return {"": 0.0}
    known = F.create_map(*[F.lit(x) for votes_, p in chance.items() for x in (str(list(votes_)), p)])
    graded = groups.select(
        F.explode(F.array_append("features", F.lit(""))).alias("feature"),
        F.col("count").alias("n"),
        F.element_at(known, F.col("votes").cast("string")).alias("p"),
    )
    rows = graded.groupBy("feature").agg(F.sum(F.col("n") * F.col("p")).alias("yes"), F.sum(F.col("n") * (1 - F.col("p"))).alias("no"))
    sums = {r["feature"]: (r["yes"], r["no"]) for r in rows.collect()}
    yes, no = sums.pop("", (0.0, 0.0))
    weights = {k: math.log((y + 1) / (yes + 2)) - math.log((n + 1) / (no + 2)) for k, (y, n) in sums.items()}
    return {"": math.log((yes + 1) / (no + 1)), **weights}


def personal_data(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """key and spans (kind, start, end; by kind, then start) for every row.

    Spans of the CLEAR kinds always stay; a LIKELY one needs a probability of
    MIN_PROBABILITY.  Null and empty texts have no spans.
    """
    found = saved(candidates(docs, key), "candidates")
    every = found.select(F.explode(F.concat("clear", "likely")).alias("span"))
    weights = span_classifier(every)
    kept = F.filter("likely", _judged_by(weights))
    spans = F.transform(F.concat(F.col("clear"), kept), lambda s: s.dropFields("found", "before"))
    return found.select(key, spans.alias("spans"))


def _judged_by(weights: dict[str, float]):
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])

    def personal(span: Column) -> Column:
        logit = F.aggregate(
            features(span), F.lit(weights[""]), lambda s, f: s + F.coalesce(F.element_at(known, f), F.lit(0.0))
        )
        return logit >= math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))

    return personal


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how much clear personal data it holds and where all of it is."""
    found = personal_data(table(spark, base, "documents", "doc_id", "text"))
    return found.select("doc_id", *digests("spans", CLEAR))
