"""Benchmark items in documents, also with other numbers, names or units.

Texts become templates: a number, a name and a unit turn into a placeholder of
their type.  Windows of ``WINDOW`` template words are hashed and joined with
those of the benchmark.  Where enough windows of an item lie in line in a document,
or out of line by a few words, the slots are compared: each value of the item must stand for one value of the
document throughout, otherwise the likeness is an accident of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.storage import broadcast_if_small, saved, table

WINDOW = 8  # a power of two
# Share of an item's windows that a document must hold.
MIN_COVERAGE = 0.5
# Words in a window that must not be placeholders.
MIN_LITERALS = 4
# Words that an item needs at least: shorter ones, such as a bare answer, stand in
# texts that have nothing to do with the benchmark.
MIN_ITEM_WORDS = 5

UNITS = (
    "mm|cm|m|km|in|ft|yd|mi|mg|g|kg|t|oz|lb|lbs|ml|l|s|sec|min|h|hr|hrs|ms|hz|khz|mhz|ghz|w|kw|mw|v|a|j|kj|cal|kcal|"
    "pa|bar|psi|k|c|f|kb|mb|gb|tb|usd|eur|gbp|percent|meters?|metres?|kilometers?|kilometres?|miles?|feet|inches|grams?|"
    "kilograms?|pounds?|liters?|litres?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?"
)
# Private-use characters that mark a slot's type before its value.
_NUMBER, _NAME, _UNIT = "\ue000", "\ue001", "\ue002"
_MARKS = f"{_NUMBER}-{_UNIT}"
# Joins the words of one name.
_JOINT = "\ue003"
_BREAK = rf"[^\p{{L}}\p{{M}}0-9{_MARKS}{_JOINT}]++"
# A capital inside a sentence makes a name; after a full stop or at the start of a
# line it is only a beginning.
INNER_NAMES = r"\p{Lu}(?<=[\p{L},;] .)[\p{L}\p{M}]++"
# Sentences also begin with names, so that texts are compared a second time with
# every capitalised word as one.
ALL_NAMES = rf"\p{{Lu}}(?<![\p{{L}}\p{{M}}{_MARKS}].)[\p{{L}}\p{{M}}]++"


def marked_words(text: Column, names: str = INNER_NAMES) -> Column:
    """The text's words without punctuation; slots start with their type's mark."""
    # Patterns begin with the rarest character and look back from there, so that
    # most places of a text are passed over after one comparison.
    numbers = F.regexp_replace(text, r"[.,](?<=[0-9].)(?=[0-9])", "")
    numbers = F.regexp_replace(numbers, r"[0-9](?<![\p{L}0-9].)[0-9]*+", f" {_NUMBER}$0 ")
    numbers = F.regexp_replace(numbers, rf"(?i)({_NUMBER}[0-9]++\s++)({UNITS})(?!\p{{L}})", f"$1{_UNIT}$2")
    text = F.when(text.rlike("[0-9]"), numbers).otherwise(text)
    text = F.regexp_replace(text, names, f"{_NAME}$0")
    text = F.regexp_replace(text, rf" {_NAME}(?<={_NAME}[\p{{L}}\p{{M}}]{{1,40}} .)", _JOINT)
    return F.array_remove(F.split(text, _BREAK), "")


def template(words: Column) -> Column:
    """Marked words with slots reduced to their mark and the others lower-cased."""
    joined = F.lower(F.array_join(words, " "))
    return F.split(F.regexp_replace(joined, rf"([{_MARKS}])[^ ]++", "$1"), " ")


def windows(texts: DataFrame, key: str, names: str = INNER_NAMES) -> DataFrame:
    """key, at (0-based), window (hash) for every WINDOW template words."""
    rows = texts.select(key, template(marked_words(F.col("text"), names)).alias("words"))
    rows = rows.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    step = 1
    while step < WINDOW:
        rows = rows.select(key, _joined_hashes(step).alias("h"))
        step *= 2
    whole = F.slice("h", F.lit(1), F.greatest(F.size("h") - (WINDOW - 1), F.lit(0)))
    return rows.select(key, F.posexplode(whole).alias("at", "window"))


def _joined_hashes(step: int) -> Column:
    """Each hash of the column h with the one ``step`` further on."""
    return F.transform("h", lambda h, i: F.xxhash64(h, F.get(F.col("h"), i + step)))


def _regions(matches: DataFrame, totals: DataFrame, min_coverage: float) -> DataFrame:
    """doc_id, item_id, coverage, region (item_at, away, shift of each item window)
    for the places of a document that hold enough of an item's windows.

    ``matches`` has doc_id, item_id, item_at and at.  Words put in or left out move
    what follows, so that shifts up to WINDOW apart count together.
    """
    enough = min_coverage * F.col("windows")
    match = F.struct("item_at", (F.col("at") - F.col("item_at")).alias("shift"))
    found = matches.groupBy("doc_id", "item_id").agg(F.collect_set(match).alias("found")).join(totals, "item_id")
    found = found.filter(F.size(F.array_distinct("found.item_at")) >= enough)
    lines = found.select("doc_id", "item_id", "windows", F.explode("found").alias("match"))
    lines = lines.groupBy("doc_id", "item_id", "windows", F.col("match.shift").alias("shift")).agg(F.collect_list("match").alias("line"))
    near = Window.partitionBy("doc_id", "item_id").orderBy("shift").rangeBetween(-WINDOW, WINDOW)
    lines = lines.withColumn("near", F.flatten(F.collect_list("line").over(near)))
    by_distance = F.transform(
        "near", lambda m: F.struct(m["item_at"].alias("item_at"), F.abs(m["shift"] - F.col("shift")).alias("away"), m["shift"].alias("shift"))
    )
    lines = lines.withColumn("near", F.array_sort(by_distance))
    # Each item window once, at the nearest shift.
    nearest = F.filter("near", lambda m, i: (i == 0) | (F.get("near", i - 1)["item_at"] != m["item_at"]))
    lines = lines.withColumn("near", nearest)
    in_line = F.filter("near", lambda m: m["away"] == 0)
    regions = lines.select("doc_id", "item_id", "windows", F.explode(F.array("near", in_line)).alias("region"))
    regions = regions.filter(F.size("region") >= enough)
    return regions.select("doc_id", "item_id", (F.size("region") / F.col("windows")).alias("coverage"), "region")


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """doc_id, item_id, coverage for each benchmark item that a document holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  coverage is
    the share of the item's windows found, 1 at most.  Items that are short or
    consist mostly of slots are found by their exact words, those of fewer than
    MIN_ITEM_WORDS words not at all.  Null and empty texts
    never match.  Repeated rows of a document or item count once.
    """
    items = benchmark.select("item_id", "text").distinct()
    found = _by_template(docs, items, min_coverage, INNER_NAMES)
    found = found.unionByName(_by_template(docs, items, min_coverage, ALL_NAMES))
    found = found.unionByName(_by_exact_words(docs, items, min_coverage))
    return found.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))


def _usable(items: DataFrame, names: str) -> DataFrame:
    """item_id and at of the windows with few enough slots."""
    slots = F.size(F.filter("part", lambda w: w.rlike(f"^[{_MARKS}]")))
    parts = items.select("item_id", template(marked_words(F.col("text"), names)).alias("words")).select(
        "item_id",
        F.posexplode(
            F.transform("words", lambda w, i: F.slice(F.col("words"), i + 1, F.lit(WINDOW)))
        ).alias("at", "part"),
    )
    return parts.filter(slots <= WINDOW - MIN_LITERALS).select("item_id", "at")


def _by_template(docs: DataFrame, items: DataFrame, min_coverage: float, names: str) -> DataFrame:
    """doc_id, item_id, coverage where templates are alike and slots filled alike."""
    known = saved(windows(items, "item_id", names).join(_usable(items, names), ["item_id", "at"]).distinct(), "item-windows")
    totals = known.groupBy("item_id").agg(F.count_distinct("at").alias("windows"))
    lookup = known.select("item_id", F.col("at").alias("item_at"), "window")
    matches = windows(docs, "doc_id", names).join(broadcast_if_small(lookup), "window")
    regions = saved(_regions(matches, totals, min_coverage), "regions")
    suspects = docs.select("doc_id", "text").join(
        broadcast_if_small(regions.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    values = (
        suspects
        .join(regions.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "coverage", "region")).alias("regions")), "doc_id")
        .select("doc_id", "regions", marked_words(F.col("text"), names).alias("words"))
        .select(
            "doc_id",
            F.inline(
                F.transform(
                    "regions",
                    lambda r: F.struct(
                        r["item_id"].alias("item_id"),
                        r["coverage"].alias("coverage"),
                        r["region"].alias("region"),
                        F.flatten(
                            F.transform(r["region"], lambda m: F.slice("words", m["item_at"] + m["shift"] + 1, F.lit(WINDOW)))
                        ).alias("doc_words"),
                    ),
                )
            ),
        )
    )
    item_words = items.select("item_id", marked_words(F.col("text"), names).alias("item_words"))
    held = F.flatten(F.transform("region", lambda m: F.slice("item_words", m["item_at"] + 1, F.lit(WINDOW))))
    return values.join(item_words, "item_id").filter(_consistent("doc_words", held)).select("doc_id", "item_id", "coverage")


def _exact_windows(texts: DataFrame, key: str, size: Column) -> DataFrame:
    """key, at, size, window (hash) for every ``size`` words, whatever their case."""
    plain = F.lower(F.regexp_replace("text", r"[.,](?<=[0-9].)(?=[0-9])", ""))
    words = F.array_remove(F.split(plain, r"[^\p{L}\p{M}0-9]++"), "")
    rows = texts.select("*", words.alias("words")).withColumn("size", size).filter(F.size("words") >= F.col("size"))
    places = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice("words", i, F.col("size"))))
    return rows.filter("size > 0").select(key, "size", F.posexplode(hashes).alias("at", "window"))


def _by_exact_words(docs: DataFrame, items: DataFrame, min_coverage: float) -> DataFrame:
    """doc_id, item_id, coverage for the items of which templates show less than half."""
    usable = windows(items, "item_id").join(_usable(items, INNER_NAMES), ["item_id", "at"]).groupBy("item_id").agg(F.count_distinct("at").alias("usable"))
    length = F.size(template(marked_words(F.col("text"))))
    rest = items.join(usable, "item_id", "left").filter(F.coalesce("usable", F.lit(0)) * 2 < F.greatest(length - WINDOW + 1, F.lit(1)))
    size = F.when(F.size("words") >= MIN_ITEM_WORDS, F.least(F.size("words"), F.lit(WINDOW)))
    known = saved(_exact_windows(rest, "item_id", size).distinct(), "exact-windows")
    sizes = [r["size"] for r in known.select("size").distinct().collect()]
    if not sizes:
        return known.selectExpr("item_id as doc_id", "item_id", "1d as coverage")
    totals = known.groupBy("item_id").agg(F.count_distinct("at").alias("windows"))
    lookup = known.select("item_id", F.col("at").alias("item_at"), "size", "window")
    each_size = F.explode(F.array(*[F.lit(n) for n in sorted(sizes)]))
    matches = _exact_windows(docs.select("doc_id", "text"), "doc_id", each_size).join(broadcast_if_small(lookup), ["size", "window"])
    return _regions(matches, totals, min_coverage).select("doc_id", "item_id", "coverage")


def _consistent(doc_words: str, item_words: Column) -> Column:
    """Whether every slot value of the item meets one value in the document."""
    both = F.zip_with(item_words, doc_words, lambda i, d: F.struct(i.alias("item"), d.alias("doc")))
    slots = F.filter(
        both, lambda p: p["item"].rlike(f"^[{_MARKS}]") & (F.substring(p["item"], 1, 1) == F.substring(p["doc"], 1, 1))
    )
    pairs = F.array_distinct(slots)
    return F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item"])))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(
        table(spark, base, "documents", "doc_id", "text"), table(spark, base, "benchmark", "item_id", "text")
    )
