"""Passages that repeat across documents.

Texts are cut into short paragraphs at places chosen by the words around them, so
that a passage is cut alike wherever it stands.  Paragraphs whose MinHash bands collide are compared by the exact Jaccard
similarity of their word shingles, and similar ones form components.  Rows of
paragraphs that another document holds too are then followed word by word in both
texts, over small edits, to where the likeness ends.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.components import components
from pressroom.llm.exact_copies import marked_rows, marked_texts
from pressroom.llm.storage import broadcast_if_small, kept_for_now, saved, table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two paragraphs of that similarity collide in some band with 99.2 %.
BANDS, BAND_ROWS = 3, 1
# Words on either side that decide on a cut; paragraphs have more words than that,
# about twice as many.
REACH = 4
MIN_PASSAGE_WORDS = 30
# Paragraphs without a match that may lie between two of one row.
GAP = 6
# Characters around a row that are compared at first; rows that go on get more.
MARGIN = 1000
# Words of either text that an edit may replace.
EDITED_WORDS = 8
# Different paragraphs of one band that a task compares at once; more are
# compared block by block.
BLOCK = 20_000

# Paragraphs that a task hands on at once.
UNITS_AT_ONCE = 20_000

# Whether a code point is white space; the last entry stands for all beyond.
_SPACE = np.array([chr(point).isspace() for point in range(0x3002)])
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BANDS = [f"band_{i}" for i in range(BANDS)]
_UNIT = ", ".join(
    ["doc_id long, place int, start int, end int, first_word int, end_word int, node long", *[f"{band} long" for band in _BANDS]]
)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each word's hash and those of the next ``size`` - 1 words."""
    following = np.concatenate([hashes, np.zeros(size - 1, dtype=np.uint64)])
    mixed = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ following[i : i + len(hashes)]) * _FACTORS[0]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def cuts(hashes: np.ndarray) -> np.ndarray:
    """Where paragraphs begin, in words, and the end of the last one.

    A paragraph begins at each pair of words whose hash is the least among those of
    the ``REACH`` pairs on either side.
    """
    count = len(hashes)
    pairs = np.full(count + 2 * REACH, 2**64 - 1, dtype=np.uint64)
    pairs[REACH:-REACH] = own = runs(hashes, 2)
    # The least of each pair and the REACH - 1 after it.
    lowest = reduce(np.minimum, [pairs[i : i + count + REACH + 1] for i in range(REACH)])
    least = (own < lowest[:count]) & (own <= lowest[REACH + 1 :])
    least[0] = True
    return np.append(np.flatnonzero(least), count)


def shingles(text: str) -> list[int]:
    """Hashes of the lower-cased text's word shingles."""
    words = text.lower().split()
    return [
        xxhash.xxh64_intdigest(" ".join(words[i : i + SHINGLE_WORDS])) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))
    ]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        held, count = [], 0
        for doc_id, text in zip(docs["doc_id"], docs["text"]):
            if text and not text.isspace():
                held.append(_units(doc_id, text))
                count += held[-1].shape[1]
            if count > UNITS_AT_ONCE:
                yield _frame(held)
                held, count = [], 0
        if held:
            yield _frame(held)


def _frame(held: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame(np.concatenate(held, axis=1).T, columns=[c.split()[0] for c in _UNIT.split(", ")])


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the text's words."""
    if text.isascii():
        points = np.frombuffer(text.encode(), dtype=np.uint8)
    else:
        points = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), len(_SPACE) - 1)
    space = np.ones(len(points) + 2, dtype=bool)
    space[1:-1] = _SPACE[points]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def paragraph_hashes(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A hash of the words, in their order, from each edge to the next."""
    place = np.arange(len(hashes)) - np.repeat(edges[:-1], np.diff(edges))
    mixed = hashes + place.astype(np.uint64) * _FACTORS[1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _FACTORS[0]
    mixed ^= mixed >> np.uint64(29)
    return np.add.reduceat(mixed, edges[:-1])


def _units(doc_id: int, text: str) -> np.ndarray:
    """A column of numbers for each paragraph that has a whole shingle."""
    words = text.lower().split()
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), dtype=">u8").astype(np.uint64)
    edges = cuts(hashes)
    long = np.diff(edges) >= SHINGLE_WORDS
    first, end = edges[:-1][long], edges[1:][long]
    starts, ends = word_places(text)
    # Each second range lies between two paragraphs' shingles and is left out.
    ranges = np.column_stack([first, end - SHINGLE_WORDS + 1]).ravel()
    mixed = runs(hashes, SHINGLE_WORDS)
    bands = np.zeros((BANDS, len(first)), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS if len(first) else ()):
        values = mixed * factor
        least = np.minimum.reduceat(values ^ (values >> np.uint64(29)), ranges)[::2]
        band = i // BAND_ROWS
        bands[band] = (bands[band] + least + np.uint64(band)) * _FACTORS[0]
    hashed = [paragraph_hashes(hashes, edges)[long].view(np.int64), *bands.view(np.int64)]
    owner = np.full(len(first), doc_id, dtype=np.int64)
    units = np.empty((6 + len(hashed), len(first)), dtype=np.int64)
    for i, numbers in enumerate([owner, np.arange(len(first)), starts[first], ends[end - 1], first, end, *hashed]):
        units[i] = numbers
    return units


def _colliding(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by band and node, the different nodes of each band that has
    two at least, numbered within the band."""
    held = pd.DataFrame({"band": [], "node": [], "number": []}, dtype="int64")
    for rows in batches:
        rows = pd.concat([held, rows]).drop_duplicates(["band", "node"])
        if rows.empty:
            continue
        group = rows.groupby("band", sort=False)
        going_on = rows["band"] == rows["band"].iloc[0]
        offset = int(held["number"].iloc[0]) if len(held) else 0
        rows = rows.assign(number=group.cumcount() + going_on * offset)
        size = group["node"].transform("size")
        # The last row comes again with the next batch, as its band may go on.
        first_again = (np.arange(len(rows)) == 0) & (offset > 0)
        yield rows[((size > 1) | (rows["number"] > 0)) & ~first_again]
        held = rows.iloc[-1:]


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spanning trees of the similar paragraphs in each group of sorted rows."""
    key, group = None, []
    for rows in batches:
        edges = []
        for band, i, j, node, text in rows.itertuples(index=False):
            if (band, i, j) != key:
                edges += _trees(group)
                key, group = (band, i, j), []
            group.append((node, frozenset(shingles(text))))
        yield pd.DataFrame(edges, columns=["a", "b"], dtype="int64")
    yield pd.DataFrame(_trees(group), columns=["a", "b"], dtype="int64")


def _trees(group: list[tuple[int, frozenset[int]]]) -> list[tuple[int, int]]:
    """Edges that connect the similar ones of a group.

    Similar sets share one of their rarest shingles, so that only sets which do
    are compared.  Unlike paragraphs that all hold a frequent phrase thus stay apart.
    """
    frequency = Counter(shingle for _, own in group for shingle in own)
    rarest, holders = [], defaultdict(list)
    for i, (_, own) in enumerate(group):
        enough = len(own) - math.ceil(SIMILARITY * len(own) - 1e-9) + 1
        rarest.append(sorted(own, key=lambda shingle: (frequency[shingle], shingle))[:enough])
        for shingle in rarest[i]:
            holders[shingle].append(i)
    edges, left = [], set(range(len(group)))
    while left:
        reached = [left.pop()]
        while reached:
            i = reached.pop()
            node, own = group[i]
            for shingle in rarest[i]:
                holders[shingle] = others = [j for j in holders[shingle] if j in left]
                for j in others:
                    other, its = group[j]
                    common = len(own & its)
                    if common >= SIMILARITY * (len(own) + len(its) - common):
                        edges.append((node, other))
                        reached.append(j)
                        left.discard(j)
    return edges


def met_paragraphs(units: DataFrame) -> DataFrame:
    """The paragraphs that share a band with another one, copies included.

    Most share none.  They are found as exact copies of texts are: partitions
    exchange compressed hashes, here of the bands, and get bitmaps back.
    """
    bit = F.expr("shiftleft(1L, cast(unit % 64 as int))")
    with kept_for_now(units.withColumn("row", F.monotonically_increasing_id()), "paragraphs") as units:
        bands = units.select(F.col("row").alias("unit"), F.explode(F.array(*_BANDS)).alias("hash"))
        bands = bands.sortWithinPartitions("hash").withColumn("row", F.monotonically_increasing_id())
        with kept_for_now(bands, "bands") as bands:
            shared = marked_texts(bands, marked_rows(bands))
            marks = shared.groupBy(F.shiftright("unit", 6).alias("word")).agg(F.bit_or(bit).alias("marks"))
            marks = saved(marks, "met")
        return saved(marked_texts(units, marks).drop("row"), "met-paragraphs")


def similar_paragraphs(units: DataFrame, docs: DataFrame) -> DataFrame:
    """Links a, b between nodes (hashes of different paragraphs), whose texts are
    read from ``docs``."""
    # Copies of a paragraph are counted out before its band's rows meet in a task.
    bands = units.select(F.explode(F.array(*_BANDS)).alias("band"), "node").distinct()
    dealt = bands.repartition("band").sortWithinPartitions("band", "node")
    met = saved(dealt.mapInPandas(_colliding, "band long, node long, number long"), "collisions")
    blocks = met.groupBy("band").agg(F.floor(F.max("number") / BLOCK).alias("last"))
    own = F.floor(F.col("number") / BLOCK)
    # Each block of a band meets each other one, and itself.
    pairs = met.join(blocks, "band").select(
        "band", "node", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other")
    )
    pairs = pairs.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node")
    wanted = met.select("node").distinct()
    one = F.min(F.struct("doc_id", "start", "end")).alias("at")
    places = saved(units.join(wanted, "node", "left_semi").groupBy("node").agg(one).select("node", "at.*"), "places")
    part = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")).alias("text")
    # A row that repeats a doc_id gives its text again.
    texts = docs.select("doc_id", "text").join(broadcast_if_small(places), "doc_id").select("node", part)
    compared = pairs.join(saved(texts.groupBy("node").agg(F.min("text").alias("text")), "texts"), "node")
    order = ["band", "i", "j"]
    grouped = compared.select(*order, "node", "text").repartition(*order).sortWithinPartitions(*order)
    return grouped.mapInPandas(_similar, "a long, b long")


def _equal_words(a: list[str], b: list[str], i: int, j: int) -> int:
    """How many words are the same from a[i] and b[j] on."""
    most, same, step = min(len(a) - i, len(b) - j), 0, 64
    while step:
        if same + step <= most and a[i + same : i + same + step] == b[j + same : j + same + step]:
            same += step
        else:
            step //= 2
    return same


def _smallest_edit(a: list[str], b: list[str], i: int, j: int) -> tuple[int, int] | None:
    """How many words to skip in both, as few as possible, to where a whole shingle
    from a[i] and b[j] on is the same again."""
    reach = EDITED_WORDS + 1
    if set(a[i : i + reach]).isdisjoint(b[j : j + reach]):
        return None
    ahead = {}
    for y in range(min(reach, len(b) - j - SHINGLE_WORDS + 1)):
        ahead.setdefault(tuple(b[j + y : j + y + SHINGLE_WORDS]), y)
    skips = [(x, ahead.get(tuple(a[i + x : i + x + SHINGLE_WORDS]))) for x in range(reach)]
    return min((skip for skip in skips if skip[1] is not None), key=sum, default=None)


def _equal_stretches(a: list[str], b: list[str], i: int, j: int) -> Iterator[tuple[int, int, int]]:
    """From a[i] and b[j] on, where each equal stretch ends in both, and how many
    shingles the stretches have had so far."""
    common = 0
    while True:
        same = _equal_words(a, b, i, j)
        i, j = i + same, j + same
        common += max(0, same - SHINGLE_WORDS + 1)
        yield i, j, common
        edit = _smallest_edit(a, b, i, j)
        if edit is None:
            return
        i, j = i + edit[0], j + edit[1]


def alike_around(a: list[str], b: list[str], i: int, j: int) -> tuple[int, int]:
    """Start and end in ``a`` of the passage around a[i] and b[j] that both hold.

    Equal words always belong to it; beyond an edit it goes on as long as the whole
    keeps the Jaccard similarity of SIMILARITY.
    """
    after = [(x - i, y - j, n) for x, y, n in _equal_stretches(a, b, i, j)]
    before = list(_equal_stretches(a[:i][::-1], b[:j][::-1], 0, 0))
    # Shingles across the place itself, where the words on both sides are equal.
    across = max(0, min(SHINGLE_WORDS - 1, before[0][0]) + min(SHINGLE_WORDS - 1, after[0][0]) - SHINGLE_WORDS + 1)

    def similar(left: tuple[int, int, int], right: tuple[int, int, int]) -> bool:
        common = left[2] + right[2] + across
        total = left[0] + right[0] + left[1] + right[1] - 2 * (SHINGLE_WORDS - 1)
        return common >= SIMILARITY * (total - common)

    left, right = before[0], after[0]
    for _ in range(2):
        right = next((x for x in reversed(after) if x[0] > right[0] and similar(left, x)), right)
        left = next((x for x in reversed(before) if x[0] > left[0] and similar(x, right)), left)
    return i - left[0], i + right[0]


def _words_within(text: str, offset: int, size: int, low: int, high: int) -> tuple[list[str], np.ndarray, np.ndarray, bool, bool]:
    """Lower-cased words between two offsets of a document, of which ``text`` is the
    part from ``offset`` on, with their places, and whether words before or after
    them are missing because the part is too small."""
    starts, ends = word_places(text)
    words = text.lower().split()
    # The part's first and last word may be cut.
    first, last = int(offset > 0), len(words) - (len(text) >= size)
    starts, ends = starts + offset, ends + offset
    inner_first = max(first, int(np.searchsorted(starts, low)))
    inner_last = max(inner_first, min(last, int(np.searchsorted(ends, high, "right"))))
    kept = slice(inner_first, inner_last)
    return words[kept], starts[kept], ends[kept], offset > 0 and inner_first == first, len(text) >= size and inner_last == last


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The parts of each row's text that its partner holds too."""
    for rows in batches:
        found = []
        for r in rows.itertuples(index=False):
            a, starts, ends, more_before, more_after = _words_within(r.own, r.own_from, r.own_size, r.low, r.high)
            b, its_starts, _, its_before, its_after = _words_within(r.other, r.other_from, r.other_size, 0, 2**31 - 1)
            parts, cut = [], False
            for seed in r.seeds:
                i, end = int(np.searchsorted(starts, seed["start"])), int(np.searchsorted(ends, seed["end"], "right"))
                known = parts[-1][1] if parts else 0
                if parts and end < known + SHINGLE_WORDS and i < known:
                    continue
                j = int(np.searchsorted(its_starts, seed["its_start"]))
                at = max(i, known)
                left, right = alike_around(a[known:], b, at - known, j + at - i)
                # Paragraphs can be alike through others, without a shingle in common.
                left, right = (left + known, right + known) if right - left >= SHINGLE_WORDS else (at, end)
                cut |= (left == 0 and more_before) or (right == len(a) and more_after)
                cut |= (j - (i - left) <= 0 and its_before) or (j + right - i >= len(b) and its_after)
                if parts and left <= known:
                    parts[-1][1] = right
                else:
                    parts.append([left, right])
            shift = r.seeds[0]["first_word"] - int(np.searchsorted(starts, r.seeds[0]["start"]))
            found += [
                (r.doc_id, r.row, r.first_doc_id, int(starts[x]), int(ends[y - 1]), x + shift, y + shift, bool(cut)) for x, y in parts
            ]
        yield pd.DataFrame(found, columns=[c.split()[0] for c in _PART.split(", ")])


_PART = "doc_id long, row long, first_doc_id long, start long, end long, first_word long, end_word long, cut boolean"


def _followed(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` of repeated paragraphs with their true ends."""
    done, margin = [], MARGIN
    longest = docs.agg(F.max(F.length("text"))).first()[0] or 0
    while True:
        size = F.col("end") - F.col("start") + 2 * margin
        its_size = F.col("its_end") - F.col("its_start") + 2 * margin
        sides = rows.select(
            "doc_id", "row",
            F.inline(
                F.array(
                    F.struct(F.lit(True).alias("own"), F.col("doc_id").alias("source"), F.greatest(F.col("start") - margin, F.lit(0)).alias("from"), size.alias("size")),
                    F.struct(F.lit(False).alias("own"), F.col("partner").alias("source"), F.greatest(F.col("its_start") - margin, F.lit(0)).alias("from"), its_size.alias("size")),
                )
            ),
        )
        texts = docs.select(F.col("doc_id").alias("source"), "text").join(broadcast_if_small(sides), "source")
        part = F.substring("text", F.col("from").cast("int") + 1, F.col("size").cast("int"))
        texts = texts.select("doc_id", "row", "own", "from", "size", part.alias("part"))
        both = texts.groupBy("doc_id", "row").agg(
            *[
                F.max(F.when(F.col("own") == own, F.col(column))).alias(name + suffix)
                for own, name in ((True, "own"), (False, "other"))
                for column, suffix in (("part", ""), ("from", "_from"), ("size", "_size"))
            ]
        )
        wanted = rows.select("doc_id", "row", "first_doc_id", "low", "high", "seeds")
        found = saved(both.join(wanted, ["doc_id", "row"]).mapInPandas(_follow, _PART), "followed")
        cut = found.filter("cut").select("doc_id", "row").distinct()
        if margin > longest or cut.isEmpty():
            return reduce(DataFrame.unionByName, [*done, found]).drop("cut", "row")
        done.append(found.join(cut, ["doc_id", "row"], "left_anti").select(found.columns))
        rows, margin = rows.join(cut, ["doc_id", "row"], "left_semi"), 16 * margin


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, first_doc_id, start, end, words, removed for each passage that other
    documents hold too.

    first_doc_id is the smallest doc_id that has the passage; there it stays,
    elsewhere it counts as removed.  Where neighbouring parts of a repeated stretch
    are first seen in different documents, each part is a row of its own, and
    MIN_PASSAGE_WORDS holds for the whole stretch.  Offsets are in code points.
    Null and empty texts hold no passage, and rows that repeat a doc_id are one
    document.
    """
    units = met_paragraphs(docs.select("doc_id", "text").mapInPandas(_cut, _UNIT))
    groups = broadcast_if_small(saved(components(similar_paragraphs(units, docs)), "groups"))
    places = units.select("doc_id", "place", "start", "end", "first_word", "end_word", "node").join(groups, "node", "left")
    places = places.withColumn("component", F.coalesce("component", "node")).drop("node")
    shared = places.groupBy("component").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
    shared = saved(shared.filter("first_doc_id < last_doc_id"), "shared")
    repeated = saved(places.join(shared, "component").distinct(), "repeated")
    # A passage is compared with the first document that has it, and there with the last.
    partner = F.when(F.col("doc_id") == F.col("first_doc_id"), F.col("last_doc_id")).otherwise(F.col("first_doc_id"))
    ends = repeated.filter("doc_id in (first_doc_id, last_doc_id)").groupBy("component", F.col("doc_id").alias("partner"))
    ends = saved(ends.agg(F.min("start").alias("its_start")), "partners")
    seeds = repeated.withColumn("partner", partner).join(broadcast_if_small(ends), ["component", "partner"])
    order = Window.partitionBy("doc_id").orderBy("place")
    goes_on = (F.col("partner") == F.lag("partner").over(order)) & (F.col("first_doc_id") == F.lag("first_doc_id").over(order))
    goes_on &= F.col("place") - F.lag("place").over(order) <= GAP + 1
    seeds = seeds.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("long"))
    seeds = seeds.withColumn("row", F.sum("begins").over(order))
    rows = seeds.groupBy("doc_id", "row", "first_doc_id", "partner").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("its_start").alias("its_start"),
        F.max(F.col("its_start") + F.col("end") - F.col("start")).alias("its_end"),
        F.sort_array(F.collect_list(F.struct("start", "end", "first_word", "its_start"))).alias("seeds"),
    )
    by_row = Window.partitionBy("doc_id").orderBy("row")
    # A row may take over a neighbour whose words were seen earlier in its own partner.
    limits = {
        "low": F.when(F.lag("first_doc_id").over(by_row) > F.col("first_doc_id"), F.lag("end", 2).over(by_row)).otherwise(F.lag("end").over(by_row)),
        "high": F.when(F.lead("first_doc_id").over(by_row) > F.col("first_doc_id"), F.lead("start", 2).over(by_row)).otherwise(F.lead("start").over(by_row)),
    }
    rows = rows.withColumns(limits).fillna({"low": 0, "high": 2**31 - 1})
    found = _followed(docs, saved(rows, "rows"))
    by_document = found.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word", "first_doc_id", "start", "end")).alias("parts"))
    passages = by_document.mapInPandas(_long_stretches, "doc_id long, first_doc_id long, start int, end int, words int")
    return passages.withColumn("removed", F.col("doc_id") != F.col("first_doc_id"))


def _long_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repeated stretches that are long enough, split where first_doc_id changes."""
    for docs in batches:
        passages = []
        for doc_id, parts in docs.itertuples(index=False):
            for stretch in _stretches([tuple(p.values()) for p in parts]):
                if stretch[-1][1] - stretch[0][0] >= MIN_PASSAGE_WORDS:
                    passages += [(doc_id, first_doc_id, start, end, y - x) for x, y, first_doc_id, start, end in stretch]
        yield pd.DataFrame(passages, columns=["doc_id", "first_doc_id", "start", "end", "words"])


def _stretches(parts: list[tuple[int, ...]]) -> list[list[list[int]]]:
    """Stretches without a gap, of parts (first_word, end_word, first_doc_id, start,
    end) that no longer overlap: words of several go to the smallest first_doc_id."""
    starts, ends = {p[0]: p[3] for p in parts}, {p[1]: p[4] for p in parts}
    edges, waiting, open_parts, found = sorted({*starts, *ends}), sorted(parts, reverse=True), [], []
    for x, y in zip(edges, edges[1:]):
        while waiting and waiting[-1][0] <= x:
            part = waiting.pop()
            heapq.heappush(open_parts, (part[2], part[1]))
        while open_parts and open_parts[0][1] <= x:
            heapq.heappop(open_parts)
        if not open_parts:
            continue
        # Where only one text edge is known, the white space there goes along.
        piece = [x, y, open_parts[0][0], starts.get(x, ends.get(x)), ends.get(y, starts.get(y))]
        if not found or found[-1][-1][1] < x:
            found.append([piece])
        elif found[-1][-1][2] == piece[2]:
            found[-1][-1][1], found[-1][-1][4] = piece[1], piece[4]
        else:
            found[-1].append(piece)
    return found


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every passage that repeats across documents."""
    return repeated_passages(table(spark, base, "documents", "doc_id", "text"))
