import pytest
from pyspark.sql import functions as F

from pressroom.llm import contamination

ITEM = (
    "A train leaves the station at 40 km per hour and Maria walks 3 miles to meet it. "
    "If Maria starts 3 miles away, how long until the train passes the old bridge over the quiet river?"
)
OTHER = "Which of these gases is found in the largest amount in the air that people breathe every day near the sea?"


@pytest.fixture
def found(spark, documents):
    """Contaminated (doc_id, item_id) pairs among the given texts."""

    def run(texts, items=((1, ITEM), (2, OTHER), (2, OTHER), (3, "too short"), (4, None), (5, ""))):
        docs = documents(list(enumerate(texts))).withColumn("item_id", F.lit("clash"))
        bench = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("clash"))
        return sorted((r["doc_id"], r["item_id"]) for r in contamination.contaminated(docs, bench).collect())

    return run


def test_finds_copies_and_new_parameters(found):
    changed = ITEM.replace("40 km", "1,250.5 miles").replace("Maria", "Bruno").replace("3 miles", "8 miles")
    texts = [
        "Some words before. " + ITEM + " Some words after.",
        changed,
        ITEM.lower().replace("maria", "Maria").replace("a train", "A train") + " " + OTHER,
        "nothing of the kind is in this text, " * 50,
        " ".join(ITEM.split()[:12]),
        None,
        "",
        "3 miles",
    ]
    assert found(texts) == [(0, 1), (1, 1), (2, 1), (2, 2)]


def test_slots_must_be_filled_alike(found):
    mixed = ITEM.replace("walks 3 miles", "walks 8 miles")  # the other "3 miles" stays
    assert found([mixed]) == []


def test_repeated_rows_and_empty_tables(spark, found):
    assert found([]) == []
    assert found([ITEM, ITEM], items=()) == []
    assert found(["x " * 200_000 + ITEM]) == [(0, 1)]


def test_shared_documents_hold_whole_items(spark, sf01):
    """Every document that holds an item word by word is found."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", F.lower("text").alias("text")).collect()
    items = spark.read.parquet(f"{sf01}/benchmark.parquet").collect()
    holds = {
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if " ".join(i["text"].lower().split()[1:]) in " ".join(d["text"].split())
    }
    got = {(r["doc_id"], r["item_id"]) for r in contamination.contaminated_documents(spark, sf01).collect()}
    assert holds and holds <= got


def test_finds_items_with_a_word_more_or_less(found):
    middle = ITEM.replace("to meet it", "slowly to meet it")
    longer_name = OTHER.replace("the air", "the Paris air")
    texts = [middle, ITEM.replace("to meet it", "to meet"), longer_name.replace("Paris", "New York")]
    assert found(texts, items=((1, ITEM), (2, longer_name))) == [(0, 1), (1, 1), (2, 2)]


def test_finds_other_names_at_the_start_of_sentences(found):
    item = "Tom has 12 apples. Tom buys 5 more apples. Tom gives 3 to a friend. How many are left?"
    assert found([item.replace("Tom", "Anna")], items=((1, item),)) == [(0, 1)]


def test_finds_copies_of_short_items_and_of_number_series(found):
    series, short = "Continue: 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024", "What is 17 times 23?"
    texts = [f"Before. {series} and after.", f"Question: {short} Answer: 391", "What is 18 times 23? 1, 2, 3, 4, 5, 6, 7, 8, 9, 10"]
    assert found(texts, items=((1, series), (2, short))) == [(0, 1), (1, 2)]


def test_bare_answers_mark_no_document(found):
    items = ((1, "Yes"), (2, "Paris"), (3, "In the year 1789."), (4, "What is 17 times 23?"))
    texts = ["Yes, we were in Paris in the year 1789.", "Paris", "yes", "So: what is 17 times 23? 391"]
    assert found(texts, items=items) == [(3, 4)]
