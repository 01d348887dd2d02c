"""Word counting and ranking against brute force on small made-up tables."""

from collections import Counter

from pressroom.operators import words


def test_rank_words_matches_sorted_order(spark):
    counts = Counter({f"w{i % 37}": 0 for i in range(37)})
    for i in range(400):
        counts[f"w{(i * 7) % 37}"] += 1 + (i % 3 == 0)
    counts.update({"": 5, "Zeta": 5, "alpha": 5, "ä": 5, "中": 5})
    df = spark.createDataFrame(list(counts.items()), "word string, count long").repartition(5)
    ranked = words.rank_words(df).collect()
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    assert [(r.word, r["count"]) for r in ranked] == expected
    assert [r["rank"] for r in ranked] == list(range(1, len(expected) + 1))


def test_word_count_and_top_words(spark):
    arts = spark.createDataFrame(
        [(1, "x.example", "a b  a\n"), (2, "y.example", "<p>a b"), (3, None, "")],
        "page_id long, domain string, content string",
    )
    counts = {r.word: r["count"] for r in words.word_count(arts).collect()}
    assert counts == {"a": 2, "b": 2, "": 2, "<p>a": 1}
    top = words.top_words(words.word_count(arts), 2).collect()
    assert [(r.word, r["rank"]) for r in top] == [("", 1), ("a", 2)]
    per_domain = {(r.domain, r.word): r["count"] for r in words.domain_word_count(arts).collect()}
    assert per_domain[(None, "")] == 1 and per_domain[("x.example", "a")] == 2
    best = words.domain_top_words(words.domain_word_count(arts), 1).collect()
    assert {(r.domain, r.word) for r in best} == {("x.example", "a"), ("y.example", "<p>a"), (None, "")}
    prof = {r.page_id: (r.tokens, r.distinct_tokens, r.chars) for r in words.article_token_counts(arts).collect()}
    assert prof == {1: (4, 3, 7), 2: (2, 2, 6), 3: (1, 1, 0)}


def test_successive_changes_across_slots(spark):
    import datetime as dt

    from pressroom.plans.articles import successive_changes

    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [
        (1, "http://a.example/x", t, "c1"),
        (2, "HTTP://A.example/x#f", t + dt.timedelta(minutes=5), "c1"),
        (3, "http://a.example/x", t + dt.timedelta(hours=5), "c2"),
        (4, "http://a.example/x", t + dt.timedelta(hours=5), "c2"),
        (5, "http://a.example/x", t + dt.timedelta(days=2), "c2"),
        (6, "http://b.example/y", t, "z"),
    ]
    arts = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, content string")
    got = {r.page_id: (r.prev_page_id, r.changed) for r in successive_changes(arts).collect()}
    assert got == {2: (1, False), 3: (2, True), 4: (3, False), 5: (4, False)}
