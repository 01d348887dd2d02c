import re

from pyspark.sql import functions as F

from pressroom.llm import url_filter

URLS = [
    None,
    "",
    "no scheme/fr/1",
    "http://A.Example.ORG/es/1?x",
    "https://example.org/en/12#a",
    "https://notexample.org/en/12",
    "http://shop.com/fr/x://y.org/",
    "http://shop.com/de/1",
    "http://org",
    "http://com/fr/",
    "ftp://ÄB.com?/fr/",
    "http://x.net/" + "a/" * 30_000,
    "http://user@h.com:80/fr/é\nz",
]


def slow_rule(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in url_filter.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_rules_on_odd_urls(spark):
    rows = [(i, u) for i, u in enumerate(URLS)] + [(3, URLS[3])]
    df = spark.createDataFrame(rows, "page_id long, url string").withColumn("verdict", F.lit("clash"))
    got = url_filter.judged(df).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = slow_rule(URLS[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == (verdict or r["verdict"]) and r["verdict"] in ("allow", "block")


def test_no_urls_and_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "http://x.net/a")], "page_id long, url string")
    assert [r["verdict"] for r in url_filter.judged(df).collect()] == ["allow"]
    assert url_filter.judged(df.limit(0)).count() == 0


def test_trees_learn_what_the_rules_say(spark, sf01):
    """With the rule on /de/ left out for some hosts, the trees still block them."""
    pages = spark.read.parquet(f"{sf01}/pages.parquet").select("page_id", "url")
    rules = tuple(r for r in url_filter.RULES if r.host == "com")
    found = url_filter.judged(pages, rules).filter("rule is null and path rlike '^/(de|fr)/'")
    right = (F.col("verdict") == "block") == F.startswith("path", F.lit("/de/"))
    accuracy, rows = found.agg(F.avg(right.cast("int")), F.count("*")).first()
    assert rows > 20 and accuracy >= 0.9


def test_each_of_many_directories_has_its_share(spark):
    """More directories than one would list, each all allowed or all blocked."""
    rows = [(f"http://{('good.org', 'bad.org')[d % 2]}/section{d}/{n}", d % 2) for d in range(1500) for n in range(3)]
    urls = spark.createDataFrame(rows, "url string, bad int")
    parts = [F.split("url", "/")[i] for i in (2, 3)]
    labelled = urls.select("url", parts[0].alias("host"), F.concat(F.lit("/"), parts[1], F.lit("/")).alias("path"), F.when(F.col("bad") == 1, "block").otherwise("allow").alias("verdict"))
    shares = url_filter.blocked_shares(labelled, 0.5)
    assert shares.count() == 1501
    found = url_filter.with_features(labelled, shares, 0.5).select("verdict", "section_share").distinct().collect()
    smooth = url_filter.SMOOTHING
    assert {r["verdict"]: round(r["section_share"], 6) for r in found} == {
        "allow": round(0.5 * smooth / (3 + smooth), 6),
        "block": round((3 + 0.5 * smooth) / (3 + smooth), 6),
    }


def test_a_rare_verdict_is_learned(spark, monkeypatch):
    """Twelve blocked URLs among thousands still reach the training sample."""
    monkeypatch.setattr(url_filter, "TRAINING_SAMPLE", 200)
    rows = [f"http://a.com/fr/{n}" for n in range(4000)] + [f"http://a.com/de/{n}?spam=1&x=2&y=3" for n in range(12)]
    rows += ["http://b.net/fr/17", "http://b.net/de/17?spam=1&x=2&y=3"]
    found = url_filter.judged(spark.createDataFrame([(u,) for u in rows], "url string")).filter("host = 'b.net'")
    assert {r["path"]: r["verdict"] for r in found.collect()} == {"/fr/17": "allow", "/de/17": "block"}
