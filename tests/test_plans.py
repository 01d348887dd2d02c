"""Physical plans: one HTML scan per plan, pruned and filtered Parquet reads,
per-partition top-k before the shuffle."""

import os
import re

from pressroom.plans import articles


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_url_jobs_read_only_the_url_column(spark):
    assert "ReadSchema: struct<url:string>" in plan(articles.url_domain(spark, base()))
    assert "ArrowEvalPython" not in plan(articles.canonical_urls(spark, base()))


def test_domain_top_words_limits_before_shuffle(spark):
    assert "WindowGroupLimit" in plan(articles.domain_top_words(spark, base()))
