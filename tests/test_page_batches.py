"""Pages reach Python in small batches, whatever the session allows Arrow."""

import pytest

from pressroom.plans import articles


@pytest.mark.parametrize(
    "job", [articles.url_slug, articles.domain_word_count, articles.approx_token_quantiles]
)
def test_pages_do_not_travel_in_arrow_batches(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_article_lengths_need_one_scan(spark, sf001):
    plan = articles.approx_token_quantiles(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("BatchEvalPython") == 1
