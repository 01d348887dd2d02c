"""Articles delivered as JSON by site APIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.operators.feed import is_object, json_string_field, with_json

ARTICLE_FIELDS = ("domain", "url", "title", "content", "date_published")


def articles_from_json(responses: DataFrame) -> DataFrame:
    """One row per response whose body is a JSON object: the five article
    fields (NULL when missing, null or not a string) and bad_field, true when
    one of them holds a number, object, array or boolean."""
    parsed = F.col("_json")
    types = [F.schema_of_variant(F.variant_get(parsed, f"$.{f}", "variant")) for f in ARTICLE_FIELDS]
    bad = F.lit(False)
    for t in types:
        bad = bad | F.coalesce(~t.isin("STRING", "VOID"), F.lit(False))
    return with_json(responses.select("response_id", "body"), "body").filter(is_object(parsed)).select(
        "response_id",
        *[json_string_field(parsed, f).alias(f) for f in ARTICLE_FIELDS],
        bad.alias("bad_field"),
    )
