"""Mean prices worked out by hand, and category texts that must or must not parse."""

import pytest
from pyspark.sql import functions as F

from revscope.functions.columns import parse_categories
from revscope.operators import reports
from revscope.plans import jobs


def _mean_price(spark, priced):
    """Mean price of one brand whose products have the given (price text, reviews)."""
    products = spark.createDataFrame(
        [(str(i), "b", p, "[['c']]") for i, (p, _) in enumerate(priced)],
        "asin string, brand string, price string, categories string",
    )
    counts = spark.createDataFrame([(str(i), n) for i, (_, n) in enumerate(priced)], "asin string, n int")
    reviews = counts.select("asin", F.explode(F.sequence(F.lit(1), "n")), F.lit(4.0).alias("overall"))
    found = {r["avg_price"] for report in (reports.brand_stats, reports.category_stats)
             for r in report(products, reviews).collect()}
    assert len(found) == 1
    return found.pop()


@pytest.mark.parametrize("priced, mean", [
    ([("10.00", 20001), ("10.01", 19999)], 10.00),
    ([("10.00", 1), ("10.01", 1)], 10.01),
    ([("-10.00", 1), ("-10.01", 1)], -10.01),
    ([("9e27", 20000)], 9e27),
    ([("1e30", 1), ("10", 1)], 5e29),
    ([("junk", 3)], None),
])
def test_mean_price_is_rounded_once_and_counts_every_price(spark, priced, mean):
    assert _mean_price(spark, priced) == (mean and pytest.approx(mean, rel=1e-14))


@pytest.mark.parametrize("text, categories", [
    ("[['A', \"B's\"], ['C']]", ["A", "B's", "C"]),
    (" [ [ 'A' , 'B' ] ] ", ["A", "B"]),
    (r"[['it\'s']]", ["it's"]),
    ("[[]]", []), ("[]", []),
    ("[['A']] ]", None), ("[['A']][['B']]", None), ("[[1,2]]", None), ("[[{'a':1}]]", None),
    ("['B',null]", None), ("['flat']", None), ("[null, ['A']]", None), ("junk", None), (None, None),
])
def test_only_lists_of_lists_of_quoted_strings_are_categories(spark, text, categories):
    row = spark.createDataFrame([(text,)], "categories string").select(parse_categories()).first()
    assert row[0] == categories


def test_published_tables_answer_sql_by_name(spark, small_dir):
    found = jobs.query_published_tables(spark, small_dir)
    assert found.columns == ["brand", "review_count", "avg_stars", "avg_price", "n_scored", "avg_sentiment"]
    assert found.count() == jobs.brand_stats(spark, small_dir).count()
