"""Optional corrections to the default report semantics (rows invented for the tests)."""

from pyspark.sql import functions as F

from revscope.functions.columns import predicted_sentiment_index
from revscope.operators import explore, reports, sentiment


def test_strict_star_classes_leave_odd_ratings_unlabelled(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.5), (3, 0.0), (4, None), (5, 5.0), (6, 3.0)],
                               "review_id bigint, overall double")
    df = df.select("*", F.lit("A").alias("asin"), F.lit(None).cast("array<bigint>").alias("helpful"),
                   F.lit("t").alias("reviewText"))
    got = {r.review_id: (r.sentiment, r.sentiment_index) for r in sentiment.star_sentiment(df, strict=True).collect()}
    assert got == {1: ("Negative", 0), 2: (None, None), 3: (None, None), 4: (None, None), 5: ("Positive", 2),
                   6: ("Neutral", 1)}


def test_strict_predicted_index(spark):
    df = spark.createDataFrame([("negative",), ("positive",), ("Unknown",)], "l string")
    got = [r[0] for r in df.select(predicted_sentiment_index("l", strict=True)).collect()]
    assert got == [0, 2, None]


def test_pairwise_correlation_skips_nulls(spark):
    rows = [(1, 10, 1.0, 2), (2, 20, 2.0, 2), (None, 30, 3.0, 0), (4, 40, 4.0, 0)]
    df = spark.createDataFrame(rows, "vote_count int, review_length int, overall double, sentiment_index int")
    pairwise = reports.vote_correlations(df, nulls_as_zero=False).collect()[0]
    assert abs(pairwise.corr_length - 1.0) < 1e-12
    zeroed = reports.vote_correlations(df).collect()[0]
    assert zeroed.corr_length < 0.99


def test_category_counts_once_per_line_with_distinct_paths(spark):
    products = spark.createDataFrame([("A", "10", "[['E', 'X'], ['E', 'Y']]")],
                                     "asin string, price string, categories string")
    reviews = spark.createDataFrame([("A", 4.0)], "asin string, overall double")
    plain = {r.category: r.review_count for r in reports.category_stats(products, reviews).collect()}
    distinct = {r.category: r.review_count
                for r in reports.category_stats(products, reviews, distinct_paths=True).collect()}
    assert plain["E"] == 2 and distinct["E"] == 1


def test_literal_search_treats_pattern_as_text(spark):
    df = spark.createDataFrame([("costs $5 (cheap)",), ("costs 5",), (None,)], "reviewText string")
    assert explore.search_text(df, "$5 (CHEAP)", literal=True).count() == 1
    assert explore.search_text(df, "costs \\d", literal=False).count() == 1
    assert explore.search_text(df, "a\\Eb", literal=True).count() == 0
