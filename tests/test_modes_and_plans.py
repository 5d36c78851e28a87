"""Results do not depend on ANSI mode, the session time zone or partitioning;
plans stay in the JVM and never form Cartesian products."""

import pytest

from revscope.functions import text
from revscope.functions.text import LexiconScorer
from revscope.operators import cleaning, sentiment
from revscope.plans import jobs
from revscope.sources.tables import load_table
from tests.oracle import rows_of_spark

STABLE_JOBS = ["brand_stats", "category_stats", "monthly_reviews", "monthly_reviews_in_zone",
               "predicted_sentiment_counts",
               "review_quality_report", "recommendation_sentiment", "star_vote_correlations"]


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


@pytest.mark.parametrize("name", STABLE_JOBS)
def test_same_results_with_ansi_off_and_another_time_zone(spark, odd_dir, name):
    job = getattr(jobs, name)
    base = _sorted(job(spark, odd_dir))
    old_ansi, old_zone = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false" if old_ansi == "true" else "true")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _sorted(job(spark, odd_dir)) == base
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


ALL_PLANNED = ["clean_reviews", "review_sentiment", "brand_stats", "brand_stats_by_product", "category_stats",
               "monthly_trend_rollup", "recommendation_sentiment", "price_tier_ratings", "review_quality_report",
               "product_quality_report", "join_coverage_report", "column_facets", "approx_distinct_counts",
               "duplicate_review_report", "review_word_counts", "input_profile", "category_series"]


@pytest.mark.parametrize("name", ALL_PLANNED)
def test_plan_has_no_python_udf_or_cartesian_product(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = jobs.brand_stats(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<asin:string,overall:double>" in plan or "struct<asin:string,overall:double>" in plan
    assert "IsNotNull(asin)" in plan


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    reviews = load_table(spark, odd_dir, "reviews")
    products = load_table(spark, odd_dir, "products")
    lexicon = load_table(spark, odd_dir, "sentiment_lexicon")
    outs = []
    for n in (1, 5, 13):
        fact = sentiment.review_sentiment(cleaning.clean_reviews(reviews.repartition(n)),
                                          cleaning.clean_products(products.repartition(n)), LexiconScorer(lexicon))
        outs.append(_sorted(fact))
    assert outs[0] == outs[1] == outs[2]


def test_cleaning_is_idempotent(spark, odd_dir):
    once = cleaning.clean_reviews(load_table(spark, odd_dir, "reviews"))
    assert _sorted(cleaning.clean_reviews(once)) == _sorted(once)
    p_once = cleaning.clean_products(load_table(spark, odd_dir, "products"))
    assert _sorted(cleaning.clean_products(p_once)) == _sorted(p_once)


def test_monthly_counts_sum_to_yearly(spark, odd_dir):
    from pyspark.sql import functions as F

    monthly = jobs.monthly_reviews(spark, odd_dir).groupBy("asin", F.substring("review_month", 1, 4).alias("y")).agg(
        F.sum("num_reviews").alias("n"))
    yearly = jobs.yearly_reviews(spark, odd_dir).select("asin", F.col("review_year").alias("y"),
                                                         F.col("num_reviews").alias("n"))
    assert _sorted(monthly) == _sorted(yearly)


@pytest.mark.parametrize("n_unused", [1_000, 20_000, 600_000])
def test_large_lexicon_scores_like_a_small_one(spark, odd_dir, n_unused):
    reviews = load_table(spark, odd_dir, "reviews").select("review_id", "reviewText").dropDuplicates(["review_id"])
    lexicon = load_table(spark, odd_dir, "sentiment_lexicon").select("term", "weight", "is_negator")
    unused = spark.range(n_unused).selectExpr("concat('0unused', id)", "3", "false")
    small = LexiconScorer(lexicon).add_score(reviews, "reviewText")
    large = LexiconScorer(lexicon.union(unused)).add_score(reviews, "reviewText")
    cols = ["review_id", "score", "predicted_sentiment"]
    assert _sorted(small.select(*cols)) == _sorted(large.select(*cols))


@pytest.mark.parametrize("inlined", [True, False])
def test_lexicon_rules(spark, monkeypatch, inlined):
    if not inlined:
        monkeypatch.setattr(text, "INLINE_TERMS", 1)
    lexicon = spark.createDataFrame([("good", 3, False), ("bad", -2, False), ("not", 0, True)],
                                    "term string, weight int, is_negator boolean")
    texts = ["Good", "not good", "NOT GOOD", "not not good", "bad, good", "nothing here", "", "  ...  ", None,
             "good not", "not bad"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, reviewText string")
    got = {r.i: (r.score, r.predicted_sentiment) for r in LexiconScorer(lexicon).add_score(df).collect()}
    assert got[0] == (3, "positive") and got[1] == (-3, "negative") and got[2] == (-3, "negative")
    assert got[3] == (-3, "negative") and got[4] == (1, "positive") and got[5] == (0, "positive")
    assert got[6] == (None, "Unknown") and got[7] == (None, "Unknown") and got[8] == (None, "Unknown")
    assert got[9] == (3, "positive") and got[10] == (2, "positive")


PRE_AGGREGATED = ["brand_stats", "brand_stats_by_product", "category_stats", "monthly_reviews", "yearly_reviews",
                  "monthly_trend_rollup", "brand_monthly_trend", "review_counts_by_product", "review_word_counts",
                  "price_tier_ratings", "recommendation_sentiment"]


def _exchange_children(plan: str):
    """For each hash exchange in a plan tree, the operator right below it."""
    lines = [ln for ln in plan.splitlines() if ln.strip()]
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and i + 1 < len(lines):
            yield lines[i + 1].lstrip(" :+-")


@pytest.mark.parametrize("name", PRE_AGGREGATED)
def test_reviews_are_combined_map_side_before_each_shuffle(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    children = list(_exchange_children(plan))
    assert children, name
    for child in children:
        assert child.startswith("HashAggregate") or child.startswith("SortAggregate") \
            or child.startswith("ObjectHashAggregate"), (name, child)


def test_fact_and_price_dedupes_read_only_the_columns_they_use(spark, small_dir):
    fact_plan = jobs.build_fact(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    prices_plan = jobs.clean_prices(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for wide in ("reviewerName", "summary", "reviewTime"):
        assert wide not in fact_plan, wide
    for wide in ("title", "description", "salesRank", "imUrl"):
        assert wide not in prices_plan, wide
