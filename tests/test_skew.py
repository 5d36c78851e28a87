"""Reports stay exact when one product holds a third of all reviews.

The skewed tables are derived from the odd tables: every third review is moved
to the busiest product, keeping its other fields.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revscope.operators import quality, reports, sentiment
from revscope.plans import jobs
from revscope.sources.tables import load_table
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def skewed_dir(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="revscope-skew-")
    reviews = load_table(spark, odd_dir, "reviews")
    hot = reviews.where(F.col("asin").isNotNull()).groupBy("asin").count().orderBy(F.desc("count"), "asin").first()
    skewed = reviews.withColumn(
        "asin", F.when(F.col("review_id") % 3 == 0, F.lit(hot["asin"])).otherwise(F.col("asin"))
    )
    skewed.write.parquet(os.path.join(out, "reviews.parquet"))
    for name in ("products", "retailer_reviews", "sentiment_lexicon"):
        load_table(spark, odd_dir, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


CASES = {
    "brand_stats": (jobs.brand_stats, reports.BRAND_STATS_SQL),
    "category_stats": (jobs.category_stats, reports.CATEGORY_STATS_SQL),
    "monthly_reviews": (jobs.monthly_reviews, reports.MONTHLY_REVIEWS_SQL),
    "recommendation_sentiment": (jobs.recommendation_sentiment, reports.RECOMMENDATION_SENTIMENT_SQL),
    "review_sentiment": (jobs.review_sentiment, sentiment.REVIEW_SENTIMENT_SQL),
    "duplicate_review_report": (jobs.duplicate_review_report, quality.DUPLICATE_REVIEW_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_under_a_hot_product(spark, skewed_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, skewed_dir), duck(skewed_dir), sql)
