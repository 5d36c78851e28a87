"""The trained sentiment model beats always answering one label on held-out reviews."""

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from revscope.operators import cleaning, model, sentiment
from revscope.sources.tables import load_table


def balanced_accuracy(labelled):
    recalls = labelled.groupBy("label").agg(
        F.avg((F.col("label") == F.col("predicted_sentiment")).cast("double")).alias("r")).collect()
    return sum(r.r for r in recalls) / len(recalls)


def test_held_out_balanced_accuracy_and_reload(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    clean = cleaning.clean_reviews(load_table(spark, base, "reviews"))
    path = os.path.join(tempfile.mkdtemp(prefix="revscope-model-"), "model")
    held = model.train_and_label_held_out(clean, path)
    assert held.where(F.col("review_id") % 5 != 0).count() == 0
    assert balanced_accuracy(held) >= 0.65
    again = model.predict(PipelineModel.load(path), model.star_labels(clean).where(model.is_held_out()))
    joined = held.join(again.select("review_id", F.col("predicted_sentiment").alias("p2")), "review_id")
    assert joined.where(F.col("predicted_sentiment") != F.col("p2")).count() == 0
    assert joined.count() == held.count()


def test_trained_scorer_fills_the_fact_table(spark, small_dir):
    reviews = load_table(spark, small_dir, "reviews")
    clean = cleaning.clean_reviews(reviews)
    fitted = model.train(model.star_labels(clean).select("review_id", "reviewText", "label"))
    fact = sentiment.review_sentiment(clean, cleaning.clean_products(load_table(spark, small_dir, "products")),
                                      model.TrainedScorer(fitted))
    labels = {r.predicted_sentiment for r in fact.select("predicted_sentiment").distinct().collect()}
    assert labels <= {"negative", "positive"} and fact.count() > 0


def test_fact_table_with_a_trained_scorer_through_the_job(spark, small_dir):
    from revscope.plans import jobs

    clean = cleaning.clean_reviews(load_table(spark, small_dir, "reviews"))
    fitted = model.train(model.star_labels(clean).select("review_id", "reviewText", "label"))
    fact = jobs.build_fact(spark, small_dir, scorer=model.TrainedScorer(fitted))
    lexicon_fact = jobs.build_fact(spark, small_dir)
    assert fact.count() == lexicon_fact.count()
    assert fact.columns == lexicon_fact.columns


def test_delivered_weights_count_each_feature_once(spark):
    from revscope.operators import sentiment

    # Invented texts and weights.
    texts = ["Good good good", "not good", "...", "plain words", "bad good"]
    reviews = spark.createDataFrame(
        [(i, "A", t, 5.0) for i, t in enumerate(texts)], "review_id long, asin string, reviewText string, overall double"
    )
    products = spark.createDataFrame([("A", "x"), ("A", "y")], "asin string, brand string")
    weights = spark.createDataFrame([("good", 2), ("not good", -5), ("good good", 1), ("bad", -2)], "feature string, weight int")
    rows = sentiment.weighted_sentiment(reviews, products, weights).collect()
    assert len(rows) == 10
    assert {r["reviewText"]: (r["score"], r["predicted_sentiment"]) for r in rows} == {
        "Good good good": (3, "positive"), "not good": (-3, "negative"), "...": (None, "Unknown"),
        "plain words": (0, "positive"), "bad good": (0, "positive"),
    }


def test_weighted_sentiment_needs_no_review_ids(spark):
    # Invented texts and weights.
    reviews = spark.createDataFrame(
        [(None, "A", "good phone", 5.0), (None, "A", "bad phone", 1.0), (None, "B", "good phone", 4.0), (None, "B", "", 3.0)],
        "review_id long, asin string, reviewText string, overall double",
    )
    products = spark.createDataFrame([("A", "one"), ("B", "two")], "asin string, brand string")
    weights = spark.createDataFrame([("good", 2), ("bad", -3), ("bad phone", -1)], "feature string, weight int")
    rows = sentiment.weighted_sentiment(reviews, products, weights).collect()
    assert {(r.asin, r.reviewText): r.score for r in rows} == {
        ("A", "good phone"): 2, ("A", "bad phone"): -4, ("B", "good phone"): 2, ("B", ""): None,
    }
