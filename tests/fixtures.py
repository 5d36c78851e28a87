"""Small hand-made input tables with known results (all rows invented for the tests)."""

from contextlib import contextmanager

from pyspark.sql import functions as F

REVIEW_SCHEMA = "review_id bigint, asin string, overall double, helpful array<bigint>, reviewText string, " \
                "unixReviewTime bigint"

GOLDEN_REVIEWS = [
    (1, "A", 5.0, [1, 2], "great", 1388534400),
    (2, "A", 1.0, [0, 9], "great", 1388620800),
    (3, "A", 4.0, [3, 4], "x" * 501, 1391212800),
    (4, "B", 2.0, [0, 0], "terrible", 1388534399),
    (5, "B", 3.0, [], "y" * 500, 1388534400),
    (6, "C", 5.0, [1, 1], None, 1388534400),
    (7, "Z", 4.0, [0, 1], "great", 1388534400),
    (8, "D", 5.0, [2, 6], "great value", 1420070400),
]

PRODUCT_SCHEMA = "product_row_id bigint, asin string, brand string, price string, categories string"

GOLDEN_PRODUCTS = [
    (1, "A", "Acme", "50", "[['El','Audio'],['El','Cable']]"),
    (2, "B", "Acme", "150.5", "[['El','Audio']]"),
    (3, "C", "Unknown", "N/A", "junk"),
    (4, "D", "Bolt", "49.75", "[['El','Cable']]"),
    (5, "E", "Cord", "10", "[['El','Dock']]"),
    (6, "F", None, "20", None),
]

FEED_SCHEMA = "asins string, reviews_do_recommend string"

GOLDEN_FEED = [("A,B", "TRUE"), ("A", "TRUE"), ("D, A", "FALSE"), ("B", None)]


class StubScorer:
    """Labels text ``negative`` when it contains ``terrible``, else ``positive``."""

    def add_score(self, df, text="reviewText", score_col="score", label_col="predicted_sentiment"):
        label = F.when(F.col(text).contains("terrible"), "negative").otherwise("positive")
        return df.withColumn(label_col, label)


def golden(spark):
    return (
        spark.createDataFrame(GOLDEN_REVIEWS, REVIEW_SCHEMA),
        spark.createDataFrame(GOLDEN_PRODUCTS, PRODUCT_SCHEMA),
        spark.createDataFrame(GOLDEN_FEED, FEED_SCHEMA),
    )


@contextmanager
def large_tables(spark):
    """Joins are planned as for tables too large to be sent to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
