"""Property tests: the aggregate-then-join reports equal the plain row-level joins."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revscope.functions.columns import lenient_price, parse_categories
from revscope.operators import reports

ASINS = ["A", "B", "C", "D"]
BRANDS = ["Acme", "Bolt", "Unknown", None, "acme"]
PRICES = ["10", "12.5", ".5", "-3", "1e3", "N/A", None, "150", "49.75"]
CATEGORIES = ["[['E', 'X'], ['E', 'Y']]", "[['E', 'X']]", "junk", None, "[['Y']]"]

# Invented review and catalogue rows.
review_rows = st.lists(
    st.tuples(st.sampled_from(ASINS + [None]), st.sampled_from([1.0, 2.0, 2.5, 3.0, 4.0, 5.0, 0.0, None]),
              st.integers(min_value=1072915200, max_value=1451520000)),
    min_size=0, max_size=30)
product_rows = st.lists(
    st.tuples(st.sampled_from(ASINS + [None]), st.sampled_from(BRANDS), st.sampled_from(PRICES),
              st.sampled_from(CATEGORIES)),
    min_size=1, max_size=12)


def _frames(spark, reviews, products):
    r = spark.createDataFrame(reviews, "asin string, overall double, unixReviewTime bigint")
    p = spark.createDataFrame(products, "asin string, brand string, price string, categories string")
    return r, p


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(reviews=review_rows, products=product_rows)
def test_brand_and_category_reports_equal_plain_joins(spark, reviews, products):
    r, p = _frames(spark, reviews, products)
    known = p.where(F.col("brand").isNotNull() & (F.col("brand") != "Unknown"))
    joined = r.join(known.select("asin", "brand", lenient_price("price").cast("decimal(38,10)").alias("lp")),
                    "asin", "right")
    plain = joined.groupBy("brand").agg(
        F.count(F.lit(1)).cast("long").alias("review_count"),
        F.round(F.avg("overall"), 1).alias("avg_stars"),
        F.round(F.avg("lp"), 2).cast("double").alias("avg_price"),
    )
    assert _rows(reports.brand_stats(p, r)) == _rows(plain)

    cats = p.select("asin", lenient_price("price").cast("decimal(38,10)").alias("lp"),
                    F.explode(parse_categories("categories")).alias("category"))
    plain_c = r.join(cats, "asin", "inner").groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("review_count"),
        F.round(F.avg("overall"), 2).alias("avg_stars"),
        F.round(F.avg("lp"), 2).cast("double").alias("avg_price"),
    ).where(F.col("avg_stars").isNotNull())
    assert _rows(reports.category_stats(p, r)) == _rows(plain_c)

    plain_m = r.join(p.select("asin"), "asin", "inner").groupBy(
        "asin", F.date_format(F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int")),
                              "yyyy-MM").alias("review_month")
    ).agg(F.count(F.lit(1)).cast("long").alias("num_reviews"), F.round(F.avg("overall"), 2).alias("avg_stars"))
    assert _rows(reports.period_reviews(p, r, "month")) == _rows(plain_m)
