"""Declared schemas of the inputs and of the published fact table."""

from pyspark.sql import types as T

# Review records as delivered in JSON Lines; extra fields in a file are ignored.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
    ]
)

# Catalogue columns, all read as text by header name (the row id is cast later).
PRODUCT_COLUMNS = [
    "product_row_id",
    "asin",
    "title",
    "price",
    "imUrl",
    "brand",
    "categories",
    "salesRank",
    "description",
]

# Retailer feed columns the analyses use, keyed by the name they get at load.
# Feeds name their columns either with dots (``reviews.doRecommend``) or with
# underscores (``reviews_do_recommend``); both spellings are accepted.
RETAILER_RENAMES = {
    "id": ["id"],
    "asins": ["asins"],
    "doRecommend": ["reviews.doRecommend", "reviews_do_recommend"],
    "rating_text": ["reviews.rating", "reviews_rating"],
    "num_helpful_text": ["reviews.numHelpful", "reviews_num_helpful"],
    "date_text": ["reviews.date", "reviews_date"],
    "review_text": ["reviews.text", "reviews_text"],
}

# The scored fact table, in published column order.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("predicted_sentiment", T.StringType()),
        T.StructField("sentiment_index", T.IntegerType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("review_length", T.IntegerType()),
        T.StructField("overall", T.DoubleType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
