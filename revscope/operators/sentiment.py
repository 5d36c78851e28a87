"""Sentiment labelling: star classes, the lexicon scorer and the scored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import (
    predicted_sentiment_index,
    star_sentiment as star_class,
    star_sentiment_index,
    text_length,
    vote_count,
)
from revscope.functions.text import LexiconScorer, label_for_score, tokens
from revscope.operators.cleaning import CLEAN_PRODUCTS_CTE, CLEAN_REVIEWS_CTE


def star_sentiment(reviews: DataFrame, strict: bool = False) -> DataFrame:
    """Every raw review with its star class, class index, votes and text length.

    With ``strict`` a rating other than 1 to 5 whole stars has a null class and index.
    """
    label = star_class("overall", strict)
    index = F.when(label.isNotNull(), star_sentiment_index(label))
    return reviews.select(
        "review_id",
        "asin",
        "overall",
        label.alias("sentiment"),
        index.cast("int").alias("sentiment_index"),
        vote_count("helpful").alias("vote_count"),
        text_length("reviewText").alias("review_length"),
    )


def distinct_reviews(reviews: DataFrame, cols: list[str]) -> DataFrame:
    """One row per review_id; copies of a review are identical."""
    return reviews.select("review_id", *cols).dropDuplicates(["review_id"])


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Lower-case word tokens of each distinct review with text."""
    with_text = distinct_reviews(reviews.where(F.col("reviewText").isNotNull()), ["reviewText"])
    return with_text.select("review_id", tokens("reviewText").alias("tokens"))


def lexicon_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score and label of each distinct review's text under the lexicon scorer."""
    scorer = LexiconScorer(lexicon)
    scored = scorer.add_score(distinct_reviews(reviews, ["reviewText"]), "reviewText")
    return scored.select("review_id", "score", "predicted_sentiment")


def review_sentiment(clean_reviews_df: DataFrame, clean_products_df: DataFrame, scorer,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """The fact table: cleaned reviews joined to every kept brand of their product.

    ``scorer`` labels text; it has ``add_score(df, text_col)`` that appends a
    ``predicted_sentiment`` column (``LexiconScorer`` is the default).  Text is
    scored once per review, before the join fans rows out over brands.  ``extra``
    names review columns to carry along.
    """
    reviews = clean_reviews_df.select("asin", "reviewText", "helpful", "overall", *extra)
    # Everything derived from the text comes before the join, so that reports that
    # do not return the text never shuffle it by product.
    scored = scorer.add_score(reviews, "reviewText").withColumns(
        {"vote_count": vote_count("helpful"), "review_length": text_length("reviewText")}
    )
    brands = clean_products_df.select("asin", "brand")
    fact = scored.join(brands, "asin", "inner")
    return fact.select(
        "asin",
        "brand",
        "reviewText",
        "predicted_sentiment",
        predicted_sentiment_index("predicted_sentiment").alias("sentiment_index"),
        "vote_count",
        "review_length",
        F.col("overall").cast("double").alias("overall"),
        *extra,
    )


def weighted_sentiment(clean_reviews_df: DataFrame, clean_products_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Cleaned reviews with brand, labelled by the summed weights of their words and word pairs.

    Each distinct feature of a text counts once, and each distinct text is scored once,
    under its digest: delivered reviews may have no id.  A frequent word is one row of
    the weight table for Spark to broadcast, or a skewed key for it to split.
    """
    text_key = F.sha2("reviewText", 256).alias("text_key")
    reviews = clean_reviews_df.select(text_key, "asin", "reviewText", "overall")
    texts = clean_reviews_df.select("reviewText").distinct()
    words = texts.select(text_key, tokens("reviewText").alias("words")).where(F.size("words") > 0)
    n = F.size("words") - 1
    pairs = F.zip_with(
        F.slice("words", F.lit(1), n), F.slice("words", F.lit(2), n), lambda one, two: F.concat_ws(" ", one, two)
    )
    features = words.select("text_key", F.explode(F.array_distinct(F.concat("words", pairs))).alias("feature"))
    scores = (
        features.join(weights.select("feature", "weight"), "feature", "left")
        .groupBy("text_key")
        .agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("score"))
    )
    labelled = reviews.join(scores, "text_key", "left").join(clean_products_df.select("asin", "brand"), "asin")
    return labelled.select(
        "asin", "brand", "reviewText", F.col("overall").cast("double").alias("overall"), "score",
        label_for_score("score").alias("predicted_sentiment"),
    )


# Reference SQL (DuckDB, over the input tables as views) stating each result;
# the tests compare the operators with it.

STAR_CLASS_SQL_EXPR = (
    "CASE WHEN {o} BETWEEN 1 AND 2 THEN 'Negative' WHEN {o} = 3 THEN 'Neutral' ELSE 'Positive' END"
)

# Lexicon score and label of every distinct text of relation ``text_source(txt)``.
TEXT_SCORES_CTE = """
lex AS (SELECT term, weight, is_negator FROM sentiment_lexicon),
tok_lists AS (
    SELECT txt, regexp_extract_all(lower(txt), '[\\p{L}0-9'']+') AS ts FROM (SELECT DISTINCT txt FROM text_source)
),
toks AS (
    SELECT txt, unnest(ts) AS tok, unnest(range(1, len(ts) + 1)) AS pos FROM tok_lists
),
tok_scores AS (
    SELECT t.txt, sum(coalesce(l.weight, 0) * CASE WHEN n.is_negator THEN -1 ELSE 1 END) AS score
    FROM (SELECT txt, tok, lag(tok) OVER (PARTITION BY txt ORDER BY pos) AS prev FROM toks) t
    LEFT JOIN lex l ON l.term = t.tok
    LEFT JOIN lex n ON n.term = t.prev AND n.is_negator
    GROUP BY t.txt
),
text_labels AS (
    SELECT tl.txt, CAST(s.score AS INTEGER) AS score,
        CASE WHEN s.score IS NULL THEN 'Unknown' WHEN s.score < 0 THEN 'negative' ELSE 'positive' END AS label
    FROM tok_lists tl LEFT JOIN tok_scores s ON s.txt = tl.txt
)"""

FACT_CTES = (
    CLEAN_REVIEWS_CTE
    + ","
    + CLEAN_PRODUCTS_CTE
    + """,
text_source AS (SELECT reviewText AS txt FROM clean_reviews),"""
    + TEXT_SCORES_CTE
    + """,
review_sentiment AS (
    SELECT r.asin, p.brand, r.reviewText, lb.label AS predicted_sentiment,
        CAST(CASE lb.label WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 ELSE 2 END AS INTEGER) AS sentiment_index,
        TRY_CAST(r.helpful[2] AS INTEGER) AS vote_count,
        CAST(length(r.reviewText) AS INTEGER) AS review_length,
        r.overall
    FROM clean_reviews r
    JOIN clean_products p ON p.asin = r.asin
    JOIN text_labels lb ON lb.txt = r.reviewText
)"""
)

REVIEW_SENTIMENT_SQL = "WITH" + FACT_CTES + "\nSELECT * FROM review_sentiment"

STAR_SENTIMENT_CTE = """
star_sentiment AS (
    SELECT review_id, asin, overall, sentiment,
        CAST(CASE sentiment WHEN 'Negative' THEN 0 WHEN 'Neutral' THEN 1 ELSE 2 END AS INTEGER) AS sentiment_index,
        vote_count, review_length
    FROM (
        SELECT review_id, asin, overall, """ + STAR_CLASS_SQL_EXPR.format(o="overall") + """ AS sentiment,
            TRY_CAST(helpful[2] AS INTEGER) AS vote_count, CAST(length(reviewText) AS INTEGER) AS review_length
        FROM reviews
    )
)"""

STAR_SENTIMENT_SQL = "WITH" + STAR_SENTIMENT_CTE + "\nSELECT * FROM star_sentiment"

LEXICON_SENTIMENT_SQL = """WITH
distinct_reviews AS (SELECT DISTINCT review_id, reviewText FROM reviews),
text_source AS (SELECT reviewText AS txt FROM distinct_reviews WHERE reviewText IS NOT NULL),""" + TEXT_SCORES_CTE + """
SELECT d.review_id, lb.score, coalesce(lb.label, 'Unknown') AS predicted_sentiment
FROM distinct_reviews d LEFT JOIN text_labels lb ON lb.txt = d.reviewText"""

TOKENIZE_REVIEWS_SQL = """
SELECT review_id, regexp_extract_all(lower(reviewText), '[\\p{L}0-9'']+') AS tokens
FROM (SELECT DISTINCT review_id, reviewText FROM reviews WHERE reviewText IS NOT NULL)"""
