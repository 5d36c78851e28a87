"""Review reports over the raw inputs and the scored fact table.

Joins that fan rows out (a review per brand, per category occurrence, per
recommend flag, per catalogue line) are written as "aggregate, then join":
reviews are first reduced per product to a row count and per-measure sums and
non-null counts, the small per-product rows are joined, and the means are
formed from weighted sums.  The results equal those of the plain row-level
join, but the shuffle carries one row per product instead of one per review,
and a product holding a large share of all reviews is combined map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import (
    mean_price,
    price_sums,
    lenient_price,
    parse_categories,
    pearson,
    period,
    predicted_sentiment_index,
    round_half_up,
    safe_ratio,
    star_sentiment as star_class,
    utc_date,
    vote_count,
)
from revscope.functions.text import split_words
from revscope.operators.cleaning import (
    CATEGORIES_SQL_EXPR,
    CLEAN_PRODUCTS_CTE,
    CLEAN_REVIEWS_CTE,
    LENIENT_PRICE_SQL_EXPR,
    STRICT_PRICE_SQL_EXPR,
)
from revscope.operators.sentiment import FACT_CTES, STAR_CLASS_SQL_EXPR, STAR_SENTIMENT_CTE, TEXT_SCORES_CTE

LOW_PRICE, HIGH_PRICE = 50.0, 150.0
LONG_REVIEW = 500


# -- star-rating analyses over raw reviews -------------------------------------------

def star_sentiment_counts(star_df: DataFrame) -> DataFrame:
    return star_df.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))


def vote_correlations(df: DataFrame, index_col: str = "sentiment_index", nulls_as_zero: bool = True) -> DataFrame:
    """Correlations of votes with length, rating and sentiment index.

    Nulls read as 0 by default, so every row counts; with ``nulls_as_zero``
    false each correlation uses only the rows where both values are present.
    """
    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)) if nulls_as_zero else F.col(c)

    v = zero("vote_count")

    return df.agg(
        pearson(v, zero("review_length")).alias("corr_length"),
        pearson(v, zero("overall")).alias("corr_rating"),
        pearson(v, zero(index_col)).alias("corr_sentiment"),
    )


def star_votes_by_sentiment(star_df: DataFrame) -> DataFrame:
    return star_df.groupBy("sentiment").agg(F.avg("vote_count").alias("avg_votes"))


def votes_by_star_rating(clean_reviews_df: DataFrame) -> DataFrame:
    return clean_reviews_df.groupBy("overall").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(vote_count("helpful")).alias("avg_votes"),
    )


# -- fact-table analyses ---------------------------------------------------------------

def predicted_sentiment_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("predicted_sentiment").agg(F.count(F.lit(1)).alias("count"))


def predicted_votes_by_sentiment(fact: DataFrame) -> DataFrame:
    return fact.groupBy("predicted_sentiment").agg(
        F.count(F.lit(1)).alias("count"), F.avg("vote_count").alias("avg_votes")
    )


def price_tier(price: str = "price_cleaned", low: float = LOW_PRICE, high: float = HIGH_PRICE):
    p = F.col(price)
    return F.when(p < low, "Low").when(p <= high, "Medium").otherwise("High")


def fact_per_product(fact: DataFrame) -> DataFrame:
    """Fact rows reduced per product: counts and sums of the measures."""
    return fact.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("overall").alias("sum_overall"),
        F.count("overall").alias("n_overall"),
        F.sum("sentiment_index").alias("sum_index"),
        F.sum("vote_count").alias("sum_votes"),
        F.count("vote_count").alias("n_votes"),
    )


def fact_sums_per_product(clean_reviews_df: DataFrame, clean_products_df: DataFrame, scorer) -> DataFrame:
    """``fact_per_product`` of the fact table, without building that table.

    Reviews are scored and summed per product first; every kept brand of the product
    then counts these sums once, as the fact table repeats its reviews per brand.
    """
    scored = scorer.add_score(clean_reviews_df.select("asin", "reviewText", "helpful", "overall"), "reviewText")
    sums = fact_per_product(scored.select(
        "asin", "overall", vote_count("helpful").alias("vote_count"),
        predicted_sentiment_index("predicted_sentiment").alias("sentiment_index"),
    ))
    brands = clean_products_df.groupBy("asin").agg(F.count(F.lit(1)).alias("_brands"))
    joined = sums.join(brands, "asin")
    return joined.select("asin", *((F.col(c) * F.col("_brands")).alias(c) for c in sums.columns if c != "asin"))


def _tier_pairs(per_product: DataFrame, clean_prices_df: DataFrame, low: float, high: float) -> DataFrame:
    """Per (product, price row): the fact sums, each weighted once per price row."""
    prices = clean_prices_df.select("asin", price_tier("price_cleaned", low, high).alias("price_tier"))
    return per_product.join(prices, "asin", "inner")


def price_tier_ratings(fact: DataFrame, clean_prices_df: DataFrame,
                       low: float = LOW_PRICE, high: float = HIGH_PRICE) -> DataFrame:
    """Mean star rating of (fact row, clean price row) pairs per price tier."""
    return price_tier_ratings_of_sums(fact_per_product(fact), clean_prices_df, low, high).orderBy("price_tier")


def price_tier_ratings_of_sums(per_product: DataFrame, clean_prices_df: DataFrame,
                               low: float = LOW_PRICE, high: float = HIGH_PRICE) -> DataFrame:
    pairs = _tier_pairs(per_product, clean_prices_df, low, high)
    return pairs.groupBy("price_tier").agg(
        safe_ratio(F.sum("sum_overall"), F.sum("n_overall")).alias("avg_rating")
    )


def price_tier_sentiment_of_sums(per_product: DataFrame, clean_prices_df: DataFrame,
                                 low: float = LOW_PRICE, high: float = HIGH_PRICE) -> DataFrame:
    """Pairs of fact row and clean price row, and their mean sentiment index, per price tier."""
    pairs = _tier_pairs(per_product, clean_prices_df, low, high)
    return pairs.groupBy("price_tier").agg(
        F.sum("n").alias("n_pairs"),
        safe_ratio(F.sum("sum_index"), F.sum("n")).alias("avg_sentiment"),
    )


def length_category(threshold: int = LONG_REVIEW) -> Column:
    return F.when(F.col("review_length") > threshold, "Long").otherwise("Short")


def review_length_summary(fact: DataFrame, threshold: int = LONG_REVIEW) -> DataFrame:
    return fact.groupBy(length_category(threshold).alias("length_category")).agg(
        F.avg("vote_count").alias("avg_votes"), F.count(F.lit(1)).alias("review_count")
    )


def recommendation_sentiment(fact: DataFrame, flags: DataFrame) -> DataFrame:
    """Per recommend flag: mean sentiment index and votes over (fact row, flag) pairs."""
    return recommendation_sentiment_of_sums(fact_per_product(fact), flags)


def recommendation_sentiment_of_sums(per_product: DataFrame, flags: DataFrame) -> DataFrame:
    flag_counts = (
        flags.where(F.col("doRecommend").isNotNull())
        .groupBy("asin", "doRecommend")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    pairs = per_product.join(flag_counts, "asin", "inner")
    m = F.col("m")
    out = pairs.groupBy("doRecommend").agg(
        safe_ratio(F.sum(F.col("sum_index") * m), F.sum(F.col("n") * m)).alias("avg_sentiment"),
        safe_ratio(F.sum(F.col("sum_votes") * m), F.sum(F.col("n_votes") * m)).alias("avg_votes"),
        F.sum(F.col("n") * m).alias("count"),
    )
    return out.select(F.col("doRecommend").alias("Recommendation"), "avg_sentiment", "avg_votes", "count")


def sentiment_star_crosstab(fact: DataFrame) -> DataFrame:
    return fact.groupBy(star_class("overall").alias("star_sentiment"), "predicted_sentiment").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )


def brand_sentiment_disagreement(fact: DataFrame) -> DataFrame:
    """Per brand: how often the text label contradicts a clearly good or bad rating."""
    o, lab = F.col("overall"), F.col("predicted_sentiment")
    compared = o.isin(1.0, 2.0, 4.0, 5.0) & lab.isin("positive", "negative")
    disagree = compared & (((o <= 2) & (lab == "positive")) | ((o >= 4) & (lab == "negative")))
    out = fact.groupBy("brand").agg(
        F.count(F.when(compared, 1)).alias("n_compared"),
        F.count(F.when(disagree, 1)).alias("n_disagree"),
    )
    return out.withColumn("disagree_rate", safe_ratio("n_disagree", "n_compared"))


# -- raw-input reports -----------------------------------------------------------------

def reviews_per_product(reviews: DataFrame) -> DataFrame:
    """Raw reviews reduced per asin: rows, sum and count of non-null ratings."""
    return reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("overall").alias("sum_overall"),
        F.count("overall").alias("n_overall"),
    )


def known_brand_products(products: DataFrame) -> DataFrame:
    """Catalogue lines with a brand that is present and not exactly ``Unknown``."""
    return products.where(F.col("brand").isNotNull() & (F.col("brand") != "Unknown"))


def brand_stats(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per known brand: joined rows, mean stars (1 dp) and mean price (2 dp).

    Every raw review joins every known-brand catalogue line of its asin, and a
    line with no review still counts as one row with null review fields.
    """
    stats = brand_stats_of_sums(products, reviews_per_product(reviews))
    return stats.orderBy(F.col("review_count").desc(), F.col("brand"))


def brand_stats_of_sums(products: DataFrame, per_asin: DataFrame) -> DataFrame:
    lines = known_brand_products(products).select(
        "asin", "brand", lenient_price("price").alias("price")
    )
    joined = lines.join(per_asin, "asin", "left")
    w = F.coalesce(F.col("n_rows"), F.lit(1))
    out = joined.groupBy("brand").agg(
        F.sum(w).alias("review_count"),
        F.sum("sum_overall").alias("so"),
        F.sum("n_overall").alias("no"),
        *price_sums("price", w),
    )
    return out.select(
        "brand",
        F.col("review_count").cast("long"),
        round_half_up(safe_ratio("so", "no"), 1).alias("avg_stars"),
        mean_price().alias("avg_price"),
    )


def brand_stats_by_product(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Brand report counting only real reviews, price averaged over catalogue lines."""
    lines = known_brand_products(products).select(
        "asin", "brand", lenient_price("price").alias("price")
    )
    joined = lines.join(reviews_per_product(reviews), "asin", "left")
    out = joined.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("review_count"),
        F.sum("sum_overall").alias("so"),
        F.sum("n_overall").alias("no"),
        *price_sums("price", F.lit(1)),
    )
    return out.select(
        "brand",
        F.col("n_products").cast("long"),
        F.col("review_count").cast("long"),
        round_half_up(safe_ratio("so", "no"), 1).alias("avg_stars"),
        mean_price().alias("avg_price"),
    )


def category_stats(products: DataFrame, reviews: DataFrame, distinct_paths: bool = False) -> DataFrame:
    """Per category text: joined rows, mean stars and mean price (2 dp).

    A category on two paths of one product counts twice; with
    ``distinct_paths`` each category counts once per catalogue line.
    """
    stats = category_stats_of_sums(products, reviews_per_product(reviews), distinct_paths)
    return stats.orderBy(F.col("avg_stars").desc(), F.col("category"))


def category_stats_of_sums(products: DataFrame, per_asin: DataFrame, distinct_paths: bool = False) -> DataFrame:
    cats = parse_categories("categories")
    occurrences = products.select(
        "asin",
        lenient_price("price").alias("price"),
        F.explode(F.array_distinct(cats) if distinct_paths else cats).alias("category"),
    )
    joined = occurrences.join(per_asin, "asin", "inner")
    n = F.col("n_rows")
    out = joined.groupBy("category").agg(
        F.sum(n).alias("review_count"),
        F.sum("sum_overall").alias("so"),
        F.sum("n_overall").alias("no"),
        *price_sums("price", n),
    )
    out = out.select(
        "category",
        F.col("review_count").cast("long"),
        round_half_up(safe_ratio("so", "no"), 2).alias("avg_stars"),
        mean_price().alias("avg_price"),
    )
    return out.where(F.col("avg_stars").isNotNull())


def reviews_per_period(reviews: DataFrame, grain: str = "month", zone: str = "UTC") -> DataFrame:
    """Raw reviews reduced per (asin, period): rows, sum and count of non-null ratings."""
    return reviews.where(F.col("asin").isNotNull()).groupBy(
        "asin", period("unixReviewTime", grain, zone).alias("period")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("overall").alias("s"),
        F.count("overall").alias("c"),
    )


def _with_catalogue_lines(per_period: DataFrame, products: DataFrame) -> DataFrame:
    """Sums of catalogued products, with the product's number of catalogue lines ``k``."""
    lines = products.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("k"))
    return per_period.join(lines, "asin", "inner")


def _period_sums(products: DataFrame, reviews: DataFrame, grain: str, zone: str) -> DataFrame:
    """Per (asin, period): joined rows and rating sums, each review counted once
    per catalogue line of its asin."""
    return _with_catalogue_lines(reviews_per_period(reviews, grain, zone), products)


def period_reviews(products: DataFrame, reviews: DataFrame, grain: str = "month", zone: str = "UTC") -> DataFrame:
    """Review count and mean stars (2 dp) per product and month or year."""
    return period_reviews_of_sums(products, reviews_per_period(reviews, grain, zone), grain)


def period_reviews_of_sums(products: DataFrame, per_period: DataFrame, grain: str = "month") -> DataFrame:
    name = {"month": "review_month", "year": "review_year"}[grain]
    return _with_catalogue_lines(per_period, products).select(
        "asin",
        F.col("period").alias(name),
        (F.col("n") * F.col("k")).cast("long").alias("num_reviews"),
        round_half_up(safe_ratio("s", "c"), 2).alias("avg_stars"),
    )


def monthly_trend_rollup(products: DataFrame, reviews: DataFrame, zone: str = "UTC") -> DataFrame:
    """Review count and mean stars per month across all catalogued products."""
    sums = _period_sums(products, reviews, "month", zone)
    k = F.col("k")
    out = sums.groupBy(F.col("period").alias("review_month")).agg(
        F.sum(F.col("n") * k).alias("num_reviews"),
        F.sum(F.col("s") * k).alias("s"),
        F.sum(F.col("c") * k).alias("c"),
    )
    return out.select(
        "review_month", F.col("num_reviews").cast("long"), round_half_up(safe_ratio("s", "c"), 2).alias("avg_stars")
    )


def top_brands(brand_stats_df: DataFrame, k: int = 20) -> DataFrame:
    return brand_stats_df.orderBy(F.col("review_count").desc(), F.col("brand").asc()).limit(k)


def top_categories(category_stats_df: DataFrame, k: int = 20) -> DataFrame:
    return category_stats_df.orderBy(
        F.col("avg_stars").desc(), F.col("review_count").desc(), F.col("category").asc()
    ).limit(k)


def brand_price_rating_correlation(brand_stats_df: DataFrame) -> DataFrame:
    both = brand_stats_df.where(F.col("avg_stars").isNotNull() & F.col("avg_price").isNotNull())
    return both.agg(
        F.count(F.lit(1)).alias("n_brands"),
        pearson("avg_stars", "avg_price").alias("corr"),
    )


def review_counts_by_product(reviews: DataFrame) -> DataFrame:
    out = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("n_reviews"))
    return out.orderBy(F.col("n_reviews").desc(), F.col("asin").asc())


def review_word_counts(reviews: DataFrame) -> DataFrame:
    """Occurrences of each word, splitting texts on the single space character."""
    words = reviews.where(F.col("reviewText").isNotNull()).select(F.explode(split_words("reviewText")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))




# -- further review analyses -------------------------------------------------------------

def brand_monthly_trend(products: DataFrame, reviews: DataFrame, zone: str = "UTC") -> DataFrame:
    """Review count and mean stars (2 dp) per known brand and month.

    Each raw review counts once per known-brand catalogue line of its asin, as
    in the brand report; the null period (no review time) is its own group.
    """
    lines = known_brand_products(products).where(F.col("asin").isNotNull()).select("asin", "brand")
    per_period = reviews.where(F.col("asin").isNotNull()).groupBy(
        "asin", period("unixReviewTime", "month", zone).alias("review_month")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"), F.count("overall").alias("c"))
    out = per_period.join(lines, "asin", "inner").groupBy("brand", "review_month").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c")
    )
    return out.select(
        "brand", "review_month", F.col("n").cast("long").alias("num_reviews"),
        round_half_up(safe_ratio("s", "c"), 2).alias("avg_stars"),
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: distinct reviews and products, mean stars, first and last review day.

    Copies of a review (same review_id) count once.
    """
    distinct = reviews.groupBy("review_id").agg(
        F.first("reviewerID", ignorenulls=True).alias("reviewerID"),
        F.first("asin", ignorenulls=True).alias("asin"),
        F.first("overall", ignorenulls=True).alias("overall"),
        F.first("unixReviewTime", ignorenulls=True).alias("t"),
    )
    day = utc_date("t")
    out = distinct.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("asin").alias("n_products"),
        F.avg("overall").alias("avg_stars"),
        F.min(day).alias("first_review_day"),
        F.max(day).alias("last_review_day"),
    )
    return out.select("reviewerID", F.col("n_reviews").cast("long"), F.col("n_products").cast("long"),
                      "avg_stars", "first_review_day", "last_review_day")


def helpfulness_by_star(reviews: DataFrame) -> DataFrame:
    """Per star value: distinct reviews, helpful and total votes, and the helpful share.

    Votes count only where ``helpful`` holds exactly two non-null numbers.
    """
    h = F.col("helpful")
    complete = (F.size(h) == 2) & ~F.exists(h, lambda x: x.isNull())
    distinct = reviews.dropDuplicates(["review_id"]).select(
        "overall",
        F.when(complete, F.get(h, 0)).alias("up"),
        F.when(complete, F.get(h, 1)).alias("total"),
    )
    out = distinct.groupBy("overall").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("up").alias("helpful_votes"),
        F.sum("total").alias("total_votes"),
    )
    return out.select(
        "overall", F.col("n_reviews").cast("long"), F.col("helpful_votes").cast("long"),
        F.col("total_votes").cast("long"), safe_ratio("helpful_votes", "total_votes").alias("helpful_share"),
    )



def sentiment_trend_monthly(clean_reviews_df: DataFrame, clean_products_df: DataFrame, scorer,
                            zone: str = "UTC") -> DataFrame:
    """Per month of review time: fact rows by predicted label, negative share and mean stars.

    Counts are over fact rows (a review once per kept brand of its product).
    Reviews are scored and reduced per (product, month) first, then weighted by
    the product's number of kept brands, so the brand fan-out never
    materialises.  ``negative_share`` is negative / (negative + positive).
    """
    scored = scorer.add_score(clean_reviews_df.select("asin", "reviewText", "overall", "unixReviewTime"),
                              "reviewText")
    label = F.col("predicted_sentiment")
    per = scored.groupBy("asin", period("unixReviewTime", "month", zone).alias("review_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(label == "negative", 1)).alias("neg"),
        F.count(F.when(label == "positive", 1)).alias("pos"),
        F.sum("overall").alias("s"),
        F.count("overall").alias("c"),
    )
    brands = clean_products_df.groupBy("asin").agg(F.count(F.lit(1)).alias("b"))
    b = F.col("b")
    out = per.join(brands, "asin", "inner").groupBy("review_month").agg(
        F.sum(F.col("n") * b).alias("n_reviews"),
        F.sum(F.col("neg") * b).alias("n_negative"),
        F.sum(F.col("pos") * b).alias("n_positive"),
        F.sum(F.col("s") * b).alias("s"),
        F.sum(F.col("c") * b).alias("c"),
    )
    return out.select(
        "review_month",
        F.col("n_reviews").cast("long"),
        F.col("n_negative").cast("long"),
        F.col("n_positive").cast("long"),
        safe_ratio("n_negative", F.col("n_negative") + F.col("n_positive")).alias("negative_share"),
        safe_ratio("s", "c").alias("avg_stars"),
    )

# Reference SQL (DuckDB, over the input tables as views) stating each result;
# the tests compare the operators with it.  Star means are rounded half up with
# integer arithmetic (ratings are whole or half stars) and price means from
# exact decimal sums, so no floating-point rounding differs between engines.

def _round_stars_sql(s: str, n: str, digits: int) -> str:
    scale = 10 ** digits
    return f"CASE WHEN {n} > 0 THEN floor(({2 * scale} * {s} + {n}) / (2 * {n})) / {scale}.0 END"


def _round_money_sql(s: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN sign({s}) * floor((200 * abs({s}) + {n}) / (2 * {n})) / 100.0 END"


def _corr_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN count(*) < 2 OR var_pop({x}) = 0 OR var_pop({y}) = 0 THEN NULL "
        f"ELSE corr({x}, {y}) END"
    )


_LENIENT = LENIENT_PRICE_SQL_EXPR.format(p="price")
_STRICT = STRICT_PRICE_SQL_EXPR.format(p="price")

STAR_SENTIMENT_COUNTS_SQL = "WITH" + STAR_SENTIMENT_CTE + """
SELECT sentiment, count(*) AS count FROM star_sentiment GROUP BY sentiment"""

STAR_VOTE_CORRELATIONS_SQL = "WITH" + STAR_SENTIMENT_CTE + """
SELECT """ + _corr_sql("v", "l") + " AS corr_length, " + _corr_sql("v", "o") + " AS corr_rating, " + _corr_sql(
    "v", "i") + """ AS corr_sentiment
FROM (SELECT coalesce(vote_count, 0) AS v, coalesce(review_length, 0) AS l, coalesce(overall, 0) AS o,
      sentiment_index AS i FROM star_sentiment)"""

STAR_VOTES_BY_SENTIMENT_SQL = "WITH" + STAR_SENTIMENT_CTE + """
SELECT sentiment, avg(vote_count) AS avg_votes FROM star_sentiment GROUP BY sentiment"""

VOTES_BY_STAR_RATING_SQL = "WITH" + CLEAN_REVIEWS_CTE + """
SELECT overall, count(*) AS n_reviews, avg(TRY_CAST(helpful[2] AS INTEGER)) AS avg_votes
FROM clean_reviews GROUP BY overall"""

PREDICTED_SENTIMENT_COUNTS_SQL = "WITH" + FACT_CTES + """
SELECT predicted_sentiment, count(*) AS count FROM review_sentiment GROUP BY predicted_sentiment"""

PREDICTED_VOTE_CORRELATIONS_SQL = "WITH" + FACT_CTES + """
SELECT """ + _corr_sql("v", "l") + " AS corr_length, " + _corr_sql("v", "o") + " AS corr_rating, " + _corr_sql(
    "v", "i") + """ AS corr_sentiment
FROM (SELECT coalesce(vote_count, 0) AS v, coalesce(review_length, 0) AS l, coalesce(overall, 0) AS o,
      coalesce(sentiment_index, 0) AS i FROM review_sentiment)"""

PREDICTED_VOTES_BY_SENTIMENT_SQL = "WITH" + FACT_CTES + """
SELECT predicted_sentiment, count(*) AS count, avg(vote_count) AS avg_votes
FROM review_sentiment GROUP BY predicted_sentiment"""

TIER_PAIRS_CTES = FACT_CTES + """,
clean_prices AS (
    SELECT asin, price_cleaned FROM (SELECT asin, """ + STRICT_PRICE_SQL_EXPR.format(p="price") + """ AS price_cleaned
    FROM clean_products) WHERE price_cleaned IS NOT NULL
),
tier_pairs AS (
    SELECT f.*, CASE WHEN c.price_cleaned < 50 THEN 'Low' WHEN c.price_cleaned <= 150 THEN 'Medium'
        ELSE 'High' END AS price_tier
    FROM review_sentiment f JOIN clean_prices c ON c.asin = f.asin
)"""

PRICE_TIER_RATINGS_SQL = "WITH" + TIER_PAIRS_CTES + """
SELECT price_tier, avg(overall) AS avg_rating FROM tier_pairs GROUP BY price_tier ORDER BY price_tier"""

PRICE_TIER_SENTIMENT_SQL = "WITH" + TIER_PAIRS_CTES + """
SELECT price_tier, count(*) AS n_pairs, avg(sentiment_index) AS avg_sentiment FROM tier_pairs GROUP BY price_tier"""

REVIEW_LENGTH_SUMMARY_SQL = "WITH" + FACT_CTES + """
SELECT CASE WHEN review_length > 500 THEN 'Long' ELSE 'Short' END AS length_category,
    avg(vote_count) AS avg_votes, count(*) AS review_count
FROM review_sentiment GROUP BY 1"""

FLAGS_CTE = """,
flags AS (
    SELECT unnest(string_split(asins, ',')) AS asin, reviews_do_recommend AS flag
    FROM retailer_reviews WHERE asins IS NOT NULL
)"""

RECOMMENDATION_SENTIMENT_SQL = "WITH" + FACT_CTES + FLAGS_CTE + """
SELECT g.flag AS Recommendation, avg(f.sentiment_index) AS avg_sentiment, avg(f.vote_count) AS avg_votes,
    count(*) AS count
FROM review_sentiment f JOIN flags g ON g.asin = f.asin
WHERE g.flag IS NOT NULL GROUP BY g.flag"""

RECOMMENDATION_SENTIMENT_NORMALIZED_SQL = "WITH" + FACT_CTES + FLAGS_CTE + """,
norm AS (
    SELECT trim(asin, ' ') AS asin, upper(trim(flag, ' ')) AS flag FROM flags
)
SELECT g.flag AS Recommendation, avg(f.sentiment_index) AS avg_sentiment, avg(f.vote_count) AS avg_votes,
    count(*) AS count
FROM review_sentiment f JOIN norm g ON g.asin = f.asin
WHERE g.flag IN ('TRUE', 'FALSE') AND g.asin <> '' GROUP BY g.flag"""

SENTIMENT_STAR_CROSSTAB_SQL = "WITH" + FACT_CTES + """
SELECT """ + STAR_CLASS_SQL_EXPR.format(o="overall") + """ AS star_sentiment, predicted_sentiment,
    count(*) AS n_reviews
FROM review_sentiment GROUP BY 1, 2"""

BRAND_SENTIMENT_DISAGREEMENT_SQL = "WITH" + FACT_CTES + """,
marked AS (
    SELECT brand,
        overall IN (1, 2, 4, 5) AND predicted_sentiment IN ('positive', 'negative') AS compared,
        (overall <= 2 AND predicted_sentiment = 'positive') OR (overall >= 4 AND predicted_sentiment = 'negative')
            AS contra
    FROM review_sentiment
)
SELECT brand, count(*) FILTER (WHERE compared) AS n_compared,
    count(*) FILTER (WHERE compared AND contra) AS n_disagree,
    CASE WHEN count(*) FILTER (WHERE compared) > 0 THEN
        (count(*) FILTER (WHERE compared AND contra))::DOUBLE / count(*) FILTER (WHERE compared) END
        AS disagree_rate
FROM marked GROUP BY brand"""

BRAND_STATS_CTE = """
brand_lines AS (
    SELECT asin, brand, CAST(""" + _LENIENT + """ AS DECIMAL(38, 10)) AS lp
    FROM products WHERE brand IS NOT NULL AND brand <> 'Unknown'
),
brand_stats AS (
    SELECT b.brand, count(*) AS review_count,
        """ + _round_stars_sql("sum(r.overall)", "count(r.overall)", 1) + """ AS avg_stars,
        """ + _round_money_sql("sum(b.lp)", "count(b.lp)") + """ AS avg_price
    FROM reviews r RIGHT JOIN brand_lines b ON r.asin = b.asin
    GROUP BY b.brand
)"""

BRAND_STATS_SQL = "WITH" + BRAND_STATS_CTE + """
SELECT * FROM brand_stats ORDER BY review_count DESC, brand"""

TOP_BRANDS_SQL = "WITH" + BRAND_STATS_CTE + """
SELECT * FROM brand_stats ORDER BY review_count DESC, brand LIMIT 20"""

BRAND_PRICE_RATING_CORRELATION_SQL = "WITH" + BRAND_STATS_CTE + """
SELECT count(*) AS n_brands, """ + _corr_sql("avg_stars", "avg_price") + """ AS corr
FROM brand_stats WHERE avg_stars IS NOT NULL AND avg_price IS NOT NULL"""

BRAND_STATS_BY_PRODUCT_SQL = """WITH
brand_lines AS (
    SELECT asin, brand, CAST(""" + _LENIENT + """ AS DECIMAL(38, 10)) AS lp
    FROM products WHERE brand IS NOT NULL AND brand <> 'Unknown'
),
per_line AS (
    SELECT brand, count(*) AS n_products, sum(lp) AS sp, count(lp) AS np FROM brand_lines GROUP BY brand
),
pairs AS (
    SELECT b.brand, count(r.asin) AS review_count, sum(r.overall) AS s, count(r.overall) AS c
    FROM brand_lines b LEFT JOIN reviews r ON r.asin = b.asin GROUP BY b.brand
)
SELECT l.brand, l.n_products, p.review_count,
    """ + _round_stars_sql("p.s", "p.c", 1) + """ AS avg_stars,
    """ + _round_money_sql("l.sp", "l.np") + """ AS avg_price
FROM per_line l JOIN pairs p ON p.brand = l.brand"""

CATEGORY_STATS_CTE = """
cats AS (
    SELECT asin, lp, unnest(cs) AS category FROM (
        SELECT asin, CAST(""" + _LENIENT + """ AS DECIMAL(38, 10)) AS lp,
            """ + CATEGORIES_SQL_EXPR.format(c="categories") + """ AS cs
        FROM products
    ) WHERE cs IS NOT NULL
),
category_stats AS (
    SELECT category, review_count, avg_stars, avg_price FROM (
        SELECT c.category, count(*) AS review_count,
            """ + _round_stars_sql("sum(r.overall)", "count(r.overall)", 2) + """ AS avg_stars,
            """ + _round_money_sql("sum(c.lp)", "count(c.lp)") + """ AS avg_price
        FROM reviews r JOIN cats c ON c.asin = r.asin
        GROUP BY c.category
    ) WHERE avg_stars IS NOT NULL
)"""

CATEGORY_STATS_SQL = "WITH" + CATEGORY_STATS_CTE + """
SELECT * FROM category_stats ORDER BY avg_stars DESC, category"""

TOP_CATEGORIES_SQL = "WITH" + CATEGORY_STATS_CTE + """
SELECT * FROM category_stats ORDER BY avg_stars DESC, review_count DESC, category LIMIT 20"""

_UTC_MONTH = "strftime(make_timestamp(r.unixReviewTime * 1000000), '%Y-%m')"
_UTC_YEAR = "strftime(make_timestamp(r.unixReviewTime * 1000000), '%Y')"


def _period_sql(period_expr: str, name: str) -> str:
    return f"""
SELECT r.asin, {period_expr} AS {name}, count(*) AS num_reviews,
    {_round_stars_sql("sum(r.overall)", "count(r.overall)", 2)} AS avg_stars
FROM reviews r JOIN products p ON p.asin = r.asin
GROUP BY r.asin, {period_expr}"""


MONTHLY_REVIEWS_SQL = _period_sql(_UTC_MONTH, "review_month")

YEARLY_REVIEWS_SQL = _period_sql(_UTC_YEAR, "review_year")

MONTHLY_REVIEWS_IN_ZONE_SQL = _period_sql(
    "strftime(timezone('America/Los_Angeles', to_timestamp(r.unixReviewTime)), '%Y-%m')", "review_month"
)

MONTHLY_TREND_ROLLUP_SQL = f"""
SELECT {_UTC_MONTH} AS review_month, count(*) AS num_reviews,
    {_round_stars_sql("sum(r.overall)", "count(r.overall)", 2)} AS avg_stars
FROM reviews r JOIN products p ON p.asin = r.asin
GROUP BY 1"""

REVIEW_COUNTS_BY_PRODUCT_SQL = """
SELECT asin, count(*) AS n_reviews FROM reviews WHERE asin IS NOT NULL
GROUP BY asin ORDER BY n_reviews DESC, asin"""

REVIEW_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n FROM (
    SELECT unnest(string_split(reviewText, ' ')) AS word FROM reviews WHERE reviewText IS NOT NULL
) GROUP BY word"""


BRAND_MONTHLY_TREND_SQL = f"""
SELECT b.brand, {_UTC_MONTH} AS review_month, count(*) AS num_reviews,
    {_round_stars_sql("sum(r.overall)", "count(r.overall)", 2)} AS avg_stars
FROM reviews r JOIN products b ON b.asin = r.asin
WHERE b.brand IS NOT NULL AND b.brand <> 'Unknown'
GROUP BY b.brand, {_UTC_MONTH}"""

REVIEWER_ACTIVITY_SQL = """
WITH d AS (
    SELECT review_id, any_value(reviewerID) AS reviewerID, any_value(asin) AS asin,
        any_value(overall) AS overall, any_value(unixReviewTime) AS t
    FROM reviews GROUP BY review_id
)
SELECT reviewerID, count(*) AS n_reviews, count(DISTINCT asin) AS n_products, avg(overall) AS avg_stars,
    min(CAST(make_timestamp(t * 1000000) AS DATE)) AS first_review_day,
    max(CAST(make_timestamp(t * 1000000) AS DATE)) AS last_review_day
FROM d GROUP BY reviewerID"""

HELPFULNESS_BY_STAR_SQL = """
WITH d AS (
    SELECT DISTINCT ON (review_id) overall,
        CASE WHEN len(helpful) = 2 AND list_count(helpful) = 2 THEN helpful[1] END AS up,
        CASE WHEN len(helpful) = 2 AND list_count(helpful) = 2 THEN helpful[2] END AS total
    FROM reviews
)
SELECT overall, count(*) AS n_reviews, CAST(sum(up) AS BIGINT) AS helpful_votes, CAST(sum(total) AS BIGINT) AS total_votes,
    CASE WHEN sum(total) <> 0 THEN sum(up)::DOUBLE / sum(total) END AS helpful_share
FROM d GROUP BY overall"""


SENTIMENT_TREND_MONTHLY_SQL = "WITH" + CLEAN_REVIEWS_CTE + "," + CLEAN_PRODUCTS_CTE + """,
text_source AS (SELECT reviewText AS txt FROM clean_reviews),""" + TEXT_SCORES_CTE + """,
fact AS (
    SELECT strftime(make_timestamp(r.unixReviewTime * 1000000), '%Y-%m') AS review_month, lb.label, r.overall
    FROM clean_reviews r JOIN clean_products p ON p.asin = r.asin JOIN text_labels lb ON lb.txt = r.reviewText
)
SELECT review_month, count(*) AS n_reviews, count(*) FILTER (WHERE label = 'negative') AS n_negative,
    count(*) FILTER (WHERE label = 'positive') AS n_positive,
    CASE WHEN count(*) FILTER (WHERE label IN ('negative', 'positive')) > 0 THEN
        (count(*) FILTER (WHERE label = 'negative'))::DOUBLE / count(*) FILTER (WHERE label IN ('negative', 'positive'))
    END AS negative_share,
    avg(overall) AS avg_stars
FROM fact GROUP BY review_month"""
