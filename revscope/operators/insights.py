"""Reports for brand and product managers: what changes, what is popular, what annoys.

As in the other reports, reviews are reduced per product before brands are
attached, so a busy product never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.columns import NEGATIVE, POSITIVE, UNKNOWN, period, safe_ratio, star_sentiment
from revscope.functions.text import tokens
from revscope.operators.cleaning import CLEAN_REVIEWS_CTE
from revscope.operators.reports import FLAGS_CTE, MONTHLY_REVIEWS_SQL, known_brand_products
from revscope.operators.sentiment import FACT_CTES, STAR_CLASS_SQL_EXPR, TEXT_SCORES_CTE

TOP = 20


def brand_sentiment_trend(clean_reviews_df: DataFrame, clean_products_df: DataFrame, scorer) -> DataFrame:
    """Per known brand and month: reviews by predicted label, and whether text turned before stars.

    ``text_turned_first`` is true where the negative share rose against the brand's
    latest earlier month while the mean stars did not fall; it is null for a first
    month and for reviews without a time.
    """
    scored = scorer.add_score(clean_reviews_df.select("asin", "reviewText", "overall", "unixReviewTime"))
    label = F.col("predicted_sentiment")
    counted = {"n_negative": NEGATIVE, "n_positive": POSITIVE, "n_unknown": UNKNOWN}
    per_product = scored.groupBy("asin", period("unixReviewTime").alias("review_month")).agg(
        F.count("*").alias("n_reviews"),
        *(F.count_if(label == value).alias(name) for name, value in counted.items()),
        F.sum("overall").alias("stars"),
    )
    brands = known_brand_products(clean_products_df).select("asin", "brand")
    sums = ["n_reviews", *counted, "stars"]
    out = (
        per_product.join(brands, "asin").groupBy("brand", "review_month")
        .agg(*(F.sum(name).alias(name) for name in sums))
        .withColumn("negative_share", safe_ratio("n_negative", "n_reviews"))
        .withColumn("avg_stars", safe_ratio("stars", "n_reviews"))
    )
    # One row per month: a brand's window is as long as its history.
    before = Window.partitionBy("brand", F.col("review_month").isNull()).orderBy("review_month")
    turned = (F.col("negative_share") > F.lag("negative_share").over(before)) & (
        F.col("avg_stars") >= F.lag("avg_stars").over(before)
    )
    first = F.lag("n_reviews").over(before).isNull()
    return out.select(
        "brand", "review_month", "n_reviews", *counted, "negative_share", "avg_stars",
        F.when(~first, turned).alias("text_turned_first"),
    )


def product_reception(clean_reviews_df: DataFrame, flags: DataFrame, scorer) -> DataFrame:
    """Per product: text sentiment and stars of its reviews beside its share of recommendations.

    ``flags`` has ``asin`` and ``doRecommend`` (TRUE or FALSE).  Each side is summed on
    its own, so many flags never repeat a review.
    """
    reviews = scorer.add_score(clean_reviews_df.select("asin", "reviewText", "overall")).groupBy("asin").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(F.col("predicted_sentiment") == NEGATIVE).alias("n_negative"),
        F.avg("overall").alias("avg_stars"),
    )
    recommended = flags.groupBy("asin").agg(
        F.count("*").alias("n_flags"), F.count_if(F.col("doRecommend") == "TRUE").alias("n_recommended")
    )
    both = reviews.join(recommended, "asin", "full").fillna(0, ["n_reviews", "n_negative", "n_flags", "n_recommended"])
    return both.select(
        "asin", "n_reviews", "n_negative", "avg_stars", "n_flags", "n_recommended",
        safe_ratio("n_recommended", "n_flags").alias("recommend_share"),
    )


def brand_complaint_words(clean_reviews_df: DataFrame, clean_products_df: DataFrame, top: int = TOP) -> DataFrame:
    """Per known brand, the words that set its low-star reviews apart from its high-star ones."""
    stars = star_sentiment("overall")
    rated = clean_reviews_df.select("asin", "reviewText", (stars == "Negative").alias("low"), (stars == "Positive").alias("high"))
    rated = rated.where("low or high")
    brands = known_brand_products(clean_products_df).select("asin", "brand")

    def per_brand(rows: DataFrame, *keys: str) -> DataFrame:
        per_product = rows.groupBy("asin", *keys).agg(F.count_if("low").alias("n_low"), F.count_if("high").alias("n_high"))
        return per_product.join(brands, "asin").groupBy("brand", *keys).agg(
            F.sum("n_low").alias("n_low"), F.sum("n_high").alias("n_high")
        )

    words = per_brand(rated.select("asin", "low", "high", F.explode(F.array_distinct(tokens())).alias("word")), "word")
    totals = per_brand(rated).select("brand", F.col("n_low").alias("all_low"), F.col("n_high").alias("all_high"))

    def exact(name: str):
        return F.col(name).cast("decimal(18,0)")

    # The difference of the shares times both totals, which are the same for all words of a brand.
    gap = exact("n_low") * F.greatest(exact("all_high"), F.lit(1)) - exact("n_high") * exact("all_low")
    order = Window.partitionBy("brand").orderBy(F.desc("gap"), "word")
    ranked = (
        words.join(totals, "brand").withColumn("gap", gap).where("gap > 0")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    )
    return ranked.select(
        "brand", "rank", "word", "n_low", "n_high",
        F.coalesce(safe_ratio("n_low", "all_low"), F.lit(0.0)).alias("low_share"),
        F.coalesce(safe_ratio("n_high", "all_high"), F.lit(0.0)).alias("high_share"),
    )


def monthly_product_ranking(monthly: DataFrame, top: int = TOP) -> DataFrame:
    """The most reviewed products of every month, with their rank in the month before.

    ``monthly`` has one row per product and ``review_month`` and is read several
    times, so pass a stored table.  Only the leaders are ranked by sorting; their
    earlier rank is counted as the products that were ahead of them, so no task
    sorts a whole month.
    """
    monthly = monthly.where(F.col("review_month").isNotNull())
    order = Window.partitionBy("review_month").orderBy(F.desc("num_reviews"), "asin")
    leaders = monthly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    month_start = F.try_to_date(F.concat("review_month", F.lit("-01")), "yyyy-MM-dd")
    leaders = leaders.withColumn("earlier", F.date_format(F.add_months(month_start, -1), "yyyy-MM"))
    past = monthly.select(
        F.col("review_month").alias("earlier"), F.col("asin").alias("other"), F.col("num_reviews").alias("others")
    )
    # At most ``top`` rows per calendar month.
    asked = F.broadcast(leaders.select("review_month", "asin", "earlier"))
    held = past.join(asked, "earlier").where("other = asin").select("review_month", "asin", "earlier", F.col("others").alias("held"))
    ahead = F.count_if((F.col("others") > F.col("held")) | ((F.col("others") == F.col("held")) & (F.col("other") < F.col("asin"))))
    earlier_rank = past.join(F.broadcast(held), "earlier").groupBy("review_month", "asin").agg(
        (ahead + 1).cast("int").alias("previous_rank")
    )
    return leaders.join(earlier_rank, ["review_month", "asin"], "left").select(
        "review_month", "rank", "asin", "num_reviews", "avg_stars", "previous_rank"
    )


# Reference SQL (DuckDB, over the input tables as views) stating each result;
# the tests compare the operators with it.

BRAND_SENTIMENT_TREND_SQL = "WITH" + FACT_CTES + """,
timed AS (
    SELECT f.*, strftime(make_timestamp(r.unixReviewTime * 1000000), '%Y-%m') AS review_month
    FROM review_sentiment f JOIN clean_reviews r ON r.asin = f.asin AND r.reviewText = f.reviewText
    WHERE f.brand <> 'Unknown'
),
months AS (
    SELECT brand, review_month, count(*) AS n_reviews,
        count(*) FILTER (WHERE predicted_sentiment = 'negative') AS n_negative,
        count(*) FILTER (WHERE predicted_sentiment = 'positive') AS n_positive,
        count(*) FILTER (WHERE predicted_sentiment = 'Unknown') AS n_unknown,
        (count(*) FILTER (WHERE predicted_sentiment = 'negative'))::DOUBLE / count(*) AS negative_share,
        avg(overall) AS avg_stars
    FROM timed GROUP BY brand, review_month
)
SELECT m.*, CASE WHEN p.brand IS NOT NULL
    THEN m.negative_share > p.negative_share AND m.avg_stars >= p.avg_stars END AS text_turned_first
FROM months m LEFT JOIN months p ON p.brand = m.brand AND p.review_month = (
    SELECT max(e.review_month) FROM months e WHERE e.brand = m.brand AND e.review_month < m.review_month)"""

PRODUCT_RECEPTION_SQL = "WITH" + CLEAN_REVIEWS_CTE + """,
text_source AS (SELECT reviewText AS txt FROM clean_reviews),""" + TEXT_SCORES_CTE + FLAGS_CTE + """,
scored AS (
    SELECT r.asin, count(*) AS n_reviews, count(*) FILTER (WHERE l.label = 'negative') AS n_negative,
        avg(r.overall) AS avg_stars
    FROM clean_reviews r JOIN text_labels l ON l.txt = r.reviewText GROUP BY r.asin
),
flagged AS (
    SELECT trim(asin, ' ') AS asin, count(*) AS n_flags,
        count(*) FILTER (WHERE upper(trim(flag, ' ')) = 'TRUE') AS n_recommended
    FROM flags WHERE upper(trim(flag, ' ')) IN ('TRUE', 'FALSE') AND trim(asin, ' ') <> '' GROUP BY 1
)
SELECT coalesce(s.asin, f.asin) AS asin, coalesce(n_reviews, 0) AS n_reviews, coalesce(n_negative, 0) AS n_negative,
    avg_stars, coalesce(n_flags, 0) AS n_flags, coalesce(n_recommended, 0) AS n_recommended,
    n_recommended::DOUBLE / n_flags AS recommend_share
FROM scored s FULL JOIN flagged f ON f.asin = s.asin"""

BRAND_COMPLAINT_WORDS_SQL = "WITH" + FACT_CTES + """,
rated AS (
    SELECT brand, reviewText, """ + STAR_CLASS_SQL_EXPR.format(o="overall") + """ AS class
    FROM review_sentiment WHERE brand <> 'Unknown'
),
totals AS (
    SELECT brand, count(*) FILTER (WHERE class = 'Negative') AS l, count(*) FILTER (WHERE class = 'Positive') AS h
    FROM rated GROUP BY brand
),
words AS (
    SELECT brand, class, unnest(list_distinct(regexp_extract_all(lower(reviewText), '[\\p{L}0-9'']+'))) AS word FROM rated
),
counts AS (
    SELECT brand, word, count(*) FILTER (WHERE class = 'Negative') AS n_low,
        count(*) FILTER (WHERE class = 'Positive') AS n_high
    FROM words GROUP BY brand, word
),
gaps AS (
    SELECT c.*, CASE WHEN l > 0 THEN n_low::DOUBLE / l ELSE 0 END AS low_share,
        CASE WHEN h > 0 THEN n_high::DOUBLE / h ELSE 0 END AS high_share,
        n_low::HUGEINT * greatest(h, 1) - n_high::HUGEINT * l AS gap
    FROM counts c JOIN totals t ON t.brand = c.brand
)
SELECT brand, CAST(rank AS INTEGER) AS rank, word, n_low, n_high, low_share, high_share FROM (
    SELECT *, row_number() OVER (PARTITION BY brand ORDER BY gap DESC, word) AS rank FROM gaps WHERE gap > 0
) WHERE rank <= 20"""

MONTHLY_PRODUCT_RANKING_SQL = "WITH monthly AS (" + MONTHLY_REVIEWS_SQL + """),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY review_month ORDER BY num_reviews DESC, asin) AS INTEGER) AS rank
    FROM monthly WHERE review_month IS NOT NULL
)
SELECT r.review_month, r.rank, r.asin, r.num_reviews, r.avg_stars, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.asin = r.asin
    AND p.review_month = strftime(CAST(r.review_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
WHERE r.rank <= 20"""
