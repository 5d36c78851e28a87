"""Bursts of reviews on one product, watched as reviews arrive.

The stream keeps reviews per product and day in Spark's state store, each review id
once.  No day is ever closed, so a review counts however late it arrives.  Bursts are
derived from the current days whenever they are asked for: a late review lengthens a
run, joins two, or shows that a burst was none, and the next reading says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.functions.columns import safe_ratio, utc_date
from revscope.streaming.change_log import current_rows, keyed_sink
from revscope.streaming.reviews import review_stream, run_available

LEAST_REVIEWS = 5
LEAST_RISE = 5
DAYS_BEFORE = 90
DAY_KEYS = ["asin", "day"]


def watch_review_days(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, fmt: str = "json",
                      files_per_batch: int | None = None) -> None:
    """Take in all reviews that have arrived; a later call goes on where this one ended."""
    reviews = review_stream(spark, landing, fmt, files_per_batch).where(
        F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull()
    )
    rated = F.col("overall").isNotNull() & ~F.isnan("overall")
    reviews = reviews.select(
        "review_id", "asin", utc_date("unixReviewTime").alias("day"), "reviewerID", F.when(rated, F.col("overall")).alias("stars")
    ).dropDuplicates(["review_id"])
    days = reviews.groupBy(*DAY_KEYS).agg(
        F.count("*").alias("n"), F.sum("stars").alias("stars"), F.count("stars").alias("rated"),
        F.collect_set("reviewerID").alias("reviewers"),
    )
    run_available(days.writeStream.outputMode("update").foreachBatch(keyed_sink(out_dir, DAY_KEYS)), checkpoint)


def find_bursts(days: DataFrame) -> DataFrame:
    """Unbroken runs of days with many more reviews than in the 90 days before.

    A product has at most one row per day, so its windows are as long as the calendar.
    """
    by_day = Window.partitionBy("asin").orderBy(F.unix_date("day"))
    new_run = F.coalesce(F.unix_date("day") - F.lag(F.unix_date("day")).over(by_day) != 1, F.lit(True))
    earlier = F.coalesce(F.sum("n").over(by_day.rangeBetween(-DAYS_BEFORE, -1)), F.lit(0))
    days = days.withColumns({"before": earlier, "run": F.sum(new_run.cast("int")).over(by_day)})
    runs = days.groupBy("asin", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("n_reviews"),
        F.min_by("before", "day").alias("n_before"), F.sum("stars").alias("stars"), F.sum("rated").alias("rated"),
    )
    length = F.datediff("last_day", "first_day") + 1
    bursts = runs.where(
        (F.col("n_reviews") >= LEAST_REVIEWS)
        & (F.col("n_reviews") * DAYS_BEFORE >= LEAST_RISE * F.col("n_before") * length)
    )
    reviewers = days.select("asin", "run", F.explode("reviewers").alias("reviewer")).join(
        bursts.select("asin", "run"), ["asin", "run"], "left_semi"
    ).distinct().groupBy("asin", "run").agg(F.count("*").alias("n_reviewers"))
    return bursts.join(reviewers, ["asin", "run"], "left").select(
        "asin", "first_day", "last_day", "n_reviews", F.coalesce("n_reviewers", F.lit(0)).alias("n_reviewers"),
        "n_before", safe_ratio("stars", "rated").alias("avg_stars"),
    )


def current_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bursts among all reviews taken in so far."""
    return find_bursts(current_rows(spark, out_dir, DAY_KEYS))


# Reference SQL (DuckDB, over the input tables as views) stating the result after the last review.
REVIEW_BURSTS_SQL = """
WITH arrived AS (
    SELECT DISTINCT ON (review_id) asin, reviewerID, CAST(make_timestamp(unixReviewTime * 1000000) AS DATE) AS day,
        CASE WHEN NOT isnan(overall) THEN overall END AS stars
    FROM reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
),
numbered AS (SELECT *, day - CAST(dense_rank() OVER (PARTITION BY asin ORDER BY day) AS INTEGER) AS run FROM arrived),
runs AS (
    SELECT asin, min(day) AS first_day, max(day) AS last_day, count(*) AS n_reviews,
        count(DISTINCT reviewerID) AS n_reviewers, avg(stars) AS avg_stars
    FROM numbered GROUP BY asin, run
),
compared AS (
    SELECT r.*, (SELECT count(*) FROM arrived a WHERE a.asin = r.asin AND a.day < r.first_day AND a.day >= r.first_day - 90)
        AS n_before
    FROM runs r
)
SELECT asin, first_day, last_day, n_reviews, n_reviewers, n_before, avg_stars FROM compared
WHERE n_reviews >= 5 AND n_reviews * 90 >= 5 * n_before * (last_day - first_day + 1)"""
