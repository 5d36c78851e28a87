"""Monthly summaries that answer questions about any months without the reviews.

* Reviewers: a sketch of the set of active reviewers per month.  Sketches can be united,
  intersected and subtracted.  With ``SET_SIZE`` they are exact up to a million reviewers
  a month, and take at most 8 MB beyond.
* Lengths and votes: a quantile sketch per brand and month.  Sketches of any months can
  be merged; with ``QUANTILE_SIZE`` ranks are off by less than 0.5 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.columns import period, text_length, vote_count
from revscope.sources.tables import stage

SET_SIZE = 20
QUANTILE_SIZE = 1000


# -- reviewers ---------------------------------------------------------------------------

def store_active_reviewers(reviews: DataFrame, path: str) -> DataFrame:
    """One set sketch of ``reviewers`` per ``review_month``, as the new table ``path``."""
    dated = reviews.where(F.col("unixReviewTime").isNotNull())
    active = dated.groupBy(period("unixReviewTime", "month").alias("review_month")).agg(
        F.theta_sketch_agg("reviewerID", SET_SIZE).alias("reviewers")
    )
    return stage(active, path)


def _size(reviewers: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(reviewers), F.lit(0)).cast("long")


def count_reviewers(summaries: DataFrame, active: list[str], also: list[str] | None = None,
                    never: list[str] | None = None) -> DataFrame:
    """Reviewers active in one of the months ``active``, in one of ``also`` and in none of ``never``."""
    def united(months: list[str]) -> Column:
        return F.theta_union_agg(F.when(F.col("review_month").isin(months), F.col("reviewers")), SET_SIZE)

    sets = summaries.agg(*(united(months or []).alias(name) for name, months in
                           (("active", active), ("also", also), ("never", never))))
    found = F.col("active")
    if also is not None:
        found = F.theta_intersection(found, F.col("also"))
    if never is not None:
        found = F.theta_difference(found, F.col("never"))
    return sets.select(_size(found).alias("n_reviewers"))


def reviewer_retention(summaries: DataFrame) -> DataFrame:
    """New, kept, returning and lost reviewers per month, from the stored summaries alone."""
    # One row per month, so these windows are as long as the calendar.
    months = Window.orderBy("review_month")
    last = F.lag(F.struct("review_month", "reviewers")).over(months)
    month_before = F.date_format(F.add_months(F.to_date(F.concat("review_month", F.lit("-01"))), -1), "yyyy-MM")
    sets = summaries.select(
        "review_month", "reviewers",
        F.theta_union_agg("reviewers", SET_SIZE).over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.when(last["review_month"] == month_before, last["reviewers"]).alias("before"),
        F.row_number().over(months).alias("month_no"),
    )
    active = _size(F.col("reviewers"))
    new = F.when(F.col("month_no") == 1, active).otherwise(_size(F.theta_difference("reviewers", "earlier")))
    kept = F.when(F.col("before").isNotNull(), _size(F.theta_intersection("reviewers", "before"))).otherwise(0)
    lost = F.when(F.col("before").isNotNull(), _size(F.theta_difference("before", "reviewers"))).otherwise(0)
    counts = sets.select(
        "review_month", active.alias("n_active"), new.alias("n_new"), kept.cast("long").alias("n_kept"),
        lost.cast("long").alias("n_lost"),
    )
    returning = F.greatest(F.col("n_active") - F.col("n_new") - F.col("n_kept"), F.lit(0)).cast("long")
    return counts.select("review_month", "n_active", "n_new", "n_kept", returning.alias("n_returning"), "n_lost")


# -- lengths and votes -------------------------------------------------------------------

def store_brand_measures(clean_reviews_df: DataFrame, clean_products_df: DataFrame, path: str) -> DataFrame:
    """Review count and quantile sketches of ``length`` and ``votes`` per known brand and month, as a new table.

    Reviews are summed up per product before brands are attached.
    """
    dated = clean_reviews_df.where(F.col("unixReviewTime").isNotNull())
    per_product = dated.groupBy("asin", period("unixReviewTime", "month").alias("review_month")).agg(
        F.count("*").alias("n_reviews"),
        F.kll_sketch_agg_bigint(text_length("reviewText").cast("long"), QUANTILE_SIZE).alias("length"),
        F.kll_sketch_agg_bigint(vote_count("helpful").cast("long"), QUANTILE_SIZE).alias("votes"),
    )
    brands = clean_products_df.where("brand != 'Unknown'").select("asin", "brand")
    return stage(merge_measures(per_product.join(brands, "asin"), "brand", "review_month"), path)


def merge_measures(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """Summaries united by ``keys``, such as a brand and any period of its months."""
    return summaries.groupBy(*keys).agg(
        F.sum("n_reviews").alias("n_reviews"),
        *(F.kll_merge_agg_bigint(c, QUANTILE_SIZE).alias(c) for c in ("length", "votes")),
    )


def quantile(sketch: str, share: float) -> Column:
    """The value below which a share of all values lies; null without any."""
    filled = F.when(F.kll_sketch_get_n_bigint(sketch) > 0, F.col(sketch))
    return F.kll_sketch_get_quantile_bigint(filled, F.lit(share)).cast("int")


def brand_review_quantiles(summaries: DataFrame, period_of: Column, name: str) -> DataFrame:
    """Median and 90th percentile of length and votes per brand and period of months."""
    merged = merge_measures(summaries, "brand", period_of.alias(name))
    return merged.select(
        "brand", name, "n_reviews",
        *(quantile(sketch, share).alias(f"{label}_{sketch}")
          for sketch in ("length", "votes") for label, share in (("median", 0.5), ("p90", 0.9))),
    )


# Reference SQL (DuckDB, over the input tables as views): the exact counts.
REVIEWER_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(unixReviewTime * 1000000)) AS m, reviewerID AS r
    FROM reviews WHERE unixReviewTime IS NOT NULL
),
seen AS (
    SELECT m, r, min(m) OVER (PARTITION BY r) AS first_m,
        lag(m) OVER (PARTITION BY r ORDER BY m) AS last_m, lead(m) OVER (PARTITION BY r ORDER BY m) AS next_m
    FROM active
),
lost AS (SELECT m + INTERVAL 1 MONTH AS m, count(*) AS n FROM seen WHERE next_m IS DISTINCT FROM m + INTERVAL 1 MONTH GROUP BY 1)
SELECT strftime(s.m, '%Y-%m') AS review_month, count(*) AS n_active, count(*) FILTER (s.m = first_m) AS n_new,
    count(*) FILTER (last_m = s.m - INTERVAL 1 MONTH) AS n_kept,
    count(*) FILTER (last_m < s.m - INTERVAL 1 MONTH) AS n_returning, coalesce(any_value(lost.n), 0) AS n_lost
FROM seen s LEFT JOIN lost ON lost.m = s.m GROUP BY s.m"""
