"""Exploring result tables: browsing, facets, filters, search and chart series.

All operators work on the whole table.  Row caps apply last, after filters,
and column names are checked against the schema before use, never pasted into
SQL text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.operators.reports import (
    BRAND_STATS_CTE,
    CATEGORY_STATS_CTE,
    FLAGS_CTE,
    MONTHLY_REVIEWS_SQL,
    TIER_PAIRS_CTES,
)
from revscope.operators.sentiment import FACT_CTES

PICK_LIST_MAX = 50
BROWSE_CAP = 1000
LONG_VALUE = 64


def check_columns(df: DataFrame, columns: list[str]) -> None:
    """Raise unless ``columns`` is a non-empty list of column names of ``df``."""
    if not columns:
        raise ValueError("choose at least one column")
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}; table has {df.columns}")


def browse_table(df: DataFrame, columns: list[str], cap: int = BROWSE_CAP) -> DataFrame:
    """Chosen columns of a table, in the chosen order, at most ``cap`` rows."""
    check_columns(df, columns)
    return df.select(*[F.col(f"`{c}`") for c in columns]).limit(cap)


def contains_pattern(column: str, pattern: str, literal: bool = False) -> Column:
    """Case-insensitive, Unicode-aware regex search; null never matches.

    With ``literal`` the pattern is plain text, not a regular expression.
    """
    c = F.col(f"`{column}`")
    regex = "\\Q" + pattern.replace("\\E", "\\E\\\\E\\Q") + "\\E" if literal else pattern
    return c.isNotNull() & F.coalesce(c.cast("string").rlike("(?iu)" + regex), F.lit(False))


def search_text(df: DataFrame, pattern: str, column: str = "reviewText", literal: bool = False) -> DataFrame:
    """Rows whose ``column`` contains a match of ``pattern``, ignoring case."""
    check_columns(df, [column])
    return df.where(contains_pattern(column, pattern, literal))


def distinct_counts(df: DataFrame) -> dict[str, int]:
    """Number of distinct non-null values of every column (one number per column).

    Long texts are told apart by their SHA-256, so they are not shuffled.
    """
    def key(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        return F.when(F.length(text) > LONG_VALUE, F.sha2(text, 256)).otherwise(text)

    keys = F.array(*(F.struct(F.lit(i).alias("column"), key(name).alias("key")) for i, name in enumerate(df.columns)))
    seen = df.select(F.explode(keys).alias("v")).select("v.*").where(F.col("key").isNotNull()).distinct()
    counts = {row["column"]: row["count"] for row in seen.groupBy("column").count().collect()}
    return {name: counts.get(i, 0) for i, name in enumerate(df.columns)}


def column_facets(df: DataFrame, max_pick: int = PICK_LIST_MAX) -> DataFrame:
    """Per column: distinct count, pick list or search, and the pick-list values.

    Values are gathered only for columns with at most ``max_pick`` of them.
    """
    counts = distinct_counts(df)
    picks = [name for name, n in counts.items() if n <= max_pick]
    values = df.agg(F.count(F.lit(1)), *(F.sort_array(F.collect_set(F.col(f"`{c}`"))).alias(f"pick {c}") for c in picks))

    def facet(name: str) -> Column:
        found = F.col(f"`pick {name}`").cast("array<string>") if name in picks else F.lit(None).cast("array<string>")
        return F.struct(
            F.lit(name).alias("column_name"), F.lit(counts[name]).cast("long").alias("n_distinct"),
            F.lit("pick" if name in picks else "search").alias("mode"), found.alias("values"),
        )

    return values.select(F.explode(F.array(*map(facet, df.columns))).alias("facet")).select("facet.*")


def faceted_filter(df: DataFrame, filters: list[dict], max_pick: int = PICK_LIST_MAX) -> DataFrame:
    """Apply per-column filters in order; each column's mode sees only the rows left.

    A filter is ``{"column": name, "selection": [...], "pattern": "..."}``.  A
    column with at most ``max_pick`` distinct values is a pick list: a non-empty
    selection keeps rows whose value is in it.  A column with more is a search:
    a pattern keeps rows containing a match.  Anything else keeps all rows, and
    the distinct count is then not computed at all.
    """
    check_columns(df, [f["column"] for f in filters] or df.columns[:1])
    current = df
    for spec in filters:
        column, selection, pattern = spec["column"], spec.get("selection") or [], spec.get("pattern")
        if not selection and not pattern:
            continue
        c = F.col(f"`{column}`")
        seen = current.select(c).where(c.isNotNull()).distinct().limit(max_pick + 1).count()
        if seen <= max_pick:
            if selection:
                current = current.where(c.isin(*selection))
        elif pattern:
            current = current.where(contains_pattern(column, pattern))
    return current


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    c = F.col(f"`{column}`")
    out = df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.col("count").desc(), c.asc())


def length_share(length_summary: DataFrame) -> DataFrame:
    """Each length class's share of all reviews, in percent to 1 decimal.

    The input is the length summary, one row per length class, so the
    whole-table window below sees two rows, not the reviews.
    """
    total = F.sum("review_count").over(Window.partitionBy())
    share = F.round(F.try_divide(F.col("review_count") * 100.0, total), 1)
    return length_summary.select("length_category", "review_count", share.alias("share_pct"))


def category_series(price_tiers: DataFrame, recommend: DataFrame, brands: DataFrame,
                    categories: DataFrame) -> DataFrame:
    """Long-form (series, label, value) rows behind the report charts."""
    def series(df: DataFrame, label: str, **values: str) -> DataFrame:
        points = [
            F.struct(F.lit(name).alias("series"), F.col(label).cast("string").alias("label"),
                     F.col(value).cast("double").alias("value"))
            for name, value in values.items()
        ]
        return df.select(F.explode(F.array(*points)).alias("point")).select("point.*")

    parts = [
        series(price_tiers, "price_tier", tier_rating="avg_rating"),
        series(recommend, "Recommendation", flag_sentiment="avg_sentiment"),
        series(brands, "brand", brand_reviews="review_count", brand_stars="avg_stars"),
        series(categories, "category", category_reviews="review_count", category_stars="avg_stars"),
    ]
    return reduce(DataFrame.unionByName, parts)


def trend_series(period_table: DataFrame, period: str = "review_month") -> DataFrame:
    """Per-product period rows ordered by period, the null period last.

    The product follows in the sort key, so that one busy period is not one task.
    """
    return period_table.orderBy(F.col(period).asc_nulls_last(), "asin")



# Reference SQL (DuckDB, over the input tables as views) stating each result;
# the tests compare the operators with it.

SEARCH_REVIEW_TEXT_SQL = "WITH" + FACT_CTES + """
SELECT * FROM review_sentiment WHERE regexp_matches(reviewText, 'not (good|great)', 'i')"""

SENTIMENT_DISTRIBUTION_SQL = "WITH" + FACT_CTES + """
SELECT predicted_sentiment, count(*) AS count FROM review_sentiment WHERE predicted_sentiment IS NOT NULL
GROUP BY predicted_sentiment ORDER BY count DESC, predicted_sentiment"""

LENGTH_SHARE_SQL = "WITH" + FACT_CTES + """,
s AS (
    SELECT CASE WHEN review_length > 500 THEN 'Long' ELSE 'Short' END AS length_category, count(*) AS review_count
    FROM review_sentiment GROUP BY 1
)
SELECT length_category, review_count,
    floor((2000 * review_count + (SELECT sum(review_count) FROM s)) / (2 * (SELECT sum(review_count) FROM s))) / 10.0
        AS share_pct
FROM s"""

CATEGORY_SERIES_SQL = "WITH" + TIER_PAIRS_CTES + FLAGS_CTE + "," + BRAND_STATS_CTE + "," + CATEGORY_STATS_CTE + """
SELECT 'tier_rating' AS series, price_tier AS label, avg(overall) AS value FROM tier_pairs GROUP BY price_tier
UNION ALL
SELECT 'flag_sentiment', g.flag, avg(f.sentiment_index)
FROM review_sentiment f JOIN flags g ON g.asin = f.asin WHERE g.flag IS NOT NULL GROUP BY g.flag
UNION ALL SELECT 'brand_reviews', brand, review_count FROM brand_stats
UNION ALL SELECT 'brand_stars', brand, avg_stars FROM brand_stats
UNION ALL SELECT 'category_reviews', category, review_count FROM category_stats
UNION ALL SELECT 'category_stars', category, avg_stars FROM category_stats"""

TREND_SERIES_SQL = MONTHLY_REVIEWS_SQL

BROWSE_TABLE_SQL = "WITH" + BRAND_STATS_CTE + "\nSELECT brand, avg_stars FROM brand_stats"


def _facet_sql(column: str) -> str:
    values = f"list_transform(list_sort(list(DISTINCT {column}) FILTER (WHERE {column} IS NOT NULL)), " \
             f"lambda v: CAST(v AS VARCHAR))"
    return (
        f"SELECT '{column}' AS column_name, count(DISTINCT {column}) AS n_distinct, "
        f"CASE WHEN count(DISTINCT {column}) <= 50 THEN 'pick' ELSE 'search' END AS mode, "
        f"CASE WHEN count(DISTINCT {column}) <= 50 THEN {values} END AS \"values\" FROM review_sentiment"
    )


COLUMN_FACETS_SQL = "WITH" + FACT_CTES + "\n" + "\nUNION ALL\n".join(
    _facet_sql(c) for c in ["asin", "brand", "reviewText", "predicted_sentiment", "sentiment_index", "vote_count",
                            "review_length", "overall"]
)

FACETED_FILTER_SQL = "WITH" + FACT_CTES + """,
n2 AS (SELECT count(DISTINCT predicted_sentiment) AS n FROM review_sentiment),
step2 AS (SELECT * FROM review_sentiment WHERE (SELECT n FROM n2) > 50 OR predicted_sentiment IN ('negative')),
n3 AS (SELECT count(DISTINCT reviewText) AS n FROM step2)
SELECT * FROM step2 WHERE (SELECT n FROM n3) <= 50 OR regexp_matches(reviewText, 'broken|dead', 'i')"""
