"""Products and reviews at every level of the category tree.

A category is known by its whole path, so equal names under different parents stay
apart.  A product counts once in each category, however many paths or catalogue lines
lead there, and its reviews with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import category_paths, safe_ratio
from revscope.operators.cleaning import CATEGORIES_SQL_EXPR, CLEAN_REVIEWS_CTE
from revscope.operators.reports import reviews_per_product


def path_beginnings(paths: Column) -> Column:
    """Every beginning of every path, up to the whole path, each once."""
    def beginnings(path: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(path)), lambda level: F.slice(path, F.lit(1), level))

    filled = F.filter(paths, lambda path: F.size(path) > 0)
    return F.array_distinct(F.flatten(F.transform(filled, beginnings)))


def category_tree_stats(clean_reviews_df: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct products, their reviews and mean stars per category path."""
    lines = products.where(F.col("asin").isNotNull())
    members = lines.select("asin", F.explode(path_beginnings(category_paths("categories"))).alias("path")).distinct()
    counted = members.join(reviews_per_product(clean_reviews_df), "asin", "left").groupBy("path").agg(
        F.count("*").alias("n_products"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_reviews"),
        safe_ratio(F.sum("sum_overall"), F.sum("n_overall")).alias("avg_stars"),
    )
    return counted.select("path", F.size("path").alias("level"), "n_products", "n_reviews", "avg_stars")


# Reference SQL (DuckDB, over the input tables as views) stating the result.
CATEGORY_TREE_STATS_SQL = "WITH" + CLEAN_REVIEWS_CTE + """,
paths AS (
    SELECT asin, unnest(TRY_CAST(categories AS VARCHAR[][])) AS p FROM products
    WHERE asin IS NOT NULL AND (""" + CATEGORIES_SQL_EXPR.format(c="categories") + """) IS NOT NULL
),
members AS (SELECT DISTINCT asin, p[1:level] AS path FROM (SELECT asin, p, unnest(range(1, len(p) + 1)) AS level FROM paths)),
per_product AS (SELECT asin, count(*) AS n, sum(overall) AS s FROM clean_reviews GROUP BY asin)
SELECT path, CAST(len(path) AS INTEGER) AS level, count(*) AS n_products,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_reviews, sum(s) / sum(n) AS avg_stars
FROM members LEFT JOIN per_product USING (asin) GROUP BY path"""
