"""Cleaning of reviews, catalogue lines and the retailer feed.

Dedupe keeps the row with the lowest id per key through a ``min`` over a
struct that starts with the id: rows that share an id are identical copies, so
the survivor is unique, and copies collapse map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import lenient_price, parse_categories, strict_price


def keep_lowest_id(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """One row per ``keys``: the one with the lowest ``id_col``, columns unchanged.

    A 64-bit hash of the keys leads the grouping key: grouping stays exact (the
    keys themselves follow), but the sort behind the aggregate compares the
    hash first instead of long review texts.
    """
    others = [c for c in df.columns if c not in keys and c != id_col]
    best = F.min(F.struct(id_col, *others)).alias("_best")
    out = df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys).agg(best)
    return out.select(*[F.col(k) for k in keys], "_best.*").select(*df.columns)


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with null (or NaN, for floating columns) in any of ``cols``."""
    return df.dropna(subset=cols)


# Review columns the fact table and its reports need; cleaning a projection to
# these gives the same survivors (the survivor depends on review_id alone) and
# keeps the wide text-free columns out of the shuffle.
FACT_INPUT_COLUMNS = ["review_id", "asin", "reviewText", "helpful", "overall"]


def clean_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Reviews with product, text and rating, one per (asin, reviewText).

    ``columns`` limits the output (and the shuffle) to those review columns.
    """
    if columns is not None:
        reviews = reviews.select(*columns)
    present = drop_missing(reviews, ["asin", "reviewText", "overall"])
    return keep_lowest_id(present, ["asin", "reviewText"], "review_id")


# Catalogue columns the fact table and the price reports need.
PRICE_INPUT_COLUMNS = ["product_row_id", "asin", "brand", "price"]


def clean_products(products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Catalogue lines with product and brand, one per (asin, brand).

    ``columns`` limits the output (and the shuffle) to those catalogue columns.
    """
    if columns is not None:
        products = products.select(*columns)
    present = drop_missing(products, ["asin", "brand"])
    return keep_lowest_id(present, ["asin", "brand"], "product_row_id")


def clean_prices(clean_products_df: DataFrame) -> DataFrame:
    """Cleaned catalogue lines whose price is a plain unsigned decimal."""
    priced = clean_products_df.select("asin", "brand", "price", strict_price("price").alias("price_cleaned"))
    return priced.where(F.col("price_cleaned").isNotNull())


def parse_prices(products: DataFrame) -> DataFrame:
    """Both price rules side by side for every catalogue line."""
    return products.select(
        "product_row_id",
        "price",
        strict_price("price").alias("strict_price"),
        lenient_price("price").alias("lenient_price"),
    )


def explode_categories(products: DataFrame) -> DataFrame:
    """One row per category occurrence, with its 1-based position."""
    pos = F.posexplode(parse_categories("categories")).alias("_pos", "category")
    out = products.select("product_row_id", "asin", pos)
    return out.select("product_row_id", "asin", (F.col("_pos") + 1).cast("int").alias("position"), "category")


def expand_recommendations(feed: DataFrame, asins: str = "asins", flag: str = "reviews_do_recommend") -> DataFrame:
    """One row per comma-separated product id of each feed row, with its raw flag."""
    pieces = F.explode(F.split(F.col(asins), ",", -1)).alias("asin")
    return feed.select(pieces, F.col(flag).alias("doRecommend"))


def expand_recommendations_normalized(feed: DataFrame, asins: str = "asins",
                                      flag: str = "reviews_do_recommend") -> DataFrame:
    """Trimmed, non-empty product ids with flags upper-cased to TRUE or FALSE."""
    norm_flag = F.upper(F.trim(F.col(flag)))
    pieces = F.explode(F.split(F.col(asins), ",", -1)).alias("_piece")
    out = feed.select(pieces, norm_flag.alias("doRecommend"))
    out = out.select(F.trim("_piece").alias("asin"), "doRecommend")
    return out.where((F.col("asin") != "") & F.col("doRecommend").isin("TRUE", "FALSE"))


# Reference SQL (DuckDB, over the input tables as views) stating each result;
# the tests compare the operators with it.

CLEAN_REVIEWS_CTE = """
clean_reviews AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY asin, reviewText ORDER BY review_id) AS rn
        FROM reviews
        WHERE asin IS NOT NULL AND reviewText IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
    ) WHERE rn = 1
)"""

CLEAN_PRODUCTS_CTE = """
clean_products AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY asin, brand ORDER BY product_row_id) AS rn
        FROM products
        WHERE asin IS NOT NULL AND brand IS NOT NULL
    ) WHERE rn = 1
)"""

STRICT_PRICE_SQL_EXPR = (
    "CASE WHEN regexp_full_match({p}, '[0-9]+(\\.[0-9]*)?') THEN TRY_CAST({p} AS DOUBLE) END"
)
LENIENT_PRICE_SQL_EXPR = (
    "CASE WHEN regexp_full_match({p}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN TRY_CAST(regexp_extract({p}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END"
)
CATEGORIES_SQL_EXPR = (
    "CASE WHEN regexp_full_match({c}, '\\s*\\[[\\s\\S]*\\]\\s*') "
    "AND list_count(TRY_CAST({c} AS VARCHAR[][])) = len(TRY_CAST({c} AS VARCHAR[][])) "
    "THEN flatten(TRY_CAST({c} AS VARCHAR[][])) END"
)

CLEAN_REVIEWS_SQL = "WITH" + CLEAN_REVIEWS_CTE + "\nSELECT * FROM clean_reviews"

CLEAN_PRODUCTS_SQL = "WITH" + CLEAN_PRODUCTS_CTE + "\nSELECT * FROM clean_products"

CLEAN_PRICES_SQL = "WITH" + CLEAN_PRODUCTS_CTE + """
SELECT asin, brand, price, price_cleaned FROM (
    SELECT asin, brand, price, """ + STRICT_PRICE_SQL_EXPR.format(p="price") + """ AS price_cleaned
    FROM clean_products
) WHERE price_cleaned IS NOT NULL"""

PARSE_PRICES_SQL = (
    "SELECT product_row_id, price, "
    + STRICT_PRICE_SQL_EXPR.format(p="price")
    + " AS strict_price, "
    + LENIENT_PRICE_SQL_EXPR.format(p="price")
    + " AS lenient_price FROM products"
)

EXPLODE_CATEGORIES_SQL = """
SELECT product_row_id, asin, CAST(pos AS INTEGER) AS position, category FROM (
    SELECT product_row_id, asin, unnest(cats) AS category, unnest(range(1, len(cats) + 1)) AS pos
    FROM (SELECT product_row_id, asin, """ + CATEGORIES_SQL_EXPR.format(c="categories") + """ AS cats FROM products)
    WHERE cats IS NOT NULL
)"""

EXPAND_RECOMMENDATIONS_SQL = """
SELECT unnest(string_split(asins, ',')) AS asin, reviews_do_recommend AS doRecommend
FROM retailer_reviews WHERE asins IS NOT NULL"""
