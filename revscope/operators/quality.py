"""Data-quality reports over the raw inputs.

Each report is a handful of aggregates.  Where a report combines figures from
different passes (row counts and distinct counts), each pass yields
``(check, n_rows)`` rows with a sign, the rows are unioned and summed per check,
so nothing is collected to the driver and no cross join is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import lenient_price, parse_categories, strict_price
from revscope.operators.cleaning import (
    CATEGORIES_SQL_EXPR,
    CLEAN_PRODUCTS_CTE,
    CLEAN_REVIEWS_CTE,
    LENIENT_PRICE_SQL_EXPR,
    STRICT_PRICE_SQL_EXPR,
)
from revscope.operators.sentiment import FACT_CTES

REVIEW_CHECKS = [
    "rows",
    "repeated_rows",
    "missing_asin",
    "missing_text",
    "blank_text",
    "missing_rating",
    "invalid_rating",
    "bad_votes",
    "missing_time",
    "unknown_product",
    "near_copies",
]

PRODUCT_CHECKS = [
    "rows",
    "missing_asin",
    "repeated_asin",
    "missing_brand",
    "unknown_brand",
    "missing_price",
    "strict_price_invalid",
    "lenient_price_invalid",
    "bad_categories",
]


def missing_rating(overall: str = "overall") -> Column:
    o = F.col(overall)
    return o.isNull() | F.isnan(o)


def invalid_rating(overall: str = "overall") -> Column:
    """A present rating that is not 1 to 5 in whole stars."""
    o = F.col(overall)
    return ~missing_rating(overall) & ~o.isin(1.0, 2.0, 3.0, 4.0, 5.0)


def bad_votes(helpful: str = "helpful") -> Column:
    """Votes missing, not exactly two elements, or holding a null."""
    h = F.col(helpful)
    return h.isNull() | (F.size(h) != 2) | F.exists(h, lambda x: x.isNull())


def bad_categories(categories: str = "categories") -> Column:
    """Category text present but yielding no category."""
    c = F.col(categories)
    parsed = parse_categories(categories)
    return c.isNotNull() & (parsed.isNull() | (F.size(parsed) == 0))


def strict_price_invalid(price: str = "price") -> Column:
    return F.col(price).isNotNull() & strict_price(price).isNull()


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _as_checks(row_df: DataFrame, names: list[str], sign: int = 1) -> DataFrame:
    """A one-row frame of named counts as ``(check, n_rows)`` rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    out = row_df.selectExpr(f"stack({len(names)}, {pairs}) AS (check, n_rows)")
    return out.select("check", (F.col("n_rows") * sign).cast("long").alias("n_rows"))


def _stack_signed(row_df: DataFrame, items: list[tuple[str, str, int]]) -> DataFrame:
    """A one-row frame as ``(check, n_rows)`` rows, each value times its sign."""
    pairs = ", ".join(f"'{check}', CAST(`{col}` AS BIGINT) * {sign}" for check, col, sign in items)
    return row_df.selectExpr(f"stack({len(items)}, {pairs}) AS (check, n_rows)")


def _sum_checks(parts: list[DataFrame], order: list[str]) -> DataFrame:
    """Sum signed contributions per check; every check in ``order`` appears."""
    zero = parts[0].sparkSession.createDataFrame([(c, 0) for c in order], "check string, n_rows long")
    allp = reduce(DataFrame.unionByName, parts, zero)
    return allp.groupBy("check").agg(F.sum("n_rows").cast("long").alias("n_rows"))


def review_quality_report(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Raw review rows failing each check, before cleaning."""
    text = F.col("reviewText")
    row_counts = reviews.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("asin").isNull()).alias("missing_asin"),
        _count_if(text.isNull()).alias("missing_text"),
        _count_if(text.isNotNull() & (F.regexp_replace(text, r"\s", "") == "")).alias("blank_text"),
        _count_if(missing_rating()).alias("missing_rating"),
        _count_if(invalid_rating()).alias("invalid_rating"),
        _count_if(bad_votes()).alias("bad_votes"),
        _count_if(F.col("unixReviewTime").isNull()).alias("missing_time"),
    )
    # Reviews of unknown products: rows per asin (combined map-side), then an
    # anti join of those small rows with the catalogue's product ids.
    catalogued = products.where(F.col("asin").isNotNull()).select("asin").distinct()
    per_asin = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    unknown = per_asin.join(catalogued, "asin", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_product"))
    keyed = F.col("asin").isNotNull() & text.isNotNull()
    ids = reviews.groupBy("review_id").agg(F.max(keyed.cast("int")).alias("_keyed"))
    id_counts = ids.agg(F.count(F.lit(1)).alias("n_ids"), F.coalesce(F.sum("_keyed"), F.lit(0)).alias("n_keyed"))
    key_counts = reviews.where(keyed).select("asin", "reviewText").distinct().agg(F.count(F.lit(1)).alias("n_keys"))
    # repeated_rows = rows - distinct ids; near_copies = keyed distinct ids - distinct keys
    plain = [c for c in REVIEW_CHECKS if c not in ("repeated_rows", "near_copies", "unknown_product")]
    parts = [
        _as_checks(row_counts.withColumn("repeated_rows", F.col("rows")), plain + ["repeated_rows"]),
        _as_checks(unknown, ["unknown_product"]),
        _stack_signed(id_counts, [("repeated_rows", "n_ids", -1), ("near_copies", "n_keyed", 1)]),
        _stack_signed(key_counts, [("near_copies", "n_keys", -1)]),
    ]
    return _sum_checks(parts, REVIEW_CHECKS)


def product_quality_report(products: DataFrame) -> DataFrame:
    """Raw catalogue lines failing each check, before cleaning."""
    per_asin = products.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("k"))
    repeated = per_asin.agg(F.coalesce(F.sum(F.when(F.col("k") > 1, F.col("k"))), F.lit(0)).alias("repeated_asin"))
    price = F.col("price")
    row_counts = products.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("asin").isNull()).alias("missing_asin"),
        _count_if(F.col("brand").isNull()).alias("missing_brand"),
        _count_if(F.col("brand") == "Unknown").alias("unknown_brand"),
        _count_if(price.isNull()).alias("missing_price"),
        _count_if(strict_price_invalid()).alias("strict_price_invalid"),
        _count_if(price.isNotNull() & lenient_price("price").isNull()).alias("lenient_price_invalid"),
        _count_if(bad_categories()).alias("bad_categories"),
    )
    parts = [
        _as_checks(row_counts, [c for c in PRODUCT_CHECKS if c != "repeated_asin"]),
        _as_checks(repeated, ["repeated_asin"]),
    ]
    return _sum_checks(parts, PRODUCT_CHECKS)


def duplicate_review_report(reviews: DataFrame) -> DataFrame:
    """(asin, text) groups held by more than one row, with the surviving id.

    Texts are counted by a strong hash; only those of the groups found are fetched.
    """
    keyed = reviews.where(F.col("asin").isNotNull() & F.col("reviewText").isNotNull())
    keyed = keyed.select("asin", F.sha2("reviewText", 256).alias("text_key"), "review_id", "overall", "reviewText")
    groups = keyed.groupBy("asin", "text_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("review_id").alias("n_ids"),
        F.min("review_id").alias("kept_review_id"),
        F.count_distinct("overall").alias("n_ratings"),
    ).where(F.col("n_rows") > 1)
    kept = F.col("review_id").eqNullSafe(F.col("kept_review_id"))
    found = keyed.drop("overall").join(groups, ["asin", "text_key"]).where(kept).dropDuplicates(["asin", "text_key"])
    return found.select("asin", "reviewText", "n_rows", "n_ids", "kept_review_id", "n_ratings")


def join_coverage_report(clean_reviews_df: DataFrame, clean_products_df: DataFrame,
                         fact: DataFrame, clean_prices_df: DataFrame) -> DataFrame:
    """Join misses and boundary cases that the published reports depend on."""
    # Rows per asin on each side (combined map-side), anti-joined with the
    # other side's ids, so no full table is shuffled for the join.
    review_asins = clean_reviews_df.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    product_asins = clean_products_df.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    parts = [
        review_asins.join(product_asins.select("asin"), "asin", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v")).select(F.lit("n_reviews_no_product").alias("m"), "v"),
        product_asins.join(review_asins.select("asin"), "asin", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v")).select(F.lit("n_products_no_review").alias("m"), "v"),
        _as_metric_rows(
            fact.agg(
                _count_if(F.col("vote_count").isNull()).alias("n_fact_null_votes"),
                _count_if(F.col("review_length") == 500).alias("n_length_500"),
                _count_if(F.col("review_length") == 501).alias("n_length_501"),
            ),
            ["n_fact_null_votes", "n_length_500", "n_length_501"],
        ),
        _as_metric_rows(
            clean_prices_df.agg(
                _count_if(F.col("price_cleaned") == 50).alias("n_price_50"),
                _count_if(F.col("price_cleaned") == 150).alias("n_price_150"),
            ),
            ["n_price_50", "n_price_150"],
        ),
    ]
    metrics = reduce(DataFrame.unionByName, parts)
    names = ["n_reviews_no_product", "n_products_no_review", "n_fact_null_votes", "n_price_50",
             "n_price_150", "n_length_500", "n_length_501"]
    return metrics.agg(
        *[F.coalesce(F.sum(F.when(F.col("m") == n, F.col("v"))), F.lit(0)).cast("long").alias(n) for n in names]
    )


def _as_metric_rows(row_df: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row_df.selectExpr(f"stack({len(names)}, {pairs}) AS (m, v)").select("m", F.col("v").cast("long"))


def approx_distinct_counts(reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values of every column in one pass.

    Uses HLL sketches (relative error about 1% at ``lg_k`` 14, and exact while
    the sketch still lists its coupons, which covers small cardinalities).
    Lists are compared whole through their JSON text.
    """
    def as_key(name: str, dtype: str) -> Column:
        c = F.col(f"`{name}`")
        if dtype.startswith("array") or dtype.startswith("struct") or dtype.startswith("map"):
            return F.to_json(c)
        return c.cast("string")

    sketches = [
        F.hll_sketch_estimate(F.hll_sketch_agg(as_key(n, t), lg_k)).alias(n) for n, t in reviews.dtypes
    ]
    row = reviews.agg(*sketches)
    names = [n for n, _ in reviews.dtypes]
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, approx_distinct)")


# Reference SQL (DuckDB, over the input tables as views) stating each result;
# the tests compare the operators with it.

_BAD_CATEGORIES_SQL = (
    "categories IS NOT NULL AND coalesce(len(" + CATEGORIES_SQL_EXPR.format(c="categories") + "), 0) = 0"
)

REVIEW_QUALITY_REPORT_SQL = """WITH
known AS (SELECT DISTINCT asin FROM products WHERE asin IS NOT NULL),
r AS (SELECT reviews.*, known.asin IS NOT NULL AS is_known FROM reviews LEFT JOIN known ON known.asin = reviews.asin),
counts AS (
    SELECT
        count(*) AS rows,
        count(*) - (SELECT count(DISTINCT review_id) FROM reviews) AS repeated_rows,
        count(*) FILTER (WHERE asin IS NULL) AS missing_asin,
        count(*) FILTER (WHERE reviewText IS NULL) AS missing_text,
        count(*) FILTER (WHERE reviewText IS NOT NULL AND regexp_replace(reviewText, '\\s', '', 'g') = '')
            AS blank_text,
        count(*) FILTER (WHERE overall IS NULL OR isnan(overall)) AS missing_rating,
        count(*) FILTER (WHERE overall IS NOT NULL AND NOT isnan(overall) AND overall NOT IN (1, 2, 3, 4, 5))
            AS invalid_rating,
        count(*) FILTER (WHERE helpful IS NULL OR len(helpful) <> 2 OR list_count(helpful) <> len(helpful))
            AS bad_votes,
        count(*) FILTER (WHERE unixReviewTime IS NULL) AS missing_time,
        count(*) FILTER (WHERE asin IS NOT NULL AND NOT is_known) AS unknown_product,
        (SELECT count(DISTINCT review_id) FROM reviews WHERE asin IS NOT NULL AND reviewText IS NOT NULL)
        - (SELECT count(*) FROM (SELECT DISTINCT asin, reviewText FROM reviews
                                 WHERE asin IS NOT NULL AND reviewText IS NOT NULL)) AS near_copies
    FROM r
)
SELECT "check", CAST(n_rows AS BIGINT) AS n_rows FROM counts
UNPIVOT (n_rows FOR "check" IN (rows, repeated_rows, missing_asin, missing_text, blank_text, missing_rating,
    invalid_rating, bad_votes, missing_time, unknown_product, near_copies))"""

PRODUCT_QUALITY_REPORT_SQL = """WITH
per_asin AS (SELECT asin, count(*) AS k FROM products WHERE asin IS NOT NULL GROUP BY asin),
counts AS (
    SELECT
        count(*) AS rows,
        count(*) FILTER (WHERE asin IS NULL) AS missing_asin,
        (SELECT coalesce(sum(k), 0) FROM per_asin WHERE k > 1) AS repeated_asin,
        count(*) FILTER (WHERE brand IS NULL) AS missing_brand,
        count(*) FILTER (WHERE brand = 'Unknown') AS unknown_brand,
        count(*) FILTER (WHERE price IS NULL) AS missing_price,
        count(*) FILTER (WHERE price IS NOT NULL AND (""" + STRICT_PRICE_SQL_EXPR.format(p="price") + """) IS NULL)
            AS strict_price_invalid,
        count(*) FILTER (WHERE price IS NOT NULL AND (""" + LENIENT_PRICE_SQL_EXPR.format(p="price") + """) IS NULL)
            AS lenient_price_invalid,
        count(*) FILTER (WHERE """ + _BAD_CATEGORIES_SQL + """) AS bad_categories
    FROM products
)
SELECT "check", CAST(n_rows AS BIGINT) AS n_rows FROM counts
UNPIVOT (n_rows FOR "check" IN (rows, missing_asin, repeated_asin, missing_brand, unknown_brand, missing_price,
    strict_price_invalid, lenient_price_invalid, bad_categories))"""

DUPLICATE_REVIEW_REPORT_SQL = """
SELECT asin, reviewText, count(*) AS n_rows, count(DISTINCT review_id) AS n_ids, min(review_id) AS kept_review_id,
    count(DISTINCT overall) AS n_ratings
FROM reviews WHERE asin IS NOT NULL AND reviewText IS NOT NULL
GROUP BY asin, reviewText HAVING count(*) > 1"""

JOIN_COVERAGE_REPORT_SQL = "WITH" + FACT_CTES + """,
clean_prices AS (
    SELECT * FROM (SELECT asin, """ + STRICT_PRICE_SQL_EXPR.format(p="price") + """ AS price_cleaned
    FROM clean_products) WHERE price_cleaned IS NOT NULL
)
SELECT
    (SELECT count(*) FROM clean_reviews WHERE asin NOT IN (SELECT asin FROM clean_products))
        AS n_reviews_no_product,
    (SELECT count(*) FROM clean_products WHERE asin NOT IN (SELECT asin FROM clean_reviews))
        AS n_products_no_review,
    (SELECT count(*) FROM review_sentiment WHERE vote_count IS NULL) AS n_fact_null_votes,
    (SELECT count(*) FROM clean_prices WHERE price_cleaned = 50) AS n_price_50,
    (SELECT count(*) FROM clean_prices WHERE price_cleaned = 150) AS n_price_150,
    (SELECT count(*) FROM review_sentiment WHERE review_length = 500) AS n_length_500,
    (SELECT count(*) FROM review_sentiment WHERE review_length = 501) AS n_length_501"""
