"""Ingest: load delivered files, tag each row with the checks it fails, stage.

Every row is kept and tagged; rows with any issue are also written to a
quarantine table, so a bad row is visible for repair instead of silently lost.
Outputs are versioned under the output folder (see ``sources.versions``): a
rerun commits a new version of both tables, which readers then see instead of
the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import decimal_number, issue_list
from revscope.operators.quality import bad_categories, bad_votes, invalid_rating, missing_rating, strict_price_invalid
from revscope.schemas import FACT_SCHEMA, PRODUCT_COLUMNS, RETAILER_RENAMES
from revscope.sources import files, versions
from revscope.sources.tables import table_path

INGEST_REVIEW_COLUMNS = ["review_id", "asin", "reviewText", "overall", "helpful", "unixReviewTime"]
INGEST_PRODUCT_COLUMNS = ["product_row_id", "asin", "brand", "price", "categories"]


def review_issues(df: DataFrame) -> DataFrame:
    """Append ``issues``: the review checks each row fails, in a fixed order."""
    checks = [
        ("missing_asin", F.col("asin").isNull()),
        ("missing_text", F.col("reviewText").isNull()),
        ("missing_rating", missing_rating()),
        ("rating_out_of_range", invalid_rating()),
        ("bad_votes", bad_votes()),
        ("missing_time", F.col("unixReviewTime").isNull()),
    ]
    return df.withColumn("issues", issue_list(checks))


def product_issues(df: DataFrame) -> DataFrame:
    """Append ``issues``: the catalogue checks each line fails, in a fixed order."""
    checks = [
        ("missing_asin", F.col("asin").isNull()),
        ("missing_brand", F.col("brand").isNull()),
        ("unknown_brand", F.col("brand") == "Unknown"),
        ("bad_price", strict_price_invalid()),
        ("bad_categories", bad_categories()),
    ]
    return df.withColumn("issues", issue_list(checks))


def _stage_with_quarantine(tagged: DataFrame, out_dir: str) -> DataFrame:
    """Write a new version of ``staged`` (all rows) and ``quarantine`` (rows with issues)."""
    spark = tagged.sparkSession
    run_id = versions.new_run_id()
    staged_path = versions.version_path(out_dir, "staged", run_id)
    quarantine_path = versions.version_path(out_dir, "quarantine", run_id)
    versions.write_new(tagged, staged_path)
    staged = spark.read.parquet(staged_path)
    versions.write_new(staged.where(F.size("issues") > 0), quarantine_path)
    versions.commit(spark, out_dir, run_id, {"staged": staged_path, "quarantine": quarantine_path})
    return staged


def ingest_reviews(spark: SparkSession, json_path: str, out_dir: str) -> DataFrame:
    """Review JSON Lines -> tagged typed table and quarantine under ``out_dir``."""
    raw = files.read_reviews_json(spark, json_path)
    staged = _stage_with_quarantine(review_issues(raw), out_dir)
    return staged.select(*INGEST_REVIEW_COLUMNS, "issues")


def ingest_products(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Catalogue CSV (fields by header name, all text) -> tagged staged table and quarantine."""
    text = files.select_by_header(files.read_csv_text(spark, csv_path), PRODUCT_COLUMNS)
    typed = text.withColumn("product_row_id", F.col("product_row_id").try_cast("bigint"))
    staged = _stage_with_quarantine(product_issues(typed), out_dir)
    return staged.select(*INGEST_PRODUCT_COLUMNS, "issues")


def _pick_column(df: DataFrame, spellings: list[str]) -> str:
    for name in spellings:
        if name in df.columns:
            return name
    raise ValueError(f"none of {spellings} in {df.columns}")


def rename_feed_columns(feed: DataFrame) -> DataFrame:
    """The feed fields the analyses use, renamed once, as text."""
    return feed.select(
        *[F.col(f"`{_pick_column(feed, spellings)}`").cast("string").alias(name)
          for name, spellings in RETAILER_RENAMES.items()]
    )


def type_feed(renamed: DataFrame) -> DataFrame:
    """Typed feed: rating as a number, helpful votes as an integer, review day as a date."""
    digits = F.col("num_helpful_text").rlike(r"\A[0-9]+\z")
    date_text = F.col("date_text")
    day = F.when(
        date_text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        F.try_to_date(F.substring(date_text, 1, 10), "yyyy-MM-dd"),
    )
    return renamed.select(
        "id",
        "asins",
        "doRecommend",
        decimal_number("rating_text").alias("rating"),
        F.when(digits, F.col("num_helpful_text").try_cast("bigint")).alias("num_helpful"),
        day.alias("review_date"),
        "review_text",
    )


def ingest_retailer_reviews(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Retailer feed CSV -> renamed, typed and staged as a new version under ``out_dir``."""
    typed = type_feed(rename_feed_columns(files.read_csv_text(spark, csv_path)))
    run_id = versions.new_run_id()
    path = versions.version_path(out_dir, "staged", run_id)
    versions.write_new(typed, path)
    versions.commit(spark, out_dir, run_id, {"staged": path})
    return spark.read.parquet(path)


def stage_delivered_files(
    spark: SparkSession, reviews_json: str, products_csv: str, feed_csv: str, lexicon: DataFrame, out_dir: str
) -> str:
    """Delivered files -> a folder of typed input tables, which all jobs can read.

    Files need no ``review_id`` or ``product_row_id``: without them the ids are null,
    and dedupes keep the row whose other values sort first, the same on every run.
    """
    catalogue = files.read_csv_text(spark, products_csv)
    named = [name for name in PRODUCT_COLUMNS if name != "product_row_id" or name in catalogue.columns]
    products = files.select_by_header(catalogue, named)
    row_id = F.col("product_row_id") if "product_row_id" in named else F.lit(None)
    feed = rename_feed_columns(files.read_csv_text(spark, feed_csv))
    tables = {
        "reviews": files.read_reviews_json(spark, reviews_json),
        "products": products.withColumn("product_row_id", row_id.try_cast("bigint")),
        "retailer_reviews": feed.select("asins", F.col("doRecommend").alias("reviews_do_recommend")),
        "sentiment_lexicon": lexicon,
    }
    for name, table in tables.items():
        versions.write_new(table, table_path(out_dir, name))
    return out_dir


def export_fact_csv(fact: DataFrame, out_dir: str) -> DataFrame:
    """Export the fact table as a new CSV version under ``out_dir`` and read it back losslessly.

    The newest committed export replaces earlier ones for readers
    (``versions.latest(spark, out_dir)["fact_csv"]``).
    """
    spark = fact.sparkSession
    run_id = versions.new_run_id()
    path = versions.version_path(out_dir, "fact_csv", run_id)
    files.write_csv(fact.select(*FACT_SCHEMA.fieldNames()), path)
    versions.commit(spark, out_dir, run_id, {"fact_csv": path})
    return files.read_csv_typed(spark, path, FACT_SCHEMA)
