"""The batch run: clean, score and publish the eight result tables.

Publishing is versioned.  Each run writes every table into a new folder
``<root>/<table>/run=<run id>`` and writes the manifest
``<root>/_manifest/run=<run id>`` last.  Readers take the newest manifest, so
they see all eight tables of one finished run and never a mix of two runs; a
run stopped part-way leaves no manifest and stays invisible, and a rerun with
the same inputs publishes the same rows.  Earlier runs' folders are left in
place for the storage's own retention rules.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from revscope.functions.text import LexiconScorer
from revscope.operators import cleaning, reports, sentiment
from revscope.operators.ingest import stage_delivered_files
from revscope.operators.reports import (
    BRAND_STATS_CTE,
    CATEGORY_STATS_CTE,
    FLAGS_CTE,
    MONTHLY_REVIEWS_SQL,
    TIER_PAIRS_CTES,
    YEARLY_REVIEWS_SQL,
)
from revscope.schemas import FACT_COLUMNS
from revscope.sources.tables import load_table, run_dir, sent_if_few, stage
from revscope.sources.versions import new_run_id, write_new

# Published tables, in publishing order, with what each helps to judge.
PUBLISHED_TABLES = {
    "review_sentiment": "Scored fact table: each cleaned review with its brand, predicted sentiment, votes and "
                        "length, for judging how text sentiment relates to ratings and helpfulness.",
    "df_price_rating": "Mean star rating per price tier, for judging whether pricier products are rated better.",
    "review_length_summary": "Mean helpful votes and counts of long and short reviews, for judging whether "
                             "longer reviews are found more helpful.",
    "df_recommend_sentiment": "Mean sentiment and votes per retailer recommend flag, for judging whether "
                              "recommendations agree with review sentiment.",
    "brand_stats": "Review count, mean stars and mean price per brand, for judging brand popularity and "
                   "reputation.",
    "category_stats": "Review count, mean stars and mean price per category, for judging which categories "
                      "satisfy customers.",
    "monthly_reviews": "Review count and mean stars per product and month, for judging short-term trends.",
    "yearly_reviews": "Review count and mean stars per product and year, for judging long-term trends.",
}

# One row per table and run.  A table may be a snapshot (``path``) with the rows that
# later deliveries added or replaced (``changes``); tables without a description only
# serve to keep the others current.
MANIFEST_SCHEMA = """table_name string, description string, path string, row_count long, changes array<string>,
    delivery int, n_added long, n_changed long, folded boolean"""

# Keys of the tables that may have changes on top of a snapshot.
CHANGED_TABLE_KEYS = {
    "review_sentiment": ["asin", "brand", "text_key"],
    "monthly_reviews": ["asin", "review_month"],
    "yearly_reviews": ["asin", "review_year"],
}


def table_builders(
    spark: SparkSession, base_dir: str, fact: DataFrame | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """A builder per result table that reads only what the table needs; ``fact`` may be a staged copy."""
    def table(name: str) -> DataFrame:
        return load_table(spark, base_dir, name)

    def clean_products() -> DataFrame:
        return cleaning.clean_products(table("products"), cleaning.PRICE_INPUT_COLUMNS)

    def scored() -> DataFrame:
        if fact is not None:
            return fact
        clean = cleaning.clean_reviews(table("reviews"), cleaning.FACT_INPUT_COLUMNS)
        return sentiment.review_sentiment(clean, clean_products(), LexiconScorer(table("sentiment_lexicon")))

    def raw(report: Callable[..., DataFrame], *options: str) -> Callable[[], DataFrame]:
        return lambda: report(table("products"), table("reviews"), *options)

    return {
        "review_sentiment": scored,
        "df_price_rating": lambda: reports.price_tier_ratings(scored(), cleaning.clean_prices(clean_products())),
        "review_length_summary": lambda: reports.review_length_summary(scored()),
        "df_recommend_sentiment": lambda: reports.recommendation_sentiment(
            scored(), cleaning.expand_recommendations(table("retailer_reviews"))
        ),
        "brand_stats": raw(reports.brand_stats),
        "category_stats": raw(reports.category_stats),
        "monthly_reviews": raw(reports.period_reviews, "month"),
        "yearly_reviews": raw(reports.period_reviews, "year"),
    }


def _write_parquet(df: DataFrame, path: str) -> None:
    write_new(df, path)


def publish_review_tables(spark: SparkSession, base_dir: str, root: str, parallel_writes: int = 4) -> DataFrame:
    """Run the whole batch and publish the eight tables under ``root``.

    The fact table is staged once and every fact report reads the staged copy.
    Returns ``(table_name, row_count)`` per published table.
    """
    run_id = new_run_id()
    paths = {name: f"{root}/{name}/run={run_id}" for name in PUBLISHED_TABLES}
    fact = stage(table_builders(spark, base_dir)["review_sentiment"](), paths["review_sentiment"])
    tables = table_builders(spark, base_dir, fact)
    pending = [(paths[name], build()) for name, build in tables.items() if name != "review_sentiment"]
    # The seven reports are independent Spark jobs; submitting them together lets
    # the scheduler overlap their stages instead of idling between small ones.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_writes, len(pending)))) as pool:
        for done in [pool.submit(_write_parquet, df, path) for path, df in pending]:
            done.result()
    counts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(PUBLISHED_TABLES[name]).alias("description"),
            F.lit(paths[name]).alias("path"),
            "row_count",
        )
        for name in PUBLISHED_TABLES
    ]
    manifest = reduce(DataFrame.unionByName, counts).coalesce(1)
    manifest_path = f"{root}/_manifest/run={run_id}"
    write_new(manifest, manifest_path)
    register_published(spark, root)
    return spark.read.parquet(manifest_path).select("table_name", "row_count")


def publish_delivered_files(
    spark: SparkSession, reviews_json: str, products_csv: str, feed_csv: str, lexicon: DataFrame, root: str
) -> DataFrame:
    """The whole batch run from delivered JSON Lines and CSV files to the tables under ``root``.

    A later run into the same folder replaces the earlier one for all readers.
    """
    inputs = stage_delivered_files(spark, reviews_json, products_csv, feed_csv, lexicon, run_dir(spark, "delivered"))
    return publish_review_tables(spark, inputs, root)


def write_manifest(spark: SparkSession, root: str, run_id: str, rows: list[tuple]) -> None:
    """Commit a run: from now on readers see the tables that ``rows`` name."""
    write_new(spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1), f"{root}/_manifest/run={run_id}")


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of every finished run under ``root``, with the id of the ``run``."""
    try:
        return spark.read.schema(f"{MANIFEST_SCHEMA}, run string").parquet(f"{root}/_manifest")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"nothing is published under {root}") from error
        raise


def latest_manifest(spark: SparkSession, root: str, internal: bool = False) -> DataFrame:
    """Manifest rows of the newest finished run under ``root``: published tables, or all."""
    manifests = read_manifests(spark, root)
    newest = manifests.agg(F.max("run").alias("run"))
    rows = manifests.join(newest, "run", "left_semi")
    return rows if internal else rows.where("description is not null")


def newest_rows(spark: SparkSession, path: str, changes: list[str], keys: list[str]) -> DataFrame:
    """A snapshot with its changes: the newest row of every key.

    Only the changes are grouped.  The snapshot stays in place, less the rows whose
    keys were replaced.
    """
    snapshot = spark.read.parquet(path)
    if not changes:
        return snapshot
    later = spark.read.parquet(*changes)
    newest = later.groupBy(*keys).agg(F.max_by(F.struct(*later.columns), "delivery").alias("row")).select("row.*")
    replaced = later.where("replaces").select(*keys).distinct()
    replaced = sent_if_few(replaced, later.where("replaces").count())
    same = reduce(lambda one, two: one & two, (snapshot[k].eqNullSafe(replaced[k]) for k in keys))
    return snapshot.join(replaced, same, "left_anti").unionByName(newest)


def published_table(spark: SparkSession, row: Row) -> DataFrame:
    """The table that a manifest row describes, in its published columns."""
    name = row["table_name"]
    table = newest_rows(spark, row["path"], row["changes"] or [], CHANGED_TABLE_KEYS.get(name, []))
    return table.select(*FACT_COLUMNS) if name == "review_sentiment" else table.drop("replaces", "delivery")


def register_published(spark: SparkSession, root: str) -> list[str]:
    """Register each table of the newest run as a temporary view; return the names."""
    rows = latest_manifest(spark, root).collect()
    for row in rows:
        published_table(spark, row).createOrReplaceTempView(row["table_name"])
    return [r["table_name"] for r in rows]


def query_published(spark: SparkSession, root: str, query: str) -> DataFrame:
    """The result of a SQL query over the newest published tables, by their names.

    The tables are views of a session of their own, so no other view can answer.
    """
    own = spark.newSession()
    register_published(own, root)
    return own.sql(query)


def published_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The published tables of the newest run, with a description and row count."""
    manifest = latest_manifest(spark, root)
    return manifest.select("table_name", "description", F.col("row_count").alias("n_rows"))


def published_columns(spark: SparkSession, root: str) -> DataFrame:
    """Name, position and type of every column of every published table."""
    rows = []
    for row in latest_manifest(spark, root).collect():
        schema = published_table(spark, row).schema
        rows += [(row["table_name"], i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


# Reference SQL (DuckDB, over the input tables as views) stating each result;
# the tests compare the jobs with it.

PUBLISH_REVIEW_TABLES_SQL = "WITH" + TIER_PAIRS_CTES + FLAGS_CTE + "," + BRAND_STATS_CTE + "," + CATEGORY_STATS_CTE + """,
monthly AS (""" + MONTHLY_REVIEWS_SQL + """),
yearly AS (""" + YEARLY_REVIEWS_SQL + """)
SELECT 'review_sentiment' AS table_name, count(*) AS row_count FROM review_sentiment
UNION ALL SELECT 'df_price_rating', count(DISTINCT price_tier) FROM tier_pairs
UNION ALL SELECT 'review_length_summary', count(DISTINCT review_length > 500) FROM review_sentiment
UNION ALL SELECT 'df_recommend_sentiment', count(DISTINCT g.flag)
    FROM review_sentiment f JOIN flags g ON g.asin = f.asin WHERE g.flag IS NOT NULL
UNION ALL SELECT 'brand_stats', count(*) FROM brand_stats
UNION ALL SELECT 'category_stats', count(*) FROM category_stats
UNION ALL SELECT 'monthly_reviews', count(*) FROM monthly
UNION ALL SELECT 'yearly_reviews', count(*) FROM yearly"""

PUBLISHED_COLUMNS_SQL = """
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type FROM (VALUES
    ('review_sentiment', 1, 'asin', 'string'), ('review_sentiment', 2, 'brand', 'string'),
    ('review_sentiment', 3, 'reviewText', 'string'), ('review_sentiment', 4, 'predicted_sentiment', 'string'),
    ('review_sentiment', 5, 'sentiment_index', 'int'), ('review_sentiment', 6, 'vote_count', 'int'),
    ('review_sentiment', 7, 'review_length', 'int'), ('review_sentiment', 8, 'overall', 'double'),
    ('df_price_rating', 1, 'price_tier', 'string'), ('df_price_rating', 2, 'avg_rating', 'double'),
    ('review_length_summary', 1, 'length_category', 'string'), ('review_length_summary', 2, 'avg_votes', 'double'),
    ('review_length_summary', 3, 'review_count', 'bigint'),
    ('df_recommend_sentiment', 1, 'Recommendation', 'string'), ('df_recommend_sentiment', 2, 'avg_sentiment', 'double'),
    ('df_recommend_sentiment', 3, 'avg_votes', 'double'), ('df_recommend_sentiment', 4, 'count', 'bigint'),
    ('brand_stats', 1, 'brand', 'string'), ('brand_stats', 2, 'review_count', 'bigint'),
    ('brand_stats', 3, 'avg_stars', 'double'), ('brand_stats', 4, 'avg_price', 'double'),
    ('category_stats', 1, 'category', 'string'), ('category_stats', 2, 'review_count', 'bigint'),
    ('category_stats', 3, 'avg_stars', 'double'), ('category_stats', 4, 'avg_price', 'double'),
    ('monthly_reviews', 1, 'asin', 'string'), ('monthly_reviews', 2, 'review_month', 'string'),
    ('monthly_reviews', 3, 'num_reviews', 'bigint'), ('monthly_reviews', 4, 'avg_stars', 'double'),
    ('yearly_reviews', 1, 'asin', 'string'), ('yearly_reviews', 2, 'review_year', 'string'),
    ('yearly_reviews', 3, 'num_reviews', 'bigint'), ('yearly_reviews', 4, 'avg_stars', 'double')
) AS t(table_name, position, column_name, data_type)"""
