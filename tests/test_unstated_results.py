"""Queries whose exact output is open, checked against brute force or their promises."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from revscope.plans import jobs
from revscope.sources import files
from revscope.sources.tables import load_table
from tests.oracle import rows_of_spark


def test_approx_distinct_counts_within_five_percent_and_exact_when_small(spark, odd_dir):
    reviews = load_table(spark, odd_dir, "reviews")
    got = {r.column_name: r.approx_distinct for r in jobs.approx_distinct_counts(spark, odd_dir).collect()}
    assert set(got) == set(reviews.columns)
    for name, dtype in reviews.dtypes:
        key = F.to_json(F.col(name)) if dtype.startswith("array") else F.col(name)
        exact = reviews.select(key.alias("k")).where(F.col("k").isNotNull()).distinct().count()
        if exact < 50:
            assert got[name] == exact, name
        else:
            assert abs(got[name] - exact) <= 0.05 * exact, (name, got[name], exact)


def test_infer_csv_schema_reads_types_from_text(spark):
    folder = tempfile.mkdtemp(prefix="revscope-infer-")
    path = os.path.join(folder, "catalogue.csv")
    with open(path, "w") as fh:
        fh.write("product_row_id,price,title\n1,19.99,lamp\n2,5,\"desk, oak\"\n")
    got = [(r.column_name, r.position, r.inferred_type) for r in files.infer_csv_schema(spark, path).collect()]
    assert got == [("product_row_id", 1, "int"), ("price", 2, "double"), ("title", 3, "string")]


def test_published_catalog_lists_the_eight_tables(spark, small_dir):
    catalog = {r.table_name: r for r in jobs.published_catalog(spark, small_dir).collect()}
    assert set(catalog) == {"review_sentiment", "df_price_rating", "review_length_summary",
                            "df_recommend_sentiment", "brand_stats", "category_stats", "monthly_reviews",
                            "yearly_reviews"}
    assert all(r.description for r in catalog.values())
    assert catalog["brand_stats"].n_rows == jobs.brand_stats(spark, small_dir).count()
    assert spark.table("brand_stats").count() == catalog["brand_stats"].n_rows


def test_preview_rows_are_input_rows(spark, odd_dir):
    preview = rows_of_spark(jobs.preview_rows(spark, odd_dir))
    assert len(preview) == 5
    everything = Counter(rows_of_spark(load_table(spark, odd_dir, "reviews")))
    for row, n in Counter(preview).items():
        assert everything[row] >= n


def test_republishing_shows_one_whole_run(spark, small_dir):
    from revscope.plans import publish

    root = os.path.join(tempfile.mkdtemp(prefix="revscope-publish-"), "published")
    first = {r.table_name: r.row_count for r in publish.publish_review_tables(spark, small_dir, root).collect()}
    second = {r.table_name: r.row_count for r in publish.publish_review_tables(spark, small_dir, root).collect()}
    assert first == second and len(second) == 8
    manifest = publish.latest_manifest(spark, root).collect()
    assert len(manifest) == 8 and len({r.run for r in manifest}) == 1
    assert all(f"run={manifest[0].run}" in r.path for r in manifest)
