"""The batch run from delivered files: same tables as from typed inputs, replaced by a rerun."""

from pyspark.sql import functions as F

from revscope.plans import publish
from revscope.sources import files
from revscope.sources.tables import load_table, run_dir


def _deliver(spark, base, reviews):
    paths = [run_dir(spark, f"test-{name}") for name in ("reviews", "products", "feed")]
    files.write_json_lines(reviews.drop("review_id"), paths[0])
    files.write_csv(load_table(spark, base, "products").drop("product_row_id"), paths[1])
    files.write_csv(load_table(spark, base, "retailer_reviews"), paths[2])
    return paths


def test_second_run_replaces_the_first(spark, odd_dir):
    root = run_dir(spark, "test-published")
    lexicon = load_table(spark, odd_dir, "sentiment_lexicon")
    reviews = load_table(spark, odd_dir, "reviews")
    few = _deliver(spark, odd_dir, reviews.where(F.col("overall") == 5))
    publish.publish_delivered_files(spark, *few, lexicon, root)
    every = _deliver(spark, odd_dir, reviews)
    got = {r["table_name"]: r["row_count"] for r in publish.publish_delivered_files(spark, *every, lexicon, root).collect()}
    typed = publish.publish_review_tables(spark, odd_dir, run_dir(spark, "test-published")).collect()
    want = {r["table_name"]: r["row_count"] for r in typed}
    assert len(got) == 8
    assert {k: v for k, v in got.items() if k != "df_price_rating"} == {k: v for k, v in want.items() if k != "df_price_rating"}
    read = publish.query_published(spark, root, "SELECT count(*) AS n FROM review_sentiment").first()["n"]
    assert read == want["review_sentiment"]


def test_a_large_export_has_no_long_file(spark):
    path = run_dir(spark, "test-long")
    files.write_csv(spark.range(120_000).coalesce(1), path)
    rows = [r["count"] for r in files.read_csv_text(spark, path).groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) == 120_000 and max(rows) <= 50_000
