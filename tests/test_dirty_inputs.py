"""Readers, parsers and reports on awkward inputs (all rows invented for the tests)."""

import os
import tempfile

from pyspark.sql import functions as F

from revscope.functions.columns import lenient_price, parse_categories, strict_price
from revscope.operators import cleaning, explore, ingest, reports, sentiment
from revscope.schemas import FACT_SCHEMA
from revscope.sources import files
from revscope.sources.tables import stage


def scratch(prefix):
    return tempfile.mkdtemp(prefix=f"revscope-{prefix}-")


def test_csv_with_doubled_quotes_and_line_breaks(spark):
    folder = scratch("csv")
    path = os.path.join(folder, "products.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('product_row_id,title,asin\n1,"12"" wide, black",A1\n2,"two\nlines",A2\n3,,A3\n4,"",A4\n')
    df = files.select_by_header(files.read_csv_text(spark, path), ["asin", "title", "product_row_id"])
    got = {r.asin: r.title for r in df.collect()}
    assert got == {"A1": '12" wide, black', "A2": "two\nlines", "A3": None, "A4": ""}


TEXTS = ["comma, inside", 'a "quoted" word', "back\\slash\\", "line\nbreak", "cr\r\nlf", "tab\there",
         "  padded  ", "ünïcödé 😀", "", None, '"', "#hash"]


def test_staging_and_csv_export_keep_text(spark):
    rows = [("A", "b", t, "positive", 2, 1, None if t is None else len(t), 5.0) for t in TEXTS]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    staged = stage(fact, os.path.join(scratch("stage"), "fact"))
    assert sorted(staged.collect(), key=str) == sorted(fact.collect(), key=str)
    back = ingest.export_fact_csv(fact, scratch("export"))
    assert sorted(back.collect(), key=str) == sorted(fact.collect(), key=str)


def test_price_rules(spark):
    prices = ["12", "12.", "12.5", ".5", "-3", "1e3", "$5", "1,299.00", "", " 7.25", None, "12\n"]
    df = spark.createDataFrame([(p,) for p in prices], "price string")
    got = {r.price: (r.s, r.l) for r in df.select("price", strict_price("price").alias("s"),
                                                  lenient_price("price").alias("l")).collect()}
    assert got["12"] == (12.0, 12.0) and got["12."] == (12.0, 12.0) and got["12.5"] == (12.5, 12.5)
    assert got[".5"] == (None, 0.5) and got["-3"] == (None, -3.0) and got["1e3"] == (None, 1000.0)
    for bad in ["$5", "1,299.00", ""]:
        assert got[bad] == (None, None)
    assert got[" 7.25"] == (None, 7.25)
    assert got[None] == (None, None)
    assert got["12\n"][0] is None


def test_category_parsing(spark):
    texts = ["[['A', \"Kid's\"]]", "['A','B']", "[['A'],null]", "[[]]", "[[u'A']]", "[]", "junk", None,
             "[['A', 'B'], ['C', 'A']]"]
    df = spark.createDataFrame([(t,) for t in texts], "categories string")
    got = {r.categories: r.c for r in df.select("categories", parse_categories("categories").alias("c")).collect()}
    assert got["[['A', \"Kid's\"]]"] == ["A", "Kid's"]
    assert got["[['A', 'B'], ['C', 'A']]"] == ["A", "B", "C", "A"]
    for none in ["['A','B']", "[['A'],null]", "[[u'A']]", "junk", None]:
        assert got[none] is None
    assert got["[[]]"] == [] and got["[]"] == []


def test_json_line_that_is_not_json(spark):
    folder = scratch("json")
    with open(os.path.join(folder, "part.json"), "w") as fh:
        fh.write('{"review_id": 1, "asin": "A", "reviewText": "ok", "overall": 4.0, "extra": 1}\n')
        fh.write("this line is not json\n")
    raw = files.read_reviews_json(spark, folder)
    assert raw.count() == 2
    bad = raw.where(F.col("review_id").isNull()).collect()
    assert len(bad) == 1 and all(v is None for v in bad[0])
    assert cleaning.clean_reviews(raw).count() == 1


def test_odd_ratings_are_positive(spark):
    df = spark.createDataFrame([(1, None), (2, 0.0), (3, 2.5)], "review_id bigint, overall double")
    df = df.withColumn("asin", F.lit("A")).withColumn("helpful", F.lit(None).cast("array<bigint>"))
    df = df.withColumn("reviewText", F.lit("t"))
    assert {r.sentiment for r in sentiment.star_sentiment(df).collect()} == {"Positive"}


def test_constant_column_and_empty_table_give_null_correlation(spark):
    df = spark.createDataFrame([(1, 5, 3.0, 2), (2, 5, 3.0, 2), (3, 5, 3.0, 2)],
                               "vote_count int, review_length int, overall double, sentiment_index int")
    assert reports.vote_correlations(df).collect()[0] == (None, None, None)
    assert reports.vote_correlations(df.limit(0)).collect()[0] == (None, None, None)


def test_pick_list_or_search_at_fifty(spark):
    df = spark.range(60).select((F.col("id") % 50).alias("fifty"), (F.col("id") % 51).alias("fiftyone"))
    got = {r.column_name: r for r in explore.column_facets(df).collect()}
    assert got["fifty"].mode == "pick" and got["fifty"].n_distinct == 50
    assert got["fifty"]["values"][:3] == ["0", "1", "2"] and got["fifty"]["values"][-1] == "49"
    assert got["fiftyone"].mode == "search" and got["fiftyone"]["values"] is None


def test_missing_file_is_reported_and_others_profiled(spark, small_dir):
    paths = [os.path.join(small_dir, "reviews.parquet"), os.path.join(scratch("none"), "missing.csv")]
    got = {r.file: r for r in files.file_column_check(spark, paths).collect()}
    assert got[paths[0]].n_columns == 10 and got[paths[0]].error is None
    assert got[paths[1]].n_columns is None and got[paths[1]].error


def test_browse_rejects_unknown_or_no_columns(spark):
    df = spark.range(3)
    for cols in ([], ["id; DROP TABLE x"]):
        try:
            explore.browse_table(df, cols)
        except ValueError:
            continue
        raise AssertionError("expected a ValueError")


def test_rerun_commits_a_new_version_and_unfinished_runs_stay_invisible(spark):
    from revscope.sources import versions

    out = scratch("versions")
    for n in (3, 5):
        run = versions.new_run_id()
        path = versions.version_path(out, "t", run)
        versions.write_new(spark.range(n), path)
        versions.commit(spark, out, run, {"t": path})
    assert spark.read.parquet(versions.latest(spark, out)["t"]).count() == 5
    unfinished = versions.new_run_id()
    versions.write_new(spark.range(7), versions.version_path(out, "t", unfinished))
    assert spark.read.parquet(versions.latest(spark, out)["t"]).count() == 5
