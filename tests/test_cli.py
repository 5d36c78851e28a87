"""The command line lists the jobs and runs one."""

import os
import tempfile

from revscope.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = available_jobs()
    assert {"brand_stats", "monthly_reviews", "publish_review_tables", "column_facets"} <= set(names)


def test_runs_a_job_to_parquet(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="revscope-cli-"), "brands")
    assert main(["brand_stats", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_published_tables_are_read_without_publishing_again(spark, small_dir, tmp_path, capsys):
    root = f"{tmp_path}/published"
    assert main(["publish_review_tables", small_dir, "--output", root]) == 0
    runs = os.listdir(f"{root}/_manifest")
    capsys.readouterr()
    assert main(["--published", root]) == 0
    assert "df_price_rating" in capsys.readouterr().out
    out = f"{tmp_path}/brands"
    query = "SELECT brand, review_count FROM brand_stats WHERE review_count > 1"
    assert main(["--published", root, "--query", query, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["brand", "review_count"] and spark.read.parquet(out).count() > 0
    assert os.listdir(f"{root}/_manifest") == runs
