"""Deliveries and folding that stop half-way, are repeated, or come out of order."""

import pytest
from pyspark.sql import functions as F

from revscope.plans import publish, refresh
from revscope.sources.tables import load_table, run_dir
from tests.fixtures import large_tables, physical_plan


def contents(spark, root):
    return {row.table_name: sorted(publish.published_table(spark, row).collect(), key=str)
            for row in publish.latest_manifest(spark, root).collect()}


def test_a_stop_loses_and_repeats_nothing(spark, small_dir, monkeypatch):
    reviews = load_table(spark, small_dir, "reviews")
    parts = [reviews.where(F.col("review_id") % 2 == i) for i in (1, 0)]
    root = run_dir(spark, "refreshed")

    def deliver(number):
        return refresh.refresh_published_tables(spark, small_dir, parts[number - 1], number, root)

    with pytest.raises(ValueError, match="delivery 1 is missing"):
        deliver(2)
    deliver(1)
    first = contents(spark, root)
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "write_manifest", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            deliver(2)
        assert contents(spark, root) == first
    report = sorted(deliver(2).collect())
    second = contents(spark, root)
    assert sorted(deliver(2).collect()) == report and len(report) == 16
    assert {r.table_name: r.row_count for r in report if r.delivery == 2} == {name: len(rows) for name, rows in second.items()}

    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "write_manifest", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            refresh.fold_changes(spark, root)
        assert contents(spark, root) == second
    refresh.fold_changes(spark, root)
    assert contents(spark, root) == second
    assert all(not t.changes for t in refresh.stored_tables(spark, root)[1].values())
    assert sorted(refresh.delivery_report(spark, root).collect()) == report
    reviews_in_sql = publish.query_published(spark, root, "select count(*) from review_sentiment").first()[0]
    assert reviews_in_sql == len(second["review_sentiment"])


def test_replacing_few_rows_leaves_the_snapshot_in_place(spark, monkeypatch):
    keys, columns = ["asin", "review_month"], "asin string, review_month string, num_reviews long, delivery int, replaces boolean"
    snapshot, change = run_dir(spark, "snapshot"), run_dir(spark, "change")
    spark.createDataFrame([("a", "2015-01", 1, 1, False), ("b", "2015-01", 1, 1, False)], columns).write.parquet(snapshot)
    spark.createDataFrame([("a", "2015-01", 2, 2, True)], columns).write.parquet(change)
    with large_tables(spark):
        rows = publish.newest_rows(spark, snapshot, [change], keys)
        assert "SortMergeJoin" not in physical_plan(rows)
        assert sorted((r.asin, r.num_reviews) for r in rows.collect()) == [("a", 2), ("b", 1)]
        monkeypatch.setattr("revscope.sources.tables.SENT_ROWS", 0)
        rows = publish.newest_rows(spark, snapshot, [change], keys)
        assert "SortMergeJoin" in physical_plan(rows)
        assert sorted((r.asin, r.num_reviews) for r in rows.collect()) == [("a", 2), ("b", 1)]
