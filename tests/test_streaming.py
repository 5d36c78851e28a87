"""Streaming jobs: any batch split, restart from the checkpoint, same result as batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revscope.operators import reports
from revscope.plans import jobs
from revscope.sources import files
from revscope.sources.tables import load_table
from revscope.streaming import change_log
from revscope.streaming import reviews as streaming
from tests.oracle import rows_of_spark


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


@pytest.fixture()
def waves(spark, odd_dir):
    """The reviews table split into two waves of files; the second arrives later."""
    reviews = load_table(spark, odd_dir, "reviews").withColumn("_wave", F.col("review_id") % 3 == 0)
    landing = tempfile.mkdtemp(prefix="revscope-landing-")
    first = reviews.where(~F.col("_wave")).drop("_wave")
    second = reviews.where(F.col("_wave")).drop("_wave")
    return landing, first, second


def test_monthly_stream_survives_restart_and_late_rows(spark, odd_dir, waves):
    landing, first, second = waves
    out, ckpt = tempfile.mkdtemp(prefix="revscope-out-"), tempfile.mkdtemp(prefix="revscope-ckpt-")
    products = load_table(spark, odd_dir, "products")
    files.write_json_lines(first.repartition(3), os.path.join(landing, "wave1"))
    streaming.streaming_monthly_reviews(spark, f"{landing}/*", products, out, ckpt)
    files.write_json_lines(second.repartition(2), os.path.join(landing, "wave2"))
    got = streaming.streaming_monthly_reviews(spark, f"{landing}/*", products, out, ckpt)
    want = reports.period_reviews(products, load_table(spark, odd_dir, "reviews"), "month")
    assert _sorted(got) == _sorted(want)
    again = streaming.streaming_monthly_reviews(spark, f"{landing}/*", products, out, ckpt)
    assert _sorted(again) == _sorted(want)


def test_fact_stream_keeps_lowest_review_id_across_batches(spark, odd_dir, waves):
    landing, first, second = waves
    out, ckpt = tempfile.mkdtemp(prefix="revscope-out-"), tempfile.mkdtemp(prefix="revscope-ckpt-")
    products = load_table(spark, odd_dir, "products")
    lexicon = load_table(spark, odd_dir, "sentiment_lexicon")
    files.write_json_lines(second.repartition(2), os.path.join(landing, "wave1"))
    streaming.streaming_review_sentiment(spark, f"{landing}/*", products, lexicon, out, ckpt)
    files.write_json_lines(first.repartition(3), os.path.join(landing, "wave2"))
    got = streaming.streaming_review_sentiment(spark, f"{landing}/*", products, lexicon, out, ckpt)
    assert _sorted(got) == _sorted(jobs.build_fact(spark, odd_dir))
    counts = streaming.streaming_sentiment_counts(
        spark, out, tempfile.mkdtemp(prefix="revscope-out-"), tempfile.mkdtemp(prefix="revscope-ckpt-"))
    assert _sorted(counts) == _sorted(jobs.predicted_sentiment_counts(spark, odd_dir))


def test_daily_and_ingest_streams_equal_batch(spark, odd_dir, waves):
    landing, first, second = waves
    files.write_json_lines(first.union(second).repartition(4), os.path.join(landing, "all"))
    daily = streaming.streaming_daily_reviews(spark, f"{landing}/*", tempfile.mkdtemp(prefix="revscope-out-"),
                                              tempfile.mkdtemp(prefix="revscope-ckpt-"), files_per_batch=2)
    reviews = load_table(spark, odd_dir, "reviews")
    from revscope.functions.columns import utc_date

    want = reviews.where(F.col("unixReviewTime").isNotNull()).groupBy(
        utc_date("unixReviewTime").alias("review_day")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("avg_stars"))
    assert _sorted(daily) == _sorted(want)
    staged = streaming.streaming_ingest_reviews(spark, f"{landing}/*", tempfile.mkdtemp(prefix="revscope-out-"),
                                                tempfile.mkdtemp(prefix="revscope-ckpt-"), files_per_batch=3)
    assert staged.count() == reviews.count()


def test_replayed_and_unfinished_batches_do_not_double_count(spark):
    out = tempfile.mkdtemp(prefix="revscope-out-")
    first = spark.createDataFrame([("2014-01-01", 2), ("2014-01-02", 1)], "day string, n long")
    streaming.write_changes(first, out, 0)
    streaming.write_changes(first, out, 0)  # the same batch written again, as after a restart
    later = spark.createDataFrame([("2014-01-02", 3)], "day string, n long")
    streaming.write_changes(later, out, 1)
    # an attempt whose commit marker never got written, as after a crash mid-batch
    spark.createDataFrame([("2014-01-01", 99)], "day string, n long").write.parquet(
        os.path.join(out, "changes", "batch_id=2", "attempt=unfinished"))
    got = sorted((r.day, r.n) for r in streaming.current_rows(spark, out, ["day"]).collect())
    assert got == [("2014-01-01", 2), ("2014-01-02", 3)]
    assert streaming.committed_changes(spark, out).count() == 3


def test_stream_tags_a_line_that_is_not_json(spark):
    landing = tempfile.mkdtemp(prefix="revscope-landing-")
    with open(os.path.join(landing, "part-0.json"), "w") as fh:
        # made-up records: one valid review and one corrupted line
        fh.write('{"review_id": 7, "asin": "A", "reviewText": "fine", "overall": 4.0, "helpful": [1, 2], '
                 '"unixReviewTime": 1388534400}\n')
        fh.write("{not json at all\n")
    out, ckpt = tempfile.mkdtemp(prefix="revscope-out-"), tempfile.mkdtemp(prefix="revscope-ckpt-")
    staged = {r.review_id: r.issues for r in streaming.streaming_ingest_reviews(spark, landing, out, ckpt).collect()}
    assert staged[7] == []
    assert staged[None] == ["missing_asin", "missing_text", "missing_rating", "bad_votes", "missing_time"]
    quarantined = streaming.committed_changes(spark, f"{out}/quarantine").collect()
    assert len(quarantined) == 1 and quarantined[0].review_id is None


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 2, 0, 3, 1)])
def test_daily_stream_is_independent_of_arrival_order(spark, odd_dir, order):
    from revscope.functions.columns import utc_date

    reviews = load_table(spark, odd_dir, "reviews")
    landing = tempfile.mkdtemp(prefix="revscope-landing-")
    groups = reviews.withColumn("_g", F.abs(F.xxhash64("review_id")) % 5)
    for g in order:
        files.write_json_lines(groups.where(F.col("_g") == g).drop("_g").coalesce(1),
                               os.path.join(landing, f"arrival-{order.index(g)}"))
    got = streaming.streaming_daily_reviews(spark, f"{landing}/*", tempfile.mkdtemp(prefix="revscope-out-"),
                                            tempfile.mkdtemp(prefix="revscope-ckpt-"), files_per_batch=1)
    want = reviews.where(F.col("unixReviewTime").isNotNull()).groupBy(
        utc_date("unixReviewTime").alias("review_day")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("avg_stars"))
    assert _sorted(got) == _sorted(want)


def _state(spark, out):
    return {r.day: r.n for r in change_log.current_rows(spark, out, ["day"]).collect()}


def _batch(spark, number):
    """Every batch has a day of its own, the null day, and one of three days that keep changing."""
    rows = [(f"own-{number}", number), (None, number), (f"shared-{number % 3}", number)]
    return spark.createDataFrame(rows, "day string, n long")


def test_many_batches_are_one_snapshot_and_later_changes(spark):
    out = tempfile.mkdtemp(prefix="revscope-out-")
    want = {}
    for number in range(23):
        change_log.apply_batch(_batch(spark, number), out, ["day"], number, fold_after=5)
        want |= {f"own-{number}": number, None: number, f"shared-{number % 3}": number}
    assert _state(spark, out) == want
    through, folder = change_log.newest_snapshot(spark, out)
    assert through == 19
    opened = change_log.current_rows(spark, out, ["day"]).inputFiles()
    assert any(folder in name for name in opened)
    later = change_log.committed_changes(spark, out, through)
    assert {r.batch_id for r in later.select("batch_id").distinct().collect()} == {20, 21, 22}
    assert "PartitionFilters: [isnotnull(batch_id" in later._jdf.queryExecution().toString()


def test_a_stopped_fold_loses_and_repeats_nothing(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="revscope-out-")
    for number in range(3):
        change_log.apply_batch(_batch(spark, number), out, ["day"], number, fold_after=3)
    assert change_log.newest_snapshot(spark, out)[0] == 2
    for number in range(3, 5):
        change_log.apply_batch(_batch(spark, number), out, ["day"], number, fold_after=3)
    before = _state(spark, out)

    mark = change_log._mark

    def stop_before_the_snapshot_counts(session, folder, attempt):
        if "/folded/" in folder:
            raise RuntimeError("stopped")
        mark(session, folder, attempt)

    monkeypatch.setattr(change_log, "_mark", stop_before_the_snapshot_counts)
    with pytest.raises(RuntimeError, match="stopped"):
        change_log.apply_batch(_batch(spark, 5), out, ["day"], 5, fold_after=3)
    monkeypatch.undo()
    want = before | {"own-5": 5, None: 5, "shared-2": 5}
    assert change_log.newest_snapshot(spark, out)[0] == 2
    assert _state(spark, out) == want
    # The stream replays the batch it had not finished.
    change_log.apply_batch(_batch(spark, 5), out, ["day"], 5, fold_after=3)
    assert change_log.newest_snapshot(spark, out)[0] == 5
    assert _state(spark, out) == want
    # A batch may also be replayed after its fold had ended.
    change_log.apply_batch(_batch(spark, 5), out, ["day"], 5, fold_after=3)
    assert _state(spark, out) == want


def test_stream_folds_its_table_between_batches(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(change_log.keyed_sink, "__defaults__", (2,))
    reviews = load_table(spark, odd_dir, "reviews")
    landing = tempfile.mkdtemp(prefix="revscope-landing-")
    files.write_json_lines(reviews.repartition(5), os.path.join(landing, "all"))
    out, ckpt = tempfile.mkdtemp(prefix="revscope-out-"), tempfile.mkdtemp(prefix="revscope-ckpt-")
    products = load_table(spark, odd_dir, "products")
    got = streaming.streaming_monthly_reviews(spark, f"{landing}/*", products, out, ckpt, files_per_batch=1)
    assert change_log.newest_snapshot(spark, out)[0] == 3
    assert _sorted(got) == _sorted(reports.period_reviews(products, reviews, "month"))
