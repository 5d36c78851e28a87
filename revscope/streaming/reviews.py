"""Structured Streaming jobs over review records arriving as files.

Reviews land as files in a folder and are read as a stream with the declared
schema.  Keyed results (per day, per product-month, per fact key, per label)
are kept in Spark's state store with no watermark, so a row arriving however
late still updates its group.  The rows a micro-batch changed go to a change log
that is folded into snapshots (``change_log``); the current table is the newest
row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import period, predicted_sentiment_index, round_half_up, safe_ratio, text_length
from revscope.functions.columns import utc_date, vote_count
from revscope.functions.text import LexiconScorer
from revscope.operators import cleaning
from revscope.operators.ingest import INGEST_REVIEW_COLUMNS, review_issues
from revscope.schemas import FACT_COLUMNS, REVIEW_SCHEMA
from revscope.sources import versions
from revscope.sources.tables import stage
from revscope.streaming.change_log import apply_batch, committed_changes, current_rows, keyed_sink, write_changes


def review_stream(spark: SparkSession, landing: str, fmt: str = "json",
                  files_per_batch: int | None = None) -> DataFrame:
    """Review files arriving in ``landing``, read as a stream with the declared schema.

    ``files_per_batch`` caps the files a micro-batch takes (all new files when None).
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(landing)


def run_available(writer, checkpoint: str) -> None:
    """Process everything that has arrived, in batches, then stop.

    The checkpoint records finished batches, so a later call (or a restart after
    a failure) continues where the last one stopped.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stage_static(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Stage a static side once per run, so micro-batches read files instead of
    recomputing it (and re-shuffling the catalogue) in every batch."""
    return stage(df, versions.version_path(out_dir, name, versions.new_run_id()))


# -- ingest ------------------------------------------------------------------------------

def streaming_ingest_reviews(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                             fmt: str = "json", files_per_batch: int | None = None) -> DataFrame:
    """Tag arriving reviews with their failed checks; stage all and quarantine bad ones."""
    tagged = review_issues(review_stream(spark, landing, fmt, files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, f"{out_dir}/staged", batch_id)
        write_changes(batch.where(F.size("issues") > 0), f"{out_dir}/quarantine", batch_id)

    run_available(tagged.writeStream.foreachBatch(sink), checkpoint)
    return committed_changes(spark, f"{out_dir}/staged").select(*INGEST_REVIEW_COLUMNS, "issues")


# -- event-time aggregates ---------------------------------------------------------------

def streaming_daily_reviews(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                            fmt: str = "json", files_per_batch: int | None = None) -> DataFrame:
    """Review count and mean stars per UTC review day, kept current as rows arrive."""
    reviews = review_stream(spark, landing, fmt, files_per_batch).where(F.col("unixReviewTime").isNotNull())
    per_day = reviews.groupBy(utc_date("unixReviewTime").alias("review_day")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("overall").alias("s"), F.count("overall").alias("c")
    )
    keys = ["review_day"]
    run_available(per_day.writeStream.outputMode("update").foreachBatch(keyed_sink(out_dir, keys)), checkpoint)
    cur = current_rows(spark, out_dir, keys)
    return cur.select("review_day", "n_reviews", safe_ratio("s", "c").alias("avg_stars"))


def streaming_monthly_reviews(spark: SparkSession, landing: str, products: DataFrame, out_dir: str,
                              checkpoint: str, fmt: str = "json", files_per_batch: int | None = None) -> DataFrame:
    """Per-product monthly review counts and mean stars, late rows included.

    Each review counts once per catalogue line of its asin: the static per-asin
    line count is joined to the stream before the stateful aggregation.
    """
    lines = products.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("k"))
    lines = stage_static(lines, out_dir, "catalogue_lines")
    reviews = review_stream(spark, landing, fmt, files_per_batch).where(F.col("asin").isNotNull())
    joined = reviews.join(lines, "asin", "inner")
    k = F.col("k")
    per_month = joined.groupBy("asin", period("unixReviewTime", "month").alias("review_month")).agg(
        F.sum(k).alias("n"),
        F.sum(F.col("overall") * k).alias("s"),
        F.sum(F.when(F.col("overall").isNotNull(), k)).alias("c"),
    )
    keys = ["asin", "review_month"]
    run_available(per_month.writeStream.outputMode("update").foreachBatch(keyed_sink(out_dir, keys)), checkpoint)
    cur = current_rows(spark, out_dir, keys)
    return cur.select(
        "asin", "review_month", F.col("n").cast("long").alias("num_reviews"),
        round_half_up(safe_ratio("s", "c"), 2).alias("avg_stars"),
    )


# -- the fact table ----------------------------------------------------------------------

def streaming_review_sentiment(spark: SparkSession, landing: str, products: DataFrame, lexicon: DataFrame,
                               out_dir: str, checkpoint: str, fmt: str = "json",
                               files_per_batch: int | None = None) -> DataFrame:
    """Keep the scored fact table current as reviews arrive.

    The state store keeps, per (asin, reviewText), the review with the lowest
    review_id seen so far; each batch scores only the keys it changed, joins
    them to the catalogue's brands and writes them to the change log.  Copies
    of a review never add rows, and a later review with a lower id replaces the
    earlier one.
    """
    reviews = review_stream(spark, landing, fmt, files_per_batch).dropna(subset=["asin", "reviewText", "overall"])
    best = reviews.groupBy("asin", "reviewText").agg(
        F.min(F.struct("review_id", "helpful", "overall")).alias("_best")
    )
    brands = stage_static(cleaning.clean_products(products).select("asin", "brand"), out_dir, "brands")
    scorer = LexiconScorer(lexicon)
    keys = ["asin", "brand", "reviewText"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("asin", "reviewText", "_best.helpful", "_best.overall")
        scored = scorer.add_score(rows, "reviewText").join(brands, "asin", "inner")
        fact = scored.select(
            "asin", "brand", "reviewText", "predicted_sentiment",
            predicted_sentiment_index("predicted_sentiment").alias("sentiment_index"),
            vote_count("helpful").alias("vote_count"),
            text_length("reviewText").alias("review_length"),
            "overall",
        )
        apply_batch(fact, out_dir, keys, batch_id)

    run_available(best.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return current_rows(spark, out_dir, keys).select(*FACT_COLUMNS)


def streaming_sentiment_counts(spark: SparkSession, fact_dir: str, out_dir: str, checkpoint: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Running review count per predicted label, from the fact table's change log.

    ``fact_dir`` is the output folder of ``streaming_review_sentiment``.  A
    replaced row keeps its label (the label depends on the text, which is part
    of the key), and a batch written twice repeats the same rows, so each fact
    key is counted once, when it first appears; the de-duplication state holds
    a SHA-256 of the text, not the text itself.
    """
    log_schema = spark.read.parquet(f"{fact_dir}/changes").drop("batch_id", "attempt").schema
    reader = spark.readStream.schema(log_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    log = reader.parquet(f"{fact_dir}/changes/*/*")
    keyed = log.select("asin", "brand", F.sha2("reviewText", 256).alias("text_key"), "predicted_sentiment")
    firsts = keyed.dropDuplicates(["asin", "brand", "text_key"])
    counts = firsts.groupBy("predicted_sentiment").agg(F.count(F.lit(1)).alias("count"))
    keys = ["predicted_sentiment"]
    run_available(counts.writeStream.outputMode("update").foreachBatch(keyed_sink(out_dir, keys)), checkpoint)
    return current_rows(spark, out_dir, keys).select("predicted_sentiment", "count")
